"""Booking lead times and booking pace."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.functions.dates import week_start
from staymix.functions.numbers import histogram_percentile
from staymix.operators.bookings import filter_not_null, lead_days, parse_bookings
from staymix.operators.joins import lookup_join
from staymix.operators.versions import first_cancellations
from staymix.sources.tables import Tables

DAYS_BEFORE = (0, 7, 14, 28, 56)


def lead_percentiles(bookings: DataFrame) -> DataFrame:
    """Compute exact percentiles of the days from booking to check-in per hotel and stay class, using a histogram."""
    keys = ["hotel_id", "stay_class"]
    lead_times = (
        filter_not_null(parse_bookings(bookings), "hotel_id")
        .withColumn("lead", lead_days())
        .filter("lead >= 0")
    )
    running_window = Window.partitionBy(*keys).orderBy("lead")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        lead_times.groupBy(*keys, "lead")
        .count()
        .withColumns(
            {
                "reached": F.sum("count").over(running_window),
                "size": F.sum("count").over(group_window),
            }
        )
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("bookings"),
            *(
                histogram_percentile("lead", "reached", "size", p).alias(f"p{p}_days")
                for p in (10, 50, 90)
            ),
        )
    )


def pace(
    bookings: DataFrame, changes: DataFrame, days_before: tuple[int, ...] = DAYS_BEFORE
) -> DataFrame:
    """Count bookings and cancellations per destination and check-in week, as of midnight `days_before` the week."""
    valid_bookings = filter_not_null(
        parse_bookings(bookings), "srch_destination_id", "event_time", "check_in"
    )
    with_week = valid_bookings.select(
        "id",
        "srch_destination_id",
        week_start("check_in").alias("week_start"),
        "event_time",
    )
    lead_times = lookup_join(
        with_week, first_cancellations(changes), "id", "left"
    ).withColumns(
        {
            "booked": F.datediff("week_start", "event_time"),
            "cancelled": F.datediff("week_start", "cancelled_at"),
        }
    )
    cut_offs = (
        F.struct(
            F.lit(days).alias("days_before"),
            F.count_if(F.col("booked") > days).alias("booked"),
            F.count_if((F.col("booked") > days) & (F.col("cancelled") > days)).alias(
                "cancelled"
            ),
        )
        for days in days_before
    )
    return (
        lead_times.groupBy("srch_destination_id", "week_start")
        .agg(F.array(*cut_offs).alias("cut_offs"))
        .select("srch_destination_id", "week_start", F.inline("cut_offs"))
        .withColumn("on_books", F.col("booked") - F.col("cancelled"))
    )


def lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact booking lead time percentiles per hotel and stay class."""
    return lead_percentiles(Tables(spark, data_dir).bookings)


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report booking pace per destination and check-in week, net of cancellations."""
    tables = Tables(spark, data_dir)
    return pace(tables.bookings, tables.booking_changes)
