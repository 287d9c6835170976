"""Hotel occupancy, idle days and demand spikes. Bookings are pre-aggregated by day to bound window partition sizes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.functions.numbers import zero_if_null
from staymix.operators.bookings import (
    filter_not_null,
    filter_valid_stays,
    parse_bookings,
)
from staymix.operators.counts import sum_columns
from staymix.sources.tables import Tables

TRAILING_DAYS = 28


def occupancy(bookings: DataFrame) -> DataFrame:
    """Count bookings, rooms and guests per hotel and occupied night.

    Each stay emits a positive delta at check-in and a negative delta at check-out. Occupancy is their running sum.
    """
    metrics = {
        "bookings": F.lit(1),
        "rooms": F.greatest("srch_rm_cnt", F.lit(0)),
        "adults": F.greatest("srch_adults_cnt", F.lit(0)),
        "children": F.greatest("srch_children_cnt", F.lit(0)),
    }

    def make_delta(date_col: str, sign: int) -> Column:
        amounts = ((amount * sign).alias(name) for name, amount in metrics.items())
        return F.struct(
            F.col(date_col).alias("day"),
            F.lit(max(sign, 0)).alias("arrivals"),
            *amounts,
        )

    daily_deltas = (
        filter_valid_stays(bookings)
        .select(
            "hotel_id",
            F.inline(F.array(make_delta("check_in", 1), make_delta("check_out", -1))),
        )
        .groupBy("hotel_id", "day")
        .agg(*sum_columns(["arrivals", *metrics]))
    )
    hotel_window = Window.partitionBy("hotel_id").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {name: F.sum(name).over(hotel_window) for name in metrics}
    )
    nights_to_next_delta = F.datediff(F.lead("day").over(hotel_window), "day")
    return (
        running_totals.withColumn("steady_nights", nights_to_next_delta)
        .filter("bookings > 0")
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("steady_nights") - 1))
        )
        .select(
            "hotel_id",
            F.date_add("day", "offset").alias("night"),
            *metrics,
            F.when(F.col("offset") == 0, F.col("arrivals"))
            .otherwise(0)
            .alias("arrivals"),
        )
    )


def idle_days(bookings: DataFrame) -> DataFrame:
    """Count the idle days between each hotel's check-ins and find its longest gap, taking the earliest on ties."""
    days = (
        filter_not_null(parse_bookings(bookings), "hotel_id", "check_in")
        .select("hotel_id", "check_in")
        .distinct()
    )
    next_check_in = F.lead("check_in").over(
        Window.partitionBy("hotel_id").orderBy("check_in")
    )
    gap_days = F.col("idle")
    gap_sort_key = F.when(
        gap_days > 0, F.struct(-gap_days, F.date_add("check_in", 1).alias("start"))
    )
    return (
        days.withColumn("idle", zero_if_null(F.datediff(next_check_in, "check_in") - 1))
        .groupBy("hotel_id")
        .agg(
            F.count("*").cast("int").alias("check_in_days"),
            F.sum(gap_days).cast("int").alias("idle_days"),
            F.max(gap_days).alias("longest_idle_run"),
            F.min(gap_sort_key)["start"].alias("longest_run_start"),
        )
    )


def daily_check_ins(bookings: DataFrame) -> DataFrame:
    """Count `check_ins` per destination and `day`. Days without check-ins are omitted."""
    valid_bookings = filter_not_null(
        parse_bookings(bookings), "srch_destination_id", "check_in"
    )
    return valid_bookings.groupBy(
        "srch_destination_id", F.col("check_in").alias("day")
    ).agg(F.count("*").alias("check_ins"))


def find_spikes(
    daily_counts: DataFrame,
    factor: int = 3,
    min_check_ins: int = 10,
    min_active_days: int = 14,
) -> DataFrame:
    """Return the `daily_check_ins` rows that exceed `factor` times their trailing mean.

    A spike needs at least `min_check_ins` check-ins, and `min_active_days` days with check-ins in its trailing window.
    """
    trailing_window = (
        Window.partitionBy("srch_destination_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-TRAILING_DAYS, -1)
    )
    scaled_check_ins = TRAILING_DAYS * F.col("check_ins")
    return (
        daily_counts.withColumn(
            "trailing_check_ins", F.sum("check_ins").over(trailing_window)
        )
        .withColumn("trailing_days", F.count("*").over(trailing_window).cast("int"))
        .filter(
            (F.col("trailing_days") >= min_active_days)
            & (F.col("check_ins") >= min_check_ins)
        )
        .filter(scaled_check_ins > factor * F.col("trailing_check_ins"))
        .withColumn("ratio", scaled_check_ins / F.col("trailing_check_ins"))
    )


def nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nightly booking, room and guest counts for each hotel."""
    return occupancy(Tables(spark, data_dir).bookings)


def hotel_idle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and for how long each hotel has no check-ins."""
    return idle_days(Tables(spark, data_dir).bookings)


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a destination's check-ins far exceed its trailing four-week average."""
    return find_spikes(daily_check_ins(Tables(spark, data_dir).bookings))
