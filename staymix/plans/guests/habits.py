"""Guest stay preferences and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.functions.dates import week_start
from staymix.functions.stay_classes import (
    MOST_POPULAR,
    STAY_CLASSES,
    first_max_by_count,
)
from staymix.operators.bookings import filter_not_null, parse_bookings
from staymix.operators.counts import sum_counters, booking_counters
from staymix.sources.tables import Tables


def favourite_classes(bookings: DataFrame) -> DataFrame:
    """Return each guest's most booked stay class and its booking count."""
    guest_totals = sum_counters(
        booking_counters(filter_not_null(bookings, "user_id")), "user_id"
    )
    return guest_totals.withColumn(
        "favourite", first_max_by_count(STAY_CLASSES.pairs())
    ).select(
        "user_id",
        STAY_CLASSES.stays().alias("bookings"),
        F.col("favourite.count").cast("int").alias("maxval"),
        F.col("favourite.label").alias(MOST_POPULAR),
    )


def cohort_retention(bookings: DataFrame) -> DataFrame:
    """Compute weekly retention, assigning guests to cohorts by their first active week."""
    valid_bookings = filter_not_null(parse_bookings(bookings), "user_id", "event_time")
    active_weeks = valid_bookings.select(
        "user_id", week_start(F.to_date("event_time")).alias("week")
    ).distinct()
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every guest is active in their first week, so the maximum weekly count equals the cohort size.
    cohort_size = F.max("active_guests").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_guests"))
        .withColumn("cohort_guests", cohort_size)
        .withColumn("retention", F.col("active_guests") / F.col("cohort_guests"))
    )


def guest_top_stay_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each guest's most booked stay class and its count."""
    return favourite_classes(Tables(spark, data_dir).bookings)


def guest_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many guests in each weekly cohort book again in later weeks."""
    return cohort_retention(Tables(spark, data_dir).bookings)
