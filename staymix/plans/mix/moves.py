"""Count stay class transitions across a booking's amendments and between a guest's consecutive bookings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.operators.bookings import classify_stays, filter_not_null, parse_bookings
from staymix.operators.ordering import consecutive_pairs
from staymix.operators.versions import all_versions, current_bookings, latest_versions
from staymix.sources.tables import Tables


def _count_transitions_with_shares(
    transitions: DataFrame, source_column: str, count_column: str
) -> DataFrame:
    """Count each distinct transition and add its `share` of all transitions from the same source class."""
    counts = transitions.groupBy(transitions.columns).agg(
        F.count("*").alias(count_column)
    )
    return counts.withColumn(
        "share",
        F.col(count_column)
        / F.sum(count_column).over(Window.partitionBy(source_column)),
    )


def count_class_changes(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Count booking ids by original stay class, status and current stay class."""
    latest = latest_versions(all_versions(bookings, changes))
    original = classify_stays(latest.select("*", "record.srch_ci", "record.srch_co"))
    current = classify_stays(
        current_bookings(
            original.withColumnRenamed("stay_class", "booked_class"), "booked_class"
        )
    )
    current_class = F.when(F.col("status") != "cancelled", F.col("stay_class")).alias(
        "current_class"
    )
    return _count_transitions_with_shares(
        current.select("booked_class", "status", current_class),
        "booked_class",
        "bookings",
    )


def count_class_transitions(bookings: DataFrame) -> DataFrame:
    """Count stay class transitions between each guest's consecutive bookings.

    Bookings are deduplicated by guest, event time and class. Ties on event time are ordered by class label.
    """
    event_columns = ["user_id", "event_time", "stay_class"]
    events = (
        filter_not_null(parse_bookings(bookings), "user_id", "event_time")
        .select(event_columns)
        .distinct()
    )
    hour_bucket = F.date_trunc("hour", "event_time")
    pairs = consecutive_pairs(
        events, "user_id", ["event_time", "stay_class"], hour_bucket, "stay_class"
    )
    return _count_transitions_with_shares(
        pairs.toDF("from_class", "to_class"), "from_class", "transitions"
    )


def amendment_class_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bookings of each stay class were unchanged, cancelled, or amended into each class."""
    tables = Tables(spark, data_dir)
    return count_class_changes(tables.bookings, tables.booking_changes)


def guest_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stay class guests book next after each class, to measure how stable their preferences are."""
    return count_class_transitions(Tables(spark, data_dir).bookings)
