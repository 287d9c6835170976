"""Overlap detection and interval merging for each guest's stays.

Agency accounts can heavily skew the data, so stays are never self-joined. Window functions run over each guest's
distinct dates instead, which bounds partition size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.functions.stay_classes import MAX_NIGHTS
from staymix.operators.bookings import filter_not_null, filter_valid_stays
from staymix.operators.joins import lookup_join
from staymix.operators.ordering import top_n_per_group
from staymix.sources.scratch import store
from staymix.sources.tables import Tables

STAY_KEY = ["user_id", "hotel_id", "check_in", "check_out"]
STAY_DATES_KEY = ["user_id", "check_in", "check_out"]


def distinct_stays(bookings: DataFrame) -> DataFrame:
    """Deduplicate each guest's valid stays and materialise them as a scratch table."""
    return store(
        filter_not_null(filter_valid_stays(bookings), "user_id")
        .select(STAY_KEY)
        .distinct(),
        "guest-stays",
    )


def _count_overlapping(
    df: DataFrame, keys: list[str], stay_count: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, the sum of `stay_count` over overlapping rows with the same keys, including the row itself.

    A sweep line counts the stays that start before the row's check-out and subtracts those that end by its check-in.
    """
    is_check_out = F.col("leaving")
    sweep_window = Window.partitionBy(*keys).orderBy(
        F.expr("if(leaving, check_out, check_in)"), is_check_out.desc()
    )
    started, ended = (
        F.sum(F.when(cond, stay_count).otherwise(0)).over(sweep_window)
        for cond in (~is_check_out, is_check_out)
    )
    return (
        df.withColumn("leaving", F.explode(F.lit([False, True])))
        .withColumn(output_col, F.when(is_check_out, started).otherwise(-ended))
        .groupBy(df.columns)
        .agg(F.sum(output_col).alias(output_col))
    )


def _with_max_overlap_nights(intervals: DataFrame) -> DataFrame:
    """Keep the dates that share a night with another hotel, and add the `most_shared_nights` with any one stay.

    Of the stays that begin on one day, only the longest can share the most, or the runner-up if the longest is at
    the same hotel. So each row is compared with at most two per day, and only over the weeks around it.
    """
    longest_stays = intervals.groupBy("user_id", "check_in", "only_hotel").agg(
        F.max("check_out").alias("check_out")
    )
    buckets = F.sequence(
        _date_bucket(F.date_sub("check_in", MAX_NIGHTS - 1)),
        _date_bucket(F.date_sub("check_out", 1)),
    )
    candidates = top_n_per_group(
        longest_stays, ["user_id", "check_in"], [F.desc("check_out"), "only_hotel"], 2
    ).select(
        "user_id",
        F.explode(buckets).alias("page"),
        F.struct("check_in", "check_out", "only_hotel").alias("rival"),
    )
    overlap_nights = F.datediff(
        F.least("check_out", "rival.check_out"),
        F.greatest("check_in", "rival.check_in"),
    )
    is_other_hotel = F.coalesce(
        F.col("only_hotel") != F.col("rival.only_hotel"), F.lit(True)
    )
    return (
        intervals.withColumn("page", _date_bucket(F.col("check_in")))
        .join(candidates, ["user_id", "page"])
        .filter((overlap_nights > 0) & is_other_hotel)
        .groupBy(*intervals.columns, "page")
        .agg(F.max(overlap_nights).alias("most_shared_nights"))
    )


def _date_bucket(day: Column) -> Column:
    return F.floor(F.unix_date(day) / MAX_NIGHTS)


def find_conflicts(stays: DataFrame) -> DataFrame:
    """Return the `distinct_stays` rows that overlap a stay by the same guest at another hotel."""
    only_hotel = F.when(F.count("*") == 1, F.min("hotel_id"))
    intervals = stays.groupBy(STAY_DATES_KEY).agg(
        F.count("*").alias("hotels"), only_hotel.alias("only_hotel")
    )
    overlapping = _count_overlapping(
        intervals, ["user_id"], F.col("hotels"), "anywhere"
    ).filter("anywhere > 1")
    conflicts = _with_max_overlap_nights(store(overlapping, "crowded-dates"))
    same_hotel_counts = _count_overlapping(
        stays, ["user_id", "hotel_id"], F.lit(1), "at_own_hotel"
    )
    return lookup_join(same_hotel_counts, conflicts, STAY_DATES_KEY).selectExpr(
        *STAY_KEY, "anywhere - at_own_hotel AS conflicts", "most_shared_nights"
    )


def merge_stays_into_trips(stays: DataFrame) -> DataFrame:
    """Merge each guest's adjacent or overlapping `distinct_stays` into trips."""
    guest_window = Window.partitionBy("user_id").orderBy("check_in")
    prev_max_check_out = F.max("check_out").over(
        guest_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_trip_start = F.when(
        F.isnull("away_until") | (F.col("check_in") > F.col("away_until")),
        F.col("check_in"),
    )
    trip_lookup = (
        stays.groupBy("user_id", "check_in")
        .agg(F.max("check_out").alias("check_out"))
        .withColumn("away_until", prev_max_check_out)
        .select(
            "user_id",
            "check_in",
            F.max(new_trip_start).over(guest_window).alias("trip_start"),
        )
    )
    return (
        lookup_join(stays, trip_lookup, ["user_id", "check_in"])
        .groupBy("user_id", "trip_start")
        .agg(
            F.max("check_out").alias("trip_end"),
            F.datediff(F.max("check_out"), "trip_start").alias("nights"),
            F.count("*").alias("stays"),
            F.count_distinct("hotel_id").alias("hotels"),
        )
    )


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting stays, where a guest has booked different hotels for the same night."""
    return find_conflicts(distinct_stays(Tables(spark, data_dir).bookings))


def guest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each guest's trips, which may span multiple bookings."""
    return merge_stays_into_trips(distinct_stays(Tables(spark, data_dir).bookings))
