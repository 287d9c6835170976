"""Deduplicate weather readings to one temperature per hotel and calendar day, regardless of date format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymix.functions.dates import try_parse_date
from staymix.functions.numbers import finite_or_null
from staymix.operators.bookings import filter_not_null

HOTEL_DAY_KEY = ["hotel_id", "day"]
REVISION_TYPE = "struct<revised_at: timestamp, revision_id: bigint, avg_tmpr_c: double>"


def _key_by_hotel_day(readings: DataFrame, value: Column) -> DataFrame:
    keyed = readings.select(
        F.col("id").alias("hotel_id"), try_parse_date("wthr_date").alias("day"), value
    )
    return filter_not_null(keyed, *HOTEL_DAY_KEY)


def _finite_readings(weather: DataFrame) -> DataFrame:
    return _key_by_hotel_day(
        weather.filter(finite_or_null("avg_tmpr_c").isNotNull()), F.col("avg_tmpr_c")
    )


def daily_temperatures(weather: DataFrame) -> DataFrame:
    """Return the maximum finite `avg_tmpr_c` for each hotel-day that has one."""
    return (
        _finite_readings(weather)
        .groupBy(*HOTEL_DAY_KEY)
        .agg(F.max("avg_tmpr_c").alias("avg_tmpr_c"))
    )


def hotel_calendar(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Return `avg_tmpr_c` (nullable) and the number of `check_ins` for each hotel-day with a temperature or a check-in.

    Each hotel has at most one row per day regardless of booking volume, so windows partitioned by hotel stay small.
    """
    check_ins = filter_not_null(
        bookings.select("hotel_id", try_parse_date("srch_ci").alias("day")),
        *HOTEL_DAY_KEY
    )
    combined = check_ins.withColumn("arrival", F.lit(True)).unionByName(
        _finite_readings(weather), allowMissingColumns=True
    )
    return combined.groupBy(*HOTEL_DAY_KEY).agg(
        F.max("avg_tmpr_c").alias("avg_tmpr_c"), F.count("arrival").alias("check_ins")
    )


def ranked_revisions(revisions: DataFrame) -> DataFrame:
    """Pack each valid revision into a `revision` struct; the maximum per hotel-day determines its temperature."""
    revision = F.struct(
        "revised_at", "revision_id", finite_or_null("avg_tmpr_c").alias("avg_tmpr_c")
    )
    return _key_by_hotel_day(revisions, revision.alias("revision"))


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest `revision` for each revised hotel-day."""
    return (
        ranked_revisions(revisions)
        .groupBy(*HOTEL_DAY_KEY)
        .agg(F.max("revision").alias("revision"))
    )


def with_revisions(weather: DataFrame, revisions: DataFrame) -> DataFrame:
    """Full outer join the daily `avg_tmpr_c` and the latest `revision` on hotel-day."""
    return daily_temperatures(weather).join(
        latest_revisions(revisions), HOTEL_DAY_KEY, "full"
    )


def revised_temperature() -> Column:
    """Return a hotel-day's temperature with its `revision`, if any, applied. Null if the revision retracts it."""
    return F.when(F.col("revision").isNull(), F.col("avg_tmpr_c")).otherwise(
        F.col("revision.avg_tmpr_c")
    )
