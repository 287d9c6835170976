"""Data quality reports for the booking feed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.functions.dates import format_month
from staymix.functions.numbers import histogram_percentile, zero_if_null
from staymix.functions.stay_classes import MAX_NIGHTS
from staymix.operators.bookings import (
    filter_not_null,
    is_history,
    is_live,
    parse_bookings,
)
from staymix.operators.joins import lookup_join
from staymix.operators.ordering import running_totals
from staymix.operators.stays import (
    READING_KEY,
    is_warm,
    with_weather_join_key,
    prepare_readings,
)
from staymix.session import sized_for
from staymix.settings import DEFAULT_SETTINGS, Settings
from staymix.sources.avro import read_avro
from staymix.sources.schemas import BOOKING_SCHEMA
from staymix.sources.scratch import store
from staymix.sources.tables import Tables

SECONDS_PER_HOUR = 3600


def compute_loss_funnel(
    bookings: DataFrame, weather: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the bookings filtered out at each reporting step, and the stays produced by the rest."""
    warm_counts = (
        prepare_readings(weather)
        .groupBy(*READING_KEY)
        .agg(F.count_if(is_warm(settings)).alias("warm_matches"))
    )
    period = (
        F.when(is_history(settings), "history")
        .when(~is_history(settings), "live")
        .otherwise("none")
    )
    flagged = with_weather_join_key(parse_bookings(bookings), weather).select(
        *READING_KEY,
        period.alias("side"),
        F.coalesce(is_history(settings) | is_live(settings), F.lit(False)).alias(
            "wanted"
        ),
        F.isnotnull("event_time").alias("timed"),
    )
    outcome = (
        F.when(F.col("side") == "none", "no_check_in")
        .when(~F.col("wanted"), "no_children")
        .when(F.isnull("warm_matches"), "no_weather")
        .when(F.col("warm_matches") == 0, "not_warm")
        .when(~F.col("timed"), "bad_event_time")
        .otherwise("counted")
    )
    stays = F.when(F.col("outcome") == "counted", F.col("warm_matches")).otherwise(0)
    classified = lookup_join(flagged, warm_counts, READING_KEY, "left").withColumn(
        "outcome", outcome
    )
    return classified.groupBy("side", "outcome").agg(
        F.count("*").alias("bookings"), F.sum(stays).alias("stays")
    )


def count_erroneous_stays_by_cause(bookings: DataFrame) -> DataFrame:
    """Count erroneous stays by booking site and cause, with each cause's share of the site's bookings."""
    nights = F.col("nights")
    cause = (
        F.when(F.isnull("srch_ci") | F.isnull("srch_co"), "missing_date")
        .when(nights.isNull(), "unreadable_date")
        .when(nights < 0, "reversed")
        .when(nights == 0, "same_day")
        .when(nights > MAX_NIGHTS, "too_long")
    )
    affected_hotel = F.when(F.isnotnull("cause"), F.col("hotel_id"))
    cause_counts = (
        parse_bookings(bookings)
        .withColumn("cause", cause)
        .groupBy("site_name", "cause")
        .agg(
            F.count("*").alias("bookings"),
            F.count_distinct(affected_hotel).alias("hotels"),
        )
        .withColumn(
            "share",
            F.col("bookings") / F.sum("bookings").over(Window.partitionBy("site_name")),
        )
    )
    return filter_not_null(cause_counts, "cause")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null, exact distinct and top-value counts per arrival month for every column except `arrived_at`.

    Columns of the same type are unpivoted together, so values keep their type and each scan reads only its own columns.
    """
    column_types = df.drop("arrived_at").dtypes
    by_month = df.withColumn("month", F.trunc("arrived_at", "month"))

    def count_values(dtype: str) -> DataFrame:
        values = by_month.unpivot(
            "month",
            [name for name, column_type in column_types if column_type == dtype],
            "column_name",
            "value",
        )
        value_counts = values.groupBy("month", "column_name", "value").count()
        return value_counts.select(
            "month", "column_name", "count", F.isnotnull("value").alias("filled")
        )

    non_null_count = F.when(F.col("filled"), F.col("count"))
    profile = (
        reduce(
            DataFrame.unionByName,
            map(count_values, sorted({dtype for _, dtype in column_types})),
        )
        .groupBy("month", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            (F.sum("count") - zero_if_null(F.sum(non_null_count))).alias("null_count"),
            F.count(non_null_count).alias("distinct_count"),
            zero_if_null(F.max(non_null_count)).alias("top_count"),
        )
    )
    formatted = profile.withColumn("month", format_month("month")).withColumnRenamed(
        "month", "delivery"
    )
    with sized_for(df.sparkSession, df.count()):
        return store(formatted, "column-profile")


def compute_arrival_delay_percentiles(bookings: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay in seconds from event time to arrival, per arrival day."""
    delay = F.unix_seconds("arrived_at") - F.unix_seconds("event_time")
    with_event_time = filter_not_null(parse_bookings(bookings), "event_time")
    histogram = with_event_time.groupBy(
        F.to_date("arrived_at").alias("arrival_day"), delay.alias("delay")
    ).count()
    hour_bucket = F.floor(F.col("delay") / SECONDS_PER_HOUR)
    cumulative_counts = running_totals(
        store(histogram, "delays"), ["arrival_day"], ["delay"], hour_bucket, "count"
    )
    return cumulative_counts.groupBy("arrival_day").agg(
        F.sum("count").alias("bookings"),
        *(
            histogram_percentile("delay", "running_total", "group_total", p).alias(
                f"p{p}_seconds"
            )
            for p in (50, 95, 99)
        ),
        F.max("delay").alias("max_seconds"),
        F.sum(
            F.when(F.col("delay") > SECONDS_PER_HOUR, F.col("count")).otherwise(0)
        ).alias("over_one_hour"),
    )


def compute_channel_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Count bookings per device, package and channel in a directory of Avro files whose schemas may differ.

    Records written before a field was added are grouped under null for that field.
    """
    return (
        read_avro(spark, path, BOOKING_SCHEMA)
        .groupBy("is_mobile", "is_package", "channel")
        .agg(
            F.count("*").alias("bookings"),
            F.count_distinct("hotel_id").alias("hotels"),
            F.count("srch_ci").alias("with_check_in"),
        )
    )


def booking_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why bookings are filtered out before they reach the reports."""
    tables = Tables(spark, data_dir)
    return compute_loss_funnel(tables.bookings, tables.hotel_weather)


def erroneous_stay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the erroneous stay class by booking site and cause."""
    return count_erroneous_stays_by_cause(Tables(spark, data_dir).bookings)


def booking_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every booking column per monthly delivery, to detect a feed that starts sending nulls or constants."""
    return profile_columns(Tables(spark, data_dir).bookings)


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival delays, to check whether the streaming jobs' watermark delay is long enough."""
    return compute_arrival_delay_percentiles(Tables(spark, data_dir).bookings)
