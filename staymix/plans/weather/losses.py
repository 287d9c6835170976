"""Measure the bookings that reports double-count or drop because of duplicate or missing weather readings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.dates import try_parse_date
from staymix.functions.numbers import zero_if_null
from staymix.operators.bookings import (
    filter_not_null,
    is_history,
    is_live,
    parse_bookings,
)
from staymix.operators.counts import sum_columns
from staymix.operators.stays import (
    READING_KEY,
    is_warm,
    with_weather_join_key,
    prepare_readings,
)
from staymix.operators.temperatures import (
    HOTEL_DAY_KEY,
    daily_temperatures,
    latest_revisions,
)
from staymix.plans.weather.timelines import fill_gaps
from staymix.session import sized_for
from staymix.settings import DEFAULT_SETTINGS, Settings
from staymix.sources.scratch import store
from staymix.sources.tables import Tables


def _count_check_ins(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Count `bookings` per hotel and check-in day, using the same join key as the reports."""
    keyed_bookings = filter_not_null(
        with_weather_join_key(bookings, weather), *READING_KEY
    )
    return keyed_bookings.groupBy(READING_KEY).agg(F.count("*").alias("bookings"))


def audit_duplicate_readings(
    bookings: DataFrame, weather: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count, per affected hotel, the days with duplicate readings and the extra stays caused by the join fan-out.

    `disputed_days` have both warm and non-warm readings, and `renamed_days` have readings with different hotel names.
    """
    duplicate_days = (
        prepare_readings(weather)
        .groupBy(READING_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_warm(settings)).alias("warm"),
            (F.min("name") < F.max("name")).alias("renamed"),
        )
        .filter("readings > 1")
    )
    booking_count = zero_if_null("bookings")
    warm_count = F.col("warm")
    return (
        duplicate_days.join(_count_check_ins(bookings, weather), READING_KEY, "left")
        .groupBy("hotel_id")
        .agg(
            F.count("*").alias("repeated_days"),
            F.count_if((warm_count > 0) & (warm_count < F.col("readings"))).alias(
                "disputed_days"
            ),
            F.count_if("renamed").alias("renamed_days"),
            F.sum(booking_count).alias("bookings"),
            F.sum(booking_count * F.greatest(warm_count - 1, F.lit(0))).alias(
                "surplus_stays"
            ),
        )
    )


def count_recoverable_bookings(
    bookings: DataFrame,
    weather: DataFrame,
    revisions: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the `bookings` that reports drop for lack of a reading, by hotel and first applicable recovery strategy.

    In priority order, `remedy` is `respell` (match the same date in another format), `revise` (apply a late-arriving
    reading), `interpolate` (fill a short gap), or `none`. A booking counts as `won_back` if the recovered temperature
    is warm and its event time is parseable. Bookings counted as `too_cold` remain excluded from the reports.
    """
    temperatures = daily_temperatures(weather)
    strategies = {
        "respell": temperatures,
        "revise": filter_not_null(
            latest_revisions(revisions).select(*HOTEL_DAY_KEY, "revision.avg_tmpr_c"),
            "avg_tmpr_c",
        ),
        "interpolate": fill_gaps(temperatures),
    }
    candidates = (
        df.select(
            *HOTEL_DAY_KEY,
            F.struct(F.lit(rank).alias("rank"), is_warm(settings).alias("warm")).alias(
                "offer"
            )
        )
        for rank, df in enumerate(strategies.values())
    )
    eligible = with_weather_join_key(
        parse_bookings(bookings.filter(is_history(settings) | is_live(settings))),
        weather,
    )
    counts = eligible.groupBy(READING_KEY).agg(
        F.count("*").alias("bookings"), F.count("event_time").alias("timed")
    )
    unmatched = counts.join(prepare_readings(weather), READING_KEY, "anti")
    missing_days = unmatched.select(
        "hotel_id", try_parse_date("wthr_date").alias("day"), "bookings", "timed"
    )
    hotel_days = (
        missing_days.unionByName(
            reduce(DataFrame.unionByName, candidates), allowMissingColumns=True
        )
        .groupBy(HOTEL_DAY_KEY)
        .agg(*sum_columns(["bookings", "timed"]), F.min("offer").alias("offer"))
    )
    strategy = F.coalesce(F.get(F.lit(list(strategies)), "offer.rank"), F.lit("none"))
    is_warm_day = F.col("offer.warm")
    by_strategy = filter_not_null(hotel_days, "bookings").groupBy(
        "hotel_id", strategy.alias("remedy")
    )
    recovery_counts = by_strategy.agg(
        F.sum("bookings").alias("bookings"),
        F.sum(F.when(is_warm_day, F.col("timed")).otherwise(0)).alias("won_back"),
        F.sum(F.when(~is_warm_day, F.col("bookings")).otherwise(0)).alias("too_cold"),
    )
    with sized_for(
        bookings.sparkSession, bookings.count() + weather.count() + revisions.count()
    ):
        return store(recovery_counts, "recovery-options")


def repeated_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hotel's days with duplicate readings and the extra stays they add to the reports."""
    tables = Tables(spark, data_dir)
    return audit_duplicate_readings(tables.bookings, tables.hotel_weather)


def weather_recovery_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hotel's bookings dropped for missing weather, and how many each strategy would recover."""
    tables = Tables(spark, data_dir)
    return count_recoverable_bookings(
        tables.bookings, tables.hotel_weather, tables.weather_revisions
    )
