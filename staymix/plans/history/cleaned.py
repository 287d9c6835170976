"""Comparison of reported history totals with totals recomputed from cleaned inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.numbers import zero_if_null
from staymix.operators.bookings import classify_stays
from staymix.operators.counts import sum_counters, with_counters
from staymix.operators.stays import history_totals
from staymix.operators.temperatures import (
    HOTEL_DAY_KEY,
    revised_temperature,
    with_revisions,
)
from staymix.operators.versions import all_versions, current_bookings, latest_versions
from staymix.settings import DEFAULT_SETTINGS, Settings
from staymix.sources.tables import Tables


def cleaned_totals(
    bookings: DataFrame,
    changes: DataFrame,
    weather: DataFrame,
    revisions: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute history counters per hotel from the latest version of each booking id, excluding cancellations.

    Days are compared as dates rather than strings, and each uses a single temperature from its latest revision.
    The result can replace `history_totals` as the baseline of a live job.
    """
    active_bookings = current_bookings(
        latest_versions(all_versions(bookings, changes))
    ).filter("status != 'cancelled'")
    daily_counts = sum_counters(
        with_counters(
            classify_stays(active_bookings, settings.scheme), settings.scheme
        ),
        "hotel_id",
        "check_in",
    )
    in_history_year = F.year("day") == int(settings.history_year)
    warm_days = with_revisions(weather, revisions).filter(
        in_history_year & (revised_temperature() > settings.floor_c)
    )
    return sum_counters(
        daily_counts.withColumnRenamed("check_in", "day").join(
            warm_days, HOTEL_DAY_KEY, "semi"
        ),
        "hotel_id",
    )


def compare_totals(
    reported: DataFrame, cleaned: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each hotel's stay count and most popular class. The class is null on a side with no stays."""

    def summarise(totals: DataFrame, prefix: str) -> DataFrame:
        stays = settings.scheme.stays()
        top_class = settings.scheme.most_popular()
        return totals.select(
            "hotel_id",
            stays.alias(f"{prefix}_stays"),
            top_class.alias(f"{prefix}_type"),
        )

    joined = summarise(reported, "reported").join(
        summarise(cleaned, "cleaned"), "hotel_id", "full"
    )
    return joined.withColumns(
        {name: zero_if_null(name) for name in ("reported_stays", "cleaned_stays")}
    )


def cleaned_history_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hotel's 2016 stay count and most popular class before and after cleaning bookings and weather."""
    tables = Tables(spark, data_dir)
    cleaned = cleaned_totals(
        tables.bookings,
        tables.booking_changes,
        tables.hotel_weather,
        tables.weather_revisions,
    )
    return compare_totals(
        history_totals(tables.bookings, tables.hotel_weather), cleaned
    )
