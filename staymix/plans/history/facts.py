"""Fact table with one row per warm-weather stay, for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession

from staymix.operators.bookings import classify_stays
from staymix.operators.stays import is_warm, join_weather
from staymix.settings import DEFAULT_SETTINGS, Settings
from staymix.sources.scratch import new_scratch_path
from staymix.sources.tables import Tables, replace_table


def describe_stays(
    bookings: DataFrame, weather: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return warm-weather stays enriched with check-in weather, duration and class. `bookings` may be a stream."""
    stays = join_weather(bookings, weather).filter(is_warm(settings))
    return classify_stays(stays, settings.scheme).selectExpr(
        "id AS e_id",
        "hotel_id",
        "name",
        "avg_tmpr_c",
        "srch_ci",
        "srch_co",
        "srch_children_cnt AS with_children",
        "date_time",
        "nights AS stay_duration",
        "stay_class AS customer_preferences",
    )


def stay_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of warm-weather stays across all years."""
    tables = Tables(spark, data_dir)
    return replace_table(
        describe_stays(tables.bookings, tables.hotel_weather),
        new_scratch_path(spark, "stay-facts"),
    )
