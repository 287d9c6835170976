"""Join fan-out of the per-window merge in the live feeds, calculated without running the merge."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.operators.bookings import (
    assign_windows,
    is_history,
    is_live,
    parse_bookings,
)
from staymix.operators.stays import WINDOW_KEY, join_warm_days, warm_days
from staymix.settings import DEFAULT_SETTINGS, Settings
from staymix.sources.tables import Tables


def audit_merge(
    bookings: DataFrame, weather: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the row and stay counts the merge would produce for each hotel, alongside the true stay count."""
    windowed_bookings = assign_windows(
        parse_bookings(bookings.filter(is_history(settings) | is_live(settings))),
        settings,
    )
    groups = (
        join_warm_days(windowed_bookings, warm_days(weather, settings, by_name=True))
        .groupBy(*WINDOW_KEY, is_history(settings).alias("history"))
        .agg(F.sum("readings").alias("stays"))
    )

    def build_aggs(prefix: str, condition: Column) -> list[Column]:
        stays = F.sum(F.when(condition, F.col("stays")).otherwise(0))
        return [
            F.count_if(condition).alias(f"{prefix}_groups"),
            stays.alias(f"{prefix}_stays"),
        ]

    hotel_totals = groups.groupBy("hotel_id").agg(
        *build_aggs("history", F.col("history")), *build_aggs("live", ~F.col("history"))
    )
    return hotel_totals.selectExpr(
        "hotel_id",
        "history_groups",
        "live_groups",
        "history_groups * live_groups AS merged_rows",
        "history_stays + live_stays AS true_stays",
        "history_stays * live_groups + live_stays * history_groups AS merged_stays",
    )


def merge_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows the per-window merge produces for each hotel and how much it overcounts stays."""
    tables = Tables(spark, data_dir)
    return audit_merge(tables.bookings, tables.hotel_weather)
