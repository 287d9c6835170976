"""Time series of live stay counts for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.operators.bookings import filter_not_null, is_live, parse_bookings
from staymix.operators.ordering import running_totals
from staymix.operators.stays import join_warm_days, warm_days
from staymix.sources.tables import Tables

GRAINS = ("minute", "hour", "day")


def count_stays_over_time(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Count live stays per class and period at each grain, with running totals. Coarser grains reuse minute counts."""
    live_bookings = filter_not_null(
        parse_bookings(bookings.filter(is_live())), "event_time"
    )
    minute_counts = (
        join_warm_days(live_bookings, warm_days(weather))
        .groupBy(F.date_trunc("minute", "event_time").alias("minute"), "stay_class")
        .agg(F.sum("readings").alias("stays"))
    )
    periods = (
        F.struct(
            F.lit(g).alias("grain"), F.date_trunc(g, "minute").alias("period_start")
        )
        for g in GRAINS
    )
    series = (
        minute_counts.select(F.inline(F.array(*periods)), "stay_class", "stays")
        .groupBy("grain", "period_start", "stay_class")
        .agg(F.sum("stays").alias("stays"))
    )
    cumulative_counts = running_totals(
        series,
        ["grain", "stay_class"],
        ["period_start"],
        F.to_date("period_start"),
        "stays",
    )
    return cumulative_counts.select(
        *series.columns, F.col("running_total").alias("running_stays")
    )


def dashboard_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live stays by minute, hour and day, with running totals per class."""
    tables = Tables(spark, data_dir)
    return count_stays_over_time(tables.bookings, tables.hotel_weather)
