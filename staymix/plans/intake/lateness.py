"""Backtest watermark delays (`Settings.lateness`) against historical arrivals without running a stream."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.functions.dates import format_interval, format_month
from staymix.operators.bookings import (
    filter_not_null,
    assign_windows,
    is_live,
    parse_bookings,
    window_end,
)
from staymix.operators.joins import lookup_join
from staymix.settings import DEFAULT_SETTINGS, Settings
from staymix.sources.scratch import store
from staymix.sources.tables import Tables

LATENESS_CANDIDATES = (
    timedelta(minutes=10),
    timedelta(hours=1),
    timedelta(hours=6),
    timedelta(days=1),
    timedelta(days=7),
)


def _compute_event_time_progress(windows: DataFrame) -> DataFrame:
    """Return the maximum event time before each `run` (`seen`) and across all runs (`last`).

    The number of runs is bounded by the time range, so an unpartitioned window is safe.
    """
    run_order = Window.orderBy("run")
    preceding_runs = run_order.rowsBetween(Window.unboundedPreceding, -1)
    all_runs = run_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    runs = windows.groupBy("run").agg(F.max("newest").alias("newest"))
    return runs.select(
        "run",
        F.max("newest").over(preceding_runs).alias("seen"),
        F.max("newest").over(all_runs).alias("last"),
    )


def evaluate_lateness_thresholds(
    bookings: DataFrame,
    candidates: Sequence[timedelta] = LATENESS_CANDIDATES,
    trigger_interval: timedelta = timedelta(minutes=5),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the live bookings an append-mode stream would not have emitted, per arrival month and lateness threshold.

    `dropped` bookings arrived after their window closed, and `withheld` bookings are in windows that are still open.
    A longer threshold drops fewer and withholds more. The stream is assumed to run once per `trigger_interval`.
    """
    live_bookings = assign_windows(
        filter_not_null(parse_bookings(bookings.filter(is_live(settings))), "hotel_id"),
        settings,
    )
    with_run = live_bookings.withColumn(
        "run", F.window("arrived_at", format_interval(trigger_interval))["start"]
    )
    windows = with_run.groupBy("run", window_end(settings)).agg(
        F.count("*").alias("bookings"), F.max("event_time").alias("newest")
    )
    windows = store(windows, "arrived-windows")

    def count_bookings_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("bookings")).otherwise(0))

    def evaluate_threshold(lateness: timedelta) -> Column:
        closes_at = F.col("window_end") + F.lit(lateness)
        return F.struct(
            F.lit(lateness // timedelta(seconds=1))
            .cast("bigint")
            .alias("lateness_seconds"),
            F.sum("bookings").alias("bookings"),
            count_bookings_if(closes_at <= F.col("seen")).alias("dropped"),
            count_bookings_if(closes_at > F.col("last")).alias("withheld"),
        )

    return (
        lookup_join(windows, _compute_event_time_progress(windows), "run")
        .groupBy(format_month("run").alias("month"))
        .agg(F.array(*map(evaluate_threshold, candidates)).alias("outcomes"))
        .select("month", F.inline("outcomes"))
    )


def lateness_trade_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live bookings per month that watermark delays from ten minutes to a week would drop or withhold."""
    return evaluate_lateness_thresholds(Tables(spark, data_dir).bookings)
