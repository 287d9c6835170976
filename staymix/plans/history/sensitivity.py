"""Sensitivity of the history results to the temperature threshold that defines a warm day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.functions.stay_classes import MOST_POPULAR
from staymix.operators.bookings import filter_not_null
from staymix.operators.counts import (
    get_counter_columns,
    history_counters,
    stay_mix_columns,
    sum_columns,
)
from staymix.operators.stays import READING_KEY, count_stays, prepare_readings
from staymix.settings import DEFAULT_SETTINGS, Settings
from staymix.sources.tables import Tables

FLOORS_C = (-10, -5, 5, 10, 15, 20)


def compare_floors(
    bookings: DataFrame,
    weather: DataFrame,
    thresholds_c: Sequence[float] = FLOORS_C,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the historical stay mix for the baseline `settings.floor_c` and each of `thresholds_c` in one pass.

    `hotels` counts the hotels with stays at each threshold. `hotels_changed` counts those whose most popular class
    differs from the baseline, excluding hotels with no baseline class.
    """
    warm_readings = (
        F.struct(
            F.lit(float(threshold)).alias("floor_c"),
            F.count_if(F.col("avg_tmpr_c") > threshold).alias("readings"),
        )
        for threshold in sorted({settings.floor_c, *thresholds_c})
    )
    days = (
        prepare_readings(weather)
        .groupBy(READING_KEY)
        .agg(F.array(*warm_readings).alias("floors"))
    )
    days = days.select(*READING_KEY, F.inline("floors")).filter("readings > 0")
    hotel_totals = count_stays(
        filter_not_null(history_counters(bookings, settings), "event_time"),
        days,
        "hotel_id",
        "floor_c",
    )

    top_class = F.col(MOST_POPULAR)
    baseline_class = F.max(
        F.when(F.col("floor_c") == settings.floor_c, top_class)
    ).over(Window.partitionBy("hotel_id"))
    return (
        hotel_totals.select("*", settings.scheme.most_popular())
        .withColumn("changed", top_class != baseline_class)
        .groupBy("floor_c")
        .agg(
            F.count("*").alias("hotels"),
            F.count_if("changed").alias("hotels_changed"),
            *sum_columns(get_counter_columns(hotel_totals))
        )
        .select(
            "floor_c", "hotels", "hotels_changed", *stay_mix_columns(settings.scheme)
        )
    )


def temperature_floor_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 2016 stay mix per temperature threshold and the number of hotels whose most popular class changes."""
    tables = Tables(spark, data_dir)
    return compare_floors(tables.bookings, tables.hotel_weather)
