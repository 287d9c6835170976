"""Aggregate stay class counts by hotel, temperature, geography and segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.operators.counts import (
    sum_counters,
    booking_counters,
    get_counter_columns,
    stay_mix_columns,
    sum_columns,
)
from staymix.operators.stays import count_stays, warm_days
from staymix.operators.temperatures import HOTEL_DAY_KEY, daily_temperatures
from staymix.sources.tables import Tables

GEOGRAPHY_COLUMNS = ["country", "city", "hotel_id"]
SEGMENT_COLUMNS = ["is_mobile", "is_package", "channel"]


def mix_by_hotel(
    bookings: DataFrame, weather: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Count each hotel's warm stays across all years and left join the hotel's attributes."""
    stay_counts = count_stays(
        booking_counters(bookings), warm_days(weather), "hotel_id"
    )
    return stay_counts.join(
        hotels.withColumnRenamed("id", "hotel_id"), "hotel_id", "left"
    )


def mix_by_temperature(
    bookings: DataFrame, temperatures: DataFrame, band_width_c: int = 5
) -> DataFrame:
    """Compute the stay mix of all bookings per check-in temperature band. Missing temperatures get a null band."""
    daily_counts = sum_counters(
        booking_counters(bookings), "hotel_id", F.col("check_in").alias("day")
    )
    degrees = F.floor("avg_tmpr_c")
    band = F.try_subtract(degrees, F.pmod(degrees, F.lit(band_width_c))).alias(
        "band_from_c"
    )
    return sum_counters(
        daily_counts.join(temperatures, HOTEL_DAY_KEY, "left"), band
    ).select("band_from_c", *stay_mix_columns())


def roll_up_by_geography(hotel_mix: DataFrame) -> DataFrame:
    """Roll up the output of `mix_by_hotel` with city and country subtotals and a grand total."""
    level = F.get(
        F.lit(["hotel", "city", "country", "all"]), F.bit_count(F.grouping_id())
    )
    totals = hotel_mix.rollup(*GEOGRAPHY_COLUMNS).agg(
        level.alias("level"), *sum_columns(get_counter_columns(hotel_mix))
    )
    return totals.select("level", *GEOGRAPHY_COLUMNS, *stay_mix_columns())


def mix_by_segment(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Cube the warm stay mix over the segment columns. `totalled` is the `grouping_id` bitmask of rolled-up columns."""
    segment_counts = count_stays(
        booking_counters(bookings), warm_days(weather), *SEGMENT_COLUMNS
    )
    totals = segment_counts.cube(*SEGMENT_COLUMNS).agg(
        F.grouping_id().cast("int").alias("totalled"),
        *sum_columns(get_counter_columns(segment_counts))
    )
    return totals.select("totalled", *SEGMENT_COLUMNS, *stay_mix_columns())


def stay_mix_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how stay length and family travel vary with check-in temperature, including freezing days."""
    tables = Tables(spark, data_dir)
    return mix_by_temperature(tables.bookings, daily_temperatures(tables.hotel_weather))


def stay_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the warm stay mix by hotel, city and country, with a grand total."""
    tables = Tables(spark, data_dir)
    return roll_up_by_geography(
        mix_by_hotel(tables.bookings, tables.hotel_weather, tables.hotels)
    )


def stay_mix_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the warm stay mix for every combination of device, package and sales channel, with all subtotals."""
    tables = Tables(spark, data_dir)
    return mix_by_segment(tables.bookings, tables.hotel_weather)
