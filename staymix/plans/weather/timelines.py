"""Per-hotel time series: coverage gaps, cold spells and name history.

Every window here runs over one row per hotel and day, so the date range bounds the partition size regardless of how
many source rows a hotel has.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from staymix.functions.dates import try_parse_date
from staymix.operators.bookings import filter_not_null
from staymix.operators.temperatures import (
    HOTEL_DAY_KEY,
    daily_temperatures,
    hotel_calendar,
)
from staymix.sources.scratch import new_scratch_path
from staymix.sources.tables import Tables, replace_table


def _hotel_day_window() -> WindowSpec:
    return Window.partitionBy("hotel_id").orderBy("day")


def find_gaps(calendar: DataFrame) -> DataFrame:
    """Find each range of days in a `hotel_calendar` with no temperature, between two days that have one."""
    unmatched_count = F.when(F.isnull("avg_tmpr_c"), F.col("check_ins")).otherwise(0)
    known_days = filter_not_null(
        calendar.withColumn(
            "uncovered", F.sum(unmatched_count).over(_hotel_day_window())
        ),
        "avg_tmpr_c",
    )
    previous_day = F.lag("day").over(_hotel_day_window())
    return known_days.select(
        "hotel_id",
        F.date_add(previous_day, 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", previous_day) - 1).alias("days"),
        (F.col("uncovered") - F.lag("uncovered").over(_hotel_day_window())).alias(
            "check_ins"
        ),
    ).filter("days > 0")


def fill_gaps(temperatures: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Linearly interpolate `daily_temperatures` across each gap of at most `max_gap_days` days."""
    span_days = F.datediff("after_day", "before_day")
    gaps = temperatures.select(
        "hotel_id",
        F.col("day").alias("before_day"),
        F.col("avg_tmpr_c").alias("before_c"),
        F.lead("day").over(_hotel_day_window()).alias("after_day"),
        F.lead("avg_tmpr_c").over(_hotel_day_window()).alias("after_c"),
    ).filter(span_days.between(2, max_gap_days + 1))
    estimate = (
        F.col("before_c")
        + (F.col("after_c") - F.col("before_c")) * F.col("step") / span_days
    )
    return gaps.withColumn(
        "step", F.explode(F.sequence(F.lit(1), span_days - 1))
    ).select(
        "hotel_id",
        F.date_add("before_day", "step").alias("day"),
        "before_day",
        "after_day",
        estimate.alias("avg_tmpr_c"),
    )


def find_cold_spells(calendar: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each run of at least `min_days` consecutive days at or below 0 degrees in a `hotel_calendar`."""
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    spell_id = F.unix_date("day") - F.row_number().over(_hotel_day_window())
    return (
        calendar.filter("avg_tmpr_c <= 0")
        .withColumn("spell", spell_id)
        .groupBy("hotel_id", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.min("avg_tmpr_c").alias("lowest_c"),
            F.sum("check_ins").alias("check_ins"),
        )
        .filter(F.col("days") >= min_days)
        .drop("spell")
    )


def build_name_history(weather: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of hotel names. If a day has several names, use the one that sorts first."""
    names = weather.select(
        F.col("id").alias("hotel_id"), try_parse_date("wthr_date").alias("day"), "name"
    )
    daily_names = (
        filter_not_null(names, *names.columns)
        .groupBy(*HOTEL_DAY_KEY)
        .agg(F.min("name").alias("name"))
    )
    name_changed = ~F.col("name").eqNullSafe(F.lag("name").over(_hotel_day_window()))
    numbered = daily_names.withColumns(
        {
            "renamed": name_changed,
            "days_before": F.row_number().over(_hotel_day_window()) - 1,
            "days_in_all": F.count("*").over(Window.partitionBy("hotel_id")),
        }
    )
    cumulative_days = F.coalesce(
        F.lead("days_before").over(_hotel_day_window()), "days_in_all"
    )
    return numbered.filter("renamed").select(
        "hotel_id",
        F.row_number().over(_hotel_day_window()).alias("version"),
        "name",
        F.col("day").alias("valid_from"),
        F.lead("day").over(_hotel_day_window()).alias("valid_to"),
        (cumulative_days - F.col("days_before")).cast("int").alias("days_seen"),
    )


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each hotel's temperature data, with the number of check-ins in each gap."""
    tables = Tables(spark, data_dir)
    return find_gaps(hotel_calendar(tables.bookings, tables.hotel_weather))


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate temperatures for gaps of up to a week, so fewer bookings are dropped for missing weather."""
    return fill_gaps(daily_temperatures(Tables(spark, data_dir).hotel_weather))


def cold_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's cold spells, with the number of check-ins they exclude from the warm-day reports."""
    tables = Tables(spark, data_dir)
    return find_cold_spells(hotel_calendar(tables.bookings, tables.hotel_weather))


def hotel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each hotel's names and validity periods, since the reports split a renamed hotel by name."""
    return replace_table(
        build_name_history(Tables(spark, data_dir).hotel_weather),
        new_scratch_path(spark, "hotel-names"),
    )
