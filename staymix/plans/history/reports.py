"""Stay mix reports for historical warm-weather check-ins, per window or per hotel."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from staymix.operators.counts import stay_mix_columns
from staymix.operators.stays import WINDOW_KEY, history_totals, history_windows
from staymix.settings import DEFAULT_SETTINGS, Settings
from staymix.sources.avro import read_avro
from staymix.sources.replay import write_landing_files
from staymix.sources.scratch import new_scratch_path
from staymix.sources.tables import Tables, replace_table

MILD_DAYS_OF_2017 = Settings(history_year="2017", floor_c=10, window=timedelta(days=1))


def write_report(
    windows: DataFrame, output_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Overwrite the history report with one row per `history_windows` row, omitting the hotel id and window."""
    return replace_table(
        windows.select("name", *stay_mix_columns(settings.scheme, "int")), output_path
    )


def backfill_year(
    bookings: DataFrame, weather: DataFrame, output_path: str, settings: Settings
) -> DataFrame:
    """Overwrite one year partition of the report, including its key columns. Other partitions are unchanged."""
    report = history_windows(bookings, weather, settings).select(
        *WINDOW_KEY, *stay_mix_columns(settings.scheme, "int")
    )
    return replace_table(report, f"{output_path}/year={settings.history_year}")


def write_baseline(
    bookings: DataFrame,
    weather: DataFrame,
    output_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite the table of history counters per hotel, so live jobs do not have to recompute them."""
    baseline = history_totals(bookings, weather, settings).select(
        "hotel_id", *stay_mix_columns(settings.scheme)
    )
    return replace_table(baseline, output_path)


def batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Avro bookings and write the 2016 warm-weather stay mix per hotel and 10-second window to Parquet."""
    tables = Tables(spark, data_dir)
    bookings = read_avro(spark, write_landing_files(tables.bookings))
    return write_report(
        history_windows(bookings, tables.hotel_weather),
        new_scratch_path(spark, "report"),
    )


def configured_report(
    spark: SparkSession, data_dir: str, settings: Settings = MILD_DAYS_OF_2017
) -> DataFrame:
    """Build the history report, including key columns, for a custom year, temperature threshold and window duration."""
    tables = Tables(spark, data_dir)
    return backfill_year(
        tables.bookings,
        tables.hotel_weather,
        new_scratch_path(spark, "report"),
        settings,
    )


def history_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the stay mix of 2016 warm-weather check-ins, with one row per hotel."""
    tables = Tables(spark, data_dir)
    return write_baseline(
        tables.bookings, tables.hotel_weather, new_scratch_path(spark, "baseline")
    )
