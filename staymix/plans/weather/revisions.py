"""Apply weather revisions: corrections, late-arriving readings and deletes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.operators.bookings import filter_not_null, parse_bookings
from staymix.operators.joins import lookup_join
from staymix.operators.temperatures import (
    HOTEL_DAY_KEY,
    REVISION_TYPE,
    daily_temperatures,
    ranked_revisions,
    revised_temperature,
    with_revisions,
)
from staymix.sources.committed import KeyedTable
from staymix.sources.scratch import new_scratch_path
from staymix.sources.tables import Tables


class WeatherTable:
    """A table with one temperature per hotel and day, partitioned by month.

    Each row stores its latest revision, including delete tombstones, so a late older revision cannot overwrite it.
    """

    def __init__(self, weather: DataFrame, path: str) -> None:
        schema = (
            f"hotel_id bigint, day date, avg_tmpr_c double, revision {REVISION_TYPE}"
        )
        merge_aggs = {"avg_tmpr_c": F.max, "revision": F.max}
        self._table = KeyedTable(
            weather.sparkSession,
            path,
            schema,
            HOTEL_DAY_KEY,
            F.trunc("day", "month"),
            merge_aggs,
        )
        self._table.start_from(daily_temperatures(weather))

    def apply(self, batch_id: int, revisions: DataFrame) -> None:
        """Merge a batch of revisions into the table as upserts and deletes. Batch IDs increase from 0."""
        self._table.merge(batch_id, ranked_revisions(revisions))

    def read(self) -> DataFrame:
        origin = (
            F.when(F.isnull("revision"), "kept")
            .when(F.isnull("avg_tmpr_c"), "inserted")
            .otherwise("updated")
        )
        rows = self._table.read().select(
            *HOTEL_DAY_KEY,
            revised_temperature().alias("avg_tmpr_c"),
            origin.alias("origin"),
        )
        return filter_not_null(rows, "avg_tmpr_c")


def restate_counts(
    bookings: DataFrame, weather: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Count bookings whose check-in temperature crosses freezing after revisions, per affected hotel and stay class."""

    def is_warm(temperature: Column) -> Column:
        return F.coalesce(temperature > 0, F.lit(False))

    warm_before = F.col("before")
    warm_after = F.col("after")
    warm_days = (
        with_revisions(weather, revisions)
        .select(
            *HOTEL_DAY_KEY,
            is_warm(F.col("avg_tmpr_c")).alias("before"),
            is_warm(revised_temperature()).alias("after"),
        )
        .filter(warm_before | warm_after)
    )
    check_ins = parse_bookings(bookings).select(
        "hotel_id", F.col("check_in").alias("day"), "stay_class"
    )
    return (
        lookup_join(check_ins, warm_days, HOTEL_DAY_KEY)
        .groupBy("hotel_id", "stay_class")
        .agg(
            F.count_if(warm_before).alias("warm_before"),
            F.count_if(warm_after & ~warm_before).alias("gained"),
            F.count_if(warm_before & ~warm_after).alias("lost"),
            F.count_if(warm_after).alias("warm_after"),
        )
        .filter("gained > 0 OR lost > 0")
    )


def weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all revisions into the stored weather table and return it with the origin of each temperature."""
    tables = Tables(spark, data_dir)
    table = WeatherTable(tables.hotel_weather, new_scratch_path(spark, "weather"))
    table.apply(0, tables.weather_revisions)
    return table.read()


def weather_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotels whose warm-day booking counts change once weather revisions are applied."""
    tables = Tables(spark, data_dir)
    return restate_counts(
        tables.bookings, tables.hotel_weather, tables.weather_revisions
    )
