"""Streaming jobs that handle weather data arriving after the bookings or being revised while the job runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.dates import format_month, period_start, try_parse_date
from staymix.operators.bookings import filter_not_null, is_history, is_live
from staymix.operators.counts import live_counters, sum_columns
from staymix.operators.stays import is_warm, prepare_readings
from staymix.operators.temperatures import (
    HOTEL_DAY_KEY,
    daily_temperatures,
    ranked_revisions,
    revised_temperature,
)
from staymix.settings import DEFAULT_SETTINGS, Settings
from staymix.sources.committed import AppendLog, KeyedTable
from staymix.sources.dated import WeekPartitionedTable
from staymix.sources.replay import Replay, replay_deliveries, format_period
from staymix.sources.schemas import (
    BOOKING_CORE_SCHEMA,
    WEATHER_READING_SCHEMA,
    counter_fields_ddl,
)
from staymix.sources.scratch import new_scratch_path
from staymix.sources.tables import Tables, read_table
from staymix.streaming.runner import for_each_stateless_batch, for_each_stateful_batch


class WeatherStreamJoinCounts:
    """Live stay counts per hotel and check-in day, from booking and weather streams that may arrive in either order.

    Each booking matches every warm reading for its hotel-day, so the stay count is the product of the two counts.
    Storing one row of counts per hotel-day is equivalent to a stream-stream join, without buffering input rows.
    """

    KEY = ("hotel_id", "srch_ci")

    def __init__(
        self, spark: SparkSession, job_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self._settings = settings
        self._counters = settings.scheme.class_counters
        self._checkpoint = f"{job_dir}/checkpoint"
        schema = (
            f"hotel_id bigint, srch_ci string, {counter_fields_ddl(self._counters)}"
        )
        # Each update is a running total that never decreases, so the maximum is the latest value.
        merge_aggs = dict.fromkeys(self._counters, F.max)
        check_in_month = period_start(try_parse_date("srch_ci"), "month")
        self._table = KeyedTable(
            spark, f"{job_dir}/counts", schema, self.KEY, check_in_month, merge_aggs
        )

    def run(self, bookings: DataFrame, weather: DataFrame) -> None:
        counters_df = filter_not_null(
            live_counters(bookings, self._settings), "hotel_id"
        ).select(*self.KEY, *self._counters)
        warm_df = prepare_readings(weather).filter(
            is_warm(self._settings) & ~is_history(self._settings, "wthr_date")
        )
        readings_df = warm_df.selectExpr(
            "hotel_id", "wthr_date AS srch_ci", "1 AS readings"
        )
        combined_df = counters_df.unionByName(readings_df, allowMissingColumns=True)
        counts_df = combined_df.groupBy(*self.KEY).agg(
            *sum_columns([*self._counters, "readings"])
        )
        stays_df = counts_df.select(
            *self.KEY,
            *((F.col(c) * F.col("readings")).alias(c) for c in self._counters),
        )
        for_each_stateful_batch(
            stays_df.filter(self._settings.scheme.stays() > 0),
            self._checkpoint,
            "update",
            self._table.merge,
        )

    def read(self) -> DataFrame:
        return self._table.read().select("*", self._settings.scheme.most_popular())


def count_check_ins_as_of_delivery(
    check_ins: DataFrame, temperatures: DataFrame, revisions: DataFrame, floor_c: float
) -> DataFrame:
    """Count check-ins per delivery `month` and hotel, classified by the revised temperature as of that month."""
    counts_df = check_ins.groupBy("month", *HOTEL_DAY_KEY).count()
    monthly_revisions_df = (
        ranked_revisions(revisions)
        .join(counts_df, HOTEL_DAY_KEY, "semi")
        .groupBy(
            *HOTEL_DAY_KEY, F.trunc("revision.revised_at", "month").alias("issued")
        )
        .agg(F.max("revision").alias("revision"))
    )
    as_of_df = (
        counts_df.join(temperatures, HOTEL_DAY_KEY, "left")
        .join(monthly_revisions_df, HOTEL_DAY_KEY, "left")
        .groupBy("month", *HOTEL_DAY_KEY, "count", "avg_tmpr_c")
        .agg(
            F.max(F.when(F.col("issued") <= F.col("month"), F.col("revision"))).alias(
                "revision"
            )
        )
    )
    return as_of_df.groupBy(format_month("month").alias("delivery"), "hotel_id").agg(
        F.sum("count").alias("bookings"),
        F.sum(
            F.when(revised_temperature().isNotNull(), F.col("count")).otherwise(0)
        ).alias("with_weather"),
        F.sum(
            F.when(revised_temperature() > floor_c, F.col("count")).otherwise(0)
        ).alias("warm"),
    )


class RefreshedWeatherCounts:
    """Booking counts per monthly delivery, using the weather known at the time. Earlier deliveries are never restated.

    Args:
        revisions_path: Path to the Parquet table of weather revisions, which is reloaded for every micro-batch.
    """

    def __init__(
        self,
        weather: DataFrame,
        revisions_path: str,
        job_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self._spark = weather.sparkSession
        self._settings = settings
        self._revisions_path = revisions_path
        self._checkpoint = f"{job_dir}/checkpoint"
        live_temperatures_df = daily_temperatures(weather).filter(
            F.year("day") != int(settings.history_year)
        )
        self._temperatures = WeekPartitionedTable(
            live_temperatures_df, F.col("day"), "temperatures"
        )
        schema = "delivery string, hotel_id bigint, bookings bigint, with_weather bigint, warm bigint"
        self._log = AppendLog(self._spark, f"{job_dir}/deliveries", schema)

    def run(self, bookings: DataFrame) -> None:
        """Process the `bookings` stream, which must have `arrived_at`. Call only after a delivery has fully landed."""
        check_ins = filter_not_null(
            bookings.filter(is_live(self._settings)), "hotel_id"
        ).select(
            F.trunc("arrived_at", "month").alias("month"),
            "hotel_id",
            try_parse_date("srch_ci").alias("day"),
        )
        for_each_stateless_batch(check_ins, self._checkpoint, self._judge)

    def _judge(self, batch_id: int, check_ins: DataFrame) -> None:
        revisions = read_table(self._spark, self._revisions_path)
        temperatures = self._temperatures.beside(check_ins, F.col("day"))
        self._log.append(
            batch_id,
            count_check_ins_as_of_delivery(
                check_ins, temperatures, revisions, self._settings.floor_c
            ),
        )

    def read(self) -> DataFrame:
        return self._log.read()


def stream_await_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live stays per hotel and check-in day, replaying each weather reading in the quarter of its date."""
    tables = Tables(spark, data_dir)
    booking_replay = Replay.by_arrival(tables.bookings, BOOKING_CORE_SCHEMA, "quarter")
    weather_replay = Replay(
        tables.hotel_weather,
        WEATHER_READING_SCHEMA,
        format_period(try_parse_date("wthr_date"), "quarter"),
    )
    job = WeatherStreamJoinCounts(spark, new_scratch_path(spark, "awaited-weather"))
    for _ in replay_deliveries(booking_replay, weather_replay):
        job.run(booking_replay.stream(), weather_replay.stream())
    return job.read()


def stream_weather_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live bookings per monthly delivery and hotel: total, with weather and with warm weather, as of delivery."""
    tables = Tables(spark, data_dir)
    replay = Replay.by_arrival(tables.bookings, BOOKING_CORE_SCHEMA, "month")
    job_dir = new_scratch_path(spark, "refreshed-weather")
    job = RefreshedWeatherCounts(
        tables.hotel_weather, tables.path("weather_revisions"), job_dir
    )
    for _ in replay_deliveries(replay):
        job.run(replay.stream())
    return job.read()
