"""Time-partitioned count tables that accept arbitrarily late bookings.

Counts that are never final could not be evicted from a state store, so the output table holds the state: each
micro-batch is aggregated independently and merged into the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.dates import format_month, period_start
from staymix.functions.stay_classes import STAY_CLASSES
from staymix.operators.bookings import filter_not_null, assign_windows, window_end
from staymix.operators.counts import booking_counters, live_counters, stay_mix_columns
from staymix.operators.ordering import top_n_per_group
from staymix.operators.stays import WINDOW_KEY, LiveWarmDays
from staymix.settings import DEFAULT_SETTINGS, Settings
from staymix.sources.committed import KeyedTable
from staymix.sources.replay import Replay, replay_deliveries
from staymix.sources.schemas import BOOKING_CORE_SCHEMA, counter_fields_ddl
from staymix.sources.scratch import new_scratch_path, spooled
from staymix.sources.tables import Tables
from staymix.streaming.runner import for_each_stateless_batch


class WindowCounts:
    """Live stay counts per hotel, name and window, updated after every micro-batch.

    Args:
        partition_by: Event-time partition granularity, either "day" or "month".
    """

    def __init__(
        self,
        weather: DataFrame,
        job_dir: str,
        partition_by: str,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self._settings = settings
        self._checkpoint = f"{job_dir}/checkpoint"
        self._warm_days = LiveWarmDays(weather, settings, by_name=True)
        self._table = KeyedTable(
            weather.sparkSession,
            f"{job_dir}/counts",
            f"hotel_id bigint, name string, window_start timestamp, {counter_fields_ddl(settings.scheme.counters)}",
            keys=WINDOW_KEY,
            partition=period_start("window_start", partition_by),
        )

    def run(self, bookings: DataFrame) -> None:
        counters_df = assign_windows(
            live_counters(bookings, self._settings), self._settings
        )
        projected_df = counters_df.select(
            "hotel_id", "srch_ci", "window_start", *self._settings.scheme.counters
        )
        for_each_stateless_batch(projected_df, self._checkpoint, self._add)

    def _add(self, batch_id: int, batch_df: DataFrame) -> None:
        self._table.merge(batch_id, self._warm_days.count_stays(batch_df, *WINDOW_KEY))

    def read(self) -> DataFrame:
        mix_cols = stay_mix_columns(self._settings.scheme, "int")
        return self._table.read().select(
            *WINDOW_KEY, window_end(self._settings), *mix_cols
        )


class CheckInCounts:
    """Booking counts per hotel, check-in day and class. Each run reads only new files and updates only affected months."""

    KEY = ("hotel_id", "check_in")

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self._checkpoint = f"{job_dir}/checkpoint"
        schema = f"""
            hotel_id bigint, check_in date, {counter_fields_ddl(STAY_CLASSES.class_counters)},
            first_arrival timestamp, last_arrival timestamp
        """
        merge_aggs = {"first_arrival": F.min, "last_arrival": F.max}
        self._table = KeyedTable(
            spark,
            f"{job_dir}/counts",
            schema,
            self.KEY,
            period_start("check_in", "month"),
            merge_aggs,
        )

    def run(self, bookings: DataFrame) -> None:
        """Merge new records from the `bookings` stream, which must have an `arrived_at` column."""
        counters_df = filter_not_null(booking_counters(bookings), *self.KEY).selectExpr(
            *self.KEY,
            *STAY_CLASSES.class_counters,
            "arrived_at AS first_arrival",
            "arrived_at AS last_arrival",
        )
        for_each_stateless_batch(counters_df, self._checkpoint, self._table.merge)

    def read(self) -> DataFrame:
        return self._table.read().select(
            *self.KEY,
            *STAY_CLASSES.class_counters,
            format_month("first_arrival").alias("first_delivery"),
            format_month("last_arrival").alias("last_delivery"),
        )


class Leaderboard:
    """Top hotels by number of live stays booked each day, published after every micro-batch."""

    def __init__(
        self,
        weather: DataFrame,
        job_dir: str,
        partition_by: str,
        size: int = 10,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self._spark = weather.sparkSession
        self._size = size
        self._settings = settings
        self._checkpoint = f"{job_dir}/checkpoint"
        self._warm_days = LiveWarmDays(weather, settings)
        schema = "day date, hotel_id bigint, cnt_stays bigint"
        keys = ["day", "hotel_id"]
        partition = period_start("day", partition_by)
        self._counts = KeyedTable(
            self._spark, f"{job_dir}/counts", schema, keys, partition
        )
        merge_aggs = {"cnt_stays": F.max, "position": F.max}
        self._board = KeyedTable(
            self._spark,
            f"{job_dir}/board",
            f"{schema}, position int",
            keys,
            partition,
            merge_aggs,
        )

    def run(self, bookings: DataFrame) -> None:
        timestamped_df = filter_not_null(
            live_counters(bookings, self._settings), "event_time"
        )
        counters_df = timestamped_df.selectExpr(
            "date(event_time) AS day", "hotel_id", "srch_ci", "1 AS cnt_stays"
        )
        for_each_stateless_batch(counters_df, self._checkpoint, self._add)

    def _add(self, batch_id: int, batch_df: DataFrame) -> None:
        with spooled(
            self._spark, self._warm_days.count_stays(batch_df, "day", "hotel_id")
        ) as increments_df:
            self._counts.merge(batch_id, increments_df)
            # Counts never decrease, so the only candidates are the previous top hotels and those updated in this batch.
            updated_df = self._counts.read_matching(increments_df, batch_id + 1)
            candidates_df = self._board.folded(
                updated_df.union(
                    self._board.read_beside(increments_df, batch_id).drop("position")
                )
            )
            top_hotels_df = top_n_per_group(
                candidates_df, ["day"], [F.desc("cnt_stays"), "hotel_id"], self._size
            )
            self._board.replace_partitions(batch_id, top_hotels_df)

    def read(self) -> DataFrame:
        return self._board.read().selectExpr(
            "day", "position", "hotel_id", "cnt_stays AS stays"
        )


def stream_stay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bookings and return live stay counts per hotel and 10-second window."""
    tables = Tables(spark, data_dir)
    replay = Replay.by_arrival(tables.bookings, BOOKING_CORE_SCHEMA, "quarter")
    job = WindowCounts(
        tables.hotel_weather,
        new_scratch_path(spark, "window-counts"),
        partition_by="month",
    )
    for _ in replay_deliveries(replay):
        job.run(replay.stream())
    return job.read()


def incremental_checkin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily stay counts per hotel incrementally from monthly deliveries."""
    replay = Replay.by_arrival(
        Tables(spark, data_dir).bookings, BOOKING_CORE_SCHEMA, "month"
    )
    job = CheckInCounts(spark, new_scratch_path(spark, "check-in-counts"))
    for _ in replay_deliveries(replay):
        job.run(replay.stream())
    return job.read()


def stream_top_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bookings and return the final daily leaderboard of hotels by live stay count."""
    tables = Tables(spark, data_dir)
    replay = Replay.by_arrival(tables.bookings, BOOKING_CORE_SCHEMA, "quarter")
    job = Leaderboard(
        tables.hotel_weather,
        new_scratch_path(spark, "leaderboard"),
        partition_by="month",
    )
    for _ in replay_deliveries(replay):
        job.run(replay.stream())
    return job.read()
