"""Keyed feeds of closed windows. When the watermark passes a window, it is emitted once and its state is evicted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.stay_classes import MOST_POPULAR
from staymix.operators.bookings import filter_not_null, assign_windows, window_end
from staymix.operators.counts import live_counters, stay_mix_columns
from staymix.operators.merge import merge_by_hotel
from staymix.operators.stays import WINDOW_KEY, LiveWarmDays
from staymix.plans.history.reports import write_baseline
from staymix.settings import DEFAULT_SETTINGS, Settings
from staymix.sources.committed import AppendLog
from staymix.sources.replay import Replay, replay_deliveries
from staymix.sources.schemas import BOOKING_CORE_SCHEMA, counter_fields_ddl
from staymix.sources.scratch import new_scratch_path
from staymix.sources.tables import Tables, stream_table
from staymix.streaming.runner import for_each_stateful_batch
from staymix.streaming.windows import count_live_bookings_by_window


class ClosedWindowCounts:
    """Counts live stays per hotel and window. Bookings that arrive after their window has closed are dropped."""

    KEY = ("hotel_id", "window_start")

    def __init__(
        self, weather: DataFrame, base_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self._settings = settings
        self._checkpoint = f"{base_dir}/checkpoint"
        self._warm_days = LiveWarmDays(weather, settings)
        schema = (
            "hotel_id bigint, window_start timestamp, stays bigint, closed_in string"
        )
        self._log = AppendLog(weather.sparkSession, f"{base_dir}/windows", schema)

    def run(self, bookings: DataFrame, run_name: str) -> None:
        """Process the stream, tagging windows that close during this call with `run_name`."""

        def append_batch(batch_id: int, booking_counts: DataFrame) -> None:
            closed_windows = self._warm_days.count_stays(booking_counts, *self.KEY)
            stay_counts = closed_windows.select(
                *self.KEY, self._settings.scheme.stays().alias("stays")
            )
            self._log.append(
                batch_id, stay_counts.withColumn("closed_in", F.lit(run_name))
            )

        for_each_stateful_batch(
            count_live_bookings_by_window(bookings, self._settings),
            self._checkpoint,
            "append",
            append_batch,
        )

    def read(self) -> DataFrame:
        return self._log.read()

    def corrections(self, bookings: DataFrame) -> DataFrame:
        """Return closed windows whose published count differs from a recount of `bookings`, the full streamed input."""
        booking_counts = assign_windows(
            filter_not_null(live_counters(bookings, self._settings), "hotel_id"),
            self._settings,
        )
        watermark = booking_counts.select(
            F.max("event_time") - F.lit(self._settings.lateness)
        ).scalar()
        recount = self._warm_days.count_stays(booking_counts, *self.KEY).filter(
            window_end(self._settings) <= watermark
        )
        actual = recount.select(
            *self.KEY, self._settings.scheme.stays().alias("actual_stays")
        )
        published = self.read().selectExpr(*self.KEY, "stays AS published_stays")
        return (
            published.join(actual, list(self.KEY), "full")
            .fillna(0)
            .filter("published_stays != actual_stays")
        )


class TotalsFeed:
    """Adds the hotel's history totals to each closed live window. Emits one row per window regardless of history size.

    Args:
        baseline: The materialized history counters per hotel.
    """

    def __init__(
        self,
        baseline: DataFrame,
        weather: DataFrame,
        base_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self._settings = settings
        self._checkpoint = f"{base_dir}/checkpoint"
        self._baseline = baseline.select("hotel_id", *settings.scheme.counters)
        self._warm_days = LiveWarmDays(weather, settings, by_name=True)
        schema = f"""
            hotel_id bigint, name string, window_start timestamp, window_end timestamp,
            {counter_fields_ddl(settings.scheme.counters)}, {MOST_POPULAR} string
        """
        self._log = AppendLog(weather.sparkSession, f"{base_dir}/windows", schema)

    def run(self, bookings: DataFrame) -> None:
        for_each_stateful_batch(
            count_live_bookings_by_window(bookings, self._settings),
            self._checkpoint,
            "append",
            self._append,
        )

    def _append(self, batch_id: int, booking_counts: DataFrame) -> None:
        merged = merge_by_hotel(
            self._warm_days.count_stays(booking_counts, *WINDOW_KEY), self._baseline
        )
        output = merged.select(
            *WINDOW_KEY,
            window_end(self._settings),
            *stay_mix_columns(self._settings.scheme),
        )
        self._log.append(batch_id, output)

    def read(self) -> DataFrame:
        return self._log.read()


def _replay_monthly(spark: SparkSession, tables: Tables) -> ClosedWindowCounts:
    replay = Replay.by_arrival(tables.bookings, BOOKING_CORE_SCHEMA, "month")
    job = ClosedWindowCounts(
        tables.hotel_weather, new_scratch_path(spark, "final-counts")
    )
    for month in replay_deliveries(replay):
        job.run(replay.stream(), month)
    return job


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final window counts from a watermarked monthly replay, with the delivery that closed each window."""
    return _replay_monthly(spark, Tables(spark, data_dir)).read()


def closed_window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected counts for closed windows that were undercounted or never published due to late bookings."""
    tables = Tables(spark, data_dir)
    return _replay_monthly(spark, tables).corrections(tables.bookings)


def history_merge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scalable live feed, which adds each hotel's history totals once to each of its closed windows."""
    tables = Tables(spark, data_dir)
    baseline = write_baseline(
        tables.bookings, tables.hotel_weather, new_scratch_path(spark, "baseline")
    )
    job = TotalsFeed(
        baseline, tables.hotel_weather, new_scratch_path(spark, "totals-feed")
    )
    job.run(stream_table(spark, tables.path("bookings")))
    return job.read()
