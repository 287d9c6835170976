"""Live feeds that merge each window of live stays with every history window of the same hotel."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.dates import format_timestamp
from staymix.functions.json_lines import is_plain, mark_plain_columns
from staymix.functions.stay_classes import MOST_POPULAR
from staymix.operators.bookings import window_end
from staymix.operators.counts import stay_mix_columns
from staymix.operators.joins import compute_salt_counts
from staymix.operators.merge import merge_by_window
from staymix.operators.stays import WINDOW_KEY, LiveWarmDays, history_windows
from staymix.settings import DEFAULT_SETTINGS, Settings
from staymix.sources.avro import AVRO, read_avro, stream_avro
from staymix.sources.committed import AppendLog
from staymix.sources.replay import Replay, write_landing_files
from staymix.sources.schemas import BOOKING_SCHEMA, counter_fields_ddl
from staymix.sources.scratch import new_scratch_path, spooled, store
from staymix.sources.search import BulkIndexWriter, SearchIndex
from staymix.sources.switched import VersionedFolder
from staymix.sources.tables import Tables
from staymix.streaming.runner import for_each_stateful_batch
from staymix.streaming.windows import count_live_bookings_by_window

DEFAULT_INDEX = "hotel-stays"


def feed_schema(settings: Settings = DEFAULT_SETTINGS) -> str:
    counters = counter_fields_ddl(settings.scheme.counters, "int")
    return f"name string, {counters}, {MOST_POPULAR} string, start string, end string"


def document_schema(settings: Settings = DEFAULT_SETTINGS) -> str:
    return f"doc_id string, {feed_schema(settings)}"


def _window_id() -> Column:
    """Return a short, deterministic id that distinguishes the windows of a hotel."""
    return F.concat_ws(
        "-", F.hex(F.unix_micros("window_start")), F.hex(F.xxhash64("name"))
    ).alias("tag")


class LiveFeeds:
    """Publishes merged windows to a snapshot, console or search sink. History and weather are prepared once and shared.

    Args:
        history: The result of `history_windows`, materialized because every micro-batch reads it.
    """

    def __init__(
        self,
        history: DataFrame,
        weather: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self._spark = history.sparkSession
        self._settings = settings
        self._history = history.select(
            "hotel_id", _window_id(), *settings.scheme.counters
        )
        self._history_strips = store(
            compute_salt_counts(history, "hotel_id"), "history-strips"
        )
        self._warm_days = LiveWarmDays(weather, settings, by_name=True)

    @classmethod
    def from_bookings(
        cls,
        bookings: DataFrame,
        weather: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> "LiveFeeds":
        return cls(
            store(history_windows(bookings, weather, settings), "history"),
            weather,
            settings,
        )

    def run_snapshot(
        self, bookings: DataFrame, checkpoint: str, output_dir: str
    ) -> DataFrame:
        """Overwrite an Avro snapshot with all windows, open or closed, after each micro-batch, and return its rows.

        Late bookings are never dropped and state is never evicted, so this suits backfills, not unbounded streams.
        The previous snapshot stays readable until the next is complete.
        """
        snapshot = VersionedFolder(
            self._spark, output_dir, feed_schema(self._settings), AVRO
        )
        self._run(
            bookings,
            checkpoint,
            "complete",
            lambda _, batch_df: snapshot.replace(batch_df.drop("doc_id")),
        )
        return snapshot.read()

    def run_console(
        self, bookings: DataFrame, checkpoint: str, output_dir: str, shown: int = 20
    ) -> DataFrame:
        """Append closed windows to a log, print the first `shown` rows of each batch, and return the log's rows."""
        log = AppendLog(self._spark, output_dir, feed_schema(self._settings))

        def log_and_show(batch_id: int, batch_df: DataFrame) -> None:
            log.append(batch_id, batch_df.drop("doc_id"))
            print(f"Closed windows, batch {batch_id}")
            log.read([batch_id]).show(shown, truncate=False)

        self._run(bookings, checkpoint, "append", log_and_show)
        return log.read()

    def run_search(
        self, bookings: DataFrame, checkpoint: str, index: SearchIndex
    ) -> DataFrame:
        """Write closed windows to a search index and return the index's documents."""
        self._run(bookings, checkpoint, "append", index.deliver)
        return index.documents()

    def _run(
        self,
        bookings: DataFrame,
        checkpoint: str,
        output_mode: str,
        publish: Callable[[int, DataFrame], None],
    ) -> None:
        def merge_and_publish(batch_id: int, booking_counts: DataFrame) -> None:
            with spooled(
                self._spark, self._warm_days.count_stays(booking_counts, *WINDOW_KEY)
            ) as live_windows:
                publish(batch_id, self._documents(live_windows))

        for_each_stateful_batch(
            count_live_bookings_by_window(bookings, self._settings),
            checkpoint,
            output_mode,
            merge_and_publish,
        )

    def _documents(self, live_windows: DataFrame) -> DataFrame:
        """Build merged documents. `doc_id` combines the live and history window ids, as rows can otherwise be identical."""
        labelled = live_windows.select(
            "hotel_id",
            "name",
            F.concat_ws(":", "hotel_id", _window_id()).alias("live_id"),
            format_timestamp("window_start").alias("start"),
            format_timestamp(window_end(self._settings)).alias("end"),
            *self._settings.scheme.counters,
        )
        doc_id = F.concat_ws(":", "live_id", "history_tag").alias("doc_id")
        matching_history = self._history.join(
            live_windows.select("hotel_id").distinct(), "hotel_id", "semi"
        )
        merged = merge_by_window(labelled, matching_history, self._history_strips)
        documents = merged.select(
            doc_id,
            "name",
            *stay_mix_columns(self._settings.scheme, "int"),
            "start",
            "end",
        )
        plain_label_columns = (
            [MOST_POPULAR] if all(map(is_plain, self._settings.scheme.labels)) else []
        )
        return mark_plain_columns(
            documents, "doc_id", "start", "end", *plain_label_columns
        )


def _replay_single_delivery(
    spark: SparkSession, data_dir: str
) -> tuple[LiveFeeds, DataFrame]:
    tables = Tables(spark, data_dir)
    landing_dir = write_landing_files(tables.bookings)
    feeds = LiveFeeds.from_bookings(read_avro(spark, landing_dir), tables.hotel_weather)
    return feeds, stream_avro(spark, landing_dir, BOOKING_SCHEMA)


def stream_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bookings and return the Avro snapshot of all live windows, merged with history."""
    feeds, bookings = _replay_single_delivery(spark, data_dir)
    return feeds.run_snapshot(
        bookings,
        new_scratch_path(spark, "checkpoint"),
        new_scratch_path(spark, "snapshot"),
    )


def stream_console_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the console feed and return all closed live windows it emits, merged with history."""
    feeds, bookings = _replay_single_delivery(spark, data_dir)
    return feeds.run_console(
        bookings,
        new_scratch_path(spark, "checkpoint"),
        new_scratch_path(spark, "console"),
    )


def stream_search_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search documents for closed live windows, parsed from their bulk request files."""
    feeds, bookings = _replay_single_delivery(spark, data_dir)
    index = BulkIndexWriter(
        spark, new_scratch_path(spark, "search"), DEFAULT_INDEX, document_schema()
    )
    return feeds.run_search(bookings, new_scratch_path(spark, "checkpoint"), index)


def stream_restart(
    spark: SparkSession, data_dir: str, stop_at: str = "2017-01-01"
) -> DataFrame:
    """Summarize the search feed's output before and after a restart from its checkpoint."""
    tables = Tables(spark, data_dir)
    feeds = LiveFeeds.from_bookings(tables.bookings, tables.hotel_weather)
    replay = Replay(
        tables.bookings,
        BOOKING_SCHEMA,
        F.when(F.col("arrived_at") < stop_at, "1").otherwise("2"),
        AVRO,
    )
    index = BulkIndexWriter(
        spark, new_scratch_path(spark, "search"), DEFAULT_INDEX, document_schema()
    )
    checkpoint = new_scratch_path(spark, "checkpoint")

    def run_delivery(run_number: int) -> DataFrame:
        existing_batch_ids = index.requests.batches()
        replay.deliver(str(run_number))
        feeds.run_search(replay.stream(), checkpoint, index)
        new_batch_ids = [
            batch_id
            for batch_id in index.requests.batches()
            if batch_id not in existing_batch_ids
        ]
        return index.documents(new_batch_ids).withColumn("run", F.lit(run_number))

    documents = run_delivery(1).unionByName(run_delivery(2))
    return documents.groupBy("run", "name", "start").agg(
        F.count("*").alias("documents"),
        F.sum(DEFAULT_SETTINGS.scheme.stays()).alias("stays"),
    )
