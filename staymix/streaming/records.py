"""Record-level streaming jobs: enrichment, deduplication and stream-stream joins."""

from collections.abc import Callable, Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.dates import (
    format_interval,
    try_parse_date,
    try_parse_timestamp,
    time_bucket_index,
)
from staymix.operators.bookings import filter_not_null, is_history, is_live
from staymix.operators.stays import is_warm
from staymix.operators.versions import cancellations
from staymix.plans.history.facts import describe_stays
from staymix.settings import DEFAULT_SETTINGS, Settings
from staymix.sources.avro import AVRO
from staymix.sources.committed import AppendLog
from staymix.sources.dated import WeekPartitionedTable
from staymix.sources.replay import Replay, replay_deliveries
from staymix.sources.schemas import (
    BOOKING_SCHEMA,
    BOOKING_CHANGE_SCHEMA,
    BOOKING_CORE_SCHEMA,
    WEATHER_READING_SCHEMA,
)
from staymix.sources.scratch import new_scratch_path
from staymix.sources.tables import Tables
from staymix.streaming.runner import (
    append_rows,
    read_appended_rows,
    for_each_stateless_batch,
)


def live_stays(
    bookings: DataFrame, weather: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Enrich live bookings with check-in weather, stay duration and class. Stateless; `bookings` may be a stream."""
    return describe_stays(bookings.filter(is_live(settings)), weather, settings).select(
        "e_id",
        "hotel_id",
        "name",
        "avg_tmpr_c",
        "with_children",
        try_parse_timestamp("date_time").alias("event_time"),
        "stay_duration",
        "customer_preferences",
    )


class LiveFacts:
    """Fact table of `live_stays` rows. Each micro-batch is joined only to the weather for its check-in dates."""

    def __init__(
        self, weather: DataFrame, job_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self._settings = settings
        self._checkpoint = f"{job_dir}/checkpoint"
        warm_df = weather.filter(is_warm(settings) & ~is_history(settings, "wthr_date"))
        self._weather = WeekPartitionedTable(
            warm_df.select(WEATHER_READING_SCHEMA.names),
            try_parse_date("wthr_date"),
            "warm-readings",
        )
        schema = """
            e_id bigint, hotel_id bigint, name string, avg_tmpr_c double, with_children int, event_time timestamp,
            stay_duration int, customer_preferences string
        """
        self._log = AppendLog(weather.sparkSession, f"{job_dir}/stays", schema)

    def run(self, bookings: DataFrame) -> None:
        live_df = bookings.filter(is_live(self._settings))
        projected_df = live_df.select(
            "id", "hotel_id", "date_time", "srch_ci", "srch_co", "srch_children_cnt"
        )
        for_each_stateless_batch(projected_df, self._checkpoint, self._append)

    def _append(self, batch_id: int, bookings: DataFrame) -> None:
        weather = self._weather.beside(bookings, try_parse_date("srch_ci"))
        self._log.append(batch_id, live_stays(bookings, weather, self._settings))

    def read(self) -> DataFrame:
        return self._log.read()


def _deduplicate_map_side(stream: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle.

    Spark's streaming deduplication and joins have no map-side step, so all duplicates of a row go to the one task
    that holds its state. Dropping them early keeps a heavily re-sent record from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.Table.from_batches([batch])
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.cast(batch.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def _row_hash(df: DataFrame) -> Column:
    """Return the SHA-256 digest of each row, with microsecond timestamps and -0.0 normalized to 0.0."""
    normalized_cols = (
        (F.col(name) + 0.0).alias(name) if dtype == "double" else name
        for name, dtype in df.dtypes
    )
    row_json = F.to_json(
        F.struct(*normalized_cols), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
    )
    return F.unhex(F.sha2(row_json, 256))


def first_copies(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, however far apart the duplicates arrive. Nulls compare equal, as do NaNs.

    State is never evicted, so it stores a 32-byte digest of each row instead of the full row.
    """
    hashed_df = _deduplicate_map_side(stream).withColumn(
        "fingerprint", _row_hash(stream)
    )
    return hashed_df.dropDuplicates(["fingerprint"]).drop("fingerprint")


def deduplicate_within_horizon(stream: DataFrame, horizon: timedelta) -> DataFrame:
    """Deduplicate like `first_copies`, with bounded state: a duplicate arriving over `horizon` later may be emitted.

    `stream` must have an `arrived_at` column, which is ignored when comparing rows.
    """
    payload_df = stream.drop("arrived_at")
    hashed_df = _deduplicate_map_side(stream).withColumn(
        "fingerprint", _row_hash(payload_df)
    )
    watermarked_df = hashed_df.withWatermark("arrived_at", format_interval(horizon))
    return watermarked_df.dropDuplicatesWithinWatermark(["fingerprint"]).select(
        payload_df.columns
    )


def quick_cancellations(
    bookings: DataFrame,
    changes: DataFrame,
    max_gap: timedelta = timedelta(hours=1),
    lateness: timedelta | None = None,
) -> DataFrame:
    """Join two streams to find bookings cancelled within `max_gap` of being made. Either side may arrive first.

    The join key includes a time bucket of width `max_gap`, so a cancellation is compared only with records in its
    own bucket and the previous one, even when many records share a booking id.

    If set, `lateness` is the watermark delay: later rows are dropped and old state is evicted. Otherwise, state is
    retained indefinitely.
    """

    def prepare_join_side(df: DataFrame, time_col: str) -> DataFrame:
        deduped_df = _deduplicate_map_side(filter_not_null(df, "booking_id", time_col))
        bucketed_df = deduped_df.withColumn(
            "slot", time_bucket_index(time_col, max_gap)
        )
        return (
            bucketed_df
            if lateness is None
            else bucketed_df.withWatermark(time_col, format_interval(lateness))
        )

    booked_df = bookings.select(
        F.col("id").alias("booking_id"),
        "hotel_id",
        try_parse_timestamp("date_time").alias("booked_at"),
    )
    cancelled_df = cancellations(changes).selectExpr(
        "booking_id", "change_id", "changed_at AS cancelled_at"
    )
    candidate_buckets = F.explode(F.array("slot", F.col("slot") - 1))
    probe_df = (
        prepare_join_side(cancelled_df, "cancelled_at")
        .dropDuplicates()
        .withColumn("slot", candidate_buckets)
    )
    # The final dropDuplicates allows only one watermarked column, so recompute this one to clear its watermark metadata.
    cancelled_at = F.timestamp_micros(F.unix_micros("cancelled_at")).alias(
        "cancelled_at"
    )
    return (
        prepare_join_side(booked_df, "booked_at")
        .join(probe_df, ["booking_id", "slot"])
        .filter(
            F.col("cancelled_at").between(
                F.col("booked_at"), F.col("booked_at") + F.lit(max_gap)
            )
        )
        .select("booking_id", "hotel_id", "booked_at", "change_id", cancelled_at)
        .dropDuplicates()
    )


def _replay_job(
    job: Callable[..., DataFrame], job_dir: str, *replays: Replay
) -> DataFrame:
    """Restart `job` on the replayed streams after each delivery and return all appended rows."""
    stream = job(*(replay.stream() for replay in replays))
    for _ in replay_deliveries(*replays):
        append_rows(stream, job_dir)
    return read_appended_rows(stream, job_dir)


def stream_stay_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of live stays, enriching and classifying bookings as they arrive."""
    tables = Tables(spark, data_dir)
    replay = Replay.by_arrival(tables.bookings, BOOKING_CORE_SCHEMA, "quarter")
    job = LiveFacts(tables.hotel_weather, new_scratch_path(spark, "live-stays"))
    for _ in replay_deliveries(replay):
        job.run(replay.stream())
    return job.read()


def stream_dedup_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the booking stream so that re-sent records do not inflate the counts."""
    replay = Replay.by_arrival(
        Tables(spark, data_dir).bookings, BOOKING_SCHEMA, "quarter", AVRO
    )
    deduped_df = _replay_job(
        first_copies, new_scratch_path(spark, "distinct-bookings"), replay
    )
    return deduped_df.select(
        "id", "date_time", "hotel_id", "srch_ci", "srch_co", "srch_children_cnt"
    )


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the booking and change streams to find bookings cancelled within an hour of being made."""
    tables = Tables(spark, data_dir)
    booking_replay = Replay.by_arrival(tables.bookings, BOOKING_CORE_SCHEMA, "quarter")
    change_replay = Replay.by_arrival(
        tables.booking_changes, BOOKING_CHANGE_SCHEMA, "quarter"
    )
    return _replay_job(
        quick_cancellations,
        new_scratch_path(spark, "quick-cancellations"),
        booking_replay,
        change_replay,
    )
