"""Streaming jobs that apply amendments and cancellations, which can arrive late, duplicated and out of order."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.stay_classes import STAY_CLASSES
from staymix.operators.bookings import classify_stays, filter_not_null
from staymix.operators.counts import sum_counters, stay_mix_columns, with_counters
from staymix.operators.versions import (
    VERSIONS_SCHEMA,
    all_versions,
    change_versions,
    current_bookings,
    latest_versions,
    record_versions,
)
from staymix.sources.committed import BOOKING_BUCKETS, HOTEL_BUCKETS, BucketSpec
from staymix.sources.replay import Replay, replay_deliveries
from staymix.sources.schemas import (
    BOOKING_CHANGE_SCHEMA,
    BOOKING_CORE_SCHEMA,
    counter_fields_ddl,
)
from staymix.sources.scratch import new_scratch_path, spooled
from staymix.sources.tables import Tables
from staymix.streaming.runner import for_each_stateless_batch

_LATEST_VERSION_AGGREGATES = {"record": F.max, "change": F.max}


class CurrentBookings:
    """A table of the current state of each booking, maintained by upserting changes.

    Each row stores its latest change, so merges are idempotent and independent of delivery order.

    Args:
        bookings: The initial records. Only read when the table is first created.
    """

    def __init__(
        self, bookings: DataFrame, base_dir: str, buckets: BucketSpec = BOOKING_BUCKETS
    ) -> None:
        self._checkpoint = f"{base_dir}/checkpoint"
        self._table = buckets.table(
            bookings.sparkSession,
            f"{base_dir}/bookings",
            VERSIONS_SCHEMA,
            "id",
            _LATEST_VERSION_AGGREGATES,
        )
        self._table.start_from(record_versions(bookings))

    def run(self, changes: DataFrame) -> None:
        for_each_stateless_batch(
            change_versions(changes), self._checkpoint, self._table.merge
        )

    def read(self) -> DataFrame:
        return current_bookings(self._table.read())


def compute_counter_deltas(
    existing: DataFrame, updates: DataFrame, *keys: str
) -> DataFrame:
    """Return the counter deltas per key from applying `updates` to `existing`. Both must have one row per booking.

    For each affected booking, the previous state is retracted and the new state is added.
    """
    previous = existing.toDF("id", "old_record", "old_change")

    def build_entry(sign: int, record: Column, change: Column) -> Column:
        return F.struct(
            F.lit(sign).alias("sign"), record.alias("record"), change.alias("change")
        )

    retraction = build_entry(-1, F.col("old_record"), F.col("old_change"))
    addition = build_entry(
        1, F.greatest("record", "old_record"), F.greatest("change", "old_change")
    )
    entries = current_bookings(
        updates.join(previous, "id", "left").select(
            "id", F.inline(F.array(retraction, addition))
        ),
        "sign",
    )
    counts = with_counters(
        filter_not_null(classify_stays(entries.filter("status != 'cancelled'")), *keys)
    )
    signed_counts = counts.withColumns(
        {counter: F.col(counter) * F.col("sign") for counter in STAY_CLASSES.counters}
    )
    return sum_counters(signed_counts, *keys)


class BookingJournal:
    """Stores the latest record and change per booking. A change that arrives before its booking is buffered here."""

    def __init__(
        self, spark: SparkSession, path: str, buckets: BucketSpec = BOOKING_BUCKETS
    ) -> None:
        self._spark = spark
        self._table = buckets.table(
            spark, path, VERSIONS_SCHEMA, "id", _LATEST_VERSION_AGGREGATES
        )

    @contextmanager
    def absorbing(
        self, batch_id: int, versions: DataFrame, *keys: str
    ) -> Iterator[DataFrame]:
        """Yield a micro-batch's counter deltas, then upsert it on exit. Reads only the id ranges in the batch."""
        with spooled(self._spark, latest_versions(versions)) as updates:
            yield compute_counter_deltas(
                self._table.read_matching(updates, batch_id), updates, *keys
            )
            self._table.merge(batch_id, updates, unique=True)


class NetCounts:
    """Maintains per-hotel counters of non-cancelled bookings from the booking and change streams."""

    def __init__(
        self, spark: SparkSession, base_dir: str, buckets: BucketSpec = BOOKING_BUCKETS
    ) -> None:
        self._checkpoint = f"{base_dir}/checkpoint"
        self._journal = BookingJournal(spark, f"{base_dir}/journal", buckets)
        schema = f"hotel_id bigint, {counter_fields_ddl(STAY_CLASSES.counters)}"
        self._table = HOTEL_BUCKETS.table(
            spark, f"{base_dir}/counts", schema, "hotel_id"
        )

    def run(self, bookings: DataFrame, changes: DataFrame) -> None:
        """Update the counters from both streams. `bookings` must have an `arrived_at` column."""
        for_each_stateless_batch(
            all_versions(bookings, changes), self._checkpoint, self._absorb
        )

    def _absorb(self, batch_id: int, versions: DataFrame) -> None:
        with self._journal.absorbing(batch_id, versions, "hotel_id") as deltas:
            self._table.merge(batch_id, deltas)

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .filter(STAY_CLASSES.stays() > 0)
            .select("hotel_id", *stay_mix_columns())
        )


def booking_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current bookings after merging all amendments and cancellations."""
    tables = Tables(spark, data_dir)
    changes = Replay.by_arrival(
        tables.booking_changes, BOOKING_CHANGE_SCHEMA, "quarter"
    )
    job = CurrentBookings(tables.bookings, new_scratch_path(spark, "current-bookings"))
    for _ in replay_deliveries(changes):
        job.run(changes.stream())
    return job.read()


def stream_net_stay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stay counts per hotel, with amended bookings reclassified and cancelled bookings removed."""
    tables = Tables(spark, data_dir)
    bookings = Replay.by_arrival(tables.bookings, BOOKING_CORE_SCHEMA, "quarter")
    changes = Replay.by_arrival(
        tables.booking_changes, BOOKING_CHANGE_SCHEMA, "quarter"
    )
    job = NetCounts(spark, new_scratch_path(spark, "net-counts"))
    for _ in replay_deliveries(bookings, changes):
        job.run(bookings.stream(), changes.stream())
    return job.read()
