"""Bounded-state jobs for unbounded streams. Each retains only the rows within its time horizon.

State is passed between micro-batches in a small table. Unlike Spark's built-in streaming deduplication and joins,
this allows partial deduplication before the shuffle and keeps time boundaries exact across restarts.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.functions.dates import (
    to_microseconds,
    try_parse_timestamp,
    time_bucket_index,
)
from staymix.operators.bookings import filter_not_null
from staymix.operators.versions import cancellations
from staymix.session import defaulting, sized_for
from staymix.sources.committed import AppendLog, StateTable
from staymix.sources.replay import Replay, replay_deliveries
from staymix.sources.schemas import (
    BOOKING_CHANGE_SCHEMA,
    BOOKING_CORE_SCHEMA,
    STAMPED_BOOKING_SCHEMA,
)
from staymix.sources.scratch import new_scratch_path, spooled
from staymix.sources.tables import Tables
from staymix.streaming.runner import for_each_stateless_batch

_HOUR = timedelta(hours=1)

# Partial deduplication holds all of a scan task's records in memory, and scans are split before the batch handler runs.
_SMALL_SCAN_OPTIONS = {"spark.sql.files.maxPartitionBytes": "16m"}


class RecentDuplicateFilter:
    """Drops a booking record if a duplicate, whether emitted or dropped, arrived at most `horizon` earlier.

    Duplicates match on every field except `arrived_at`; null equals null and NaN equals NaN. Those with the same
    arrival time count once. Records must be streamed in arrival order; micro-batch boundaries then have no effect.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, horizon: timedelta = _HOUR
    ) -> None:
        self._horizon = horizon
        self._checkpoint = f"{base_dir}/checkpoint"
        self._recent = StateTable(
            spark, f"{base_dir}/recent", STAMPED_BOOKING_SCHEMA.toDDL()
        )
        self._passed = AppendLog(
            spark, f"{base_dir}/records", STAMPED_BOOKING_SCHEMA.toDDL()
        )

    def run(self, bookings: DataFrame) -> None:
        """Deduplicate the `bookings` stream, which must have an `arrived_at` column."""
        with defaulting(bookings.sparkSession, _SMALL_SCAN_OPTIONS):
            for_each_stateless_batch(
                bookings.select(STAMPED_BOOKING_SCHEMA.names),
                self._checkpoint,
                self._filter,
            )

    def _filter(self, batch_id: int, batch_df: DataFrame) -> None:
        dedup_keys = batch_df.drop("arrived_at").columns
        arrived_at = F.col("arrived_at")
        previous_state = self._recent.before(batch_id)
        combined = previous_state.withColumn("is_new", F.lit(False)).unionByName(
            batch_df.withColumn("is_new", F.lit(True))
        )
        distinct = combined.groupBy(*dedup_keys, arrived_at).agg(
            F.bool_and("is_new").alias("is_new")
        )
        previous_arrival = F.lag(arrived_at).over(
            Window.partitionBy(*dedup_keys).orderBy(arrived_at)
        )
        flagged = distinct.withColumn(
            "is_copy",
            F.coalesce(
                previous_arrival >= arrived_at - F.lit(self._horizon), F.lit(False)
            ),
        )
        row_count, max_arrival_micros = combined.select(
            F.count("*"), F.max(F.unix_micros(arrived_at))
        ).first()
        with sized_for(combined.sparkSession, row_count):
            self._passed.append(
                batch_id,
                flagged.filter("is_new AND NOT is_copy").select(batch_df.columns),
            )

        within_horizon = combined.filter(
            F.unix_micros(arrived_at)
            >= (max_arrival_micros or 0) - to_microseconds(self._horizon)
        )
        self._recent.hand_on(
            batch_id,
            within_horizon.groupBy(dedup_keys).agg(
                F.max(arrived_at).alias("arrived_at")
            ),
        )

    def read(self) -> DataFrame:
        return self._passed.read()


class CancellationMonitor:
    """Logs bookings cancelled within `max_gap` of being made, once each. Either event may arrive first.

    The watermark is the minimum of the two streams' latest event times minus `lateness`, truncated to milliseconds.
    Incoming rows at or before the watermark are dropped, and rows that can no longer match are evicted from state.
    """

    _EVENT = "cancels boolean, booking_id bigint, detail bigint, at timestamp"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        max_gap: timedelta = _HOUR,
        lateness: timedelta = _HOUR,
    ) -> None:
        self._spark = spark
        self._within, self._lateness = max_gap, lateness
        self._checkpoint = f"{base_dir}/checkpoint"
        self._open = StateTable(spark, f"{base_dir}/open", self._EVENT)
        schema = """
            booking_id bigint, hotel_id bigint, booked_at timestamp, change_id bigint, cancelled_at timestamp,
            matched_in string
        """
        self._matches = AppendLog(spark, f"{base_dir}/matches", schema)

    def run(self, bookings: DataFrame, changes: DataFrame, run_name: str) -> None:
        """Join bookings to cancellations, tagging matches found during this call with `run_name`."""
        booking_events = bookings.select(
            F.lit(False), "id", "hotel_id", try_parse_timestamp("date_time")
        )
        cancel_events = cancellations(changes).select(
            F.lit(True), "booking_id", "change_id", "changed_at"
        )
        events = filter_not_null(
            booking_events.union(cancel_events).toDF(
                "cancels", "booking_id", "detail", "at"
            ),
            "booking_id",
            "at",
        )
        for_each_stateless_batch(
            events,
            self._checkpoint,
            lambda batch_id, batch_df: self._match(batch_id, batch_df, run_name),
        )

    def _ahead_of_watermark(
        self, df: DataFrame, seen_events: DataFrame, retention: timedelta = timedelta(0)
    ) -> DataFrame:
        """Return rows newer than the watermark of `seen_events` minus `retention`, or all rows if there is no watermark."""
        max_event_times = [
            micros
            for _, micros in seen_events.groupBy("cancels")
            .agg(F.max(F.unix_micros("at")))
            .collect()
        ]
        if len(max_event_times) < 2:
            return df
        watermark = (
            (min(max_event_times) - to_microseconds(self._lateness)) // 1000 * 1000
        )
        return df.filter(F.unix_micros("at") > watermark - to_microseconds(retention))

    def _match(self, batch_id: int, batch_df: DataFrame, run_name: str) -> None:
        previous_state = self._open.before(batch_id)
        on_time_events = self._ahead_of_watermark(batch_df, previous_state).withColumn(
            "is_new", F.lit(True)
        )
        combined = previous_state.withColumn("is_new", F.lit(False)).unionByName(
            on_time_events
        )
        with spooled(
            self._spark,
            combined.groupBy(previous_state.columns).agg(
                F.bool_and("is_new").alias("is_new")
            ),
        ) as events:
            # Join each cancellation only to bookings in the same or the previous time bucket.
            bucketed = events.withColumn("slot", time_bucket_index("at", self._within))
            booking_events = bucketed.filter("NOT cancels").selectExpr(
                "booking_id", "slot", "detail AS hotel_id", "at AS booked_at", "is_new"
            )
            cancel_events = bucketed.filter("cancels").selectExpr(
                "booking_id",
                "explode(array(slot, slot - 1)) AS slot",
                "detail AS change_id",
                "at",
                "is_new AS undoes",
            )
            within_max_gap = F.col("at").between(
                F.col("booked_at"), F.col("booked_at") + F.lit(self._within)
            )
            matches = (
                booking_events.join(cancel_events, ["booking_id", "slot"])
                .filter(within_max_gap)
                .filter("is_new OR undoes")
            )
            output = matches.selectExpr(
                "booking_id", "hotel_id", "booked_at", "change_id", "at AS cancelled_at"
            )
            self._matches.append(
                batch_id, output.withColumn("matched_in", F.lit(run_name))
            )
            self._open.hand_on(
                batch_id,
                self._ahead_of_watermark(events, events, self._within).drop("is_new"),
            )

    def read(self) -> DataFrame:
        return self._matches.read()


def stream_dedup_within_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bookings with bounded state, dropping records re-sent within an hour of their previous occurrence."""
    replay = Replay.by_arrival(
        Tables(spark, data_dir).bookings, STAMPED_BOOKING_SCHEMA, "quarter"
    )
    job = RecentDuplicateFilter(spark, new_scratch_path(spark, "recent-copies"))
    for _ in replay_deliveries(replay):
        job.run(replay.stream())
    return job.read().select(
        "id",
        "date_time",
        "hotel_id",
        "srch_ci",
        "srch_co",
        "srch_children_cnt",
        "arrived_at",
    )


def stream_quick_cancellations_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings cancelled within an hour, detected from monthly deliveries with a one-hour watermark delay."""
    tables = Tables(spark, data_dir)
    bookings = Replay.by_arrival(tables.bookings, BOOKING_CORE_SCHEMA, "month")
    changes = Replay.by_arrival(tables.booking_changes, BOOKING_CHANGE_SCHEMA, "month")
    job = CancellationMonitor(spark, new_scratch_path(spark, "cancellation-watch"))
    for month in replay_deliveries(bookings, changes):
        job.run(bookings.stream(), changes.stream(), month)
    return job.read()
