"""Destination surge detection and user sessionization for booking streams."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.functions.dates import (
    format_interval,
    to_microseconds,
    period_start,
    time_bucket_index,
)
from staymix.operators.bookings import filter_not_null, is_family, parse_bookings
from staymix.operators.counts import sum_columns
from staymix.operators.joins import lookup_join
from staymix.settings import DEFAULT_SETTINGS
from staymix.sources.committed import AppendLog, StateTable, KeyedTable
from staymix.sources.replay import Replay, replay_deliveries
from staymix.sources.schemas import BOOKING_CORE_SCHEMA
from staymix.sources.scratch import new_scratch_path, spooled
from staymix.sources.tables import Tables, stream_table
from staymix.streaming.runner import for_each_stateless_batch, for_each_stateful_batch

HOUR, QUARTER = 3600, 900

_SESSION_KEY = ["user_id", "session_start", "session_end"]
_SESSION_FIELDS = "user_id int, session_start timestamp, session_end timestamp"
_VISIT_SCHEMA = (
    f"{_SESSION_FIELDS}, hotel_id bigint, bookings bigint, with_children bigint"
)
_CLOSED_SESSION_SCHEMA = (
    f"{_SESSION_FIELDS}, bookings bigint, hotels bigint, with_children bigint"
)


def count_in_sliding_windows(
    bookings_df: DataFrame, lateness: timedelta | None = None
) -> DataFrame:
    """Count bookings per destination in one-hour windows that slide every 15 minutes.

    The four windows starting in the same clock hour share one state row, cutting streaming state to a quarter.
    `lateness` is the watermark delay: state is evicted that long after its last window. If unset, late data is kept.
    """
    events_df = filter_not_null(parse_bookings(bookings_df), "srch_destination_id")
    if lateness is not None:
        events_df = events_df.withWatermark("event_time", format_interval(lateness))
    span_start = F.unix_seconds("span.start")

    def aggregate_window(offset: int) -> Column:
        in_window = F.col("into_span").between(offset, offset + HOUR - 1)
        return F.struct(
            F.timestamp_seconds(span_start + offset).alias("window_start"),
            F.timestamp_seconds(span_start + offset + HOUR).alias("window_end"),
            F.count_if(in_window).alias("bookings"),
            F.count_if(in_window & is_family()).alias("with_children"),
        )

    return (
        events_df.withColumn(
            "span",
            F.window("event_time", f"{2 * HOUR - QUARTER} seconds", f"{HOUR} seconds"),
        )
        .withColumn("into_span", F.unix_seconds("event_time") - span_start)
        .groupBy("srch_destination_id", "span")
        .agg(F.array(*map(aggregate_window, range(0, HOUR, QUARTER))).alias("windows"))
        .select("srch_destination_id", F.inline("windows"))
    )


class SurgeDetector:
    """Maintains a table of the `count_in_sliding_windows` results with at least `least_bookings` bookings."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        partition_by: str,
        least_bookings: int = 10,
        lateness: timedelta | None = None,
    ) -> None:
        self._least_bookings = least_bookings
        self._lateness = lateness
        self._checkpoint = f"{output_dir}/checkpoint"
        self._table = KeyedTable(
            spark,
            f"{output_dir}/surges",
            """
            srch_destination_id int, window_start timestamp, window_end timestamp, bookings bigint, with_children bigint
            """,
            keys=["srch_destination_id", "window_start", "window_end"],
            partition=period_start("window_start", partition_by),
            # Updates are running totals that never decrease, so the maximum is the latest value.
            folds={"bookings": F.max, "with_children": F.max},
        )

    def run(self, bookings_df: DataFrame) -> None:
        surges_df = count_in_sliding_windows(bookings_df, self._lateness).filter(
            F.col("bookings") >= self._least_bookings
        )
        for_each_stateful_batch(
            surges_df, self._checkpoint, "update", self._table.merge
        )

    def read(self) -> DataFrame:
        return self._table.read()


def merge_sessions(visits_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's adjacent or overlapping sessions. Input and output rows are counts per session and hotel.

    Every session lasts at least `gap`, so sessions starting in the same `gap`-sized time bucket always merge. Only the
    buckets are sorted, and their number per user is bounded by the time range, however active the user is.
    """
    bucketed_df = visits_df.withColumn("slot", time_bucket_index("session_start", gap))
    user_window = Window.partitionBy("user_id").orderBy("slot")
    continues_session = F.col("start") <= F.max("end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions_df = (
        bucketed_df.groupBy("user_id", "slot")
        .agg(F.min("session_start").alias("start"), F.max("session_end").alias("end"))
        .withColumn(
            "opening", F.when(continues_session, None).otherwise(F.col("start"))
        )
        .withColumn("session_start", F.max("opening").over(user_window))
        .withColumn(
            "session_end",
            F.max("end").over(Window.partitionBy("user_id", "session_start")),
        )
    )
    sessionized_df = lookup_join(
        bucketed_df.drop("session_start", "session_end"),
        sessions_df,
        ["user_id", "slot"],
    )
    return sessionized_df.groupBy(*_SESSION_KEY, "hotel_id").agg(
        *sum_columns(["bookings", "with_children"])
    )


def log_sessions(
    bookings_df: DataFrame,
    output_dir: str,
    gap: timedelta = timedelta(minutes=30),
    lateness: timedelta = DEFAULT_SETTINGS.lateness,
) -> DataFrame:
    """Append each user session to a log exactly once when it closes, and return all sessions logged so far.

    A session ends after more than `gap` of inactivity. It closes when the watermark (latest event time minus `lateness`,
    at microsecond precision) reaches its end. A booking is dropped as late if its own session would already be closed.

    Spark's built-in session windows would keep all hotels of a continuously active user in one state row. Instead, open
    sessions are persisted between batches in a table with one row per session and hotel, which is distributed over tasks.
    """
    if gap <= timedelta(0) or lateness < timedelta(0):
        raise ValueError("the gap must be positive, and the lateness not negative")
    spark = bookings_df.sparkSession
    session_state = StateTable(spark, f"{output_dir}/open", _VISIT_SCHEMA)
    session_log = AppendLog(spark, f"{output_dir}/sessions", _CLOSED_SESSION_SCHEMA)

    def build_closed_predicate(visits_df: DataFrame) -> Column:
        max_end_micros = visits_df.agg(F.unix_micros(F.max("session_end"))).first()[0]
        if max_end_micros is None:
            return F.lit(False)
        return F.unix_micros("session_end") <= max_end_micros - to_microseconds(
            gap + lateness
        )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        previous_state_df = session_state.before(batch_id)
        on_time_df = batch_df.filter(~build_closed_predicate(previous_state_df))
        with spooled(
            spark, merge_sessions(previous_state_df.unionByName(on_time_df), gap)
        ) as visits_df:
            is_closed = build_closed_predicate(visits_df)
            closed_df = visits_df.filter(is_closed).withColumn(
                "hotels", F.col("hotel_id").isNotNull().cast("int")
            )
            session_log.append(
                batch_id,
                closed_df.groupBy(_SESSION_KEY).agg(
                    *sum_columns(["bookings", "hotels", "with_children"])
                ),
            )
            session_state.hand_on(batch_id, visits_df.filter(~is_closed))

    single_event_sessions_df = filter_not_null(
        parse_bookings(bookings_df), "user_id", "event_time"
    ).select(
        "user_id",
        F.col("event_time").alias("session_start"),
        (F.col("event_time") + F.lit(gap)).alias("session_end"),
        "hotel_id",
        F.lit(1).alias("bookings"),
        F.when(is_family(), 1).otherwise(0).alias("with_children"),
    )
    for_each_stateless_batch(
        single_event_sessions_df, f"{output_dir}/checkpoint", process_batch
    )
    return session_log.read()


def stream_demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bookings and return the one-hour sliding windows in which a destination had at least ten."""
    replay = Replay.by_arrival(
        Tables(spark, data_dir).bookings, BOOKING_CORE_SCHEMA, "quarter"
    )
    job = SurgeDetector(spark, new_scratch_path(spark, "surges"), partition_by="month")
    for _ in replay_deliveries(replay):
        job.run(replay.stream())
    return job.read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bookings and return each user's closed sessions."""
    bookings_df = stream_table(spark, Tables(spark, data_dir).path("bookings"))
    return log_sessions(bookings_df, new_scratch_path(spark, "sessions"))
