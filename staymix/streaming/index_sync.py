"""Incremental sync of a search index of warm stays per hotel and check-in day. Only changed documents are sent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.numbers import zero_if_null
from staymix.functions.stay_classes import MOST_POPULAR, STAY_CLASSES
from staymix.operators.bookings import filter_not_null
from staymix.operators.temperatures import (
    HOTEL_DAY_KEY,
    REVISION_TYPE,
    daily_temperatures,
    ranked_revisions,
    revised_temperature,
)
from staymix.operators.versions import all_versions
from staymix.sources.committed import KeyedTable
from staymix.sources.replay import Replay, replay_deliveries, format_period
from staymix.sources.schemas import (
    BOOKING_CHANGE_SCHEMA,
    BOOKING_CORE_SCHEMA,
    WEATHER_REVISION_SCHEMA,
    counter_fields_ddl,
)
from staymix.sources.scratch import new_scratch_path, spooled
from staymix.sources.search import BulkChangeWriter
from staymix.sources.tables import Tables
from staymix.streaming.amendments import BookingJournal
from staymix.streaming.runner import for_each_stateless_batch

_COUNTERS = STAY_CLASSES.class_counters
DOCUMENT_SCHEMA = f"hotel_id bigint, check_in date, {counter_fields_ddl(_COUNTERS)}, {MOST_POPULAR} string"


def compute_index_changes(
    existing: DataFrame, updates: DataFrame, floor_c: float
) -> DataFrame:
    """Return the `action` and new content of each changed document. Both inputs must have one row per hotel-day."""
    should_index = (revised_temperature() > floor_c) & (STAY_CLASSES.stays() > 0)
    document = F.when(
        should_index, F.struct(*(zero_if_null(c).alias(c) for c in _COUNTERS))
    )
    prefixed_updates = updates.select(
        *HOTEL_DAY_KEY,
        *(F.col(name).alias(f"added_{name}") for name in [*_COUNTERS, "revision"]),
    )
    updated_columns = {
        c: zero_if_null(c) + zero_if_null(f"added_{c}") for c in _COUNTERS
    }
    updated_columns["revision"] = F.greatest("revision", "added_revision")
    joined = prefixed_updates.join(existing, HOTEL_DAY_KEY, "left").withColumn(
        "old", document
    )
    changed = (
        joined.withColumns(updated_columns)
        .withColumn("new", document)
        .filter("NOT old <=> new")
    )
    action = (
        F.when(F.isnull("old"), "create")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    index_actions = changed.select(
        F.concat_ws(":", *HOTEL_DAY_KEY).alias("doc_id"),
        action.alias("action"),
        *HOTEL_DAY_KEY,
        "new.*",
    )
    return index_actions.withColumnRenamed("day", "check_in").select(
        "*", STAY_CLASSES.most_popular()
    )


class IndexSync:
    """Maintains one document per warm hotel-day with non-cancelled bookings, applying weather revisions and amendments.

    Args:
        weather: The initial weather readings. Only read when the job's directory is first created.
    """

    def __init__(
        self,
        weather: DataFrame,
        base_dir: str,
        index: BulkChangeWriter,
        floor_c: float = 0.0,
    ) -> None:
        self._spark = weather.sparkSession
        self._index, self._floor_c = index, floor_c
        self._checkpoint = f"{base_dir}/checkpoint"
        self._journal = BookingJournal(self._spark, f"{base_dir}/journal")
        schema = f"hotel_id bigint, day date, {counter_fields_ddl(_COUNTERS)}, avg_tmpr_c double, revision {REVISION_TYPE}"
        aggregates = {"avg_tmpr_c": F.max, "revision": F.max}
        self._days = KeyedTable(
            self._spark,
            f"{base_dir}/days",
            schema,
            HOTEL_DAY_KEY,
            F.trunc("day", "month"),
            aggregates,
        )
        self._days.start_from(daily_temperatures(weather), unique=True)

    def run(
        self,
        bookings: DataFrame,
        changes: DataFrame,
        revisions: DataFrame,
        run_name: str,
    ) -> None:
        """Process the three streams, tagging actions with `run_name`. `bookings` must have an `arrived_at` column."""
        events = all_versions(bookings, changes).unionByName(
            ranked_revisions(revisions), allowMissingColumns=True
        )
        for_each_stateless_batch(
            events,
            self._checkpoint,
            lambda batch_id, batch_df: self._sync(batch_id, batch_df, run_name),
        )

    def _sync(self, batch_id: int, batch_df: DataFrame, run_name: str) -> None:
        versions = filter_not_null(batch_df, "id").select("id", "record", "change")
        revisions = filter_not_null(batch_df, "revision")
        with self._journal.absorbing(
            batch_id, versions, "hotel_id", "check_in"
        ) as deltas:
            daily_deltas = deltas.select(
                "hotel_id", F.col("check_in").alias("day"), *_COUNTERS
            )
            latest_revisions = revisions.groupBy(HOTEL_DAY_KEY).agg(
                F.max("revision").alias("revision")
            )
            with spooled(
                self._spark, daily_deltas.join(latest_revisions, HOTEL_DAY_KEY, "full")
            ) as updates:
                changes = compute_index_changes(
                    self._days.read_matching(updates, batch_id), updates, self._floor_c
                )
                self._index.deliver(batch_id, changes, run_name)
                self._days.merge(batch_id, updates, unique=True)

    def read(self) -> DataFrame:
        """Return all actions written so far. The key is parsed from `doc_id` because deletes contain only the id."""
        key_parts = F.split("doc_id", ":")
        hotel_day = key_parts[0].cast("bigint").alias("hotel_id"), key_parts[1].cast(
            "date"
        ).alias("check_in")
        return self._index.actions().select(
            "delivery", *hotel_day, "action", *_COUNTERS, MOST_POPULAR
        )


def search_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly delivery's create, update and delete actions on the index of warm stays per hotel-day."""
    tables = Tables(spark, data_dir)
    replays = (
        Replay.by_arrival(tables.bookings, BOOKING_CORE_SCHEMA, "month"),
        Replay.by_arrival(tables.booking_changes, BOOKING_CHANGE_SCHEMA, "month"),
        Replay(
            tables.weather_revisions,
            WEATHER_REVISION_SCHEMA,
            format_period("revised_at", "month"),
        ),
    )
    base_dir = new_scratch_path(spark, "index-sync")
    job = IndexSync(
        tables.hotel_weather,
        base_dir,
        BulkChangeWriter(spark, f"{base_dir}/requests", "warm-stays", DOCUMENT_SCHEMA),
    )
    for month in replay_deliveries(*replays):
        job.run(*(replay.stream() for replay in replays), month)
    return job.read()
