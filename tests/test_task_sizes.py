"""Tests that task count, not task size, scales with row count and that jobs avoid unnecessary shuffles and sorts."""

import uuid
from collections.abc import Callable
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.plans.intake.compaction import compact
from staymix.plans.intake.ingest import ingest
from staymix.plans.intake.quality import profile_columns
from staymix.plans.models.recommendations import recommend_hotels
from staymix.plans.weather.losses import count_recoverable_bookings
from staymix.session import sized_for
from staymix.sources.avro import read_avro
from staymix.sources.committed import KeyedTable
from staymix.sources.replay import write_landing_files, format_period
from staymix.sources.schemas import BOOKING_CHANGE_SCHEMA, WEATHER_REVISION_SCHEMA
from staymix.sources.scratch import store
from staymix.sources.search import BulkChangeWriter
from staymix.sources.tables import replace_table
from staymix.streaming.horizons import RecentDuplicateFilter
from staymix.streaming.index_sync import DOCUMENT_SCHEMA, IndexSync
from tests.support import (
    LandingFolder,
    collect_multiset,
    make_bookings,
    executed_plan,
    make_df,
    make_warm_weather,
)

TASK_ROWS = 200


@pytest.fixture
def session(spark, monkeypatch) -> SparkSession:
    """Create a session that targets `TASK_ROWS` rows per task, with AQE partition coalescing disabled."""
    monkeypatch.setattr("staymix.session.ROWS_PER_TASK", TASK_ROWS)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def tasks(spark) -> int:
    """Return a task count above the session's default parallelism."""
    return 3 * max(spark.sparkContext.defaultParallelism, 8)


@pytest.fixture
def bookings(session, tasks) -> DataFrame:
    """Create `tasks * TASK_ROWS` bookings across ten hotels, each with a unique user ID."""
    ids_df = session.range(tasks * TASK_ROWS, numPartitions=2).selectExpr(
        "id", "int(id) user_id", "id % 10 hotel_id"
    )
    template_df = make_bookings(session, {"arrived_at": datetime(2017, 1, 15)})
    return store(
        ids_df.crossJoin(F.broadcast(template_df.drop(*ids_df.columns))).select(
            template_df.columns
        ),
        "bookings",
    )


def max_stage_tasks(session: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the maximum number of completed tasks in any of its stages."""
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return max(
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )


def test_sized_for_restores_session_config_after_exception(session, tasks):
    original_conf = session.conf.getAll
    with pytest.raises(KeyError), sized_for(session, tasks * TASK_ROWS):
        assert session.conf.get("spark.sql.shuffle.partitions") == str(tasks)
        raise KeyError
    assert session.conf.getAll == original_conf


def test_scoring_task_count_scales_with_recommendations(session, bookings, tasks):
    recommendations = []
    assert (
        max_stage_tasks(
            session,
            lambda: recommendations.extend(recommend_hotels(bookings, 2).collect()),
        )
        >= 2 * tasks
    )
    assert len(recommendations) == 2 * tasks * TASK_ROWS


def test_partitioned_write_does_not_sort_rows(session, tmp_path):
    session.conf.set("spark.sql.files.maxRecordsPerFile", "1")
    replace_table(
        session.range(20, numPartitions=1).withColumn("month", F.col("id") % 2),
        str(tmp_path),
        "month",
    )
    even_mtimes, odd_mtimes = (
        [file.stat().st_mtime_ns for file in tmp_path.glob(f"month={n}/*.parquet")]
        for n in (0, 1)
    )
    assert min(odd_mtimes) < max(even_mtimes)


def test_compaction_task_count_scales_with_rows(session, bookings, tasks, tmp_path):
    landing = write_landing_files(bookings)
    assert (
        max_stage_tasks(
            session, lambda: compact(session, landing, str(tmp_path)).collect()
        )
        >= tasks
    )


def test_column_profiling_task_count_scales_with_rows(session, bookings, tasks):
    profile = []
    assert (
        max_stage_tasks(
            session,
            lambda: profile.extend(
                profile_columns(bookings["id", "arrived_at"]).collect()
            ),
        )
        >= tasks
    )
    assert [row.distinct_count for row in profile] == [tasks * TASK_ROWS]


def test_hotel_lookup_join_does_not_shuffle_bookings(cramped_spark, monkeypatch):
    monkeypatch.setattr("staymix.plans.intake.ingest.replace_table", lambda df, *_: df)
    raw = make_bookings(cramped_spark, {}, {"hotel_id": 5})
    hotels = make_df(cramped_spark, "id bigint", [(1,)])
    accepted, rejected = ingest(raw, hotels, "table", "quarantine")
    assert "hashpartitioning(hotel_id" not in executed_plan(accepted) + executed_plan(
        rejected
    )
    assert collect_multiset(rejected, "hotel_id", "status") == {(5, "unknown_hotel"): 1}


def test_index_sync_merges_stored_rows_only_for_lookups(spark, tmp_path, monkeypatch):
    merged_paths = []
    original_folded = KeyedTable.folded
    monkeypatch.setattr(
        KeyedTable,
        "folded",
        lambda table, df: merged_paths.append(table.path) or original_folded(table, df),
    )
    job = IndexSync(
        make_warm_weather(spark),
        str(tmp_path),
        BulkChangeWriter(spark, str(tmp_path / "out"), "stays", DOCUMENT_SCHEMA),
    )
    job.run(
        LandingFolder(spark, tmp_path / "bookings").receive(
            make_bookings(spark, {}, {}, {"id": 2})
        ),
        LandingFolder(spark, tmp_path / "changes", BOOKING_CHANGE_SCHEMA).stream(),
        LandingFolder(spark, tmp_path / "revisions", WEATHER_REVISION_SCHEMA).stream(),
        "first",
    )
    assert merged_paths == [f"{tmp_path}/journal", f"{tmp_path}/days"]
    assert collect_multiset(job.read(), "action", "cnt_short_stay") == {
        ("create", 2): 1
    }


def test_deduplication_task_count_scales_with_batch_size(
    session, bookings, tasks, tmp_path
):
    job = RecentDuplicateFilter(session, str(tmp_path))
    job.run(LandingFolder(session, tmp_path / "in").receive(bookings))
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("records/*/*.parquet")
    ]
    assert sum(rows_per_file) == tasks * TASK_ROWS
    assert max(rows_per_file) < 1.5 * TASK_ROWS


def test_recoverable_bookings_task_count_scales_with_rows(session, bookings, tasks):
    actual = []
    weather = make_warm_weather(session)
    revisions = make_df(session, WEATHER_REVISION_SCHEMA, [])
    max_tasks = max_stage_tasks(
        session,
        lambda: actual.extend(
            count_recoverable_bookings(bookings, weather, revisions).collect()
        ),
    )
    assert max_tasks >= 3 * tasks
    assert {row.hotel_id for row in actual} == {0, *range(4, 10)}


def test_daily_landing_write_task_count_scales_with_rows(session, bookings, tasks):
    archived_df = store(bookings.repartition(tasks), "bookings")
    landing_df = read_avro(
        session, write_landing_files(archived_df, format_period("arrived_at", "day"))
    )
    rows_per_file = [
        row["count"]
        for row in landing_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == tasks * TASK_ROWS
    assert max(rows_per_file) < 1.5 * TASK_ROWS
