"""Tests for streaming jobs across micro-batches: output timing, dropped records and failure recovery."""

import gzip
import json
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from staymix import Settings
from staymix.operators.stays import history_totals
from staymix.plans.weather.revisions import WeatherTable
from staymix.sources.committed import BucketSpec, KeyedTable
from staymix.sources.schemas import (
    BOOKING_CHANGE_SCHEMA,
    WEATHER_READING_SCHEMA,
    WEATHER_REVISION_SCHEMA,
)
from staymix.sources.search import BulkChangeWriter, BulkIndexWriter
from staymix.streaming.activity import SurgeDetector, log_sessions
from staymix.streaming.amendments import CurrentBookings, NetCounts
from staymix.streaming.closed_windows import ClosedWindowCounts, TotalsFeed
from staymix.streaming.feeds import LiveFeeds, document_schema
from staymix.streaming.horizons import CancellationMonitor, RecentDuplicateFilter
from staymix.streaming.hotel_totals import LeadingClassMonitor, RunningTotals
from staymix.streaming.index_sync import DOCUMENT_SCHEMA, IndexSync
from staymix.streaming.live_counts import CheckInCounts, Leaderboard, WindowCounts
from staymix.streaming.live_weather import (
    WeatherStreamJoinCounts,
    RefreshedWeatherCounts,
)
from staymix.streaming.records import (
    LiveFacts,
    first_copies,
    deduplicate_within_horizon,
    live_stays,
    quick_cancellations,
)
from staymix.streaming.runner import append_rows, read_appended_rows
from tests.support import (
    HISTORY_STAY_DATES,
    LandingFolder,
    assert_same_rows,
    collect_multiset,
    make_bookings,
    delete_last_commit,
    make_df,
    make_warm_weather,
)

JANUARY = datetime(2017, 1, 15)
FEBRUARY = datetime(2017, 2, 15)
REVISION_SCHEMA = "revision_id bigint, id bigint, wthr_date string, avg_tmpr_c double, revised_at timestamp"


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "bookings")


@pytest.fixture(scope="module")
def feeds(spark):
    """Build feeds in which hotel 1 has two historical windows with identical counts."""
    history = make_bookings(
        spark, HISTORY_STAY_DATES, HISTORY_STAY_DATES | {"date_time": "2016-03-03"}
    )
    return LiveFeeds.from_bookings(history, make_warm_weather(spark))


def make_bookings_at(spark, *times):
    return make_bookings(
        spark, *({"date_time": f"2017-01-01 {time}", "user_id": 1} for time in times)
    )


def count_state_rows(spark, folder, **options):
    return spark.read.load(
        str(folder / "checkpoint"), format="statestore", **options
    ).count()


def running_totals(spark, folder):
    baseline = history_totals(
        make_bookings(spark, HISTORY_STAY_DATES), make_warm_weather(spark)
    )
    return RunningTotals(baseline, make_warm_weather(spark), folder)


def test_window_closes_when_watermark_reaches_its_end_and_drops_late_rows(
    spark, landing, tmp_path
):
    job = ClosedWindowCounts(make_warm_weather(spark), str(tmp_path))
    job.run(
        landing.receive(
            make_bookings_at(spark, "00:00:01", "00:59:55", "01:00:00", "02:00:00")
        ),
        "first",
    )
    job.run(
        landing.receive(make_bookings_at(spark, "00:00:02", "00:30:00", "01:00:05")),
        "second",
    )
    without_weather = make_bookings(
        spark, {"date_time": "2017-01-01 02:00:10", "hotel_id": 99}
    )
    job.run(landing.receive(without_weather), "third")
    assert collect_multiset(
        job.read(), "date_format(window_start, 'HH:mm:ss')", "stays", "closed_in"
    ) == Counter(
        [("00:00:00", 1, "first"), ("00:59:50", 1, "first"), ("01:00:00", 2, "third")]
    )


def test_streaming_windows_of_any_duration_align_to_unix_epoch(
    spark, landing, tmp_path
):
    job = ClosedWindowCounts(
        make_warm_weather(spark),
        str(tmp_path),
        Settings(window=timedelta(seconds=11), lateness=timedelta(0)),
    )
    times = ["1969-12-31 23:59:59", "1970-01-01 00:00:12", "2017-01-01"]
    job.run(
        landing.receive(make_bookings(spark, *({"date_time": time} for time in times))),
        "only",
    )
    assert collect_multiset(job.read(), "unix_seconds(window_start)") == {
        (-11,): 1,
        (11,): 1,
    }


def test_snapshot_includes_open_windows_and_late_bookings(
    spark, feeds, landing, tmp_path
):
    def collect_snapshot(stream):
        snapshot_df = feeds.run_snapshot(
            stream, str(tmp_path / "checkpoint"), str(tmp_path / "snapshot")
        )
        return collect_multiset(
            snapshot_df, "start", "cnt_short_stay", "cnt_standard_stay"
        )

    early = "2017-01-01T00:00:00.000+0000"
    late = "2017-01-01T09:00:00.000+0000"
    assert collect_snapshot(
        landing.receive(make_bookings_at(spark, "00:00:01", "09:00:00"))
    ) == {(early, 1, 1): 2, (late, 1, 1): 2}
    assert collect_snapshot(landing.receive(make_bookings_at(spark, "00:00:02"))) == {
        (early, 2, 1): 2,
        (late, 1, 1): 2,
    }
    delete_last_commit(tmp_path / "checkpoint")
    assert collect_snapshot(landing.stream()) == {(early, 2, 1): 2, (late, 1, 1): 2}


def test_console_feed_prints_untruncated_values_and_logs_all_rows(
    spark, feeds, landing, tmp_path, capsys
):
    stream = landing.receive(make_bookings_at(spark, "00:00:01", "09:00:00"))
    log = feeds.run_console(
        stream, str(tmp_path / "checkpoint"), str(tmp_path / "log"), shown=1
    )
    assert capsys.readouterr().out.count("2017-01-01T00:00:10.000+0000") == 1
    assert log.count() == 2


def test_search_feed_recovers_from_crash_without_data_loss_or_duplicates(
    spark, feeds, landing, tmp_path
):
    class FailingIndexWriter(BulkIndexWriter):
        def deliver(self, batch_id, documents):
            super().deliver(batch_id, documents)
            raise OSError("connection lost")

    writer_args = (spark, str(tmp_path / "index"), "stays", document_schema())
    checkpoint = str(tmp_path / "checkpoint")
    with pytest.raises(StreamingQueryException, match="connection lost"):
        feeds.run_search(
            landing.receive(make_bookings_at(spark, "00:00:01", "09:00:00")),
            checkpoint,
            FailingIndexWriter(*writer_args),
        )
    assert not spark.streams.active

    documents = feeds.run_search(
        landing.receive(make_bookings_at(spark, "09:00:01", "12:00:00")),
        checkpoint,
        BulkIndexWriter(*writer_args),
    )
    assert collect_multiset(documents, "substr(start, 12, 8)", "cnt_short_stay") == {
        ("00:00:00", 1): 2,
        ("09:00:00", 2): 2,
    }
    assert len(collect_multiset(documents, "doc_id")) == 4

    fresh_index = BulkIndexWriter(
        spark, str(tmp_path / "fresh"), "stays", document_schema()
    )
    assert_same_rows(
        feeds.run_search(landing.stream(), str(tmp_path / "again"), fresh_index),
        documents,
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_search_documents_match_console_rows_and_have_unique_ids(results, tables):
    documents = results.table("stream_search_feed", tables)
    assert len(documents["doc_id"].unique()) == documents.num_rows
    assert_same_rows(
        documents.drop_columns("doc_id"), results.table("stream_console_feed", tables)
    )


@pytest.mark.parametrize(
    ("make_job", "column"),
    [
        (
            lambda spark, folder: WindowCounts(make_warm_weather(spark), folder, "day"),
            "cnt_short_stay",
        ),
        (
            lambda spark, folder: Leaderboard(make_warm_weather(spark), folder, "day"),
            "stays",
        ),
        (CheckInCounts, "cnt_short_stay"),
        (running_totals, "live_stays"),
    ],
    ids=["windows", "leaderboard", "check-ins", "totals"],
)
def test_micro_batch_replay_is_idempotent(spark, landing, tmp_path, make_job, column):
    make_job(spark, str(tmp_path)).run(landing.receive(make_bookings(spark, {}, {})))
    delete_last_commit(tmp_path / "checkpoint")
    restarted_job = make_job(spark, str(tmp_path))
    restarted_job.run(landing.receive(make_bookings(spark, {})))
    assert collect_multiset(restarted_job.read(), column) == {(3,): 1}


def test_late_bookings_update_leaderboard_ranking(spark, landing, tmp_path):
    job = Leaderboard(make_warm_weather(spark), str(tmp_path), "day", size=1)
    job.run(
        landing.receive(
            make_bookings(
                spark, {"hotel_id": 1}, {"hotel_id": 3, "date_time": "2017-03-01"}
            )
        )
    )
    job.run(landing.receive(make_bookings(spark, {"hotel_id": 2}, {"hotel_id": 2})))
    assert collect_multiset(job.read(), "string(day)", "hotel_id") == Counter(
        [("2017-01-01", 2), ("2017-03-01", 3)]
    )


def test_leading_class_change_survives_crash_between_event_and_totals_commits(
    spark, landing, tmp_path
):
    totals = running_totals(spark, str(tmp_path))
    job = LeadingClassMonitor(spark, totals, str(tmp_path / "events"))
    job.run(landing.receive(make_bookings(spark, {"arrived_at": JANUARY})))
    delete_last_commit(tmp_path / "checkpoint")
    (tmp_path / "totals" / "batch=0" / "_SUCCESS").unlink()
    job.run(landing.receive(make_bookings(spark, {"arrived_at": FEBRUARY})))
    assert collect_multiset(job.read()) == {
        (1, "2017-01", "Standard stay", "Short stay", 2): 1
    }
    assert collect_multiset(totals.read(), "history_stays", "live_stays") == {(1, 2): 1}


def test_change_is_buffered_until_booking_arrives_and_stale_change_is_ignored(
    spark, landing, tmp_path
):
    changes = LandingFolder(spark, tmp_path / "changes", BOOKING_CHANGE_SCHEMA)
    job = NetCounts(spark, str(tmp_path))

    def apply_change(change_id, change_type, changed_at):
        change = make_df(
            spark,
            BOOKING_CHANGE_SCHEMA,
            [(change_id, 1, change_type, changed_at, "2017-01-05", "2017-01-25", 0)],
        )
        job.run(landing.stream(), changes.receive(change))
        return collect_multiset(
            job.read(), "cnt_short_stay", "cnt_long_stay", "cnt_with_children"
        )

    assert apply_change(5, "amend", FEBRUARY) == {}
    landing.receive(make_bookings(spark, {"arrived_at": JANUARY}))
    assert apply_change(6, "cancel", JANUARY) == {(0, 1, 0): 1}
    delete_last_commit(tmp_path / "checkpoint")
    assert apply_change(7, "cancel", FEBRUARY) == {}


def test_booking_is_counted_after_matching_weather_arrives(spark, landing, tmp_path):
    weather = LandingFolder(spark, tmp_path / "weather", WEATHER_READING_SCHEMA)
    job = WeatherStreamJoinCounts(spark, str(tmp_path))
    job.run(landing.receive(make_bookings(spark, {}, {})), weather.stream())
    assert job.read().isEmpty()
    job.run(landing.stream(), weather.receive(make_warm_weather(spark)))
    assert collect_multiset(job.read(), "hotel_id", "cnt_short_stay") == {(1, 2): 1}


def test_weather_revision_applies_only_to_later_batches(spark, landing, tmp_path):
    revisions_path = str(tmp_path / "revisions")
    make_df(spark, REVISION_SCHEMA, []).write.parquet(revisions_path)
    job = RefreshedWeatherCounts(
        make_warm_weather(spark), revisions_path, str(tmp_path)
    )
    job.run(landing.receive(make_bookings(spark, {"arrived_at": JANUARY})))
    make_df(spark, REVISION_SCHEMA, [(1, 1, "2017-1-5", -3.0, FEBRUARY)]).write.parquet(
        revisions_path, mode="append"
    )
    job.run(landing.receive(make_bookings(spark, {"arrived_at": FEBRUARY})))
    assert collect_multiset(job.read(), "delivery", "with_weather", "warm") == Counter(
        [("2017-01", 1, 1), ("2017-02", 1, 0)]
    )


def test_stale_revision_does_not_restore_deleted_reading(spark, tmp_path):
    table = WeatherTable(
        make_df(spark, WEATHER_READING_SCHEMA, [(1, "Inn", "2017-01-05", 4.0)]),
        str(tmp_path),
    )
    newer = make_df(
        spark,
        REVISION_SCHEMA,
        [(1, 1, "2017-01-05", None, FEBRUARY), (2, 1, "2017-01-06", 7.0, FEBRUARY)],
    )
    older = make_df(spark, REVISION_SCHEMA, [(3, 1, "2017-01-05", 9.0, JANUARY)])
    for batch_id, revisions in enumerate([newer, older, newer]):
        table.apply(batch_id, revisions)
        assert collect_multiset(
            table.read(), "string(day)", "avg_tmpr_c", "origin"
        ) == {("2017-01-06", 7.0, "inserted"): 1}


def test_deduplication_drops_only_exact_duplicates_after_restart(
    spark, landing, tmp_path
):
    near_duplicates = [
        {"channel": 1},
        {"is_package": 1},
        {"srch_co": ""},
        {"srch_co": None},
        {"arrived_at": JANUARY},
        {"arrived_at": JANUARY + timedelta(microseconds=1)},
        {"orig_destination_distance": float("nan")},
    ]
    for batch in (near_duplicates[::2], near_duplicates * 2):
        stream = first_copies(landing.receive(make_bookings(spark, *batch)))
        append_rows(stream, str(tmp_path))
    assert_same_rows(
        read_appended_rows(stream, str(tmp_path)),
        make_bookings(spark, *near_duplicates),
    )


def test_booking_exactly_at_gap_boundary_extends_checkpointed_session(
    spark, landing, tmp_path
):
    assert log_sessions(
        landing.receive(make_bookings_at(spark, "00:00:00", "01:00:01")), str(tmp_path)
    ).isEmpty()
    sessions = log_sessions(
        landing.receive(make_bookings_at(spark, "00:30:00", "09:00:00")), str(tmp_path)
    )
    assert collect_multiset(
        sessions, "date_format(session_end, 'HH:mm:ss')", "bookings"
    ) == {("01:00:00", 2): 1, ("01:30:01", 1): 1}


def test_session_counts_distinct_hotels_across_batches_and_replays(
    spark, landing, tmp_path
):
    late_booking = ("00:25", 4)
    for batch in (
        [("00:00", 1), ("00:50", 2), ("00:55", None)],
        [("00:25", 2), ("01:20", 1), ("01:20", 3), ("09:00", 1)],
        [late_booking, ("07:31", 1), ("12:00", 1)],
    ):
        rows = (
            {"user_id": 1, "date_time": f"2017-01-01 {time}:00", "hotel_id": hotel_id}
            for time, hotel_id in batch
        )
        sessions = log_sessions(
            landing.receive(make_bookings(spark, *rows)), str(tmp_path)
        )
        delete_last_commit(tmp_path / "checkpoint")
    bounds = (
        f"date_format({bound}, 'HH:mm')" for bound in ("session_start", "session_end")
    )
    expected = [
        ("00:00", "01:50", 6, 3),
        ("07:31", "08:01", 1, 1),
        ("09:00", "09:30", 1, 1),
    ]
    assert collect_multiset(sessions, *bounds, "bookings", "hotels") == Counter(
        expected
    )


def test_stateful_stream_uses_rocksdb_state_store(spark, landing, tmp_path):
    SurgeDetector(spark, str(tmp_path), "day").run(
        landing.receive(make_bookings_at(spark, "00:00:00"))
    )
    offset_metadata = json.loads(
        (tmp_path / "checkpoint" / "offsets" / "0").read_text().splitlines()[1]
    )
    assert (
        "RocksDB"
        in offset_metadata["conf"]["spark.sql.streaming.stateStore.providerClass"]
    )


def test_deduplication_state_expires_after_horizon(spark, landing, tmp_path):
    for booking_id, days in [(1, 0), (1, 1), (2, 30), (1, 31)]:
        input_stream = landing.receive(
            make_bookings(
                spark, {"id": booking_id, "arrived_at": JANUARY + timedelta(days)}
            )
        )
        stream = deduplicate_within_horizon(input_stream, timedelta(days=7))
        append_rows(stream, str(tmp_path))
    assert collect_multiset(read_appended_rows(stream, str(tmp_path)), "id") == {
        (1,): 2,
        (2,): 1,
    }


def test_watermark_evicts_cancellation_join_state(spark, landing, tmp_path):
    changes = LandingFolder(spark, tmp_path / "changes", BOOKING_CHANGE_SCHEMA)
    for booking_id, booked_at in enumerate([JANUARY, FEBRUARY]):
        landing.receive(
            make_bookings(spark, *[{"id": booking_id, "date_time": str(booked_at)}] * 2)
        )
        changes.receive(
            make_df(
                spark,
                BOOKING_CHANGE_SCHEMA,
                [(booking_id, booking_id, "cancel", booked_at + timedelta(hours=1))],
            )
        )
        stream = quick_cancellations(
            landing.stream(), changes.stream(), lateness=timedelta(days=1)
        )
        append_rows(stream, str(tmp_path))
    assert collect_multiset(
        read_appended_rows(stream, str(tmp_path)), "booking_id"
    ) == {(0,): 1, (1,): 1}
    assert count_state_rows(spark, tmp_path, operatorId=1, joinSide="left") == 1


def test_watermark_evicts_surge_detector_state(spark, landing, tmp_path):
    job = SurgeDetector(
        spark, str(tmp_path), "day", least_bookings=2, lateness=timedelta(days=1)
    )
    for times in ([JANUARY, JANUARY, FEBRUARY], [JANUARY] * 3):
        job.run(
            landing.receive(
                make_bookings(
                    spark,
                    *({"srch_destination_id": 1, "date_time": str(t)} for t in times),
                )
            )
        )
    assert collect_multiset(job.read(), "bookings") == {(2,): 4}
    assert count_state_rows(spark, tmp_path) == 2


@pytest.mark.parametrize(
    ("latest", "closed"),
    [("01:30:00.000500", 1), ("01:30:00.000300", 1), ("01:30:00.000299", 0)],
)
def test_session_closes_with_microsecond_precision(
    spark, landing, tmp_path, latest, closed
):
    rows = (
        {"user_id": user_id, "date_time": f"2017-01-01 {time}"}
        for user_id, time in enumerate(["00:00:00.000300", latest])
    )
    assert (
        log_sessions(
            landing.receive(make_bookings(spark, *rows)), str(tmp_path)
        ).count()
        == closed
    )


def test_merging_change_batch_is_idempotent(spark, tmp_path):
    changes = LandingFolder(spark, tmp_path / "changes", BOOKING_CHANGE_SCHEMA)
    bookings = make_bookings(spark, {}, {"id": 2})
    batch = [(7, 1, "amend", JANUARY, "2017-01-07", None, 0), (8, 9, "cancel", JANUARY)]
    expected = [
        (1, 1, "amended", "2017-01-07", None, 0, 7),
        (2, 1, "booked", "2017-01-05", "2017-01-06", 1, None),
    ]
    for _ in range(2):
        job = CurrentBookings(bookings, str(tmp_path))
        job.run(changes.receive(make_df(spark, BOOKING_CHANGE_SCHEMA, batch)))
        assert collect_multiset(job.read()) == Counter(expected)
        delete_last_commit(tmp_path / "checkpoint")


def test_totals_feed_appends_each_closed_window_once(spark, landing, tmp_path):
    baseline = history_totals(
        make_bookings(spark, HISTORY_STAY_DATES), make_warm_weather(spark)
    )
    for times in (["00:00:01", "09:00:00"], ["09:00:01", "12:00:00"]):
        job = TotalsFeed(baseline, make_warm_weather(spark), str(tmp_path))
        job.run(landing.receive(make_bookings_at(spark, *times)))
        delete_last_commit(tmp_path / "checkpoint")
    assert collect_multiset(
        job.read(), "hour(window_start)", "cnt_short_stay", "cnt_standard_stay"
    ) == {(0, 1, 1): 1, (9, 2, 1): 1}


def test_live_facts_match_plain_stream_join_after_replay(spark, landing, tmp_path):
    for booking_id in (1, 2):
        job = LiveFacts(make_warm_weather(spark), str(tmp_path))
        job.run(
            landing.receive(
                make_bookings(
                    spark, {"id": booking_id}, HISTORY_STAY_DATES, {"hotel_id": 9}
                )
            )
        )
        delete_last_commit(tmp_path / "checkpoint")
    assert collect_multiset(job.read(), "e_id", "name", "stay_duration") == {
        (1, "Inn 1", 1): 1,
        (2, "Inn 1", 1): 1,
    }
    joined = live_stays(landing.stream(), make_warm_weather(spark))
    append_rows(joined, str(tmp_path / "plain"))
    assert_same_rows(read_appended_rows(joined, str(tmp_path / "plain")), job.read())


def test_net_counts_prune_partitions_by_booking_id_range(
    spark, landing, tmp_path, monkeypatch
):
    changes = LandingFolder(spark, tmp_path / "changes", BOOKING_CHANGE_SCHEMA)
    job = NetCounts(spark, str(tmp_path), BucketSpec(count=64, span=10))
    scanned_dfs = []
    original_read = KeyedTable.read_matching
    job.run(
        landing.receive(
            make_bookings(spark, *({"id": booking_id} for booking_id in range(200)))
        ),
        changes.stream(),
    )
    monkeypatch.setattr(
        KeyedTable,
        "read_matching",
        lambda *args: scanned_dfs.append(df := original_read(*args)) or df,
    )
    job.run(
        landing.stream(),
        changes.receive(
            make_df(spark, BOOKING_CHANGE_SCHEMA, [(1, 195, "cancel", JANUARY)])
        ),
    )
    assert [
        file.split("/")[-2]
        for df in scanned_dfs
        for file in df.inputFiles()
        if "/journal/" in file
    ] == ["part=19"]
    assert collect_multiset(job.read(), "cnt_short_stay") == {(199,): 1}


def test_duplicates_refresh_state_ttl_across_restarts_until_expiry(
    spark, landing, tmp_path
):
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    first_batch = [(booking_id, timedelta(0)) for booking_id in (1, 1, 2)]
    for batch in (
        first_batch,
        [(1, hour)],
        [(1, 2 * hour), (1, 3 * hour + microsecond)],
    ):
        job = RecentDuplicateFilter(spark, str(tmp_path))
        job.run(
            landing.receive(
                make_bookings(
                    spark,
                    *({"id": n, "arrived_at": JANUARY + delay} for n, delay in batch),
                )
            )
        )
        delete_last_commit(tmp_path / "checkpoint")
    assert collect_multiset(job.read(), "id", "hour(arrived_at)") == Counter(
        [(1, 0), (2, 0), (1, 3)]
    )
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "recent" / "batch=2")), "id"
    ) == {(1,): 1}


def test_cancellation_monitor_matches_once_drops_late_rows_and_evicts_state(
    spark, landing, tmp_path
):
    changes = LandingFolder(spark, tmp_path / "changes", BOOKING_CHANGE_SCHEMA)
    job = CancellationMonitor(spark, str(tmp_path))

    def make_timestamp(hours):
        return JANUARY + timedelta(hours=hours)

    def run_batch(name, bookings, cancellations):
        landing.receive(
            make_bookings(
                spark,
                *({"id": n, "date_time": str(make_timestamp(h))} for n, h in bookings),
            )
        )
        changes.receive(
            make_df(
                spark,
                BOOKING_CHANGE_SCHEMA,
                [(n, n, "cancel", make_timestamp(h)) for n, h in cancellations],
            )
        )
        job.run(landing.stream(), changes.stream(), name)

    run_batch("first", [(1, 0), (1, 0), (2, 10)], [(1, 1), (3, 10), (4, 10)])
    run_batch("second", [(1, 0), (3, 9.5), (4, 9)], [(2, 10.5)])
    run_batch("third", [(2, 10), (5, 50)], [(2, 10.5), (6, 50)])
    assert collect_multiset(job.read(), "booking_id", "matched_in") == Counter(
        [(1, "first"), (2, "second"), (3, "second")]
    )
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "open" / "batch=2")), "booking_id"
    ) == {(5,): 1, (6,): 1}


def test_index_sync_emits_each_create_update_and_delete_once(spark, landing, tmp_path):
    changes = LandingFolder(spark, tmp_path / "changes", BOOKING_CHANGE_SCHEMA)
    revisions = LandingFolder(spark, tmp_path / "revisions", WEATHER_REVISION_SCHEMA)
    index = BulkChangeWriter(
        spark, str(tmp_path / "requests"), "stays", DOCUMENT_SCHEMA
    )
    job = IndexSync(make_warm_weather(spark), str(tmp_path), index)
    early_change = make_df(
        spark,
        BOOKING_CHANGE_SCHEMA,
        [(1, 2, "amend", JANUARY, "2017-1-5", "2017-01-08", 0)],
    )
    job.run(
        landing.receive(make_bookings(spark, {})),
        changes.receive(early_change),
        revisions.stream(),
        "a",
    )
    delete_last_commit(tmp_path / "checkpoint")
    job.run(
        landing.receive(make_bookings(spark, {}, {"id": 2})),
        changes.stream(),
        revisions.stream(),
        "b",
    )
    subzero_revision = make_df(
        spark, WEATHER_REVISION_SCHEMA, [(1, 1, "Inn 1", "2017-01-05", -2.0, FEBRUARY)]
    )
    job.run(
        landing.stream(), changes.stream(), revisions.receive(subzero_revision), "c"
    )
    actual = collect_multiset(
        job.read(),
        "delivery",
        "hotel_id",
        "action",
        "cnt_short_stay",
        "cnt_standard_stay",
    )
    assert actual == Counter(
        [
            ("a", 1, "create", 1, 0),
            ("b", 1, "update", 1, 1),
            ("c", 1, "delete", None, None),
        ]
    )
    (request_file,) = tmp_path.glob("requests/*/delivery=c/*.gz")
    assert json.loads(gzip.decompress(request_file.read_bytes())) == {
        "delete": {"_index": "stays", "_id": "1:2017-01-05"}
    }
