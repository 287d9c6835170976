"""Tests for the on-disk output of ingestion and archiving."""

import os
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from staymix.plans.guests.retention import RetainedBookings
from staymix.plans.intake.compaction import compact
from staymix.plans.intake.dedup import get_latest_records
from staymix.plans.intake.ingest import ingest
from staymix.plans.intake.quality import compute_channel_coverage
from staymix.plans.intake.recovery import LandingLoader, check_avro_framing
from staymix.sources.avro import read_avro
from staymix.sources.replay import write_landing_files, format_period
from staymix.sources.schemas import SchemaMismatch
from staymix.sources.tables import Tables
from tests.support import (
    HISTORY_STAY_DATES,
    LandingFolder,
    assert_same_rows,
    collect_multiset,
    make_bookings,
    make_df,
    sql_rows,
)


def test_ingest_partitions_valid_rows_by_month_and_quarantines_raw_invalid_rows(
    spark, tmp_path
):
    raw = make_bookings(
        spark, {}, HISTORY_STAY_DATES, {"srch_co": "soon"}, {"id": None, "hotel_id": 5}
    )
    hotels = make_df(spark, "id bigint", [(1,)])
    for _ in range(2):
        accepted, rejected = ingest(
            raw, hotels, str(tmp_path / "table"), str(tmp_path / "quarantine")
        )
    partitions = sorted(path.name for path in tmp_path.glob("table/*=*"))
    assert partitions == ["check_in_month=2016-10", "check_in_month=2017-01"]
    assert accepted.count() == 2
    assert rejected.columns == [*raw.columns, "status"]
    assert collect_multiset(rejected, "srch_co", "status") == Counter(
        [("soon", "bad_check_out"), ("2017-01-06", "no_id")]
    )


def test_ingest_writes_nothing_if_a_column_is_missing(spark, tmp_path):
    with pytest.raises(SchemaMismatch):
        ingest(
            make_bookings(spark, {}).drop("user_id"),
            spark.range(1),
            str(tmp_path / "a"),
            str(tmp_path / "b"),
        )
    assert not list(tmp_path.iterdir())


def test_deduplication_is_independent_of_row_order(spark, folders):
    bookings = Tables(spark, folders["awkward"]).bookings
    assert_same_rows(
        get_latest_records(bookings.repartition(5, "channel")),
        get_latest_records(bookings),
    )


def test_channel_coverage_groups_old_schema_rows_under_null(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path / "in")
    landing.receive(
        make_bookings(spark, {"channel": 9}, {"channel": 9, "srch_ci": None})
    )
    landing.receive(make_bookings(spark, {"channel": 9}).drop("channel"))
    actual = collect_multiset(
        compute_channel_coverage(spark, landing.folder),
        "channel",
        "bookings",
        "hotels",
        "with_check_in",
    )
    assert actual == Counter([(9, 2, 1, 1), (None, 1, 1, 1)])


def test_compaction_preserves_rows_and_writes_files_near_target_size(
    spark, folders, tmp_path
):
    bookings = Tables(spark, folders["sample"]).bookings
    landing_dir = write_landing_files(bookings, format_period("arrived_at", "day"))
    input_files = sorted(read_avro(spark, landing_dir).inputFiles())
    for target_bytes in (1 << 30, 80_000):
        compact(spark, landing_dir, str(tmp_path), target_bytes)
    assert_same_rows(spark.read.parquet(str(tmp_path)).drop("month"), bookings)
    assert sorted(read_avro(spark, landing_dir).inputFiles()) == input_files
    sizes = [file.stat().st_size for file in tmp_path.glob("month=2016-12/*.parquet")]
    assert len(sizes) > 1
    assert all(target_bytes / 2 < size < target_bytes * 2 for size in sizes)


def test_compaction_rebalances_skewed_input_files(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path / "in")
    for num_rows in (3000, 1, 1):
        landing.receive(
            make_bookings(
                spark, *({"id": booking_id} for booking_id in range(num_rows))
            )
        )
    summary = compact(spark, landing.folder, str(tmp_path / "archive"), file_bytes=1)
    assert collect_multiset(summary, "bookings", "files_before", "files_after") == {
        (3002, 3, 3): 1
    }
    rows_per_file = (
        spark.read.parquet(str(tmp_path / "archive"))
        .groupBy("_metadata.file_path")
        .count()
    )
    assert all(900 < row["count"] < 1100 for row in rows_per_file.collect())


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_compaction_summary_matches_monthly_source_counts(results, folders, tables):
    summary = results.rows("booking_folder_compaction", tables)
    query = "SELECT delivery, count(*), count(DISTINCT id), count(DISTINCT hotel_id) FROM typed_bookings GROUP BY 1"
    actual = [
        (row["month"], row["bookings"], row["booking_ids"], row["hotels"])
        for row in summary
    ]
    assert sorted(actual) == sorted(sql_rows(folders[tables], query))
    assert all(1 <= row["files_after"] <= row["files_before"] for row in summary)


def test_corrupt_files_are_quarantined_and_loaded_exactly_once_after_repair(
    spark, tmp_path
):
    landing = LandingFolder(spark, tmp_path / "in bound")
    for booking_id in range(4):
        landing.receive(make_bookings(spark, {"id": booking_id}))
    original_contents = {
        file: file.read_bytes() for file in sorted(tmp_path.glob("in bound/*.avro"))[1:]
    }
    # Simulate corruption: an empty file, a truncated file and invalid magic bytes.
    for (file, content), end in zip(original_contents.items(), (0, -20, None)):
        file.with_name(f".{file.name}.crc").unlink()
        file.write_bytes(bytes(4) + content[4:] if end is None else content[:end])
    loader = LandingLoader(spark, landing.folder, str(tmp_path))
    loader.run()
    assert collect_multiset(loader.quarantined(), "status") == Counter(
        zip(["empty", "truncated", "not_avro"])
    )
    assert loader.bookings.read().count() == 1

    for file, content in original_contents.items():
        file.write_bytes(content)
        os.utime(file, (0, 0))
    loader.run()
    (tmp_path / "bookings" / "batch=1" / "_SUCCESS").unlink()
    loader.run()
    assert collect_multiset(loader.bookings.read(), "id") == Counter(zip(range(4)))
    assert loader.quarantined().isEmpty()
    prefix_statuses = Counter(
        check_avro_framing(content[:end]) for end in range(1, len(content))
    )
    assert prefix_statuses == {"truncated": len(content) - 2, "sound": 1}


def test_expiry_erases_inactive_guest_data_from_all_files_and_is_idempotent(
    spark, tmp_path
):
    old = datetime(2016, 12, 31, 23)
    today = datetime(2017, 4, 1)
    rows = [
        (1, old, None),
        (2, old, None),
        (2, today, None),
        (3, old, "2017-01-06"),
        (4, old, "2017-03-01"),
    ]
    rows += [(5, datetime(2017, 1, 1), None), (None, old, None)]
    fields = ("user_id", "arrived_at", "srch_co")
    table = RetainedBookings(spark, str(tmp_path))
    table.start_from(
        make_bookings(
            spark,
            *(
                dict(zip(fields, row), user_location_city=n)
                for n, row in enumerate(rows)
            ),
        )
    )
    for _ in range(2):
        assert table.expire(retention_days=90) == []
        assert collect_multiset(table.read(), "user_id", "expired") == {
            (None, True): 3,
            (2, False): 2,
            (3, False): 1,
            (5, False): 1,
        }
    rows_on_disk = [
        row
        for file in tmp_path.rglob("*.parquet")
        for row in pq.read_table(file).to_pylist()
    ]
    assert {row["user_location_city"] for row in rows_on_disk} == {None, 1, 2, 3, 5}
