"""Test sources and sinks: Avro, Parquet, scratch storage, committed outputs and search documents."""

import gzip
import json
import os
import time
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException
from pyspark.sql import functions as F

from staymix.session import defaulting
from staymix.sources import switched
from staymix.sources.avro import AVRO, read_avro, stream_avro
from staymix.sources.committed import AppendLog, KeyedTable
from staymix.sources.filesystem import FileSystem
from staymix.sources.replay import Replay, replay_deliveries, write_landing_files
from staymix.sources.schemas import (
    BOOKING_SCHEMA,
    STAMPED_BOOKING_SCHEMA,
    SchemaMismatch,
    validate_schema,
)
from staymix.sources.scratch import new_scratch_path, get_scratch_root, spooled
from staymix.sources.search import BulkIndexWriter, ElasticsearchIndex
from staymix.sources.tables import Tables, read_table, stream_table
from staymix.streaming.runner import (
    append_rows,
    read_appended_rows,
    for_each_stateless_batch,
)
from tests.support import (
    LandingFolder,
    assert_same_rows,
    collect_multiset,
    make_bookings,
    make_df,
)

COUNTS_SCHEMA = "k int, n bigint"


def collect_batch_sizes(stream, checkpoint):
    sizes = []
    for_each_stateless_batch(
        stream, str(checkpoint), lambda _, batch_df: sizes.append(batch_df.count())
    )
    return sizes


def make_counts_table(spark, folder, **options):
    return KeyedTable(
        spark, str(folder), COUNTS_SCHEMA, ["k"], F.floor(F.col("k") / 10), **options
    )


def test_avro_round_trip_preserves_values(spark, folders):
    bookings = Tables(spark, folders["awkward"]).bookings
    assert_same_rows(read_avro(spark, write_landing_files(bookings)), bookings)


def test_replacing_avro_folder_removes_previous_version(spark, tmp_path):
    folder = switched.VersionedFolder(spark, str(tmp_path), "id bigint", AVRO)
    assert folder.read().isEmpty()
    folder.replace(spark.range(5))
    folder.replace(spark.range(1))
    assert collect_multiset(read_avro(spark, str(tmp_path))) == {(0,): 1}
    assert len(list(tmp_path.iterdir())) == 1


def test_failed_replace_keeps_previous_version_readable(spark, tmp_path):
    folder = switched.VersionedFolder(spark, str(tmp_path), "id bigint", AVRO)
    folder.replace(spark.range(1))
    with pytest.raises(SparkRuntimeException, match="disk full"):
        folder.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('disk full')) AS id")
        )
    assert (
        collect_multiset(folder.read())
        == collect_multiset(read_avro(spark, str(tmp_path)))
        == {(0,): 1}
    )


def test_version_from_earlier_run_is_superseded_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    folder = switched.VersionedFolder(spark, str(tmp_path), "id bigint", AVRO)
    folder.replace(spark.range(5))
    monkeypatch.setattr(switched, "_written_by_this_process", set())
    folder.replace(spark.range(1))
    assert collect_multiset(read_avro(spark, str(tmp_path))) == {(0,): 1}
    assert len(folder.superseded_folders()) == 1


def test_stream_reads_new_file_with_old_modification_time(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path / "in")
    assert collect_batch_sizes(
        landing.receive(make_bookings(spark, {})), tmp_path / "job"
    ) == [1]
    processed_files = set(tmp_path.glob("in/*.avro"))
    landing.receive(make_bookings(spark, {}, {}))
    a_month_ago = time.time() - 30 * 86_400
    for file in set(tmp_path.glob("in/*.avro")) - processed_files:
        os.utime(file, (a_month_ago, a_month_ago))
    assert collect_batch_sizes(landing.stream(), tmp_path / "job") == [2]


def test_read_table_preserves_session_time_zone(spark, folders):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    read_table(session, f"{folders['awkward']}/bookings.parquet")
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_sinks_reject_stream_restarted_without_original_checkpoint(spark, tmp_path):
    stream = (
        LandingFolder(spark, tmp_path / "in")
        .receive(make_bookings(spark, {}))
        .selectExpr("1 AS k", "id AS n")
    )
    log = AppendLog(spark, str(tmp_path / "log"), COUNTS_SCHEMA)
    table = make_counts_table(spark, tmp_path / "table")
    for name, write_batch in {"log": log.append, "table": table.merge}.items():
        for_each_stateless_batch(
            stream, str(tmp_path / f"{name}-checkpoint"), write_batch
        )
        with pytest.raises(StreamingQueryException, match="another checkpoint"):
            for_each_stateless_batch(
                stream, str(tmp_path / f"{name}-afresh"), write_batch
            )

    append_rows(stream, str(tmp_path / "job"))
    (tmp_path / "job" / "checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(ValueError, match="another checkpoint"):
        append_rows(stream, str(tmp_path / "job"))


def test_avro_files_with_different_schemas_are_read_by_field_name(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path / "in")
    landing.receive(make_df(spark, "id bigint, hotel_id bigint", [(1, 10)]))
    landing.receive(
        make_df(
            spark,
            "extra string, channel int, hotel_id bigint, id bigint",
            [("x", 9, 20, 2)],
        )
    )
    df = read_avro(spark, landing.folder, BOOKING_SCHEMA)
    assert df.columns == BOOKING_SCHEMA.fieldNames()
    assert collect_multiset(df, "id", "hotel_id", "channel") == Counter(
        [(1, 10, None), (2, 20, 9)]
    )


def test_validate_schema_reports_every_mismatched_field(spark):
    invalid_df = make_bookings(spark).drop("channel").withColumn("id", F.lit("7"))
    with pytest.raises(
        SchemaMismatch,
        match="id should be bigint but is string; channel should be int but is missing",
    ):
        validate_schema(invalid_df.schema, BOOKING_SCHEMA)


def test_max_batch_bytes_splits_backlog_into_micro_batches(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path / "in")
    for _ in range(3):
        landing.receive(make_bookings(spark, {}, {}))
    assert collect_batch_sizes(
        stream_avro(spark, landing.folder, BOOKING_SCHEMA, max_batch_bytes=1),
        tmp_path / "job",
    ) == [2, 2, 2]


def test_stream_table_accepts_folder_or_single_file(spark, tmp_path):
    spark.range(6, numPartitions=2).write.parquet(str(tmp_path / "table"))
    part_file = next((tmp_path / "table").glob("*.parquet"))
    assert collect_batch_sizes(
        stream_table(spark, str(tmp_path / "table")), tmp_path / "folder"
    ) == [6]
    assert collect_batch_sizes(
        stream_table(spark, str(part_file)), tmp_path / "file"
    ) == [3]


def test_replay_delivers_rows_exactly_once_in_arrival_order(spark, folders, tmp_path):
    bookings = Tables(spark, folders["awkward"]).bookings
    replay = Replay.by_arrival(bookings, STAMPED_BOOKING_SCHEMA, "month")
    for month in replay_deliveries(replay):
        append_rows(replay.stream(), str(tmp_path))
        expected = bookings.filter(F.date_format("arrived_at", "yyyy-MM") <= month)
        assert_same_rows(read_appended_rows(replay.stream(), str(tmp_path)), expected)
    assert month == "2017-01"


def test_scratch_paths_are_under_shared_root(spark):
    assert new_scratch_path(spark, "x").startswith(get_scratch_root(spark))
    assert (
        get_scratch_root(Mock(**{"conf.get.return_value": "hdfs:///shared"}))
        == "hdfs:///shared"
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_spooled_files_are_deleted_on_context_exit(spark):
    with spooled(spark, spark.range(3)) as df:
        file = df.inputFiles()[0]
        assert FileSystem(spark, file).is_file(file)
    assert not FileSystem(spark, file).is_file(file)


def test_config_defaults_are_temporary_and_preserve_existing_values(spark):
    unset_key = "spark.sql.files.maxPartitionNum"
    existing_key = "spark.sql.shuffle.partitions"
    with defaulting(spark, {unset_key: "3", existing_key: "3"}):
        assert (spark.conf.get(unset_key), spark.conf.get(existing_key)) == ("3", "8")
    assert spark.conf.get(unset_key, None) is None


def test_append_log_is_idempotent_and_hides_uncommitted_batches(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), COUNTS_SCHEMA)
    assert log.read().isEmpty()
    for batch_id, key in [(0, 1), (0, 2), (1, 3)]:
        log.append(batch_id, make_df(spark, COUNTS_SCHEMA, [(key, 0)]))
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert collect_multiset(log.read(), "k") == {(1,): 1}
    log.append(1, make_df(spark, COUNTS_SCHEMA, [(4, 0)]))
    assert collect_multiset(log.read(), "k") == {(1,): 1, (4,): 1}


@pytest.mark.parametrize("fan_in", [2, 6])
def test_keyed_table_reflects_each_merge_and_ignores_replayed_batches(
    spark, tmp_path, fan_in
):
    table = make_counts_table(spark, tmp_path, fan_in=fan_in)
    expected = Counter({1: 100, 11: 100})
    table.start_from(make_df(spark, COUNTS_SCHEMA, expected.items()))
    for batch_id, keys in zip(
        [0, 1, 2, 10], [[1, 1, 2, None], [21, None], [11], [1, 21]]
    ):
        expected.update(keys)
        for _ in range(2):
            table.merge(
                batch_id, make_df(spark, COUNTS_SCHEMA, [(key, 1) for key in keys])
            )
        assert collect_multiset(table.read()) == Counter(expected.items())
    reopened = make_counts_table(spark, tmp_path)
    reopened.start_from(make_df(spark, COUNTS_SCHEMA, [(5, 5)]))
    assert collect_multiset(reopened.read()) == Counter(expected.items())


def test_merge_writes_deltas_and_compacts_only_affected_partitions(spark, tmp_path):
    table = make_counts_table(spark, tmp_path, fan_in=3)
    table.start_from(make_df(spark, COUNTS_SCHEMA, [(1, 1), (11, 1), (21, 1)]))
    for batch_id, keys in enumerate([[2, 12], [3, 13], [14]]):
        make_counts_table(spark, tmp_path, fan_in=3).merge(
            batch_id, make_df(spark, COUNTS_SCHEMA, [(key, 1) for key in keys])
        )
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "batch=1")), "k"
    ) == Counter(zip([3, 13]))
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "batch=2")), "k"
    ) == Counter(zip([11, 12, 13, 14]))
    superseded = [Path(folder).parts[-2:] for folder in table.superseded_folders()]
    assert superseded == [(f"batch={batch_id}", "part=1") for batch_id in (-1, 0, 1)]


def test_small_merge_cost_is_independent_of_table_size_and_history(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["k"], F.lit(0), fan_in=3, grace_batches=2
    )
    table.start_from(spark.range(200_000).selectExpr("int(id) AS k", "1L AS n"))
    listings = []
    rows_written = []
    original_find = FileSystem.find
    monkeypatch.setattr(
        FileSystem,
        "find",
        lambda *args: listings.append(paths := original_find(*args)) or paths,
    )
    for batch_id in range(30):
        table.merge(
            batch_id,
            make_df(
                spark, COUNTS_SCHEMA, [(batch_id * 1000 + key, 1) for key in range(5)]
            ),
        )
        rows_written.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in tmp_path.glob(f"batch={batch_id}/*/*.parquet")
            )
        )
    assert max(rows_written) <= 30 * 5
    assert max(map(len, listings)) == 1
    assert len(list(tmp_path.glob("batch=*"))) < 10
    assert tuple(table.read().selectExpr("count(*)", "sum(n)").first()) == (
        200_000,
        200_150,
    )


def test_uncommitted_merge_is_hidden_and_applied_once_on_retry(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    single_row_df = make_df(spark, COUNTS_SCHEMA, [(1, 1)])
    table.start_from(single_row_df)
    table.merge(0, single_row_df)
    (tmp_path / "batch=0" / "_SUCCESS").unlink()
    assert collect_multiset(table.read()) == {(1, 1): 1}
    table.merge(0, single_row_df)
    assert collect_multiset(table.read()) == {(1, 2): 1}


def test_bulk_files_are_valid_requests_and_preserve_special_characters(spark, tmp_path):
    schema = "doc_id string, name string"
    names = ['The "Old"\r\nMill\t\\', "Café \U0001f3e8", '{"doc_id":"x"}', "", None]
    documents = [(f'id "{number}"', name) for number, name in enumerate(names)]
    index = BulkIndexWriter(spark, str(tmp_path), "stays", schema)
    for _ in range(2):
        index.deliver(0, make_df(spark, schema, documents))
    assert collect_multiset(index.documents()) == Counter(documents)

    bodies = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("batch=0/*.gz")
    ]
    lines = [json.loads(line) for body in bodies for line in body.splitlines()]
    assert lines[::2] == [
        {"index": {"_index": "stays", "_id": source["doc_id"]}}
        for source in lines[1::2]
    ]
    assert len(lines) == 2 * len(documents)


def test_elasticsearch_connector_is_configured_to_index_by_document_id():
    documents = Mock()
    ElasticsearchIndex(
        Mock(), "search.example:9200", "stays", {"es.net.ssl": "true"}
    ).deliver(0, documents)
    actual_options = documents.write.save.call_args.kwargs
    expected_options = {
        "mode": "append",
        "es.resource": "stays",
        "es.mapping.id": "doc_id",
        "es.net.ssl": "true",
    }
    assert expected_options.items() <= actual_options.items()
