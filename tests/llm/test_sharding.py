"""Tests for shuffling documents into shards."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from staymix.llm.sharding import (
    fisher_yates,
    shuffle_into_shards,
    shuffled_shards,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_dicts,
    read_stored_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_multiset, executed_plan, make_df


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = [sum(row["shard"] == shard for row in rows) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


@pytest.mark.parametrize("size", [1, 2, 30_000])
def test_fisher_yates_matches_sequential_reference(spark, size):
    draws = spark.range(size).selectExpr(
        "id", "pmod(xxhash64(5, 3, int(id)), id + 1) AS draw"
    )
    permutation = list(range(size))
    for step, draw in sorted(draws.collect()):
        permutation[step], permutation[draw] = permutation[draw], permutation[step]
    positions = (
        fisher_yates(make_df(spark, "bucket int, rows long", [(3, size)]), seed=5)
        .first()
        .places
    )
    assert positions == np.argsort(permutation).tolist()


def test_bucket_permutations_are_uniformly_distributed(spark):
    permutation_counts = collect_multiset(
        fisher_yates(
            spark.range(12_000).selectExpr("id AS bucket", "4 AS rows"), seed=1
        ),
        "string(places)",
    )
    assert len(permutation_counts) == 24
    assert all(400 < count < 600 for count in permutation_counts.values())


def test_assigns_each_document_one_slot_in_balanced_shards(spark, corpus):
    rows = collect_dicts(shuffled_shards(spark, corpus), "shard", "slot")
    assert_balanced_and_contiguous(rows, 16)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_stored_rows(corpus, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(expected)
    assert (
        abs(np.corrcoef([row["doc_id"] for row in rows], range(len(rows)))[0, 1]) < 0.15
    )


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    documents = make_documents(spark, map(str, range(200)))
    baseline = collect_multiset(shuffle_into_shards(documents, 3))
    assert (
        collect_multiset(shuffle_into_shards(documents.repartition(5), 3)) == baseline
    )
    assert (
        len(collect_multiset(shuffle_into_shards(documents, 3, seed=1)) & baseline) < 10
    )


def test_writes_edge_case_and_duplicate_rows_unchanged_in_slot_order(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(3, "one")] * 20,
        (None, "a"),
        (None, "b"),
        (None, None),
    ]
    documents = add_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows)
    )
    written_df = write_shards(
        documents.selectExpr("*", "'old' AS slot"),
        str(tmp_path / "out"),
        4,
        bucket_rows=2,
    )
    assert_balanced_and_contiguous(collect_dicts(written_df), 4)
    assert collect_multiset(written_df.drop("shard", "slot")) == collect_multiset(
        documents
    )
    for shard_dir in tmp_path.glob("out/shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_many_identical_rows_do_not_cause_partition_skew(spark):
    documents = spark.range(8000).selectExpr(
        "if(id % 2 = 0, id, null) AS doc_id", "'same' AS text"
    )
    assert (
        max(
            collect_multiset(
                shuffle_into_shards(documents, 3), "spark_partition_id()"
            ).values()
        )
        < 1200
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    documents = make_documents(spark, ["a"] * count)
    written_df = write_shards(documents, str(tmp_path / "out"), 16)
    assert_balanced_and_contiguous(collect_dicts(written_df), 16)
    assert_same_rows(written_df.drop("shard", "slot"), documents)


def test_plan_shuffles_text_once_and_has_no_python_udfs(spark):
    plan = executed_plan(
        shuffle_into_shards(
            spark.range(100).selectExpr("id AS doc_id", "string(id) AS text"), 2
        )
    )
    assert not re.search("Python|Arrow|Pandas", plan)
    plan_above_scan = plan.partition("Range (")[0]
    assert Counter(re.findall(r"\bExchange\b", plan_above_scan)) == {"Exchange": 1}
