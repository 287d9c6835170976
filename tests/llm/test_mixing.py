"""Tests for source mixing by Poisson resampling."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staymix.llm.mixing import mix_sources, compute_sampling_rates, source_mixture
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    read_stored_rows,
    add_conflicting_columns,
)
from tests.support import collect_multiset, make_df

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def make_source_documents(spark, count, source_expr):
    return spark.range(count).selectExpr(
        "id AS doc_id", "repeat('x', int(id % 7)) AS text", f"{source_expr} AS source"
    )


def inverse_poisson(draw, rate):
    count, cdf = 0, math.exp(-rate)
    while cdf < draw:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


@pytest.mark.parametrize(("rate", "count"), [(0.05, 2000), (2.5, 2000), (2000.0, 10)])
def test_copy_count_matches_poisson_quantile_of_doc_id_hash(spark, rate, count):
    documents = make_source_documents(spark, count, "'only'")
    draws = documents.selectExpr(
        "doc_id", "xxhash64(7, doc_id) / pow(2, 64) + 0.5"
    ).collect()
    expected = Counter(
        (doc_id, copy)
        for doc_id, draw in draws
        for copy in range(inverse_poisson(draw, rate))
    )
    assert (
        collect_multiset(mix_sources(documents, seed=7, epochs=rate), "doc_id", "copy")
        == expected
    )


def test_sources_match_target_weights_and_are_interleaved(spark):
    source_expr = "CASE WHEN id < 20000 THEN 'web' WHEN id < 22000 THEN 'books' WHEN id < 25000 THEN 'spam' END"
    documents = make_source_documents(spark, 30_000, source_expr)
    rows = collect_dicts(
        mix_sources(documents, weights={"web": 2, "books": 5, None: 3, "absent": 90})
    )
    assert [row["shuffle_key"] for row in rows] == sorted(
        row["shuffle_key"] for row in rows
    )
    assert len(rows) == pytest.approx(30_000, rel=0.03)
    for chunk in (rows[:5000], rows[-5000:]):
        shares = {
            source: count / len(chunk)
            for source, count in Counter(row["source"] for row in chunk).items()
        }
        assert shares == pytest.approx({"web": 0.2, "books": 0.5, None: 0.3}, abs=0.025)


def test_temperature_sampling_upsamples_small_sources(spark):
    rates = compute_sampling_rates(
        make_source_documents(spark, 100, "if(id < 10, 'small', 'large')"),
        size=F.lit(1),
        epochs=2,
    )
    assert {row.source: row.rate for row in rates.collect()} == pytest.approx(
        {"small": 5, "large": 5 / 3}
    )


def test_sample_mixture_preserves_size_and_values_regardless_of_partitioning(
    spark, corpus
):
    originals = {row["doc_id"]: row for row in read_stored_rows(corpus, "documents")}
    rows = collect_dicts(source_mixture(spark, corpus))
    assert all(originals[row["doc_id"]].items() <= row.items() for row in rows)
    assert len(rows) == pytest.approx(len(originals), rel=0.1)
    assert (
        collect_dicts(
            mix_sources(
                spark.read.parquet(f"{corpus}/documents.parquet").repartition(3)
            )
        )
        == rows
    )


def test_replicates_edge_case_and_duplicate_rows_unchanged(spark):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None, "a"),
        (1, "twice", "a"),
    ] * 2
    documents = add_conflicting_columns(
        make_df(spark, SOURCE_DOCUMENT_SCHEMA, rows)
    ).selectExpr("*", "'own' AS copy")
    assert set(
        collect_multiset(
            mix_sources(documents, numbered=False, epochs=20, size=F.lit(1))
        )
    ) == set(collect_multiset(documents))


def test_empty_input_or_zero_weight_returns_no_rows_and_invalid_weight_raises(spark):
    assert mix_sources(make_df(spark, SOURCE_DOCUMENT_SCHEMA, [])).isEmpty()
    assert mix_sources(
        make_source_documents(spark, 5, "'a'"), weights={"a": 0}
    ).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(make_source_documents(spark, 5, "'a'"), weights={"a": math.nan})
