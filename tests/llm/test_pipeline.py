"""Tests for the corpus pipeline on synthetic data with known toxic, duplicate and contaminated documents."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from staymix.llm.token_files import read_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    collect_dicts,
    add_conflicting_columns,
)
from tests.support import collect_multiset, make_df

TOXIC = range(40)
COPIES = range(300, 304)
LEAKS = range(304, 306)


def write_corpus(spark, corpus_dir, texts, items):
    documents = [
        (n, text, [None, "web", "web", "books"][n % 4]) for n, text in enumerate(texts)
    ]
    tables = {
        "documents": add_conflicting_columns(
            make_df(spark, "doc_id long, text string, source string", documents)
        ),
        "labels": make_df(
            spark,
            "doc_id long, toxic int",
            [(n, int(n in TOXIC)) for n in range(5, len(texts))],
        ),
        "benchmark": make_df(spark, "item_id long, text string", enumerate(items)),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return tables["documents"]


@pytest.fixture
def handed_over(monkeypatch):
    """Capture each stage's output DataFrame, keyed by stage name."""
    stage_outputs = {}
    original_store = corpus_pipeline.store_and_release

    def store_and_capture(df, name):
        return stage_outputs.setdefault(name, original_store(df, name))

    monkeypatch.setattr(corpus_pipeline, "store_and_release", store_and_capture)
    return stage_outputs


def test_each_stage_removes_only_expected_documents(spark, tmp_path, handed_over):
    rng = Random(1)
    item = random_text(rng, 30)
    texts = [
        random_text(rng, 100) + (" zork" if n in TOXIC else "") for n in range(300)
    ]
    texts += [
        texts[50],
        texts[50].upper(),
        apply_random_edits(rng, texts[51], 1),
        apply_random_edits(rng, texts[52], 1),
    ]
    texts += [
        item,
        f"{random_text(rng, 200)} {item} {random_text(rng, 200)}",
        *(text for text in EDGE_CASE_TEXTS if text != "One"),
    ]
    documents = write_corpus(spark, tmp_path, texts, [item])
    index = collect_dicts(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "tokens")), "start"
    )

    *filtered_dfs, mixed_df = handed_over.values()
    remaining_ids = set(range(len(texts)))
    for df, removed_ids in zip(filtered_dfs, (TOXIC, COPIES, LEAKS), strict=True):
        remaining_ids -= set(removed_ids)
        assert collect_multiset(df, "doc_id") == Counter(zip(remaining_ids))
    assert all(df.dtypes == documents.dtypes for df in handed_over.values())
    assert set(collect_multiset(mixed_df)) < set(collect_multiset(filtered_dfs[-1]))

    output_ids = [row["doc_id"] for row in index]
    assert Counter(zip(output_ids)) == collect_multiset(mixed_df, "doc_id")
    assert output_ids != sorted(output_ids)
    assert [row["start"] for row in index[1:]] == [
        row["start"] + row["n_tokens"] for row in index[:-1]
    ]
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == len(index)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
