"""Tests for toxicity classification by compression distance. The insults are synthetic nonsense words."""

from random import Random

import pyarrow as pa
import pytest

from staymix.llm.toxicity import (
    toxicity_scores,
    train_toxicity_model,
    remove_toxic_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    collect_dicts,
    read_stored_rows,
    add_conflicting_columns,
)
from tests.support import collect_multiset, make_df

INSULTS = ["zork", "yip", "quuxmonger"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [
        f"{random_text(rng, 40)} {INSULTS[n % 3] if n < 45 else ''} {random_text(rng, n)}"
        for n in range(300)
    ]
    labels = [(n, int(n < 45)) for n in range(300 + len(EDGE_CASE_TEXTS))] + [
        (0, 1),
        (0, 0),
        (50, None),
        (None, 1),
        (999, 1),
    ]
    documents = add_conflicting_columns(
        make_documents(spark, texts + EDGE_CASE_TEXTS)
    ).selectExpr("*", "0 AS toxic")
    return train_toxicity_model(
        documents.union(documents),
        add_conflicting_columns(make_df(spark, LABEL_SCHEMA, labels)),
    )


def test_classifies_held_out_documents(spark, large_corpus):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(large_corpus, "labels")
    }
    rows = collect_dicts(toxicity_scores(spark, large_corpus))
    assert len(rows) == len(read_stored_rows(large_corpus, "documents"))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    label_pred_pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert label_pred_pairs.count((1, 1)) > 9 * label_pred_pairs.count((1, 0))
    assert label_pred_pairs.count((0, 0)) > 99 * label_pred_pairs.count((0, 1))


def test_detects_single_insult_at_any_position_but_not_inside_other_words(model):
    words = random_text(Random(2), 100).split()
    toxic_texts = [
        " ".join([*words[:position], "ZORK!", *words[position:]])
        for position in range(101)
    ] + ["quuxmongers"]
    assert min(model.score_texts(pa.array(toxic_texts)).to_pylist()) > 0.5
    assert (
        max(
            model.score_texts(pa.array([" ".join(words), "bazorka yippee"])).to_pylist()
        )
        < 0.1
    )


def test_removes_toxic_documents_and_preserves_edge_case_and_duplicate_rows(
    spark, model
):
    documents = add_conflicting_columns(
        make_documents(
            spark,
            [*EDGE_CASE_TEXTS, "you zork", EDGE_CASE_TEXTS[-1] + "yip, yip, zork"],
        )
    )
    documents = documents.union(documents).selectExpr("*", "1 AS score")
    assert collect_multiset(
        remove_toxic_documents(documents, model)
    ) == collect_multiset(documents.filter(f"doc_id < {len(EDGE_CASE_TEXTS)}"))
    assert remove_toxic_documents(make_documents(spark, []), model).isEmpty()


def test_scores_are_independent_of_batching(model):
    texts = pa.array([*EDGE_CASE_TEXTS, "zork"], pa.string())
    assert [model.score_texts(texts[n : n + 1])[0] for n in range(len(texts))] == list(
        model.score_texts(texts)
    )


def test_model_without_training_data_predicts_non_toxic(spark):
    empty_model = train_toxicity_model(
        make_documents(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert (
        max(empty_model.score_texts(pa.array([*EDGE_CASE_TEXTS, *INSULTS])).to_pylist())
        < 0.5
    )
