"""Tests for mixed-language identification on the sample corpus and synthetic languages."""

from random import Random

import pyarrow as pa
import pytest

from staymix.llm.language_id import (
    document_languages,
    train_language_model,
    with_languages,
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

ALPHABETS = {"aa": "abcdefg", "bb": "defghij", "cc": "αβγδε"}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (lang, random_text(rng, 500, letters))
        for lang, letters in ALPHABETS.items()
        for _ in range(20)
    ]
    edge_case_rows = [(None, "unlabelled"), ("aa", None), ("mute", "123"), rows[0]]
    return train_language_model(
        add_conflicting_columns(make_df(spark, LABELLED_SCHEMA, rows + edge_case_rows))
    )


def test_predicts_language_of_held_out_documents(spark, corpus):
    languages = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(corpus, "documents")
    }
    rows = collect_dicts(document_languages(spark, corpus))
    assert sorted(row["doc_id"] for row in rows) == sorted(languages)
    assert all(0 <= row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == languages[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) > 0.98 * len(is_correct) > 0


@pytest.mark.parametrize(
    "words",
    [
        {"bb": 300},
        {"aa": 210, "bb": 90},
        {"cc": 150, "bb": 100, "aa": 50},
        {"aa": 20_000, "cc": 2000},
    ],
)
def test_estimates_language_proportions(model, words):
    text = " ".join(
        random_text(Random(2), count, ALPHABETS[lang]) for lang, count in words.items()
    )
    (prediction,) = model.identify_texts(pa.array([text])).to_pylist()
    assert [language["lang"] for language in prediction["languages"]] == list(words)
    expected_shares = [count / sum(words.values()) for count in words.values()]
    assert [language["share"] for language in prediction["languages"]] == pytest.approx(
        expected_shares, abs=0.04
    )


def test_single_foreign_word_does_not_add_second_language(model):
    (prediction,) = model.identify_texts(
        pa.array([random_text(Random(3), 200, ALPHABETS["aa"]) + " αβγδε"])
    ).to_pylist()
    assert prediction["languages"] == [{"lang": "aa", "share": 1.0}]


def test_handles_edge_case_and_duplicate_texts_and_preserves_other_columns(
    spark, model
):
    documents = add_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS * 2))
    result_df = with_languages(documents.selectExpr("*", "'old' AS score"), model)
    assert result_df.columns == [*documents.columns, "lang_pred", "score", "languages"]
    for row in collect_dicts(result_df):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] in ALPHABETS
            if has_letter
            else (row["lang_pred"], row["score"]) == ("und", 0)
        )
    assert with_languages(make_documents(spark, []), model).isEmpty()


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = train_language_model(make_df(spark, LABELLED_SCHEMA, []))
    assert collect_multiset(
        with_languages(make_documents(spark, ["text"]), empty_model),
        "lang_pred",
        "score",
    ) == {("und", 0): 1}


def test_training_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(
            make_df(spark, LABELLED_SCHEMA, [("aa", "a"), ("bb", "b")]), max_languages=1
        )
