"""Tests for WordPiece token counts against a reference tokenizer."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from staymix.llm.corpus import get_tokenizer_path
from staymix.llm.token_counts import (
    WordPieceCounter,
    read_word_pieces,
    with_token_counts,
    word_piece_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_dicts,
    read_stored_rows,
    add_conflicting_columns,
)

UNKNOWN_TOKEN = "[UNK]"


def make_word_piece_tokenizer(pieces):
    vocabulary = {
        piece: token_id for token_id, piece in enumerate([UNKNOWN_TOKEN, *pieces])
    }
    tokenizer = Tokenizer(
        models.WordPiece(
            vocabulary, unk_token=UNKNOWN_TOKEN, max_input_chars_per_word=10**6
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


def reference_token_counts(pieces, texts):
    encodings = make_word_piece_tokenizer(pieces).encode_batch(
        [text or "" for text in texts]
    )
    return [
        (len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0))
        for encoding in encodings
    ]


def collect_token_counts(df):
    return [
        (row["n_words"], row["n_tokens"], row["n_unknown"])
        for row in collect_dicts(df, "doc_id")
    ]


@pytest.fixture(scope="module")
def pieces():
    return read_word_pieces(get_tokenizer_path("piece_bpe_32k.model"))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.sets(
        st.builds(
            str.__add__,
            st.sampled_from(["", "##"]),
            st.text("ab", min_size=1, max_size=5),
        ),
        max_size=20,
    ),
    st.text("ab", min_size=1, max_size=14),
)
def test_automaton_agrees_with_longest_match_first(vocabulary, word):
    _, n_tokens, n_unknown = reference_token_counts(vocabulary, [word])[0]
    assert WordPieceCounter(vocabulary).count(word) == n_tokens - n_unknown


def test_failure_transition_can_emit_multiple_pieces():
    counter = WordPieceCounter(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [counter.count(word) for word in ("abcdz", "abcdx", "abcd", "b", "")] == [
        4,
        1,
        0,
        0,
        0,
    ]


def test_counts_long_word_without_backtracking_on_partial_match():
    assert (
        WordPieceCounter(["x", "##x", "##" + "x" * 5000 + "y"]).count("x" * 1_000_000)
        == 1_000_000
    )


def test_sample_counts_match_reference_tokenizer(spark, corpus, pieces):
    texts = [
        row["text"]
        for row in sorted(
            read_stored_rows(corpus, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert collect_token_counts(
        word_piece_counts(spark, corpus)
    ) == reference_token_counts(pieces, texts)


def test_handles_edge_case_and_duplicate_texts_and_preserves_other_columns(
    spark, pieces
):
    texts = [
        text and text.replace("x" * 20_000, "x" * 300) for text in EDGE_CASE_TEXTS * 2
    ]
    documents = add_conflicting_columns(make_documents(spark, texts))
    result_df = with_token_counts(
        documents.selectExpr("*", "'old' AS n_tokens"), pieces
    )
    assert result_df.columns == [*documents.columns, "n_words", "n_tokens", "n_unknown"]
    assert collect_token_counts(result_df) == reference_token_counts(pieces, texts)
    assert (
        collect_token_counts(with_token_counts(make_documents(spark, []), ["a"])) == []
    )


def test_reads_vocabulary_from_text_and_tokenizer_files(tmp_path):
    (tmp_path / "vocab.txt").write_text(f"{UNKNOWN_TOKEN}\nun\n##able\n")
    make_word_piece_tokenizer(["un", "##able"]).save(str(tmp_path / "tokenizer.json"))
    assert [read_word_pieces(str(file)) for file in tmp_path.iterdir()] == [
        [UNKNOWN_TOKEN, "un", "##able"]
    ] * 2
    with pytest.raises(ValueError, match="word-piece"):
        read_word_pieces(get_tokenizer_path("byte_bpe_50k.json"))
