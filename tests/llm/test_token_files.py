"""Tests for token files: Stream VByte encoding, cached per-word tokenization and write/read round trips."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staymix.llm import stream_vbyte, tokenizing
from staymix.llm.corpus import get_tokenizer_path
from staymix.llm.token_files import (
    read_token_files,
    token_file_index,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    collect_dicts,
    read_stored_rows,
    add_conflicting_columns,
)
from tests.support import make_df

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def reference_encode(name, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def make_batch_tokenizer(name, by_word):
    return tokenizing.BatchTokenizer(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8"), by_word
    )


@pytest.fixture(scope="module")
def both_ways():
    return make_batch_tokenizer(WORD_BPE, True), make_batch_tokenizer(WORD_BPE, False)


def test_stream_vbyte_byte_layout():
    control, data = stream_vbyte.encode(np.array([1, 256, 65536, 2**32 - 1, 255]))
    assert control == bytes([0b11100100, 0])
    assert data == bytes([1, 0, 1, 0, 0, 1, 255, 255, 255, 255, 255])
    with pytest.raises(ValueError, match="control bytes"):
        stream_vbyte.decode(control, data[:-1], 5)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trips_uint32_values(values):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text() | st.text("aΣé'sl1.,^ \n\t́ \x1c\x85"), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(both_ways, texts):
    per_word_result, full_text_result = (
        tokenizer.encode(pa.array(texts, pa.string())) for tokenizer in both_ways
    )
    assert [part.tolist() for part in per_word_result] == [
        part.tolist() for part in full_text_result
    ]


def test_per_word_encoding_handles_decomposing_letters_and_punctuation_near_accents(
    both_ways,
):
    punctuated_text = " ".join(
        f"a{chr(codepoint)}. {chr(codepoint)},'s" for codepoint in range(0xA0, 0x180)
    )
    texts = pa.array(
        ["İzmir isn't ΟΔΟΣ <|endoftext|> <|ENDOFTEXT|> 한글", "é", ".", punctuated_text]
    )
    per_word_result, full_text_result = (
        tokenizer.encode(texts) for tokenizer in both_ways
    )
    assert [part.tolist() for part in per_word_result] == [
        part.tolist() for part in full_text_result
    ]


def test_word_cache_eviction_does_not_change_token_ids(both_ways, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    rng = Random(1)
    for _ in range(5):
        texts = pa.array([random_text(rng, 80, "abc")])
        assert np.array_equal(*(tokenizer.encode(texts)[0] for tokenizer in both_ways))


def test_per_word_encoding_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        make_batch_tokenizer(BYTE_BPE, True)


def test_sample_corpus_round_trips_in_doc_id_order(spark, corpus):
    documents = sorted(
        read_stored_rows(corpus, "documents"), key=lambda row: row["doc_id"]
    )
    expected_ids = reference_encode(WORD_BPE, [row["text"] for row in documents])
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for row, ids, start in zip(
            documents, expected_ids, accumulate(map(len, expected_ids), initial=0)
        )
    ]
    assert [
        tuple(row.values())
        for row in collect_dicts(token_file_index(spark, corpus), "start")
    ] == expected


@pytest.mark.parametrize(("name", "by_word"), [(WORD_BPE, True), (BYTE_BPE, False)])
def test_edge_case_and_duplicate_rows_round_trip_through_frequency_ranks(
    spark, tmp_path, name, by_word
):
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "again"),
        (50, "again"),
        (51, "other"),
    ]
    documents = add_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows[::-1])
    )
    write_token_files(
        documents,
        str(tmp_path),
        get_tokenizer_path(name),
        end_id=2,
        by_word=by_word,
        block_ids=8,
    )
    actual = collect_dicts(read_token_files(spark, str(tmp_path)), "start")
    expected_ids = reference_encode(name, [t for _, t in rows])
    assert [(row["doc_id"], row["ids"]) for row in actual] == [
        (row[0], ids) for row, ids in zip(rows, expected_ids)
    ]
    assert [row["start"] + row["n_tokens"] for row in actual] == list(
        accumulate(map(len, expected_ids))
    )

    counts = Counter(token for ids in expected_ids for token in ids)
    ranks = pq.read_table(tmp_path / "ranks").sort_by("rank")
    assert ranks["token_id"].to_pylist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    blocks = [
        row
        for file in sorted(tmp_path.glob("blocks/*/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert [doc_id for block in blocks for doc_id in block["doc_ids"]] == [
        doc_id for doc_id, _ in rows
    ]
    assert sum(len(block["data"]) for block in blocks) == counts.total()


@pytest.mark.parametrize("count", [0, 40])
def test_preserves_input_order_without_sort_keys(spark, tmp_path, count):
    documents = make_documents(spark, ["a"] * count).orderBy("doc_id", ascending=False)
    write_token_files(
        documents, str(tmp_path), get_tokenizer_path(WORD_BPE), end_id=2, order=()
    )
    assert [
        row["doc_id"]
        for row in collect_dicts(read_token_files(spark, str(tmp_path)), "start")
    ] == [*range(count)][::-1]


def test_many_identical_rows_are_written_by_multiple_tasks(spark, tmp_path):
    documents = spark.range(800, numPartitions=8).selectExpr(
        "int(id < 0) AS doc_id", "'a' AS text"
    )
    write_token_files(documents, str(tmp_path), get_tokenizer_path(WORD_BPE), end_id=2)
    assert [
        row["start"]
        for row in collect_dicts(read_token_files(spark, str(tmp_path)), "start")
    ] == [*range(0, 1600, 2)]
    assert len(list(tmp_path.glob("blocks/part=*"))) > 4
