"""Tests for SimHash window fingerprints, the Hamming index and benchmark leak detection in synthetic documents."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from staymix.llm.decontamination import (
    benchmark_contamination,
    flag_contamination,
    find_leaks,
    decontaminate,
)
from staymix.llm.simhash import HammingIndex, window_fingerprints
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    collect_dicts,
    read_stored_rows,
    add_conflicting_columns,
)
from tests.support import collect_multiset, make_df

ITEM_SCHEMA = "item_id long, text string"


def test_window_fingerprints_match_bitwise_majority_vote():
    features = np.random.default_rng(1).integers(0, 2**64, 2500, np.uint64)
    features[1000:1400] = 2**64 - 1
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & 1
    sizes = [1, 2, 13, 255, 256, 2500, 2501]
    for size, fingerprints in zip(sizes, window_fingerprints(features, sizes)):
        votes = (
            2 * bits[start : start + size].sum(axis=0) > size
            for start in range(len(features) - size + 1)
        )
        assert fingerprints.tolist() == [
            sum(1 << bit for bit in np.flatnonzero(vote).tolist()) for vote in votes
        ]


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(30)] * 2
    probes = [
        rng.choice(indexed) ^ sum(1 << bit for bit in rng.sample(range(64), n % 14))
        for n in range(2000)
    ]
    matches = HammingIndex(np.array(indexed, np.uint64), radius).search(
        np.array(probes, np.uint64)
    )
    expected = {
        (i, j)
        for i, a in enumerate(probes)
        for j, b in enumerate(indexed)
        if (a ^ b).bit_count() <= radius
    }
    assert set(zip(*matches)) == expected


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark, corpus):
    def normalize_text(row):
        return f" {' '.join(re.findall(r'[^_\W]+', row['text'].lower()))} "

    items = [normalize_text(row) for row in read_stored_rows(corpus, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_stored_rows(corpus, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row["doc_id"]: row["contaminated"]
        for row in collect_dicts(benchmark_contamination(spark, corpus))
    } == expected


@pytest.mark.parametrize("index_items", [30, 50_000])
def test_detects_items_regardless_of_length_position_and_formatting(spark, index_items):
    rng = Random(1)
    items = [random_text(rng, size) for size in [*range(5, 70), 300]]
    templates = [
        "{}",
        "{} " + random_text(rng, 9),
        random_text(rng, 9) + "\n«{}»",
        "Q:{}?!" + random_text(rng, 50),
    ]
    texts = [
        templates[n % 4].format(item.upper().replace(" ", ",\n", 2))
        for n, item in enumerate(items)
    ]
    texts[7] = (
        f"{random_text(rng, (1 << 15) - 5)} {items[7]} {random_text(rng, 40_000)}"
    )
    leaks = find_leaks(
        make_documents(spark, texts),
        make_df(spark, ITEM_SCHEMA, enumerate(items)),
        index_items=index_items,
    )
    assert collect_multiset(leaks) == Counter((n, n, 1.0) for n in range(len(items)))


def test_scores_edited_copy_and_ignores_shared_instructions_and_half_items(spark):
    rng = Random(2)
    instruction = random_text(rng, 200)
    long_item = random_text(rng, 204).split()
    items = [
        " ".join(long_item),
        *(f"{instruction} {random_text(rng, 6)}" for _ in range(20)),
    ]
    texts = [
        " ".join([*long_item[:100], "typo", *long_item[101:]]),
        f"{instruction} {random_text(rng, 6)}",
        " ".join(long_item[:102]),
        " ".join(long_item[102:]),
    ]
    leaks = find_leaks(
        make_documents(spark, texts).coalesce(1),
        make_df(spark, ITEM_SCHEMA, enumerate(items)),
    )
    assert collect_multiset(leaks) == {(0, 0, round(195 / 205, 12)): 1}


def test_detects_edited_copies_just_above_threshold(spark):
    rng = Random(4)
    items = [random_text(rng, rng.randrange(50, 90)).split() for _ in range(200)]

    def replace_random_word(words):
        position = rng.randrange(len(words))
        return [*words[:position], "typo", *words[position + 1 :]]

    def replace_suffix(words):
        suffix_length = (len(words) - 4) // 9
        return [*words[:-suffix_length], random_text(rng, suffix_length)]

    copies = [
        edit(words) for edit in (replace_random_word, replace_suffix) for words in items
    ]
    texts = [
        " ".join([random_text(rng, 20), *words, random_text(rng, 20)])
        for words in copies
    ]
    leaks = find_leaks(
        make_documents(spark, texts),
        make_df(spark, ITEM_SCHEMA, enumerate(map(" ".join, items))),
    )
    matches = collect_multiset(leaks, "doc_id", "item_id")
    assert all(doc_id % len(items) == item_id for doc_id, item_id in matches)
    assert len(matches) >= 0.99 * len(texts)


@pytest.mark.parametrize(("threshold", "index_items"), [(0.8, 20_000), (0.5, 3)])
def test_detects_standalone_excerpts_at_or_above_threshold(
    spark, threshold, index_items
):
    rng = Random(5)
    items = [random_text(rng, size).split() for size in (9, 14, 33, 57, 64)]
    excerpt_specs = [
        (n, size, len(words) - size)
        for n, words in enumerate(items)
        for size in range(1, len(words))
    ]
    excerpts = [
        (n, items[n][start : start + size])
        for n, size, max_start in excerpt_specs
        for start in (0, max_start // 2, max_start)
    ]
    documents = make_documents(spark, [" ".join(words) for _, words in excerpts])
    benchmark = make_df(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    scores = [
        (doc_id, n, round((len(words) - 4) / (len(items[n]) - 4), 12))
        for doc_id, (n, words) in enumerate(excerpts)
    ]
    leaks = find_leaks(
        documents, benchmark, threshold=threshold, index_items=index_items
    )
    assert collect_multiset(leaks) == Counter(
        score for score in scores if score[2] >= threshold
    )


def test_detects_question_without_its_long_shared_instruction(spark):
    rng = Random(6)
    instruction = random_text(rng, 104)
    questions = [random_text(rng, 44) for _ in range(50)]
    benchmark = make_df(
        spark,
        ITEM_SCHEMA,
        enumerate(f"{instruction} {question}" for question in questions),
    )
    leaks = find_leaks(make_documents(spark, [instruction, questions[7]]), benchmark)
    assert collect_multiset(leaks, "doc_id", "item_id") == {(1, 7): 1}


def test_removes_leaks_and_preserves_edge_case_and_duplicate_rows(spark):
    item = random_text(Random(3), 20)
    benchmark = add_conflicting_columns(
        make_df(
            spark,
            ITEM_SCHEMA,
            [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "one")],
        )
    )
    clean_df = add_conflicting_columns(
        make_df(
            spark, "doc_id long, text string", [*enumerate(EDGE_CASE_TEXTS), (3, "one")]
        )
    )
    contaminated_df = add_conflicting_columns(
        make_df(
            spark, "doc_id long, text string", [(50, item), (50, item), (None, item)]
        )
    )
    assert collect_multiset(
        decontaminate(clean_df.union(contaminated_df), benchmark)
    ) == collect_multiset(clean_df)


@pytest.mark.parametrize(
    ("texts", "items"), [([], ["a b c d e f"]), (["a b c d e f"], [])]
)
def test_empty_corpus_or_benchmark_has_no_leaks(spark, texts, items):
    result_df = flag_contamination(
        make_documents(spark, texts), make_df(spark, ITEM_SCHEMA, enumerate(items))
    )
    assert collect_multiset(result_df) == Counter(
        [(0, False, 0, None, None)] * len(texts)
    )
