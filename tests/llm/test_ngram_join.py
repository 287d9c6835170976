"""Tests for the n-gram Jaccard similarity join against a brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest

from staymix.llm import ngram_join
from staymix.llm.ngram_join import (
    NgramJoin,
    near_copy_components,
    remove_near_duplicates,
)
from tests import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents,
    apply_random_edits,
    random_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_multiset, make_df


def ngram_set(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def generate_near_duplicate_texts(rng):
    """Generate near-duplicate clusters spanning the thresholds, an edit chain and unrelated texts sharing a passage."""
    passage = random_text(rng, 50)
    chain = [random_text(rng, 150)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    bases = [random_text(rng, rng.randrange(8, 90), "ab") for _ in range(12)]
    texts = [
        apply_random_edits(rng, base, rng.randrange(4))
        for base in bases
        for _ in range(10)
    ]
    texts += [
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            f"{passage} {random_text(rng, suffix_length)}"
            for suffix_length in range(25)
        ),
    ]
    return rng.sample(texts, len(texts))


def test_sample_components_match_reference_sql(spark, corpus):
    expected = run_reference_sql(
        "near_copy_components", documents=pq.read_table(f"{corpus}/documents.parquet")
    )
    assert_same_rows(near_copy_components(spark, corpus), expected)


@pytest.mark.parametrize(
    ("width", "threshold", "pair_fragments"),
    [(4, "0.85", 8), (5, "0.8", 3), (2, "0.5", 1)],
)
def test_edges_and_components_match_brute_force(
    spark, width, threshold, pair_fragments
):
    texts = generate_near_duplicate_texts(Random(width))
    ngram_sets = [ngram_set(text, width) for text in texts]
    edges = [
        (a, b, len(ngram_sets[a] & ngram_sets[b]))
        for a, b in combinations(range(len(ngram_sets)), 2)
        if ngram_sets[a]
        and len(ngram_sets[a] & ngram_sets[b])
        >= Fraction(threshold) * len(ngram_sets[a] | ngram_sets[b])
    ]
    component_ids = brute_force.components([edge[:2] for edge in edges])
    join = NgramJoin.over(
        make_documents(spark, texts).repartition(4),
        width,
        float(threshold),
        30_000,
        pair_fragments,
    )
    assert collect_multiset(join.components()) == Counter(
        (n, len(ngrams), component_ids.get(n, n)) for n, ngrams in enumerate(ngram_sets)
    )
    representative_edges = [
        edge
        for edge in edges
        if all(ngram_sets.index(ngram_sets[doc_id]) == doc_id for doc_id in edge[:2])
    ]
    assert collect_multiset(join.links(), "source", "target", "overlap") == Counter(
        representative_edges
    )


def test_candidate_pair_count_is_linear_in_near_duplicate_cluster_size(
    spark, monkeypatch
):
    rng, row_counts = Random(1), Counter()
    original_store = ngram_join.store_and_release

    def store_and_count(df, label):
        stored_df = original_store(df, label)
        row_counts[label] += stored_df.count()
        return stored_df

    monkeypatch.setattr(ngram_join, "store_and_release", store_and_count)
    base = random_text(rng, 200)
    documents = make_documents(
        spark, [apply_random_edits(rng, base, 1) for _ in range(1500)] + [base] * 1500
    )
    assert collect_multiset(NgramJoin.over(documents).components(), "component_id") == {
        (0,): 3000
    }
    assert 0 < row_counts["candidates"] < 20 * 1500


def test_deduplication_keeps_one_document_per_cluster_with_all_columns(spark):
    words = random_text(Random(2), 14).split()
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[3:])
    retained_rows = [
        (1, " ".join(words)),
        (3, below_threshold),
        (4, None),
        (5, ""),
        (None, "a b"),
        (6, "a b"),
        (9, "p"),
        (9, "q"),
    ]
    duplicate_rows = [(2, at_threshold), (6, "a b"), (7, "A \n B"), (10, "q")]
    schema = "doc_id long, text string"
    documents, expected = (
        add_conflicting_columns(make_df(spark, schema, rows))
        for rows in (retained_rows + duplicate_rows, retained_rows)
    )
    assert collect_multiset(remove_near_duplicates(documents)) == collect_multiset(
        expected
    )


def test_empty_input_has_no_components(spark):
    assert NgramJoin.over(make_documents(spark, [])).components().isEmpty()
