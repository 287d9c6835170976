"""Tests for exact top-k vector search against brute-force pairwise scoring."""

from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from staymix.llm.vector_search import (
    nearest_embeddings,
    quantise_embeddings,
    top_inner_products,
    voronoi_tiles,
)
from tests.llm.support import run_reference_sql, add_conflicting_columns
from tests.support import assert_same_rows, collect_multiset, make_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"
SMALL_TILES = {"tile_queries": 8, "tile_rows": 64}


def brute_force_top_k(queries, rows, k):
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def run_search(spark, queries, rows, k, **tile_options):
    input_dfs = (
        add_conflicting_columns(make_df(spark, VECTOR_SCHEMA, vectors))
        for vectors in (queries, rows)
    )
    return sorted(
        map(tuple, top_inner_products(*input_dfs, k, **tile_options).collect())
    )


def generate_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centroids = 1000 * np.eye(8, dtype=int)[np.arange(count) % 8]
    return list(enumerate((centroids + rng.integers(-9, 9, (count, 8))).tolist()))


def test_sample_neighbours_match_reference_sql(spark, corpus):
    expected = run_reference_sql(
        "nearest_embeddings", embeddings=pq.read_table(f"{corpus}/embeddings.parquet")
    )
    assert_same_rows(nearest_embeddings(spark, corpus), expected)


@pytest.mark.parametrize("shape", ["clusters", "ties", "plane"])
def test_search_with_pruning_and_tiling_matches_brute_force(spark, shape):
    rng = np.random.default_rng(2)
    uniform_vectors = {
        "ties": rng.integers(-1, 2, (600, 3)),
        "plane": rng.integers(-99, 99, (600, 2)),
    }
    rows = (
        generate_clustered_vectors(600)
        if shape == "clusters"
        else list(enumerate(uniform_vectors[shape].tolist()))
    )
    assert run_search(spark, rows[::7], rows, 5, **SMALL_TILES) == brute_force_top_k(
        rows[::7], rows, 5
    )


def test_tiling_prunes_distant_groups_and_spreads_duplicates_across_tiles(spark):
    rows = generate_clustered_vectors(1200) + [
        (2000 + n, [1000, 0, 0, 0, 0, 0, 0, 0]) for n in range(600)
    ]
    _, candidates_df, _ = voronoi_tiles(
        make_df(spark, VECTOR_SCHEMA, rows[:64]),
        make_df(spark, VECTOR_SCHEMA, rows),
        5,
        **SMALL_TILES,
    )
    assert candidates_df.count() < 0.3 * len(rows) * len(
        collect_multiset(candidates_df, "`group`")
    )
    assert (
        max(collect_multiset(candidates_df, "`group`", "splits", "lanes").values())
        < 2 * SMALL_TILES["tile_rows"]
    )


def test_handles_edge_case_vectors_and_ignores_invalid_rows(spark):
    valid_rows = [
        (0, [2**30, 1]),
        (1, [2**30, 3]),
        (2, []),
        (3, [0, 0, 5]),
        (4, [-1]),
        (4, [-1]),
    ]
    invalid_rows = [(None, [1]), (5, None), (6, [1, None]), (7, [2**62]), (4, [9])]
    assert run_search(
        spark, valid_rows + invalid_rows, valid_rows + invalid_rows, 10
    ) == brute_force_top_k(valid_rows[:5], valid_rows[:5], 10)


@pytest.mark.parametrize(
    ("queries", "rows"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [0])], [(1, [0])])]
)
def test_empty_input_or_self_match_returns_no_neighbours(spark, queries, rows):
    assert run_search(spark, queries, rows, 5) == []


def test_quantisation_drops_embeddings_with_null_or_non_finite_values(spark):
    rows = enumerate([[0.5, -0.001], None, [1.0, None], [nan], [inf], [-inf]])
    embeddings = make_df(spark, "vec_id long, embedding array<float>", rows)
    assert collect_multiset(quantise_embeddings(embeddings), "string(vector)") == {
        ("[128, -1]",): 1
    }
