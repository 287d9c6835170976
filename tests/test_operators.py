"""Compare generic operators with brute-force results, using low thresholds to exercise the hot-key code paths."""

from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from staymix.functions.geo import make_geo_point
from staymix.operators import co_booking
from staymix.operators.co_booking import (
    distinct_visits,
    build_hotel_edges,
    find_similar_hotels,
)
from staymix.operators.graphs import connected_components, page_rank, propagate_labels
from staymix.operators.joins import tiled_join
from staymix.operators.nearest import nearest_within
from staymix.operators.ordering import running_totals, consecutive_pairs
from tests import brute_force
from tests.support import collect_multiset, make_df

EDGE_SCHEMA = "source bigint, target bigint, weight bigint"


def test_tiled_join_returns_each_matching_pair_once(spark):
    left = [(1, n % 20) for n in range(23)] + [(2, 0), (3, 0), (None, 0)]
    right = [(1, n) for n in range(11)] + [(2, 5), (2, None), (4, 0), (None, 0)]
    joined = tiled_join(
        make_df(spark, "k int, a int", left),
        make_df(spark, "k int, b int", right),
        "k",
        tile_rows=4,
    )
    assert collect_multiset(joined, "k", "a", "b") == Counter(
        (k, a, b) for k, a in left for j, b in right if k and k == j
    )


def test_running_totals_carry_across_blocks(spark):
    amounts = [n * n % 7 for n in range(40)]
    df = make_df(
        spark,
        "k string, n int, amount int",
        [*(("a", *entry) for entry in enumerate(amounts)), ("b", 3, 5)],
    )
    actual = running_totals(df, ["k"], ["n"], F.floor(F.col("n") / 6), "amount")
    expected = [
        ("a", n, running_total, sum(amounts))
        for n, running_total in enumerate(accumulate(amounts))
    ]
    assert collect_multiset(
        actual, "k", "n", "running_total", "group_total"
    ) == Counter([*expected, ("b", 3, 5, 5)])


def test_consecutive_pairs_span_blocks_but_not_keys(spark):
    values = [0, 1, 2, 9, 30, 31, 55]
    df = make_df(spark, "k int, n int", [*((1, n) for n in values), (2, 4)])
    assert collect_multiset(
        consecutive_pairs(df, "k", ["n"], F.floor(F.col("n") / 5), "n")
    ) == Counter(pairwise(values))


def test_connected_components_handles_shuffled_chain_star_and_self_loop(spark):
    chain = Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((130, leaf) for leaf in range(100, 140)),
        (200, 200),
        (300, 301),
        (301, 300),
    ]
    actual = connected_components(make_df(spark, "source bigint, target bigint", edges))
    assert collect_multiset(actual) == Counter(
        item for item in brute_force.components(edges).items() if item[0] != item[1]
    )


def test_page_rank_handles_salted_hub_and_dangling_nodes(spark):
    edges = [
        *((0, leaf, leaf) for leaf in range(1, 12)),
        (1, 0, 2),
        (2, 3, 1),
        (20, 0, 5),
    ]
    actual = page_rank(make_df(spark, EDGE_SCHEMA, edges), iterations=4, lane_edges=3)
    assert dict(actual.select("node", "score").collect()) == pytest.approx(
        brute_force.page_ranks(edges, 4)
    )


def test_label_propagation_converges_on_cliques_and_isolated_pair(spark):
    cliques = [
        (a, b, 5)
        for start in (0, 10)
        for a in range(start, start + 4)
        for b in range(start, a)
    ]
    labels = propagate_labels(
        make_df(spark, EDGE_SCHEMA, [*cliques, (3, 10, 1), (20, 21, 1)])
    )
    communities = labels.groupBy("label").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted(row.nodes for row in communities.collect()) == [
        [0, 1, 2, 3],
        [10, 11, 12, 13],
        [20, 21],
    ]


@pytest.mark.parametrize("ordinary_limit", [1, 6, 500])
def test_similar_hotels_are_independent_of_agency_threshold(spark, ordinary_limit):
    rng = Random(2)
    guests = [(user, rng.randrange(25)) for user in range(40) for _ in range(3)]
    agencies = [
        (100 + size, hotel)
        for size in (12, 25, 39, 40)
        for hotel in rng.sample(range(40), size)
    ]
    visits = distinct_visits(
        make_df(
            spark,
            "user_id int, hotel_id bigint",
            [*guests, *agencies, (None, 1), (1, None)],
        )
    )
    actual = find_similar_hotels(visits, 3, ordinary_limit).drop("similarity")
    assert collect_multiset(actual) == Counter(
        brute_force.most_similar(guests + agencies, 3)
    )


def test_candidate_count_is_bounded_for_overlapping_agencies(spark, monkeypatch):
    rng = Random(3)
    stored = {}
    original_store = co_booking.store
    monkeypatch.setattr(
        co_booking,
        "store",
        lambda df, label: stored.setdefault(label, original_store(df, label)),
    )
    visits = [
        (agency, hotel) for agency in range(30) for hotel in rng.sample(range(600), 300)
    ]
    actual = find_similar_hotels(
        distinct_visits(make_df(spark, "user_id int, hotel_id bigint", visits)),
        5,
        ordinary_limit=100,
    )
    assert collect_multiset(actual.drop("similarity")) == Counter(
        brute_force.most_similar(visits, 5)
    )
    assert stored["contenders"].count() < 4 * len(visits)


@pytest.mark.parametrize("ordinary_limit", [1, 500, 1000])
def test_hotel_edges_count_every_shared_guest(spark, ordinary_limit):
    rng = Random(4)
    visits = [(user, rng.randrange(60)) for user in range(200) for _ in range(3)]
    visits += [
        (1000 + size, hotel)
        for size in (70, 510, 520, 800)
        for hotel in rng.sample(range(1200), size)
    ]
    hotel_guests = {}
    for user, hotel in visits:
        hotel_guests.setdefault(hotel, set()).add(user)
    overlaps = (
        (a, b, len(hotel_guests[a] & hotel_guests[b]))
        for a in hotel_guests
        for b in hotel_guests
        if a < b
    )
    expected = Counter(
        (a, b, n, n / len(hotel_guests[a] | hotel_guests[b]))
        for a, b, n in overlaps
        if n >= 2
    )
    actual = build_hotel_edges(
        distinct_visits(make_df(spark, "user_id int, hotel_id bigint", visits)),
        ordinary_limit,
    )
    assert collect_multiset(actual) == expected


def test_label_propagation_raises_if_not_converged(spark):
    with pytest.raises(RuntimeError, match="still change"):
        propagate_labels(
            make_df(spark, EDGE_SCHEMA, [(n, n + 1, 1) for n in range(9)]),
            max_iterations=1,
        )


@pytest.mark.parametrize("centre", [(48.85, 2.35), (-17.0, 180.0), (89.8, 0.0)])
def test_finds_nearest_neighbour_in_dense_area(spark, centre):
    rng = Random(3)

    def sample_point():
        spread = rng.choice([0.001, 0.02, 0.19])
        latitude, longitude = (
            coordinate + rng.uniform(-spread, spread) for coordinate in centre
        )
        return latitude, (longitude + 180) % 360 - 180

    def make_points_df(id_column, points):
        rows = [
            (point_id, point_id % 2, *point) for point_id, point in enumerate(points)
        ]
        schema = f"{id_column} int, team int, latitude double, longitude double"
        return make_df(spark, schema, rows).withColumn("place", make_geo_point())

    queries = [sample_point() for _ in range(60)]
    targets = [sample_point() for _ in range(80)] * 2
    expected = {}
    for query_id, query_point in enumerate(queries):
        distances = (
            (brute_force.distance_km(query_point, targets[n]), n)
            for n in range(query_id % 2, len(targets), 2)
        )
        if (nearest := min(distances))[0] <= 5:
            expected[query_id] = nearest[1]
    actual = nearest_within(
        make_points_df("seeker", queries),
        make_points_df("target", targets),
        "seeker",
        "team",
        5.0,
        cell_limit=4,
    )
    assert collect_multiset(actual, "seeker", "target") == Counter(expected.items())
