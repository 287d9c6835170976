"""Tests for duplicate listing detection, hotel flow PageRank and competitive sets."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from staymix.plans.hotels.duplicates import group_duplicates, deletion_variants
from staymix.plans.hotels.rivals import competitive_sets
from tests import brute_force
from tests.support import collect_multiset, make_bookings, make_df, sql_rows

TRANSITIONS_SQL = """
    SELECT hotel_id, next_hotel, count(*)
    FROM (
        SELECT hotel_id, lead(hotel_id) OVER (PARTITION BY user_id ORDER BY event_time, hotel_id) AS next_hotel
        FROM (SELECT DISTINCT user_id, event_time, hotel_id FROM typed_bookings)
        WHERE COLUMNS(*) IS NOT NULL
    )
    WHERE hotel_id <> next_hotel
    GROUP BY ALL
"""


def brute_force_groups(listings):
    valid_listings = [
        (hotel, re.sub(" +", " ", name.lower().strip(" ")), coords)
        for hotel, name, *coords in listings
        if None not in (name, *coords)
        and abs(coords[0]) <= 90
        and abs(coords[1]) <= 180
        and any(coords)
    ]
    edges = [
        (a, b)
        for (a, name_a, coords_a), (b, name_b, coords_b) in combinations(
            valid_listings, 2
        )
        if brute_force.distance_km(coords_a, coords_b) <= 0.25
        and brute_force.is_within_edit_distance(name_a, name_b, 2)
    ]
    groups = {hotel: hotel for hotel, *_ in listings} | brute_force.components(edges)
    sizes = Counter(groups.values())
    return Counter((hotel, group, sizes[group]) for hotel, group in groups.items())


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_duplicate_groups_match_brute_force(results, folders, tables):
    listings = sql_rows(
        folders[tables], "SELECT id, name, latitude, longitude FROM hotels"
    )
    actual = Counter(
        tuple(row.values()) for row in results.rows("duplicate_hotel_groups", tables)
    )
    assert actual == brute_force_groups(listings)


@pytest.mark.parametrize("crowd_limit", [3, 500])
def test_duplicate_groups_with_misspelled_names_in_dense_area(spark, crowd_limit):
    rng = Random(4)
    names = [
        "ab",
        "aaaaaaaa",
        "Grand Hôtel du Nord",
        "\U0001f3e8 Inn",
        "lodges" * 10,
        "lodge " * 60,
    ]

    def make_misspelled_name():
        """Generate a synthetic name with up to three random typos."""
        chars = list(rng.choice(names))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "x", "Y", " ", "\t"])
        return "".join(chars)

    listings = [
        (n, make_misspelled_name(), 50 + rng.random() / 150, 8 + rng.random() / 100)
        for n in range(150)
    ]
    hotels = make_df(
        spark, "id bigint, name string, latitude double, longitude double", listings
    )
    assert collect_multiset(
        group_duplicates(hotels, crowd_limit=crowd_limit)
    ) == brute_force_groups(listings)


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_names_within_edit_distance_share_a_deletion_variant(spark, max_edits):
    rng = Random(max_edits)
    stems = ["".join(rng.choices("ab", k=rng.randrange(8))) for _ in range(500)]
    name_groups = [
        [f"{n}<{stem}>{n}" for stem in stems[n : n + 2]] for n in range(0, 460, 2)
    ] + [stems[460:]]
    tokens = {name: set() for group in name_groups for name in group}
    for name, token in deletion_variants(
        make_df(spark, "name string", zip(tokens)), max_edits
    ).collect():
        tokens[name].add(token)
    for name_a, name_b in (
        pair for group in name_groups for pair in combinations(group, 2)
    ):
        assert tokens[name_a] & tokens[
            name_b
        ] or not brute_force.is_within_edit_distance(name_a, name_b, max_edits)


def test_long_numbered_names_produce_small_candidate_blocks(spark):
    name_expr = "concat('the grand riverside residence and serviced apartments, flat ', id, ' north wing') AS name"
    block_sizes = collect_multiset(
        deletion_variants(spark.range(3000).selectExpr(name_expr), 2), "token"
    ).values()
    assert sum(block_sizes) < 40 * 3000
    assert max(block_sizes) < 3000 / 8


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_flow_rank_matches_reference_pagerank(results, folders, tables):
    edges = sql_rows(folders[tables], TRANSITIONS_SQL)
    hotels = results.rows("hotel_flow_rank", tables)
    scores = {row["hotel_id"]: row["score"] for row in hotels}
    assert scores == pytest.approx(brute_force.page_ranks(edges, 20), rel=1e-9)
    for row in hotels:
        assert row["out_weight"] == sum(
            weight for source, _, weight in edges if source == row["hotel_id"]
        )
        assert row["in_weight"] == sum(
            weight for _, target, weight in edges if target == row["hotel_id"]
        )


def test_competitive_sets_separate_markets_connected_by_hub_hotel(spark):
    rng = Random(5)
    markets = [range(10, 16), range(20, 26), range(30, 36)]
    visits = [
        (user, hotel)
        for user in range(180)
        for hotel in [99, *rng.sample(markets[user % 3], 3)]
    ]
    visits += [(500, 50), (None, 60), (1, None)]
    actual = competitive_sets(
        make_bookings(
            spark, *({"user_id": user, "hotel_id": hotel} for user, hotel in visits)
        )
    )
    expected = [(hotel, market[0]) for market in markets for hotel in market] + [
        (50, 50),
        (60, 60),
    ]
    assert collect_multiset(
        actual.filter("hotel_id != 99"), "hotel_id", "set_id"
    ) == Counter(expected)


def test_high_degree_user_counts_as_shared_guest_for_every_hotel_pair(spark):
    hotels = range(1200)
    visits = [(user, hotel) for hotel in hotels for user in (hotel // 2, 9000)]
    actual = competitive_sets(
        make_bookings(
            spark, *({"user_id": user, "hotel_id": hotel} for user, hotel in visits)
        )
    )
    assert collect_multiset(actual, "hotel_id", "set_id") == Counter(
        (hotel, hotel - hotel % 2) for hotel in hotels
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_every_booked_hotel_is_in_exactly_one_set(results, folders, tables):
    hotels = results.rows("hotel_competitive_sets", tables)
    expected = sql_rows(
        folders[tables],
        "SELECT hotel_id, count(*) FROM bookings WHERE hotel_id IS NOT NULL GROUP BY 1",
    )
    assert sorted((row["hotel_id"], row["bookings"]) for row in hotels) == sorted(
        expected
    )
    sizes = Counter(row["set_id"] for row in hotels)
    assert all(
        row["set_size"] == sizes[row["set_id"]] and 0 <= row["mix_distance"] <= 1
        for row in hotels
    )
