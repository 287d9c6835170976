"""Exact nearest neighbours of each hotel by the Jaccard similarity of their guest sets.

A guest of n hotels generates n * n hotel pairs, so one agency can produce more pairs than all other guests combined.
Only *low-degree* guests, who have a bounded number of hotels, are therefore expanded into pairs. *High-degree* guests
still count in full: they are added afterwards, for only the candidate pairs that can reach a hotel's top k.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymix.functions.numbers import zero_if_null
from staymix.operators.bookings import filter_not_null
from staymix.operators.graphs import add_reverse_edges, find_communities
from staymix.operators.joins import lookup_join, tiled_join
from staymix.operators.ordering import top_n_per_group
from staymix.session import get_shuffle_partitions
from staymix.sources.scratch import store
from staymix.sources.shipping import ship_library

PAIR_KEY = ["source", "target"]

# A single shared guest is as likely to be coincidence as real similarity.
MIN_SHARED_GUESTS = 2

_HOTELS_PER_BLOCK = 1024


def distinct_visits(bookings: DataFrame) -> DataFrame:
    """Return the distinct (`user_id`, `hotel_id`) pairs, with each user's hotel count in `hotels`."""
    visits = (
        filter_not_null(bookings, "user_id", "hotel_id")
        .select("user_id", "hotel_id")
        .distinct()
    )
    hotel_counts = visits.groupBy("user_id").agg(F.count("hotel_id").alias("hotels"))
    return store(lookup_join(visits, hotel_counts, "user_id"), "visits")


def _count_shared_guests(visits: DataFrame) -> DataFrame:
    """Count `shared_guests` for each hotel pair in the given visits, with the smaller id as `source`."""
    later_hotels = F.slice("booked", F.col("index") + 2, F.size("booked"))
    return (
        visits.groupBy("user_id")
        .agg(F.sort_array(F.collect_list("hotel_id")).alias("booked"))
        .select("booked", F.posexplode("booked").alias("index", "source"))
        .select("source", F.explode(later_hotels).alias("target"))
        .groupBy(PAIR_KEY)
        .agg(F.count("*").alias("shared_guests"))
    )


def _score_pairs(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Keep the pairs with at least `MIN_SHARED_GUESTS` and add their Jaccard `similarity`."""
    eligible = pairs.filter(F.col("shared_guests") >= MIN_SHARED_GUESTS)
    eligible = lookup_join(eligible, sizes.toDF("target", "its_guests"), "target")
    eligible = lookup_join(eligible, sizes.toDF("source", "guests"), "source")
    similarity = F.col("shared_guests") / (
        F.col("guests") + F.col("its_guests") - F.col("shared_guests")
    )
    return eligible.select(*PAIR_KEY, "shared_guests", similarity.alias("similarity"))


def _top_similar_pairs(pairs: DataFrame, sizes: DataFrame, count: int) -> DataFrame:
    """Return the `count` most similar targets for each `source` among the given pairs."""
    return top_n_per_group(
        add_reverse_edges(_score_pairs(pairs, sizes)),
        ["source"],
        [F.desc("similarity"), "target"],
        count,
    )


def _incidence_matrix(hotels: pa.Table, guest_ids: np.ndarray) -> np.ndarray:
    """Build a binary hotel-by-guest matrix from each hotel's high-degree guests. `guest_ids` must be sorted."""
    rows = pc.list_parent_indices(hotels["broad"]).to_numpy()
    flat_ids = pc.list_flatten(hotels["broad"]).to_numpy()
    matrix = np.zeros((len(hotels), len(guest_ids)), np.float32)
    mask = np.isin(flat_ids, guest_ids)
    matrix[rows[mask], np.searchsorted(guest_ids, flat_ids[mask])] = 1
    return matrix


def _top_k_in_tile(seekers: pa.Table, partners: pa.Table, count: int) -> pa.Table:
    """Pair each hotel in `seekers` with its `count` most similar `partners`, counting only high-degree shared guests."""
    partners = partners.sort_by("hotel_id")
    common_guests = np.intersect1d(
        *(pc.list_flatten(side["broad"]).to_numpy() for side in (seekers, partners))
    )
    overlap = np.zeros((len(seekers), len(partners)))
    for guest_ids in np.array_split(
        common_guests, len(common_guests) // _HOTELS_PER_BLOCK + 1
    ):
        overlap += (
            _incidence_matrix(seekers, guest_ids)
            @ _incidence_matrix(partners, guest_ids).T
        )
    query_ids = seekers["hotel_id"].to_numpy()
    candidate_ids = partners["hotel_id"].to_numpy()
    overlap[(overlap < MIN_SHARED_GUESTS) | (query_ids[:, None] == candidate_ids)] = 0
    similarity = overlap / (
        seekers["guests"].to_numpy()[:, None] + partners["guests"].to_numpy() - overlap
    )
    top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, :count]
    rows, ranks = np.nonzero(np.take_along_axis(overlap, top_indices, axis=1))
    return pa.table(
        dict(
            zip(
                PAIR_KEY,
                np.sort(
                    [query_ids[rows], candidate_ids[top_indices[rows, ranks]]], axis=0
                ),
            )
        )
    )


def _group_into_blocks(hotels: DataFrame, name: str) -> DataFrame:
    """Group hotels by their highest-degree guest and salt each group into blocks of bounded size."""
    salt_counts = hotels.groupBy("broadest").agg(
        F.ceil(F.count("*") / _HOTELS_PER_BLOCK).alias("lanes")
    )
    block = F.xxhash64("broadest", F.pmod(F.xxhash64("hotel_id"), "lanes")).alias(name)
    return store(
        lookup_join(hotels, salt_counts, "broadest").select(
            block, "hotel_id", "guests", "broad", "broadest"
        ),
        name,
    )


def _high_degree_guest_profiles(
    high_degree_visits: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return each hotel's high-degree guests (`broad`), highest-degree guest (`broadest`) and total `guests`."""
    top_guest = F.max(F.struct("hotels", "user_id"))["user_id"].alias("broadest")
    profiles = high_degree_visits.groupBy("hotel_id").agg(
        F.sort_array(F.collect_list("user_id")).alias("broad"), top_guest
    )
    return store(profiles.join(sizes, "hotel_id"), "broad-guests")


def _high_degree_only_candidates(
    profiles: DataFrame, thresholds: DataFrame, count: int
) -> DataFrame:
    """Generate the pairs that could reach a hotel's top k through high-degree guests alone, using three pruning rules.

    1. A hotel is skipped as a query if its fraction of high-degree guests is below `floor`, its k-th best similarity.

    2. Candidates with identical high-degree guests differ only in guest count, and smaller ones score higher. Only
       the `count` smallest are kept, plus one to allow for a self-match.

    3. A pair needs two shared guests, so it must share one who is not the highest-degree guest of either hotel.

    The remaining hotels are grouped into blocks. Each pair of blocks is compared once by matrix multiplication, and
    only the top `count` matches per query hotel are emitted.
    """
    spark = profiles.sparkSession
    ship_library(spark)
    eligible = profiles.filter(F.size("broad") >= MIN_SHARED_GUESTS)
    can_reach_threshold = F.size("broad") / F.col("guests") >= zero_if_null("floor")
    sides = {
        "seekers": eligible.join(thresholds, "hotel_id", "left").filter(
            can_reach_threshold
        ),
        "partners": top_n_per_group(
            eligible, ["broad"], ["guests", "hotel_id"], count + 1
        ),
    }
    sides = {name: _group_into_blocks(hotels, name) for name, hotels in sides.items()}
    other_guests = F.explode(F.array_remove("broad", F.col("broadest"))).alias(
        "user_id"
    )
    block_guests = (
        hotels.select(name, other_guests).distinct() for name, hotels in sides.items()
    )
    tiles = store(
        tiled_join(*block_guests, "user_id").select(*sides).distinct(), "tiles"
    )
    queries, candidates = (
        hotels.join(tiles, name)
        .repartition(get_shuffle_partitions(spark), *sides)
        .groupBy(*sides)
        for name, hotels in sides.items()
    )
    cogrouped = queries.cogroup(candidates)
    return cogrouped.applyInArrow(
        lambda left, right: _top_k_in_tile(left, right, count),
        "source bigint, target bigint",
    )


def _add_high_degree_guest_counts(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the number of shared high-degree guests to each pair's `shared_guests`."""
    for key in PAIR_KEY:
        pairs = lookup_join(
            pairs,
            profiles.selectExpr(f"hotel_id AS {key}", f"broad AS of_{key}"),
            key,
            "left",
        )
    overlap = zero_if_null(F.array_size(F.array_intersect("of_source", "of_target")))
    return pairs.select(
        *PAIR_KEY, (F.col("shared_guests") + overlap).alias("shared_guests")
    )


def _guests_per_hotel(visits: DataFrame) -> DataFrame:
    return visits.groupBy("hotel_id").agg(F.count("*").alias("guests"))


def find_similar_hotels(
    visits: DataFrame, count: int, ordinary_limit: int = 500
) -> DataFrame:
    """Find the top `count` hotels by Jaccard similarity for each hotel in the output of `distinct_visits`.

    `ordinary_limit` is the maximum number of hotels for a low-degree guest. It affects execution, not the result.

    Returns:
        `hotel_id`, `position`, `other_hotel_id`, `shared_guests` and `similarity`.
    """
    sizes = _guests_per_hotel(visits)
    pairs = _count_shared_guests(
        visits.filter(F.col("hotels").between(2, ordinary_limit))
    )
    high_degree_visits = visits.filter(F.col("hotels") > ordinary_limit)
    if not high_degree_visits.isEmpty():
        pairs = store(pairs, "hotel-pairs")
        profiles = _high_degree_guest_profiles(high_degree_visits, sizes)
        kth_neighbours = _top_similar_pairs(pairs, sizes, count).filter(
            F.col("position") == count
        )
        thresholds = kth_neighbours.selectExpr(
            "source AS hotel_id", "similarity AS floor"
        )
        candidates = store(
            _high_degree_only_candidates(profiles, thresholds, count), "contenders"
        )
        pairs = pairs.unionByName(candidates.withColumn("shared_guests", F.lit(0)))
        pairs = _add_high_degree_guest_counts(
            pairs.groupBy(PAIR_KEY).agg(F.sum("shared_guests").alias("shared_guests")),
            profiles,
        )
    return _top_similar_pairs(pairs, sizes, count).selectExpr(
        "source AS hotel_id",
        "position",
        "target AS other_hotel_id",
        "shared_guests",
        "similarity",
    )


def build_hotel_edges(visits: DataFrame, ordinary_limit: int = 500) -> DataFrame:
    """Build an edge for each hotel pair in `distinct_visits` with enough shared guests, counting guests of any degree.

    Hotels that share two high-degree guests must share one who is not the highest-degree guest of either. A single
    agency therefore generates no pairs, and pairs from overlapping agencies are generated with a tiled join.
    `ordinary_limit` does not affect the result.

    Returns:
        `source` (the smaller id), `target`, `shared_guests` and `similarity`.
    """
    sizes = _guests_per_hotel(visits)
    pairs = _count_shared_guests(
        visits.filter(F.col("hotels").between(2, ordinary_limit))
    )
    high_degree_visits = visits.filter(F.col("hotels") > ordinary_limit)
    if not high_degree_visits.isEmpty():
        profiles = _high_degree_guest_profiles(high_degree_visits, sizes)
        other_guests = profiles.select(
            "hotel_id", F.explode(F.array_remove("broad", F.col("broadest")))
        )
        candidates = tiled_join(
            *(other_guests.toDF(key, "user_id") for key in PAIR_KEY), "user_id"
        ).filter("source < target")
        pairs = pairs.unionByName(
            candidates.select(*PAIR_KEY, F.lit(0).alias("shared_guests"))
        )
        pairs = _add_high_degree_guest_counts(
            pairs.groupBy(PAIR_KEY).agg(F.sum("shared_guests").alias("shared_guests")),
            profiles,
        )
    return _score_pairs(pairs, sizes)


def hotel_markets(visits: DataFrame) -> DataFrame:
    """Return each hotel in `distinct_visits` with its `guests` count and `market`, a community of co-booked hotels.

    All shared guests are counted, and all edges from `build_hotel_edges` are kept.
    Edges are weighted by similarity, which is normalised by size, so a very popular hotel does not merge markets.
    """
    sizes = _guests_per_hotel(visits)
    edges = build_hotel_edges(visits).select(
        *PAIR_KEY, F.col("similarity").alias("weight")
    )
    labelled = sizes.join(
        find_communities(edges).toDF("hotel_id", "market"), "hotel_id", "left"
    )
    return labelled.withColumn("market", F.coalesce("market", "hotel_id"))
