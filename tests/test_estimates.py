"""Tests comparing sketch-based estimates with exact results."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from staymix.plans.estimates.guest_counts import (
    country_overlaps,
    rollup_guest_estimates,
    monthly_guest_sketches,
)
from staymix.plans.estimates.travel import find_frequent_routes
from tests.support import collect_multiset, make_df, sql_rows

GUESTS_SQL = """
    SELECT hotel_id, month, count(*), count(DISTINCT user_id)
    FROM (SELECT hotel_id, strftime(check_in, '%Y-%m') AS month, user_id FROM typed_bookings)
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY CUBE (hotel_id, month)
"""
COUNTRY_GUESTS_SQL = """
    SELECT country, list(DISTINCT user_id) FROM bookings JOIN hotels ON hotels.id = hotel_id
    WHERE country IS NOT NULL AND user_id IS NOT NULL
    GROUP BY country
"""
DISTANCES_SQL = """
    SELECT posa_continent, stay_class, list(orig_destination_distance) FROM typed_bookings
    WHERE isfinite(orig_destination_distance)
    GROUP BY ALL
"""

parametrize_datasets = pytest.mark.parametrize("tables", ["sample", "awkward"])


@parametrize_datasets
def test_distinct_guest_estimates_within_tolerance_at_every_level(
    results, folders, tables
):
    exact = {
        (hotel, month): counts
        for hotel, month, *counts in sql_rows(folders[tables], GUESTS_SQL)
    }
    for row in results.rows("approx_distinct_guests", tables):
        bookings, guests = exact.pop((row["hotel_id"], row["month"]))
        dimensions = [
            name
            for name, column in (("hotel", "hotel_id"), ("month", "month"))
            if row[column] is not None
        ]
        assert (row["level"], row["bookings"]) == (
            "_".join(dimensions) or "all",
            bookings,
        )
        assert row["guests"] == pytest.approx(guests, rel=0.05, abs=2)
    assert not exact


@parametrize_datasets
def test_overlap_estimates_within_tolerance_for_every_country_pair(
    results, folders, tables
):
    guests = {
        country: set(users)
        for country, users in sql_rows(folders[tables], COUNTRY_GUESTS_SQL)
    }
    pairs = results.rows("approx_guest_overlap", tables)
    assert sorted((row["country_a"], row["country_b"]) for row in pairs) == list(
        combinations(sorted(guests), 2)
    )
    for row in pairs:
        a = guests[row["country_a"]]
        b = guests[row["country_b"]]
        assert abs(row["shared_guests"] - len(a & b)) <= max(0.02 * len(a | b), 2)


@parametrize_datasets
def test_distance_quantiles_within_rank_error(results, folders, tables):
    exact = {
        (continent, label): sorted(values)
        for continent, label, values in sql_rows(folders[tables], DISTANCES_SQL)
    }
    for row in results.rows("approx_distance_quantiles", tables):
        values = exact.pop((row["posa_continent"], row["stay_class"]))
        size = len(values)
        assert row["bookings"] == size
        for percentile in (50, 90, 99):
            allowed = [
                value
                for rank, value in enumerate(values, 1)
                if abs(rank - percentile * size / 100) <= 0.002 * size + 1
            ]
            assert allowed[0] <= row[f"p{percentile}"] <= allowed[-1]
    assert not exact


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    ids_df = spark.range(300_000).withColumn("hotel_id", F.lit(1))
    ids_df = ids_df.union(
        spark.range(200_000, 400_000).withColumn("hotel_id", F.lit(2))
    )
    date_cols = dict.fromkeys(["date_time", "srch_ci", "srch_co"], F.lit("2017-01-05"))
    bookings = ids_df.withColumns({"user_id": F.col("id").cast("int"), **date_cols})

    sketches = monthly_guest_sketches(bookings)
    assert sketches.select(F.max(F.length("sketch"))).first()[0] < 20_000
    assert rollup_guest_estimates(sketches).filter(
        "level = 'all'"
    ).first().guests == pytest.approx(400_000, rel=0.03)
    overlap = country_overlaps(
        bookings, make_df(spark, "id bigint, country string", [(1, "AA"), (2, "BB")])
    )
    assert overlap.first().shared_guests == pytest.approx(100_000, abs=0.02 * 400_000)


def test_finds_frequent_route_just_above_threshold_among_rare_routes(spark):
    routes = spark.range(200_000).selectExpr(
        "1 AS user_location_region", "if(id % 990 = 0, -1, id) AS hotel_id"
    )
    assert collect_multiset(find_frequent_routes(routes)) == {(1, -1, 203, 200_000): 1}
