"""Tests for column expressions and settings validation."""

from datetime import timedelta
from math import inf, nan, pi

import pytest
from pyspark.sql import functions as F

from staymix import STAY_CLASSES, Band, Settings, StayScheme
from staymix.functions.dates import (
    format_timestamp,
    try_parse_date,
    try_parse_timestamp,
)
from staymix.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    has_valid_coordinates,
)
from staymix.functions.numbers import finite_or_null
from staymix.functions.stay_classes import counter_of, first_max_by_count, mix_distance
from staymix.sources.schemas import counter_fields_ddl
from tests.support import make_df


def evaluate(spark, schema, rows, expression):
    return [
        value for (value,) in make_df(spark, schema, rows).select(expression).collect()
    ]


def assert_maps(spark, input_type, expression, expected):
    assert evaluate(spark, f"x {input_type}", zip(expected), expression) == list(
        expected.values()
    )


def test_date_parsing_accepts_format_variants_and_returns_null_if_invalid(spark):
    valid = dict.fromkeys(
        ["2017-01-05", "2017-1-5", " 2017-01-05\t", "2017-01-05Tlate"], "2017-01-05"
    )
    partial = {"2017": "2017-01-01", "2017-02": "2017-02-01"}
    invalid = dict.fromkeys(
        [
            None,
            "",
            "n/a",
            "2016-02-30",
            "05/01/2017",
            "170105",
            "2017015",
            "-2017-01-05",
        ]
    )
    assert_maps(
        spark, "string", try_parse_date("x").cast("string"), valid | partial | invalid
    )


def test_timestamp_parsing_applies_utc_offset_and_requires_date(spark):
    expected = {
        "2017-01-05 08:00:10": "2017-01-05T08:00:10.000+0000",
        "2017-01-05T08:00:10.25Z": "2017-01-05T08:00:10.250+0000",
        "2017-01-05T01:00:00+02:00": "2017-01-04T23:00:00.000+0000",
        "2017-01-05": "2017-01-05T00:00:00.000+0000",
        "2017-01-05 25:00:00": None,
        "08:00:10": None,
        "2017-1-5 8:00-0130": "2017-01-05T09:30:00.000+0000",
        "2017-01-05 08:00:10 PST": None,
        "2017-01-05 08:00:10 Europe/Paris": None,
        "2017015": None,
    }
    assert_maps(spark, "string", format_timestamp(try_parse_timestamp("x")), expected)


def test_classifies_stays_at_band_boundaries(spark):
    boundaries = {
        "Erroneous data": [None, -1, 0, 30],
        "Short stay": [1],
        "Standard stay": [2, 7],
        "Standard extended stay": [8, 14],
        "Long stay": [15, 29],
    }
    expected = {
        nights: label for label, lengths in boundaries.items() for nights in lengths
    }
    assert_maps(spark, "int", STAY_CLASSES.classify(F.col("x")), expected)


@pytest.mark.parametrize(
    ("counts", "winner"),
    [
        ((1, 2, 0, 0, 0), "Standard stay"),
        ((2, 0, 0, 0, 0), "Short stay"),
        ((3, 0, 0, 3, 0), "Short stay"),
        ((0, 0, 0, 3, 3), "Long stay"),
        ((1, 1, 1, 1, 2), "Erroneous data"),
        ((0, 0, 0, 0, 0), "Short stay"),
        ((None, None, 0, None, 0), "Standard extended stay"),
        ((None,) * 5, "Erroneous data"),
    ],
)
def test_most_popular_returns_first_class_with_max_count(spark, counts, winner):
    schema = counter_fields_ddl([counter_of(label) for label in STAY_CLASSES.labels])
    assert evaluate(spark, schema, [counts], STAY_CLASSES.most_popular()) == [winner]


def test_first_max_by_count_handles_ties_and_nulls(spark):
    arrays = [
        [(1, "a"), (4, "b"), (4, "c")],
        [(None, "a"), (-2, "b")],
        [(None, "a")],
        [],
        None,
    ]
    actual = evaluate(
        spark,
        "x array<struct<count: int, label: string>>",
        zip(arrays),
        first_max_by_count(F.col("x")),
    )
    assert actual == [(4, "b"), (-2, "b"), None, None, None]


def test_non_finite_values_become_null(spark):
    assert_maps(
        spark,
        "double",
        finite_or_null("x"),
        {-1.5: -1.5, 0.0: 0.0, nan: None, inf: None, -inf: None, None: None},
    )


def test_total_variation_distance_ranges_from_zero_to_one(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([0.5, 0.5], [0.75, 0.25]),
        ([1.0, 0.0], [0.0, 1.0]),
    ]
    assert evaluate(
        spark, "a array<double>, b array<double>", pairs, mix_distance("a", "b")
    ) == [0, 0.25, 1]


def test_great_circle_distance_across_antimeridian_and_pole(spark):
    point_type = "struct<latitude: double, longitude: double>"
    pairs = [((0, 179.5), (0, -179.5)), ((89.5, 0), (89.5, 180)), ((0, 0), (0, 180))]
    actual = evaluate(
        spark,
        f"a {point_type}, b {point_type}",
        pairs,
        great_circle_km(F.col("a"), F.col("b")),
    )
    assert actual == pytest.approx(
        [degrees * pi * EARTH_RADIUS_KM / 180 for degrees in (1, 1, 180)]
    )


def test_placeholder_missing_and_out_of_range_coordinates_are_invalid(spark):
    points = [(90, -180), (0, 1), (0, 0), (91, 0), (0, 181), (nan, 1), (None, 1)]
    actual = evaluate(
        spark, "latitude double, longitude double", points, has_valid_coordinates()
    )
    assert [point for point, is_valid in zip(points, actual) if is_valid] == points[:2]


@pytest.mark.parametrize(
    "wrong",
    [{"history_year": "16"}, {"window": timedelta(0)}, {"lateness": timedelta(-1)}],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)


def test_rejects_labels_with_colliding_counter_names():
    with pytest.raises(ValueError, match="counter names"):
        StayScheme((Band("Mini break", 1, 2), Band("mini-break", 3, 4)), "Other")
