"""Exact geospatial nearest-neighbour search that avoids all-pairs comparison in dense areas."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymix.functions.geo import (
    AXES,
    TOLERANCE_KM,
    grid_cell_key,
    neighbour_cell_keys,
    great_circle_km,
    cell_size_for_radius,
)
from staymix.functions.numbers import total
from staymix.operators.joins import lookup_join
from staymix.sources.scratch import store

_SPLITS_PER_SIDE = 8


def _box_distances() -> tuple[Column, Column]:
    """Return the minimum and maximum Euclidean distance from `place` to a cell's bounding box."""
    offsets = [
        (
            F.col(f"low_{a}") - F.col(f"place.{a}"),
            F.col(f"place.{a}") - F.col(f"high_{a}"),
        )
        for a in AXES
    ]
    min_squared = total(
        F.greatest(below, above, F.lit(0.0)) ** 2 for below, above in offsets
    )
    max_squared = total(F.least(below, above) ** 2 for below, above in offsets)
    return F.sqrt(min_squared), F.sqrt(max_squared)


def _find_candidate_cells(
    probes: DataFrame,
    points: DataFrame,
    query_key: str,
    group_key: str,
    radius_km: float,
) -> DataFrame:
    """Find the cells in each query point's probed areas that may contain its nearest target, with their point counts."""
    cells = points.groupBy(group_key, "area", "cell").agg(
        F.count("*").alias("spots"),
        *(F.min(f"place.{axis}").alias(f"low_{axis}") for axis in AXES),
        *(F.max(f"place.{axis}").alias(f"high_{axis}") for axis in AXES),
    )
    min_distance, max_distance = _box_distances()
    upper_bound = F.least(
        F.min(max_distance).over(Window.partitionBy(query_key, group_key)),
        F.lit(radius_km),
    )
    return (
        lookup_join(probes, cells, [group_key, "area"])
        .select(
            query_key,
            group_key,
            "place",
            "cell",
            "spots",
            (min_distance <= upper_bound + TOLERANCE_KM).alias("promising"),
        )
        .filter("promising")
    )


def nearest_within(
    queries: DataFrame,
    targets: DataFrame,
    query_key: str,
    group_key: str,
    radius_km: float,
    cell_limit: int = 128,
) -> DataFrame:
    """Find each query point's nearest target in the same group that is at most `radius_km` away.

    Targets are indexed on a grid. A query point is compared with a cell's targets only if there are at most
    `cell_limit`. Denser cells are subdivided, and only sub-cells that could contain the nearest target are searched.

    Args:
        queries: Has the columns named by `query_key` and `group_key`, which together are unique, and a `place`.
        targets: Has the column named by `group_key`, a `place` and a `target`. Ties go to the smallest `target`.
            It is read more than once, so pass a materialised table.

    Returns:
        The `query_key` and `group_key` columns, `distance_km` and `target`, for query points with a target in range.
    """
    cell_size_km = cell_size_for_radius(radius_km)
    probes = queries.select(
        query_key,
        group_key,
        "place",
        F.explode(neighbour_cell_keys(F.col("place"), cell_size_km)).alias("area"),
    )
    points = targets.withColumn("area", grid_cell_key(F.col("place"), cell_size_km))
    candidates = []
    while True:
        points = points.withColumn("cell", grid_cell_key(F.col("place"), cell_size_km))
        candidate_cells = store(
            _find_candidate_cells(probes, points, query_key, group_key, radius_km),
            "reached-cells",
        )
        needs_split = (F.col("spots") > cell_limit) & F.lit(cell_size_km > TOLERANCE_KM)
        cell_targets = points.select(
            group_key, "cell", F.col("place").alias("target_place"), "target"
        )
        candidates.append(
            candidate_cells.filter(~needs_split).join(cell_targets, [group_key, "cell"])
        )

        probes = candidate_cells.filter(needs_split).select(
            query_key, group_key, "place", F.col("cell").alias("area")
        )
        if probes.isEmpty():
            break
        split_areas = probes.select(group_key, "area").distinct()
        points = lookup_join(
            points.withColumn("area", F.col("cell")),
            split_areas,
            [group_key, "area"],
            "semi",
        )
        # Deduplicate targets with identical coordinates: splitting cannot separate them, and only one can be selected.
        points = store(
            points.groupBy(group_key, "area", "place").agg(
                F.min("target").alias("target")
            ),
            "spots",
        )
        cell_size_km /= _SPLITS_PER_SIDE

    return (
        reduce(DataFrame.unionByName, candidates)
        .withColumn(
            "distance_km", great_circle_km(F.col("place"), F.col("target_place"))
        )
        .filter(F.col("distance_km") <= radius_km)
        .groupBy(query_key, group_key)
        .agg(F.min(F.struct("distance_km", "target")).alias("nearest"))
        .select(query_key, group_key, "nearest.*")
    )
