"""Exact top-k maximum inner product search (MIPS), as a k-nearest-neighbour join over Voronoi cells.

The join follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). Queries and rows
are assigned to the cell of their nearest pivot. Per-cell statistics bound the distance to any query's k-th neighbour,
a row is replicated only to the query groups for which it may be within that bound, and each group is searched locally.

MIPS is reduced to nearest-neighbour search by adding a coordinate that gives all rows the same norm (Bachrach et
al. 2014). Distances are used only for pruning; scores are exact integers.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.llm.corpus import read_corpus_table
from staymix.llm.tasks import flat
from staymix.operators.ordering import top_n_per_group
from staymix.session import get_shuffle_partitions
from staymix.sources.scratch import store
from staymix.sources.shipping import ship_library

_MATCH_SCHEMA = "query_id long, vec_id long, score long"
# Exceeds the floating-point error of any distance on the unit sphere.
_DISTANCE_TOLERANCE = 1e-5


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = flat(vectors)
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class _MipsTransform:
    """Transforms vectors so that the rows nearest to a query are those with the highest inner product."""

    width: int
    longest_row: float

    def points(
        self, vectors: pa.Array | pa.ChunkedArray, are_queries: bool
    ) -> np.ndarray:
        matrix = _to_matrix(vectors, self.width).astype(float)
        matrix /= np.maximum(
            (
                np.linalg.norm(matrix, axis=1, keepdims=True)
                if are_queries
                else self.longest_row
            ),
            1,
        )
        extra_coord = (
            np.zeros(len(matrix))
            if are_queries
            else np.sqrt(np.maximum(1 - (matrix**2).sum(axis=1), 0))
        )
        return np.column_stack([matrix, extra_coord])


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.expr(
        "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    ).alias("square")
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    df = df.select("*", squared_norm).filter(
        F.col("vec_id").isNotNull() & (F.col("square") < 2.0**62)
    )
    return store(
        df.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .select("*", squared_norm),
        "vectors",
    )


def _assign_cells(
    vectors: DataFrame, transform: _MipsTransform, pivots: np.ndarray, are_queries: bool
) -> DataFrame:
    """Assign each vector to the `cell` of its nearest pivot, and add its `distance` from that pivot."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _pairwise_distances(
                transform.points(batch["vector"], are_queries), pivots
            )
            with_cell = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield with_cell.append_column("distance", pa.array(distances.min(axis=1)))

    schema = "vec_id long, vector array<long>, cell long, distance double"
    return store(vectors.select("vec_id", "vector").mapInArrow(assign, schema), "cells")


def _compute_cell_stats(
    vectors: DataFrame, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector count and radius of each cell."""
    stats = vectors.groupBy("cell").agg(F.count("*"), F.max("distance")).toArrow()
    sizes = np.zeros(n_cells, np.int64)
    radii = np.zeros(n_cells)
    sizes[stats[0].to_numpy()], radii[stats[0].to_numpy()] = (
        stats[1].to_numpy(),
        stats[2].to_numpy(),
    )
    return sizes, radii


def _group_nearby_cells(
    pivot_distances: np.ndarray, sizes: np.ndarray, max_queries: int
) -> Iterator[list[int]]:
    """Yield groups of nearby cells with at most `max_queries` queries, unless a single cell exceeds that limit."""
    unassigned = sizes > 0
    while unassigned.any():
        seed_cell = int(unassigned.argmax())
        nearest = sorted(
            np.flatnonzero(unassigned).tolist(),
            key=pivot_distances[seed_cell].__getitem__,
        )
        group = nearest[
            : max(np.searchsorted(np.cumsum(sizes[nearest]), max_queries, "right"), 1)
        ]
        unassigned[group] = False
        yield group


def _build_routing_tables(
    queries: DataFrame,
    rows: DataFrame,
    pivots: np.ndarray,
    k: int,
    tile_queries: int,
    tile_rows: int,
) -> tuple[pa.Table, pa.Table]:
    """Build the routing tables for queries and rows. Each has at most one entry per pair of cells.

    A vector in `cell` is routed to `group` if it is at least `floor` from its pivot. A group's queries are hashed into
    `splits` buckets and its rows into `lanes` buckets, so that each pair of buckets is a tile of bounded size.
    """
    (query_sizes, query_radii), (row_sizes, row_radii) = _compute_cell_stats(
        queries, len(pivots)
    ), _compute_cell_stats(rows, len(pivots))
    # Take k + 1 rows per cell, as one of them may be a self-match.
    nearest = top_n_per_group(
        rows.select("cell", "distance"), ["cell"], ["distance"], k + 1
    ).toArrow()
    nearest_cells = nearest["cell"].to_numpy()
    nearest_dists = nearest["distance"].to_numpy()
    pivot_distances = _pairwise_distances(pivots, pivots)

    def compute_lower_bounds(cell: int) -> np.ndarray:
        radius = query_radii[cell] + _DISTANCE_TOLERANCE
        upper_bounds = np.append(
            radius + pivot_distances[cell, nearest_cells] + nearest_dists,
            np.full(k + 1, np.inf),
        )
        knn_bound = np.partition(upper_bounds, k)[k]
        is_pruned = pivot_distances[cell] / 2 - radius > knn_bound
        return np.where(is_pruned, np.inf, pivot_distances[cell] - radius - knn_bound)

    query_routes, row_routes = [], []
    for group, cells in enumerate(
        _group_nearby_cells(pivot_distances, query_sizes, tile_queries)
    ):
        lower_bounds = np.min([compute_lower_bounds(cell) for cell in cells], axis=0)
        candidate_cells = np.flatnonzero(lower_bounds <= row_radii)
        n_splits = math.ceil(query_sizes[cells].sum() / tile_queries)
        tiling = {
            "group": group,
            "splits": n_splits,
            "lanes": math.ceil(row_sizes[candidate_cells].sum() / tile_rows),
        }
        query_routes += [{"cell": cell, "floor": 0.0} | tiling for cell in cells]
        row_routes += [
            {"cell": cell, "floor": lower_bounds[cell]} | tiling
            for cell in candidate_cells
        ]
    return pa.Table.from_pylist(query_routes), pa.Table.from_pylist(row_routes)


def _assign_tiles(
    vectors: DataFrame, routes: pa.Table, bucket_col: str, replica_col: str
) -> DataFrame:
    spark = vectors.sparkSession
    routed = vectors.join(F.broadcast(spark.createDataFrame(routes)), "cell").filter(
        "distance >= floor"
    )
    routed = routed.withColumn(bucket_col, F.pmod(F.xxhash64("vec_id"), bucket_col))
    routed = routed.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
    )
    return routed.select("group", "splits", "lanes", "vec_id", "vector")


def _top_k_in_tile(queries: pa.Table, rows: pa.Table, dim: int, k: int) -> pa.Table:
    """Return the top k rows for each query within one tile."""
    rows = rows.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    left = _to_matrix(queries["vector"], dim)
    right = _to_matrix(rows["vector"], dim)
    if int(abs(left).max(initial=0)) * int(abs(right).max(initial=0)) * dim < 1 << 53:
        left = left.astype(float)
        right = right.astype(float)
    sentinel = np.iinfo(np.int64).min
    matches = [np.empty((3, 0), np.int64)]
    for start in range(0, len(query_ids), 256):
        ids = query_ids[start : start + 256]
        scores = (left[start : start + 256] @ right.T).astype(np.int64)
        scores[ids[:, None] == row_ids] = sentinel
        for _ in range(min(k, len(row_ids))):
            best = np.arange(len(ids)), scores.argmax(axis=1)
            matches.append(
                np.stack([ids, row_ids[best[1]], scores[best]])[
                    :, scores[best] != sentinel
                ]
            )
            scores[best] = sentinel
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(matches))))


def voronoi_tiles(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    pivots: int = 512,
    tile_queries: int = 4096,
    tile_rows: int = 8192,
) -> tuple[DataFrame, DataFrame, int] | None:
    """Return the queries and rows replicated to their tiles, and the vector dimension, or None if either side is empty.

    The pivot count is about 2 * sqrt(row count), capped at `pivots`. Pivots are sampled by a hash of the id and only
    affect the amount of replication. Tiles hold about `tile_queries` by `tile_rows`, regardless of cell skew.
    """
    ship_library(rows.sparkSession)
    queries = _prepare_vectors(queries)
    rows = _prepare_vectors(rows)
    n_rows, row_dim, max_squared_norm = rows.agg(
        F.count("*"), F.max(F.size("vector")), F.max("square")
    ).first()
    query_dim = queries.agg(F.max(F.size("vector"))).first()[0]
    if not n_rows or query_dim is None:
        return None
    transform = _MipsTransform(max(row_dim, query_dim), math.sqrt(max_squared_norm))
    sample = (
        rows.orderBy(F.xxhash64("vec_id"))
        .limit(min(pivots, 2 * math.isqrt(n_rows)))
        .toArrow()
    )
    centres = np.unique(transform.points(sample["vector"], are_queries=False), axis=0)
    queries = _assign_cells(queries, transform, centres, True)
    rows = _assign_cells(rows, transform, centres, False)
    query_routes, row_routes = _build_routing_tables(
        queries, rows, centres, k, tile_queries, tile_rows
    )
    tiled = _assign_tiles(queries, query_routes, "splits", "lanes"), _assign_tiles(
        rows, row_routes, "lanes", "splits"
    )
    return *tiled, transform.width


def top_inner_products(
    queries: DataFrame, rows: DataFrame, k: int, **tiling_options: int
) -> DataFrame:
    """Return the top `k` rows by inner product for each query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`. Self-matches (equal ids) are excluded, ties go to the smaller
    id, and all rows are returned if there are fewer than `k`. Shorter vectors are zero-padded. Null ids, null vectors,
    vectors containing nulls and vectors too large for 64-bit scores (norm >= 2**31) are dropped. For a duplicate id,
    the lexicographically smallest vector is used. For `tiling_options`, see `voronoi_tiles`.
    """
    spark = rows.sparkSession
    if tiles := voronoi_tiles(queries, rows, k, **tiling_options):
        *sides, dim = tiles
        keys = ["group", "splits", "lanes"]
        query_groups, row_groups = (
            side.repartition(get_shuffle_partitions(spark), *keys).groupBy(*keys)
            for side in sides
        )
        matches = query_groups.cogroup(row_groups).applyInArrow(
            lambda left, right: _top_k_in_tile(left, right, dim, k), _MATCH_SCHEMA
        )
    else:
        matches = spark.createDataFrame([], _MATCH_SCHEMA)
    top_matches = top_n_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_matches.selectExpr("query_id", "position AS rank", "vec_id", "score")


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `vector`, computed as floor(`scale` * `embedding`), dropping non-finite embeddings."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding, after quantising to steps of 1/256."""
    vectors = quantise_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)
