"""Iterative graph algorithms on edge DataFrames with `source`, `target` and, where needed, `weight` columns.

Each iteration is materialised to a scratch table, so plans stay short and a lost executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymix.operators.joins import lookup_join
from staymix.session import get_shuffle_partitions
from staymix.sources.scratch import store

_ITERATIONS_IN_STEP = 8


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge followed by its reverse."""
    reverse = F.struct(F.col("target").alias("source"), F.col("source").alias("target"))
    other_columns = edges.drop("source", "target").columns
    return edges.select(
        F.inline(F.array(F.struct("source", "target"), reverse)), *other_columns
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("source").agg(
        F.least(F.min("target"), "source").alias("least")
    )
    return lookup_join(edges, min_neighbours, "source")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    ascending_edges = _with_min_neighbour(add_reverse_edges(edges)).filter(
        "target > source"
    )
    return ascending_edges.selectExpr("target AS source", "least AS target").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_source = F.when(F.col("target") == F.col("least"), F.col("source")).otherwise(
        F.col("target")
    )
    return (
        _with_min_neighbour(edges)
        .select(new_source.alias("source"), F.col("least").alias("target"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = (
        add_reverse_edges(edges)
        .groupBy("source")
        .agg(F.count("*").alias("degree"), F.min("target").alias("least"))
    )
    return nodes.filter("least < source AND degree > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by its smallest node id. That smallest node has no row itself.

    This is the alternating star contraction of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014): a chain shrinks by half in each iteration, and the number of edges never grows.
    """
    descending_edges = edges.selectExpr(
        "greatest(source, target) AS source", "least(source, target) AS target"
    )
    edges = store(descending_edges.filter("source != target").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)), "edges")
    return edges.selectExpr("source AS node", "target AS component")


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    lane_edges: int = 100_000,
) -> DataFrame:
    """Compute weighted PageRank from uniform initial scores, returning `node`, `in_weight`, `out_weight` and `score`.

    Dangling nodes distribute their score evenly over all nodes. Edges are partitioned once and cached. A high-degree
    node's edges are salted into buckets of about `lane_edges`, and only its score is replicated to each bucket.
    """
    edges = store(edges, "edges")
    endpoints = F.array(
        F.expr("named_struct('node', source, 'in_weight', 0L, 'out_weight', weight)"),
        F.expr("named_struct('node', target, 'in_weight', weight, 'out_weight', 0L)"),
    )
    salt_count = (F.count_if(F.col("out_weight") > 0) / lane_edges).cast("int") + 1
    nodes = edges.select(F.inline(endpoints)).groupBy("node")
    nodes = nodes.agg(
        *(F.sum(weight).alias(weight) for weight in ("in_weight", "out_weight")),
        salt_count.alias("lanes"),
    )
    nodes = store(nodes, "nodes")
    num_nodes = max(nodes.count(), 1)

    transitions = edges.join(nodes, F.col("source") == F.col("node")).select(
        "node",
        F.pmod(F.hash("target"), "lanes").alias("lane"),
        "target",
        (damping * F.col("weight") / F.col("out_weight")).alias("share"),
    )
    # A zero-weight self-loop keeps every node, and its salt count, in the result of each iteration.
    self_loops = nodes.selectExpr(
        "node", "0 AS lane", "node AS target", "0D AS share", "lanes"
    )
    links = transitions.unionByName(self_loops, allowMissingColumns=True)
    links = links.repartition(
        get_shuffle_partitions(edges.sparkSession), "node", "lane"
    )
    links = links.sortWithinPartitions("node", "lane").persist()

    scores = nodes.select("node", "lanes", F.lit(1 / num_nodes).alias("score"))
    try:
        for _ in range(iterations):
            salted_scores = scores.select(
                "node",
                "score",
                F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"),
            )
            by_target = links.join(salted_scores, ["node", "lane"]).groupBy(
                F.col("target").alias("node")
            )
            contribution_sum = F.sum(F.col("share") * F.col("score"))
            received = store(
                by_target.agg(
                    F.max("lanes").alias("lanes"), contribution_sum.alias("received")
                ),
                "scores",
            )
            # Scores sum to 1, so any mass not propagated along an edge is distributed evenly over all nodes.
            remainder = received.select((1 - F.sum("received")) / num_nodes).scalar()
            scores = received.select(
                "node", "lanes", (F.col("received") + remainder).alias("score")
            )
    finally:
        links.unpersist()
    return nodes.join(scores.drop("lanes"), "node").drop("lanes")


def propagate_labels(edges: DataFrame, max_iterations: int = 300) -> DataFrame:
    """Run label propagation on an undirected graph, returning each `node` with its community `label` (a node id).

    Each node adopts the label with the highest total weight among its neighbours, the smallest on ties, until
    convergence. Raises `RuntimeError` if the labels do not converge within `max_iterations`. To prevent oscillation,
    each node also votes for its own label with its maximum edge weight, and after the initial iterations a
    pseudo-random third of the nodes skips each update.
    """
    undirected = (
        add_reverse_edges(edges)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    self_votes = (
        undirected.groupBy("source")
        .agg(F.max("weight").alias("weight"))
        .withColumn("target", F.col("source"))
    )
    votes = store(undirected.unionByName(self_votes), "votes")
    labels = votes.filter("source = target").selectExpr(
        "source AS node", "source AS label"
    )
    for iteration in range(max_iterations):
        label_weights = (
            votes.join(labels, F.col("source") == F.col("node"))
            .groupBy("target", "label")
            .agg(
                (-F.sum("weight")).alias("against"),
                F.bool_or(F.col("source") == F.col("target")).alias("kept"),
            )
        )
        best_labels = label_weights.groupBy(F.col("target").alias("node")).agg(
            F.min(F.struct("against", "label", "kept")).alias("winner"),
            F.max_by("label", "kept").alias("own"),
        )
        skip_update = f"{iteration >= _ITERATIONS_IN_STEP} AND pmod(xxhash64(node, {iteration}), 3) = 0"
        labels = store(
            best_labels.selectExpr(
                "node", f"if({skip_update}, own, winner.label) AS label", "winner.kept"
            ),
            "labels",
        )
        if labels.filter("NOT kept").isEmpty():
            return labels.select("node", "label")
    raise RuntimeError(f"labels still change after {max_iterations} iterations")


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign each `node` a `label` so that no community is connected more strongly to another than to itself.

    Label propagation alone can converge with a dense cluster split in two. Any community that fails this check is
    therefore merged with its most strongly connected neighbour, and the graph is contracted, until all of them pass.
    """
    edges = store(edges, "edges")
    labels = propagate_labels(edges)
    community_edges = _contract_graph(add_reverse_edges(edges), labels)
    while True:
        strongest = F.max(
            F.struct("weight", F.col("source") == F.col("target"), "target")
        )["target"]
        merge_edges = (
            community_edges.groupBy("source")
            .agg(strongest.alias("target"))
            .filter("source != target")
        )
        if merge_edges.isEmpty():
            return labels
        components = connected_components(merge_edges)
        labels = _remap_values(labels, "label", components)
        community_edges = _contract_graph(community_edges, components)


def _remap_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in `column` using the (old, new) rows of `mapping`. Unmapped values are left unchanged."""
    joined = df.join(mapping.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(df.columns)


def _contract_graph(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Merge nodes that map to the same id and sum their edge weights. Edges between merged nodes become a self-loop."""
    remapped = _remap_values(_remap_values(edges, "source", mapping), "target", mapping)
    return store(
        remapped.groupBy("source", "target").agg(F.sum("weight").alias("weight")),
        "edges",
    )
