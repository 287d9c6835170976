"""Entity resolution for hotel listings: match on similar names and nearby locations, then group transitively."""

from math import sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.geo import (
    grid_cell_key,
    neighbour_cell_keys,
    great_circle_km,
    has_valid_coordinates,
    make_geo_point,
    cell_size_for_radius,
)
from staymix.operators.bookings import filter_not_null
from staymix.operators.graphs import connected_components
from staymix.operators.joins import lookup_join
from staymix.operators.nearest import nearest_within
from staymix.operators.ordering import top_n_per_group
from staymix.session import get_shuffle_partitions
from staymix.sources.scratch import store
from staymix.sources.tables import Tables

GRAM_LENGTH = 4

# Two clusters are compared only if they share a grid cell and a token (an n-gram or deletion variant of their names).
BLOCKING_KEY = ["cell", "token"]


def _cluster_listings(hotels: DataFrame, radius_km: float) -> DataFrame:
    """Return valid listings with a normalised `name`, location (`place`), `cluster` (minimum id) and cluster `size`.

    A cluster holds listings with the same name in one grid cube. The cube is small enough that all members are within
    `radius_km` of each other, so they need no pairwise comparison.
    """
    normalised_name = F.regexp_replace(F.trim(F.lower("name")), " +", " ")
    valid_listings = (
        filter_not_null(hotels, "name")
        .filter(has_valid_coordinates())
        .select("id", normalised_name.alias("name"), make_geo_point().alias("place"))
    )
    gridded = valid_listings.withColumn(
        "cube", grid_cell_key(F.col("place"), 0.99 * radius_km / sqrt(3))
    )
    clusters = gridded.groupBy("name", "cube").agg(
        F.min("id").alias("cluster"), F.count("*").alias("size")
    )
    return store(
        lookup_join(gridded, clusters, ["name", "cube"]).drop("cube"), "listings"
    )


def _rarest_ngrams(representatives: DataFrame, max_edits: int) -> DataFrame:
    """Select enough of each cluster name's rarest n-grams that any two names within `max_edits` share one.

    One edit affects at most `GRAM_LENGTH` n-grams. Every name also gets the empty n-gram, which ranks last and allows
    very short names to match. This is the prefix filter from Xiao et al., "Ed-Join" (2008).
    """
    padding = F.lit(" " * (GRAM_LENGTH - 1))
    starts = F.sequence(F.lit(1), F.length("name") + GRAM_LENGTH - 1)
    substrings = F.transform(
        starts, lambda start: F.col("padded").substr(start, F.lit(GRAM_LENGTH))
    )
    padded = representatives.withColumn("padded", F.concat(padding, "name", padding))
    ngrams = padded.select(
        "cluster", F.explode(F.array_union(substrings, F.lit([""]))).alias("gram")
    )
    ngram_counts = lookup_join(ngrams, ngrams.groupBy("gram").count(), "gram")
    rarest = top_n_per_group(
        ngram_counts, ["cluster"], ["count", "gram"], max_edits * GRAM_LENGTH + 1
    )
    return rarest.selectExpr("cluster", "gram AS token")


def _find_branch_positions(names: DataFrame) -> DataFrame:
    """Add `cuts`, the positions where each name diverges from any other, scanning forwards or backwards.

    The first edit between two names is where their prefixes diverge. The last is where their suffixes diverge, or right
    after the first. Even long names have few branch positions, because each branch eliminates some of the other names.
    """
    texts = names.select(
        "name",
        F.posexplode(F.array("name", F.reverse("name"))).alias("backwards", "text"),
    )
    chars = texts.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length("text") + 1))
    ).selectExpr(
        "xxhash64(name) AS name_id",
        "xxhash64(backwards, left(text, at - 1)) AS prefix",
        "ascii(substr(text, at, 1)) - int(at > length(text)) AS letter",
        "if(backwards = 1, array(length(text) + 1 - at), array(at, at + 1)) AS cuts",
    )
    branch_prefixes = (
        chars.groupBy("prefix")
        .agg((F.min("letter") < F.max("letter")).alias("forks"))
        .filter("forks")
    )
    positions = lookup_join(chars, branch_prefixes, "prefix", "semi").select(
        "name_id", F.explode("cuts").alias("cut")
    )
    positions = positions.groupBy("name_id").agg(F.collect_set("cut").alias("cuts"))
    return names.join(positions, F.xxhash64("name") == F.col("name_id"), "left").drop(
        "name_id"
    )


def deletion_variants(names: DataFrame, max_edits: int) -> DataFrame:
    """Generate variants of the distinct `names` by deleting up to `max_edits` characters, hashing each into a `token`.

    Any two input names within `max_edits` share a token, and names that share a token are at most `2 * max_edits` edits
    apart. When `max_edits` is at most 2, only characters at branch positions need to be deleted.
    """
    all_positions = F.sequence(F.lit(0), F.length("name"))
    variants = (
        _find_branch_positions(names)
        if max_edits <= 2
        else names.withColumn("cuts", all_positions)
    )
    variants = variants.selectExpr(
        "name", "name AS token", "nvl(cuts, array()) AS cuts", "length(name) + 1 AS at"
    )
    for _ in range(max_edits):
        # Delete from right to left so the remaining positions stay valid. Position 0 means no further deletions.
        next_positions = F.array_append(
            F.filter("cuts", lambda pos: pos.between(1, F.col("at") - 1)), 0
        )
        variants = variants.repartition(
            get_shuffle_partitions(names.sparkSession), "token", "at"
        )
        variants = variants.withColumn("at", F.explode(next_positions))
        variants = variants.withColumn(
            "token", F.expr("if(at = 0, token, overlay(token, '', at, 1))")
        )
    return variants.select("name", F.hex(F.xxhash64("token")).alias("token")).distinct()


def _match_clusters(
    listings: DataFrame, radius_km: float, max_edits: int, crowd_limit: int
) -> DataFrame:
    """Return (`cluster`, `other`) pairs whose names match and whose members could be within `radius_km`.

    `other` is the larger cluster. Candidates are blocked on rare n-grams. Blocks with more than `crowd_limit` clusters,
    such as numbered flats in one building, use deletion variants instead, which cost more but are more selective.
    """
    search_radius_km = 3 * radius_km
    cell_size_km = cell_size_for_radius(search_radius_km)
    representatives = listings.filter("id = cluster").drop("id")
    tokenised = store(
        representatives.join(_rarest_ngrams(representatives, max_edits), "cluster"),
        "name-grams",
    )
    probes = tokenised.withColumn(
        "cell", F.explode(neighbour_cell_keys(F.col("place"), cell_size_km))
    )
    index = tokenised.withColumn("cell", grid_cell_key(F.col("place"), cell_size_km))

    hot_keys = index.groupBy(BLOCKING_KEY).count().filter(F.col("count") > crowd_limit)
    if not hot_keys.isEmpty():

        def get_skewed_rows(entries: DataFrame) -> DataFrame:
            return (
                lookup_join(entries, hot_keys, BLOCKING_KEY, "semi")
                .drop("token")
                .distinct()
            )

        variants = store(
            deletion_variants(
                get_skewed_rows(probes).select("name").distinct(), max_edits
            ),
            "name-variants",
        )
        index = lookup_join(index, hot_keys, BLOCKING_KEY, "anti").unionByName(
            get_skewed_rows(index).join(variants, "name")
        )
        probes = probes.unionByName(get_skewed_rows(probes).join(variants, "name"))

    candidates = index.select(
        *BLOCKING_KEY, F.struct(*representatives.columns).alias("other")
    )
    return (
        probes.join(candidates, BLOCKING_KEY)
        .filter("size < other.size OR (size = other.size AND cluster < other.cluster)")
        .filter(
            great_circle_km(F.col("place"), F.col("other.place")) <= search_radius_km
        )
        .filter(F.levenshtein("name", "other.name", max_edits) >= 0)
        .selectExpr("cluster", "other.cluster AS other")
        .distinct()
    )


def group_duplicates(
    hotels: DataFrame,
    radius_km: float = 0.25,
    max_edits: int = 2,
    crowd_limit: int = 500,
) -> DataFrame:
    """Return every listing with its duplicate group's minimum id and size.

    Unmatched and invalid listings form singleton groups. `crowd_limit` affects candidate generation, not the result.
    """
    listings = _cluster_listings(hotels, radius_km)
    probes = lookup_join(
        listings,
        _match_clusters(listings, radius_km, max_edits, crowd_limit),
        "cluster",
    )
    members = listings.selectExpr("cluster AS other", "place", "id AS target")
    inter_cluster_edges = nearest_within(
        probes, members, "id", "other", radius_km
    ).selectExpr("id AS source", "other AS target")
    intra_cluster_edges = listings.selectExpr("id AS source", "cluster AS target")
    components = connected_components(
        inter_cluster_edges.unionByName(intra_cluster_edges)
    )

    grouped = hotels.join(components, F.col("id") == F.col("node"), "left")
    grouped = grouped.selectExpr(
        "id AS hotel_id", "coalesce(component, id) AS group_id"
    )
    group_sizes = components.groupBy(F.col("component").alias("group_id")).agg(
        (F.count("*") + 1).alias("size")
    )
    with_sizes = lookup_join(grouped, group_sizes, "group_id", "left")
    return with_sizes.selectExpr(
        "hotel_id", "group_id", "coalesce(size, 1) AS group_size"
    )


def duplicate_hotel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate hotel listings to a canonical id so their counts can be aggregated."""
    return group_duplicates(Tables(spark, data_dir).hotels)
