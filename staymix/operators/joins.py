"""Joins that distribute work across the cluster even when the join key is skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymix.session import get_shuffle_partitions

_UNREACHABLE_UPPER_BOUND = 1 << 24


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup with few rows per key, letting adaptive execution broadcast a small side or split a skewed key.

    Spark splits a skewed key only when both sides come directly from a shuffle, which is not the case for a lookup
    that was just aggregated by the same keys. The `coalesce` moves no data; it only hides that partitioning.
    """
    return df.join(lookup.coalesce(_UNREACHABLE_UPPER_BOUND), keys, how)


def compute_salt_counts(df: DataFrame, key: str, tile_rows: int = 500) -> DataFrame:
    """Compute the number of salt buckets (`strips`) per key, targeting about `tile_rows` rows per bucket."""
    return df.groupBy(key).agg(F.ceil(F.count("*") / tile_rows).alias("strips"))


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    tile_rows: int = 500,
    right_strips: DataFrame | None = None,
) -> DataFrame:
    """Run a salted inner join for keys with many distinct rows on both sides.

    Such a key can produce a huge output from an input too small for Spark to detect as skewed. Each key's pairs
    are therefore split into tiles of about `tile_rows` by `tile_rows`, which are distributed across tasks.
    Rows are replicated only for keys that need several tiles. Both sides are read twice, so pass materialised tables.
    If the right side is joined repeatedly, pass its `compute_salt_counts` as `right_strips` to avoid recounting it.
    """
    right_strips = (
        compute_salt_counts(right, key, tile_rows)
        if right_strips is None
        else right_strips
    )
    salt_counts = (
        compute_salt_counts(left, key, tile_rows)
        .toDF(key, "_row")
        .join(right_strips.toDF(key, "_column"), key)
    )

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        return (
            lookup_join(df, salt_counts, key)
            .withColumn(
                salt_column, F.pmod(F.xxhash64(*df.columns), F.col(salt_column))
            )
            .withColumn(
                replica_column,
                F.explode(F.sequence(F.lit(0), F.col(replica_column) - 1)),
            )
            .repartition(
                get_shuffle_partitions(df.sparkSession), key, "_row", "_column"
            )
        )

    salted_left = salt_and_replicate(left, "_row", "_column").hint("merge")
    return salted_left.join(
        salt_and_replicate(right, "_column", "_row"), [key, "_row", "_column"]
    ).drop("_row", "_column")
