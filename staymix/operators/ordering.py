"""Window operations on ordered groups that avoid shuffling a whole group to a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `position`.

    Spark recognises this pattern and keeps only `n` rows per group in each task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def running_totals(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column | str],
    block: Column,
    value_column: str,
) -> DataFrame:
    """Add `running_total`, the sum of `value_column` up to and including each row, and `group_total`.

    `block` splits each group into contiguous ranges and must be non-decreasing along `order_by`. Rows are summed within
    their block, and only one subtotal per block enters the sum across the group. Keys and blocks must not be null.
    `df` is read twice, so materialise it if it is expensive to compute.
    """
    blocked = df.withColumn("_block", block)
    group_window = Window.partitionBy(*keys)
    subtotal = F.col("_subtotal")
    offsets = (
        blocked.groupBy(*keys, "_block")
        .agg(F.sum(value_column).alias("_subtotal"))
        .select(
            *keys,
            "_block",
            (F.sum(subtotal).over(group_window.orderBy("_block")) - subtotal).alias(
                "_offset"
            ),
            F.sum(subtotal).over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocked.join(offsets, [*keys, "_block"])
        .withColumn(
            "running_total", F.col("_offset") + F.sum(value_column).over(running_window)
        )
        .drop("_block", "_offset")
    )


def consecutive_pairs(
    df: DataFrame, key: str, order_by: list[str], block: Column, value_column: str
) -> DataFrame:
    """Return the `earlier` and `later` value of each pair of consecutive rows within a key.

    `block` splits each key's rows into contiguous ranges and must be non-decreasing along `order_by`. Pairs are found
    within each block, and then between the last row of one block and the first row of the next.
    """
    block_window = Window.partitionBy(key, "_block").orderBy(*order_by)
    pairs = df.withColumn("_block", block).select(
        key,
        "_block",
        F.first(value_column).over(block_window).alias("_opening"),
        F.col(value_column).alias("earlier"),
        F.lead(value_column).over(block_window).alias("later"),
    )
    is_last_in_block = F.col("later").isNull()
    next_block_first = F.lead("_opening").over(
        Window.partitionBy(key).orderBy("_block")
    )
    boundary_pairs = pairs.filter(is_last_in_block).withColumn(
        "later", next_block_first
    )
    return (
        pairs.unionByName(boundary_pairs)
        .filter(~is_last_in_block)
        .select("earlier", "later")
    )
