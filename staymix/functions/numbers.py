"""Numeric column helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(column) < float("inf"), F.col(column))


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, columns)


def zero_if_null(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(0))


def literal_map(mapping: Mapping) -> Column:
    """Convert a small, non-empty Python mapping to a map column. Looking up a missing key returns null."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))


def histogram_percentile(
    value_col: str, cumulative_count_col: str, total_count_col: str, percentile: int
) -> Column:
    """Aggregate a histogram to its nearest-rank percentile: the value at ascending rank ceil(n * percentile / 100).

    `cumulative_count_col` holds the running count up to and including each value; `total_count_col` the group size n.
    """
    return F.min(
        F.when(
            F.col(cumulative_count_col) * 100 >= F.col(total_count_col) * percentile,
            F.col(value_col),
        )
    )
