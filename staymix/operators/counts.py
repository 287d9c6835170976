"""Stay counts by class.

Each booking is first encoded as a row of 0/1 counters. Every later step (grouping, merging a micro-batch into a
table, adding history) is then a sum of counters, which Spark can partially aggregate map-side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymix.functions.stay_classes import (
    COUNTER_PREFIX,
    STAY_CLASSES,
    WITH_CHILDREN,
    StayScheme,
    counter_of,
)
from staymix.operators.bookings import is_history, is_live, parse_bookings
from staymix.settings import DEFAULT_SETTINGS, Settings


def with_counters(df: DataFrame, scheme: StayScheme = STAY_CLASSES) -> DataFrame:
    """Add 0/1 counters to classified rows. Any non-null, non-zero child count sets `WITH_CHILDREN`, even if negative."""
    conditions = {
        counter_of(label): F.col("stay_class") == label for label in scheme.labels
    }
    conditions[WITH_CHILDREN] = F.col("srch_children_cnt") != 0
    return df.withColumns(
        {
            counter: F.when(conditions[counter], 1).otherwise(0)
            for counter in scheme.counters
        }
    )


def booking_counters(
    bookings: DataFrame, scheme: StayScheme = STAY_CLASSES
) -> DataFrame:
    return with_counters(parse_bookings(bookings, scheme), scheme)


def history_counters(
    bookings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    return booking_counters(bookings.filter(is_history(settings)), settings.scheme)


def live_counters(
    bookings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    return booking_counters(bookings.filter(is_live(settings)), settings.scheme)


def get_counter_columns(df: DataFrame) -> list[str]:
    return [column for column in df.columns if column.startswith(COUNTER_PREFIX)]


def sum_columns(columns: list[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_counters(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum every counter per key."""
    return df.groupBy(*keys).agg(*sum_columns(get_counter_columns(df)))


def stay_mix_columns(
    scheme: StayScheme = STAY_CLASSES, data_type: str = "bigint"
) -> list[Column]:
    """Return the stay mix columns used by every report: the counters and the most popular class."""
    return [
        *(F.col(counter).cast(data_type) for counter in scheme.counters),
        scheme.most_popular(),
    ]
