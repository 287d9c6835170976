"""Length-of-stay classes, their counter columns, and expressions for the most popular class."""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from staymix.functions.numbers import total

COUNTER_PREFIX = "cnt_"
WITH_CHILDREN = "cnt_with_children"
MOST_POPULAR = "most_popular_stay_type"


def counter_of(label: str) -> str:
    """Return the counter column name for a class label, e.g. `cnt_short_stay` for `Short stay`."""
    return COUNTER_PREFIX + re.sub(r"\W+", "_", label.lower())


def first_max_by_count(pairs: Column) -> Column:
    """Return the first element with the largest count from an array of (count, label) structs.

    Null counts are skipped. The result is null if the array is null or has no non-null count.
    """
    counts = pairs["count"]
    return F.get(pairs, (F.array_position(counts, F.array_max(counts)) - 1).cast("int"))


def mix_distance(shares: Column | str, other_shares: Column | str) -> Column:
    """Return the total variation distance between two arrays of shares: 0 if equal, 1 if no class overlaps."""
    abs_diffs = F.zip_with(shares, other_shares, lambda p, q: F.abs(p - q))
    return F.least(
        F.aggregate(abs_diffs, F.lit(0.0), lambda acc, x: acc + x) / 2, F.lit(1.0)
    )


class Band(NamedTuple):
    """A length-of-stay class. Both bounds are inclusive."""

    label: str
    min_nights: int
    max_nights: int


@dataclass(frozen=True)
class StayScheme:
    """A classification scheme: bands in order of precedence, plus a fallback class for unmatched stays."""

    bands: tuple[Band, ...]
    fallback: str

    def __post_init__(self) -> None:
        if not self.bands:
            raise ValueError("a scheme needs at least one band")
        if len(set(self.counters)) < len(self.counters):
            raise ValueError(
                f"labels must give different counter names, not {self.counters}"
            )

    @property
    def labels(self) -> list[str]:
        """All class labels, in tie-break order."""
        return [*(band.label for band in self.bands), self.fallback]

    @property
    def class_counters(self) -> list[str]:
        """The counter column name for each class, in report order."""
        return [
            counter_of(self.fallback),
            *(counter_of(band.label) for band in self.bands),
        ]

    @property
    def counters(self) -> list[str]:
        return [*self.class_counters, WITH_CHILDREN]

    def classify(self, nights: Column) -> Column:
        matches = (
            F.when(nights.between(band.min_nights, band.max_nights), band.label)
            for band in self.bands
        )
        return F.coalesce(*matches, F.lit(self.fallback))

    def stays(self) -> Column:
        """Return a row's total number of stays, summed over the class counters."""
        return total(F.col(counter) for counter in self.class_counters)

    def pairs(self) -> Column:
        """Return a row's class counters as an array of (count, label) structs, in tie-break order."""
        return F.array(
            *(
                F.struct(
                    F.col(counter_of(label)).alias("count"), F.lit(label).alias("label")
                )
                for label in self.labels
            )
        )

    def most_popular(self) -> Column:
        """Return the label with the highest count: the first listed on ties, or the fallback if all counts are null."""
        counts = F.array(*map(counter_of, self.labels))
        position = F.array_position(counts, F.array_max(counts)).cast("int")
        return F.coalesce(
            F.element_at(F.lit(self.labels), position), F.lit(self.fallback)
        ).alias(MOST_POPULAR)

    def shares(self) -> Column:
        """Return each class's fraction of a row's stays, as an array in the order of `labels`."""
        return F.array(
            *(F.col(counter_of(label)) / self.stays() for label in self.labels)
        )


# Default stay classes, by number of nights.
STAY_CLASSES = StayScheme(
    bands=(
        Band("Short stay", 1, 1),
        Band("Standard stay", 2, 7),
        Band("Standard extended stay", 8, 14),
        Band("Long stay", 15, 29),
    ),
    fallback="Erroneous data",
)
MAX_NIGHTS = max(band.max_nights for band in STAY_CLASSES.bands)
