"""Bootstrap confidence estimates for each hotel's most popular stay class."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.stay_classes import (
    MOST_POPULAR,
    STAY_CLASSES,
    StayScheme,
    counter_of,
)
from staymix.operators.stays import history_totals
from staymix.session import get_shuffle_partitions
from staymix.sources.shipping import ship_library
from staymix.sources.tables import Tables


def _bootstrap_mode_shares(counts: list[int], num_resamples: int) -> np.ndarray:
    """Return the fraction of resamples in which each class is the mode, taking the first class on ties.

    The generator is seeded with `counts`, so identical inputs give identical results.
    """
    resamples = np.random.default_rng(counts).multinomial(
        sum(counts), np.divide(counts, sum(counts)), num_resamples
    )
    return np.bincount(resamples.argmax(axis=1), minlength=len(counts)) / num_resamples


def estimate_mode_probabilities(
    totals: DataFrame, scheme: StayScheme = STAY_CLASSES, num_resamples: int = 4000
) -> DataFrame:
    """Estimate the probability that each class is the mode when a hotel's stays are resampled with replacement.

    The bootstrap runs on per-hotel counters. Each resample is one multinomial draw, so the cost per hotel is
    independent of its number of stays. The standard error is at most `0.5 / sqrt(num_resamples)`.
    """
    spark = totals.sparkSession
    ship_library(spark)

    def bootstrap(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _bootstrap_mode_shares(counts, num_resamples)
                for counts in batch.to_pylist()
            ],
            pa.list_(pa.float64()),
        )

    probabilities = F.arrow_udf(bootstrap, "array<double>")(
        F.array(*map(counter_of, scheme.labels))
    ).alias("chances")
    hotels = totals.repartition(get_shuffle_partitions(spark), "hotel_id").select(
        "*", scheme.most_popular(), probabilities
    )
    classes = hotels.select(
        "hotel_id",
        MOST_POPULAR,
        "chances",
        F.posexplode(scheme.pairs()).alias("place", "class"),
    )
    return classes.filter("class.count > 0").selectExpr(
        "hotel_id",
        "class.label AS stay_class",
        "class.count AS stays",
        f"class.label = {MOST_POPULAR} AS is_most_popular",
        "chances[place] AS lead_chance",
    )


def popular_class_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap each hotel's 2016 stays to estimate how likely each stay class is to be the most popular."""
    tables = Tables(spark, data_dir)
    return estimate_mode_probabilities(
        history_totals(tables.bookings, tables.hotel_weather)
    )
