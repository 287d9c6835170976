"""Segment hotels by their distribution of stay classes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.stay_classes import STAY_CLASSES
from staymix.operators.bookings import filter_not_null
from staymix.operators.counts import sum_counters, booking_counters
from staymix.sources.scratch import store
from staymix.sources.tables import Tables

SHARE_TO_COUNTER = {
    "share_short": "cnt_short_stay",
    "share_standard": "cnt_standard_stay",
    "share_standard_extended": "cnt_standard_extended_stay",
    "share_long": "cnt_long_stay",
    "share_erroneous": "cnt_erroneous_data",
}

_MAX_ITERATIONS = 1000


def segment_hotels(
    bookings: DataFrame, num_segments: int = 5, min_bookings: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster hotels by stay class shares with k-means, skipping those with too few bookings for reliable shares."""
    counts = sum_counters(
        booking_counters(filter_not_null(bookings, "hotel_id")), "hotel_id"
    )
    counts = counts.withColumn("bookings", STAY_CLASSES.stays())
    shares = (
        (F.col(counter) / F.col("bookings")).alias(share)
        for share, counter in SHARE_TO_COUNTER.items()
    )
    hotels = store(
        counts.filter(F.col("bookings") >= min_bookings).select(
            "hotel_id", "bookings", *shares
        ),
        "mixes",
    )
    if hotels.isEmpty():
        return hotels.withColumn("segment", F.lit(0))
    features = hotels.withColumn(
        "features", array_to_vector(F.array(*SHARE_TO_COUNTER))
    )
    model = KMeans(
        k=num_segments,
        seed=seed,
        initSteps=4,
        maxIter=_MAX_ITERATIONS,
        predictionCol="segment",
    ).fit(features)
    if model.summary.numIter >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the segments did not settle in {_MAX_ITERATIONS} iterations"
        )
    return model.transform(features).drop("features")


def hotel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hotels by their full stay class distribution, which the most popular class alone does not capture."""
    return segment_hotels(Tables(spark, data_dir).bookings)
