"""Anomaly detection for accounts that behave like agencies or bots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.numbers import total, zero_if_null
from staymix.functions.stay_classes import STAY_CLASSES
from staymix.operators.bookings import filter_not_null
from staymix.operators.counts import booking_counters, sum_columns
from staymix.sources.scratch import store
from staymix.sources.tables import Tables

DAY_PARTS = ["night", "morning", "afternoon", "evening"]
ANOMALY_FEATURES = ["volume", "burst", "timing", "mix"]

# Lower bound on the standard deviation, so tiny differences in low-variance features are not flagged as outliers.
MIN_STDDEV = 0.25


def _account_profiles(bookings: DataFrame) -> DataFrame:
    """Count each user's bookings in total, by stay class, by time of day and in their busiest hour."""
    hourly_counts = (
        booking_counters(filter_not_null(bookings, "user_id"))
        .groupBy("user_id", F.date_trunc("hour", "event_time").alias("hour"))
        .agg(
            F.count("*").alias("bookings"),
            F.count("event_time").alias("timed"),
            *sum_columns(STAY_CLASSES.class_counters),
        )
    )
    day_part = F.floor(F.hour("hour") * len(DAY_PARTS) / 24)
    return hourly_counts.groupBy("user_id").agg(
        *sum_columns(["bookings", *STAY_CLASSES.class_counters]),
        *(
            F.sum(F.when(day_part == i, F.col("timed")).otherwise(0)).alias(part)
            for i, part in enumerate(DAY_PARTS)
        ),
        F.max("timed").alias("busiest_hour"),
    )


def _g_statistic(profiles: DataFrame, counters: list[str]) -> Column:
    """Compute the G statistic of a user's counters against the global distribution.

    The statistic is large only when the distributions differ and the user has many bookings.
    """
    global_counts = profiles.select(F.struct(*sum_columns(counters))).scalar()
    scale = F.try_divide(
        total(map(F.col, counters)),
        total(global_counts[counter] for counter in counters),
    )
    terms = (
        F.col(counter) * F.log(F.try_divide(counter, global_counts[counter] * scale))
        for counter in counters
    )
    return F.greatest(2 * total(map(zero_if_null, terms)), F.lit(0.0))


def score_accounts(bookings: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score each user on four log-scaled features, using z-scores with negative values clipped to zero.

    The features are `volume` (total bookings), `burst` (peak bookings in one hour), and `timing` and `mix` (divergence
    from the global time-of-day and stay class distributions). `score` is the Euclidean norm of the four z-scores,
    `main_reason` names the highest-scoring feature, and `is_unusual` flags scores of at least `threshold`.
    """
    profiles = store(_account_profiles(bookings), "accounts")
    raw_features = (
        F.col("bookings"),
        F.col("busiest_hour"),
        _g_statistic(profiles, DAY_PARTS),
        _g_statistic(profiles, STAY_CLASSES.class_counters),
    )
    log_features = (
        F.log1p(value).alias(feature)
        for feature, value in zip(ANOMALY_FEATURES, raw_features)
    )
    features = store(
        profiles.select("user_id", "bookings", "busiest_hour", *log_features),
        "account-measures",
    )
    moments = (
        F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("spread")).alias(c)
        for c in ANOMALY_FEATURES
    )
    global_stats = features.select(F.struct(*moments)).scalar()

    def score_feature(feature: str) -> Column:
        stddev = F.greatest(global_stats[feature]["spread"], F.lit(MIN_STDDEV))
        return F.greatest(
            (F.col(feature) - global_stats[feature]["mean"]) / stddev, F.lit(0.0)
        ).alias(f"{feature}_score")

    labelled_scores = (
        F.struct(F.col(f"{c}_score").alias("score"), F.lit(c).alias("aspect"))
        for c in ANOMALY_FEATURES
    )
    return (
        features.select(
            "user_id", "bookings", "busiest_hour", *map(score_feature, ANOMALY_FEATURES)
        )
        .withColumn(
            "score",
            F.sqrt(
                total(F.col(f"{feature}_score") ** 2 for feature in ANOMALY_FEATURES)
            ),
        )
        .withColumn(
            "main_reason",
            F.when(F.col("score") > 0, F.greatest(*labelled_scores)["aspect"]),
        )
        .withColumn("is_unusual", F.col("score") >= threshold)
    )


def unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for every account based on its booking volume, timing and stay mix."""
    return score_accounts(Tables(spark, data_dir).bookings)
