"""Recommend hotels that a guest is likely to book but has not booked yet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.operators.bookings import is_history
from staymix.operators.co_booking import distinct_visits, hotel_markets
from staymix.operators.joins import lookup_join
from staymix.operators.ordering import running_totals, top_n_per_group
from staymix.session import sized_for
from staymix.sources.scratch import store
from staymix.sources.tables import Tables

_TIE_BUCKETS = 256


def _rank_hotels_by_popularity(visits: DataFrame) -> DataFrame:
    """Compute each hotel's 1-based `rank` by guest count and `share` of visits, both in its market and globally.

    `chart` identifies the ranking and is an empty array for the global one. Ties are hash-bucketed to avoid skew,
    since most hotels have few guests.
    """
    scope = F.explode(F.array(F.array("market"), F.array())).alias("chart")
    hotels = store(
        hotel_markets(visits).select(
            "hotel_id", "guests", scope, F.lit(1).alias("one")
        ),
        "hotel-markets",
    )
    bucket = (
        F.pmod(F.hash("hotel_id"), F.lit(_TIE_BUCKETS)) - F.col("guests") * _TIE_BUCKETS
    )
    totals = hotels.groupBy("chart").agg(F.sum("guests").alias("visits"))
    ranked = lookup_join(
        running_totals(hotels, ["chart"], ["hotel_id"], bucket, "one"), totals, "chart"
    )
    return store(
        ranked.selectExpr(
            "chart", "hotel_id", "running_total AS rank", "guests / visits AS share"
        ),
        "charts",
    )


def _select_top_recommendations(
    visits: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    visited = lookup_join(visits, rankings, "hotel_id")
    affinity = F.when(F.size("chart") == 0, 1).otherwise(F.count("*")).alias("pull")
    start_rank = F.when(
        F.col("rank") < F.col("hotels") + top_n, F.col("rank")
    ).otherwise(0)
    start_ranks = visited.select(
        "user_id", "chart", F.explode(F.array(F.lit(0), start_rank)).alias("start")
    ).distinct()
    start_ranks = lookup_join(
        start_ranks,
        visited.groupBy("user_id", "chart").agg(affinity),
        ["user_id", "chart"],
    )
    candidate_ranks = start_ranks.withColumn(
        "rank", F.explode(F.sequence(F.col("start") + 1, F.col("start") + top_n))
    )
    candidates = lookup_join(candidate_ranks, rankings, ["chart", "rank"])
    candidates = candidates.selectExpr("user_id", "hotel_id", "pull * share AS score")
    exclusions = visits.select(
        "user_id", "hotel_id", F.lit(float("inf")).alias("score")
    )
    scored = (
        candidates.unionByName(exclusions)
        .groupBy("user_id", "hotel_id")
        .agg(F.max("score").alias("score"))
    )
    top_hotels = top_n_per_group(
        scored.filter(F.col("score") < float("inf")),
        ["user_id"],
        [F.desc("score"), "hotel_id"],
        top_n,
    )
    return top_hotels.select("user_id", "position", "hotel_id")


def recommend_hotels(bookings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each user's `top_n` highest-scoring hotels among those booked only by other users.

    A hotel's score is its share of visits, weighted by the user's visit count in its market (see `hotel_markets`) or
    by 1 in the global ranking. The best unbooked hotels lie within `top_n` ranks after the start of a ranking or after
    a hotel the user has booked, so only those candidates are scored.
    """
    spark = bookings.sparkSession
    with sized_for(spark, bookings.count()):
        visits = distinct_visits(bookings)
        rankings = _rank_hotels_by_popularity(visits)
    with sized_for(spark, visits.count() * top_n):
        return store(
            _select_top_recommendations(visits, rankings, top_n), "recommendations"
        )


def hotel_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new hotels per guest, based on all 2016 bookings of hotels in the hotels table."""
    tables = Tables(spark, data_dir)
    hotel_ids = tables.hotels.selectExpr("id AS hotel_id")
    return recommend_hotels(
        tables.bookings.filter(is_history()).join(hotel_ids, "hotel_id", "semi")
    )
