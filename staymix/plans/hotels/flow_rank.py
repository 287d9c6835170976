"""Rank hotels by PageRank over guests' hotel-to-hotel transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.operators.bookings import filter_not_null, parse_bookings
from staymix.operators.graphs import page_rank
from staymix.operators.ordering import consecutive_pairs
from staymix.sources.tables import Tables


def count_hotel_transitions(bookings: DataFrame) -> DataFrame:
    """Count, as `weight`, how often a guest books hotel `source` and then a different hotel, `target`.

    Each guest's bookings are sorted in hourly buckets to avoid skew: a high-volume account is not sorted by one task.
    """
    visit_columns = ["user_id", "event_time", "hotel_id"]
    visits = (
        filter_not_null(parse_bookings(bookings), *visit_columns)
        .select(visit_columns)
        .distinct()
    )
    pairs = consecutive_pairs(
        visits,
        "user_id",
        ["event_time", "hotel_id"],
        F.date_trunc("hour", "event_time"),
        "hotel_id",
    )
    transitions = pairs.toDF("source", "target").filter("source != target")
    return transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))


def hotel_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hotels by PageRank on the graph of transitions between guests' consecutive bookings."""
    return page_rank(
        count_hotel_transitions(Tables(spark, data_dir).bookings)
    ).withColumnRenamed("node", "hotel_id")
