"""Identify hotels that compete for the same guests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.stay_classes import MOST_POPULAR, STAY_CLASSES, mix_distance
from staymix.operators.bookings import filter_not_null
from staymix.operators.co_booking import (
    distinct_visits,
    hotel_markets,
    find_similar_hotels,
)
from staymix.operators.counts import sum_counters, booking_counters, sum_columns
from staymix.operators.joins import lookup_join
from staymix.sources.scratch import store
from staymix.sources.tables import Tables


def competitive_sets(bookings: DataFrame) -> DataFrame:
    """Group all booked hotels into communities and compare each hotel's stay mix with that of its community.

    Communities come from `hotel_markets`. A hotel with no shared guests forms a singleton set.

    Returns:
        `hotel_id`; `set_id`, the set's minimum hotel id; `set_size`; the hotel's `bookings`; the most popular class of
        the hotel (`hotel_type`) and set (`set_type`); and `mix_distance`, from 0 (same mix) to 1 (no class in common).
    """
    labels = hotel_markets(distinct_visits(bookings)).selectExpr(
        "hotel_id", "market AS label"
    )
    hotel_counts = sum_counters(
        booking_counters(filter_not_null(bookings, "hotel_id")), "hotel_id"
    )
    hotels = hotel_counts.join(labels, "hotel_id", "left")
    hotels = store(
        hotels.withColumn("label", F.coalesce("label", "hotel_id")), "hotel-sets"
    )
    set_stats = (
        hotels.groupBy("label")
        .agg(
            F.min("hotel_id").alias("set_id"),
            F.count("*").alias("set_size"),
            *sum_columns(STAY_CLASSES.class_counters)
        )
        .select(
            "label",
            "set_id",
            "set_size",
            STAY_CLASSES.most_popular(),
            STAY_CLASSES.shares().alias("set_shares"),
        )
    )
    return lookup_join(hotels, set_stats, "label").select(
        "hotel_id",
        "set_id",
        "set_size",
        STAY_CLASSES.stays().alias("bookings"),
        STAY_CLASSES.most_popular().alias("hotel_type"),
        F.col(MOST_POPULAR).alias("set_type"),
        mix_distance(STAY_CLASSES.shares(), "set_shares").alias("mix_distance"),
    )


def co_booked_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hotel, return the five hotels that share the largest fraction of its guests."""
    return find_similar_hotels(
        distinct_visits(Tables(spark, data_dir).bookings), count=5
    )


def hotel_competitive_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hotels that compete for the same guests into peer groups for comparing stay mixes."""
    return competitive_sets(Tables(spark, data_dir).bookings)
