"""Travel distance percentiles and frequent routes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.functions.numbers import finite_or_null
from staymix.operators.bookings import filter_not_null, parse_bookings
from staymix.sources.tables import Tables

ROUTE_KEY = ["user_location_region", "hotel_id"]
PERCENTILES = (50, 90, 99)


def distance_quantiles(bookings: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate distance percentiles per point-of-sale continent and stay class, within `rank_error` of the true rank."""
    fractions = [percent / 100 for percent in PERCENTILES]
    quantiles = F.percentile_approx(
        "orig_destination_distance", fractions, round(1 / rank_error)
    )
    return (
        parse_bookings(
            bookings.filter(finite_or_null("orig_destination_distance").isNotNull())
        )
        .groupBy("posa_continent", "stay_class")
        .agg(F.count("*").alias("bookings"), quantiles.alias("quantiles"))
        .withColumns(
            {
                f"p{percent}": F.col("quantiles")[index]
                for index, percent in enumerate(PERCENTILES)
            }
        )
        .drop("quantiles")
    )


def find_frequent_routes(bookings: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find (home region, hotel) pairs whose share of the bookings with both fields set exceeds `min_support`.

    A frequent-items summary yields a superset of candidates, and a second scan counts only those, so the long tail of
    rare routes is never shuffled. The summary holds at most 2 / `min_support` routes, making it safe to broadcast.
    """
    routes = filter_not_null(bookings, *ROUTE_KEY).select(ROUTE_KEY)
    summary = routes.select(F.struct(*ROUTE_KEY).alias("route")).freqItems(
        ["route"], min_support / 2
    )
    candidates = summary.select(
        F.inline("route_freqItems"), F.lit(True).alias("candidate")
    )
    return (
        routes.join(F.broadcast(candidates), ROUTE_KEY, "left")
        .groupBy(
            *(
                F.when(F.col("candidate"), F.col(key_col)).alias(key_col)
                for key_col in ROUTE_KEY
            )
        )
        .agg(F.count("*").alias("bookings"))
        .withColumn("total_bookings", F.sum("bookings").over(Window.partitionBy()))
        .filter(
            F.isnotnull("hotel_id")
            & (F.col("bookings") > min_support * F.col("total_bookings"))
        )
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate travel distance percentiles per stay class and point-of-sale continent."""
    return distance_quantiles(Tables(spark, data_dir).bookings)


def heavy_hitter_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently booked (home region, hotel) pairs."""
    return find_frequent_routes(Tables(spark, data_dir).bookings)
