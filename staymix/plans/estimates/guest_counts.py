"""Approximate distinct guest counts using persistable sketches that support union and intersection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.dates import format_month
from staymix.operators.bookings import filter_not_null, parse_bookings
from staymix.sources.scratch import new_scratch_path, store
from staymix.sources.tables import Tables, replace_table

# Log2 sketch sizes, giving standard errors of about 0.8% for counts and 0.6% for overlaps.
HLL_BUCKETS_LOG2 = 14
THETA_ENTRIES_LOG2 = 15


def monthly_guest_sketches(bookings: DataFrame) -> DataFrame:
    """Return the exact `bookings` count and a HyperLogLog `sketch` of guests per hotel and check-in month."""
    return (
        filter_not_null(parse_bookings(bookings), "hotel_id", "user_id", "check_in")
        .groupBy("hotel_id", F.trunc("check_in", "month").alias("month"))
        .agg(
            F.count("*").alias("bookings"),
            F.hll_sketch_agg("user_id", HLL_BUCKETS_LOG2).alias("sketch"),
        )
        .withColumn("month", format_month("month"))
    )


def rollup_guest_estimates(sketches: DataFrame) -> DataFrame:
    """Roll up `monthly_guest_sketches` into distinct guest estimates by hotel and month, hotel, month and overall."""
    hotel_months = sketches.withColumn("level", F.lit("hotel_month"))
    level = (
        F.when(F.grouping("hotel_id") == 0, "hotel")
        .when(F.grouping("month") == 0, "month")
        .otherwise("all")
    )
    rollups = sketches.groupingSets(
        [["hotel_id"], ["month"], []], "hotel_id", "month"
    ).agg(
        level.alias("level"),
        F.sum("bookings").alias("bookings"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    guest_estimate = F.hll_sketch_estimate("sketch").alias("guests")
    return hotel_months.unionByName(rollups).select(
        "level", "hotel_id", "month", "bookings", guest_estimate
    )


def country_overlaps(
    bookings: DataFrame, hotels: DataFrame, num_buckets: int = 8
) -> DataFrame:
    """Estimate the guests shared by each pair of hotel countries, using one theta sketch per country.

    The self-join runs on sketches rather than guest rows. Countries are hashed into `num_buckets` buckets, and each
    pair of buckets forms one join key.
    """
    countries = filter_not_null(hotels, "country").selectExpr(
        "id AS hotel_id", "country"
    )
    visits = filter_not_null(bookings, "user_id").join(countries, "hotel_id")
    sketch = F.theta_sketch_agg("user_id", THETA_ENTRIES_LOG2)
    sketches = store(
        visits.groupBy("country").agg(sketch.alias("sketch")), "country-sketches"
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return sketches.select(
            F.col("country").alias(f"country_{suffix}"),
            F.col("sketch").alias(f"sketch_{suffix}"),
            F.pmod(F.hash("country"), F.lit(num_buckets)).alias(f"group_{suffix}"),
            F.explode(F.lit(list(range(num_buckets)))).alias(f"group_{other_suffix}"),
        )

    pairs = (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["group_a", "group_b"])
        .filter("country_a < country_b")
    )
    shared_guests = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return pairs.select("country_a", "country_b", shared_guests.alias("shared_guests"))


def approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct guests per hotel and month, and at each rollup level, from persisted sketches."""
    sketches = monthly_guest_sketches(Tables(spark, data_dir).bookings)
    return rollup_guest_estimates(
        replace_table(sketches, new_scratch_path(spark, "guest-sketches"))
    )


def approx_guest_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of guests shared by each pair of hotel countries."""
    tables = Tables(spark, data_dir)
    return country_overlaps(tables.bookings, tables.hotels)
