"""Travel flows between countries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.functions.numbers import finite_or_null
from staymix.sources.tables import Tables


def travel_flows(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Aggregate bookings, distinct guests and mean distance by home country and hotel country."""
    hotel_countries = hotels.selectExpr("id AS hotel_id", "country AS hotel_country")
    return (
        bookings.join(hotel_countries, "hotel_id", "left")
        .groupBy("user_location_country", "hotel_country")
        .agg(
            F.count("*").alias("bookings"),
            F.count_distinct("user_id").alias("guests"),
            F.avg(finite_or_null("orig_destination_distance")).alias("mean_distance"),
        )
        .withColumn(
            "share",
            F.col("bookings")
            / F.sum("bookings").over(Window.partitionBy("user_location_country")),
        )
    )


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report travel from each home country to each hotel country, with distinct guests and mean distance."""
    tables = Tables(spark, data_dir)
    return travel_flows(tables.bookings, tables.hotels)
