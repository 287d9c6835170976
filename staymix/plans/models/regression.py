"""Linear regression of stay length on check-in temperature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.operators.bookings import filter_not_null, filter_valid_stays
from staymix.operators.joins import lookup_join
from staymix.operators.temperatures import HOTEL_DAY_KEY, daily_temperatures
from staymix.sources.tables import Tables


def regress_nights_on_temperature(
    bookings: DataFrame, temperatures: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of nights on check-in temperature for each country where temperatures vary."""
    hotel_days = temperatures.join(
        filter_not_null(hotels, "country").selectExpr("id AS hotel_id", "country"),
        "hotel_id",
    )
    stays = filter_valid_stays(bookings).selectExpr(
        "hotel_id", "check_in AS day", "nights"
    )
    return (
        lookup_join(stays, hotel_days, HOTEL_DAY_KEY)
        .groupBy("country")
        .agg(
            F.count("*").alias("bookings"),
            F.avg("nights").alias("mean_nights"),
            F.regr_slope("nights", "avg_tmpr_c").alias("slope"),
            F.regr_intercept("nights", "avg_tmpr_c").alias("intercept"),
            (F.min("avg_tmpr_c") < F.max("avg_tmpr_c")).alias("varies"),
        )
        .filter("varies")
        .drop("varies")
    )


def temperature_stay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in nights stayed per degree of check-in temperature, by country."""
    tables = Tables(spark, data_dir)
    return regress_nights_on_temperature(
        tables.bookings, daily_temperatures(tables.hotel_weather), tables.hotels
    )
