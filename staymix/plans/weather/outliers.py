"""Detect temperature outliers within a city, such as spurious zeros that exclude warm stays from the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.numbers import histogram_percentile
from staymix.operators.bookings import filter_not_null
from staymix.operators.joins import lookup_join
from staymix.operators.ordering import running_totals
from staymix.operators.temperatures import HOTEL_DAY_KEY, hotel_calendar
from staymix.sources.scratch import store
from staymix.sources.tables import Tables

CITY_DAY_KEY = ["country", "city", "day"]


def find_temperature_outliers(
    calendar: DataFrame, hotels: DataFrame, tolerance_c: float = 5, min_hotels: int = 3
) -> DataFrame:
    """Return the `hotel_calendar` rows more than `tolerance_c` from their city's lower median temperature that day.

    The median is exact. It is computed from a histogram, so no task has to hold all of a large city's hotels.
    """
    cities = filter_not_null(hotels, "country", "city").selectExpr(
        "id AS hotel_id", "country", "city"
    )
    hotel_days = store(
        filter_not_null(calendar, "avg_tmpr_c").join(cities, "hotel_id"), "city-days"
    )
    histogram = hotel_days.groupBy(*CITY_DAY_KEY, "avg_tmpr_c").count()
    cumulative = running_totals(
        histogram,
        CITY_DAY_KEY,
        ["avg_tmpr_c"],
        F.rint(F.col("avg_tmpr_c") / 5),
        "count",
    )
    medians = cumulative.groupBy(CITY_DAY_KEY).agg(
        histogram_percentile("avg_tmpr_c", "running_total", "group_total", 50).alias(
            "city_median_c"
        ),
        F.max("group_total").alias("city_hotels"),
    )
    temperature = F.col("avg_tmpr_c")
    city_median = F.col("city_median_c")
    joined = lookup_join(
        hotel_days, medians.filter(F.col("city_hotels") >= min_hotels), CITY_DAY_KEY
    )
    crosses_freezing = ((temperature > 0) != (city_median > 0)).alias(
        "crosses_freezing"
    )
    outliers = joined.filter(F.abs(temperature - city_median) > tolerance_c)
    return outliers.select(
        *HOTEL_DAY_KEY,
        temperature,
        city_median,
        "city_hotels",
        crosses_freezing,
        "check_ins"
    )


def suspect_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperatures more than five degrees from their city's median, with the number of affected check-ins."""
    tables = Tables(spark, data_dir)
    return find_temperature_outliers(
        hotel_calendar(tables.bookings, tables.hotel_weather), tables.hotels
    )
