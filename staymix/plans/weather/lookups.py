"""Temperature lookups for bookings that need more than an exact match on hotel and check-in day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.functions.geo import has_valid_coordinates, make_geo_point
from staymix.functions.numbers import zero_if_null
from staymix.functions.stay_classes import MAX_NIGHTS
from staymix.operators.bookings import (
    filter_not_null,
    filter_valid_stays,
    parse_bookings,
)
from staymix.operators.joins import lookup_join
from staymix.operators.nearest import nearest_within
from staymix.operators.temperatures import (
    HOTEL_DAY_KEY,
    daily_temperatures,
    hotel_calendar,
)
from staymix.sources.scratch import store
from staymix.sources.tables import Tables


def join_latest_temperature(
    bookings: DataFrame, temperatures: DataFrame, max_age_days: int = 3
) -> DataFrame:
    """Return one row per booking with its hotel's latest temperature as of check-in, at most `max_age_days` old.

    Temperatures are forward-filled over missing days, which turns the as-of join into an equi-join.
    """
    days_to_next = F.datediff(
        F.lead("day").over(Window.partitionBy("hotel_id").orderBy("day")), "day"
    )
    forward_filled = (
        temperatures.withColumn(
            "oldest", F.least(days_to_next - 1, F.lit(max_age_days))
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), "oldest")))
        .select(
            "hotel_id",
            F.date_add("day", "age").alias("check_in"),
            F.col("day").alias("weather_day"),
            "avg_tmpr_c",
        )
    )
    joined = lookup_join(
        parse_bookings(bookings), forward_filled, ["hotel_id", "check_in"], "left"
    )
    return joined.select("id", "hotel_id", "check_in", "weather_day", "avg_tmpr_c")


def _pack_temperature_pages(temperatures: DataFrame) -> DataFrame:
    """Pack each hotel's temperatures into pages: overlapping date ranges of twice the maximum stay length.

    Each page has its temperatures sorted by day in `degrees`, plus `known` and `freezing` bitmasks with a bit per day.
    """
    page_index = F.floor(F.unix_date("day") / MAX_NIGHTS)
    day_bit = F.expr(f"shiftleft(1L, int(unix_date(day) - page * {MAX_NIGHTS}))")
    return (
        temperatures.withColumn("page", F.explode(F.array(page_index - 1, page_index)))
        .groupBy("hotel_id", "page")
        .agg(
            F.sort_array(F.collect_list(F.struct("day", "avg_tmpr_c")))[
                "avg_tmpr_c"
            ].alias("degrees"),
            F.bit_or(day_bit).alias("known"),
            F.bit_or(F.when(F.col("avg_tmpr_c") <= 0, day_bit)).alias("freezing"),
        )
    )


def summarize_stay_weather(bookings: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Summarize the temperatures over the nights of each valid stay.

    Every stay fits in its check-in day's page, so a booking joins to at most one row instead of fanning out per night.
    """

    def count_set_bits(bitmask: str, start: str, length: str) -> Column:
        return zero_if_null(
            F.expr(
                f"bit_count(shiftright({bitmask}, {start}) & (shiftleft(1L, {length}) - 1))"
            )
        )

    stays = filter_valid_stays(bookings).select("id", "hotel_id", "check_in", "nights")
    stays_with_page = stays.withColumn(
        "page", F.floor(F.unix_date("check_in") / MAX_NIGHTS)
    )
    return (
        lookup_join(
            stays_with_page,
            _pack_temperature_pages(temperatures),
            ["hotel_id", "page"],
            "left",
        )
        .withColumn("start", F.pmod(F.unix_date("check_in"), F.lit(MAX_NIGHTS)))
        .withColumn("known_days", count_set_bits("known", "start", "nights"))
        .withColumn(
            "during",
            F.slice("degrees", count_set_bits("known", "0", "start") + 1, "known_days"),
        )
        .select(
            *stays.columns,
            "known_days",
            count_set_bits("freezing", "start", "nights").alias("freezing_days"),
            F.array_min("during").alias("min_c"),
            F.array_max("during").alias("max_c"),
            F.try_element_at("during", F.lit(1)).alias("first_c"),
            F.try_element_at("during", F.lit(-1)).alias("last_c"),
        )
    )


def impute_from_nearest_hotel(
    calendar: DataFrame, hotels: DataFrame, radius_km: float = 10.0
) -> DataFrame:
    """Impute missing temperatures on `hotel_calendar` check-in days from the nearest reading within `radius_km`."""
    locations = hotels.filter(has_valid_coordinates()).select(
        F.col("id").alias("hotel_id"), make_geo_point().alias("place")
    )
    hotel_days = store(calendar.join(locations, "hotel_id"), "placed-days")
    missing_days = hotel_days.filter(F.isnull("avg_tmpr_c")).select(
        *HOTEL_DAY_KEY, "check_ins", "place"
    )
    donors = filter_not_null(hotel_days, "avg_tmpr_c").select(
        "day", "place", F.struct("hotel_id", "avg_tmpr_c").alias("target")
    )
    nearest = nearest_within(missing_days, donors, "hotel_id", "day", radius_km)
    return missing_days.join(nearest, HOTEL_DAY_KEY, "left").select(
        *HOTEL_DAY_KEY,
        "check_ins",
        F.col("target.hotel_id").alias("donor_id"),
        "distance_km",
        "target.avg_tmpr_c",
    )


def weather_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every booking with the most recent temperature at its hotel on or shortly before check-in."""
    tables = Tables(spark, data_dir)
    return join_latest_temperature(
        tables.bookings, daily_temperatures(tables.hotel_weather)
    )


def whole_stay_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the weather over the full duration of each stay."""
    tables = Tables(spark, data_dir)
    return summarize_stay_weather(
        tables.bookings, daily_temperatures(tables.hotel_weather)
    )


def nearest_hotel_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing check-in day temperatures from the nearest hotel within 10 km that has a reading."""
    tables = Tables(spark, data_dir)
    return impute_from_nearest_hotel(
        hotel_calendar(tables.bookings, tables.hotel_weather), tables.hotels
    )
