"""Find the top hotels per stay class and the most popular class per hotel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.stay_classes import MOST_POPULAR, STAY_CLASSES, mix_distance
from staymix.operators.bookings import filter_not_null, is_family, is_history
from staymix.operators.counts import booking_counters
from staymix.operators.ordering import top_n_per_group
from staymix.operators.stays import count_stays, warm_days
from staymix.plans.mix.breakdowns import mix_by_hotel
from staymix.sources.scratch import store
from staymix.sources.tables import Tables


def get_top_hotels(hotel_mix: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` hotels by stays per country and class, with their shares, from `mix_by_hotel` output."""
    group_keys = ["country", "stay_class"]
    by_class = F.inline(STAY_CLASSES.pairs()).alias("stays", "stay_class")
    class_counts = (
        filter_not_null(hotel_mix, "country")
        .select("country", "hotel_id", "name", by_class)
        .filter("stays > 0")
    )
    class_counts = store(class_counts, "hotel-classes")
    totals = class_counts.groupBy(*group_keys).agg(F.sum("stays").alias("all_stays"))
    top_hotels = top_n_per_group(
        class_counts, group_keys, [F.desc("stays"), "hotel_id"], top_n
    ).join(totals, group_keys)
    return top_hotels.selectExpr(
        *group_keys,
        "position",
        "hotel_id",
        "name",
        "stays",
        "stays / all_stays AS share"
    )


def compare_mixes(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """For hotels with both historical and live family stays, return each period's top class and the mix distance."""
    days = warm_days(weather).withColumn("in_history", is_history(day_text="wthr_date"))
    period_counts = count_stays(
        booking_counters(bookings.filter(is_family())), days, "hotel_id", "in_history"
    )
    mix = F.struct(
        STAY_CLASSES.stays().alias("stays"),
        STAY_CLASSES.most_popular(),
        STAY_CLASSES.shares().alias("shares"),
    )
    hotel_mixes = period_counts.groupBy("hotel_id").agg(
        F.max(F.when(F.col("in_history"), mix)).alias("history"),
        F.max(F.when(~F.col("in_history"), mix)).alias("live"),
    )
    return filter_not_null(hotel_mixes, "history", "live").select(
        "hotel_id",
        F.col("history.stays").alias("history_stays"),
        F.col("live.stays").alias("live_stays"),
        F.col("history")[MOST_POPULAR].alias("history_type"),
        F.col("live")[MOST_POPULAR].alias("live_type"),
        mix_distance("history.shares", "live.shares").alias("shift"),
    )


def top_hotels_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hotels per country and stay class."""
    tables = Tables(spark, data_dir)
    return get_top_hotels(
        mix_by_hotel(tables.bookings, tables.hotel_weather, tables.hotels)
    )


def preference_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hotel's live stay mix with its 2016 mix, using only family stays in both periods."""
    tables = Tables(spark, data_dir)
    return compare_mixes(tables.bookings, tables.hotel_weather)
