"""Classify stays using a table of user-defined stay length bands, which may overlap or leave gaps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.functions.stay_classes import STAY_CLASSES
from staymix.operators.bookings import parse_bookings
from staymix.operators.joins import lookup_join
from staymix.operators.stays import join_warm_days, warm_days
from staymix.sources.scratch import store
from staymix.sources.tables import Tables

# Sentinels outside the 32-bit range: an unparseable length is below every band, an open upper bound above every length.
_UNREADABLE, _UNLIMITED = -(1 << 32), 1 << 32


def _range_join_bucket(nights: Column) -> Column:
    """Return a logarithmic bucket that is monotonic in `nights`, so any range spans only a few join keys."""
    return (F.signum(nights) * F.floor(F.log2(F.abs(nights) + 1))).cast("int")


def _assign_bands_to_lengths(lengths: DataFrame, bands: DataFrame) -> DataFrame:
    """For each `nights` value and scheme, select the matching band with the lowest id, or else the fallback class."""
    fallbacks = bands.select(
        "scheme", F.lit(STAY_CLASSES.fallback).alias("label")
    ).distinct()
    low = F.coalesce("min_nights", F.lit(_UNREADABLE))
    high = F.coalesce("max_nights", F.lit(_UNLIMITED))
    ranges = bands.unionByName(fallbacks, allowMissingColumns=True).filter(low <= high)
    bucketed_ranges = ranges.withColumn(
        "magnitude",
        F.explode(F.sequence(_range_join_bucket(low), _range_join_bucket(high))),
    )
    return (
        lengths.withColumn("magnitude", _range_join_bucket(F.col("nights")))
        .join(bucketed_ranges, "magnitude")
        .filter(F.col("nights").between(low, high))
        .groupBy("nights", "scheme")
        .agg(F.min(F.struct(F.isnull("band_id"), "band_id", "label")).alias("band"))
        .select("nights", "scheme", "band.band_id", "band.label")
    )


def count_stays_by_band(
    bookings: DataFrame, weather: DataFrame, bands: DataFrame
) -> DataFrame:
    """Count each hotel's warm stays per scheme and band. Bands are looked up once per distinct length, not per stay."""
    stays_by_length = (
        join_warm_days(parse_bookings(bookings), warm_days(weather))
        .groupBy("hotel_id", F.coalesce("nights", F.lit(_UNREADABLE)).alias("nights"))
        .agg(F.sum("readings").alias("stays"))
    )
    stays_by_length = store(stays_by_length, "stay-lengths")
    popularity_window = Window.partitionBy("scheme", "hotel_id").orderBy(
        F.desc("stays"), F.asc_nulls_last("band_id")
    )
    return (
        lookup_join(
            stays_by_length,
            _assign_bands_to_lengths(
                stays_by_length.select("nights").distinct(), bands
            ),
            "nights",
        )
        .groupBy("scheme", "hotel_id", "band_id", "label")
        .agg(F.sum("stays").alias("stays"))
        .withColumn("is_most_popular", F.row_number().over(popularity_window) == 1)
    )


def custom_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hotel's warm stays under every user-defined scheme, flagging the most popular band in each."""
    tables = Tables(spark, data_dir)
    return count_stays_by_band(tables.bookings, tables.hotel_weather, tables.stay_bands)
