"""Load raw booking files into a typed table and quarantine invalid rows with a rejection reason."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.dates import format_month
from staymix.functions.stay_classes import MAX_NIGHTS
from staymix.operators.bookings import parse_bookings
from staymix.sources.avro import read_avro
from staymix.sources.replay import write_landing_files
from staymix.sources.schemas import BOOKING_SCHEMA, validate_schema
from staymix.sources.scratch import new_scratch_path
from staymix.sources.tables import Tables, replace_table

ACCEPTED = "accepted"
TYPED_FIELDS = ["event_time", "check_in", "check_out"]

# A broadcast hash table with this many ids takes about 100 MB.
_MAX_BROADCAST_IDS = 3_000_000


def _validation_status() -> Column:
    """Return the name of the first validation rule a row fails, or `ACCEPTED` if it passes them all."""
    rules = {
        "no_id": F.isnull("id"),
        "unknown_hotel": F.isnull("listed"),
        "bad_event_time": F.isnull("event_time"),
        "bad_check_in": F.isnull("check_in"),
        "bad_check_out": F.isnull("check_out"),
        "bad_length": ~F.col("nights").between(1, MAX_NIGHTS),
        "bad_children": F.isnull("srch_children_cnt")
        | (F.col("srch_children_cnt") < 0),
    }
    return F.coalesce(
        *(F.when(is_violated, status) for status, is_violated in rules.items()),
        F.lit(ACCEPTED),
    )


def _get_listed_hotel_ids(hotels: DataFrame) -> DataFrame:
    """Return the hotel ids flagged as `listed`, with a broadcast hint if there are few enough.

    Without the hint, Spark would estimate their size from the full hotel table and shuffle every booking column.
    """
    hotel_ids = hotels.select(
        F.col("id").alias("hotel_id"), F.lit(True).alias("listed")
    )
    return (
        F.broadcast(hotel_ids) if hotel_ids.count() <= _MAX_BROADCAST_IDS else hotel_ids
    )


def ingest(
    raw: DataFrame, hotels: DataFrame, table_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the typed table (partitioned by check-in month) and the quarantine table, and return both."""
    validate_schema(raw.schema, BOOKING_SCHEMA)
    validated = (
        parse_bookings(raw)
        .join(_get_listed_hotel_ids(hotels), "hotel_id", "left")
        .withColumn("status", _validation_status())
    )
    accepted = validated.filter(F.col("status") == ACCEPTED).select(
        *raw.columns, *TYPED_FIELDS
    )
    by_month = accepted.withColumn("check_in_month", format_month("check_in")).hint(
        "rebalance", "check_in_month"
    )
    rejected = (
        validated.filter(F.col("status") != ACCEPTED)
        .select(*raw.columns, "status")
        .hint("rebalance")
    )
    return replace_table(by_month, table_path, "check_in_month"), replace_table(
        rejected, quarantine_path
    )


def booking_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the Avro booking records and return each with its status: accepted, or its rejection reason."""
    tables = Tables(spark, data_dir)
    raw = read_avro(spark, write_landing_files(tables.bookings))
    accepted, rejected = ingest(
        raw,
        tables.hotels,
        new_scratch_path(spark, "bookings"),
        new_scratch_path(spark, "quarantine"),
    )
    output_columns = ["id", "hotel_id", *TYPED_FIELDS, "status"]
    return (
        accepted.withColumn("status", F.lit(ACCEPTED))
        .select(output_columns)
        .unionByName(parse_bookings(rejected).select(output_columns))
    )
