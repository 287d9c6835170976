"""Deduplicate re-sent and conflicting records to one record per booking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.operators.bookings import filter_not_null
from staymix.operators.versions import AMENDABLE_COLUMNS, RECORD_PRECEDENCE
from staymix.sources.scratch import new_scratch_path, store
from staymix.sources.tables import Tables, replace_table

VERSION_FIELDS = ["hotel_id", *AMENDABLE_COLUMNS]


def _resolve_versions(records: DataFrame) -> DataFrame:
    """Select the highest-precedence record per id. The remaining fields break ties, so the result is deterministic."""
    fields = [name for name in records.columns if name != "id"]
    record = F.struct(
        *RECORD_PRECEDENCE, *(name for name in fields if name not in RECORD_PRECEDENCE)
    )
    return (
        records.groupBy("id", *VERSION_FIELDS)
        .agg(F.max(record).alias("record"), F.count("*").alias("copies"))
        .groupBy("id")
        .agg(
            F.max("record").alias("record"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
        )
        .select("id", *(f"record.{name}" for name in fields), "copies", "versions")
    )


def get_latest_records(bookings: DataFrame) -> DataFrame:
    """Return the latest full record for each id, with its number of `copies` and distinct `versions`.

    Most ids are unique, so an id-only scan finds the duplicates first and only their records are compared.
    """
    bookings_with_id = filter_not_null(bookings, "id")
    duplicate_ids = store(
        bookings_with_id.groupBy("id").count().filter("count > 1").select("id"),
        "repeated-ids",
    )
    unique_records = bookings_with_id.join(duplicate_ids, "id", "anti").selectExpr(
        "*", "1L AS copies", "1L AS versions"
    )
    return unique_records.unionByName(
        _resolve_versions(bookings_with_id.join(duplicate_ids, "id", "semi"))
    )


def booking_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record per booking id to a table and return the stored rows."""
    table = replace_table(
        get_latest_records(Tables(spark, data_dir).bookings),
        new_scratch_path(spark, "latest-bookings"),
    )
    return table.select("id", *VERSION_FIELDS, "arrived_at", "copies", "versions")
