"""Resolve the current version of each booking from its records and change events.

Records and changes are packed into structs that sort by precedence. Selecting the latest is then a `max`, which is
independent of arrival order, is idempotent, and can be partially aggregated map-side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymix.operators.bookings import filter_not_null

# Among records with the same id, the one that sorts highest on these fields is kept. Nulls sort lowest.
RECORD_PRECEDENCE = [
    "arrived_at",
    "srch_co",
    "srch_ci",
    "hotel_id",
    "srch_children_cnt",
]
AMENDABLE_COLUMNS = ["srch_ci", "srch_co", "srch_children_cnt"]

VERSIONS_SCHEMA = """
    id bigint,
    record struct<arrived_at: timestamp, srch_co: string, srch_ci: string, hotel_id: bigint, srch_children_cnt: int>,
    change struct<changed_at: timestamp, change_id: bigint, change_type: string,
                  srch_ci: string, srch_co: string, srch_children_cnt: int>
"""


def record_versions(bookings: DataFrame) -> DataFrame:
    return filter_not_null(bookings, "id").select(
        "id", F.struct(*RECORD_PRECEDENCE).alias("record")
    )


def change_versions(changes: DataFrame) -> DataFrame:
    valid_changes = filter_not_null(changes, "booking_id").filter(
        F.col("change_type").isin("amend", "cancel")
    )
    change = F.struct("changed_at", "change_id", "change_type", *AMENDABLE_COLUMNS)
    return valid_changes.select(F.col("booking_id").alias("id"), change.alias("change"))


def all_versions(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Union records and changes. Each row sets either `record` or `change`. Both inputs may be streams."""
    return record_versions(bookings).unionByName(
        change_versions(changes), allowMissingColumns=True
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest record and the latest change for each `id`."""
    return versions.groupBy("id").agg(
        *(F.max(column).alias(column) for column in versions.columns if column != "id")
    )


def current_bookings(latest: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply each booking's latest change to its record. Changes without a matching record are dropped."""
    change_type = F.col("change.change_type")
    status = (
        F.when(change_type == "amend", "amended")
        .when(change_type == "cancel", "cancelled")
        .otherwise("booked")
    )
    current_values = (
        F.when(change_type == "amend", F.col(f"change.{name}"))
        .otherwise(F.col(f"record.{name}"))
        .alias(name)
        for name in AMENDABLE_COLUMNS
    )
    with_record = filter_not_null(latest, "record")
    return with_record.select(
        "id",
        "record.hotel_id",
        status.alias("status"),
        *current_values,
        "change.change_id",
        *extra_columns,
    )


def cancellations(changes: DataFrame) -> DataFrame:
    return filter_not_null(changes, "booking_id").filter(
        F.col("change_type") == "cancel"
    )


def first_cancellations(changes: DataFrame) -> DataFrame:
    """Return the earliest cancellation time, `cancelled_at`, for each booking `id` that was ever cancelled."""
    by_booking = cancellations(changes).groupBy(F.col("booking_id").alias("id"))
    return by_booking.agg(F.min("changed_at").alias("cancelled_at"))
