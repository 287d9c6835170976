"""Data retention: erase the PII of long-inactive guests while preserving stay counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.functions.stay_classes import MAX_NIGHTS
from staymix.operators.bookings import classify_stays, filter_not_null
from staymix.operators.joins import lookup_join
from staymix.sources.schemas import STAMPED_BOOKING_SCHEMA
from staymix.sources.scratch import new_scratch_path
from staymix.sources.switched import VersionedFolder
from staymix.sources.tables import Tables

PII_COLUMNS = (
    "user_id",
    "user_location_region",
    "user_location_city",
    "orig_destination_distance",
)


def anonymise_expired_guests(bookings: DataFrame, retention_days: int) -> DataFrame:
    """Null out `PII_COLUMNS` and set `expired` on all rows of guests inactive for more than `retention_days`.

    Activity is a record's arrival or the check-out of a stay of valid length. Inactivity is measured up to the latest
    `arrived_at` date. Rows without a user id are evaluated individually, and expired rows remain expired.
    """
    valid_check_out = F.when(F.col("nights").between(1, MAX_NIGHTS), F.col("check_out"))
    activity = classify_stays(bookings).withColumn(
        "last_day", F.greatest(F.to_date("arrived_at"), valid_check_out)
    )
    last_seen = (
        filter_not_null(activity, "user_id")
        .groupBy("user_id")
        .agg(F.max("last_day").alias("last_seen"))
    )
    as_of_date = bookings.select(F.to_date(F.max("arrived_at"))).scalar()
    is_expired = F.coalesce(
        F.datediff(as_of_date, F.coalesce("last_seen", "last_day")) > retention_days,
        F.lit(False),
    )
    flagged = lookup_join(activity, last_seen, "user_id", "left").withColumn(
        "expired", F.col("expired") | is_expired
    )
    masked_columns = {
        name: F.when(~F.col("expired"), F.col(name)) for name in PII_COLUMNS
    }
    return flagged.withColumns(masked_columns).select(bookings.columns)


class RetainedBookings:
    """A bookings table that is replaced atomically, so an interrupted expiry run loses no rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = VersionedFolder(
            spark, path, f"{STAMPED_BOOKING_SCHEMA.toDDL()}, expired boolean"
        )

    def start_from(self, bookings: DataFrame) -> None:
        self._folder.replace(
            bookings.select(
                *STAMPED_BOOKING_SCHEMA.names, F.lit(False).alias("expired")
            )
        )

    def expire(self, retention_days: int = 90) -> list[str]:
        """Apply `anonymise_expired_guests` to the table. This operation is idempotent.

        Files containing the erased values are deleted if this process wrote them. Files from earlier runs are dropped
        from the table but stay on disk. Their folders are returned; the caller must delete them to complete the erasure.
        """
        self._folder.replace(anonymise_expired_guests(self.read(), retention_days))
        return self._folder.superseded_folders()

    def read(self) -> DataFrame:
        return self._folder.read()


def guest_data_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bookings after anonymising guests inactive for more than 90 days."""
    table = RetainedBookings(spark, new_scratch_path(spark, "retained-bookings"))
    table.start_from(Tables(spark, data_dir).bookings)
    table.expire()
    guest_columns = ("user_id", "user_location_country", *PII_COLUMNS[1:])
    return table.read().select(
        "id", "hotel_id", "srch_ci", "srch_co", *guest_columns, "expired"
    )
