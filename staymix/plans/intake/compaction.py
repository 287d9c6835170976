"""Compact small daily Avro files into a month-partitioned Parquet archive with a target file size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.operators.ordering import running_totals
from staymix.session import defaulting, sized_for
from staymix.sources.avro import read_avro
from staymix.sources.replay import write_landing_files, format_period
from staymix.sources.schemas import STAMPED_BOOKING_SCHEMA
from staymix.sources.scratch import new_scratch_path, store
from staymix.sources.tables import Tables, replace_table

DEFAULT_FILE_BYTES = 128 << 20

# Keep row groups small: a write task buffers a whole row group in memory, and reads cannot be split any finer.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(16 << 20)}


def _source_file() -> Column:
    return F.col("_metadata.file_path").alias("file")


def _build_file_inventory(staged: DataFrame) -> DataFrame:
    """Count rows per landing file and arrival month. `landed_at` defaults to the epoch if there is no timestamp."""
    landed_at = F.coalesce(F.min("arrived_at"), F.timestamp_seconds(F.lit(0)))
    return staged.groupBy("month", "file").agg(
        F.count("*").alias("rows"), landed_at.alias("landed_at")
    )


def _bytes_per_row(parquet_table: DataFrame) -> float:
    """Return the mean row size in bytes across all files of a Parquet table."""
    file_stats = parquet_table.groupBy(
        "_metadata.file_path", "_metadata.file_size"
    ).count()
    return (
        file_stats.select(F.try_divide(F.sum("file_size"), F.sum("count"))).first()[0]
        or 1.0
    )


def _plan_archive_files(inventory: DataFrame, rows_per_file: float) -> DataFrame:
    """Order each month's landing files by arrival and split their rows evenly across archive files.

    Archive files are indexed from 0 across all months. Each landing file gets the fractional index range that
    it covers (`start` and `length`) and the `last` index of its month.
    """
    target_file_count = F.greatest(F.round(F.sum("rows") / rows_per_file), F.lit(1))
    months = inventory.groupBy("month").agg(
        F.least(target_file_count, F.count("*")).cast("int").alias("files")
    )
    months = months.withColumn("through", F.sum("files").over(Window.orderBy("month")))
    cumulative_rows = running_totals(
        inventory, ["month"], ["landed_at", "file"], F.to_date("landed_at"), "rows"
    )
    return cumulative_rows.join(months, "month").selectExpr(
        "month",
        "file",
        "through - files + files * (running_total - rows) / group_total AS start",
        "files * rows / group_total AS length",
        "int(through - 1) AS last",
    )


def _summarise_compaction(archived: DataFrame, inventory: DataFrame) -> DataFrame:
    booking_stats = archived.groupBy("month").agg(
        F.count("*").alias("bookings"),
        F.count_distinct("id").alias("booking_ids"),
        F.count_distinct("hotel_id").alias("hotels"),
    )
    files_before = inventory.groupBy("month").agg(F.count("*").alias("files_before"))
    files_after = archived.groupBy("month").agg(
        F.count_distinct("_metadata.file_path").alias("files_after")
    )
    return booking_stats.join(files_before, "month").join(files_after, "month")


def compact(
    spark: SparkSession,
    landing_path: str,
    archive_path: str,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Overwrite the archive with the landing data in files of about `file_bytes`, and return a monthly summary.

    The landing data is read once into a staging table, which is also used to estimate the Parquet row size. A month's
    file count never increases. Each archive file is written by its own task, regardless of the size of its month or
    of any landing file. Records without `arrived_at` go to the `undated` partition.
    """
    records = read_avro(spark, landing_path, STAMPED_BOOKING_SCHEMA)
    staged = store(
        records.select(
            "*", format_period("arrived_at", "month").alias("month"), _source_file()
        ),
        "landed",
    )
    inventory = store(_build_file_inventory(staged), "landing-files")
    layout = store(
        _plan_archive_files(inventory, file_bytes / _bytes_per_row(staged)),
        "archive-layout",
    )
    num_partitions = (layout.select(F.max("last")).first()[0] or 0) + 1
    normalised_hash = F.hash(*records.columns) / 2**32 + 0.5
    partition_id = F.least(
        (F.col("start") + normalised_hash * F.col("length")).cast("int"), "last"
    )
    repartitioned = staged.join(layout, ["month", "file"]).repartitionById(
        num_partitions, partition_id
    )
    with sized_for(spark, staged.count()), defaulting(spark, _SMALL_ROW_GROUP_OPTIONS):
        archived = replace_table(
            repartitioned.select(*records.columns, "month"), archive_path, "month"
        )
        return store(_summarise_compaction(archived, inventory), "archive-accounts")


def booking_folder_compaction(
    spark: SparkSession, data_dir: str, file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact daily landing files and report the archive's record and file counts per month."""
    landing_path = write_landing_files(
        Tables(spark, data_dir).bookings, format_period("arrived_at", "day")
    )
    return compact(spark, landing_path, new_scratch_path(spark, "archive"), file_bytes)
