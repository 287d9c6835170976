"""Replay an archived table into a landing directory to run file-based streaming jobs on historical data.

Rows are written unchanged; this module only controls how they are split into files.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staymix.session import defaulting, sized_for
from staymix.sources.avro import AVRO
from staymix.sources.filesystem import FileSystem
from staymix.sources.scratch import new_scratch_path
from staymix.sources.tables import CONCURRENT_WRITER_OPTIONS, create_file_stream_reader

# Date format for delivery names, by period. The resulting names sort chronologically.
PERIOD_FORMATS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "quarter": "yyyy-QQQ"}


def format_period(timestamp: Column | str, period: str) -> Column:
    """Format a timestamp as a day, month or quarter label. Nulls become "undated", which is delivered last."""
    return F.coalesce(
        F.date_format(timestamp, PERIOD_FORMATS[period]), F.lit("undated")
    )


def _write_deliveries(df: DataFrame, path: str, file_format: str) -> None:
    """Write `df` partitioned by `delivery`. Tasks are kept small because writing many partitions requires a sort."""
    with sized_for(df.sparkSession, df.count()), defaulting(
        df.sparkSession, CONCURRENT_WRITER_OPTIONS
    ):
        df.write.save(path, format=file_format, partitionBy="delivery")


def write_landing_files(df: DataFrame, delivery_col: Column | None = None) -> str:
    """Write `df` to a new Avro directory, optionally partitioned as `delivery=<name>`, and return its path."""
    landing_dir = new_scratch_path(df.sparkSession, "landing")
    if delivery_col is None:
        df.write.save(landing_dir, format=AVRO)
    else:
        _write_deliveries(df.withColumn("delivery", delivery_col), landing_dir, AVRO)
    return landing_dir


class Replay:
    """Replays a table into an initially empty landing directory, one delivery at a time.

    Args:
        schema: The schema used to stream the directory. Other columns of `df` are not written.
        delivery_col: An expression giving each row's delivery name.
    """

    def __init__(
        self,
        df: DataFrame,
        schema: StructType,
        delivery_col: Column,
        file_format: str = "parquet",
    ) -> None:
        self._spark = df.sparkSession
        self._schema = schema
        self._format = file_format
        self.folder = new_scratch_path(self._spark, "landing")
        self._files = FileSystem(self._spark, self.folder)
        self._files.make_folder(self.folder)

        staging_dir = new_scratch_path(self._spark, "deliveries")
        _write_deliveries(
            df.select(*schema.fieldNames(), delivery_col.alias("delivery")),
            staging_dir,
            file_format,
        )
        self.pending = {
            path.rpartition("=")[2]: path
            for path in self._files.find(staging_dir, "delivery=*")
        }

    @classmethod
    def by_arrival(
        cls,
        df: DataFrame,
        schema: StructType,
        period: str,
        file_format: str = "parquet",
    ) -> "Replay":
        """Create a replay with one delivery per calendar period of `arrived_at`."""
        return cls(df, schema, format_period("arrived_at", period), file_format)

    def deliver(self, name: str) -> None:
        """Move the named delivery into the landing directory, if it is pending."""
        if name in self.pending:
            self._files.move(self.pending.pop(name), f"{self.folder}/delivery={name}")

    def stream(self) -> DataFrame:
        return create_file_stream_reader(self._spark).load(
            self.folder, self._format, self._schema, recursiveFileLookup=True
        )


def replay_deliveries(*replays: Replay) -> Iterator[str]:
    """Publish the pending deliveries of all replays in name order, yielding each name once its files have landed."""
    for name in sorted({name for replay in replays for name in replay.pending}):
        for replay in replays:
            replay.deliver(name)
        yield name
