"""Readers and writers for Parquet tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from staymix.session import defaulting, configure_session
from staymix.sources.filesystem import FileSystem

# A task writing to fewer partitions than this keeps one file open per partition, which avoids sorting its rows.
CONCURRENT_WRITER_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader with `maxFileAge` effectively disabled.

    By default, Spark silently skips files modified more than a week before the newest file it has seen. Files that
    are moved or restored into a landing directory are often that old.
    """
    return spark.readStream.option("maxFileAge", "1000000d")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory. `timestamp_ntz` columns are cast in the session time zone, which should be UTC."""
    df = spark.read.parquet(path)
    ntz_columns = [
        name for name, data_type in df.dtypes if data_type == "timestamp_ntz"
    ]
    return df.withColumns({name: F.col(name).cast("timestamp") for name in ntz_columns})


def stream_table(spark: SparkSession, path: str) -> DataFrame:
    """Stream a Parquet file or directory. All data present when the stream starts is read as one micro-batch."""
    # File streams accept only directories and globs, so a single file is passed as a glob that matches only itself.
    source = (
        f"{path[:-1]}[{path[-1]}]" if FileSystem(spark, path).is_file(path) else path
    )
    return (
        create_file_stream_reader(spark)
        .schema(read_table(spark, path).schema)
        .parquet(source)
    )


def replace_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite an entire Parquet directory with `df` and read it back."""
    with defaulting(df.sparkSession, CONCURRENT_WRITER_OPTIONS):
        df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Tables:
    """The input tables, each stored as `<name>.parquet` in a data directory. This is the entry point for all queries."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        configure_session(spark)
        self._spark = spark
        self._folder = data_dir

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        return read_table(self._spark, self.path(name))

    @cached_property
    def bookings(self) -> DataFrame:
        """One row per booking record received, including redelivered duplicates."""
        return self._read("bookings")

    @cached_property
    def booking_changes(self) -> DataFrame:
        """One row per amendment or cancellation received."""
        return self._read("booking_changes")

    @cached_property
    def hotel_weather(self) -> DataFrame:
        """One row per temperature reading for a hotel and date."""
        return self._read("hotel_weather")

    @cached_property
    def weather_revisions(self) -> DataFrame:
        """One row per corrected, late or retracted reading."""
        return self._read("weather_revisions")

    @cached_property
    def hotels(self) -> DataFrame:
        """One row per hotel listing."""
        return self._read("hotels")

    @cached_property
    def stay_bands(self) -> DataFrame:
        """One row per band in a user-defined length-of-stay scheme."""
        return self._read("stay_bands")
