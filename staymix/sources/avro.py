"""Batch and streaming readers for Avro directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staymix.sources.tables import create_file_stream_reader

# The short name "avro" requires an extra package on the classpath; the class itself ships with Spark.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def read_avro(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Recursively read all Avro files under a directory.

    Without `schema`, the schema embedded in the files is used. With it, files with different schemas can be mixed:
    fields are matched by name, missing fields are null and extra fields are ignored.
    """
    return spark.read.load(path, format=AVRO, schema=schema, recursiveFileLookup=True)


def stream_avro(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Avro files as they arrive in a directory. `max_batch_bytes` splits a backlog into micro-batches."""
    options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    return create_file_stream_reader(spark).load(
        path, format=AVRO, schema=schema, recursiveFileLookup=True, **options
    )
