"""Scratch storage that is shared by all executors and survives executor loss.

All data is stored in one directory per Spark application, which is deleted when the application exits.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from staymix.session import defaulting, is_local_mode
from staymix.sources.filesystem import FileSystem

# Without this, shuffle files stay on executor disks until garbage collection runs on the driver.
_SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can read and write"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory."""
    sc = spark.sparkContext
    if sc not in _application_folders:
        app_dir = f"{get_scratch_root(spark).rstrip('/')}/staymix-{uuid.uuid4().hex}"
        fs = FileSystem(spark, app_dir)
        fs.make_folder(app_dir)
        fs.remove_at_exit(app_dir)
        _application_folders[sc] = app_dir
    return f"{_application_folders[sc]}/{label}-{uuid.uuid4().hex[:12]}"


def store(
    rows: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize `rows` to a scratch table with the given Parquet options and read it back.

    This truncates lineage in a way that survives executor loss, and gives Spark accurate size statistics for joins.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_and_release(
    rows: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Like `store`, but also clean up upstream shuffle files as soon as the table is written."""
    with defaulting(rows.sparkSession, _SHUFFLE_CLEANUP_OPTIONS):
        return store(rows, label, options)


@contextmanager
def spooled(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like `store`, but read the scratch table through `spark` and delete it when the context exits."""
    path = new_scratch_path(spark, "spool")
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        FileSystem(spark, path).remove(path)
