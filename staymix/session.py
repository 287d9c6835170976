"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark estimates a table's size from its size on disk, where a weather reading takes about two bytes. With the
# defaults, it would broadcast millions of rows as a "small" table and scan them in a single task.
_PLANNER_OPTIONS = {
    "spark.sql.sources.fileCompressionFactor": "10",
    "spark.sql.files.openCostInBytes": "512k",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Reduce fixed overhead that is negligible on a cluster but dominates short local jobs.
_FAST_STARTUP_OPTIONS = {
    # Capturing call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An isolated session loads generated code through its own class loader, which tries a remote lookup first.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

ROWS_PER_TASK = 250_000

# AQE coalesces and splits partitions by compressed size, and `ROWS_PER_TASK` narrow rows take only about this much.
_SMALL_SHUFFLE_READ_OPTIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
}


def create_local_session(
    cores: int, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session. On a cluster, configure the session through spark-submit instead."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        **_PLANNER_OPTIONS,
        **_FAST_STARTUP_OPTIONS,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("staymix")
    return builder.config(map={**defaults, **(options or {})}).getOrCreate()


def configure_session(spark: SparkSession) -> None:
    """Set the time zone to UTC, which all inputs use, and apply any planner options that are not already set.

    Only entry points call this: the CLI, and a query when it opens its data directory.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    set_default_options(spark, _PLANNER_OPTIONS)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def defaulting(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `options` that are not already set on the session."""
    applied_keys = set_default_options(spark, options)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def sized_for(spark: SparkSession, num_rows: int) -> Iterator[None]:
    """Temporarily size scan and shuffle partitions for `num_rows` rows, targeting `ROWS_PER_TASK` rows per task.

    Spark sizes tasks by compressed bytes, but a sort or hash table needs tens of times that much memory. Sizing by row
    count gives larger inputs more tasks instead of larger ones. Has no effect if one task per core is enough.
    """
    num_tasks, options = -(-num_rows // ROWS_PER_TASK), {}
    if num_tasks > spark.sparkContext.defaultParallelism:
        options = _SMALL_SHUFFLE_READ_OPTIONS | {
            "spark.sql.files.minPartitionNum": str(num_tasks)
        }
    if num_tasks > get_shuffle_partitions(spark):
        options["spark.sql.shuffle.partitions"] = str(num_tasks)
    previous_options = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def set_default_options(spark: SparkSession, options: Mapping[str, str]) -> list[str]:
    """Apply any `options` that are not already set on the session, and return their keys."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    return unset_keys
