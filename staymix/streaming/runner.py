"""Run a streaming query over all available input, then stop it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from staymix.session import defaulting, is_local_mode
from staymix.sources.filesystem import FileSystem
from staymix.sources.scratch import spooled

BatchHandler = Callable[[int, DataFrame], None]

# Store state on executor disks instead of the heap. Changelog checkpointing stays off: a short run ends
# before its snapshot is taken, so every restart would replay all earlier changes.
_ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Clean up and close each store within its task, since the query may stop before background maintenance runs.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

# On a local disk the default writer forks a shell command per file, and Hadoop already writes its own checksums.
_LOCAL_CHECKPOINT_OPTIONS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def _stream_defaults(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Return the default Spark options for a streaming query. Options set on the session take precedence."""
    options = dict(_ROCKSDB_STATE_OPTIONS)
    if FileSystem(spark, checkpoint).is_local_disk():
        options |= _LOCAL_CHECKPOINT_OPTIONS
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and adaptive query execution cannot coalesce them.
        options["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return options


def _run_to_completion(
    stream: DataFrame,
    checkpoint: str,
    configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
) -> None:
    writer = (
        configure_sink(stream.writeStream)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with defaulting(
        stream.sparkSession, _stream_defaults(stream.sparkSession, checkpoint)
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_rows(stream: DataFrame, job_dir: str) -> None:
    """Append a stream to the Parquet table under `job_dir` with exactly-once semantics."""
    fs = FileSystem(stream.sparkSession, job_dir)
    if not fs.is_file(f"{job_dir}/checkpoint/metadata") and fs.find(
        job_dir, "rows/_spark_metadata/*"
    ):
        raise ValueError(f"{job_dir}/rows was written under another checkpoint")
    _run_to_completion(
        stream,
        f"{job_dir}/checkpoint",
        lambda writer: writer.format("parquet").option("path", f"{job_dir}/rows"),
    )


def read_appended_rows(stream: DataFrame, job_dir: str) -> DataFrame:
    """Read the rows that `append_rows` has written for a stream so far."""
    spark = stream.sparkSession
    FileSystem(spark, job_dir).make_folder(f"{job_dir}/rows")
    return spark.read.schema(stream.schema).parquet(f"{job_dir}/rows")


def for_each_stateless_batch(
    stream: DataFrame, checkpoint: str, handler: BatchHandler
) -> None:
    """Call `handler` on each micro-batch of a stateless stream.

    Select and filter beforehand: operations in `handler` are not pushed down into the scan.
    """
    _run_to_completion(
        stream,
        checkpoint,
        lambda writer: writer.foreachBatch(
            lambda batch_df, batch_id: handler(batch_id, batch_df)
        ),
    )


def for_each_stateful_batch(
    stream: DataFrame, checkpoint: str, output_mode: str, handler: BatchHandler
) -> None:
    """Call `handler` on each micro-batch of a stateful stream, skipping empty batches except in complete mode.

    Each batch is materialized to a staging table, so the stateful operator runs once however often its output is
    read. This also gives `handler` adaptive query execution and accurate size statistics. Spark has neither inside
    a stateful stream, and would broadcast a large set of finalized windows because their batch had no input rows.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with spooled(spark, batch_df) as staged_df:
            if output_mode == "complete" or not staged_df.isEmpty():
                handler(batch_id, staged_df)

    _run_to_completion(
        stream,
        checkpoint,
        lambda writer: writer.outputMode(output_mode).foreachBatch(process_batch),
    )
