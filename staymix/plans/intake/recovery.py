"""Incrementally load a landing directory, quarantining corrupt Avro files and loading them once repaired."""

import io
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.sources.avro import AVRO, read_avro
from staymix.sources.committed import AppendLog
from staymix.sources.filesystem import escape_glob
from staymix.sources.schemas import STAMPED_BOOKING_SCHEMA
from staymix.sources.shipping import ship_library

VALID = "sound"

# The magic bytes of an Avro container file, and the length of the sync marker that ends its header and each block.
_MAGIC, _MARKER_BYTES = b"Obj\x01", 16


def _read_exact(stream: io.BytesIO, num_bytes: int) -> bytes:
    if not 0 <= num_bytes < 1 << 31 or len(data := stream.read(num_bytes)) < num_bytes:
        raise EOFError
    return data


def _read_zigzag_varint(stream: io.BytesIO) -> int:
    """Read the next zigzag-encoded variable-length integer."""
    value = 0
    for shift in range(0, 70, 7):
        (byte,) = _read_exact(stream, 1)
        value |= (byte & 127) << shift
        if byte < 128:
            break
    return value >> 1 ^ -(value & 1)


def check_avro_framing(content: bytes) -> str:
    """Return `empty`, `not_avro`, `truncated` (the header or a block lacks its sync marker) or `sound` (valid).

    Only the framing is checked. Spark's reader does not detect truncation: it treats EOF within a block as normal.
    """
    if not content or not _MAGIC.startswith(content[: len(_MAGIC)]):
        return "not_avro" if content else "empty"
    stream = io.BytesIO(content)
    try:
        _read_exact(stream, len(_MAGIC))
        while num_entries := _read_zigzag_varint(stream):
            for _ in range(2 * num_entries if num_entries > 0 else 1):
                _read_exact(stream, _read_zigzag_varint(stream))
        sync_marker = _read_exact(stream, _MARKER_BYTES)
        while stream.tell() < len(content):
            _read_zigzag_varint(stream)
            if (
                _read_exact(stream, _read_zigzag_varint(stream) + _MARKER_BYTES)[
                    -_MARKER_BYTES:
                ]
                != sync_marker
            ):
                return "truncated"
    except EOFError:
        return "truncated"
    return VALID


def _collect_paths(files: DataFrame) -> list[str]:
    """Collect one run's files as glob-escaped paths. They fit on the driver, as Spark already listed them there."""
    return [escape_glob(unquote(uri)) for (uri,) in files.select("file").collect()]


class LandingLoader:
    """Appends each valid file's rows to a table exactly once, and logs the status of every file it validates.

    Files are tracked by name and validated by content, never by timestamp. A corrupt file is skipped entirely and
    revalidated on each run. Statuses are logged before loading, so the next run can resume an interrupted one.
    """

    def __init__(
        self, spark: SparkSession, landing_path: str, output_path: str
    ) -> None:
        self._spark = spark
        self._landing = landing_path
        self.verdicts = AppendLog(
            spark, f"{output_path}/verdicts", "run int, file string, status string"
        )
        self.bookings = AppendLog(
            spark, f"{output_path}/bookings", STAMPED_BOOKING_SCHEMA.toDDL()
        )

    def run(self) -> int:
        """Load new and repaired files. Return the run number, which is the batch id in both logs."""
        batch_id = max(self.verdicts.batches(), default=-1) + 1
        if batch_id and not self.bookings.has_finished(batch_id - 1):
            self._load(batch_id - 1)
        self.verdicts.append(
            batch_id,
            self._judge().select(F.lit(batch_id).alias("run"), "file", "status"),
        )
        self._load(batch_id)
        return batch_id

    def quarantined(self) -> DataFrame:
        """Return the `file` and `status` of each file that failed validation in the latest run."""
        return (
            self.verdicts.read(self.verdicts.batches()[-1:])
            .filter(F.col("status") != VALID)
            .drop("run")
        )

    def _judge(self) -> DataFrame:
        input_files = pa.array(
            read_avro(self._spark, self._landing, STAMPED_BOOKING_SCHEMA).inputFiles(),
            pa.string(),
        )
        loaded_files = self.verdicts.read().filter(F.col("status") == VALID)
        pending_files = self._spark.createDataFrame(
            pa.table({"file": input_files})
        ).join(loaded_files, "file", "anti")
        if not (paths := _collect_paths(pending_files)):
            return pending_files.withColumn("status", F.lit(VALID))
        ship_library(self._spark)

        def validate_files(contents: pa.Array) -> pa.Array:
            return pa.array(
                [check_avro_framing(content.as_py()) for content in contents],
                pa.string(),
            )

        contents = self._spark.read.load(paths, "binaryFile").select(
            F.input_file_name().alias("file"), "content"
        )
        statuses = contents.select(
            "file", F.arrow_udf(validate_files, "string")("content").alias("status")
        )
        # Spark skips zero-byte files, so fill in their status after the left join.
        return pending_files.join(statuses, "file", "left").fillna(
            check_avro_framing(b"")
        )

    def _load(self, batch_id: int) -> None:
        paths = _collect_paths(
            self.verdicts.read([batch_id]).filter(F.col("status") == VALID)
        )
        records = (
            self._spark.read.load(paths, AVRO, STAMPED_BOOKING_SCHEMA)
            if paths
            else self.bookings.read([])
        )
        self.bookings.append(batch_id, records)
