"""Idempotent sinks that apply each micro-batch exactly once, even across retries.

Each batch writes its own `batch=<id>` directory, which is committed by a `_SUCCESS` marker.
A partially written batch is invisible to readers and overwritten on retry, while a committed batch is skipped.
Batch IDs are specific to a checkpoint, so each sink records its streaming query ID and rejects other queries' batches.
"""

import json
from collections import deque
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staymix.sources.filesystem import FileSystem

MergeAggregates = Mapping[str, Callable[[str], Column]]

# Batch ID for a table's initial load, which precedes the stream's batch 0.
INITIAL_BATCH_ID = -1


class _CommittedFolder:
    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ) -> None:
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._format = file_format
        self._files = FileSystem(spark, path)
        self._empty = spark.createDataFrame([], self._schema).limit(0)
        self._written_here: set[int] = set()

    def batches(self) -> list[int]:
        """Return the IDs of all committed batches in ascending order."""
        markers = self._files.find(self.path, "batch=*/_SUCCESS")
        return sorted(
            int(marker.removesuffix("/_SUCCESS").rpartition("=")[2])
            for marker in markers
        )

    def has_finished(self, batch_id: int) -> bool:
        return self._files.is_file(f"{self._folder(batch_id)}/_SUCCESS")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _is_new(self, batch_id: int) -> bool:
        """Return whether a batch is uncommitted. Checks the query ID so a lost checkpoint cannot silently skip batches."""
        query_id = self._spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if query_id and not self._files.is_file(f"{self.path}/_stream-{query_id}"):
            if self._files.find(self.path, "_stream-*"):
                raise ValueError(f"{self.path} was written under another checkpoint")
            self._files.write(f"{self.path}/_stream-{query_id}", b"")
        return not self.has_finished(batch_id)

    def _save(
        self, batch_id: int, writer: DataFrameWriter, marked: bool = True
    ) -> None:
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": marked,
            "partitionOverwriteMode": "static",
        }
        writer.save(self._folder(batch_id), mode="overwrite", **options)
        self._written_here.add(batch_id)

    def _load(self, paths: list[str]) -> DataFrame:
        options = {"mode": "FAILFAST", "recursiveFileLookup": True}
        return (
            self._spark.read.load(paths, self._format, self._schema, **options)
            if paths
            else self._empty
        )


class AppendLog(_CommittedFolder):
    """An append-only sink that writes each micro-batch exactly once."""

    def append(self, batch_id: int, df: DataFrame) -> None:
        self.append_with(batch_id, df.write.format(self._format))

    def append_with(self, batch_id: int, writer: DataFrameWriter) -> None:
        """Append a batch using a preconfigured writer. Its output must be readable in the log's file format."""
        if self._is_new(batch_id):
            self._save(batch_id, writer)

    def read(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Read the given committed batches, or all of them by default."""
        return self._load(
            [
                self._folder(batch_id)
                for batch_id in (self.batches() if batch_ids is None else batch_ids)
            ]
        )


class StateTable(_CommittedFolder):
    """State persisted between micro-batches as a table, so it can be joined and aggregated."""

    def before(self, batch_id: int) -> DataFrame:
        return self._load([self._folder(batch_id - 1)] if batch_id else [])

    def hand_on(self, batch_id: int, state_df: DataFrame) -> None:
        if self._is_new(batch_id):
            self._save(batch_id, state_df.write.format(self._format))
        if batch_id - 2 in self._written_here:
            self._written_here.remove(batch_id - 2)
            self._files.remove(self._folder(batch_id - 2))


class _PartitionLayer(NamedTuple):
    """The data written to one partition by one batch."""

    part: str
    batch_id: int
    size: int


class KeyedTable(_CommittedFolder):
    """A merge-on-read Parquet table with one row per key. Each micro-batch is merged exactly once.

    A merge appends a new layer to each affected partition, and reads aggregate the layers by key. An older layer is
    compacted only once the newer ones add up to its size, so write amplification and the number of layers per partition
    grow logarithmically with table size. Each batch writes a layer manifest, so a merge need not list earlier batches.

    Args:
        partition: A low-cardinality expression over the key columns, such as a month or a hash bucket.
            Partitions are used for pruning and do not limit parallelism: a large one is written by many tasks.
        folds: The aggregate function that merges stored rows and updates, per non-key column. Defaults to sum.
        fan_in: The minimum number of layers to compact together.
        grace_batches: How many batches to retain a superseded layer for in-flight readers. It is then deleted if this
            instance wrote it, and otherwise left for cleanup via `superseded_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition: Column,
        folds: MergeAggregates | None = None,
        fan_in: int = 6,
        grace_batches: int = 12,
    ) -> None:
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._partition = F.coalesce(partition.cast("string"), F.lit("none"))
        self._fan_in = fan_in
        self._grace_batches = grace_batches
        self._retiring: deque[set[_PartitionLayer]] = deque()
        value_columns = [name for name in self._schema.fieldNames() if name not in keys]
        self._folds = [
            (folds or {}).get(name, F.sum)(name).alias(name) for name in value_columns
        ]

    def read(self) -> DataFrame:
        layers = self._layers(max(self.batches(), default=INITIAL_BATCH_ID) + 1)
        df = self._rows(layers)
        return (
            self.folded(df)
            if len(layers) > len({layer.part for layer in layers})
            else df
        )

    def read_beside(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Read all rows in the partitions that `df` maps to, from the snapshot before `batch_id`."""
        return self.folded(self._rows(self._touched(df, self._layers(batch_id))))

    def read_matching(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Read rows matching the keys in `df` from the snapshot before `batch_id`, pruning other partitions."""
        stored_df = self._rows(self._touched(df, self._layers(batch_id)))
        return self.folded(stored_df.join(df.select(self._keys), self._keys, "semi"))

    def folded(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` by key using the table's merge functions. Duplicate keys and missing columns are allowed."""
        aligned_df = self._empty.unionByName(df, allowMissingColumns=True)
        return aligned_df.groupBy(self._keys).agg(*self._folds)

    def superseded_folders(self) -> list[str]:
        """Return the paths of unreferenced layers. Those from earlier runs must be deleted by a retention job."""
        batch_ids = self.batches()
        active_layers = self._layers(max(batch_ids, default=INITIAL_BATCH_ID) + 1)
        all_layers = (
            layer for batch_id in batch_ids for layer in self._written_by(batch_id)
        )
        return [
            self._place(layer) for layer in all_layers if layer not in active_layers
        ]

    def start_from(self, df: DataFrame, unique: bool = False) -> None:
        """Write the table's initial load, unless an earlier run already committed it."""
        self.merge(INITIAL_BATCH_ID, df, unique)

    def merge(self, batch_id: int, updates_df: DataFrame, unique: bool = False) -> None:
        """Merge `updates_df` into the table. It may omit columns, and may have duplicate keys unless `unique` is set."""
        if self._is_new(batch_id):
            layers = self._layers(batch_id)
            layers_to_compact = self._touched(updates_df, self._outgrown(layers))
            df = (
                self._rows(layers_to_compact)
                .unionByName(updates_df, allowMissingColumns=True)
                .select(self._schema.names)
            )
            added_layers = self._write(
                batch_id, df if unique and not layers_to_compact else self.folded(df)
            )
            self._switch(batch_id, layers, layers_to_compact, added_layers)

    def replace_partitions(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        if self._is_new(batch_id):
            layers = self._layers(batch_id)
            added_layers = self._write(batch_id, self.folded(df))
            replaced_partitions = {layer.part for layer in added_layers}
            self._switch(
                batch_id,
                layers,
                [layer for layer in layers if layer.part in replaced_partitions],
                added_layers,
            )

    def _layers(self, batch_id: int) -> list[_PartitionLayer]:
        """Return the layers in the snapshot before `batch_id`, oldest first."""
        latest_id = next(
            filter(self.has_finished, range(batch_id - 1, INITIAL_BATCH_ID - 1, -1)),
            None,
        )
        manifest = (
            []
            if latest_id is None
            else json.loads(self._files.read(f"{self._folder(latest_id)}/_layers.json"))
        )
        return [_PartitionLayer(*entry) for entry in manifest]

    def _outgrown(self, layers: list[_PartitionLayer]) -> list[_PartitionLayer]:
        """Return compaction candidates: per partition, all layers from the oldest no larger than the newer ones combined."""
        layers_by_partition: dict[str, list[_PartitionLayer]] = {}
        for layer in layers:
            layers_by_partition.setdefault(layer.part, []).append(layer)
        for candidates in layers_by_partition.values():
            while candidates and candidates[0].size > sum(
                layer.size for layer in candidates[1:]
            ):
                del candidates[0]
        return [
            layer
            for candidates in layers_by_partition.values()
            if len(candidates) >= self._fan_in
            for layer in candidates
        ]

    def _touched(
        self, df: DataFrame, layers: list[_PartitionLayer]
    ) -> list[_PartitionLayer]:
        """Filter `layers` to the partitions present in `df`. Only partition values are collected to the driver."""
        partitions = (
            {value for (value,) in df.select(self._partition).distinct().collect()}
            if layers
            else set()
        )
        return [layer for layer in layers if layer.part in partitions]

    def _place(self, layer: _PartitionLayer) -> str:
        return f"{self._folder(layer.batch_id)}/part={layer.part}"

    def _rows(self, layers: list[_PartitionLayer]) -> DataFrame:
        return self._load([self._place(layer) for layer in layers])

    def _written_by(self, batch_id: int) -> list[_PartitionLayer]:
        paths = self._files.find(self._folder(batch_id), "part=*")
        return [
            _PartitionLayer(path.rpartition("=")[2], batch_id, self._files.size(path))
            for path in paths
        ]

    def _write(self, batch_id: int, df: DataFrame) -> list[_PartitionLayer]:
        partitioned_df = df.withColumn("part", self._partition).hint(
            "rebalance", "part"
        )
        self._save(
            batch_id,
            partitioned_df.write.format(self._format).partitionBy("part"),
            marked=False,
        )
        return self._written_by(batch_id)

    def _switch(
        self,
        batch_id: int,
        layers: list[_PartitionLayer],
        removed: Collection[_PartitionLayer],
        added: list[_PartitionLayer],
    ) -> None:
        removed = set(removed)
        active_layers = [layer for layer in layers if layer not in removed] + added
        self._files.write(
            f"{self._folder(batch_id)}/_layers.json", json.dumps(active_layers).encode()
        )
        self._files.write(f"{self._folder(batch_id)}/_SUCCESS", b"")
        self._retiring.append(
            {layer for layer in removed if layer.batch_id in self._written_here}
        )
        for layer in (
            self._retiring.popleft()
            if len(self._retiring) > self._grace_batches
            else ()
        ):
            self._files.remove(self._place(layer))
            if not self._files.find(self._folder(layer.batch_id), "part=*"):
                self._written_here.remove(layer.batch_id)
                self._files.remove(self._folder(layer.batch_id))


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing settings for a table keyed by ID. They must not change once the table exists.

    Ranges of `span` consecutive IDs are assigned round-robin to `count` partitions. With sequential IDs, each batch
    touches only a few partitions, regardless of table size.
    """

    count: int = 8
    span: int = 1 << 24

    def table(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        folds: MergeAggregates | None = None,
    ) -> KeyedTable:
        bucket = F.pmod(F.expr(f"{key} div {self.span}"), F.lit(self.count))
        return KeyedTable(spark, path, schema, [key], bucket, folds)


HOTEL_BUCKETS = BucketSpec()
BOOKING_BUCKETS = BucketSpec(count=1024)
