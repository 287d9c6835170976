"""Store a tokenized corpus as compact files of token ids.

Token ids are remapped to their frequency rank in the corpus, so that the 256 most frequent take one byte, and the ranks
are encoded with Stream VByte (`stream_vbyte`), which stores control bytes apart. A token directory holds two tables:

    ranks/               rank, token_id, occurrences
    blocks/part=NNNNNNN  start, doc_ids, lengths, control, data

A block holds consecutive whole documents, and `start` is its global token offset. Uncompressed Parquet is only a
container for the two byte streams, so that Spark commits on any file system and task retries leave no partial output.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.llm import stream_vbyte
from staymix.llm.corpus import read_corpus_table, get_tokenizer_path
from staymix.llm.tasks import SLICE_BYTES, map_slices
from staymix.llm.tokenizing import BatchTokenizer, task_tokenizer
from staymix.llm.words import to_list_array, lengths_to_offsets
from staymix.session import get_shuffle_partitions
from staymix.sources.scratch import new_scratch_path, store_and_release
from staymix.sources.shipping import ship_library

_BLOCK_SCHEMA = (
    "start long, doc_ids array<long>, lengths array<long>, control binary, data binary"
)
_STAGING_SCHEMA = (
    "part int, start long, size long, doc_ids array<long>, lengths array<long>, ids binary, "
    "token_ids array<long>, occurrences array<long>"
)
# Readers load thousands of rows per batch, up to the end of a row group. Small row groups limit their memory use.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _encode_staging_blocks(
    batches: Iterator[pa.RecordBatch],
    tokenizer: BatchTokenizer,
    end_id: int,
    block_ids: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition into blocks of raw ids, each with its offset in the partition and its token counts."""
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    token_offset = 0
    for batch in batches:
        ids, offsets = tokenizer.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        split_points = [
            0,
            *np.flatnonzero(np.diff(offsets[:-1] // block_ids)) + 1,
            batch.num_rows,
        ]
        for start, stop in zip(split_points, split_points[1:]):
            block = ids[offsets[start] : offsets[stop]]
            token_counts = np.bincount(block)
            columns = {
                "part": partition_id,
                "start": [token_offset],
                "size": [len(block)],
                "doc_ids": to_list_array(
                    batch["doc_id"][start:stop], [0, stop - start]
                ),
                "lengths": [np.diff(offsets[start : stop + 1])],
                "ids": [
                    zstandard.compress(
                        block.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
                    )
                ],
                "token_ids": [np.flatnonzero(token_counts)],
                "occurrences": [token_counts[token_counts > 0]],
            }
            yield pa.record_batch(columns)
            token_offset += len(block)


def _unpack_staged_ids(compressed: bytes) -> np.ndarray:
    """Decode staged ids, which are byte-shuffled (all first bytes, then all second, and so on) to compress better."""
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.stack(byte_planes, axis=1).view("<u4").ravel()


def _sort_documents(documents: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Return `doc_id` and `text`, globally sorted. The source partition id breaks ties to limit duplicate-row skew."""
    sort_keys = [*order, F.xxhash64("text"), F.spark_partition_id()]
    df = documents.select(
        F.col("doc_id").cast("long"), "text", F.struct(*sort_keys).alias("place")
    )
    if order:
        df = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), "place"
        ).sortWithinPartitions("place")
    return df.drop("place")


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    order: Sequence[Column | str] = ("doc_id",),
    by_word: bool = False,
    block_ids: int = 1 << 18,
    slice_bytes: int = 2 * SLICE_BYTES,
) -> None:
    """Tokenize each text, append `end_id`, and write all ids to a new token directory.

    Documents are sorted by `order`, nulls first, with ties broken by a hash of the text. An empty `order` keeps the
    input order and avoids a shuffle. Each text is tokenized once; for `by_word`, see `BatchTokenizer`. A null or empty
    text yields only the end id, duplicate rows are kept, and other columns are ignored. The driver holds one number
    per vocabulary entry and one per task. A larger `slice_bytes` is faster but uses more memory.
    """
    spark = documents.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    staged = map_slices(
        _sort_documents(documents, order),
        lambda batches: _encode_staging_blocks(
            batches, task_tokenizer(tokenizer_bc.value, by_word), end_id, block_ids
        ),
        _STAGING_SCHEMA,
        slice_bytes,
    )
    staged = store_and_release(staged, "token-drafts", _SMALL_ROW_GROUP_OPTIONS)

    token_counts = staged.select(
        F.inline(F.arrays_zip("token_ids", "occurrences"))
    ).toDF("token_id", "occurrences")
    ranks = (
        token_counts.groupBy("token_id")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    ranks = ranks.sort_by([("occurrences", "descending"), ("token_id", "ascending")])
    ranks = ranks.add_column(0, "rank", [np.arange(len(ranks))])
    spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{path}/ranks")
    id_to_rank = np.zeros(ranks["token_id"].to_numpy().max(initial=0) + 1, np.uint32)
    id_to_rank[ranks["token_id"].to_numpy()] = np.arange(len(ranks))

    sizes = (
        staged.groupBy("part")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by("part")
    )
    partition_offsets = dict(
        zip(
            sizes["part"].to_pylist(),
            lengths_to_offsets(sizes["size"].to_numpy()).tolist(),
        )
    )
    lookups_bc = spark.sparkContext.broadcast((id_to_rank, partition_offsets))

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_tokenizer.cache_clear()
        rank_lookup, offset_lookup = lookups_bc.value
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        ):
            part_id = block["part"][0].as_py()
            control, data = stream_vbyte.encode(
                rank_lookup.take(_unpack_staged_ids(block["ids"][0].as_py()))
            )
            location = {
                "part": [f"{part_id:07d}"],
                "start": [offset_lookup[part_id] + block["start"][0].as_py()],
            }
            payload = {
                "doc_ids": block["doc_ids"],
                "lengths": block["lengths"],
                "control": [control],
                "data": [data],
            }
            yield pa.record_batch(location | payload)

    blocks = staged.drop("token_ids", "occurrences").mapInArrow(
        encode_blocks, f"part string, {_BLOCK_SCHEMA}"
    )
    writer = blocks.sortWithinPartitions("part", "start").write.options(
        compression="none", **_SMALL_ROW_GROUP_OPTIONS
    )
    writer.partitionBy("part").parquet(f"{path}/blocks")


def read_token_files(
    spark: SparkSession,
    path: str,
    column_ddl: str = "ids array<long>",
    convert: Callable[
        [np.ndarray, np.ndarray], pa.Array
    ] = lambda ids, offsets: to_list_array(ids.astype(np.int64), offsets),
) -> DataFrame:
    """Read the `doc_id`, `start`, `n_tokens` and `ids` of every document in a token directory, without a shuffle.

    To return another column instead of the ids, give its name and type in `column_ddl`. `convert` then computes it for
    all documents in a block, from the block's ids and document offsets.
    """
    ship_library(spark)
    ranks = spark.read.parquet(f"{path}/ranks").toArrow().sort_by("rank")
    rank_to_id_bc = spark.sparkContext.broadcast(
        ranks["token_id"].to_numpy().astype("<u4")
    )

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, doc_ids, lengths, control, data in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            ids = rank_to_id_bc.value.take(
                stream_vbyte.decode(control.as_py(), data.as_py(), int(offsets[-1]))
            )
            columns = [
                doc_ids.values,
                start.as_py() + offsets[:-1],
                lengths.values,
                convert(ids, offsets),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "n_tokens", column_ddl.split()[0]]
            )

    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks").drop("part")
    return blocks.mapInArrow(
        decode_blocks, f"doc_id long, start long, n_tokens long, {column_ddl}"
    )


def _checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [zlib.crc32(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])],
        pa.int64(),
    )


def round_trip_token_files(
    documents: DataFrame, path: str, **options: object
) -> DataFrame:
    """Write token files with the production tokenizer, and read back each document's offset, length and CRC-32."""
    write_token_files(
        documents,
        path,
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=2,
        by_word=True,
        **options,
    )
    return read_token_files(documents.sparkSession, path, "ids_crc32 long", _checksums)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files sorted by `doc_id`, and return each document's offset, length and checksum."""
    return round_trip_token_files(
        read_corpus_table(spark, data_dir), new_scratch_path(spark, "tokens")
    )
