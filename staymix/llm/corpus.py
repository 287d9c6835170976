"""Corpus table readers and document helpers shared by all operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.session import set_default_options, get_shuffle_partitions
from staymix.sources.scratch import store_and_release

# By default Spark sends 10,000 texts per Arrow batch, which both the JVM and the Python worker hold off-heap.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `conversations` or `embeddings`. The entry point for every query."""
    set_default_options(spark, SMALL_ARROW_BATCH_CONF)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. `directory` defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split. Documents with a null id are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def record_size() -> Column:
    """Return the size of a document's text in UTF-8 bytes (0 if null), plus one for the record terminator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def estimate_num_partitions(
    spark: SparkSession, total_size: float, partition_size: int
) -> int:
    """Return the partition count needed to stay within `partition_size`, at least the session's shuffle partitions."""
    return max(int(-(-total_size // partition_size)), get_shuffle_partitions(spark))


def total_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(record_size())).first()[0] or 0


def build_id_filter(ids: DataFrame, max_broadcast_ids: int = 2_000_000) -> DataFrame:
    """Deduplicate a single integer column for use in a semi or anti join against wide rows.

    The ids are counted eagerly. Up to `max_broadcast_ids` (16 MB by default) are broadcast to avoid shuffling the wide
    rows. Larger sets use a shuffle join.
    """
    distinct_ids = store_and_release(ids.distinct(), "ids")
    return (
        F.broadcast(distinct_ids)
        if distinct_ids.count() <= max_broadcast_ids
        else distinct_ids
    )


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is in `ids`, as built by `build_id_filter`. The join is null-safe."""
    return documents.join(ids, documents["doc_id"].eqNullSafe(ids["doc_id"]), "semi")


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    return documents.join(ids, documents["doc_id"].eqNullSafe(ids["doc_id"]), "anti")


def find_duplicate_ids(documents: DataFrame) -> DataFrame:
    """Return the duplicated ids as an id filter (see `build_id_filter`). It is empty for a valid corpus."""
    return build_id_filter(
        documents.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )


def with_random_keys(documents: DataFrame, seed: int) -> DataFrame:
    """Wrap each row in a `record` struct and add a seeded hash `key` that is stable across task retries.

    Rows with a unique id are keyed by the id alone. Rows with a duplicate id are salted with a generated row id and
    materialized, so that each gets its own key and even many identical rows are distributed evenly.
    """

    def with_key(df: DataFrame, *salt: Column) -> DataFrame:
        return df.select(
            F.struct("*").alias("record"),
            F.xxhash64(F.lit(seed), "doc_id", *salt).alias("key"),
        )

    duplicate_ids = find_duplicate_ids(documents)
    if duplicate_ids.isEmpty():
        return with_key(documents)
    salted = store_and_release(
        with_key(
            filter_by_ids(documents, duplicate_ids), F.monotonically_increasing_id()
        ),
        "repeated-rows",
    )
    return with_key(exclude_ids(documents, duplicate_ids)).union(salted)
