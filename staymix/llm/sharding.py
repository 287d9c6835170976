"""Random sharding with a two-pass external shuffle, using only DataFrame functions.

Records are first partitioned by a seeded hash into buckets that fit in memory. Each bucket is then permuted with a
Fisher-Yates shuffle. Concatenating the buckets gives a uniformly random permutation of all records (Rao 1961, Sandelius
1962), which is split into contiguous shards of equal size. Texts cross the network only once.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.llm.corpus import (
    read_corpus_table,
    estimate_num_partitions,
    record_size,
    with_random_keys,
)
from staymix.operators.ordering import running_totals
from staymix.sources.scratch import new_scratch_path, store

# A record is displaced about ln(bucket rows) times at worst. The chance of hitting this cap is below 1e-20 per bucket.
_MOST_PUSHES = 80


def fisher_yates(bucket_sizes: DataFrame, seed: int) -> DataFrame:
    """Return a Fisher-Yates permutation for each `bucket` of `rows` records. `places[i]` is record i's final position.

    Step t swaps record t with the record at a random position from 0 to t. Spark arrays are immutable, so the swaps
    are traced instead, which gives the same result in O(n log n). A record keeps its position until a later step
    draws that position, then moves to that step's index, and so on.
    """
    step, position = F.col("step"), F.col("place")
    steps = bucket_sizes.select(
        "bucket",
        F.explode(F.sequence(F.lit(0), (F.col("rows") - 1).cast("int"))).alias("step"),
    )
    steps = steps.withColumn(
        "draw", F.pmod(F.xxhash64(F.lit(seed), "bucket", step), step + 1).cast("int")
    )
    swaps = steps.withColumn(
        "place", F.explode(F.array_distinct(F.array("draw", step)))
    )
    swaps = swaps.withColumn(
        "until", F.lead(step).over(Window.partitionBy("bucket", position).orderBy(step))
    )

    def collect_moves(from_position: Column) -> Column:
        move = F.struct(
            step,
            F.coalesce("until", position).alias("to"),
            F.col("until").isNull().alias("stays"),
        )
        return F.sort_array(F.collect_list(F.when(position == from_position, move)))

    moves = swaps.groupBy("bucket").agg(
        collect_moves(F.col("draw")).alias("entries"),
        collect_moves(step)["to"].alias("pushes"),
    )
    next_pos = F.col("pushes")

    def check_converged(pos: Column) -> Column:
        return F.when(next_pos[pos] == pos, pos).otherwise(
            F.raise_error(F.lit("a record is still moving: change the seed"))
        )

    def resolve_position(entry: Column) -> Column:
        final_pos = F.aggregate(
            F.array_repeat(F.lit(0), _MOST_PUSHES),
            entry["to"],
            lambda pos, _: next_pos[pos],
            check_converged,
        )
        return F.when(entry["stays"], entry["to"]).otherwise(final_pos)

    return moves.select(
        "bucket", F.transform("entries", resolve_position).alias("places")
    )


def shuffle_into_shards(
    documents: DataFrame,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = 128 << 20,
    bucket_rows: int = 250_000,
) -> DataFrame:
    """Shuffle the documents and assign each a `shard` and a `slot` within it, both numbered consecutively from 0.

    Shard sizes differ by at most one row, and shards are empty only if there are fewer rows than shards. The order
    depends on the ids, the seed and the number of buckets, not on the input partitioning. Buckets are sized for
    `bucket_bytes` of text and `bucket_rows` rows each, with at least one bucket per shuffle partition.

    All rows and columns are preserved, except that existing `shard` and `slot` columns are replaced. A null text is
    treated as empty. Rows with duplicate or null ids are shuffled too, but their positions depend on input order.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    spark = documents.sparkSession
    num_rows, num_bytes = documents.agg(F.count("*"), F.sum(record_size())).first()
    num_buckets = max(
        estimate_num_partitions(spark, num_bytes or 0, bucket_bytes),
        estimate_num_partitions(spark, num_rows, bucket_rows),
    )

    bucketed = with_random_keys(documents.drop("shard", "slot"), seed)
    bucketed = bucketed.withColumn(
        "bucket", F.pmod("key", F.lit(num_buckets)).cast("int")
    )

    sizes = store(
        bucketed.groupBy("bucket").agg(F.count("*").alias("rows")), "bucket-sizes"
    )
    ends = running_totals(
        sizes, [], ["bucket"], F.floor(F.col("bucket") / 1024), "rows"
    )
    starts = ends.selectExpr("bucket", "running_total - rows AS start").repartitionById(
        num_buckets, "bucket"
    )
    permutations = fisher_yates(
        sizes.repartitionById(num_buckets, "bucket"), seed
    ).join(starts.hint("merge"), "bucket")

    row_idx = F.row_number().over(Window.partitionBy("bucket").orderBy("key")) - 1
    numbered = bucketed.repartitionById(num_buckets, "bucket").withColumn(
        "arrival", row_idx
    )
    shuffled = numbered.join(permutations.hint("merge"), "bucket").selectExpr(
        "record", "start + places[arrival] AS position"
    )
    return (
        shuffled.withColumn(
            "shard", F.expr(f"int(position * {shards} div {max(num_rows, 1)}L)")
        )
        .withColumn(
            "slot",
            F.expr(f"position - (shard * {num_rows}L + {shards - 1}) div {shards}"),
        )
        .select("record.*", "shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )


def write_shards(
    documents: DataFrame, path: str, shards: int, **options: int
) -> DataFrame:
    """Write the output of `shuffle_into_shards` to a new directory and read it back.

    The output is partitioned by shard, with one Parquet file per bucket in each shard and rows sorted by slot.
    """
    sharded = shuffle_into_shards(documents, shards, **options)
    sharded.write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(sharded.schema).parquet(path)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 shuffled shards balanced by row count, and return each written document's location, size and CRC."""
    written = write_shards(
        read_corpus_table(spark, data_dir), new_scratch_path(spark, "shards"), shards=16
    )
    return written.select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
