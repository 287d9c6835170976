"""Mix sources to target weights by Poisson resampling.

A source's sampling rate is the mean number of copies per document needed to reach its target share. Each document's
copy count is drawn from a Poisson distribution with that mean, by inverse transform sampling on a seeded hash of its
id. Documents are thus sampled independently, a large source is never collected, and task retries are deterministic.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.llm.corpus import (
    read_corpus_table,
    estimate_num_partitions,
    record_size,
    with_random_keys,
)
from staymix.operators.joins import lookup_join
from staymix.sources.scratch import store


def _source_join_key(source_col: str) -> Column:
    """Build a null-safe join key from the source column."""
    return F.array(F.col(source_col).cast("string")).alias("origin")


def _hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash monotonically to the open interval (0, 1)."""
    return (F.shiftright(hash_col, 12) + 0.5) / float(1 << 52) + 0.5


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return each `source` with its `size`, `bytes`, target `share` of the mixture and required sampling `rate`.

    Shares are proportional to `weights`, normalised over the sources present; unlisted sources get a share of 0.
    Without `weights`, they are proportional to `size ** (1 / temperature)`, which upsamples small sources. The mixture
    is `epochs` times as large as the input. Sizes are bytes of text, unless `size` gives another measure such as a
    token count. A null source is treated as a regular source.
    """
    if not (
        temperature > 0
        and all(0 <= value < math.inf for value in (epochs, *(weights or {}).values()))
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, and the temperature must be positive"
        )
    size_col = record_size() if size is None else F.greatest(size, F.lit(0))
    doc_sizes = documents.select(
        F.col("source").cast("string"),
        size_col.alias("size"),
        record_size().alias("bytes"),
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("size"), F.sum("bytes").alias("bytes")
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", F.lit(1 / temperature)))
    else:
        target_weights = [(source, float(weight)) for source, weight in weights.items()]
        target_weights = documents.sparkSession.createDataFrame(
            target_weights, "named string, weight double"
        )
        sources = sources.join(
            target_weights, F.col("source").eqNullSafe(F.col("named")), "left"
        )
    sources = store(
        sources.withColumn("weight", F.when(F.col("size") > 0, F.col("weight"))),
        "sources",
    )

    share = F.coalesce(
        F.try_divide("weight", sources.select(F.sum("weight")).scalar()), F.lit(0.0)
    )
    rate = F.try_divide(
        F.col("share") * epochs * sources.select(F.sum("size")).scalar(), F.col("size")
    )
    shares = sources.select("source", "size", "bytes", share.alias("share"))
    return store(shares.withColumn("rate", F.coalesce(rate, F.lit(0.0))), "rates")


def _poisson_tables(rates: DataFrame) -> DataFrame:
    """Build a Poisson CDF lookup table per source: the `cumulative` probabilities of counts starting at `least`.

    Counts more than nine standard deviations from the mean have probabilities below the hash's resolution.
    Probabilities are computed from their successive ratios to avoid underflow at high rates.
    """
    rate, count = F.col("rate"), F.col("count")
    max_deviation = 9 * F.sqrt(rate)
    counts = F.sequence(
        F.greatest(F.floor(rate - max_deviation), F.lit(0)),
        F.ceil(rate + max_deviation) + 12,
    )
    source_window = Window.partitionBy("origin")
    cumulative_window = source_window.orderBy(count)
    cdf = (
        rates.filter(rate > 0)
        .select(_source_join_key("source"), rate, F.explode(counts).alias("count"))
        .withColumn(
            "mass",
            F.exp(
                F.sum(F.when(count > 0, F.log(rate / count)).otherwise(0.0)).over(
                    cumulative_window
                )
            ),
        )
        .withColumn(
            "below",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
    )
    agg_exprs = F.min(count).alias("least"), F.sort_array(
        F.collect_list("below")
    ).alias("cumulative")
    return store(cdf.groupBy("origin").agg(*agg_exprs), "poisson-tables")


def resample_documents(
    documents: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    numbered: bool = True,
    copies_per_chunk: int = 64,
    partition_bytes: int = 128 << 20,
) -> DataFrame:
    """Poisson-sample each document at its source's rate and return the copies in a global random order.

    `rates` comes from `compute_sampling_rates`. Input columns are preserved. If `numbered`, a zero-based `copy` index
    and a globally ascending `shuffle_key` are added, replacing any columns with those names. Every row is sampled
    independently, even if its id is duplicated or null, and a null text counts as empty.

    If any rate exceeds `copies_per_chunk`, chunks of that many copies are repartitioned before they are exploded, so
    that one document from a tiny source does not cause a straggler task.
    """
    expected_bytes, max_rate = rates.agg(
        F.sum(F.col("bytes") * F.col("rate")), F.max("rate")
    ).first()
    num_partitions = estimate_num_partitions(
        documents.sparkSession, expected_bytes or 0, partition_bytes
    )

    added_cols = ("copy", "shuffle_key") if numbered else ()
    keyed = with_random_keys(documents.drop(*added_cols), seed).select(
        "*", _source_join_key("record.source")
    )
    uniform_sample = _hash_to_uniform(F.col("key"))
    num_copies = F.col("least") + F.size(
        F.filter("cumulative", lambda cumulative_prob: cumulative_prob < uniform_sample)
    )
    with_counts = lookup_join(keyed, _poisson_tables(rates), "origin").select(
        "record", "key", num_copies.alias("copies")
    )

    chunk_starts = F.when(
        F.col("copies") > 0,
        F.sequence(F.lit(0), F.col("copies") - 1, F.lit(copies_per_chunk)),
    )
    chunks = with_counts.withColumn("first", F.explode(chunk_starts))
    if (max_rate or 0) > copies_per_chunk:
        chunks = chunks.repartition(num_partitions, "key", "first")
    copy_numbers = F.sequence(
        "first", F.least(F.col("first") + copies_per_chunk, "copies") - 1
    )
    replicated = chunks.select("record", "key", F.explode(copy_numbers).alias("copy"))
    replicated = replicated.select(
        "record", "copy", F.xxhash64("key", "copy").alias("shuffle_key")
    )
    # The keys are uniformly distributed, so range partitioning needs no sampling pass.
    partition_id = F.least(
        (_hash_to_uniform(F.col("shuffle_key")) * num_partitions).cast("int"),
        F.lit(num_partitions - 1),
    )
    shuffled = replicated.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("shuffle_key")
    return shuffled.select("record.*", *added_cols)


def mix_sources(
    documents: DataFrame, seed: int = 0, numbered: bool = True, **rate_options: object
) -> DataFrame:
    """Run `resample_documents` at the rates that `compute_sampling_rates` returns for `rate_options`."""
    return resample_documents(
        documents, compute_sampling_rates(documents, **rate_options), seed, numbered
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled corpus of the input's size, weighting each source by the square root of its size in bytes."""
    return mix_sources(read_corpus_table(spark, data_dir))
