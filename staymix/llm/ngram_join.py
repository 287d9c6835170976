"""Exact Jaccard similarity self-join on word n-gram sets, using vertical partitioning.

N-grams are globally ordered by their 64-bit hashes. The hash space is range-partitioned, which splits each set into
segments, as in Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017).
The partitions ("fragments" in the paper) are processed independently and their results are summed:

1. Each partition counts the n-grams that a document shares with any other document. The total is an upper bound on
   the document's overlap with any other, which prunes most of the corpus up front.
2. The remaining sets are deduplicated, and sets that share one of their rarest n-grams become candidate pairs.
3. Each partition computes a partial overlap for each candidate pair, and these are summed per pair.

No step drops a matching pair, unless two of the pair's n-grams have a hash collision.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from staymix.llm.corpus import (
    read_corpus_table,
    build_id_filter,
    estimate_num_partitions,
    find_duplicate_ids,
    total_bytes,
    filter_by_ids,
    exclude_ids,
)
from staymix.llm.tasks import flat, map_slices
from staymix.llm.words import (
    Words,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    ngram_hashes,
)
from staymix.operators.graphs import connected_components
from staymix.operators.joins import lookup_join, tiled_join
from staymix.session import get_shuffle_partitions
from staymix.sources.scratch import store_and_release

_DOC_COUNTS_SCHEMA = "doc_ids array<long>, sizes array<long>, shared array<long>"
_NGRAM_COUNTS_SCHEMA = "grams array<long>, holders array<long>"
# N-grams at or below this document frequency are treated as equally rare, since ranking them is not worth the cost.
_RARE_NGRAM_THRESHOLD = 3


def _distinct_ngrams(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each text, and the row index of each hash."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    # Zero-pad each text, so that one with fewer than `width` words yields a single n-gram of all its words.
    starts = words.bounds + width * np.arange(len(words.bounds))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.lengths)] = words.hashes()
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    ngrams = ngram_hashes(padded, width).view(np.int64)[
        concat_ranges(starts[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        ngrams[start:stop].sort()
    row_idx = np.repeat(np.arange(len(counts)), counts)
    is_distinct = (np.diff(ngrams, prepend=0) != 0) | (
        np.diff(row_idx, prepend=-1) != 0
    )
    return ngrams[is_distinct], row_idx[is_distinct]


def _ngram_partition_ids(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    return (((hashes >> 32) + (1 << 31)) * num_partitions >> 32).astype(
        np.min_scalar_type(num_partitions)
    )


def _doc_partition_ids(doc_ids: np.ndarray, num_partitions: int) -> np.ndarray:
    """Return the partition in which each document's counts are aggregated."""
    return _ngram_partition_ids(
        ngram_hashes(doc_ids.view(np.uint64), 1).view(np.int64), num_partitions
    )


def _pack_by_partition(fragment: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack the given columns into lists, with one row per partition id in `fragment`. Other list columns are null."""
    order = np.argsort(fragment, kind="stable")
    partition_ids, sizes = np.unique(fragment[order], return_counts=True)
    null_lists = pa.nulls(len(partition_ids), pa.list_(pa.int64()))
    list_cols = dict.fromkeys(
        ("doc_ids", "sizes", "shared", "grams", "holders"), null_lists
    )
    list_cols |= {
        name: to_list_array(values[order], lengths_to_offsets(sizes))
        for name, values in columns.items()
    }
    return pa.record_batch({"fragment": partition_ids.astype(np.int32)} | list_cols)


def _partition_ngrams(
    batches: Iterator[pa.RecordBatch], width: int, num_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate and partition n-gram and document counts, so each distinct n-gram is shuffled once per batch."""
    for batch in batches:
        doc_ids, (ngrams, row_idx) = batch["doc_id"].to_numpy(), _distinct_ngrams(
            batch["text"], width
        )
        codes = pa.array(ngrams).dictionary_encode().indices.to_numpy()
        doc_freqs = np.bincount(codes)
        first_idx = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
        sizes, shared = (
            np.bincount(rows, minlength=len(doc_ids))
            for rows in (row_idx, row_idx[doc_freqs[codes] > 1])
        )
        ngrams, row_idx = ngrams[first_idx], row_idx[first_idx]
        yield _pack_by_partition(
            _ngram_partition_ids(ngrams, num_partitions),
            doc_ids=doc_ids[row_idx],
            grams=ngrams,
            holders=doc_freqs,
        )
        yield _pack_by_partition(
            _doc_partition_ids(doc_ids, num_partitions),
            doc_ids=doc_ids,
            sizes=sizes,
            shared=shared,
        )


def _count_doc_frequencies(table: pa.Table, num_partitions: int) -> pa.Table:
    """Find one partition's frequent n-grams, and count each document's n-grams that are shared only across batches."""
    is_posting = table["grams"].is_valid()
    doc_ids, ngrams, doc_freqs = map(
        flat, (table["doc_ids"].filter(is_posting), table["grams"], table["holders"])
    )
    order = np.argsort(ngrams)
    duplicate_idx = np.flatnonzero(np.diff(ngrams[order]) == 0)
    is_shared = doc_freqs > 1
    is_shared[order[duplicate_idx]] = is_shared[order[duplicate_idx + 1]] = True
    matched_ids, shared = np.unique(
        doc_ids[is_shared & (doc_freqs == 1)], return_counts=True
    )
    ngrams, codes = np.unique(ngrams[is_shared], return_inverse=True)
    doc_freqs = np.bincount(codes, doc_freqs[is_shared]).astype(np.int64)
    ngrams = ngrams[doc_freqs > _RARE_NGRAM_THRESHOLD]
    doc_freqs = doc_freqs[doc_freqs > _RARE_NGRAM_THRESHOLD]
    count_batches = [
        _pack_by_partition(
            _doc_partition_ids(matched_ids, num_partitions),
            doc_ids=matched_ids,
            sizes=np.zeros_like(shared),
            shared=shared,
        ),
        _pack_by_partition(
            _ngram_partition_ids(ngrams, num_partitions),
            grams=ngrams,
            holders=doc_freqs,
        ),
    ]
    passthrough = table.filter(pc.invert(is_posting)).cast(count_batches[0].schema)
    return pa.Table.from_batches(
        [*count_batches, *passthrough.to_batches()]
    ).combine_chunks()


def _sum_doc_counts(table: pa.Table) -> pa.Table:
    doc_ids, codes = np.unique(flat(table["doc_ids"]), return_inverse=True)
    sizes = flat(table["sizes"])
    shared = flat(table["shared"])
    counts = {"size": sizes, "shared": shared, "texts": (sizes > 0) | (shared == 0)}
    return pa.table(
        {"doc_id": doc_ids}
        | {name: np.bincount(codes, v).astype(np.int64) for name, v in counts.items()}
    )


def _build_ngram_sets(
    batches: Iterator[pa.RecordBatch], width: int, num_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's n-gram set with its size, digest and partition offsets."""
    for batch in batches:
        ngrams, row_idx = _distinct_ngrams(batch["text"], width)
        bins = (
            row_idx * (num_partitions + 1)
            + _ngram_partition_ids(ngrams, num_partitions)
            + 1
        )
        splits = (
            np.bincount(bins, minlength=batch.num_rows * (num_partitions + 1))
            .reshape(-1, num_partitions + 1)
            .cumsum(axis=1)
        )
        offsets = lengths_to_offsets(splits[:, -1])
        columns = {
            "doc_id": batch["doc_id"],
            "size": splits[:, -1],
            "digest": [
                xxhash.xxh3_128_digest(ngrams[start:stop])
                for start, stop in zip(offsets, offsets[1:])
            ],
            "grams": to_list_array(ngrams, offsets),
            "cuts": to_list_array(
                splits.ravel().astype(np.int32),
                np.arange(batch.num_rows + 1) * (num_partitions + 1),
            ),
        }
        yield pa.record_batch(columns)


@dataclass(frozen=True)
class NgramJoin:
    """A corpus indexed for a similarity self-join. Use `over` to create an instance."""

    threshold: Fraction
    members: DataFrame
    segments: DataFrame
    prefixes: DataFrame

    @classmethod
    def over(
        cls,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        fragment_bytes: int = 8 << 20,
        pair_fragments: int = 8,
    ) -> "NgramJoin":
        """Build a join matching documents whose `width`-word n-gram sets have Jaccard similarity >= `threshold`.

        Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `width` words is a
        single n-gram. A text that is null or has no words has no n-grams and never matches. Rows with a null id are
        ignored. Rows with the same id are treated as one document, using `max(text)`.

        Step 1 uses one partition per `fragment_bytes` of text, and step 3 uses `pair_fragments` partitions. Neither
        affects the result. `members` maps each `doc_id` to its `n_shingles` and `set_id`, the minimum id among
        documents with an identical set.
        """
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        if width < 1 or not 0 < ratio <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0 and at most 1"
            )
        texts = documents.select(F.col("doc_id").cast("long"), "text").filter(
            "doc_id IS NOT NULL"
        )
        doc_counts, frequent_ngrams = _count_shared_ngrams(texts, width, fragment_bytes)

        may_match = (F.col("size") > 0) & (
            F.col("shared") * ratio.denominator >= F.col("size") * ratio.numerator
        )
        candidates = build_id_filter(
            doc_counts.filter(may_match | (F.col("texts") > 1)).select("doc_id")
        )
        candidates = (
            texts.join(candidates, "doc_id", "semi")
            .groupBy("doc_id")
            .agg(F.max("text").alias("text"))
        )
        schema = (
            "doc_id long, size long, digest binary, grams array<long>, cuts array<int>"
        )
        sets = map_slices(
            candidates,
            lambda batches: _build_ngram_sets(batches, width, pair_fragments),
            schema,
        )
        sets = store_and_release(sets, "gram-sets")

        canonical_ids = (
            sets.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("set_id"))
        )
        set_ids = lookup_join(
            sets.selectExpr("doc_id", "size AS own_size", "digest"),
            canonical_ids,
            "digest",
            "left",
        )
        members = doc_counts.join(set_ids, "doc_id", "left").select(
            "doc_id",
            F.coalesce("own_size", "size").alias("n_shingles"),
            F.coalesce("set_id", "doc_id").alias("set_id"),
        )
        members = store_and_release(members, "set-members")
        duplicate_ids = build_id_filter(
            members.filter("doc_id != set_id").select("doc_id")
        )
        distinct_sets = sets.join(duplicate_ids, "doc_id", "anti").withColumnRenamed(
            "doc_id", "set_id"
        )
        prefixes = store_and_release(
            _build_prefixes(distinct_sets, frequent_ngrams, ratio), "prefixes"
        )
        return cls(
            ratio,
            members,
            sets.selectExpr("doc_id AS set_id", "size", "grams", "cuts"),
            prefixes,
        )

    def links(self) -> DataFrame:
        """Return each matching pair of distinct sets once: `source` and `target` set ids, `overlap` and `similarity`.

        The number of pairs is quadratic in the size of a near-duplicate cluster. `components` skips most of them.
        """
        pairs = _find_candidate_pairs(self.prefixes, self.prefixes).filter(
            "source < target"
        )
        return self._verified(pairs.select("source", "target"))

    def components(self) -> DataFrame:
        """Return each `doc_id` with its `n_shingles` and `component_id`, the minimum id in its connected component.

        Each set is first compared with two hub sets per prefix n-gram, which connects a near-duplicate cluster in
        linear time. All candidate pairs that still span different components are then verified.
        """
        # The set with the smallest share of unique n-grams is the most central. A random second hub is the fallback.
        random_hub = F.max_by("set_id", F.xxhash64("set_id"))
        central_hub = F.max_by(
            "set_id", F.struct(F.col("reach") / F.col("size"), "set_id")
        )
        hubs = self.prefixes.groupBy("gram").agg(
            F.array(central_hub, random_hub).alias("hubs")
        )
        hub_pairs = lookup_join(self.prefixes, hubs, "gram").selectExpr(
            "set_id AS source", "explode(hubs) AS target"
        )
        labels = connected_components(
            self._verified(hub_pairs.filter("source != target"))
        )

        new_edges = store_and_release(
            self._verified(self._pairs_across(labels)), "bridges"
        ).select("source", "target")
        if not new_edges.isEmpty():
            labels = connected_components(new_edges.union(labels))
        labeled_docs = lookup_join(
            self.members, labels.toDF("set_id", "component"), "set_id", "left"
        )
        return labeled_docs.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "set_id").alias("component_id"),
        )

    def _pairs_across(self, components: DataFrame) -> DataFrame:
        """Return candidate pairs that span different components, without generating pairs within a component."""
        labeled = self.prefixes.join(
            components.toDF("set_id", "component"), "set_id", "left"
        )
        labeled = labeled.withColumn("component", F.coalesce("component", "set_id"))
        component_stats = labeled.groupBy("gram", "component").agg(
            F.count("*").alias("sets"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        ngram_stats = component_stats.groupBy("gram").agg(
            F.count("*").alias("camps"),
            F.max_by("component", F.struct("sets", "component")).alias("largest"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("widest_reach"),
        )
        eligible = lookup_join(labeled, ngram_stats.filter("camps > 1"), "gram")
        eligible = eligible.filter(
            "reach >= least_size AND size <= widest_reach"
        ).select(*labeled.columns, "largest")
        eligible = store_and_release(eligible, "contested-prefixes")
        pairs = _find_candidate_pairs(eligible.filter("component != largest"), eligible)
        dedup_filter = "other_component = largest OR component < other_component"
        return pairs.filter(dedup_filter).selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's segment overlaps and return the pairs that meet the similarity threshold."""
        slices = F.expr(
            "transform(slice(cuts, 2, size(cuts)), (stop, f) -> slice(grams, cuts[f] + 1, stop - cuts[f]))"
        )
        segment = F.posexplode(slices).alias("fragment", "segment")
        pairs = store_and_release(pairs.distinct(), "candidates")
        sources, targets = (
            self.segments.withColumnRenamed("set_id", side).join(
                build_id_filter(pairs.select(side)), side, "semi"
            )
            for side in ("source", "target")
        )
        sources = lookup_join(pairs, sources, "source").select(
            "source", "target", "size", segment
        )
        targets = targets.select("target", "size", segment).toDF(
            "target", "other_size", "fragment", "other_segment"
        )
        pair_overlaps = (
            lookup_join(sources, targets, ["target", "fragment"])
            .groupBy(
                "source", "target", (F.col("size") + F.col("other_size")).alias("sizes")
            )
            .agg(
                F.sum(F.size(F.array_intersect("segment", "other_segment"))).alias(
                    "overlap"
                )
            )
        )
        overlap = F.col("overlap")
        union_size = F.col("sizes") - F.col("overlap")
        matches = pair_overlaps.filter(
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )
        return matches.select(
            "source", "target", overlap, (overlap / union_size).alias("similarity")
        )


def _count_shared_ngrams(
    texts: DataFrame, width: int, fragment_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-document counts and the document frequencies of frequent n-grams.

    The first DataFrame has the set `size`, number of `shared` n-grams and number of `texts` for each `doc_id`. The
    second has the document frequency (`holders`) of each frequent `gram`.
    """
    spark = texts.sparkSession
    num_partitions = estimate_num_partitions(spark, total_bytes(texts), fragment_bytes)
    schema = f"fragment int, {_DOC_COUNTS_SCHEMA}, {_NGRAM_COUNTS_SCHEMA}"

    def group_by_partition(df: DataFrame) -> GroupedData:
        return df.repartitionById(get_shuffle_partitions(spark), "fragment").groupBy(
            "fragment"
        )

    packed = map_slices(
        texts, lambda batches: _partition_ngrams(batches, width, num_partitions), schema
    )
    counts = group_by_partition(packed).applyInArrow(
        lambda table: _count_doc_frequencies(table, num_partitions), schema
    )
    counts = store_and_release(counts, "fragment-findings")
    doc_counts = group_by_partition(
        counts.filter("sizes IS NOT NULL").drop("grams", "holders")
    )
    doc_counts = doc_counts.applyInArrow(
        _sum_doc_counts, "doc_id long, size long, shared long, texts long"
    )
    frequent_ngrams = counts.select(F.inline(F.arrays_zip("grams", "holders"))).toDF(
        "gram", "holders"
    )
    return store_and_release(doc_counts, "shared-counts"), frequent_ngrams


def _build_prefixes(
    sets: DataFrame, frequent_ngrams: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build the prefix filter index, with columns `gram`, `set_id`, `size` and `reach`.

    A set's prefix holds enough of its rarest n-grams that any two matching sets share one. The overlap can only
    include n-grams from the first shared one onward, and `reach` is the size of the largest set that could still match
    given that bound (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection").
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    freqs = lookup_join(
        sets.select("set_id", F.explode("grams").alias("gram")), frequent_ngrams, "gram"
    )
    tails = freqs.groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("holders", "gram")))["gram"].alias("tail")
    )
    rarest_first = F.coalesce(
        F.concat(F.array_except("grams", "tail"), "tail"), "grams"
    )
    prefix = F.slice(
        rarest_first,
        1,
        F.expr(f"int(size * {denominator - numerator} div {denominator}) + 1"),
    )
    entries = sets.join(tails, "set_id", "left").select(
        "set_id", "size", F.posexplode(prefix).alias("place", "gram")
    )
    max_size_expr = (
        f"(size - place) * {numerator + denominator} div {numerator} - size AS reach"
    )
    entries = store_and_release(
        entries.selectExpr("gram", "set_id", "size", max_size_expr), "all-prefixes"
    )
    return lookup_join(
        entries, entries.groupBy("gram").count().filter("count > 1"), "gram", "semi"
    )


def _find_candidate_pairs(prefixes: DataFrame, other_prefixes: DataFrame) -> DataFrame:
    """Return `source` and `target` sets that share a prefix n-gram and satisfy each other's size bound (`reach`)."""
    other_cols = [
        F.col(name).alias(f"other_{name}")
        for name in other_prefixes.drop("gram").columns
    ]
    pairs = tiled_join(prefixes, other_prefixes.select("gram", *other_cols), "gram")
    pairs = pairs.filter("size <= other_reach AND other_size <= reach")
    return pairs.withColumnsRenamed({"set_id": "source", "other_set_id": "target"})


def remove_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Keep the document with the minimum id in each `NgramJoin.over` component, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id or no words never match and are kept.
    """
    drop_ids = (
        NgramJoin.over(documents, **options)
        .components()
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    deduped = exclude_ids(documents, build_id_filter(drop_ids))
    duplicate_ids = find_duplicate_ids(documents)
    if duplicate_ids.isEmpty():
        return deduped
    return exclude_ids(deduped, duplicate_ids).union(
        filter_by_ids(deduped, duplicate_ids).dropDuplicates(["doc_id", "text"])
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using word 4-grams and a Jaccard threshold of 0.85."""
    return NgramJoin.over(
        read_corpus_table(spark, data_dir), width=4, threshold=0.85
    ).components()
