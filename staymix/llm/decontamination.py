"""Detect benchmark contamination in documents.

Item-sized windows slide over every document, one word at a time. A window whose SimHash is within a Hamming radius of
an item's is a candidate, and is verified by the weighted Jaccard similarity of their word shingles. Documents are only
scanned; just the few candidate passages are shuffled.

A document that is shorter than an item may not fit its window. The whole document is a candidate if it contains enough
of the item's highest-weighted shingles, the *anchors*.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.llm.corpus import read_corpus_table, build_id_filter, exclude_ids
from staymix.llm.simhash import HammingIndex, window_fingerprints
from staymix.llm.tasks import map_slices, apply_text_udf
from staymix.llm.words import (
    Words,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    ngram_hashes,
)
from staymix.operators.joins import lookup_join
from staymix.sources.scratch import store

_FINGERPRINT_SCHEMA = "item long, length long, size long, offset long, fingerprint long"
_ANCHOR_SCHEMA = "item long, length int, share double, shingle long"
_WINDOW_BATCH_SIZE = 1 << 15
_ROUNDING_TOLERANCE = 1e-9


def _bigram_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hash word bigrams as SimHash features. Unigrams would make all texts in a language look alike."""
    return ngram_hashes(hashes, 2)


def _window_size(length: int, size_bits: int) -> int:
    """Return an item's window size: its bigram count, rounded down to `size_bits` significant bits."""
    dropped_bits = max((length - 1).bit_length() - size_bits, 0)
    return length - 1 >> dropped_bits << dropped_bits


def _fingerprint_items(
    batches: Iterator[pa.RecordBatch], size_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield the fingerprints of the first and last window of each item."""
    for batch in batches:
        words, entries = Words.folded(batch["text"]), []
        features = _bigram_hashes(words.hashes())
        for item, start, length in zip(
            batch["item"].to_pylist(), words.bounds.tolist(), words.lengths.tolist()
        ):
            size = _window_size(length, size_bits)
            fingerprints = next(
                window_fingerprints(features[start : start + length - 1], [size])
            ).view(np.int64)
            entries += [
                (item, length, size, offset, fingerprints[offset])
                for offset in {0, len(fingerprints) - 1}
            ]
        yield pa.record_batch(
            list(np.array(entries, np.int64).T),
            [field.split()[0] for field in _FINGERPRINT_SCHEMA.split(",")],
        )


def _anchors(weights: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return the hashes of each item's highest-weighted shingles, with their `share` of its total weight.

    The remaining shingles sum to well below the threshold, so that a single shared phrase does not yield a candidate.
    """
    item_window = Window.partitionBy("item")
    shingles = weights.select(
        "item", "length", F.explode("weights").alias("text", "weight")
    )
    shingles = shingles.withColumn(
        "share", F.col("weight") / F.sum("weight").over(item_window)
    )
    shingles = shingles.withColumn(
        "with_lighter", F.sum("share").over(item_window.orderBy("weight", "text"))
    )
    top_shingles = shingles.filter(F.col("with_lighter") >= 0.75 * threshold).select(
        "item", "length", "share", "text"
    )

    def hash_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.folded(batch["text"])
        hashes = ngram_hashes(words.hashes(), width)[words.bounds[:-1]]
        return batch.drop_columns("text").append_column(
            "shingle", pa.array(hashes.view(np.int64))
        )

    return map_slices(
        top_shingles, lambda batches: map(hash_shingles, batches), _ANCHOR_SCHEMA
    )


class _AnchorIndex:
    """Inverted index of anchor shingles, for matching texts that are shorter than an item.

    It has no false negatives, because the anchors missing from a similar text must have a low total weight.
    """

    def __init__(self, anchors: pa.Table, width: int, threshold: float) -> None:
        columns = anchors.sort_by("shingle").columns
        items, lengths, self._share, self._shingle = (
            column.to_numpy() for column in columns
        )
        self._items, first_idx, self._owner = np.unique(
            items, return_index=True, return_inverse=True
        )
        self._lengths = lengths[first_idx]
        self._width = width
        self._needed = (
            np.bincount(self._owner, self._share)
            - (1 - threshold)
            - _ROUNDING_TOLERANCE
        )

    def search(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return the (text row, item) pairs where the item is longer and the similarity could reach the threshold."""
        rows = np.flatnonzero(
            (words.lengths >= self._width)
            & (words.lengths < self._lengths.max(initial=0))
        )
        lengths = words.lengths[rows]
        shingle_counts = lengths - self._width + 1
        ngrams = ngram_hashes(
            hashes[concat_ranges(words.bounds[rows], lengths)], self._width
        ).view(np.int64)
        shingles = ngrams[
            concat_ranges(lengths_to_offsets(lengths)[:-1], shingle_counts)
        ]
        hit_starts = np.searchsorted(self._shingle, shingles)
        hit_counts = np.searchsorted(self._shingle, shingles, "right") - hit_starts
        hit_rows = np.repeat(np.repeat(rows, shingle_counts), hit_counts)
        anchor_idx = concat_ranges(hit_starts, hit_counts)
        pairs, pair_idx = np.unique(
            hit_rows << 32 | self._owner[anchor_idx], return_inverse=True
        )
        rows = pairs >> 32
        item_idx = pairs & 0xFFFFFFFF
        matched_share = np.bincount(pair_idx, self._share[anchor_idx])
        is_candidate = (matched_share >= self._needed[item_idx]) & (
            words.lengths[rows] < self._lengths[item_idx]
        )
        return zip(
            rows[is_candidate].tolist(), self._items[item_idx[is_candidate]].tolist()
        )


class _BenchmarkIndex:
    """Candidate lookup over benchmark items: one Hamming index of fingerprints per window size, plus an anchor index."""

    def __init__(
        self, entries: pa.Table, radius: int, anchor_index: _AnchorIndex
    ) -> None:
        self._anchors = anchor_index
        self._item, self._length, self._size, self._offset, fingerprints = (
            column.to_numpy() for column in entries.columns
        )
        self._of_size = {
            size: np.flatnonzero(self._size == size)
            for size in np.unique(self._size).tolist()
        }
        self._indexes = [
            HammingIndex(fingerprints[rows].view(np.uint64), radius)
            for rows in self._of_size.values()
        ]

    def _hits(self, features: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the window start positions and entry indices of matches within the Hamming radius."""
        for start in range(0, len(features), _WINDOW_BATCH_SIZE):
            chunk = features[
                start : start + _WINDOW_BATCH_SIZE + max(self._of_size, default=0)
            ]
            fingerprints_by_size = window_fingerprints(chunk, self._of_size)
            for fingerprints, index, rows in zip(
                fingerprints_by_size, self._indexes, self._of_size.values()
            ):
                positions, matches = index.search(fingerprints[:_WINDOW_BATCH_SIZE])
                if len(positions):
                    yield start + positions, rows[matches]

    def candidates(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each document's distinct candidate passages, aligned to the span a copy of the item would cover."""
        words, passages = Words.folded(batch["text"]), {}
        hashes = words.hashes()
        for row, item in self._anchors.search(words, hashes):
            codes = words.codes[words.bounds[row] : words.bounds[row + 1]]
            passages[row, item, codes.tobytes()] = codes
        for positions, entries in self._hits(_bigram_hashes(hashes)):
            rows = np.searchsorted(words.bounds, positions, "right") - 1
            in_bounds = positions + self._size[entries] < words.bounds[rows + 1]
            for row, position, entry in set(
                zip(
                    rows[in_bounds].tolist(),
                    positions[in_bounds].tolist(),
                    entries[in_bounds].tolist(),
                )
            ):
                start, (doc_start, doc_end) = (
                    position - self._offset[entry],
                    words.bounds[row : row + 2],
                )
                codes = words.codes[
                    max(start, doc_start) : min(start + self._length[entry], doc_end)
                ]
                passages[row, self._item[entry], codes.tobytes()] = codes
        passage_words = words.vocabulary.take(
            np.concatenate([words.codes[:0], *passages.values()])
        )
        columns = {
            "doc_id": batch["doc_id"].take(
                pa.array([row for row, _, _ in passages], pa.int64())
            ),
            "item": pa.array([item for _, item, _ in passages], pa.int64()),
            "words": to_list_array(
                passage_words,
                lengths_to_offsets(np.fromiter(map(len, passages.values()), np.int64)),
            ),
        }
        return pa.record_batch(columns)


def _normalised_words(texts: pa.Array) -> pa.Array:
    words = Words.folded(texts)
    return to_list_array(words.vocabulary.take(words.codes), words.bounds)


def _shingles(width: int) -> Column:
    starts = f"sequence(1, greatest(size(words) - {width - 1}, 1))"
    return F.expr(
        f"array_distinct(transform({starts}, i -> array_join(slice(words, i, {width}), ' ')))"
    )


def _shingle_weights(items: DataFrame, width: int) -> DataFrame:
    """Return each item's `length` and shingle `weights`, where a weight is 1 / the number of items with the shingle."""
    shingles = items.select("item", F.size("words").alias("length"), "words")
    shingles = shingles.select(
        "item", "length", F.explode(_shingles(width)).alias("shingle")
    )
    weighted = lookup_join(
        shingles,
        shingles.groupBy("shingle").agg((1 / F.count("*")).alias("weight")),
        "shingle",
    )
    weights = F.map_from_entries(F.collect_list(F.struct("shingle", "weight")))
    return weighted.groupBy("item", "length").agg(weights.alias("weights"))


def _weighted_jaccard(width: int) -> Column:
    """Compute the weighted Jaccard similarity of `words` and the item. Shingles not in the item have weight 1."""
    passage_shingles = F.map_from_entries(
        F.transform(_shingles(width), lambda shingle: F.struct(shingle, F.lit(1.0)))
    )
    pairs = F.map_zip_with(
        "weights",
        passage_shingles,
        lambda _, weight, indicator: F.array(
            F.zeroifnull(weight * indicator), F.nvl(weight, indicator)
        ),
    )
    return F.aggregate(
        F.map_values(pairs),
        F.array(F.lit(0.0), F.lit(0.0)),
        lambda acc, pair: F.array(acc[0] + pair[0], acc[1] + pair[1]),
        lambda acc: F.round(acc[0] / acc[1], 12),
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    radius: int = 11,
    size_bits: int = 4,
    index_items: int = 20_000,
) -> DataFrame:
    """Return each (`doc_id`, `item_id`) pair with its highest passage `similarity`, if that reaches `threshold`.

    Words are case-insensitive runs of letters and digits, and shingles are `width` words long. Shingles are weighted by
    inverse item frequency, so that a shared instruction does not count as a leak. An exact copy of an item's words is
    always found; an edited copy is found if one of its windows is within `radius` bits. Edits that leave a similarity
    of 0.8 flip six to ten fingerprint bits on average, so the default has over 99% recall on such copies. A document
    that is shorter than an item is compared as a whole, and is always found if it reaches the threshold.

    Items whose sizes agree in their `size_bits` most significant bits share a window size, which by default is within
    an eighth of theirs; candidates are always verified at the item's actual size. Tasks hold the fingerprints of about
    `index_items` items at once, and each further `index_items` items cost one more scan of the documents.

    Null and empty texts never match. Items shorter than one shingle are ignored, as they would match by chance. Rows
    that share an id, including a null id, count as one document or item.
    """
    if width < 2:
        raise ValueError("shingles must have at least two words")
    spark = documents.sparkSession
    items = benchmark.select(
        "item_id",
        apply_text_udf(spark, _normalised_words, "array<string>").alias("words"),
    )
    items = store(items.withColumn("item", F.xxhash64("words")), "items").filter(
        F.size("words") >= width
    )
    distinct_items = items.drop("item_id").dropDuplicates(["item"])
    item_texts = distinct_items.select("item", F.array_join("words", " ").alias("text"))
    entries = store(
        map_slices(
            item_texts,
            lambda batches: _fingerprint_items(batches, size_bits),
            _FINGERPRINT_SCHEMA,
        ),
        "item-fingerprints",
    )
    weights = store(_shingle_weights(distinct_items, width), "item-weights")
    anchors = store(_anchors(weights, width, threshold), "item-anchors")
    num_shards = entries.filter("offset = 0").count() // index_items + 1
    texts = documents.select(F.col("doc_id").cast("long"), "text")

    def find_candidates(shard: int) -> DataFrame:
        in_shard = F.pmod("item", F.lit(num_shards)) == shard
        anchor_index = _AnchorIndex(
            anchors.filter(in_shard).toArrow(), width, threshold
        )
        broadcast_index = spark.sparkContext.broadcast(
            _BenchmarkIndex(entries.filter(in_shard).toArrow(), radius, anchor_index)
        )
        schema = "doc_id long, item long, words array<string>"
        passages = map_slices(
            texts,
            lambda batches: map(broadcast_index.value.candidates, batches),
            schema,
        )
        passages = store(passages, "passages")
        broadcast_index.destroy()
        return passages

    passages = reduce(DataFrame.unionByName, map(find_candidates, range(num_shards)))
    scored = lookup_join(passages, weights, "item").withColumn(
        "score", _weighted_jaccard(width)
    )
    best_matches = (
        scored.groupBy("doc_id", "item")
        .agg(F.max("score").alias("score"))
        .filter(F.col("score") >= threshold)
    )
    leaks = lookup_join(
        best_matches, items.select("item", "item_id").distinct(), "item"
    )
    return leaks.groupBy("doc_id", "item_id").agg(F.max("score").alias("similarity"))


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return each row's `contaminated` flag, number of matched items and most similar item. See `find_leaks`."""
    best_match = F.min(F.struct(-F.col("similarity"), "item_id", "similarity"))
    leaks = find_leaks(documents, benchmark, **options).groupBy(
        F.col("doc_id").alias("leaking")
    )
    leaks = leaks.agg(F.count("*").alias("n_items"), best_match.alias("closest"))
    joined = documents.select("doc_id").join(
        leaks, F.expr("doc_id <=> leaking"), "left"
    )
    flag_exprs = [
        "n_items IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
    ]
    return joined.selectExpr(
        "doc_id", *flag_exprs, "closest.item_id", "closest.similarity"
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Remove the documents matched by `find_leaks`, preserving all columns."""
    return exclude_ids(
        documents,
        build_id_filter(find_leaks(documents, benchmark, **options).select("doc_id")),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and its closest match."""
    return flag_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
