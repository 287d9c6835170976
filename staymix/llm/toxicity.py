"""Toxicity classification by compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Every window of a document is compressed
with both, and scores one hit for each multiple of a calibrated byte threshold that the toxic dictionary saves.
The document's probability is computed from the hits, so that a single toxic passage in a long text is detected.

Two techniques make this work when only a few percent of the words distinguish the classes. Each word and each stem is
hashed to eight bytes, so that short and long words save the same amount and no match starts inside a word. And each
dictionary is built from the discriminative terms of its class, whereas zstandard's own trainer would fill both with
the same common words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.llm.corpus import read_corpus_table, is_held_out
from staymix.llm.tasks import flat, map_slices, apply_text_udf
from staymix.llm.words import (
    Words,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    string_hashes,
)
from staymix.operators.ordering import top_n_per_group
from staymix.sources.scratch import store_and_release

_STEM_LETTERS = 5
_WINDOW_TERMS = 48
# Zero padding per window: zstandard skips matching in the last bytes, and stores a block raw unless it shrinks.
_PADDING_TERMS = 4
_THRESHOLDS = np.arange(1, 9)
_FOLDS = 4
_TERMS_PER_EXAMPLE = 3


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash words and their stems to 64-bit terms, and return them with the offsets of the texts."""
    words = Words.folded(texts)
    has_stem = pc.utf8_length(words.vocabulary).to_numpy() > _STEM_LETTERS
    stems = pc.utf8_slice_codeunits(
        words.vocabulary, 0, _STEM_LETTERS
    ).dictionary_encode()
    stem_terms = ~string_hashes(stems.dictionary)[stems.indices.to_numpy()]
    terms = np.column_stack([string_hashes(words.vocabulary), stem_terms])
    term_mask = np.column_stack([np.ones_like(has_stem), has_stem])
    return words.expand(
        terms[term_mask].view(np.int64), lengths_to_offsets(1 + has_stem)
    )


def _compressed_lengths(windows: np.ndarray, dict_content: bytes) -> np.ndarray:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=5,
        search_log=4,
        hash_log=16,
        chain_log=16,
        window_log=20,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content + b"\xff" * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw content of the toxic and non-toxic zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def profile(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's window count and its hit count at each candidate threshold."""
        terms, term_offsets = _hash_terms(texts)
        window_counts = -(-np.diff(term_offsets) // _WINDOW_TERMS)
        offsets = lengths_to_offsets(window_counts)
        windows = np.zeros(offsets[-1] * _WINDOW_TERMS, "<i8")
        windows[concat_ranges(offsets[:-1] * _WINDOW_TERMS, np.diff(term_offsets))] = (
            terms
        )
        windows = np.pad(
            windows.reshape(-1, _WINDOW_TERMS), ((0, 0), (0, _PADDING_TERMS))
        )
        savings = _compressed_lengths(windows, self.ordinary) - _compressed_lengths(
            windows, self.toxic
        )
        hits = (
            np.diff(lengths_to_offsets(np.maximum(savings, 0) // threshold)[offsets])
            for threshold in _THRESHOLDS
        )
        return window_counts, np.column_stack(list(hits))


def _features(n_windows: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, hit indicator, log hit count and log hit density."""
    has_hit = hits > 0
    log_hits = np.log(np.maximum(hits, 1))
    return np.column_stack(
        [
            np.ones(len(hits)),
            has_hit,
            log_hits,
            has_hit * (log_hits - np.log(np.maximum(n_windows, 1))),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: the dictionaries, the hit threshold in bytes saved, and the logistic regression weights."""

    dictionaries: CompressionDictionaries
    threshold: int
    weights: tuple[float, ...]

    def score_texts(self, texts: pa.Array) -> pa.Array:
        n_windows, hits = self.dictionaries.profile(texts)
        features = _features(n_windows, hits[:, self.threshold - _THRESHOLDS[0]])
        return pa.array(_sigmoid((features * self.weights).sum(axis=1)))

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that the `text` column is toxic. Null or empty texts are scored as having no hits."""
        return apply_text_udf(spark, self.score_texts, "double")


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` distinct labelled texts by hash, returning `example`, `text`, `toxic` and `fold`."""
    by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    sample = (
        by_doc.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    deduplicated = texts.groupBy(F.xxhash64("text").alias("example")).agg(
        F.max("text"), F.max("toxic")
    )
    examples = deduplicated.toDF("example", "text", "toxic").withColumn(
        "fold", F.pmod("example", F.lit(_FOLDS))
    )
    return store_and_release(examples, "toxicity-examples")


def _train_dictionaries(
    examples: DataFrame, max_terms: int, min_lift: float, min_llr: float
) -> list[CompressionDictionaries]:
    """Train one pair of dictionaries per held-out fold, followed by a pair trained on all examples.

    A term is discriminative for a class if its relative document frequency is at least `min_lift` times that of the
    other class, with a log-likelihood ratio of at least `min_llr`. The lift ignores one text of the other class to
    allow for label noise. Each text contributes only its top terms, which excludes the benign words of a toxic text
    with many near-duplicates.
    """
    terms = apply_text_udf(
        examples.sparkSession,
        lambda texts: to_list_array(*_hash_terms(texts)),
        "array<long>",
    )
    example_terms = store_and_release(
        examples.withColumn("text", F.array_distinct(terms)), "example-terms"
    )
    example_terms = example_terms.select(
        "example", "fold", "toxic", F.explode("text").alias("term")
    )
    toxic_prior = example_terms.agg(
        (F.count_if("toxic") + 1) / (F.count("*") + 2)
    ).first()[0]

    held_out_fold = F.explode(F.sequence(F.lit(0), F.lit(_FOLDS))).alias("without")
    counts = example_terms.groupBy("term", "fold").agg(
        F.count_if("toxic").alias("foul"), F.count("*").alias("texts")
    )
    counts = (
        counts.select("*", held_out_fold)
        .filter("fold != without")
        .groupBy("term", "without")
        .sum("foul", "texts")
    )
    n_toxic = F.col("sum(foul)")
    n_texts = F.col("sum(texts)")
    is_toxic = n_toxic > n_texts * toxic_prior
    n_class = F.when(is_toxic, n_toxic).otherwise(n_texts - n_toxic)
    prior = F.when(is_toxic, toxic_prior).otherwise(1 - toxic_prior)
    class_ratio = n_class / n_texts / prior
    other_ratio = (n_texts - n_class) / n_texts / (1 - prior)
    llr = n_class * F.log(class_ratio) + F.coalesce(
        (n_texts - n_class) * F.log(other_ratio), F.lit(0.0)
    )
    meets_min_lift = n_class / prior >= min_lift * (n_texts - n_class - 1) / (1 - prior)
    candidates = counts.filter(meets_min_lift & (llr >= min_llr))
    candidates = candidates.select(
        "without", is_toxic.alias("toxic"), "term", llr.alias("evidence")
    )

    def select_top_terms(df: DataFrame, keys: list[str], n: int) -> DataFrame:
        return top_n_per_group(df, keys, [F.desc("evidence"), "term"], n).select(
            candidates.columns
        )

    top_candidates = select_top_terms(candidates, ["without", "toxic"], 4 * max_terms)
    matches = example_terms.join(F.broadcast(top_candidates), ["term", "toxic"]).filter(
        "fold != without"
    )
    example_window = Window.partitionBy("without", "example").orderBy(
        F.desc("evidence"), "term"
    )
    near_best = 2 * F.col("evidence") >= F.first("evidence").over(example_window)
    matches = matches.withColumn(
        "nominated",
        near_best | (F.row_number().over(example_window) <= _TERMS_PER_EXAMPLE),
    )
    eligible_terms = matches.filter("nominated").select(candidates.columns).distinct()
    selected_terms = (
        select_top_terms(eligible_terms, ["without", "toxic"], max_terms)
        .toArrow()
        .sort_by("term")
    )

    def pack_terms(fold: int, label: bool) -> bytes:
        rows = selected_terms.filter(
            (pc.field("without") == fold) & (pc.field("toxic") == label)
        )
        return rows["term"].to_numpy().astype("<i8").tobytes()

    return [
        CompressionDictionaries(pack_terms(fold, True), pack_terms(fold, False))
        for fold in range(_FOLDS + 1)
    ]


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression with Newton's method, and return its log loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + l2_penalty * weights
        )
    return (
        np.logaddexp(0, np.where(labels, -1, 1) * (features @ weights)).sum(),
        weights,
    )


def _calibrate(
    examples: DataFrame, fold_dictionaries: list[CompressionDictionaries]
) -> tuple[int, tuple[float, ...]]:
    """Return the threshold and weights with the lowest log loss, profiling each text with out-of-fold dictionaries."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold in pc.unique(batch["fold"]).to_pylist():
                rows = batch.filter(pc.equal(batch["fold"], fold))
                n_windows, hits = fold_dictionaries[fold].profile(rows["text"])
                yield pa.record_batch(
                    {"toxic": rows["toxic"], "windows": n_windows, "hits": list(hits)}
                )

    profiles = map_slices(
        examples, profile_batches, "toxic boolean, windows long, hits array<long>"
    ).toArrow()
    hits = flat(profiles["hits"]).reshape(-1, len(_THRESHOLDS))
    observed = np.column_stack(
        [profiles["toxic"].to_numpy(), profiles["windows"].to_numpy(), hits]
    )
    # One pseudo-example per class acts as a prior for inconclusive labels: toxic with a hit, non-toxic without.
    pseudo_examples = [[label, 1, *[label] * len(_THRESHOLDS)] for label in (0, 1)]
    labels, n_windows, *hits_by_threshold = np.vstack(
        [observed[np.lexsort(observed.T)], pseudo_examples]
    ).T
    losses, weights = zip(
        *(
            _fit_logistic(_features(n_windows, hits), labels)
            for hits in hits_by_threshold
        )
    )
    best = int(np.argmin(losses))
    return int(_THRESHOLDS[best]), tuple(weights[best].tolist())


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 25_000,
    dictionary_terms: int = 4096,
    min_lift: float = 50,
    min_llr: float = 6,
) -> ToxicityModel:
    """Train a model on up to `max_examples` documents, using the `toxic` column of `labels` as the target.

    Null labels and ids are ignored, identical texts are deduplicated, and conflicting labels resolve to toxic. For a
    duplicate id, the lexicographically greatest text is used. Without toxic examples, the model rejects nothing.
    """
    examples = _sample_examples(documents, labels, max_examples)
    *fold_dictionaries, final_dictionaries = _train_dictionaries(
        examples, dictionary_terms, min_lift, min_llr
    )
    return ToxicityModel(final_dictionaries, *_calibrate(examples, fold_dictionaries))


def remove_toxic_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows with a toxicity score below 0.5. Preserves all columns and does not shuffle."""
    return documents.filter(model.score(documents.sparkSession) < 0.5)


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on the corpus's labels, excluding the 20% holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity_model(read_corpus_table(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    score = corpus_toxicity_model(spark, data_dir).score(spark)
    scored = read_corpus_table(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
