"""Language identification with support for multilingual documents.

Each word is assumed to come from one language, with a likelihood given by its byte n-grams. Expectation-maximisation
(EM) estimates each document's maximum-likelihood language proportions. Languages are then added greedily, in order of
proportion, while each improves the log-likelihood by more than a penalty (after Lui, Lau and Baldwin 2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.llm.corpus import read_corpus_table, is_held_out
from staymix.llm.tasks import (
    SLICE_BYTES,
    map_slices,
    apply_text_udf,
    with_struct_fields,
)
from staymix.llm.words import (
    Words,
    to_list_array,
    to_python_list,
    lengths_to_offsets,
    concat_ranges,
)
from staymix.sources.scratch import store

UNDETERMINED = "und"

_LETTERS = r"\pL\pM"
_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 18
_NO_NGRAM_BUCKET = 1 << _BUCKET_BITS
# Smoothing: the fraction of n-grams and of words that may resemble any other language. Caps the influence of each one.
_STRAY_GRAMS, _STRAY_WORDS = 0.001, 0.001
_RESULT_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang string, share double>>"
)


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets of the space-padded words, by order and start byte, and the word offsets."""
    padded = "".join(f" {word} " for word in to_python_list(vocabulary)).encode()
    lengths = pc.binary_length(vocabulary).to_numpy() + 2
    offsets = lengths_to_offsets(lengths)
    size = len(padded)
    bytes_left = np.repeat(offsets[1:], lengths) - np.arange(size)
    data = np.frombuffer(padded + bytes(_MAX_NGRAM_ORDER), np.uint8)
    ngrams = np.zeros(size, np.uint32)
    buckets = np.empty((_MAX_NGRAM_ORDER, size), np.int32)
    for order in range(_MAX_NGRAM_ORDER):
        ngrams = ngrams << 8 | data[order : order + size]
        buckets[order] = np.where(
            bytes_left > order,
            ngrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS,
            _NO_NGRAM_BUCKET,
        )
    return buckets, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one task's partial counts of hashed n-grams per language."""
    counts_by_lang: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_NO_NGRAM_BUCKET + 1)
    )
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            words = Words.folded(
                batch["text"].filter(pc.equal(batch["lang"], lang)), _LETTERS
            )
            buckets, offsets = _hash_ngrams(words.vocabulary)
            frequencies = np.repeat(
                np.bincount(words.codes, minlength=len(words.vocabulary)),
                np.diff(offsets),
            ).astype(float)
            counts_by_lang[lang] += np.bincount(
                buckets.ravel(),
                np.tile(frequencies, _MAX_NGRAM_ORDER),
                _NO_NGRAM_BUCKET + 1,
            )
    for lang, counts in counts_by_lang.items():
        nonzero_buckets = np.flatnonzero(counts[:_NO_NGRAM_BUCKET])
        frequencies = counts[nonzero_buckets].astype(np.int64)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "uses": frequencies,
            }
        )


@dataclass(frozen=True)
class _Evidence:
    """Per-language likelihoods and frequencies of each document's distinct words. Documents must have at least one."""

    likelihoods: np.ndarray
    uses: np.ndarray
    lengths: np.ndarray

    def of(self, doc_idx: np.ndarray) -> "_Evidence":
        word_idx = concat_ranges(
            lengths_to_offsets(self.lengths)[doc_idx], self.lengths[doc_idx]
        )
        return _Evidence(
            self.likelihoods.take(word_idx, axis=1),
            self.uses[word_idx],
            self.lengths[doc_idx],
        )

    def summed(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the words of each document, weighted by word frequency."""
        return np.add.reduceat(
            values * self.uses, lengths_to_offsets(self.lengths)[:-1], axis=-1
        )

    def best_mixture(
        self, allowed: np.ndarray, iterations: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM from a uniform mixture of the allowed languages; return each document's shares and log-likelihood."""
        shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
        for _ in range(iterations):
            joint = self.likelihoods * np.repeat(shares, self.lengths, axis=1)
            expected_counts = self.summed(joint / joint.sum(axis=0))
            shares = expected_counts / expected_counts.sum(axis=0)
        return shares, self.summed(
            np.log(
                (self.likelihoods * np.repeat(shares, self.lengths, axis=1)).sum(axis=0)
            )
        )


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log-probabilities (1 MB per language) and the penalties for language selection.

    Each additional language must improve a document's log-likelihood by `penalty`, plus `penalty_per_word` per word.
    """

    languages: list[str]
    log_probabilities: np.ndarray
    penalty: float = 8.0
    penalty_per_word: float = 0.01
    iterations: int = 10

    def _evidence(self, words: Words) -> _Evidence:
        buckets, offsets = _hash_ngrams(words.vocabulary)
        log_probs = np.stack(
            [
                np.add.reduceat(row.take(buckets).sum(axis=0), offsets[:-1])
                for row in self.log_probabilities
            ]
        )
        # Every byte appears in n-grams of each order, so their plain product would count it that many times.
        likelihoods = np.exp(
            (log_probs - log_probs.max(axis=0)) / _MAX_NGRAM_ORDER
        ) + np.float32(_STRAY_WORDS)
        doc_idx, codes, frequencies = words.bags()
        lengths = np.bincount(doc_idx, minlength=len(words.lengths))
        return _Evidence(
            likelihoods.take(codes, axis=1), frequencies.astype(np.float32), lengths
        )

    def _select(self, evidence: _Evidence) -> np.ndarray:
        """Greedily add languages whose gain exceeds the penalty; return each document's shares, 0 where unselected."""
        monolingual_loglik = evidence.summed(np.log(evidence.likelihoods))
        selected = np.arange(len(self.languages))[:, None] == monolingual_loglik.argmax(
            axis=0
        )
        shares = selected.astype(float)
        loglik = monolingual_loglik.max(axis=0)
        unrestricted_shares, max_loglik = evidence.best_mixture(
            np.ones_like(selected), self.iterations
        )
        min_gain = self.penalty + self.penalty_per_word * evidence.summed(np.float32(1))
        active_docs = np.arange(len(loglik))
        for _ in self.languages[1:]:
            active_docs = active_docs[(max_loglik - loglik > min_gain)[active_docs]]
            if not len(active_docs):
                break
            selected[
                np.where(selected, -1, unrestricted_shares).argmax(axis=0)[active_docs],
                active_docs,
            ] = True
            new_shares, new_loglik = evidence.of(active_docs).best_mixture(
                selected[:, active_docs], self.iterations
            )
            accepted = new_loglik - loglik[active_docs] > min_gain[active_docs]
            active_docs = active_docs[accepted]
            shares[:, active_docs], loglik[active_docs] = (
                new_shares[:, accepted],
                new_loglik[accepted],
            )
        return shares / shares.sum(axis=0)

    def identify_texts(self, texts: pa.Array) -> pa.StructArray:
        shares = np.zeros((len(texts), len(self.languages) + 1))
        rows_with_letters = pc.indices_nonzero(
            pc.match_substring_regex(texts, r"\pL")
        ).to_numpy()
        if len(rows_with_letters) and self.languages:
            shares[rows_with_letters, 1:] = self._select(
                self._evidence(Words.folded(texts.take(rows_with_letters), _LETTERS))
            ).T
        labels = pa.array([UNDETERMINED, *self.languages])
        order = np.argsort(-shares, axis=1, kind="stable")
        shares = np.take_along_axis(shares, order, axis=1)
        detected = pa.StructArray.from_arrays(
            [labels.take(order[shares > 0]), shares[shares > 0]], ["lang", "share"]
        )
        columns = [
            labels.take(order[:, 0]),
            shares[:, 0],
            to_list_array(detected, lengths_to_offsets((shares > 0).sum(axis=1))),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "languages"])


def train_language_model(
    documents: DataFrame, max_languages: int = 256, **model_options: float
) -> LanguageModel:
    """Train on the n-gram counts of all texts with a `lang`. Raise if there are more than `max_languages` languages."""
    labelled = documents.select(F.col("lang").cast("string"), "text").dropna()
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the column lang has more than {max_languages} values")
    counts = map_slices(
        labelled, _count_ngrams, "lang string, bucket long, uses long"
    ).groupBy("lang", "bucket")
    counts = store(counts.agg(F.sum("uses").alias("uses")), "gram-counts").toArrow()
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    probs = np.zeros((len(languages), _NO_NGRAM_BUCKET + 1), np.float32)
    lang_idx = pc.index_in(counts["lang"], pa.array(languages, pa.string())).to_numpy()
    probs[lang_idx, counts["bucket"].to_numpy()] = counts["uses"].to_numpy()
    probs /= probs.sum(axis=1, keepdims=True)
    probs += _STRAY_GRAMS * probs.max(axis=0, initial=0)
    return LanguageModel(
        languages, np.log(np.where(probs > 0, probs, 1)), **model_options
    )


def with_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `languages`, sorted by descending share of words, and the top language as `lang_pred` and `score`.

    Existing columns with those names are replaced, and no shuffle is needed. Ties go to the language that sorts first.
    The result is `und` with a score of 0 if the text is null or has no letters, or if the model has no languages.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    slice_bytes = SLICE_BYTES * 4 // max(len(model.languages), 4)
    predictions = apply_text_udf(
        spark,
        lambda texts: broadcast_model.value.identify_texts(texts),
        _RESULT_SCHEMA,
        slice_bytes,
    )
    return with_struct_fields(documents, predictions)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's languages with a model trained on the 80% of the corpus that is not held out."""
    documents = read_corpus_table(spark, data_dir)
    model = train_language_model(documents.filter(~is_held_out()))
    return with_languages(
        documents.select("doc_id", is_held_out().alias("held_out"), "text"), model
    ).drop("text")
