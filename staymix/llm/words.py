"""Dictionary-encode batches of texts as flat word arrays, so that tasks process each distinct word only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_list(strings: pa.Array) -> list:
    """Convert an Arrow array to a Python list, several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def string_hashes(strings: pa.Array) -> np.ndarray:
    encoded = to_python_list(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of each sliding window of `n` hashes."""
    ngram_count = max(len(hashes) - n + 1, 0)
    mixed = np.zeros(ngram_count, np.uint64)
    for offset in range(n):
        mixed += hashes[offset : offset + ngram_count]
        mixed *= _GOLDEN_RATIO
        mixed ^= mixed >> np.uint64(29)
    return mixed


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts. Text `t` consists of the words `vocabulary[codes[bounds[t]:bounds[t + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text yields no words."""
        return cls._from_lists(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def folded(cls, texts: pa.Array, word_characters: str = r"\pL\pM\pN") -> "Words":
        """Split texts into lowercase runs of `word_characters`, by default the letters and digits of any script."""
        raw = cls.between_spaces(texts)
        return raw.resplit(
            pc.split_pattern_regex(
                pc.utf8_lower(raw.vocabulary), f"[^{word_characters}]+"
            )
        )

    def resplit(self, replacements: pa.Array) -> "Words":
        """Return the texts with each vocabulary entry replaced by a list of words, dropping empty strings."""
        parts = self._from_lists(replacements)
        return Words(parts.vocabulary, *self.expand(parts.codes, parts.bounds))

    def reordered(self, order: np.ndarray) -> "Words":
        """Return the same texts with the vocabulary permuted by `order`."""
        codes = np.empty(len(order), self.codes.dtype)
        codes[order] = np.arange(len(order))
        return Words(self.vocabulary.take(order), codes[self.codes], self.bounds)

    @classmethod
    def _from_lists(cls, word_lists: pa.Array) -> "Words":
        words = word_lists.flatten().dictionary_encode()
        codes = words.indices.to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        empty_indices = np.flatnonzero(codes == words.dictionary.index("").as_py())
        return cls(
            words.dictionary,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return string_hashes(self.vocabulary)[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which holds one integer per vocabulary entry, over the words of each text."""
        return np.diff(lengths_to_offsets(values[self.codes])[self.bounds])

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each word code `c` to `values[offsets[c]:offsets[c + 1]]`; return the flat values and text offsets."""
        lengths = np.diff(offsets)[self.codes]
        return (
            values[concat_ranges(offsets[self.codes], lengths)],
            lengths_to_offsets(lengths)[self.bounds],
        )

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse bag of words as arrays of text index, word code and count, sorted by text."""
        pairs, counts = np.unique(self.owners << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts
