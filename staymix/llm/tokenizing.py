"""Batch tokenization of texts with the `tokenizers` library."""

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers import Tokenizer

from staymix.llm.words import Words, to_python_list, lengths_to_offsets

_REMEMBERED_WORDS = 2_400_000
_IDS_PER_WORD = 8
# The library's encodings take about 100 bytes per token, so limit the text per call to bound memory use.
_ENCODE_CHUNK_BYTES = 1 << 11
_SEPARATOR = "^"


def _chunk_texts(texts: pa.Array) -> Iterator[list[str]]:
    """Group texts into chunks of about `_ENCODE_CHUNK_BYTES`. Always yields at least one chunk."""
    chunk_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
        // _ENCODE_CHUNK_BYTES
    )
    strings = to_python_list(texts)
    return (
        strings[start:stop]
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
        )
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each period or comma after a Latin-1 letter, to reduce the number of distinct words."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    punct_indices = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    prev_lower = data[punct_indices - 1] | 32
    # U+00C0 to U+00FF share their UTF-8 lead byte, and all but U+00D7 and U+00F7 are letters.
    lead_byte, symbol_byte = "÷".encode()
    is_accented = (data[punct_indices - 2] == lead_byte) & (prev_lower != symbol_byte)
    punct_indices = punct_indices[
        (prev_lower >= ord("a")) & (prev_lower <= ord("z")) | is_accented
    ]
    buffers = offsets + np.searchsorted(punct_indices, offsets), np.insert(
        data, punct_indices, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


def _concat_encodings(
    encodings: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = zip(*encodings)
    return np.concatenate(ids), np.concatenate(lengths)


def _end_of_word_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a boolean mask, indexed by token id, of the tokens with the end-of-word suffix."""
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    mask[
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    return mask


class _WordCache:
    """A fixed-size, direct-mapped cache from words to their token ids.

    Half of a word's 128-bit hash selects its slot, and the other half is a fingerprint that identifies the cached word.
    """

    def __init__(self, max_token_id: int) -> None:
        self._marks = np.zeros(_REMEMBERED_WORDS, np.uint64)
        self._lengths = np.zeros(_REMEMBERED_WORDS, np.uint8)
        self._ids = np.zeros(
            (_REMEMBERED_WORDS, _IDS_PER_WORD), np.min_scalar_type(max_token_id)
        )

    def places(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache slot and fingerprint of each word."""
        digests = b"".join(
            map(xxhash.xxh3_128_digest, to_python_list(words.cast(pa.large_binary())))
        )
        slots, fingerprints = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        return (slots % len(self._marks)).astype(np.intp), fingerprints

    def holds(self, slots: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return self._marks[slots] == fingerprints

    def recall(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._lengths[slots]
        return (
            self._ids.take(slots, axis=0)[np.arange(_IDS_PER_WORD) < lengths[:, None]],
            lengths,
        )

    def remember(
        self,
        slots: np.ndarray,
        fingerprints: np.ndarray,
        ids: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Cache the words with at most `_IDS_PER_WORD` tokens, one per slot, evicting any existing entries."""
        cacheable = np.flatnonzero(lengths <= _IDS_PER_WORD)
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_indices]
        self._marks[slots], self._lengths[slots] = (
            fingerprints[selected],
            lengths[selected],
        )
        self._ids[slots] = np.pad(ids, (0, _IDS_PER_WORD))[
            lengths_to_offsets(lengths)[selected, None] + np.arange(_IDS_PER_WORD)
        ]


class BatchTokenizer:
    """Encodes batches of texts without special tokens, padding or truncation.

    `by_word` caches token ids per word, which gives the same result several times faster. It requires a tokenizer that
    discards whitespace, and splits both on whitespace and between a letter and a period or comma.
    """

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._ends_word = _end_of_word_mask(self._tokenizer)
        self._memory = _WordCache(len(self._ends_word) - 1) if by_word else None
        self._separator, _ = self._encode_each([_SEPARATOR])
        probe = ["It's  a\tshort,\nplain 12 text. "]
        if by_word and not np.array_equal(
            self.encode(pa.array(probe))[0], self._encode_each(probe)[0]
        ):
            raise ValueError(
                "this tokenizer heeds white space, so it cannot be applied word by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of the texts. Null texts are treated as empty."""
        if self._memory is None:
            ids, lengths = _concat_encodings(
                map(self._encode_each, _chunk_texts(texts.fill_null("")))
            )
            return ids, lengths_to_offsets(lengths)
        words = Words.between_spaces(_separate_punctuation(texts))
        slots, fingerprints = self._memory.places(words.vocabulary)
        is_cached = self._memory.holds(slots, fingerprints)
        order = [np.flatnonzero(is_cached)]
        encodings = [self._memory.recall(slots[is_cached])]
        misses = np.flatnonzero(~is_cached)
        is_alpha = pc.utf8_is_alpha(words.vocabulary.take(misses)).to_numpy(
            zero_copy_only=False
        )
        for codes, encode_chunk in (misses[is_alpha], self._encode_letters), (
            misses[~is_alpha],
            self._encode_words,
        ):
            order.append(codes)
            encodings.append(
                _concat_encodings(
                    map(encode_chunk, _chunk_texts(words.vocabulary.take(codes)))
                )
            )
            self._memory.remember(slots[codes], fingerprints[codes], *encodings[-1])
        ids, lengths = _concat_encodings(encodings)
        return words.reordered(np.concatenate(order)).expand(
            ids, lengths_to_offsets(lengths)
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.fromiter(
            map(len, id_lists), np.int64
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one delimited text for speed. Fall back to `_encode_each` if the separator is ambiguous."""
        ids, _ = self._encode_each([f" {_SEPARATOR} ".join([*words, ""])])
        ends = (
            np.flatnonzero(ids == self._separator[0])
            if len(self._separator) == 1
            else None
        )
        if ends is None or len(ends) != len(words):
            return self._encode_each(words)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words without separators if each has one end-of-word token, else use `_encode_words`."""
        ids, _ = self._encode_each([" ".join(words)])
        ends = np.flatnonzero(self._ends_word.take(ids))
        return (
            (ids, np.diff(ends, prepend=-1))
            if len(ends) == len(words)
            else self._encode_words(words)
        )


@lru_cache(maxsize=1)
def task_tokenizer(tokenizer_json: str, by_word: bool) -> BatchTokenizer:
    """Return a tokenizer cached per worker process. It is single-threaded by default, as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BatchTokenizer(tokenizer_json, by_word)
