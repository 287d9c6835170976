"""64-bit SimHash fingerprints over sliding windows, and Hamming radius search."""

from collections.abc import Iterable, Iterator

import numpy as np

from staymix.llm.words import lengths_to_offsets, concat_ranges

_BLOCKS, _BLOCK_BITS = 4, 16
_BLOCK_VALUES = 1 << _BLOCK_BITS
# Windows per chunk, chosen so that their bit counts fit in a CPU core's cache.
_WINDOW_CHUNK_SIZE = 2048


def window_fingerprints(
    features: np.ndarray, window_sizes: Iterable[int]
) -> Iterator[np.ndarray]:
    """For each window size, yield the SimHash (bitwise majority) of every sliding window of feature hashes.

    Bit counts are differences of prefix sums, so the cost per window is independent of its size. Several narrow
    counters are packed and added as one 64-bit integer; carries between them cancel out in the subtraction.
    """
    prefix_sums: dict[np.dtype, np.ndarray] = {}
    for size in window_sizes:
        dtype = np.min_scalar_type(size)
        if dtype not in prefix_sums:
            bits = np.unpackbits(np.insert(features, 0, 0).view(np.uint8)).reshape(
                -1, 64
            )
            prefix_sums[dtype] = (
                bits.astype(dtype, copy=False).view(np.uint64).cumsum(axis=0)
            )
        before = prefix_sums[dtype][:-size]
        after = prefix_sums[dtype][size:]
        fingerprints = np.empty(len(after), np.uint64)
        for start in range(0, len(after), _WINDOW_CHUNK_SIZE):
            chunk = slice(start, start + _WINDOW_CHUNK_SIZE)
            fingerprints[chunk] = np.packbits(
                (after[chunk] - before[chunk]).view(dtype) > size // 2
            ).view(np.uint64)
        yield fingerprints


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


def _min_hamming_distances(block: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from every possible block value to the nearest value in `block`."""
    distances = np.full(_BLOCK_VALUES, _BLOCK_BITS, np.uint8)
    distances[block] = 0
    for bit in range(_BLOCK_BITS):
        halves = distances.reshape(-1, 2, 1 << bit)
        np.minimum(halves, halves[:, ::-1] + 1, out=halves)
    return distances


class HammingIndex:
    """Exact Hamming radius search using multi-index hashing (Norouzi, Punjani and Fleet 2012).

    Two fingerprints that differ in at most `radius` bits differ in at most `radius // 4` bits in one of their four
    16-bit blocks. Each block of each fingerprint is therefore indexed under every value within that distance.

    The sum of a probe's minimum per-block distances is a lower bound on its distance to any fingerprint. This prunes
    most probes before the lookup, so a large radius costs little more than a small one.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._least = [
            _min_hamming_distances(block) for block in _split_into_blocks(fingerprints)
        ]
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.min_scalar_type(len(block))
            )
            offsets = lengths_to_offsets(np.bincount(keys, minlength=_BLOCK_VALUES))
            self._tables.append(
                (offsets.astype(np.min_scalar_type(len(keys))), postings)
            )

    def search(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe indices and fingerprint indices of all pairs within the radius. May contain duplicates."""
        lower_bounds = sum(
            distances.take(block)
            for distances, block in zip(self._least, _split_into_blocks(probes))
        )
        candidates = np.flatnonzero(lower_bounds <= self._radius)
        matches = []
        for block, (offsets, postings) in zip(
            _split_into_blocks(probes.take(candidates)), self._tables
        ):
            starts = offsets.take(block).astype(np.intp)
            sizes = offsets[1:].take(block) - starts
            probe_idx = np.repeat(candidates, sizes)
            entry_idx = postings.take(concat_ranges(starts, sizes))
            is_match = (
                np.bitwise_count(
                    probes.take(probe_idx) ^ self._fingerprints.take(entry_idx)
                )
                <= self._radius
            )
            matches.append((probe_idx[is_match], entry_idx[is_match]))
        return tuple(np.concatenate(side) for side in zip(*matches))
