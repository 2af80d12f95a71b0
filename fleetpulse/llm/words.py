"""Words of texts as Arrow and numpy arrays, for functions that run on executors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text that one step of a vectorized function works on, in bytes. Its arrays
#: take some fifty times that, in every worker.
PIECE_BYTES = 512 << 10


@dataclass
class Words:
    """The words of several texts, one after another.

    ``offsets[i]:offsets[i + 1]`` are the positions of text i; ``ids`` point
    into ``vocabulary``, which holds each different word once.
    """

    offsets: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The text's number, for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def pieces(texts: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``max_bytes`` of text each, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, stop
        start = stop


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space; null texts have no words."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    lists = pc.ascii_split_whitespace(trimmed)
    counts = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    words = lists.flatten()
    blank = pc.equal(trimmed, "").to_numpy(zero_copy_only=False)
    if blank.any():  # these come back as one empty word
        words = words.filter(pc.not_equal(words, ""))
        counts[blank] = 0
    encoded = words.dictionary_encode()
    return Words(np.concatenate([[0], np.cumsum(counts)]), encoded.indices.to_numpy(), encoded.dictionary)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """XXH64 of each string's UTF-8 bytes."""
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(s, seed) for s in strings.to_pylist()), np.uint64, len(strings))


def runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s:s + n]`` for each start and length, one after another."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive 64-bit values, by its start.

    A polynomial in an odd base, modulo 2**64: equal runs have equal hashes
    wherever they stand, and the prefix sums make the cost independent of
    ``width``.
    """
    n = len(values)
    if n < width:
        return np.empty(0, np.uint64)
    base, inverse = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
    powers = np.cumprod(np.full(n, base, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers, dtype=np.uint64)])
    shifts = np.cumprod(np.full(n - width + 1, inverse, np.uint64))
    mixed = (sums[width:] - sums[:-width]) * shifts
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Positions where ``width`` consecutive words lie within one text."""
    n = int(offsets[-1])
    inside = np.ones(max(0, n - width + 1), bool)
    for k in range(1, width):  # a window may not span the first word of another text
        crossing = offsets[1:-1] - k
        inside[crossing[(crossing >= 0) & (crossing < len(inside))]] = False
    return np.flatnonzero(inside)
