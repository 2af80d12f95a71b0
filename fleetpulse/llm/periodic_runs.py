"""Find runs of words that repeat with a period, and collapse each to its first period.

A run of at least four periods holds a block of words, aligned to a power of two
that is just above the period, that occurs again one period before or after. So
each text gets a suffix array with the names of all its blocks, and a wavelet
tree over the array answers where a block occurs next: a range successor query.
Neighbouring occurrences of one block form an arithmetic progression whose step
is the candidate period; the blocks' names then extend it to the whole run.

No text is compared with another, so texts never leave their rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.llm.words import Words, pieces, split_words

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _heads(sorted_values: np.ndarray) -> np.ndarray:
    """True where a run of equal values begins."""
    return np.r_[True, sorted_values[1:] != sorted_values[:-1]] if len(sorted_values) else np.empty(0, bool)


class Suffixes:
    """The suffix array of several texts, sorted by text first.

    ``names[k][i]`` tells blocks of ``2 ** k`` words apart: two places of a text
    have the same name exactly if the same words follow. The name is also the
    first place in the suffix array whose suffix begins with the block.
    """

    def __init__(self, words: Words) -> None:
        self.starts = words.offsets[:-1][words.owners]
        self.ends = words.offsets[1:][words.owners]
        n = len(words.ids)
        keys = words.owners.astype(np.int64) << 32 | words.ids
        order = np.argsort(keys, kind="stable")
        names = np.empty(n + 1, np.int64)
        names[order] = np.flatnonzero(_heads(keys[order]))[np.cumsum(_heads(keys[order])) - 1]
        names[n] = -1
        self.names = [names]
        #: Places whose block of each length occurs again in its text.
        self.repeated = [self._shared(order, names)]
        while len(self.repeated[-1]):
            self._double()
        self.order = np.empty(n, np.int64)
        self.order[self.names[-1][:n]] = np.arange(n)

    @staticmethod
    def _shared(places: np.ndarray, names: np.ndarray) -> np.ndarray:
        first = _heads(names[places])
        return places[~(first & np.r_[first[1:], True])] if len(places) else places

    def _double(self) -> None:
        """Name the blocks of twice the length, where the last names were shared."""
        places, names, half = self.repeated[-1], self.names[-1], 1 << (len(self.names) - 1)
        behind = places + half
        keys = names[places] << 32 | np.where(behind < self.ends[places], names[np.minimum(behind, len(names) - 1)] + 1, 0)
        order = np.argsort(keys, kind="stable")
        places, keys = places[order], keys[order]
        at = np.arange(len(places))
        of_name = np.maximum.accumulate(np.where(_heads(keys >> 32), at, 0))
        names = names.copy()
        names[places] = (keys >> 32) + np.maximum.accumulate(np.where(_heads(keys), at, 0)) - of_name
        self.names.append(names)
        self.repeated.append(self._shared(places, names))

    def common(self, first: np.ndarray, second: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from both places on, ahead (``step`` 1) or behind (-1)."""
        first, second, count = first.copy(), second.copy(), np.zeros(len(first), np.int64)
        for k in reversed(range(len(self.names))):
            names, length = self.names[k], 1 << k
            a, b = (first, second) if step > 0 else (first - length, second - length)
            # A block that reaches past its text's end has a name of its own.
            same = (np.minimum(a, b) >= 0) & (names[np.maximum(a, 0)] == names[np.maximum(b, 0)])
            moved = np.where(same, length, 0)
            first, second, count = first + step * moved, second + step * moved, count + moved
        return count


class WaveletTree:
    """Numbers in a fixed order, for queries on the values within a range of places."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            ones = values >> bit & 1
            zeros = np.r_[0, np.cumsum(1 - ones)]
            self.levels.append((bit, zeros, int(zeros[-1])))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def below(self, low: np.ndarray, high: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """How many values at places ``low`` to ``high`` (not included) are below each limit."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros, n in self.levels:
            left, right = zeros[low], zeros[high]
            up = (limits >> bit & 1).astype(bool)
            count += np.where(up, right - left, 0)
            low, high = np.where(up, n + low - left, left), np.where(up, n + high - right, right)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with this rank, from 0, among those at places ``low`` to ``high``."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros, n in self.levels:
            left, right = zeros[low], zeros[high]
            up = rank >= right - left
            rank = np.where(up, rank - (right - left), rank)
            value |= np.where(up, 1 << bit, 0)
            low, high = np.where(up, n + low - left, left), np.where(up, n + high - right, right)
        return value


def find_runs(words: Words, least_length: int = 6, least_periods: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and smallest period of every maximal run, in order.

    Places count over all texts; no run reaches from one text into another.
    """
    none = (np.empty(0, np.int64),) * 3
    if not len(words.ids):
        return none
    suffixes = Suffixes(words)
    if len(suffixes.names) == 1:
        return none
    # Suffixes whose first two words occur once can't begin a block that occurs again.
    member = np.zeros(len(words.ids), bool)
    member[suffixes.repeated[1]] = True
    before = np.r_[0, np.cumsum(member[suffixes.order])]
    kept = suffixes.order[member[suffixes.order]]
    tree = WaveletTree(kept - suffixes.starts[kept])
    pairs = []
    for k in range(1, len(suffixes.names)):
        names, length = suffixes.names[k], 1 << k
        sizes = np.bincount(names[suffixes.repeated[k]], minlength=1)
        blocks = suffixes.repeated[k]
        blocks = blocks[(blocks - suffixes.starts[blocks]) % length == 0]
        low = before[names[blocks]]
        high, own = low + sizes[names[blocks]], blocks - suffixes.starts[blocks]
        rank = tree.below(low, high, own)
        for step in (1, -1):
            there = (rank + step >= 0) & (rank + step < high - low)
            other = tree.smallest(low[there], high[there], rank[there] + step) + suffixes.starts[blocks[there]]
            apart = np.abs(other - blocks[there])
            near = (apart < length) & (2 * apart >= length)
            pairs.append(np.stack([np.minimum(other, blocks[there])[near], apart[near]]))
    first, period = np.concatenate(pairs, axis=1)
    begin = first - suffixes.common(first, first + period, -1)
    length = first + period + suffixes.common(first, first + period, 1) - begin
    long = length >= np.maximum(least_length, least_periods * period)
    found = np.unique(np.stack([begin[long], period[long], length[long]], axis=1), axis=0)
    return found[:, 0], found[:, 2], found[:, 1]


def _collapse(texts: pa.Array, least_length: int, least_periods: int) -> pa.StructArray:
    parts = []
    for start, stop in pieces(texts):
        words = split_words(texts[start:stop])
        begin, length, period = find_runs(words, least_length, least_periods)
        change = np.bincount(begin + period, minlength=len(words.ids) + 1) - np.bincount(begin + length, minlength=len(words.ids) + 1)
        kept = np.cumsum(change[:-1]) == 0
        owners = words.owners
        lists = lambda of, values: pa.ListArray.from_arrays(
            pa.array(np.r_[0, np.cumsum(np.bincount(of, minlength=stop - start))], pa.int32()), values)
        of_run = owners[begin]
        runs = pa.StructArray.from_arrays([pa.array(begin - words.offsets[of_run]), pa.array(length), pa.array(period)], ["start", "length", "period"])
        left = lists(owners[kept], words.vocabulary.take(pa.array(words.ids[kept])))
        parts.append(pa.StructArray.from_arrays([lists(of_run, runs), pc.binary_join(left, " ")], ["runs", "collapsed"]))
    return pa.concat_arrays(parts)


def collapse_runs(text: str | Column, least_length: int = 6, least_periods: int = 4) -> Column:
    """A struct of ``runs`` and ``collapsed`` for each text.

    A run is a stretch of words with a smallest period, at least
    ``least_length`` words and ``least_periods`` periods long, that neither
    neighbouring word continues. ``runs`` holds ``start`` (the number of its
    first word), ``length`` and ``period`` of each, by start and then period.
    ``collapsed`` joins by spaces all words but those that stand behind the
    first period of some run. Null, empty and blank texts have no words, so no
    runs and an empty ``collapsed``. Words are split at ASCII white space.
    """
    if least_periods < 4:
        raise ValueError("runs of fewer than four periods may escape the aligned blocks")

    def of(texts: pa.Array) -> pa.Array:
        if not len(texts):
            texts = pa.array([], pa.string())
            return pa.StructArray.from_arrays([pa.array([], pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))), texts],
                                              ["runs", "collapsed"])
        return _collapse(texts, least_length, least_periods)

    return F.arrow_udf(of, f"struct<runs: array<{RUN}>, collapsed: string>")(text)
