"""Encode texts with a SentencePiece BPE model under merge dropout, and decode them.

Ordinarily the best-scored merge is always applied, and a word always splits the
same way. With dropout, some merges are skipped, so the same word appears in
several segmentations, and models trained on it learn its parts too. Whether a
merge is skipped follows from a hash of a seed, the text and the word's place in
it: each occurrence draws anew, and a rerun gives the same pieces. Every segmentation decodes to the same text.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.llm.words import hash_strings, pieces, runs

SPACE = "▁"
#: A space starts a new segment, and no piece reaches across its start.
SEGMENT = re.compile(" +[^ ]*")
#: Longer segments are merged one by one, with an agenda.
LONG = 64
NONE = np.int64(1) << np.int64(62)
MASK = (1 << 64) - 1


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Subwords:
    """A model's pieces and merges.

    Symbols are the ids of pieces. Characters without a piece have the number
    of pieces plus their code point, and end up as the ids of their bytes.
    """

    def __init__(self, model: bytes) -> None:
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = reader.get_piece_size()
        names = [reader.id_to_piece(i) for i in range(self.size)]
        normal = [i for i in range(self.size) if not (reader.is_byte(i) or reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i))]
        ids = {names[i]: i for i in normal}
        if any(SPACE in name.lstrip(SPACE) for name in ids):
            raise ValueError("pieces that hold a space behind other characters are not supported")
        self.byte_ids = np.zeros(256, np.int64)
        self.bytes = [b""] * self.size
        for i in normal:
            self.bytes[i] = names[i].replace(SPACE, " ").encode()
        for i in range(self.size):
            if reader.is_byte(i):
                value = int(names[i][3:-1], 16)
                self.byte_ids[value], self.bytes[i] = i, bytes([value])
        self.by_rank = np.array(sorted(normal, key=lambda i: (-reader.get_score(i), i)))
        best = {i: rank for rank, i in enumerate(self.by_rank.tolist())}
        self.characters = np.arange(0x110000, dtype=np.int64) + self.size
        for name, i in ids.items():
            if len(name) == 1:
                self.characters[ord(name)] = i
        self.characters[ord(" ")] = self.characters[ord(SPACE)]
        self.characters[ord(SPACE)] = self.size + ord(SPACE)  # in a text it is no space, and has to come back
        symbol = lambda part: ids.get(part, int(self.characters[ord(part)]) if len(part) == 1 else None)
        self.merges = {}
        for name, i in ids.items():
            for cut in range(1, len(name)):
                left, right = symbol(name[:cut]), symbol(name[cut:])
                if left is not None and right is not None:
                    self.merges[left, right] = (best[i], i)
        pairs = sorted((left << 32 | right, rank, i) for (left, right), (rank, i) in self.merges.items())
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in (zip(*pairs) if pairs else ([-1], [0], [0])))
        self.slots = np.full(1 << max(4, 3 + len(self.pairs).bit_length()), -1, np.int32)
        left, slot = np.arange(len(self.pairs), dtype=np.int32), self._slot(self.pairs)
        while len(left):  # one of the pairs that want an empty slot gets it; the others try the next one
            free = self.slots[slot] < 0
            self.slots[slot[free]] = left[free]
            out = self.slots[slot] != left
            left, slot = left[out], slot[out] + 1 & len(self.slots) - 1
        self.piece_lengths = np.array([len(b) for b in self.bytes])
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_bytes = np.frombuffer(b"".join(self.bytes), np.uint8)

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        """Where the search for each pair begins in the hash table."""
        mixed = pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(65 - len(self.slots).bit_length())).astype(np.int64)

    def places_of(self, pairs: np.ndarray) -> np.ndarray:
        """Each pair's place in ``self.pairs``; -1 where there is none."""
        slot = self._slot(pairs)
        found = self.slots[slot]
        wrong = np.flatnonzero((self.pairs[found] != pairs) & (found >= 0))
        while len(wrong):
            slot[wrong] = slot[wrong] + 1 & len(self.slots) - 1
            found[wrong] = self.slots[slot[wrong]]
            wrong = wrong[(self.pairs[found[wrong]] != pairs[wrong]) & (found[wrong] >= 0)]
        return found

    def skipped(self, merged: np.ndarray, starts: np.ndarray, keys: np.ndarray, dropout: float) -> np.ndarray:
        """Whether the merge into a piece, from this character of a segment on, is left out."""
        if not dropout:
            return np.zeros(len(merged), bool)
        mixed = _mixed(_mixed(keys + merged.astype(np.uint64)) + starts.astype(np.uint64))
        return mixed < np.uint64(min(dropout, 1) * (2.0 ** 64 - 2 ** 12))

    @staticmethod
    def skips(merged: int, start: int, key: int, dropout: float) -> bool:
        """``skipped`` for one merge, in plain integers."""
        if not dropout:
            return False
        x = key + merged
        for more in (start, 0):
            x &= MASK
            x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 & MASK
            x = (x ^ x >> 27) * 0x94D049BB133111EB & MASK
            x = (x ^ x >> 31) + more
        return x < int(min(dropout, 1) * (2.0 ** 64 - 2 ** 12))

    def agenda(self, symbols: list[int], key: int, dropout: float) -> list[int]:
        """Merge one segment: candidates wait in order of score, then place."""
        symbols, after, before = list(symbols), list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        waiting: list[tuple[int, int, int, int, int]] = []

        def propose(left: int) -> None:
            right = after[left] if left >= 0 else len(symbols)
            if right < len(symbols) and (symbols[left], symbols[right]) in self.merges:
                rank, merged = self.merges[symbols[left], symbols[right]]
                heapq.heappush(waiting, (rank, left, symbols[left], symbols[right], merged))

        for left in range(len(symbols)):
            propose(left)
        while waiting:
            _, left, first, second, merged = heapq.heappop(waiting)
            right = after[left]
            if symbols[left] != first or right >= len(symbols) or symbols[right] != second:
                continue  # one of the two has merged with another symbol
            if self.skips(merged, left, key, dropout):
                continue
            symbols[left], symbols[right], after[left] = merged, -1, after[right]
            if after[right] < len(symbols):
                before[after[right]] = left
            propose(before[left])
            propose(left)
        return [s for s in symbols if s >= 0]

    def merge_all(self, symbols: np.ndarray, lengths: np.ndarray, keys: np.ndarray, dropout: float,
                  applied: list[tuple[np.ndarray, ...]] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Merge many segments at once; equal to ``agenda`` on each.

        A candidate's turn is its rank and place. Each step applies the first
        candidate of every segment, and proposes merges with what it made.
        Returns the symbols, and how many each segment has. ``applied`` collects
        the merges: their segments, the pieces made, and where these start.
        """
        owners = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        starts = (np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)
        symbols = symbols.astype(np.int32)

        def turns_at(places: np.ndarray) -> np.ndarray:
            """The turns of merging the symbols at these places with the next; ``NONE`` where they don't, or are skipped."""
            turns = np.full(len(places), NONE)
            after = np.minimum(places + 1, len(symbols) - 1)
            pair = symbols[places].astype(np.int64) << 32 | symbols[after]
            at = self.places_of(pair)
            fit = np.flatnonzero((at >= 0) & (owners[after] == owners[places]) & (after > places))
            begin, at = starts[places[fit]], at[fit]
            kept = ~self.skipped(self.merged[at], begin, keys[owners[places[fit]]], dropout)
            turns[fit[kept]] = self.ranks[at[kept]] << 24 | begin[kept]
            return turns

        turns = turns_at(np.arange(len(symbols)))
        done_symbols, done_owners = [], []
        while len(symbols):
            heads = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
            best = np.minimum.reduceat(turns, heads)
            sizes = np.diff(np.r_[heads, len(symbols)])
            active = np.repeat(best != NONE, sizes)
            done_symbols.append(symbols[~active])
            done_owners.append(owners[~active])
            at = np.flatnonzero(active & (turns == np.repeat(best, sizes)))
            symbols[at] = self.by_rank[turns[at] >> 24]
            if applied is not None:
                applied.append((owners[at], symbols[at], starts[at]))
            active[at + 1] = False
            at = (np.cumsum(active) - 1)[at]
            symbols, owners, starts, turns = (x[active] for x in (symbols, owners, starts, turns))
            touched = np.zeros(len(symbols), bool)
            touched[at] = touched[at[at > 0] - 1] = True
            changed = np.flatnonzero(touched)
            turns[changed] = turns_at(changed)
        of = np.concatenate([*done_owners, np.empty(0, np.int32)])
        order = np.argsort(of, kind="stable")
        return np.concatenate([*done_symbols, np.empty(0, np.int32)])[order].astype(np.int64), np.bincount(of, minlength=len(lengths))

    def encode(self, texts: list[str | None], dropout: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, and the number of ids of each text.

        Each different segment is merged once without dropout. That result
        serves all occurrences that skip none of its merges; the others are
        merged one by one.
        """
        found = [SEGMENT.findall(" " + text) if text else [] for text in texts]
        counts = np.array([len(f) for f in found], np.int64)
        segments = pa.array([s for f in found for s in f], pa.string()).dictionary_encode()
        use, names = segments.indices.to_numpy().astype(np.int64), segments.dictionary.to_pylist()
        letters = self.characters[np.frombuffer("".join(names).encode("utf-32-le"), "<u4")]
        lengths = np.array([len(n) for n in names], np.int64)
        starts, short = np.cumsum(lengths) - lengths, lengths <= LONG
        applied: list[tuple[np.ndarray, ...]] = []
        plain = np.flatnonzero(short if dropout else lengths)
        symbols, sizes = self._merged(letters, starts[plain], lengths[plain], np.zeros(len(plain), np.uint64), 0.0, applied)
        at = np.zeros(len(names), np.int64)
        at[plain] = np.arange(len(plain))
        at = at[use]
        if dropout and len(use):
            place = np.arange(len(use)) - np.repeat(np.cumsum(counts) - counts, counts)
            of_text = hash_strings(pa.array([t or "" for t in texts], pa.string())).astype(np.uint64)
            keys = _mixed(np.repeat(_mixed(of_text + np.uint64(seed)), counts) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            again = np.flatnonzero(~short[use] | self._skips_any(applied, len(plain), at, keys, dropout))
            more, more_sizes = self._merged(letters, starts[use[again]], lengths[use[again]], keys[again], dropout)
            at[again] = len(sizes) + np.arange(len(again))
            symbols, sizes = np.concatenate([symbols, more]), np.concatenate([sizes, more_sizes])
        ids = runs(symbols, (np.cumsum(sizes) - sizes)[at], sizes[at])
        owners = np.repeat(np.repeat(np.arange(len(texts)), counts), sizes[at])
        return self._with_bytes(ids, owners, len(texts))

    def _merged(self, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray, dropout: float,
                applied: list[tuple[np.ndarray, ...]] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Merge the segments at these places of ``letters``, long ones with the agenda; as ``merge_all``."""
        short = lengths <= LONG
        # Without long segments, the numbers in ``applied`` are those of the segments.
        symbols, merged = self.merge_all(runs(letters, starts[short], lengths[short]), lengths[short], keys[short], dropout, applied)
        if short.all():
            return symbols, merged
        long = [self.agenda(letters[s:s + n].tolist(), int(k), dropout) for s, n, k in zip(starts[~short], lengths[~short], keys[~short])]
        sizes, begin = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        sizes[short], sizes[~short] = merged, [len(x) for x in long]
        begin[short] = np.cumsum(merged) - merged
        begin[~short] = len(symbols) + np.cumsum(sizes[~short]) - sizes[~short]
        return runs(np.concatenate([symbols, *[np.array(x, np.int64) for x in long]]), begin, sizes), sizes

    def _skips_any(self, applied: list[tuple[np.ndarray, ...]], n_segments: int, at: np.ndarray, keys: np.ndarray, dropout: float) -> np.ndarray:
        """Whether each occurrence, of segment ``at`` and with its own key, skips one of the segment's merges."""
        if not applied:
            return np.zeros(len(at), bool)
        segments, merged, starts = (np.concatenate(x) for x in zip(*applied))
        order = np.argsort(segments, kind="stable")
        times = np.bincount(segments, minlength=n_segments)
        first, times = (np.cumsum(times) - times)[at], times[at]
        skipped = self.skipped(runs(merged[order], first, times), runs(starts[order], first, times), np.repeat(keys, times), dropout)
        return np.bincount(np.repeat(np.arange(len(at)), times)[skipped], minlength=len(at)) > 0

    def _with_bytes(self, ids: np.ndarray, owners: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the ids of their UTF-8 bytes."""
        odd = ids >= self.size
        if odd.any():
            characters, which = np.unique(ids[odd] - self.size, return_inverse=True)
            spelled = [chr(c).encode() for c in characters]
            lengths = np.ones(len(ids), np.int64)
            lengths[odd] = np.array([len(s) for s in spelled])[which]
            values = np.concatenate([np.arange(self.size), self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]])
            starts = ids.copy()
            starts[odd] = self.size + np.cumsum([0, *[len(s) for s in spelled]])[which]
            ids, owners = runs(values, starts, lengths), np.repeat(owners, lengths)
        return ids, np.bincount(owners, minlength=n_texts)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ids, without the space that encoding puts in front."""
        spelled = runs(self.piece_bytes, self.piece_starts[ids], self.piece_lengths[ids]).tobytes()
        ends = np.r_[0, np.cumsum(self.piece_lengths[ids])][np.r_[0, np.cumsum(counts)]]
        return [spelled[a + 1:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> Subwords:
    return Subwords(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default the 32,000 piece model in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _encoded(texts: pa.Array, model: bytes, dropout: float, seed: int) -> Iterator[tuple[list[str | None], np.ndarray, np.ndarray]]:
    """A few texts at a time, with their piece ids and the number of ids of each."""
    for start, stop in pieces(texts):
        part = texts[start:stop].to_pylist()
        yield part, *_loaded(model).encode(part, dropout, seed)


def _lists(ids: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(ids, pa.int32()))


def encode(text: str | Column, model: bytes, dropout: float = 0.1, seed: int = 17) -> Column:
    """Piece ids of a text as ``array<int>``, each candidate merge skipped with probability ``dropout``.

    Every occurrence of a word draws anew; equal texts have equal ids. Without
    dropout the ids are those of the model. Null and empty texts have no ids.
    """
    def of(texts: pa.Array) -> pa.Array:
        parts = [_lists(ids, counts) for _, ids, counts in _encoded(texts, model, dropout, seed)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return F.arrow_udf(of, "array<int>")(text)


def encode_checked(text: str | Column, model: bytes, dropout: float = 0.1, seed: int = 17) -> Column:
    """``encode`` and decode at once: a struct of ``piece_ids`` and ``lossless``,
    whether the ids decode to the text (to the empty one, for null).

    Decoding a column that ``encode`` made, in the same query, would encode
    every text a second time.
    """
    def of(texts: pa.Array) -> pa.Array:
        parts = []
        for part, ids, counts in _encoded(texts, model, dropout, seed):
            decoded = _loaded(model).decode(ids, counts)
            lossless = [found == (sent or "") for found, sent in zip(decoded, part)]
            parts.append(pa.StructArray.from_arrays([_lists(ids, counts), pa.array(lossless, pa.bool_())], ["piece_ids", "lossless"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("piece_ids", pa.list_(pa.int32())), ("lossless", pa.bool_())]))

    return F.arrow_udf(of, "struct<piece_ids: array<int>, lossless: boolean>")(text)


def decode(ids: str | Column, model: bytes) -> Column:
    """The text that was encoded; empty for null and for no ids."""
    def of(lists: pa.Array) -> pa.Array:
        subwords, parts = _loaded(model), []
        for start in range(0, len(lists), 1000):
            part = lists[start:start + 1000]
            counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            parts.append(pa.array(subwords.decode(part.flatten().to_numpy(zero_copy_only=False), counts), pa.string()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return F.arrow_udf(of, "string")(ids)
