"""Remove passages that repeat, word for word, in documents with smaller ids.

A repeat of 50 words holds, wherever it starts, one of the blocks of 25 words
that its first document is cut into. So these blocks are indexed, every window
of 25 words is looked up among them, and each hit is extended over the windows
of 50 words around it; overlapping ones that repeat join into maximal repeats.

Windows travel as packed hashes, a few bytes each, and only their hashes meet:
no pairs of documents are formed, however many share a passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.words import Words, hash_strings, pieces, split_words, window_hashes, window_starts

#: Windows packed at a time.
PACKED = 500_000
#: Hashes are dealt over a bucket for so many bytes of text, so that each one's index takes some tens of megabytes; and over
#: 64 buckets, or the session's shuffle partitions, at least.
BUCKET_BYTES, LEAST_BUCKETS = 256 << 20, 64

PACKETS = "bucket int, looked_up boolean, docs binary, counts binary, hashes binary"
HITS = "doc_id bigint, hashes binary"


def _hits(docs: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """One row for each run of equal documents, with its hashes packed."""
    starts = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]]) if len(docs) else np.empty(0, np.int64)
    ends = (np.r_[starts, len(docs)] * hashes.itemsize).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(hashes))])
    return pa.RecordBatch.from_arrays([pa.array(docs[starts], pa.int64()), packed], ["doc_id", "hashes"])


def _extremes(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different hash with its smallest and largest document."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    first = np.r_[True, hashes[1:] != hashes[:-1]] if len(hashes) else np.empty(0, bool)
    last = np.r_[first[1:], True] if len(hashes) else first
    return hashes[first], docs[first], docs[last]


def _pack(windows: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], buckets: int, kind: str) -> Iterator[pa.RecordBatch]:
    """Packets for each bucket from (documents, hashes, whether indexed).

    ``kind`` is the type that hashes are stored in; the bucket follows from
    their upper half.
    """
    def row(bucket: int, looked_up: bool, docs: np.ndarray, hashes: np.ndarray) -> dict:
        starts = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
        return {"bucket": bucket, "looked_up": looked_up, "docs": docs[starts].tobytes(),
                "counts": np.diff(np.r_[starts, len(docs)]).astype(np.int32).tobytes(), "hashes": hashes.astype(kind).tobytes()}

    def packets(parts: list) -> pa.RecordBatch:
        docs, hashes, indexed = (np.concatenate(x) for x in zip(*parts))
        bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.uint32)
        order = np.argsort(bucket, kind="stable")
        docs, hashes, indexed = docs[order], hashes[order], indexed[order]
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = []
        for b in np.flatnonzero(np.diff(ends)):
            part = slice(ends[b], ends[b + 1])
            rows.append(row(int(b), True, docs[part], hashes[part]))
            if indexed[part].any():  # for the index, a hash needs two documents at most
                kept, low, high = _extremes(hashes[part][indexed[part]], docs[part][indexed[part]])
                two = low != high
                rows.append(row(int(b), False, np.r_[low, high[two]], np.r_[kept, kept[two]]))
        return pa.RecordBatch.from_pylist(rows, pa.schema([("bucket", pa.int32()), ("looked_up", pa.bool_()),
                                                           *((c, pa.binary()) for c in ("docs", "counts", "hashes"))]))

    parts, waiting = [], 0
    for part in windows:
        parts.append(part)
        waiting += len(part[0])
        if waiting >= PACKED:
            yield packets(parts)
            parts, waiting = [], 0
    if waiting:
        yield packets(parts)


def _meet(batches: Iterator[pa.RecordBatch], kind: str, earlier: bool) -> Iterator[pa.RecordBatch]:
    """Look up the windows of each bucket in its index.

    With ``earlier``, a window is a hit if a document with a smaller id is
    indexed for it. Otherwise any other document will do, and an indexed
    document that another one hit learns of it too. Memory holds one bucket's
    index and one packet at a time.
    """
    index: list | tuple = []
    bucket = None
    met = np.empty(0, bool)

    def told() -> Iterator[pa.RecordBatch]:
        if not earlier and isinstance(index, tuple) and met.any():
            order = np.argsort(index[1][met], kind="stable")
            yield _hits(index[1][met][order], index[0][met][order])

    for batch in batches:
        for packet in range(batch.num_rows):
            if batch["bucket"][packet].as_py() != bucket:
                yield from told()
                bucket, index, met = batch["bucket"][packet].as_py(), [], np.empty(0, bool)
            runs, counts, hashes = (np.frombuffer(batch[c][packet].as_buffer(), t) for c, t in (("docs", np.int64), ("counts", np.int32), ("hashes", kind)))
            docs = np.repeat(runs, counts)
            if not batch["looked_up"][packet].as_py():
                index.append((hashes, docs))
                continue
            if isinstance(index, list):
                if not index:
                    continue
                index = _extremes(*(np.concatenate(x) for x in zip(*index)))
                met = np.zeros(len(index[0]), bool)
            known, low, high = index
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[at] == hashes
            if earlier:
                hit &= low[at] < docs
            else:
                hit &= (low[at] != docs) | (high[at] != docs)
                met[at[hit & (low[at] == high[at])]] = True
            if hit.any():
                yield _hits(docs[hit], hashes[hit])
    yield from told()


def _hashed(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = split_words(texts)
    return words, hash_strings(words.vocabulary)[words.ids]


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All windows of half the length; every document's consecutive blocks are indexed."""
    half = length // 2
    for batch in batches:
        for start, stop in pieces(batch["text"]):
            words, hashed = _hashed(batch["text"][start:stop])
            owners = words.owners
            at = window_starts(words.offsets, half)
            at = at[words.counts[owners[at]] >= length]
            if len(at):
                ids = batch["doc_id"].to_numpy(zero_copy_only=False)[start:stop]
                yield ids[owners[at]], window_hashes(hashed, half)[at], (at - words.offsets[owners[at]]) % half == 0


def _own_hits(hits: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's number and the hash, for each packed hash in a list per text."""
    found = [np.frombuffer(b"".join(h or ()), kind) for h in hits.to_pylist()]
    return np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate([*found, np.empty(0, kind)])


def _marked(words: Words, windows: np.ndarray, at: np.ndarray, hits: pa.Array, kind: str) -> np.ndarray:
    """Starts among ``at`` whose window is one of the hits of its own text."""
    of, hashes = _own_hits(hits, kind)
    mix = np.uint64(0x9E3779B97F4A7C15)
    mine = windows[at].astype(kind).astype(np.uint64) * mix ^ words.owners[at].astype(np.uint64) * ~mix
    return at[np.isin(mine, hashes.astype(np.uint64) * mix ^ of.astype(np.uint64) * ~mix)]


def _covered(n: int, starts: np.ndarray, before: int, after: int) -> np.ndarray:
    """True from ``before`` places before each start to ``after`` places behind it."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.maximum(starts - before, 0), 1)
    np.add.at(change, np.minimum(starts + after, n), -1)
    return np.cumsum(change[:-1]) > 0


def _extended(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The full windows that hold a hit of half the length."""
    half = length // 2
    for batch in batches:
        for start, stop in pieces(batch["text"]):
            words, hashed = _hashed(batch["text"][start:stop])
            hit = _marked(words, window_hashes(hashed, half), window_starts(words.offsets, half), batch["_hits"][start:stop], "u4")
            at = window_starts(words.offsets, length)
            at = at[_covered(len(hashed), hit, length - half, 1)[at]]
            if len(at):
                ids = batch["doc_id"].to_numpy(zero_copy_only=False)[start:stop]
                yield ids[words.owners[at]], window_hashes(hashed, length)[at], np.ones(len(at), bool)


def _cut(texts: pa.Array, hits: pa.Array, length: int) -> pa.Array:
    """Word counts, and the words outside repeats joined by spaces."""
    parts = []
    for start, stop in pieces(texts):
        words, hashed = _hashed(texts[start:stop])
        repeated = _marked(words, window_hashes(hashed, length), window_starts(words.offsets, length), hits[start:stop], "u8")
        kept = ~_covered(len(hashed), repeated, 0, length)
        left = np.bincount(words.owners[kept], minlength=stop - start)
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(left)], pa.int32()), words.vocabulary.take(pa.array(words.ids[kept])))
        parts.append(pa.StructArray.from_arrays([pa.array(words.counts), pa.array(words.counts - left), pc.binary_join(lists, " ")],
                                                ["n_words", "n_removed", "kept"]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


def _matches(windows: DataFrame, pack: Callable, kind: str, earlier: bool, length: int, n_bytes: int) -> DataFrame:
    """Per document, the packed hashes of its windows that others share."""
    buckets = max(LEAST_BUCKETS, int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_bytes // BUCKET_BYTES))
    packets = windows.mapInArrow(lambda batches: _pack(pack(batches, length), buckets, kind), PACKETS)
    # Bucket n is partition n, and in it the index comes before what is looked up.
    dealt = packets.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket", "looked_up")
    return (dealt.mapInArrow(partial(_meet, kind=kind, earlier=earlier), HITS)
            .groupBy("doc_id").agg(F.collect_list("hashes").alias("_hits")))


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word covered by ``length`` consecutive words that also
    stand in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by
    single spaces; these replace columns of the same names, as do working
    columns whose names start with ``_``. Windows are judged on the input, not
    on what is left. Null and empty texts have no words. Rows that repeat an id
    are no copies of each other, and a row without an id neither loses words
    nor makes others lose any. ``length`` must be even.
    """
    documents = documents.drop("n_words", "n_removed", "kept", "_hits")
    named = documents.where("doc_id is not null")
    n_bytes = named.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shared = _matches(named.select("doc_id", "text"), _blocks, "u4", False, length, n_bytes)
    # Both joins deal out the same columns by id, so the texts are shuffled once.
    repeated = _matches(named.join(shared, "doc_id"), _extended, "u8", True, length, n_bytes)
    unnamed = documents.where("doc_id is null").withColumn("_hits", F.lit(None).cast("array<binary>"))
    cut = F.arrow_udf(lambda text, hits: _cut(text, hits, length), "struct<n_words: bigint, n_removed: bigint, kept: string>")
    return (named.join(repeated, "doc_id", "left").unionByName(unnamed)
            .withColumn("_cut", cut("text", "_hits")).select(*documents.columns, "_cut.*"))
