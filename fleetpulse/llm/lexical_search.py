"""Rank documents for queries by the words they share, exactly.

Documents are dealt out in shards. In each, every term has a posting list, cut
into blocks of similar documents. A block's summary holds, for each term, the
largest weight that any of its documents gives it; so the summary's score for a
query is a bound that no document of the block exceeds. A query walks the lists
of its terms, heaviest first, and skips a block only if the bound is below the
score of the last document that still makes the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.words import Words, pieces, runs, split_words
from fleetpulse.session import materialize

#: Documents in a shard, and about how many in a block.
SHARD, BLOCK = 8192, 32
#: Queries that one pass over the documents answers.
PASS = 1000
#: A-Z become lower-case; ASCII characters other than letters and digits become spaces.
FOLDED = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def fold(texts: pa.Array) -> pa.Array:
    """The texts with only letters, digits, non-ASCII characters and spaces left."""
    validity, offsets, data = texts.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(FOLDED)) if data else data
    return pa.Array.from_buffers(texts.type, len(texts), [validity, offsets, data], offset=texts.offset)


def _known(words: Words, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and number of occurrences, for each text's terms that are in the vocabulary."""
    ids = pc.fill_null(pc.index_in(words.vocabulary, vocabulary), -1).to_numpy(zero_copy_only=False)[words.ids]
    known = ids >= 0
    keys, times = np.unique(words.owners[known] << 32 | ids[known], return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def _vectors(batches: Iterator[pa.RecordBatch], vocabulary: pa.Array) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and how often it holds each of the vocabulary's."""
    for batch in batches:
        texts = fold(batch["text"])
        for start, stop in pieces(texts):
            words = split_words(texts[start:stop])
            of, terms, times = _known(words, vocabulary)
            offsets = pa.array(np.searchsorted(of, np.arange(stop - start + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"][start:stop], pa.array(words.counts), *lists], ["doc_id", "n", "terms", "times"])


class Shard:
    """Documents as sparse vectors of term weights, and a blocked posting list for each term."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int) -> None:
        self.ids, self.sizes, self.terms, self.weights = ids, sizes, terms, weights
        self.starts = np.cumsum(sizes) - sizes
        order = np.argsort(terms, kind="stable")
        self.posted = np.repeat(np.arange(len(ids)), sizes)[order]
        self.lists = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.largest = np.zeros(n_terms, np.int64)
        used = np.flatnonzero(np.diff(self.lists))
        if len(used):
            self.largest[used] = np.maximum.reduceat(weights[order], self.lists[used])
        # Random projections keep the angles between documents, which tell similar ones.
        signs = np.random.default_rng(7).choice(np.array([-1.0, 1.0], np.float32), (16, n_terms))
        of = np.repeat(np.arange(len(ids)), sizes)
        sketch = np.stack([np.bincount(of, weights * sign[terms], len(ids)) for sign in signs], axis=1)
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        self.blocked: dict[int, tuple] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents by block and the number of each block; the summaries' terms, weights and starts.

        Some documents of the list lead a block each, and the others join the
        leader they resemble most.
        """
        if term not in self.blocked:
            documents = self.posted[self.lists[term]:self.lists[term + 1]]
            leaders = documents[::BLOCK]
            block = (self.sketch[documents] @ self.sketch[leaders].T).argmax(axis=1)
            sizes = self.sizes[documents]
            keys = np.repeat(block, sizes) << 32 | runs(self.terms, self.starts[documents], sizes)
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            summary = np.maximum.reduceat(runs(self.weights, self.starts[documents], sizes)[order], first)
            used, numbered = np.unique(block, return_inverse=True)
            self.blocked[term] = documents, numbered, keys[first] & 0xFFFFFFFF, summary, np.searchsorted(keys[first] >> 32, used)
        return self.blocked[term]

    def search(self, terms: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` documents that score at least ``least``, ties by id."""
        gains = times * self.largest[terms]
        order = np.argsort(-gains, kind="stable")
        # What a document can score that holds none of the terms before.
        ahead = np.cumsum(gains[order][::-1])[::-1]
        wanted = np.zeros(len(self.largest), np.int64)
        wanted[terms] = times
        seen = np.zeros(len(self.ids), bool)
        found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for term, bound in zip(terms[order], ahead):
            if bound < least:
                break
            documents, block, summary_terms, summary, starts = self.blocks(int(term))
            bounds = np.add.reduceat(wanted[summary_terms] * summary, starts)
            documents = documents[(bounds >= least)[block]]
            documents = documents[~seen[documents]]
            if not len(documents):
                continue
            seen[documents] = True
            sizes = self.sizes[documents]
            products = wanted[runs(self.terms, self.starts[documents], sizes)] * runs(self.weights, self.starts[documents], sizes)
            found, scores = np.r_[found, documents], np.r_[scores, np.add.reduceat(products, np.cumsum(sizes) - sizes)]
            best = np.lexsort((self.ids[found], -scores))[:k]
            found, scores = found[best], scores[best]
            if len(scores) == k:
                least = max(least, int(scores[-1]))
        return self.ids[found[scores >= least]], scores[scores >= least]


def _search(batches: Iterator[pa.RecordBatch], queries: list[tuple[np.ndarray, np.ndarray]], least: np.ndarray, k: int,
            rarity: np.ndarray, n_documents: int, n_all: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each shard for each query."""
    def answers(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(waiting).combine_chunks()
        ids, n, terms, times = (rows[c].chunk(0) for c in ("doc_id", "n", "terms", "times"))
        sizes = terms.value_lengths().to_numpy().astype(np.int64)
        terms, times = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        length = 25 + 75 * n.to_numpy() * n_documents // n_all
        weights = rarity[terms] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, sizes)))
        shard = Shard(ids.to_numpy(), sizes, terms, weights, len(rarity))
        found = [shard.search(*query, k, int(score)) for query, score in zip(queries, least)]
        of = np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])
        return pa.RecordBatch.from_arrays([pa.array(of, pa.int64()), *(pa.array(np.concatenate([f[i] for f in found]), pa.int64()) for i in (0, 1))],
                                          ["query", "doc_id", "score"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting += [batch] if batch.num_rows else []
        if sum(b.num_rows for b in waiting) >= SHARD:
            yield answers(waiting)
            waiting = []
    if waiting:
        yield answers(waiting)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _one_pass(documents: DataFrame, items: pa.Table, item_type: str, k: int) -> DataFrame:
    words = split_words(fold(items["text"].combine_chunks().cast(pa.string())))
    of, terms, times = _known(words, words.vocabulary)
    cuts = np.searchsorted(of, np.arange(1, len(items)))
    queries = list(zip(np.split(terms, cuts), np.split(times, cuts)))
    vocabulary, n_terms = words.vocabulary, max(1, len(words.vocabulary))
    vectors = materialize(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _vectors(batches, vocabulary), "doc_id bigint, n bigint, terms array<int>, times array<int>"))

    n_documents, n_all = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(n_terms, np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[row["term"]] = row["count"]
    rarity = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(h) + 1))) for h in holders], np.int64)

    def search(rows: DataFrame, least: np.ndarray) -> DataFrame:
        return _ranked(rows.mapInArrow(lambda batches: _search(batches, queries, least, k, rarity, n_documents, max(1, n_all)),
                                       "query bigint, doc_id bigint, score bigint"), k)

    candidates = vectors.where("doc_id is not null and size(terms) > 0")
    least = np.ones(len(queries), np.int64)
    shards = max(1, -(-n_documents // SHARD))
    if shards > 1:  # the k-th best score in one shard's worth of documents is a bound for all
        some = candidates.where(F.pmod(F.xxhash64("doc_id"), F.lit(shards)) == 0).coalesce(1)
        for row in search(some, least).where(F.col("rank") == k).collect():
            least[row["query"]] = row["score"]
    ids = documents.sparkSession.createDataFrame(
        [(i, item) for i, item in enumerate(items["item_id"].to_pylist())], f"query bigint, item_id {item_type}")
    return search(candidates.coalesce(shards), least).join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Terms are runs of letters, digits and non-ASCII characters, with
    A-Z lower-cased. A term counts the more the rarer it is among documents,
    the more often the document holds it, and the shorter the document is.
    Scores are integers, so reruns and other machines rank alike; equal scores
    rank by ``doc_id``.

    Null and empty texts match nothing; items without a match have no rows.
    Documents without an id count for the statistics but are never returned.
    Items that repeat an id and text count once. Each pass over the documents
    answers about ``PASS`` items, which the driver holds with their terms.
    """
    items = items.select("item_id", "text").distinct()
    passes = max(1, -(-items.count() // PASS))
    mine: Column = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    parts = [_one_pass(documents, items.where(mine == i).toArrow(), items.schema["item_id"].dataType.simpleString(), k) for i in range(passes)]
    return reduce(DataFrame.unionByName, parts)
