"""Lexical search: equal to scoring every document, for any shards, passes and odd texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from fleetpulse.llm import lexical_search
from fleetpulse.session import ship_package

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def scored(documents: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(i, Counter(terms(text)), len(terms(text))) for i, text in documents]
    n_documents, n_all = sum(n > 0 for _, _, n in held), sum(n for _, _, n in held)
    holders = Counter(t for _, counts, _ in held for t in counts)
    rows = []
    for item, text in items:
        found = []
        for i, counts, n in held:
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * (25 + 75 * n * n_documents // n_all))) for t in terms(text) if counts[t])
            if score > 0 and i is not None:
                found.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows)


def corpus(seed: int, count: int) -> list[tuple[int, str]]:
    """Words with very unequal frequencies, in topics, with copies."""
    draw = np.random.default_rng(seed)
    texts = []
    for i in range(count):
        topic = draw.integers(0, 12)
        words = np.r_[draw.zipf(1.3, draw.integers(1, 60)) % 300, topic * 40 + draw.integers(0, 40, draw.integers(0, 30)) + 1000]
        texts.append(" ".join(f"w{w}" for w in draw.permutation(words)))
    return [(i, t) for i, t in enumerate(texts + texts[:50])]


def test_results_equal_scoring_every_document(spark, monkeypatch):
    ship_package(spark)
    monkeypatch.setattr(lexical_search, "SHARD", 200)
    monkeypatch.setattr(lexical_search, "PASS", 10)
    documents = corpus(1, 900)
    items = [(i, " ".join(text.split()[:12])) for i, text in documents[::37]]
    found = lexical_search.search(spark.createDataFrame(documents, "doc_id long, text string").repartition(4),
                                  spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert sorted(tuple(r) for r in found.collect()) == scored(documents, items, 10)


def test_blocks_are_skipped_but_no_result_is_lost():
    draw = np.random.default_rng(5)
    sizes = draw.integers(1, 20, 3000)
    sets = [np.sort(draw.choice(np.arange(100) if i % 2 else np.arange(80, 200), n, replace=False)) for i, n in enumerate(sizes)]
    terms, weights = np.concatenate(sets), draw.integers(1, 1000, sizes.sum())
    shard = lexical_search.Shard(np.arange(3000), sizes, terms, weights, 200)
    dense = np.zeros((3000, 200), np.int64)
    dense[np.repeat(np.arange(3000), sizes), terms] = weights
    for _ in range(50):
        query = draw.choice(200, 8, replace=False)
        times = draw.integers(1, 3, 8)
        scores = dense[:, query] @ times
        best = np.lexsort((np.arange(3000), -scores))[:10]
        ids, found = shard.search(query, times, 10, 1)
        assert ids.tolist() == best.tolist() and found.tolist() == scores[best].tolist()


def test_folding_keeps_slices_and_nulls():
    texts = pa.array(["A-b", None, "Éa_Z9", "", "x\x7fy{z}"])
    assert lexical_search.fold(texts[1:]).to_pylist() == [None, "Éa z9", "", "x y z "]


def test_odd_and_empty_tables(spark):
    ship_package(spark)
    documents = [(1, "Alpha beta"), (2, None), (3, ""), (4, "ALPHA, beta!"), (None, "alpha"), (5, "日本 alpha " * 300), (6, "other words"), (7, "more")]
    items = [(1, "alpha Beta beta"), (2, None), (3, "  "), (4, "nowhere"), (1, "alpha Beta beta"), (None, "日本")]
    table = spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, score string")
    wanted = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int")
    found = [tuple(r) for r in lexical_search.search(table, wanted, k=10).collect()]
    assert sorted(r for r in found if r[0]) == scored(documents, items[:4], 10) and [r[2] for r in found if r[0] is None] == [5]
    assert lexical_search.search(table.limit(0), wanted).collect() == [] and lexical_search.search(table, wanted.limit(0)).collect() == []
