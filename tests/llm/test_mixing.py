"""Mixing: targets against resharing step by step, and how close the mix comes."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from fleetpulse.llm import mixing


def reshared(sizes: dict, weights: tuple, share: float, limit: float) -> dict:
    """Share out by weight, cap, and share the excess among the others, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, left, free = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total >= limit * sizes[s]}
        if not full:
            return targets | {s: left * weight[s] / total for s in free}
        for s in full:
            targets[s] = limit * sizes[s]
            left -= targets[s]
        free -= full
    return targets


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, "word " * (i * 7919 % 97), "abc"[i % 3] if i % 10 < 6 else "hot", 1) for i in range(3000)]
    rows += [(9000 + i, "same text", None, 2) for i in range(50)] + [(1, "word " * 5, "b", 1)] * 3 + [(None, None, "only null", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_mix_meets_its_targets(documents):
    rows = mixing.mix(documents).collect()
    assert len(rows) == documents.count()
    sizes, taken = Counter(), defaultdict(int)
    for r in rows:
        assert r["size"] == len((r["text"] or "").split()) and 0 <= r["copies"] <= 2
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
    targets = reshared(dict(sizes), (5, 2, 1), 1.5, 2.0)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.02, abs=100)


def test_the_mix_is_the_same_again_and_keeps_columns(documents):
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    first, second = Counter(mixed.collect()), Counter(mixing.mixed_documents(documents.repartition(7)).collect())
    assert first == second


def test_empty_table(documents):
    assert mixing.mix(documents.limit(0)).collect() == []
