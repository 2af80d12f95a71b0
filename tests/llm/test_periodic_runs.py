"""Periodic runs: equal to trying every period, on random and odd texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from fleetpulse.llm import periodic_runs
from fleetpulse.llm.words import split_words
from fleetpulse.session import ship_package


def every_run(words: list[str], least_length: int = 6, least_periods: int = 4) -> list[tuple[int, int, int]]:
    """Try all periods in order; a stretch that a smaller period explains is no run of its own."""
    found = []
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(s <= start and start + length <= s + n for s, n, p in found if period % p == 0)
            if end > start and length >= max(least_length, least_periods * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def random_texts(seed: int, count: int) -> list[str]:
    draw, texts = np.random.default_rng(seed), []
    for _ in range(count):
        words: list[str] = []
        for _ in range(draw.integers(0, 6)):
            part = [str(w) for w in draw.integers(0, draw.integers(1, 5), draw.integers(1, 9))]
            words += part * int(draw.integers(1, 7)) + part[:draw.integers(0, len(part) + 1)]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_trying_every_period(seed):
    texts = random_texts(seed, 150)
    words = split_words(pa.array(texts))
    begin, length, period = periodic_runs.find_runs(words)
    of = words.owners[begin] if len(begin) else begin
    for i, text in enumerate(texts):
        mine = list(zip((begin[of == i] - words.offsets[i]).tolist(), length[of == i].tolist(), period[of == i].tolist()))
        assert mine == every_run(text.split()), text


def test_tree_answers_range_queries():
    draw = np.random.default_rng(0)
    values = draw.integers(0, 40, 200)
    tree = periodic_runs.WaveletTree(values)
    low = draw.integers(0, 200, 300)
    high = np.minimum(200, low + draw.integers(1, 50, 300))
    limits, rank = draw.integers(0, 41, 300), draw.integers(0, 10 ** 6, 300) % (high - low)
    assert tree.below(low, high, limits).tolist() == [(values[a:b] < v).sum() for a, b, v in zip(low, high, limits)]
    assert tree.smallest(low, high, rank).tolist() == [np.sort(values[a:b])[r] for a, b, r in zip(low, high, rank)]


def test_odd_texts_and_collapsing(spark):
    ship_package(spark)
    texts = [None, "", " \t\n", "one", "a " * 5, "a " * 6, "a " * 5000, "x " + "a b c " * 4 + "d", "a\tb\n" * 3 + "a b", "é ü " * 9, "aaaaaaaaaa"]
    texts += random_texts(9, 40) + ["w " * 3 + "x y " * 2000 + "z"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in rows.select("text", periodic_runs.collapse_runs("text").alias("found")).collect():
        words = (row["text"] or "").split()
        runs = [tuple(r) for r in row["found"]["runs"]]
        if len(words) < 1000:
            assert runs == every_run(words)
        else:
            assert len(runs) == 1
        assert row["found"]["collapsed"] == collapsed(words, runs)
    assert rows.limit(0).select(periodic_runs.collapse_runs("text")).collect() == []


def test_digests_of_no_runs(spark):
    from fleetpulse.llm import queries
    row = queries.periodic_runs(spark.createDataFrame([(1, None)], "doc_id long, text string")).first()
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert tuple(row) == (1, 0, None, None, None, None, empty, empty)
