"""Neighbours: recall against brute force, exact scores and order, odd vectors."""

from __future__ import annotations

import numpy as np

from fleetpulse.llm import neighbours
from fleetpulse.session import ship_package


def test_index_finds_every_code_within_the_radius():
    draw = np.random.default_rng(1)
    codes = draw.integers(0, 256, (3000, 8), dtype=np.uint8)
    index = neighbours.SubstringIndex(codes)
    for radius in (0, 7, 15, 20, 26, 64):
        for code in codes[:10]:
            near = np.flatnonzero(np.bitwise_count(codes ^ code).sum(axis=1) <= radius)
            assert index.within(code, radius).tolist() == near.tolist()


def test_ranking_equals_a_full_sort_of_scores_summed_row_by_row():
    draw = np.random.default_rng(3)
    values = draw.normal(size=(2000, 64))
    values[500:900] = values[draw.integers(0, 500, 400)]  # equal vectors tie
    values[900:1000] = values[:100] * (1 + 2e-16)  # and these differ in their last bits
    ids, longest = draw.permutation(2000), np.linalg.norm(values, axis=1).max()
    for vector in (*values[:50], *draw.normal(size=(20, 64)) * 1e150, np.zeros(64)):
        for n in (0, 1, 19, 20, 21, 2000):
            scores = (values[:n] * vector).sum(axis=1)
            best = np.lexsort((ids[:n], -scores))[:20]
            found, score = neighbours.ranked(values[:n], ids[:n], vector, 20, longest)
            assert found.tolist() == ids[:n][best].tolist() and score.tolist() == scores[best].tolist()


def test_recall_scores_and_odd_vectors(spark):
    ship_package(spark)
    draw = np.random.default_rng(2)
    values = draw.normal(size=(3000, 24)) * draw.uniform(0.5, 2, size=(3000, 1))
    values[1000:1400] = values[1000]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(values.astype(np.float32))]
    odd = [(3000, None), (3020, []), (3040, [0.0] * 24), (3060, [None] * 24), (3080, [float("nan")] * 24), (3100, [float("inf")] + [1.0] * 23),
           (3120, [1.0, 2.0]), (None, rows[0][1]), rows[40]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=20, block=1000).collect()
    exact = np.array([v for _, v in rows], np.float64)
    hits = 0
    for query in range(0, 3000, 20):
        mine = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        scores = exact @ exact[query]
        assert [r["rank"] for r in mine] == list(range(1, 21)) and query not in {r["vec_id"] for r in mine}
        assert np.allclose([r["score"] for r in mine], scores[[r["vec_id"] for r in mine]], rtol=1e-12)
        assert mine == sorted(mine, key=lambda r: (-r["score"], r["vec_id"]))
        best = np.sort(np.delete(scores, query))[-20]
        hits += sum(r["score"] >= best - 1e-12 for r in mine)
    assert hits / (150 * 20) >= 0.95 and len(found) == 150 * 20


def test_small_and_empty_tables(spark):
    ship_package(spark)
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    assert [r["vec_id"] for r in neighbours.nearest(table, table.where("vec_id = 0")).orderBy("rank").collect()] == [1, 2, 3]
    assert neighbours.nearest(table.limit(0), table).collect() == []
