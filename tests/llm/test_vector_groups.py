"""Vector groups: links and components equal brute force, odd vectors link with nothing."""

from __future__ import annotations

import numpy as np
import pytest

from fleetpulse.llm import vector_groups
from fleetpulse.session import ship_package


def expected(ids: list[int], values: np.ndarray, threshold: float) -> tuple[dict, dict]:
    """Number of links and smallest connected id, from all pairs."""
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    linked = unit @ unit.T >= threshold
    names = np.array(ids)
    while True:
        lower = np.where(linked, names, max(ids)).min(axis=1)
        if (lower == names).all():
            return dict(zip(ids, (linked.sum(axis=1) - 1).tolist())), dict(zip(ids, names.tolist()))
        names = lower


def clustered(seed: int, loose: float, dims: int = 24) -> np.ndarray:
    """Lone vectors, tight groups, exact copies, and a group whose cosines lie around the threshold."""
    draw = np.random.default_rng(seed)
    lone, centres = draw.normal(size=(300, dims)), draw.normal(size=(4, dims))
    near = lambda centre, n, width: centre + width * np.linalg.norm(centre) / dims ** 0.5 * draw.normal(size=(n, dims))
    values = np.concatenate([lone, near(centres[0], 150, 0.05), near(centres[1], 60, 0.02), np.tile(centres[2], (50, 1)), near(centres[3], 90, loose)])
    return (values * draw.uniform(0.1, 9, (len(values), 1))).astype(np.float32)[draw.permutation(len(values))]


@pytest.mark.parametrize("loose", [0.25, 0.33, 0.45])
def test_one_cell_finds_every_link(spark, loose):
    ship_package(spark)
    values = clustered(1, loose)
    table = spark.createDataFrame([(i * 3, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<float>").repartition(3)
    rows = vector_groups.group_vectors(table, occupancy=10_000).collect()
    links, names = expected([i * 3 for i in range(len(values))], values.astype(np.float64), 0.9)
    assert {r["vec_id"]: r["n_links"] for r in rows} == links and {r["vec_id"]: r["component_id"] for r in rows} == names
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows) and len(rows) == len(values)


def test_many_cells_in_parts(spark, monkeypatch):
    """A small limit splits full cells; nothing counts twice, and few links are missed."""
    ship_package(spark)
    monkeypatch.setattr(vector_groups, "STORED", 20)
    values = clustered(2, 0.33)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<float>").repartition(5)
    rows = vector_groups.group_vectors(table, occupancy=20).collect()
    links, names = expected(list(range(len(values))), values.astype(np.float64), 0.9)
    assert all(r["n_links"] <= links[r["vec_id"]] for r in rows)
    assert sum(r["n_links"] for r in rows) >= 0.95 * sum(links.values())
    assert np.mean([r["component_id"] == names[r["vec_id"]] for r in rows]) > 0.97


def test_cells_are_visited_in_order_of_distance():
    draw = np.random.default_rng(3)
    grid = vector_groups.Grid((draw.normal(size=(5, 3)), draw.normal(size=(7, 3))), slack=2.5)
    vectors = draw.normal(size=(40, 6))
    who, cells = grid.visits(vectors)
    for i, vector in enumerate(vectors):
        apart = np.add.outer(((vector[:3] - grid.halves[0]) ** 2).sum(axis=1), ((vector[3:] - grid.halves[1]) ** 2).sum(axis=1)).ravel()
        mine = cells[who == i]
        assert mine[0] == grid.cells(vectors)[i] and sorted(mine) == np.flatnonzero(apart <= apart.min() + 2.5).tolist()
        assert (np.diff(apart[mine]) >= -1e-12).all()


def test_odd_and_empty_tables(spark):
    ship_package(spark)
    odd = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [1.0, 2.0, 3.0]),
           (8, [1e200, 0.0]), (9, [1e-200, 0.0]), (9, [0.0, 1.0]), (None, [0.0, 2.0]), (None, [-1.0, -1.0])]
    table = spark.createDataFrame([(*r, "x") for r in odd], "vec_id long, embedding array<double>, n_links string")
    rows = sorted((tuple(r) for r in vector_groups.group_vectors(table).collect()), key=str)
    lone = [(i, 0, i, True) for i in range(1, 8)]
    assert rows == sorted([*lone, (8, 1, 8, True), (9, 1, 8, False), (9, 1, 9, True), (None, 1, 9, False), (None, 0, None, True)], key=str)
    assert vector_groups.group_vectors(table.limit(0)).collect() == []
