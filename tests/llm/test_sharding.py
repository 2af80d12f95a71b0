"""Sharding: groups stay whole, shards fill evenly, slots have no gaps."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from fleetpulse.llm import sharding
from fleetpulse.session import ship_package


def plain_best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Look at every open shard for each size."""
    rooms, placed = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fitting = [(room, s) for s, room in enumerate(rooms) if room >= sizes[i]]
        if not fitting:
            rooms.append(capacity)
            fitting = [(capacity, len(rooms) - 1)]
        shard = min(fitting)[1]
        rooms[shard] -= sizes[i]
        placed[i] = shard
    return [placed[i] for i in range(len(sizes))]


def packed(sizes: list[int], capacity: int, shards: int) -> list[int]:
    """The shard of each size, from the packing of equal ones together."""
    groups = sorted(Counter(sizes).items(), reverse=True)
    steps = sharding.best_fit_decreasing(*zip(*groups), capacity, shards)
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    placed = [shard for shard, taken in steps for _ in range(taken)]
    return [shard for _, shard in sorted(zip(order, placed, strict=True))]


def test_packing_equal_sizes_together_is_packing_them_one_by_one():
    draw = random.Random(2)
    for most in (5, 50, 60):
        for _ in range(20):
            sizes = [draw.randint(1, most) for _ in range(200)]
            assert packed(sizes, 60, 1000) == plain_best_fit(sizes, 60)


def test_shards(spark):
    ship_package(spark)
    rows = [(i, "x" * (i * 31 % 400), 1) for i in range(4000)] + [(10_000 + i, "a copied text" * 5, 2) for i in range(700)]
    rows += [(20_000, None, 3), (None, "", 3), (5, "x" * 155, 1), (30_000, "é" * 4000, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    placed = sharding.shard_documents(documents, shards=8, part_rows=1000).collect()
    assert len(placed) == len(rows)
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in placed:
        assert r["size"] == len((r["text"] or "").encode()) + 8
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[r["text"] or ""].add(r["shard"])
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_a_group_above_a_fair_share_gets_a_shard_of_its_own():
    sizes = [1000] + [10] * 70
    placed = packed(sizes, sharding.fair_capacity([1000, 10], [1, 70], 8), 8)
    assert placed.count(placed[0]) == 1 and max(placed.count(s) for s in set(placed[1:])) == 10


def test_empty_table(spark):
    ship_package(spark)
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string"), 4).collect() == []
