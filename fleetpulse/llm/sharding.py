"""Pack documents into shards of nearly equal bytes, keeping groups whole.

Best-fit decreasing: the groups, largest first, each go to the shard with the
least room that still holds them; a balanced search tree finds that shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.numbering import number_rows
from fleetpulse.session import materialize


@dataclass
class _Node:
    key: tuple[int, int]
    rank: float
    left: _Node | None = None
    right: _Node | None = None


class RoomTree:
    """Shards by room, in a search tree that random ranks keep balanced."""

    def __init__(self) -> None:
        self.root: _Node | None = None
        self.random = Random(0)

    def _split(self, node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
        """Keys below ``key``, and the others."""
        if node is None:
            return None, None
        if node.key < key:
            node.right, rest = self._split(node.right, key)
            return node, rest
        rest, node.left = self._split(node.left, key)
        return rest, node

    def _join(self, low: _Node | None, high: _Node | None) -> _Node | None:
        if low is None or high is None:
            return low or high
        if low.rank > high.rank:
            low.right = self._join(low.right, high)
            return low
        high.left = self._join(low, high.left)
        return high

    def add(self, room: int, shard: int) -> None:
        low, high = self._split(self.root, (room, shard))
        self.root = self._join(self._join(low, _Node((room, shard), self.random.random())), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least ``size``."""
        node, best = self.root, None
        while node:
            node, best = (node.left, node.key) if node.key >= (size, -1) else (node.right, best)
        if best:
            self._remove(best)
        return best

    def take_roomiest(self) -> tuple[int, int]:
        node = self.root
        while node.right:
            node = node.right
        self._remove(node.key)
        return node.key

    def _remove(self, key: tuple[int, int]) -> None:
        low, rest = self._split(self.root, key)
        _, high = self._split(rest, (key[0], key[1] + 1))
        self.root = self._join(low, high)


def fair_capacity(sizes: Sequence[int], counts: Sequence[int], shards: int) -> int:
    """The capacity at which ``shards`` shards just hold everything; groups
    above it take a shard each, and the others share what is left. ``sizes``
    fall, and ``counts`` tells how many groups have each."""
    left = sum(size * count for size, count in zip(sizes, counts))
    for size, count in zip(sizes, counts):
        while count and shards > 1 and size * shards > left:
            left, shards, count = left - size, shards - 1, count - 1
        if count:
            break
    return -(-left // shards)


def best_fit_decreasing(sizes: Sequence[int], counts: Sequence[int], capacity: int, max_shards: int) -> Iterator[tuple[int, int]]:
    """Shards in the order in which they take groups, and how many each takes.

    ``sizes`` fall, and ``counts`` tells how many groups have each. As groups
    of one size are alike, and the tightest shard stays the tightest as it
    fills, one step places as many as fit. A new shard opens when no open one
    has room; once there are ``max_shards``, the roomiest takes what fits
    nowhere."""
    tree, opened = RoomTree(), 0
    for size, count in zip(sizes, counts):
        while count:
            found, taken = tree.take(size), 1
            if found is None and opened < max_shards:
                found, opened = (capacity, opened), opened + 1
            room, shard = found or tree.take_roomiest()
            if room >= size:
                taken = min(count, room // size)
            tree.add(room - taken * size, shard)
            yield shard, taken
            count -= taken


def shard_documents(documents: DataFrame, shards: int, part_rows: int = 250_000) -> DataFrame:
    """Give every document a ``shard`` from 0 and a ``slot``, gapless from 0 in its shard.

    Also adds ``size``, the UTF-8 bytes of its text and 8 more. These replace
    columns of the same names, as do working columns whose names start with
    ``_``. Documents with equal texts form a group and share a shard; null
    counts as the empty text. A group larger than a fair share gets a shard of
    its own.

    The packing on the driver sees how many groups there are of each size.
    Different sizes add up to no more than all bytes, so their number is at most
    the root of twice that: 14 million for 100 TB, and far fewer for texts. Rows
    are numbered in parts of about ``part_rows``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.drop("shard", "slot").withColumns({
        "size": (F.octet_length(text) + 8).cast("long"), "_group": F.md5(text), "_draw": F.xxhash64("doc_id")})
    groups = materialize(rows.groupBy("_group").agg(F.sum("size").alias("_total"), F.count("*").alias("_rows")))
    sizes = groups.groupBy("_total").agg(F.count("*").alias("groups"), F.sum("_rows").alias("rows")).orderBy(F.desc("_total")).toArrow()
    totals, counts = sizes["_total"].to_numpy(), sizes["groups"].to_numpy()
    parts = 1 + int(sizes["rows"].to_numpy().sum()) // part_rows
    placed = list(best_fit_decreasing(totals.tolist(), counts.tolist(), fair_capacity(totals.tolist(), counts.tolist(), shards), shards)) if len(sizes) else []
    # The groups in order of falling size: where each size begins, and where each step of the packing ends.
    begins, ends = np.cumsum(counts) - counts, np.cumsum([taken for _, taken in placed])
    chosen = np.array([shard for shard, _ in placed], np.int32)

    def shard_of(total: pa.Array, number: pa.Array) -> pa.Array:
        place = begins[np.searchsorted(-totals, -total.to_numpy())] + number.to_numpy()
        return pa.array(chosen[np.searchsorted(ends, place, side="right")])

    numbered = number_rows(groups.withColumn("_part", F.pmod(F.xxhash64("_group"), F.lit(parts)).cast("int")),
                           ["_total"], "_part", [F.col("_group")], "_number")
    homes = numbered.select("_group", F.arrow_udf(shard_of, "int")("_total", "_number").alias("shard"))
    placed_rows = rows.join(homes, "_group").drop("_group").withColumn("_part", F.pmod("_draw", F.lit(parts)).cast("int"))
    return number_rows(placed_rows, ["shard"], "_part", [F.col("_draw"), F.col("size")], "slot").drop("_draw", "_part")
