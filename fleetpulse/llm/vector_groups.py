"""Group vectors whose cosine reaches a threshold, through an inverted multi-index.

Each half of a vector has a codebook of its own, and a pair of codewords names a
cell of the product grid. A vector is stored in its nearest cell and looks for
partners in the cells nearest to it, in order of distance (the multi-sequence
order), until the share of partners asked for would be found. What meets in a
cell is then verified.

Many vectors may be near copies of one. Those of one batch that lie closely
together travel as a bundle: a centre, a radius and a count. Two bundles that are
close enough, or too far apart, are settled by their centres alone; only those in
between compare their members. So a large group costs little, and no list of its
pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.components import components
from fleetpulse.llm.neighbours import usable
from fleetpulse.session import materialize

#: What rounding a centre to half precision may change of an angle.
ROUNDING = 0.004
#: Vectors in a bundle, and bundles that a task compares at a time.
LARGEST, STORED = 1024, 4096


def _distances(vectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Squared distances to every codeword, less the vector's own square."""
    return (codebook ** 2).sum(axis=1) - 2 * vectors @ codebook.T


def _codebook(sample: np.ndarray, size: int, random: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """k-means; codewords that serve no vector stay where they are."""
    words = sample[random.choice(len(sample), size, replace=False)]
    for _ in range(rounds):
        nearest = _distances(sample, words).argmin(axis=1)
        served = np.bincount(nearest, minlength=size)
        sums = np.stack([np.bincount(nearest, column, size) for column in sample.T], axis=1)
        words = np.where(served[:, None] > 0, sums / np.maximum(served, 1)[:, None], words)
    return words


@dataclass(frozen=True)
class Grid:
    """Codebooks for both halves, and how much further than its own a vector visits cells."""

    halves: tuple[np.ndarray, np.ndarray]
    slack: float = 0.0

    def _split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.halves[0].shape[1]
        return _distances(vectors[:, :cut], self.halves[0]), _distances(vectors[:, cut:], self.halves[1])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self._split(vectors)
        return first.argmin(axis=1) * len(self.halves[1]) + second.argmin(axis=1)

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the vector and the cell, for all cells within the slack, nearest first.

        With the codewords of each half in order of distance, each vector's
        walk starts at (0, 0), and a cell follows once both cells before it
        were visited. All walks move together, one step at a time.
        """
        first, second = self._split(vectors)
        orders = np.argsort(first, axis=1), np.argsort(second, axis=1)
        first, second = np.take_along_axis(first, orders[0], 1), np.take_along_axis(second, orders[1], 1)
        walks = np.arange(len(vectors))
        limits = first[:, 0] + second[:, 0] + self.slack
        # How far each row of the grid was visited. The next cell is the nearest of the rows' next ones.
        reached = np.zeros((len(vectors), first.shape[1]), np.int64)
        found = []
        while len(walks):
            width = int((reached[walks] > 0).sum(axis=1).max()) + 1
            rows = reached[walks, :width]
            ahead = np.where(rows < second.shape[1],
                             first[walks, :width] + second[walks[:, None], np.minimum(rows, second.shape[1] - 1)], np.inf)
            row = ahead.argmin(axis=1)
            near = ahead[np.arange(len(walks)), row] <= limits[walks]
            walks, row = walks[near], row[near]
            found.append((walks, orders[0][walks, row] * second.shape[1] + orders[1][walks, reached[walks, row]]))
            reached[walks, row] += 1
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2


def learn_grid(sample: np.ndarray, codewords: int, threshold: float, recall: float, seed: int = 11) -> Grid:
    """Fit the codebooks, and the slack at which ``recall`` of all partners are found.

    The partners are made: each lies exactly at the threshold from a sample
    vector, in a random direction. Real partners lie closer and are found more
    often, so the target holds for pairs that the sample lacks.
    """
    random, cut = np.random.default_rng(seed), (sample.shape[1] + 1) // 2
    codewords = min(codewords, len(sample))
    grid = Grid((_codebook(sample[:, :cut], codewords, random), _codebook(sample[:, cut:], codewords, random)))
    asking = sample[:5000]
    aside = random.normal(size=asking.shape)
    aside -= (aside * asking).sum(axis=1, keepdims=True) * asking
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    cells = grid.cells(threshold * asking + np.sqrt(1 - threshold ** 2) * aside)
    first, second = grid._split(asking)
    at = np.arange(len(asking))
    further = first[at, cells // codewords] - first.min(axis=1) + second[at, cells % codewords] - second.min(axis=1)
    return Grid(grid.halves, float(np.quantile(further, recall)) + 1e-9)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Scaled by the largest component first, so that no square over- or underflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _bundles(batches: Iterator[pa.RecordBatch], grid: Grid, angle: float) -> Iterator[pa.RecordBatch]:
    """Bundle the vectors of a cell that lie within a third of ``angle`` of a first one.

    So any two members are linked. A radius spans the angle from the centre,
    the mean direction, to the furthest member.
    """
    for batch in batches:
        values = _unit(_matrix(batch["embedding"]))
        cells = grid.cells(values)
        order = np.argsort(cells, kind="stable")
        groups: list[np.ndarray] = []
        for members in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
            while len(members):
                close = values[members] @ values[members[0]] >= np.cos(angle / 3)
                close[0] = True
                groups.append(members[close][:LARGEST])
                members = np.concatenate([members[close][LARGEST:], members[~close]])
        if not groups:
            continue
        sizes = np.array([len(g) for g in groups])
        members, starts = np.concatenate(groups), np.cumsum(sizes) - sizes
        centres = _unit(np.add.reduceat(values[members], starts))
        cosines = (values[members] * np.repeat(centres, sizes, axis=0)).sum(axis=1)
        apart = np.where(np.repeat(sizes, sizes) > 1, np.arccos(np.clip(cosines, -1, 1)), 0)
        offsets, taken = pa.array(np.r_[starts, len(members)], pa.int32()), batch.take(pa.array(members))
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(offsets, taken["vec_id"]), pa.ListArray.from_arrays(offsets, taken["embedding"]), pa.array(sizes),
             pa.array(np.maximum.reduceat(apart, starts)), pa.array([c.tobytes() for c in centres.astype(np.float16)]), pa.array(grid.cells(centres))],
            ["ids", "vectors", "size", "radius", "centre", "cell"])


def _centres(column: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(-1, length).astype(np.float32)


def _visits(batches: Iterator[pa.RecordBatch], grid: Grid, length: int) -> Iterator[pa.RecordBatch]:
    """A row for each visit to the bundle's own cell and to those numbered above it.

    Of two cells that visit each other, only one does, so no pair meets twice.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            home = part["cell"].to_numpy()
            who, cells = grid.visits(_centres(part["centre"], length))
            others = cells > home[who]
            who, cells = np.r_[np.arange(len(home)), who[others]], np.r_[home, cells[others]]
            rows = part.take(pa.array(who))
            yield rows.set_column(rows.schema.get_field_index("cell"), "cell", pa.array(cells)).append_column("own", pa.array(cells == home[who]))


def _joined(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``n`` pairs that connect the same of ``n`` nodes as the given pairs."""
    least = np.arange(n)
    while True:
        lower = np.minimum(least[a], least[b])
        before = least.copy()
        np.minimum.at(least, a, lower)
        np.minimum.at(least, b, lower)
        if (before == least).all():
            nodes = np.flatnonzero(least != np.arange(n))
            return nodes, least[nodes]


def _meet(batches: Iterator[pa.RecordBatch], angle: float, length: int) -> Iterator[pa.RecordBatch]:
    """Compare the bundles stored in each part of a cell with those that visit it.

    Returns three kinds of rows: ``n`` vectors that all members of bundle ``a``
    link to; bundles ``a`` and ``b`` that are connected; and those ``open``,
    whose members have to be compared.
    """
    def rows(a: np.ndarray, b: np.ndarray | None = None, n: np.ndarray | None = None, is_open: bool = False) -> pa.RecordBatch:
        column = lambda x: pa.nulls(len(a), pa.int64()) if x is None else pa.array(x, pa.int64())
        return pa.RecordBatch.from_arrays([column(a), column(b), column(n), pa.array(np.full(len(a), is_open))], ["a", "b", "n", "open"])

    key, stored = None, []
    for batch in batches:
        keys = np.stack([batch["cell"].to_numpy(), batch["part"].to_numpy(), batch["visits"].to_numpy(zero_copy_only=False)], axis=1)
        cuts = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1
        for start, stop in zip(np.r_[0, cuts], np.r_[cuts, len(keys)]):
            if key != (keys[start, 0], keys[start, 1]):
                key, stored = (keys[start, 0], keys[start, 1]), []
            for at in range(start, stop, 1024):
                part = batch.slice(at, min(1024, stop - at))
                found = tuple(part[c].to_numpy(zero_copy_only=False) for c in ("bundle", "size", "radius", "own")) + (_centres(part["centre"], length),)
                if not keys[start, 2]:
                    stored.append(found)
                    continue
                if not stored:
                    continue
                stored = [tuple(np.concatenate(x) for x in zip(*stored))] if len(stored) > 1 else stored
                (v_id, v_size, v_radius, own, v_centre), (s_id, s_size, s_radius, _, s_centre) = found, stored[0]
                cosines = v_centre @ s_centre.T
                v, s = np.nonzero(cosines >= np.cos(min(np.pi, angle + v_radius.max() + s_radius.max() + 2 * ROUNDING)))
                once = ~own[v] | (v_id[v] < s_id[s])
                v, s = v[once], s[once]
                apart, reach = np.arccos(np.clip(cosines[v, s], -1, 1)), v_radius[v] + s_radius[s] + ROUNDING
                sure, unsure = apart + reach <= angle, np.abs(apart - angle) < reach
                if unsure.any():
                    yield rows(v_id[v[unsure]], s_id[s[unsure]], is_open=True)
                if sure.any():
                    v, s = v[sure], s[sure]
                    ids = np.r_[v_id, s_id]
                    links = np.bincount(np.r_[v, len(v_id) + s], np.r_[s_size[s], v_size[v]], len(ids)).astype(np.int64)
                    yield rows(ids[links > 0], n=links[links > 0])
                    a, b = _joined(v, len(v_id) + s, len(ids))
                    yield rows(ids[a], ids[b])


def _verify(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare the members of two bundles: for each, how many of the other's it links to."""
    for batch in batches:
        out: dict = {"a": [], "b": [], "place": [], "n": []}
        for a, b, ours, theirs in zip(*(batch[c] for c in ("a", "b", "ours", "theirs"))):
            linked = _unit(_matrix(ours.values)) @ _unit(_matrix(theirs.values)).T >= threshold
            for bundle, other, counts in ((a, b, linked.sum(axis=1)), (b, a, linked.sum(axis=0))):
                places = np.flatnonzero(counts)
                out["a"].append(np.full(len(places), bundle.as_py()))
                out["b"].append(np.full(len(places), other.as_py()))
                out["place"].append(places)
                out["n"].append(counts[places])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*v, np.empty(0, np.int64)]).astype(np.int64)) for v in out.values()], list(out))


def group_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.95, occupancy: int = 256, sample: int = 20_000) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``, and group what links connect.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row for each of
    its rows: ``vec_id``, ``n_links`` (how many others it links to directly),
    ``component_id`` (the smallest id that links lead to, its own included) and
    ``kept`` (whether that is its own id). Rows that repeat an id count as
    vectors of their own. Vectors that are not ``usable``, or have another
    length than most, link with nothing. A group all of whose ids are null has
    no ``component_id`` and is kept.

    No link is false. Of those exactly at the threshold, about ``recall`` are
    found, and more of closer ones. With up to ``occupancy`` vectors there is
    one cell, and all are found. The codebooks are fitted on at most ``sample``
    vectors, all that the driver sees, with 20 for each codeword; so cells
    hold about ``occupancy`` vectors until there are a million cells.
    """
    rows = vectors.select("vec_id", "embedding")
    lengths = rows.where(usable("embedding")).groupBy(F.size("embedding").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), "length").first()
    fits = usable("embedding") & (F.size("embedding") == F.lit(most["length"] if most else 0))
    alone = rows.where(~fits).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if most is None:
        return alone
    fitting, length, angle = rows.where(fits), most["length"], float(np.arccos(threshold))
    chosen = fitting.orderBy(F.xxhash64("embedding"), "vec_id").limit(sample).select("embedding").toArrow()["embedding"].combine_chunks()
    codewords = max(1, min(round((most["count"] / occupancy) ** 0.5), len(chosen) // 20))
    grid = learn_grid(_unit(_matrix(chosen)), codewords, threshold, recall)

    kind = vectors.schema["embedding"].dataType.simpleString()
    shape = f"ids array<bigint>, vectors array<{kind}>, size bigint, radius double, centre binary, cell bigint"
    bundles = materialize(fitting.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
                          .mapInArrow(lambda batches: _bundles(batches, grid, angle), shape)
                          .withColumn("bundle", F.monotonically_increasing_id()))
    centres = bundles.select("bundle", "size", "radius", "centre", "cell")
    visits = centres.mapInArrow(lambda batches: _visits(batches, grid, length),
                                "bundle bigint, size bigint, radius double, centre binary, cell bigint, own boolean")
    # Full cells are stored in parts, and what visits the cell visits each. There is at most one row per cell here.
    parts = bundles.groupBy("cell").count().where(F.col("count") > STORED).select("cell", F.ceil(F.col("count") / STORED).cast("int").alias("parts"))
    both = (centres.withColumn("own", F.lit(True)).withColumn("visits", F.lit(False)).unionByName(visits.withColumn("visits", F.lit(True)))
            .join(F.broadcast(parts), "cell", "left").withColumn("parts", F.coalesce("parts", F.lit(1))))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = both.withColumn("part", F.explode(F.when(F.col("visits"), every).otherwise(F.array(F.pmod(F.xxhash64("bundle"), "parts").cast("int")))))
    met = materialize(dealt.repartition("cell", "part").sortWithinPartitions("cell", "part", "visits")
                      .mapInArrow(lambda batches: _meet(batches, angle, length), "a bigint, b bigint, n bigint, open boolean"))

    members = bundles.select("bundle", "vectors")
    opened = (met.where("open").select("a", "b").join(members.toDF("a", "ours"), "a").join(members.toDF("b", "theirs"), "b"))
    verified = materialize(opened.mapInArrow(lambda batches: _verify(batches, threshold), "a bigint, b bigint, place bigint, n bigint"))

    groups = components(met.where("b is not null and not open").select("a", "b").unionByName(verified.select("a", "b").distinct()))
    named = (bundles.select("bundle", F.array_min("ids").alias("low")).join(groups, F.col("bundle") == F.col("node"), "left")
             .select("bundle", "low", F.coalesce("component", "bundle").alias("component")))
    smallest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    names = named.select("bundle", "component").join(smallest, "component").select("bundle", "component_id")
    shared = met.where("n is not null").groupBy("a").agg(F.sum("n").alias("shared")).withColumnRenamed("a", "bundle")
    single = verified.groupBy(F.col("a").alias("bundle"), "place").agg(F.sum("n").alias("single"))
    linked = (bundles.select("bundle", "size", F.posexplode("ids").alias("place", "vec_id"))
              .join(names, "bundle").join(shared, "bundle", "left").join(single, ["bundle", "place"], "left"))
    n_links = F.col("size") - 1 + F.coalesce("shared", F.lit(0)) + F.coalesce("single", F.lit(0))
    return linked.select("vec_id", n_links.alias("n_links"), "component_id",
                         F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")).unionByName(alone)
