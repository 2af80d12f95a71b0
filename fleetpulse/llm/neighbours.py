"""Nearest vectors by inner product, through multi-index hashing.

Vectors become short binary codes whose bits differ more the further apart the
vectors are. A learned rotation spreads the information evenly over the bits.
Cut into substrings, two codes within a Hamming radius must nearly agree in at
least one of them; so an index on each substring finds every code within the
radius, and the true inner products rank what was found.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a code, and of each indexed substring.
BITS, SUBSTRING = 64, 8
DIFFERING = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass(frozen=True)
class Coder:
    """Codes that preserve inner products, and the radius that finds most neighbours."""

    longest: float
    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def _lifted(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Unit vectors whose angles order inner products: one more component makes up for shorter vectors."""
        scaled = vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) if query else self.longest)
        rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))
        return np.column_stack([scaled, rest])

    def codes(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """A row of bytes for each vector."""
        return np.packbits((self._lifted(vectors, query) - self.mean) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, longest: float, nearest: int, found: float = 0.99, rounds: int = 30, seed: int = 5) -> Coder:
    """Fit the rotation and the radius to a sample.

    Starting from the principal directions, the rotation moves in turns towards
    the nearest corners of the cube, so that cutting to bits loses little. The
    radius is the Hamming distance within which ``found`` of the true
    ``nearest`` neighbours of some sample vectors lie.
    """
    random = np.random.default_rng(seed)
    start = Coder(longest, np.zeros(sample.shape[1] + 1), np.eye(sample.shape[1] + 1), 0)
    lifted = start._lifted(sample, False)
    mean = lifted.mean(axis=0)
    _, _, directions = np.linalg.svd(lifted - mean, full_matrices=False)
    basis = np.resize(directions, (BITS, lifted.shape[1])).T
    projected = (lifted - mean) @ basis
    turn = np.linalg.qr(random.normal(size=(BITS, BITS)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (left @ right).T
    coder = Coder(longest, mean, basis @ turn, BITS)
    queries = random.choice(len(sample), min(200, len(sample)), replace=False)
    products = sample[queries] @ sample.T
    products[np.arange(len(queries)), queries] = -np.inf
    near = np.argsort(-products, axis=1)[:, :min(nearest, len(sample) - 1)]
    apart = np.bitwise_count(coder.codes(sample[queries], query=True)[:, None] ^ coder.codes(sample)[near]).sum(axis=2)
    return Coder(longest, mean, basis @ turn, int(np.quantile(apart, found)) if apart.size else BITS)


class SubstringIndex:
    """Codes by each of their substrings: for every value a substring can take, a bitmap of the codes near it."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes, self.whole = codes, codes.view(np.uint64).ravel()
        self.tables: dict[tuple[int, int], np.ndarray] = {}

    def _near(self, i: int, bits: int) -> np.ndarray:
        """For each value, the codes whose substring ``i`` differs from it in at most ``bits`` bits."""
        if (i, bits) not in self.tables:
            self.tables[i, bits] = np.packbits(np.take(DIFFERING <= bits, self.codes[:, i], axis=1), axis=1)
        return self.tables[i, bits]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes at most ``radius`` bits from ``code``.

        If every one of m substrings were further off than the m-th part of the
        radius, the codes would be too. With a remainder r, this holds for the
        first r + 1 substrings, and for the others with one bit less.
        """
        each, rest = divmod(radius, len(code))
        seen = np.bitwise_or.reduce([self._near(i, each if i <= rest else each - 1)[value] for i, value in enumerate(code)])
        at = np.flatnonzero(np.unpackbits(seen, count=len(self.codes)).view(bool))
        return at[np.bitwise_count(self.whole[at] ^ code.view(np.uint64)) <= radius]


def ranked(values: np.ndarray, ids: np.ndarray, vector: np.ndarray, k: int, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` rows of ``values``, none longer than ``longest``,
    with the largest inner product; ties go to the smaller id.

    A matrix product is fast, but may round equal rows differently. So it only
    rules out rows that are further behind than rounding explains; the scores
    of the others are summed alike for each row, so equal vectors tie.
    """
    if len(values) > k:
        rough = values @ vector
        rounding = 8 * len(vector) * np.finfo(float).eps * longest * np.linalg.norm(vector)
        near = np.flatnonzero(~(rough < np.partition(rough, -k)[-k] - rounding))
        values, ids = values[near], ids[near]
    scores = (values * vector).sum(axis=1)
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


def usable(vector: str) -> Column:
    """False for null, empty and zero vectors and those with null, infinite or NaN components."""
    values = F.col(vector)
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, sample: int = 20_000, block: int = 4096) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id. A
    query never finds its own id. Ids stored twice count once; vectors that are
    not ``usable``, lack an id or have another length than most take no part.

    The rotation and the radius are fitted on at most ``sample`` vectors, all
    that the driver sees. Every vector is indexed, in blocks; queries visit all
    blocks, also in blocks, so a task holds ``block`` of each. Where the radius
    finds fewer than ``k``, it widens.
    """
    def cleaned(table: DataFrame) -> DataFrame:
        return (table.where(usable("embedding") & F.col("vec_id").isNotNull())
                .groupBy("vec_id").agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding")))

    vectors, queries = cleaned(vectors), cleaned(queries)
    lengths = vectors.groupBy(F.size("embedding").alias("length")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)).alias("longest"))
    most = lengths.orderBy(F.desc("n"), "length").first()
    if most is None:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    vectors, queries = (t.where(F.size("embedding") == most["length"]) for t in (vectors, queries))
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    coder = learn_codes(_matrix(chosen["embedding"]), float(np.sqrt(most["longest"])), k)

    def search(those: pa.Table, asked: pa.Table) -> pa.Table:
        found: dict = {"query_id": [], "vec_id": [], "score": []}
        if len(those) and len(asked):
            ids, values = those["vec_id"].to_numpy(), _matrix(those["embedding"])
            index, wanted = SubstringIndex(coder.codes(values)), _matrix(asked["embedding"])
            for query, vector, code in zip(asked["vec_id"].to_pylist(), wanted, coder.codes(wanted, query=True)):
                for radius in range(coder.radius, BITS + 4, 4):
                    at = index.within(code, min(radius, BITS))
                    at = at[ids[at] != query]
                    if len(at) >= k:
                        break
                best, scores = ranked(np.take(values, at, axis=0), ids[at], vector, k, coder.longest)
                found["query_id"].append(np.full(len(best), query))
                found["vec_id"].append(best)
                found["score"].append(scores)
        return pa.table({c: pa.array(np.concatenate([*v, np.empty(0, float if c == "score" else np.int64)])) for c, v in found.items()})

    shelves, rows = -(-most["n"] // block), -(-queries.count() // block)
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n))).cast("int")
    stored = vectors.select(dealt(shelves).alias("shelf"), everywhere(rows).alias("row"), "vec_id", "embedding")
    asked = queries.select(everywhere(shelves).alias("shelf"), dealt(rows).alias("row"), "vec_id", "embedding")
    found = (stored.groupBy("shelf", "row").cogroup(asked.groupBy("shelf", "row"))
             .applyInArrow(search, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
