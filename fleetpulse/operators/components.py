"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import rewritten


def _with_least(links: DataFrame) -> DataFrame:
    """Add ``least``: the smallest of node ``a`` and everything it links to.

    The minimum is grouped by a struct, so that the join gets exchanges of its
    own; adaptive execution can split those where one node has most links.
    """
    least = links.groupBy(F.struct("a").alias("node")).agg(F.min("b").alias("least"))
    return links.join(least, F.col("a") == F.col("node.a")).select("a", "b", F.least("a", "least").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` but the smallest
    of its component, which names it.

    ``links`` has columns ``a`` and ``b``, in any order. Each round hangs the
    neighbours of every node below the smallest of them, first the larger ones,
    then the smaller ones, until each component is a star. The number of rounds
    grows with the logarithm of a component's size.
    """
    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = rewritten(ordered(links), "links")
    before, now = None, state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = _with_least(ordered(larger))
        smaller = hung.select("a", F.col("least").alias("b")).unionByName(
            hung.select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = rewritten(ordered(smaller), "links")
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
