"""Near-duplicates by SimHash fingerprints.

Texts that share most of their shingles get fingerprints that differ in few of
their 64 bits. Cut into blocks, two such fingerprints agree in all but a few
blocks; so only fingerprints that share those blocks are compared.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.components import components
from fleetpulse.session import materialize

BITS = 64
#: Fingerprints that differ in at most this many bits are linked.
DISTANCE = 2


def fingerprint(text: str | None, width: int = 3, seed: int = 42) -> int:
    """Each bit is 1 if it is set in over half the shingles' XXH64.

    Words are lower-cased in A-Z. Shorter texts are one shingle; texts without
    words have fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    width = min(width, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b - 1], seed) for a, b in zip(starts, starts[width:])), "<u8", len(words) - width + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):  # bounds the memory that unpacked bits take
        part = hashes[at:at + (1 << 14)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: str | Column, width: int = 3) -> Column:
    """The fingerprint as a (signed) long."""
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.fromiter((fingerprint(t.as_py(), width) for t in texts), np.uint64, len(texts)).view(np.int64))

    return F.arrow_udf(of, "bigint")(text)


def block_choices(blocks: int = 6) -> list[int]:
    """Masks of all but ``DISTANCE`` of the blocks that 64 bits are cut into."""
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    return [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in kept)
            for kept in combinations(range(blocks), blocks - DISTANCE)]


def close_links(prints: DataFrame, masks: list[int] | None = None, few: int = 32) -> DataFrame:
    """Links ``a``, ``b`` between different ``fingerprint`` values of ``prints``
    that are at most ``DISTANCE`` bits apart; any two that close are linked
    directly or through a third.

    Fingerprints that close agree in all blocks but two. So they meet under one
    of the ``masks``, and only those that share its blocks are compared: up to
    ``few`` of them pair by pair. In a larger group that would take the square
    of its size. But two fingerprints are at most 2 bits apart exactly if
    changing one bit or none in each can make them equal; so there, every
    fingerprint meets its partners at its own variants in the other two blocks.
    """
    masks = block_choices() if masks is None else masks
    fingerprint = F.col("fingerprint")
    agreed = F.array(*[fingerprint.bitwiseAND(F.lit(_signed(mask))) for mask in masks])
    keys = prints.select("fingerprint", F.posexplode(agreed).alias("mask", "value"))
    shared = (keys.groupBy(F.struct("mask", "value").alias("key")).agg(F.count("*").alias("n")).where("n > 1"))
    met = materialize(keys.join(shared, (F.col("mask") == F.col("key.mask")) & (F.col("value") == F.col("key.value")))
                      .select("fingerprint", "key", "n"))

    def near(a: Column, b: Column) -> Column:
        return F.bit_count(a.bitwiseXOR(b)) <= DISTANCE

    pairs = F.flatten(F.transform("met", lambda a: F.transform(F.filter("met", lambda b: (a < b) & near(a, b)), lambda b: F.struct(a.alias("b"), b.alias("a")))))
    small = met.where(F.col("n") <= few).groupBy("key").agg(F.collect_list("fingerprint").alias("met")).select(F.inline(pairs))

    flips = F.array(*[F.array(*[F.lit(0).cast("long")] + [F.lit(_signed(1 << i)).cast("long") for i in range(BITS) if not mask >> i & 1]) for mask in masks])
    variants = F.transform(flips[F.col("key.mask")], lambda flip: flip.bitwiseXOR(fingerprint))
    meetings = (met.where(F.col("n") > few).select("fingerprint", F.col("key.mask").alias("mask"), F.explode(variants).alias("variant"))
                .groupBy("mask", "variant").agg(F.collect_list("fingerprint").alias("met")).where("size(met) > 1"))
    large = meetings.select(F.array_min("met").alias("b"), F.explode("met").alias("a")).where("a <> b")
    return small.unionByName(large).distinct()


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def near_duplicates(documents: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long), ``component_id``, ``text_hash`` and ``kept`` of every row.

    The component is the smallest id among all documents that links of at most
    ``DISTANCE`` bits lead to. Null and empty texts share fingerprint 0, and so
    a component. Rows without an id never name a component. One document of
    each is ``kept``: that with the smallest id, then hash of its text; rows
    that repeat both are kept together.
    """
    rows = materialize(documents.select("doc_id", fingerprints("text", width).alias("fingerprint"), F.xxhash64("text").alias("text_hash")))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.min(place).alias("best"))
    found = components(close_links(prints.select("fingerprint")))
    named = (prints.join(found, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "first", "best", F.coalesce("component", "fingerprint").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"), F.min("best").alias("best"))
    # Grouped by the component, the names get an exchange for the last join, which may so be split at hot fingerprints.
    names = named.select("fingerprint", "component").join(smallest, "component").select("fingerprint", "component_id", "best")
    kept = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("text_hash") == F.col("best.text_hash"))
    return rows.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id", "text_hash", kept.alias("kept"))
