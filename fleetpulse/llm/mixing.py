"""Mix sources to target weights by systematic sampling.

Every document of a source is due the same number of expected copies, the
source's target divided by its size. Running along the source's documents, the
sum of expected copies plus one random offset crosses an integer now and then;
each crossing takes the document once. Documents run in order of size, so the
taken ones have every size in its right share and their words add up close to
the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.numbering import number_rows

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sources: DataFrame, weights: Sequence[float], share: float, max_repeat: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in order of name, null last, weigh ``weights`` in turn. Together
    they get ``share`` of all sizes, each in proportion to its weight but at
    most ``max_repeat`` times its size; what a full source leaves over goes to
    the others by weight. Ordered by room per unit of weight, the full sources
    come first, so running sums tell who is full and what the others get. The
    table has one row for each source, and one task handles it.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("_fill", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    level = ((share * F.sum("source_size").over(everything) - (F.sum("_room").over(by_room) - F.col("_room")))
             / (F.sum("_weight").over(everything) - F.sum("_weight").over(by_room) + F.col("_weight")))
    return (sources
            .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("_room", max_repeat * F.col("source_size"))
            .withColumn("_fill", F.col("_room") / F.col("_weight"))
            .withColumn("_level", level)
            .withColumn("_full", F.col("_fill") <= F.col("_level"))
            .withColumn("_common", F.min(F.when(~F.col("_full"), F.struct("_fill", "_level"))).over(everything)["_level"])
            .withColumn("target", F.when(F.col("_full"), F.col("_room")).otherwise(F.col("_weight") * F.col("_common")))
            .drop("_weight", "_room", "_fill", "_level", "_full", "_common"))


def mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeat: float = 2.0,
        seed: int = 11) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns every row with ``size`` in words, ``source_size``, ``target`` (its
    source's, in words) and ``copies``; these replace columns of the same
    names, as do working columns whose names start with ``_``. Null texts have
    size 0. A null source is a source of its own.
    The same rows get the same copies on every run; equal rows may trade
    places. No document is taken more than ``max_repeat`` times, rounded up.
    """
    rows = documents.drop("source_size", "target", "copies").withColumns({
        "_unnamed": F.col("source").isNull(), "_source": F.coalesce("source", F.lit("")), "size": word_count("text"),
        "_draw": F.xxhash64(F.lit(seed), "doc_id", "text")})
    # Parts of a source: an eighth of a doubling in size, dealt over 32 by hash.
    rows = rows.withColumn("_part", (F.floor(F.log2(F.col("size") + 1) * 8) * 32 + F.pmod("_draw", F.lit(32))).cast("int"))
    targets = target_sizes(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeat)
    targets = targets.select(F.col("source").isNull().alias("_unnamed"), F.coalesce("source", F.lit("")).alias("_source"),
                             "source_size", "target")
    numbered = number_rows(rows, ["_unnamed", "_source"], "_part", [F.col("size"), F.col("_draw")], "_place")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Odd multiples of 2**-13 keep clear of integers, whatever the rounding of long sums.
    offset = (2 * F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(4096)) + 1) / 8192
    crossed = F.floor((F.col("_place") + 1) * rate + offset) - F.floor(F.col("_place") * rate + offset)
    return (numbered.join(targets, ["_unnamed", "_source"]).withColumn("copies", crossed)
            .drop("_unnamed", "_source", "_draw", "_part", "_place"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    return (mix(documents, **options).where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(documents.columns))
