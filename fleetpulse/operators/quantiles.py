"""Exact nearest-rank percentiles with bounded memory per task.

The nearest-rank p-th percentile of n values is the k-th smallest value with
k = ceil(p * n / 100): the smallest value with at least p percent of the values
at or below it. Spark's exact ``percentile`` keeps every distinct value of a
group in one task, which does not hold for a group with billions of distinct
delays. Instead the k-th value is found digit by digit (radix selection) on the
integer values (delays in microseconds):

1. Per group: count and minimum; offsets ``u = v - min`` are non-negative.
2. For each 20-bit digit of ``u``, from the most significant: count the rows of
   each group whose higher digits equal the prefix found so far, per digit
   value (a hash aggregate, at most 2^20 rows per group and percentile); a
   running sum over those counts picks the digit holding rank k, and k becomes
   the rank within that digit.
3. ``min + prefix`` is the exact value.

Each level is one pass over the values joined with a table of one row per group
and percentile, which adaptive execution broadcasts by its measured size. The
number of levels follows from the widest spread of values (one small action).
The values are checkpointed once, so the passes re-read them instead of
recomputing whatever produced them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import materialize

DIGIT_BITS = 20


def nearest_rank(df: DataFrame, group_cols: Sequence[str], value_col: str,
                 percents: Mapping[str, int], materialized: bool = False) -> DataFrame:
    """One row per group with a non-NULL value: ``group_cols`` and, for each
    ``name -> p`` in ``percents`` (integer percent 1..100), the exact
    nearest-rank percentile of the integer column ``value_col``.

    Group columns are compared with ordinary equality (no NULL groups). The
    values are read once per digit, so unless ``materialized`` says ``df`` is
    already stored they are checkpointed first."""
    group = list(group_cols)
    values = (df.select(*group, F.col(value_col).cast("long").alias("_v"))
              .where(F.col("_v").isNotNull()))
    if not materialized:
        values = materialize(values)
    stats = values.groupBy(*group).agg(F.count("*").alias("_n"), F.min("_v").alias("_lo"))

    spread = values.agg((F.max("_v") - F.min("_v")).alias("s")).first()["s"] or 0
    levels = max(1, -(-max(int(spread).bit_length(), 1) // DIGIT_BITS))

    names = list(percents)
    targets = stats.select(*group, "_lo", F.explode(F.array(*[
        F.struct(F.lit(i).alias("_p"),
                 F.greatest(F.lit(1).cast("long"),
                            F.expr(f"({int(percents[name])} * _n + 99) div 100")).alias("_k"))
        for i, name in enumerate(names)])).alias("_t"))
    targets = targets.select(*group, "_lo", "_t._p", "_t._k", F.lit(0).cast("long").alias("_prefix"))

    mask = (1 << DIGIT_BITS) - 1
    for level in reversed(range(levels)):
        shift = level * DIGIT_BITS
        joined = values.join(targets, on=group, how="inner")
        u = F.col("_v") - F.col("_lo")
        higher = shift + DIGIT_BITS
        if higher < 63:
            joined = joined.where(F.shiftright(u, higher) == F.col("_prefix"))
        digit = F.shiftright(u, shift).bitwiseAND(F.lit(mask)).alias("_d")
        counts = (joined.groupBy(*group, "_lo", "_p", "_k", "_prefix", digit)
                  .agg(F.count("*").alias("_c")))
        w = (Window.partitionBy(*group, "_p").orderBy("_d")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        ranked = counts.withColumn("_cum", F.sum("_c").over(w))
        chosen = ranked.where((F.col("_cum") >= F.col("_k"))
                              & (F.col("_cum") - F.col("_c") < F.col("_k")))
        targets = chosen.select(
            *group, "_lo", "_p",
            (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k"),
            (F.shiftleft(F.col("_prefix"), DIGIT_BITS) + F.col("_d")).alias("_prefix"))

    found = targets.select(*group, "_p", (F.col("_lo") + F.col("_prefix")).alias("_value"))
    return found.groupBy(*group).agg(*[
        F.max(F.when(F.col("_p") == i, F.col("_value"))).alias(name)
        for i, name in enumerate(names)])
