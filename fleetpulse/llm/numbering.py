"""Gapless numbers for the rows of large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: list[str], block: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each group, by ``block`` and then ``order``.

    ``block`` splits a group into parts of which no task needs more than one;
    the parts' first numbers come from a running sum over one row for each.
    ``group`` and ``block`` must not be null.
    """
    parts = (rows.groupBy(*group, block).agg(F.count(F.lit(1)).alias("_rows"))
             .withColumn("_before", F.sum("_rows").over(Window.partitionBy(*group).orderBy(block)) - F.col("_rows"))
             .drop("_rows"))
    inside = F.row_number().over(Window.partitionBy(*group, block).orderBy(*order))
    return (rows.withColumn("_inside", inside).join(parts, [*group, block])
            .withColumn(name, F.col("_before") + F.col("_inside") - 1).drop("_inside", "_before"))
