"""Choosing vehicles and the newest readings of each.

A vehicle selection is a single id, a list of ids, or a DataFrame with a
``vehicle_id`` column (a fleet, a depot, the registry). Lists become an ``IN``
filter that reaches the Parquet scan; DataFrames become a semi-join, so a
selection of any size stays on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_vehicles(df: DataFrame, vehicles, column: str = "vehicle_id") -> DataFrame:
    """Rows whose vehicle id is in the selection, compared exactly."""
    if vehicles is None:
        return df
    if isinstance(vehicles, DataFrame):
        chosen = vehicles.select(F.col("vehicle_id").alias(column)).distinct()
        return df.join(chosen, on=column, how="left_semi")
    if isinstance(vehicles, str):
        return df.where(F.col(column) == F.lit(vehicles))
    ids = list(vehicles)
    if not ids:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(ids))


def newest(readings: DataFrame, n: int, vehicles=None, scope: str = "per_vehicle",
           time_col: str = "event_time") -> DataFrame:
    """The ``n`` readings with the greatest event time.

    ``scope="per_vehicle"`` keeps ``n`` per vehicle: a ranking window whose
    ``rank <= n`` filter Spark turns into a partial top-n before the shuffle,
    so even a vehicle with a third of all readings ships at most ``n`` rows per
    input partition. ``scope="global"`` keeps ``n`` over the whole selection,
    newest first, ties by vehicle id.
    """
    chosen = keep_vehicles(readings, vehicles)
    if scope == "global":
        return chosen.orderBy(F.desc(time_col), F.asc("vehicle_id")).limit(n)
    if scope != "per_vehicle":
        raise ValueError(f"unknown scope {scope!r}")
    w = Window.partitionBy("vehicle_id").orderBy(F.desc(time_col))
    return (chosen.withColumn("_recency", F.row_number().over(w))
            .where(F.col("_recency") <= n).drop("_recency"))


def busiest_vehicle(readings: DataFrame) -> DataFrame:
    """One-row selection: the vehicle with the most readings, ties to the
    smallest id."""
    return (readings.groupBy("vehicle_id").count()
            .orderBy(F.desc("count"), F.asc("vehicle_id")).limit(1)
            .select("vehicle_id"))
