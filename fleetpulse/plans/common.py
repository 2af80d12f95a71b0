"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators.dedup import current_readings
from fleetpulse.operators.selection import keep_vehicles
from fleetpulse.operators.sequence import sliced_readings
from fleetpulse.session import use_utc
from fleetpulse.sources.tables import read_readings, read_registry


def readings(spark: SparkSession, source_dir: str, vehicles=None) -> DataFrame:
    """The telemetry table: landed readings, one row per vehicle and time.
    A vehicle selection is applied to the landed log, before deduplication
    (the vehicle is part of the key), so only chosen vehicles are shuffled."""
    use_utc(spark)
    return current_readings(keep_vehicles(read_readings(spark, source_dir), vehicles))


def readings_in_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """The telemetry table for jobs that follow each vehicle from reading to reading."""
    use_utc(spark)
    return sliced_readings(read_readings(spark, source_dir))


def registered_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle selection of the whole registry."""
    return read_registry(spark, source_dir).select("vehicle_id")
