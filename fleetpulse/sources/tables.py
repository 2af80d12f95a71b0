"""Schemas of the stored tables and readers for a folder of Parquet tables.

A source folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Readers apply the declared schema so that a job never infers types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Landed telemetry log: one row per stored reading, not yet deduplicated.
READINGS_SCHEMA = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("engine_temp", T.DoubleType()),
    T.StructField("fuel_level", T.DoubleType()),
    T.StructField("odometer", T.IntegerType()),
    T.StructField("battery_voltage", T.DoubleType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("log_time", T.TimestampType()),
])

# Raw device messages as the bridge receives them.
DEVICE_MESSAGES_SCHEMA = T.StructType([
    T.StructField("recv_seq", T.LongType()),
    T.StructField("mqtt_topic", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("qos", T.IntegerType()),
    T.StructField("dup", T.BooleanType()),
    T.StructField("received_at", T.TimestampType()),
])

# Records of a stream topic, in the shape a Kafka source produces.
STREAM_RECORDS_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

REGISTRY_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("fuel_consumption_rate", T.DoubleType()),
    T.StructField("base_engine_temp", T.DoubleType()),
    T.StructField("max_speed", T.DoubleType()),
    T.StructField("route", T.ArrayType(T.StructType([
        T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]))),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("retired_at", T.TimestampType()),
])

RESOLUTIONS_SCHEMA = T.StructType([
    T.StructField("resolution_id", T.LongType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("resolved_at", T.TimestampType()),
    T.StructField("resolved_by", T.StringType()),
    T.StructField("note", T.StringType()),
])

# The ten fields of a telemetry reading as devices send them.
READING_FIELDS = ("vehicle_id", "vehicle_type", "timestamp", "latitude", "longitude",
                  "speed", "engine_temp", "fuel_level", "odometer", "battery_voltage")

# Narrow stored shape of the telemetry table (key plus position and measures).
TELEMETRY_COLUMNS = ("vehicle_id", "timestamp", "latitude", "longitude", "speed",
                     "engine_temp", "fuel_level")

# Named areas, outlined by their corners in order.
AREAS_SCHEMA = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("area_kind", T.StringType()),
    T.StructField("boundary", T.ArrayType(T.StructType([
        T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]))),
])

SCHEMAS = {
    "vehicle_readings": READINGS_SCHEMA,
    "device_messages": DEVICE_MESSAGES_SCHEMA,
    "telemetry_records": STREAM_RECORDS_SCHEMA,
    "vehicle_registry": REGISTRY_SCHEMA,
    "alert_resolutions": RESOLUTIONS_SCHEMA,
    "fleet_areas": AREAS_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))


def read_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "vehicle_readings")


def read_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "vehicle_registry")


def read_resolutions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "alert_resolutions")


def read_device_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "device_messages")


def read_stream_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "telemetry_records")


def read_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "fleet_areas")
