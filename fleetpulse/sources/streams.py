"""Streaming sources and sink helpers.

Offline, a stream is a folder of Parquet files with a known schema; a table
stored as one file ``<folder>/<name>.parquet`` is streamed from its folder with
a file-name filter. Online, the same columns come from Kafka.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.sources.tables import SCHEMAS


def _is_dir(spark: SparkSession, path: str) -> bool:
    """Asks the file system that Spark itself reads ``path`` from."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_file_stream(spark: SparkSession, path: str, schema: T.StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files below ``path`` (a folder, or a single file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def stream_table(spark: SparkSession, source_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored table of a source folder with its declared schema."""
    return read_file_stream(spark, f"{source_dir.rstrip('/')}/{name}.parquet", SCHEMAS[name],
                            max_files_per_trigger)


def kafka_options(servers: str, topic: str, starting_offsets: str = "earliest",
                  fail_on_data_loss: bool = False, max_offsets_per_trigger: int | None = None,
                  **extra: str) -> dict[str, str]:
    """Options of a Kafka source: subscribe from the earliest offset; lost
    offsets do not fail the query."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting_offsets, "failOnDataLoss": str(fail_on_data_loss).lower()}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_kafka(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """Records of a Kafka topic (key, value, topic, partition, offset,
    timestamp, timestampType); needs the Kafka connector on the classpath."""
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, **options)).load()


def kafka_sink_options(servers: str, **extra: str) -> dict[str, str]:
    """Producer options: acknowledged by all replicas, small batches with a
    short linger, gzip compression."""
    opts = {"kafka.bootstrap.servers": servers, "kafka.acks": "all",
            "kafka.batch.size": "16384", "kafka.linger.ms": "10",
            "kafka.compression.type": "gzip"}
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def await_all(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Wait until every query ends; as soon as one fails, stop the others and
    raise its error."""
    try:
        while running := [query for query in queries if query.isActive]:
            for query in running:
                query.awaitTermination(poll_seconds / len(running))
            _raise_failure(queries)
    finally:
        _stop(queries)
    _raise_failure(queries)


def _stop(queries: list[StreamingQuery]) -> None:
    for query in queries:
        if query.isActive:
            query.stop()


def _raise_failure(queries: list[StreamingQuery]) -> None:
    for query in queries:
        error = query.exception()
        if error is not None:
            raise error


def await_any(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Run until the first of ``queries`` ends, then stop the others; a
    failure is raised. Only these queries are watched, not others of the
    session."""
    try:
        while all(query.isActive for query in queries):
            for query in queries:
                if query.awaitTermination(poll_seconds / len(queries)):
                    break
    finally:
        _stop(queries)
    _raise_failure(queries)
