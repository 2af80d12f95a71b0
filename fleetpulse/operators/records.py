"""Typed readings from records of the routed telemetry stream.

Two consumers read the stream with different rules:

* the continuous ingest keeps every record whose value is a UTF-8 JSON object,
  with each field NULL unless its JSON type is right, and does not
  deduplicate (retries and corrections land as separate rows);
* the one-shot backlog load keeps only complete readings (all seven stored
  keys present, a non-empty vehicle id, a valid time) and resolves each
  (vehicle_id, timestamp) to the record stored last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import json as J
from fleetpulse.functions.time import parse_iso_instant
from fleetpulse.operators.dedup import keep_last
from fleetpulse.operators.routing import decode, reading_columns, typed_reading_sql

READING_COLUMNS = ("vehicle_id", "vehicle_type", "timestamp", "latitude", "longitude", "speed",
                   "engine_temp", "fuel_level", "odometer", "battery_voltage")
STORED_KEYS = ("vehicle_id", "timestamp", "latitude", "longitude", "speed", "engine_temp",
               "fuel_level")


def decode_records(records: DataFrame) -> DataFrame:
    """Records with ``_doc``, the VARIANT of a UTF-8 JSON-object value."""
    return decode(records, payload="value")


def parse_stream_records(records: DataFrame) -> DataFrame:
    """One typed row per record whose value is a JSON object, identified by
    (partition, offset). Not deduplicated."""
    doc = F.col("_doc")
    columns = [F.col("partition").alias("partition"), F.col("offset").alias("offset"),
               *reading_columns(doc)]
    typed = J.select_where(decode_records(records), doc.isNotNull(), columns)
    return typed.select("partition", "offset", *READING_COLUMNS)


def unparseable_records(records: DataFrame) -> DataFrame:
    """Records whose value is not a UTF-8 JSON object, for quarantine."""
    return (decode_records(records).where(F.col("_doc").isNull())
            .select("topic", "partition", "offset", "timestamp", "key", "value"))


def _complete(doc) -> F.Column:
    present = doc.isNotNull()
    for name in STORED_KEYS:
        present = present & J.is_present(doc, name)
    return present


def _loadable(doc) -> F.Column:
    """A complete reading (all stored keys present) with a non-empty string
    vehicle id and a valid time."""
    vid = J.as_string(doc, "vehicle_id")
    ok = (_complete(doc) & (F.length(vid) > 0)
          & parse_iso_instant(J.as_string(doc, "timestamp")).isNotNull())
    return F.coalesce(ok, F.lit(False))


# Order in which records were stored: record time, then partition, then offset.
STORE_ORDER = ("_stored_at", "_partition", "_offset")


def loaded_rows(records: DataFrame) -> DataFrame:
    """Complete readings of the backlog with their store position."""
    decoded = decode_records(records)
    doc = F.col("_doc")
    columns = [*reading_columns(doc), F.col("timestamp").alias("_stored_at"),
               F.col("partition").alias("_partition"), F.col("offset").alias("_offset")]
    rows = J.select_where(decoded, _loadable(doc), columns)
    return rows.select(*STORED_KEYS, *STORE_ORDER)


def last_stored(rows: DataFrame) -> DataFrame:
    """One row per (vehicle_id, timestamp): the one stored last."""
    return keep_last(rows, ["vehicle_id", "timestamp"], [F.desc(c) for c in STORE_ORDER])


def load_telemetry(records: DataFrame) -> DataFrame:
    """The telemetry table from a backlog of records: one row per
    (vehicle_id, timestamp), the record stored last winning."""
    return last_stored(loaded_rows(records)).select(*STORED_KEYS)


_RECORDS_SQL = """WITH r AS (
  SELECT *, TRY(decode(value)) AS txt FROM telemetry_records),
d AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                 THEN txt END AS doc FROM r)
"""

# Every JSON-object record, typed, in DuckDB SQL.
PARSED_RECORDS_SQL = _RECORDS_SQL + f"""
SELECT partition, "offset", vehicle_id, vehicle_type, timestamp, latitude, longitude, speed,
       engine_temp, fuel_level, odometer, battery_voltage
FROM (SELECT partition, "offset", {typed_reading_sql("doc")} FROM d WHERE doc IS NOT NULL)"""

LOAD_TELEMETRY_SQL = _RECORDS_SQL + f""", typed AS (
  SELECT timestamp AS stored_at, partition, "offset", {typed_reading_sql("doc")},
         json_type(doc, '$.vehicle_id') = 'VARCHAR'
           AND length(json_extract_string(doc, '$.vehicle_id')) > 0 AS id_ok
  FROM d
  WHERE doc IS NOT NULL AND json_type(doc, '$.vehicle_id') IS NOT NULL
    AND json_type(doc, '$.timestamp') IS NOT NULL AND json_type(doc, '$.latitude') IS NOT NULL
    AND json_type(doc, '$.longitude') IS NOT NULL AND json_type(doc, '$.speed') IS NOT NULL
    AND json_type(doc, '$.engine_temp') IS NOT NULL AND json_type(doc, '$.fuel_level') IS NOT NULL)
SELECT vehicle_id, timestamp, latitude, longitude, speed, engine_temp, fuel_level
FROM typed WHERE id_ok AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id, timestamp
                           ORDER BY stored_at DESC, partition DESC, "offset" DESC) = 1"""
