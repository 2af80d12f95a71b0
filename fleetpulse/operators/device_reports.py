"""What devices report beside telemetry: their own alerts, trouble codes and
the fields of their payloads.

Messages count when their topic routes (see ``routing``) and their payload is a
JSON object. Ids, codes and field names are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import json as J
from fleetpulse.functions.time import bucket_index, parse_iso_instant, to_micros
from fleetpulse.operators.dedup import keep_last
from fleetpulse.operators.records import READING_COLUMNS
from fleetpulse.operators.routing import blank_vehicle, decode, route_topic, topic_levels


def _from_vehicle(messages: DataFrame, stream: str, columns: list[Column],
                  condition: Column | None = None) -> DataFrame:
    """``columns`` of the messages of one stream that name a vehicle and a
    valid time, with both as ``vehicle_id`` and ``reported_at``."""
    doc = F.col("_doc")
    time = parse_iso_instant(J.as_string(doc, "timestamp"))
    keep = (doc.isNotNull() & (route_topic(F.col("mqtt_topic")) == stream)
            & ~blank_vehicle(doc) & time.isNotNull())
    if condition is not None:
        keep = keep & condition
    return J.select_where(decode(messages), keep, [
        J.as_string(doc, "vehicle_id").alias("vehicle_id"), time.alias("reported_at"), *columns])


def device_alerts(messages: DataFrame) -> DataFrame:
    """Alerts that devices raised, one row per vehicle, time and code; the
    severity is that of the message received first."""
    code = J.as_string(F.col("_doc"), "alert_code")
    rows = _from_vehicle(messages, "vehicle-alerts", [
        code.alias("alert_code"), J.as_string(F.col("_doc"), "severity").alias("severity"),
        F.col("recv_seq").alias("recv_seq")], code.isNotNull())
    return (keep_last(rows, ["vehicle_id", "reported_at", "alert_code"], [F.asc("recv_seq")])
            .select("vehicle_id", F.col("reported_at").alias("alerted_at"), "alert_code", "severity"))


def device_alert_context(alerts: DataFrame, readings: DataFrame, max_age="1 hour") -> DataFrame:
    """Each device alert with the vehicle's last reading at or before it, at
    most ``max_age`` old; NULL when there is none.

    Time is cut into slices of ``max_age``, so the reading lies in the alert's
    slice or the one before. Only readings of such slices are shuffled, each
    into its own slice and the next, where one ordered pass finds the last
    reading before every alert. A busy vehicle is spread over its slices."""
    measures = ("speed", "engine_temp", "fuel_level")
    here = bucket_index("alerted_at", max_age)
    wanted = alerts.select("vehicle_id", F.explode(F.array(here, here - 1)).alias("_slice")).distinct()
    near = (readings.select("vehicle_id", "event_time", *measures)
            .withColumn("_slice", bucket_index("event_time", max_age))
            .join(wanted, ["vehicle_id", "_slice"], "left_semi"))
    known = near.select(
        "vehicle_id", F.explode(F.array("_slice", F.col("_slice") + 1)).alias("_slice"),
        F.col("event_time").alias("_at"), F.struct("event_time", *measures).alias("_reading"))
    raised = alerts.select("vehicle_id", here.alias("_slice"), F.col("alerted_at").alias("_at"),
                           F.struct("alert_code", "severity").alias("_alert"))
    # At the same instant the reading comes first (its alert is NULL).
    w = (Window.partitionBy("vehicle_id", "_slice").orderBy("_at", F.col("_alert").isNotNull())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (known.unionByName(raised, allowMissingColumns=True)
              .withColumn("_last", F.last("_reading", ignorenulls=True).over(w))
              .where(F.col("_alert").isNotNull()))
    age = F.unix_micros("_at") - F.unix_micros("_last.event_time")
    last = F.when(age <= to_micros(max_age), F.col("_last"))
    return placed.select("vehicle_id", F.col("_at").alias("alerted_at"), "_alert.alert_code", "_alert.severity",
                         last["event_time"].alias("reading_time"), *[last[m].alias(m) for m in measures])


def fault_code_history(messages: DataFrame) -> DataFrame:
    """Per vehicle and trouble code: first and last report, the number of
    report times that list it, and whether the vehicle's newest list still
    does. A list without codes ends all of them."""
    doc = F.col("_doc")
    listed = F.try_variant_get(doc, "$.dtc", "array<variant>")
    codes = F.transform(F.filter(listed, lambda v: F.schema_of_variant(v) == "STRING"),
                        lambda v: F.try_variant_get(v, "$", "string"))
    reports = _from_vehicle(messages, "vehicle-diagnostics", [codes.alias("codes")],
                            J.kind(doc, "dtc").startswith("ARRAY"))
    # A report without codes keeps one row, with a NULL code, for its time.
    listings = reports.select("vehicle_id", "reported_at", F.explode_outer("codes").alias("code")).distinct()
    per_code = (listings.groupBy("vehicle_id", "code")
                .agg(F.min("reported_at").alias("first_reported"), F.max("reported_at").alias("last_reported"),
                     F.count("*").alias("reports")))
    newest = F.max("last_reported").over(Window.partitionBy("vehicle_id"))
    return (per_code.withColumn("active", F.col("last_reported") == newest)
            .where(F.col("code").isNotNull()))


def payload_field_report(messages: DataFrame) -> DataFrame:
    """Per message kind, top-level payload field and JSON type: how many
    messages carry it, when it was first and last received, and whether it is
    one of the reading fields that telemetry keeps."""
    topic = F.col("mqtt_topic")
    fields = J.select_where(
        decode(messages), F.col("_doc").isNotNull() & route_topic(topic).isNotNull(),
        [F.element_at(topic_levels(topic), 3).alias("kind"), F.col("received_at").alias("received_at"),
         F.map_entries(F.try_variant_get(F.col("_doc"), "$", "map<string,variant>")).alias("fields")])
    each = fields.select("kind", "received_at", F.inline("fields").alias("field", "value"))
    return (each.groupBy("kind", "field", J.type_name(F.col("value")).alias("json_type"))
            .agg(F.count("*").alias("messages"), F.min("received_at").alias("first_seen"),
                 F.max("received_at").alias("last_seen"))
            .withColumn("in_schema", F.col("field").isin(*READING_COLUMNS)))


# The same results in DuckDB SQL. DuckDB's own JSON functions read a payload's
# fields by path; keys are listed with json_keys.
_DEVICE_SQL = """WITH m AS (
  SELECT *, TRY(decode(payload)) AS txt, string_split(mqtt_topic, '/') AS lv FROM device_messages),
d AS (
  SELECT *, lv[3] AS kind, CAST(txt AS JSON) AS doc FROM m
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' AND len(lv) = 3 AND lv[1] = 'fleet'
    AND lv[3] IN ('telemetry', 'alerts', 'diagnostics')),
v AS (
  SELECT *, doc->>'$.vehicle_id' AS vehicle_id,
         date_trunc('millisecond', TRY_CAST(doc->>'$.timestamp' AS TIMESTAMPTZ)) AS ts
  FROM d
  WHERE json_type(doc, '$.vehicle_id') = 'VARCHAR' AND trim(doc->>'$.vehicle_id') <> ''
    AND json_type(doc, '$.timestamp') = 'VARCHAR'
    AND regexp_full_match(doc->>'$.timestamp',
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
    AND TRY_CAST(doc->>'$.timestamp' AS TIMESTAMPTZ) IS NOT NULL)
"""

DEVICE_ALERT_CONTEXT_SQL = _DEVICE_SQL + """, a AS (
  SELECT vehicle_id, ts, doc->>'$.alert_code' AS alert_code,
         CASE WHEN json_type(doc, '$.severity') = 'VARCHAR' THEN doc->>'$.severity' END AS severity
  FROM v WHERE kind = 'alerts' AND json_type(doc, '$.alert_code') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts, doc->>'$.alert_code' ORDER BY recv_seq) = 1),
r AS (
  SELECT * FROM vehicle_readings
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY ingest_seq DESC) = 1)
SELECT a.vehicle_id, timezone('UTC', a.ts) AS alerted_at, a.alert_code, a.severity,
       timezone('UTC', r.event_time) AS reading_time, r.speed, r.engine_temp, r.fuel_level
FROM a LEFT JOIN r ON r.vehicle_id = a.vehicle_id AND r.event_time <= a.ts
                  AND r.event_time >= a.ts - INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY a.vehicle_id, a.ts, a.alert_code ORDER BY r.event_time DESC NULLS LAST) = 1"""

FAULT_CODE_HISTORY_SQL = _DEVICE_SQL + """, g AS (
  SELECT *, max(ts) OVER (PARTITION BY vehicle_id) AS newest
  FROM v WHERE kind = 'diagnostics' AND json_type(doc, '$.dtc') = 'ARRAY'),
c AS (SELECT vehicle_id, ts, newest, unnest(CAST(doc->'$.dtc' AS JSON[])) AS item FROM g)
SELECT vehicle_id, item->>'$' AS code, timezone('UTC', min(ts)) AS first_reported,
       timezone('UTC', max(ts)) AS last_reported, count(DISTINCT ts) AS reports, max(ts) = any_value(newest) AS active
FROM c WHERE json_type(item) = 'VARCHAR' GROUP BY vehicle_id, item->>'$'"""

PAYLOAD_FIELD_REPORT_SQL = _DEVICE_SQL + """, f AS (
  SELECT kind, received_at, unnest(map_entries(CAST(doc AS MAP(VARCHAR, JSON)))) AS e FROM d)
SELECT kind, e.key AS field,
       CASE coalesce(json_type(e.value), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS messages, timezone('UTC', min(received_at)) AS first_seen,
       timezone('UTC', max(received_at)) AS last_seen,
       e.key IN ('vehicle_id', 'vehicle_type', 'timestamp', 'latitude', 'longitude', 'speed', 'engine_temp',
                 'fuel_level', 'odometer', 'battery_voltage') AS in_schema
FROM f GROUP BY 1, 2, 3"""
