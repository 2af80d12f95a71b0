"""Device messages: validation, routing, keying, enrichment and parsing.

A device publishes JSON on ``fleet/<vehicle>/<kind>``. The bridge decodes the
payload, routes it to a stream by kind, keys it by vehicle and adds a few
fields. Every message either passes or gets exactly one reason, first match
wins:

* ``bad_encoding``   -- the payload is not valid UTF-8;
* ``malformed_json`` -- it is not a JSON object;
* ``unroutable``     -- the topic is not exactly ``fleet/<any>/<kind>`` with kind
  telemetry, alerts or diagnostics (case-sensitive; the middle level may be
  empty);

and, for telemetry only:

* ``missing_key``    -- ``vehicle_id`` absent, null, not a string or blank;
* ``missing_field``  -- a required field is absent (an explicit null passes);
* ``bad_timestamp``  -- the time is not ISO-8601 with 0-6 fraction digits and
  ``Z`` or an offset, or names no real date;
* ``bad_type``       -- a measure is neither a JSON number nor null.

All of it is column expressions over one VARIANT parse per message, so the
whole bridge is a map-only stage: no shuffle until readings are keyed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import json as J
from fleetpulse.functions.time import (bucket_index, bucket_index_start, parse_iso_instant,
                                       to_micros)
from fleetpulse.operators.dedup import keep_last
from fleetpulse.operators.quality import running_totals

# Topic kinds a device may publish and the stream each routes to.
ROUTES = (("telemetry", "vehicle-telemetry"), ("alerts", "vehicle-alerts"),
          ("diagnostics", "vehicle-diagnostics"))
# message_type by the first kind found anywhere in the topic text.
MESSAGE_TYPES = (("telemetry", "telemetry"), ("alerts", "alert"), ("diagnostics", "diagnostic"))
BRIDGE_VERSION = "1.0.0"
TOPIC_ROOT = "fleet"

REQUIRED_FIELDS = ("timestamp", "latitude", "longitude", "speed", "engine_temp", "fuel_level")
MEASURES = ("latitude", "longitude", "speed", "engine_temp", "fuel_level")
TELEMETRY_STREAM = "vehicle-telemetry"
# Faults that may leave a message's vehicle and time readable.
REPAIRABLE = ("missing_key", "missing_field", "bad_type")
JSON_NUMBER = r"^\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*\z"


def decode(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_utf8`` (payload is valid UTF-8), ``_text`` and ``_doc`` (VARIANT
    of the payload when it is a JSON object)."""
    text = F.col(payload).cast("string")
    utf8 = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    return (messages.withColumn("_utf8", utf8)
            .withColumn("_text", F.when(F.col("_utf8"), text))
            .withColumn("_doc", J.parse_object(F.col("_text"))))


def topic_levels(topic: Column) -> Column:
    return F.split(topic, "/", -1)


def route_topic(topic: Column) -> Column:
    """Destination stream of an MQTT topic, NULL when no route matches."""
    levels = topic_levels(topic)
    kind = F.element_at(levels, 3)
    chain = None
    for name, stream in ROUTES:
        cond = ((F.size(levels) == 3) & (F.element_at(levels, 1) == TOPIC_ROOT) & (kind == name))
        chain = F.when(cond, stream) if chain is None else chain.when(cond, stream)
    return chain


def message_type(topic: Column) -> Column:
    """First kind contained anywhere in the topic text; NULL when none."""
    chain = None
    for needle, label in MESSAGE_TYPES:
        cond = topic.contains(needle)
        chain = F.when(cond, label) if chain is None else chain.when(cond, label)
    return chain


def message_key(doc: Column, topic: Column) -> Column:
    """Partition key: the payload's vehicle_id as text when the field is
    present (NULL for a JSON null), else the second topic level of a
    ``fleet/...`` topic, else 'unknown'; an empty key is NULL."""
    levels = topic_levels(topic)
    from_topic = (F.when((F.element_at(levels, 1) == TOPIC_ROOT) & (F.size(levels) >= 2),
                         F.element_at(levels, 2)).otherwise(F.lit("unknown")))
    key = F.when(J.is_present(doc, "vehicle_id"), J.as_text(doc, "vehicle_id")).otherwise(from_topic)
    return F.when(key != "", key)


def blank_vehicle(doc: Column) -> Column:
    """The payload's vehicle_id is absent, not a string, or white space only."""
    vid = J.as_string(doc, "vehicle_id")
    return vid.isNull() | vid.rlike(r"^\s*$")


def reject_reason(doc: Column, utf8: Column, topic: Column) -> Column:
    """The first reason a message is rejected, NULL when it is accepted."""
    stream = route_topic(topic)
    missing_key = blank_vehicle(doc)
    missing_field = F.lit(False)
    for name in REQUIRED_FIELDS:
        missing_field = missing_field | ~J.is_present(doc, name)
    bad_time = parse_iso_instant(J.as_string(doc, "timestamp")).isNull()
    bad_type = F.lit(False)
    for name in MEASURES:
        bad_type = bad_type | ~(J.is_number(doc, name) | J.is_json_null(doc, name))
    return (F.when(~utf8, "bad_encoding")
            .when(doc.isNull(), "malformed_json")
            .when(stream.isNull(), "unroutable")
            .when(stream != TELEMETRY_STREAM, F.lit(None))
            .when(missing_key, "missing_key")
            .when(missing_field, "missing_field")
            .when(bad_time, "bad_timestamp")
            .when(bad_type, "bad_type"))


def classify(messages: DataFrame) -> DataFrame:
    """Decoded messages with ``_stream`` and ``reject_reason``."""
    decoded = decode(messages)
    return (decoded.withColumn("_stream", route_topic(F.col("mqtt_topic")))
            .withColumn("reject_reason", reject_reason(F.col("_doc"), F.col("_utf8"),
                                                       F.col("mqtt_topic"))))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Every message with ``accepted`` and at most one ``reject_reason``."""
    return classify(messages).select(
        "recv_seq", F.col("reject_reason").isNull().alias("accepted"), "reject_reason")


def judged_messages(messages: DataFrame) -> DataFrame:
    """Messages as received, with their verdict."""
    return classify(messages).select(*messages.columns, "reject_reason",
                                     F.col("reject_reason").isNull().alias("accepted"))


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected messages as received, with their reason."""
    return (classified.where(F.col("reject_reason").isNotNull())
            .select("recv_seq", "mqtt_topic", "payload", "qos", "dup", "received_at",
                    "reject_reason"))


def enriched_value(text: Column, topic: Column, processed_at: Column) -> Column:
    """Payload JSON with every field kept and mqtt_topic, processed_at,
    bridge_version and message_type added or overwritten."""
    added_names = ["mqtt_topic", "processed_at", "bridge_version", "message_type"]
    fields = F.from_json(text, "map<string,variant>")
    kept = F.map_filter(fields, lambda k, v: ~k.isin(*added_names))
    stamp = F.date_format(processed_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    added = F.map_filter(
        F.create_map(F.lit("mqtt_topic"), topic.cast("variant"),
                     F.lit("processed_at"), stamp.cast("variant"),
                     F.lit("bridge_version"), F.lit(BRIDGE_VERSION).cast("variant"),
                     F.lit("message_type"), message_type(topic).cast("variant")),
        lambda k, v: v.isNotNull())
    return F.to_json(F.map_concat(kept, added))


def bridge_route_messages(messages: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Routable JSON-object messages with their stream, key, type and
    enriched JSON. ``processed_at`` defaults to the time of the run."""
    stamp = F.current_timestamp() if processed_at is None else F.lit(processed_at)
    routed = decode(messages).withColumn("topic", route_topic(F.col("mqtt_topic")))
    routed = routed.where(F.col("_doc").isNotNull() & F.col("topic").isNotNull())
    return routed.select(
        "recv_seq", "topic", message_key(F.col("_doc"), F.col("mqtt_topic")).alias("key"),
        message_type(F.col("mqtt_topic")).alias("message_type"),
        enriched_value(F.col("_text"), F.col("mqtt_topic"), stamp).alias("value"))


def reading_columns(doc: Column) -> list[Column]:
    """The ten reading fields, each NULL unless its JSON type is right."""
    return [J.as_string(doc, "vehicle_id").alias("vehicle_id"),
            parse_iso_instant(J.as_string(doc, "timestamp")).alias("timestamp"),
            J.as_string(doc, "vehicle_type").alias("vehicle_type"),
            J.as_double(doc, "latitude").alias("latitude"),
            J.as_double(doc, "longitude").alias("longitude"),
            J.as_double(doc, "speed").alias("speed"),
            J.as_double(doc, "engine_temp").alias("engine_temp"),
            J.as_double(doc, "fuel_level").alias("fuel_level"),
            J.as_int(doc, "odometer").alias("odometer"),
            J.as_double(doc, "battery_voltage").alias("battery_voltage")]


def accepted_readings(messages: DataFrame) -> DataFrame:
    """Typed readings of accepted telemetry messages, one row per message.
    Verdict and fields come from one projection over the parsed payload, and
    the filter runs on that projection's output, so each payload is parsed
    once."""
    doc = F.col("_doc")
    topic = F.col("mqtt_topic")
    accepted = (reject_reason(doc, F.col("_utf8"), topic).isNull()
                & (route_topic(topic) == TELEMETRY_STREAM))
    columns = [F.col("recv_seq").alias("recv_seq"), F.col("received_at").alias("received_at"),
               *reading_columns(doc)]
    return J.select_where(decode(messages), accepted, columns)


def repaired_readings(quarantined: DataFrame) -> DataFrame:
    """Readings of rejected telemetry messages that still name a vehicle and a
    valid time, one row per message.

    The vehicle may come from the topic, and numbers from strings that hold
    nothing else; other measures are NULL."""
    doc, from_topic = F.col("_doc"), F.element_at(topic_levels(F.col("mqtt_topic")), 2)
    vehicle = (F.when(~blank_vehicle(doc), J.as_string(doc, "vehicle_id"))
               .when(~from_topic.rlike(r"^\s*$"), from_topic))
    time = parse_iso_instant(J.as_string(doc, "timestamp"))

    def number(name: str) -> Column:
        written = F.regexp_extract(J.as_string(doc, name), JSON_NUMBER, 1)
        return F.coalesce(J.as_double(doc, name), written.try_cast("double")).alias(name)

    return J.select_where(
        decode(quarantined), F.col("reject_reason").isin(*REPAIRABLE) & vehicle.isNotNull() & time.isNotNull(),
        [vehicle.alias("vehicle_id"), time.alias("timestamp"), *[number(m) for m in MEASURES],
         F.col("recv_seq").alias("recv_seq"), F.col("received_at").alias("received_at")])


def ingest_device_messages(messages: DataFrame) -> DataFrame:
    """The keyed readings table from raw messages: accepted telemetry, one row
    per (vehicle_id, timestamp), the latest received message winning."""
    rows = accepted_readings(messages)
    table = keep_last(rows, ["vehicle_id", "timestamp"],
                      [F.desc("received_at"), F.desc("recv_seq")])
    return table.select("vehicle_id", "timestamp", "vehicle_type", "latitude", "longitude", "speed",
                        "engine_temp", "fuel_level", "odometer", "battery_voltage")


def ingest_throughput(messages: DataFrame, bucket="10 seconds") -> DataFrame:
    """Received, accepted and rejected messages per epoch-aligned bucket of
    receive time, the rate per second and running totals."""
    judged = classify(messages).select(
        bucket_index("received_at", bucket).alias("_bucket"),
        F.col("reject_reason").isNull().alias("_ok"))
    counts = (judged.groupBy("_bucket")
              .agg(F.count("*").alias("received"), F.count_if("_ok").cast("long").alias("accepted")))
    counts = counts.withColumn("rejected", F.col("received") - F.col("accepted"))
    totals = running_totals(counts, "_bucket", ["received", "accepted"])
    seconds = to_micros(bucket) / 1_000_000
    return totals.select(bucket_index_start(F.col("_bucket"), bucket).alias("bucket_start"),
                         "received", "accepted", "rejected",
                         (F.col("received") / F.lit(float(seconds))).alias("rate_per_second"),
                         "total_received", "total_accepted")


# DuckDB statements of the message checks, for result checks.
_ISO_SQL = ("'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
            "(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$'")
_NUMBER_SQL = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')"
_CLASSIFIED_SQL = f"""WITH m AS (
  SELECT *, TRY(decode(payload)) AS txt FROM device_messages),
j AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                 THEN txt END AS doc,
         string_split(mqtt_topic, '/') AS lv FROM m),
c AS (
  SELECT *, CASE WHEN len(lv) = 3 AND lv[1] = 'fleet'
                  AND lv[3] IN ('telemetry', 'alerts', 'diagnostics')
                 THEN 'vehicle-' || lv[3] END AS stream,
         json_extract_string(doc, '$.timestamp') AS ts_text FROM j),
classified AS (
  SELECT *, CASE
    WHEN txt IS NULL THEN 'bad_encoding'
    WHEN doc IS NULL THEN 'malformed_json'
    WHEN stream IS NULL THEN 'unroutable'
    WHEN stream <> 'vehicle-telemetry' THEN NULL
    WHEN coalesce(json_type(doc, '$.vehicle_id') <> 'VARCHAR', true)
      OR regexp_full_match(json_extract_string(doc, '$.vehicle_id'), '[ \\t\\n\\r\\f\\v]*')
      THEN 'missing_key'
    WHEN json_type(doc, '$.timestamp') IS NULL OR json_type(doc, '$.latitude') IS NULL
      OR json_type(doc, '$.longitude') IS NULL OR json_type(doc, '$.speed') IS NULL
      OR json_type(doc, '$.engine_temp') IS NULL OR json_type(doc, '$.fuel_level') IS NULL
      THEN 'missing_field'
    WHEN json_type(doc, '$.timestamp') <> 'VARCHAR' OR NOT regexp_full_match(ts_text, {_ISO_SQL})
      OR TRY_CAST(ts_text AS TIMESTAMPTZ) IS NULL THEN 'bad_timestamp'
    WHEN json_type(doc, '$.latitude') NOT IN {_NUMBER_SQL} AND json_type(doc, '$.latitude') <> 'NULL'
      OR json_type(doc, '$.longitude') NOT IN {_NUMBER_SQL} AND json_type(doc, '$.longitude') <> 'NULL'
      OR json_type(doc, '$.speed') NOT IN {_NUMBER_SQL} AND json_type(doc, '$.speed') <> 'NULL'
      OR json_type(doc, '$.engine_temp') NOT IN {_NUMBER_SQL} AND json_type(doc, '$.engine_temp') <> 'NULL'
      OR json_type(doc, '$.fuel_level') NOT IN {_NUMBER_SQL} AND json_type(doc, '$.fuel_level') <> 'NULL'
      THEN 'bad_type' END AS reason
  FROM c)
"""

VALIDATE_MESSAGES_SQL = _CLASSIFIED_SQL + """
SELECT recv_seq, reason IS NULL AS accepted, reason AS reject_reason FROM classified"""


def typed_reading_sql(doc: str) -> str:
    """DuckDB select list of the ten typed reading fields of a JSON column."""
    def num(name: str) -> str:
        return (f"CASE WHEN json_type({doc}, '$.{name}') IN {_NUMBER_SQL} "
                f"THEN CAST(json_extract({doc}, '$.{name}') AS DOUBLE) END AS {name}")

    def text(name: str) -> str:
        return (f"CASE WHEN json_type({doc}, '$.{name}') = 'VARCHAR' "
                f"THEN json_extract_string({doc}, '$.{name}') END")

    ts = text("timestamp")
    return f"""{text("vehicle_id")} AS vehicle_id,
       CASE WHEN regexp_full_match({ts}, {_ISO_SQL})
            THEN timezone('UTC', date_trunc('millisecond', TRY_CAST({ts} AS TIMESTAMPTZ))) END AS timestamp,
       {text("vehicle_type")} AS vehicle_type,
       {num("latitude")}, {num("longitude")}, {num("speed")}, {num("engine_temp")}, {num("fuel_level")},
       CASE WHEN json_type({doc}, '$.odometer') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract({doc}, '$.odometer') AS INTEGER) END AS odometer,
       {num("battery_voltage")}"""


INGEST_DEVICE_MESSAGES_SQL = _CLASSIFIED_SQL + f""", typed AS (
  SELECT recv_seq, received_at, {typed_reading_sql("doc")}
  FROM classified WHERE reason IS NULL AND stream = 'vehicle-telemetry')
SELECT vehicle_id, timestamp, vehicle_type, latitude, longitude, speed, engine_temp, fuel_level,
       odometer, battery_voltage
FROM typed
QUALIFY row_number() OVER (PARTITION BY vehicle_id, timestamp
                           ORDER BY received_at DESC, recv_seq DESC) = 1"""

_TIME_SQL = f"""CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR' AND regexp_full_match(ts_text, {_ISO_SQL})
             THEN timezone('UTC', date_trunc('millisecond', TRY_CAST(ts_text AS TIMESTAMPTZ))) END"""


def _repaired_number_sql(name: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{name}') IN {_NUMBER_SQL} THEN CAST(json_extract(doc, '$.{name}') AS DOUBLE)
            WHEN json_type(doc, '$.{name}') = 'VARCHAR' THEN TRY_CAST(regexp_extract(json_extract_string(doc, '$.{name}'),
              '^[ \\t\\n\\r\\f\\v]*(-?(?:0|[1-9][0-9]*)(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[ \\t\\n\\r\\f\\v]*$', 1) AS DOUBLE) END AS {name}"""


RECOVERED_TELEMETRY_SQL = _CLASSIFIED_SQL + f""", named AS (
  SELECT *, {_TIME_SQL} AS timestamp,
         CASE WHEN json_type(doc, '$.vehicle_id') = 'VARCHAR'
               AND NOT regexp_full_match(json_extract_string(doc, '$.vehicle_id'), '[ \\t\\n\\r\\f\\v]*') THEN json_extract_string(doc, '$.vehicle_id')
              WHEN NOT regexp_full_match(lv[2], '[ \\t\\n\\r\\f\\v]*') THEN lv[2] END AS vehicle_id
  FROM classified WHERE stream = 'vehicle-telemetry')
SELECT vehicle_id, timestamp, {", ".join(_repaired_number_sql(m) for m in MEASURES)}, recv_seq
FROM named WHERE reason IN ('missing_key', 'missing_field', 'bad_type') AND vehicle_id IS NOT NULL AND timestamp IS NOT NULL
  AND (vehicle_id, timestamp) NOT IN (SELECT (vehicle_id, timestamp) FROM named WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY vehicle_id, timestamp ORDER BY received_at DESC, recv_seq DESC) = 1"""

INGEST_THROUGHPUT_SQL = _CLASSIFIED_SQL + """, b AS (
  SELECT CAST(floor(epoch_us(received_at) / 10000000) AS BIGINT) AS k, count(*) AS received,
         count(*) FILTER (WHERE reason IS NULL) AS accepted
  FROM classified GROUP BY 1)
SELECT make_timestamp(k * 10000000) AS bucket_start, received, accepted, received - accepted AS rejected,
       received / 10.0 AS rate_per_second,
       sum(received) OVER (ORDER BY k) AS total_received,
       sum(accepted) OVER (ORDER BY k) AS total_accepted
FROM b"""

# Routing columns of the bridge (all but the enriched value) in DuckDB SQL.
BRIDGE_ROUTES_SQL = _CLASSIFIED_SQL + """
SELECT recv_seq, stream AS topic,
       nullif(CASE WHEN json_type(doc, '$.vehicle_id') IS NOT NULL
                   THEN json_extract_string(doc, '$.vehicle_id') ELSE lv[2] END, '') AS key,
       CASE WHEN contains(mqtt_topic, 'telemetry') THEN 'telemetry'
            WHEN contains(mqtt_topic, 'alerts') THEN 'alert'
            WHEN contains(mqtt_topic, 'diagnostics') THEN 'diagnostic' END AS message_type
FROM classified WHERE doc IS NOT NULL AND stream IS NOT NULL"""
