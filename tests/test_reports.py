"""Areas, incidents, device reports and temperature predictions on small cases
worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from fleetpulse.operators import alerts, areas, device_reports, motion, temperature
from fleetpulse.plans.common import readings
from fleetpulse.session import use_utc
from fleetpulse.sources.tables import AREAS_SCHEMA, DEVICE_MESSAGES_SCHEMA
from tests.test_boundaries import readings_df

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def messages_df(spark, rows):
    """Device messages from (topic, payload) pairs, in receive order."""
    use_utc(spark)
    return spark.createDataFrame(
        [(i, topic, bytearray(payload if isinstance(payload, bytes) else json.dumps(payload).encode()), 1, False, at(i))
         for i, (topic, payload) in enumerate(rows)], DEVICE_MESSAGES_SCHEMA)


def test_dwell_counts_visits_and_edges(spark):
    square = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0)]
    bow_tie = [(10.0, 10.0), (11.0, 11.0), (11.0, 10.0), (10.0, 11.0), (10.0, 10.0)]
    outlines = {1: square, 2: [*square[::-1], square[-1]], 3: bow_tie, 4: square[:2], 5: [None, *square[:3]], 6: None}
    regions = spark.createDataFrame(
        [(k, f"Area {k}", "depot", c and [p or (None, 1.0) for p in c]) for k, c in outlines.items()], AREAS_SCHEMA)
    track = [(0.5, 0.5), (1.0, 0.3), (2.0, 2.0), (None, 0.5), (0.0, 0.0), (0.25, 0.75), (10.5, 10.2), (10.8, 10.5)]
    log = readings_df(spark, [{"vehicle_id": "V", "event_time": at(90 * i), "latitude": y, "longitude": x}
                              for i, (y, x) in enumerate(track)])
    found = {r.area_id: (r.visits, r.dwell_minutes) for r in areas.geofence_dwell(log, regions).collect()}
    # The first two fixes are one stay; the third is outside; unusable ones are passed over.
    # Area 5 is the triangle above the diagonal: the first fix lies on it, the second outside.
    # In the bow tie, the left wing is outside and the upper one inside.
    assert found[1] == found[2] == (2, 90.0)
    assert found[5] == (2, 0.0)
    assert 4 not in found and 6 not in found
    assert found.get(3) == (1, 0.0)


def test_episodes_split_at_gaps_and_normal_readings(spark):
    temps = [(0, 111), (30, None), (60, 115), (121, 112), (130, 100), (140, 113), (150, 120)]
    log = readings_df(spark, [{"vehicle_id": "V", "event_time": at(m), "engine_temp": t} for m, t in temps])
    got = sorted((r.started_at.replace(tzinfo=timezone.utc), r.readings, r.worst_value)
                 for r in alerts.alert_episodes(log).collect())
    assert got == [(at(0), 2, 115.0), (at(121), 1, 112.0), (at(140), 2, 120.0)]


def test_alert_context_takes_the_last_reading_within_an_hour(spark):
    def alert(minute, code="E1", vehicle="V"):
        return f"fleet/{vehicle}/alerts", {"vehicle_id": vehicle, "alert_code": code, "severity": 3 if code == "E2" else "high",
                                           "timestamp": at(minute).isoformat()}
    messages = messages_df(spark, [alert(10), alert(10), alert(70, "E2"), alert(71), alert(5), alert(10, vehicle="W"),
                                   ("fleet/V/alerts", {"vehicle_id": "V", "timestamp": at(1).isoformat()})])
    log = readings_df(spark, [{"vehicle_id": "V", "event_time": at(10), "speed": 50}])
    out = device_reports.device_alert_context(device_reports.device_alerts(messages), log).collect()
    got = sorted((r.vehicle_id, r.alerted_at.replace(tzinfo=timezone.utc), r.alert_code, r.severity, r.speed) for r in out)
    assert got == [("V", at(5), "E1", "high", None), ("V", at(10), "E1", "high", 50.0), ("V", at(70), "E2", None, 50.0),
                   ("V", at(71), "E1", "high", None), ("W", at(10), "E1", "high", None)]


def test_fault_codes_end_with_a_list_without_them(spark):
    def report(minute, codes):
        return "fleet/V/diagnostics", {"vehicle_id": "V", "timestamp": at(minute).isoformat(), "dtc": codes}
    messages = messages_df(spark, [report(2, ["P1"]), report(1, ["P1", "P2", "P1", 7, None]), report(1, ["P1"]), report(3, "P9")])
    rows = {r.code: (r.reports, r.active) for r in device_reports.fault_code_history(messages).collect()}
    assert rows == {"P1": (2, True), "P2": (1, False)}
    ended = messages.unionByName(messages_df(spark, [report(9, [])]))
    assert device_reports.fault_code_history(ended).where("active").count() == 0


def test_payload_fields_keep_exact_names_and_types(spark):
    topic = "fleet/V/telemetry"
    messages = messages_df(spark, [(topic, b'{"a":1,"a":"x","A":null,"b c":{"d":1}}'), (topic, b'{"a":1.5,"speed":true}'),
                                   (topic, b"[1]"), ("fleet/V/other", b'{"z":1}')])
    rows = {(r.field, r.json_type): r.in_schema for r in device_reports.payload_field_report(messages).collect()}
    assert rows == {("a", "string"): False, ("A", "null"): False, ("b c", "object"): False, ("a", "number"): False,
                    ("speed", "boolean"): True}


def test_predictions_beat_the_mean_and_ignore_later_temperatures(spark, data_dir):
    rows = readings(spark, f"{data_dir}/sf0.01").cache()
    model = temperature.learn_temperatures(rows)
    out = temperature.predict_temperatures(rows, model)
    later = F.col("event_time") >= F.lit(temperature.DEFAULT_SPLIT)
    changed = rows.withColumn("engine_temp", F.when(later, F.col("engine_temp") + 50).otherwise(F.col("engine_temp")))
    same = temperature.predict_temperatures(changed, temperature.learn_temperatures(changed))
    pairs = out.join(same.drop("engine_temp").withColumnRenamed("predicted_temp", "again"), ["vehicle_id", "timestamp"])
    assert out.where("predicted_temp IS NULL").count() == 0
    assert pairs.where("abs(predicted_temp - again) > 1e-6").count() == 0
    means = temperature.measured(rows).where(~later).groupBy("vehicle_id").agg(F.avg("engine_temp").alias("mean"))
    errors = out.join(means, "vehicle_id").agg(F.avg(F.abs(F.col("engine_temp") - F.col("predicted_temp"))),
                                               F.avg(F.abs(F.col("engine_temp") - F.col("mean")))).first()
    assert errors[0] < 0.85 * errors[1]


def test_predictions_without_history(spark):
    log = readings_df(spark, [{"vehicle_id": "V", "event_time": temperature.DEFAULT_SPLIT, "speed": 50, "engine_temp": 80}])
    out = temperature.predict_temperatures(log, temperature.learn_temperatures(log)).first()
    assert out.predicted_temp == temperature.WARM_ENGINE


def test_hourly_distance_ignores_negative_speeds(spark):
    log = readings_df(spark, [{"vehicle_id": "V", "event_time": at(m), "speed": s} for m, s in ((0, -60), (10, 60), (20, 0))])
    assert motion.vehicle_metrics_hourly(log).first().distance_traveled == 10.0


def test_episodes_pass_over_unknown_measures_and_shuffle_one_row_per_reading(spark):
    """One vehicle, made up for this test, reports every 20 minutes, at times without a speed."""
    speeds = [130, None, 131, 90, 90, 132, None, None, 133, 80, None, 134]
    log = spark.createDataFrame([(i, None if s is None else float(s)) for i, s in enumerate(speeds)], "id long, speed double").selectExpr(
        "'V' AS vehicle_id", "timestamp_micros(1772409600000000 + 1200000000 * id) AS event_time", "speed", "50.0D AS fuel_level", "80.0D AS engine_temp")
    found = alerts.alert_episodes(log)
    assert [(r["readings"], r["worst_value"]) for r in found.orderBy("started_at").collect()] == [(2, 131.0), (2, 133.0), (1, 134.0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\(vehicle_id#\w+, alert_type#\w+, _slice", plan)
