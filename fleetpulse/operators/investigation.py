"""What a vehicle did in the minutes before an alert.

Alerts are looked up in a stored table, and only the readings of their vehicles
and times are read beside them. Time is cut into slices as long as the time
before an alert that counts. That time is then the end of one slice and the
beginning of the next, and running totals from either end of a slice give both
parts. So a task holds one slice of one vehicle and reads it twice, however
densely the vehicle reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.time import as_instant, bucket_index, to_micros
from fleetpulse.operators.alerts import ALERTS_SQL
from fleetpulse.operators.sequence import SLICE_COLUMN


def find_stored_alerts(spark: SparkSession, path: str, vehicle_id: str | None = None, alert_type: str | None = None,
                       severity: str | None = None, start=None, end=None) -> DataFrame:
    """Alerts of the table at ``path`` that match every condition given, with
    ``start < timestamp < end``. Other types and severities lie in folders
    that are not opened; in the rest, files and blocks without the vehicle or
    the time are skipped."""
    alerts = spark.read.parquet(path)
    for name, value in (("vehicle_id", vehicle_id), ("alert_type", alert_type), ("severity", severity)):
        if value is not None:
            alerts = alerts.where(F.col(name) == F.lit(value))
    if start is not None:
        alerts = alerts.where(F.col("timestamp") > F.lit(as_instant(start)))
    if end is not None:
        alerts = alerts.where(F.col("timestamp") < F.lit(as_instant(end)))
    return alerts


def with_lead_up(alerts: DataFrame, readings: DataFrame, lead="10 minutes") -> DataFrame:
    """Each alert with its vehicle's readings of the time ``lead`` before it:
    their number, mean and highest speed, and how far the engine temperature
    had risen since the first of them that knows one. ``readings`` hold one
    row per vehicle and time."""
    key = ["vehicle_id", "timestamp"]
    asked, own = alerts.select(key).distinct(), bucket_index("timestamp", lead)
    wanted = asked.select("vehicle_id", F.explode(F.array(own - 1, own)).alias(SLICE_COLUMN)).distinct()
    near = (readings.withColumn("timestamp", F.col("event_time"))
            .select(*key, own.alias(SLICE_COLUMN), F.unix_micros("timestamp").alias("_at"), "speed", "engine_temp", F.lit(True).alias("_reading"))
            .join(wanted, ["vehicle_id", SLICE_COLUMN], "left_semi"))
    # Where each alert's time begins, in the slice before its own.
    begins = asked.select(*key, (own - 1).alias(SLICE_COLUMN), (F.unix_micros("timestamp") - to_micros(lead)).alias("_at"))
    in_slice = Window.partitionBy("vehicle_id", SLICE_COLUMN)
    before = in_slice.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    onward = in_slice.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def part(value: Column, from_end: Column | None = None) -> Column:
        """Of a reading, over those before it in its slice; of a beginning, over those from it on."""
        return F.when(F.col("_reading"), value.over(before)).otherwise((value if from_end is None else from_end).over(onward))

    parts = near.unionByName(begins, allowMissingColumns=True).select(
        *key, "_reading", "engine_temp", part(F.count("_reading")).alias("_readings"), part(F.count("speed")).alias("_speeds"),
        part(F.sum("speed")).alias("_speed_sum"), part(F.max("speed")).alias("_top_speed"),
        part(F.first("engine_temp", ignorenulls=True), F.last("engine_temp", ignorenulls=True)).alias("_first_temp"))
    known = parts.groupBy(key).agg(
        F.max("_reading").alias("_here"), F.sum("_readings").alias("lead_readings"),
        F.try_divide(F.sum("_speed_sum"), F.sum("_speeds")).alias("lead_avg_speed"), F.max("_top_speed").alias("lead_max_speed"),
        (F.max("engine_temp") - F.coalesce(F.max(F.when(F.col("_reading").isNull(), F.col("_first_temp"))), F.max("_first_temp"))).alias("temp_rise"))
    return (alerts.join(known.where("_here"), key)
            .select(*key, "alert_type", "severity", "lead_readings", "lead_avg_speed", "lead_max_speed", "temp_rise"))


INVESTIGATE_ALERTS_SQL = ALERTS_SQL + """
SELECT a.vehicle_id, timezone('UTC', a.event_time) AS timestamp, a.alert_type, a.severity, count(r.vehicle_id) AS lead_readings,
       avg(r.speed) AS lead_avg_speed, max(r.speed) AS lead_max_speed,
       any_value(own.engine_temp) - arg_min(r.engine_temp, r.event_time) FILTER (WHERE r.engine_temp IS NOT NULL) AS temp_rise
FROM alerts a JOIN readings own ON own.vehicle_id = a.vehicle_id AND own.event_time = a.event_time
LEFT JOIN readings r ON r.vehicle_id = a.vehicle_id AND r.event_time >= a.event_time - INTERVAL 10 MINUTE AND r.event_time < a.event_time
GROUP BY a.vehicle_id, a.event_time, a.alert_type, a.severity"""
