"""Incremental upkeep of the hourly per-vehicle metrics table and the alerts table.

Newly landed rows can change a vehicle-hour in two ways: the
hour that holds them (new readings, corrections) and the hour of the next
reading of that vehicle, whose distance segment a late row splits. The next
reading that matters lies within the maximum gap (one hour), so the affected
set is each new row's hour and the hour after it. Those vehicle-hours are
recomputed from the readings of the affected hours plus the hour before them
(which holds any previous reading close enough to count), and replace the
stored rows; all other rows stay. The merged table equals a full
recomputation.

Alerts depend on one reading each, so only the keys of the new rows are judged
again. An alert that a correction takes back leaves a row that withdraws it.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import rules
from fleetpulse.functions.time import as_instant, bucket_index, to_micros
from fleetpulse.operators.dedup import READING_KEY, current_readings
from fleetpulse.operators.motion import vehicle_metrics_hourly
from fleetpulse.operators.sequence import sliced_readings

HOUR = "1 hour"
#: Partition column of logs that are stored by date.
STORED_DATE = "event_date"


def affected_hours(new: DataFrame) -> DataFrame:
    """(vehicle_id, _hour) pairs whose metrics the ``new`` rows can change."""
    h = bucket_index("event_time", HOUR)
    return (new.select("vehicle_id", F.explode(F.array(h, h + F.lit(1))).alias("_hour"))
            .distinct())


def _near(log: DataFrame, new: DataFrame, reach: timedelta) -> DataFrame:
    """The rows of the log on the dates that lie within ``reach`` of a row of ``new``.

    Some rows land days late. So the dates are listed one by one, there being
    few, instead of reading all between the first and the last. A log stored by
    ``event_date`` opens no other folders; in others, Parquet skips blocks."""
    first, last = (F.to_date(F.timestamp_micros(F.unix_micros("event_time") + F.lit(sign * to_micros(reach)))) for sign in (-1, 1))
    dates = sorted(row["day"] for row in new.select(F.explode(F.array(first, last)).alias("day")).distinct().collect())
    if STORED_DATE in log.columns:
        return log.where(F.col(STORED_DATE).isin(dates))
    midnight = lambda day: as_instant(datetime(day.year, day.month, day.day))
    spans: list[list[datetime]] = []
    for day in dates:
        if spans and spans[-1][1] == midnight(day):
            spans[-1][1] += timedelta(days=1)
        else:
            spans.append([midnight(day), midnight(day) + timedelta(days=1)])
    wanted = [(F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)) for start, end in spans]
    return log.where(reduce(or_, wanted, F.lit(False)))


def refresh_vehicle_hours(log: DataFrame, new: DataFrame) -> DataFrame:
    """Rows for every vehicle-hour that the ``new`` rows of the landed log can
    change; they replace the stored rows of those vehicle-hours (an affected
    hour that has no readings yields no row and had none).

    Only readings within two hours of a newly landed reading can matter, so
    no more than their dates are read."""
    log = _near(log, new, timedelta(hours=2))
    affected = affected_hours(new)
    context = (affected.select(F.col("vehicle_id").alias("_vehicle"), F.explode(F.array(F.col("_hour"), F.col("_hour") - 1))
                               .alias("_hour")).distinct())
    scoped_log = log.join(context, on=[log["vehicle_id"] == context["_vehicle"],
                                       bucket_index(log["event_time"], HOUR) == context["_hour"]],
                          how="left_semi")
    recomputed = vehicle_metrics_hourly(sliced_readings(scoped_log))
    return (recomputed.withColumn("_hour", bucket_index("hour", HOUR))
            .join(affected, on=["vehicle_id", "_hour"], how="left_semi").drop("_hour"))


def refresh_alerts(log: DataFrame, new: DataFrame, alert_rules=rules.ALERT_RULES) -> DataFrame:
    """Alerts that the ``new`` rows of the landed log raise, change or withdraw.

    One row per reading and rule that any landed copy of the reading matched;
    ``raised`` tells whether the current copy still does."""
    copies = (_near(log, new, timedelta(0))
              .join(new.select(*READING_KEY).distinct(), list(READING_KEY), "left_semi"))
    of_reading = Window.partitionBy(*READING_KEY)
    met = [F.coalesce(rules.compare(column, op, threshold), F.lit(False))
           for _, _, column, op, threshold in alert_rules]
    judged = copies.withColumns({f"_ever{i}": F.max(m).over(of_reading) for i, m in enumerate(met)})
    states = [F.when(F.col(f"_ever{i}"), F.struct(
        F.lit(name).alias("alert_type"), rules.alert_message(name, F.col(column)).alias("alert_message"),
        F.lit(severity).alias("severity"), met[i].alias("raised")))
        for i, (name, severity, column, _, _) in enumerate(alert_rules)]
    rows = current_readings(judged).select(*READING_KEY, F.inline(F.array_compact(F.array(*states))))
    return rows.select(
        rules.alert_id(F.col("vehicle_id"), F.col("event_time"), F.col("alert_type")).alias("alert_id"),
        "vehicle_id", "alert_type", "alert_message", "severity", F.col("event_time").alias("timestamp"), "raised")


def mark_resolved(alerts: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Alerts with ``resolved``: an operator closed their vehicle's alerts of
    their type at or after them. Only the last such action matters."""
    last = (resolutions.groupBy("vehicle_id", F.lower(F.trim("alert_type")).alias("_type"))
            .agg(F.max("resolved_at").alias("_closed_at")))
    return (alerts.drop("resolved").withColumn("_type", F.lower("alert_type"))
            .join(last, ["vehicle_id", "_type"], "left")
            .withColumn("resolved", F.coalesce(F.col("_closed_at") >= F.col("timestamp"), F.lit(False)))
            .drop("_type", "_closed_at"))
