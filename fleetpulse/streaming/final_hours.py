"""Hourly figures that never change once published.

Readings count until their hour is complete: when the greatest event time seen
has passed the hour's end by a delay, the hour is appended to the published
table. Readings that land later are left to the tables that can take
corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.time import interval_text
from fleetpulse.operators.dedup import CURRENT_READINGS_SQL
from fleetpulse.streaming.common import with_trigger

MEASURES = ("speed", "engine_temp", "fuel_level")


def start_final_hours(readings: DataFrame, table_path: str, checkpoint_dir: str, delay="10 minutes",
                      trigger: str | None = "10 seconds") -> StreamingQuery:
    """Publish each vehicle's hours at ``table_path`` as they close.

    ``readings`` is a deduplicated stream. Copies that it still holds, because
    they landed far apart or a batch was written twice, are settled here: the
    first to land counts. State holds the readings of open hours only, and the
    file sink's own log keeps a restart from publishing an hour again."""
    hour = F.window("event_time", "1 hour")
    # Keyed by the hour as well, a reading stays welcome until the hour closes, not only its own minute.
    once = (readings.withWatermark("event_time", interval_text(delay))
            .groupBy("vehicle_id", hour.alias("w"), F.unix_micros("event_time")).agg(F.min(F.struct("ingest_seq", *MEASURES)).alias("r"))
            .select("vehicle_id", F.window_time("w").alias("within"), "r"))
    hours = once.groupBy("vehicle_id", F.window("within", "1 hour").alias("w")).agg(
        F.count("*").alias("total_records"), F.avg("r.speed").alias("avg_speed"), F.max("r.speed").alias("max_speed"),
        F.avg("r.engine_temp").alias("avg_engine_temp"), F.min("r.fuel_level").alias("min_fuel_level"))
    rows = hours.select("vehicle_id", F.col("w.start").alias("hour"), *hours.columns[2:])
    writer = (rows.writeStream.format("parquet").outputMode("append").option("path", table_path)
              .option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, trigger).start()


def read_final_hours(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path)


# What one run over a log that is there as a whole publishes, in DuckDB SQL.
FINAL_HOURS_SQL = f"""WITH readings AS ({CURRENT_READINGS_SQL.replace("DESC", "ASC")})
SELECT vehicle_id, date_trunc('hour', timezone('UTC', event_time)) AS hour, count(*) AS total_records, avg(speed) AS avg_speed,
       max(speed) AS max_speed, avg(engine_temp) AS avg_engine_temp, min(fuel_level) AS min_fuel_level
FROM readings GROUP BY 1, 2
HAVING hour + INTERVAL 70 MINUTE <= (SELECT timezone('UTC', max(event_time)) FROM vehicle_readings)"""
