"""Each vehicle's normal engine temperature, learned from its history.

The temperature follows the speed along a line of its own for every vehicle. A
vehicle with little history leans on the slope common to the fleet, and one
without history on the fleet's line. Only sums are gathered per vehicle, so the
work is one pass with partial aggregation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.time import as_instant
from fleetpulse.session import materialize

#: Readings before this time are history, later ones are predicted.
DEFAULT_SPLIT = datetime(2026, 3, 4, tzinfo=timezone.utc)
#: Weight of the fleet's slope in a vehicle's, as a sum of squared speeds.
FLEET_WEIGHT = 2000.0
#: Predicted when there is no history at all: an engine at running temperature.
WARM_ENGINE = 90.0


def measured(readings: DataFrame) -> DataFrame:
    """Readings with a speed and an engine temperature."""
    return (readings.select("vehicle_id", "event_time", "speed", "engine_temp")
            .where(F.col("speed").isNotNull() & F.col("engine_temp").isNotNull()))


def learn_temperatures(readings: DataFrame, split=DEFAULT_SPLIT) -> DataFrame:
    """The model: ``base`` and ``slope`` per vehicle, and of the fleet under a
    NULL vehicle id, from readings before ``split``."""
    history = measured(readings).where(F.col("event_time") < F.lit(as_instant(split)))
    vehicles = materialize(history.groupBy("vehicle_id").agg(
        F.count("*").alias("n"), F.avg("speed").alias("speed"), F.avg("engine_temp").alias("temp"),
        (F.var_pop("speed") * F.count("*")).alias("sxx"),
        (F.covar_pop("speed", "engine_temp") * F.count("*")).alias("sxy")))
    common = F.coalesce(F.try_divide(F.sum("sxy"), F.sum("sxx")), F.lit(0.0))
    mean_temp = F.sum(F.col("temp") * F.col("n")) / F.sum("n")
    mean_speed = F.sum(F.col("speed") * F.col("n")) / F.sum("n")
    fleet = vehicles.agg(common.alias("slope"), F.coalesce(mean_temp - common * mean_speed,
                                                           F.lit(WARM_ENGINE)).alias("base"))
    slope = ((F.col("sxy") + F.lit(FLEET_WEIGHT) * fleet.select("slope").scalar())
             / (F.col("sxx") + F.lit(FLEET_WEIGHT)))
    own = vehicles.withColumn("slope", slope).select(
        "vehicle_id", "slope", (F.col("temp") - F.col("slope") * F.col("speed")).alias("base"))
    return own.unionByName(fleet, allowMissingColumns=True)


def predict_temperatures(readings: DataFrame, model: DataFrame, split=DEFAULT_SPLIT) -> DataFrame:
    """Readings from ``split`` on with the temperature that ``model`` expects."""
    fleet = model.where(F.col("vehicle_id").isNull())
    rows = measured(readings).where(F.col("event_time") >= F.lit(as_instant(split)))
    base = F.coalesce("base", fleet.select("base").scalar())
    slope = F.coalesce("slope", fleet.select("slope").scalar())
    return (rows.join(model.where(F.col("vehicle_id").isNotNull()), "vehicle_id", "left")
            .select("vehicle_id", F.col("event_time").alias("timestamp"), "engine_temp",
                    (base + slope * F.col("speed")).alias("predicted_temp")))
