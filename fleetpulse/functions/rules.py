"""Domain rules as column expressions: alert conditions, speed bands, the
efficiency score, per-type speed limits and the battery band.

A comparison with a NULL measure is never true, so a reading with a missing
value never raises an alert.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert rules of the alerts table: (alert_type, severity, column, operator, threshold).
ALERT_RULES = (
    ("High Temperature", "CRITICAL", "engine_temp", ">", 110.0),
    ("Low Fuel", "CRITICAL", "fuel_level", "<", 10.0),
    ("Excessive Speed", "WARNING", "speed", ">", 120.0),
)

# Wording of each rule's alert message: text before and after the value.
ALERT_MESSAGES = {
    "High Temperature": ("Engine temperature ", " C is above 110 C"),
    "Low Fuel": ("Fuel level ", " percent is below 10 percent"),
    "Excessive Speed": ("Speed ", " km/h is above 120 km/h"),
    "Type Speed Limit": ("Speed ", " km/h is above the type limit"),
    "Battery Voltage": ("Battery voltage ", " V is outside 12.0-14.4 V"),
}


def alert_message(alert_type: str, value: Column) -> Column:
    """Readable message naming the condition and the measured value."""
    before, after = ALERT_MESSAGES[alert_type]
    return F.concat(F.lit(before), value.cast("string"), F.lit(after))


# Top speed in km/h beyond which a vehicle type is speeding; other types use
# DEFAULT_SPEED_LIMIT.
TYPE_SPEED_LIMITS = {"truck": 90.0, "van": 100.0, "bus": 70.0,
                     "motorcycle": 125.0, "car": 115.0}
DEFAULT_SPEED_LIMIT = 120.0

# Normal battery band in volts; the bounds themselves are normal.
BATTERY_LOW = 12.0
BATTERY_HIGH = 14.4

# Dashboard thresholds of the critical-alerts panel: rows are selected at these
# levels and labelled by the alert levels above.
PANEL_TEMP = 100.0
PANEL_FUEL = 20.0
PANEL_SPEED = 100.0

# Local hours of day counted as rush hour.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)


def compare(column: str, op: str, threshold: float) -> Column:
    """A rule's condition on its column."""
    col = F.col(column)
    return col > F.lit(threshold) if op == ">" else col < F.lit(threshold)


def alert_condition(alert_type: str) -> Column:
    for name, _, column, op, threshold in ALERT_RULES:
        if name == alert_type:
            return compare(column, op, threshold)
    raise KeyError(alert_type)


def matched_alerts(rules=ALERT_RULES) -> Column:
    """Array of structs (alert_type, severity, alert_message), one per rule
    the reading meets; empty when none."""
    entries = []
    for name, severity, column, op, threshold in rules:
        entries.append(F.when(
            compare(column, op, threshold),
            F.struct(F.lit(name).alias("alert_type"),
                     F.lit(severity).alias("severity"),
                     alert_message(name, F.col(column)).alias("alert_message"))))
    return F.array_compact(F.array(*entries))


def live_alert_rules(limits: Mapping[str, float] | None = None,
                     default_limit: float = DEFAULT_SPEED_LIMIT, low: float = BATTERY_LOW,
                     high: float = BATTERY_HIGH) -> list[tuple[str, str, Column, Column]]:
    """Rules checked as readings arrive: the three table rules plus the
    per-type speed limit and the battery band, as (type, severity,
    condition, measured value)."""
    out = [(name, severity, compare(column, op, threshold), F.col(column))
           for name, severity, column, op, threshold in ALERT_RULES]
    limit = type_speed_limit(normalized_type(), limits, default_limit)
    out.append(("Type Speed Limit", "WARNING", F.col("speed") > limit, F.col("speed")))
    out.append(("Battery Voltage", "WARNING", battery_state("battery_voltage", low, high).isNotNull(),
                F.col("battery_voltage")))
    return out


def matched_conditions(conditions) -> Column:
    """Array of (alert_type, severity, alert_message) for each met condition
    of ``conditions`` given as (type, severity, condition, value)."""
    entries = [F.when(cond, F.struct(F.lit(name).alias("alert_type"),
                                     F.lit(severity).alias("severity"),
                                     alert_message(name, value).alias("alert_message")))
               for name, severity, cond, value in conditions]
    return F.array_compact(F.array(*entries))


def alert_match_count(rules=ALERT_RULES) -> Column:
    """Number of rules the reading meets (0 to len(rules))."""
    total = F.lit(0)
    for _, _, column, op, threshold in rules:
        total = total + F.when(compare(column, op, threshold), 1).otherwise(0)
    return total


def first_alert_label(prefixed: bool = False) -> Column:
    """Most urgent condition first: temperature, then fuel, then speed.
    With ``prefixed`` the label carries its severity as the panel shows it."""
    chain = None
    for name, severity, column, op, threshold in ALERT_RULES:
        label = f"{severity}: {name}" if prefixed else name
        cond = compare(column, op, threshold)
        chain = F.when(cond, label) if chain is None else chain.when(cond, label)
    return chain


def speed_band(speed: Column | str = "speed") -> Column:
    """Speed histogram band; a NULL speed falls in the top band."""
    s = F.col(speed) if isinstance(speed, str) else speed
    return (F.when(s < 30, "0-30 km/h").when(s < 60, "30-60 km/h")
            .when(s < 90, "60-90 km/h").otherwise("90+ km/h"))


def efficiency_points() -> Column:
    """100 for a reading at 40-80 km/h, below 95 C and above 20% fuel; else 70."""
    good = (F.col("speed").between(40, 80) & (F.col("engine_temp") < 95)
            & (F.col("fuel_level") > 20))
    return F.when(good, 100).otherwise(70)


def normalized_type(col: Column | str = "vehicle_type") -> Column:
    """Vehicle type with surrounding spaces removed and lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def type_speed_limit(type_col: Column, limits: Mapping[str, float] | None = None,
                     default: float = DEFAULT_SPEED_LIMIT) -> Column:
    """Speed limit of a normalised vehicle type, ``default`` for other types."""
    limits = TYPE_SPEED_LIMITS if limits is None else limits
    chain = None
    for name, limit in limits.items():
        cond = type_col == F.lit(name)
        chain = F.when(cond, float(limit)) if chain is None else chain.when(cond, float(limit))
    return F.lit(float(default)) if chain is None else chain.otherwise(float(default))


def battery_state(voltage: Column | str = "battery_voltage", low: float = BATTERY_LOW,
                  high: float = BATTERY_HIGH) -> Column:
    """'low' or 'high' outside the normal band, NULL inside it or when unknown."""
    v = F.col(voltage) if isinstance(voltage, str) else voltage
    return F.when(v < low, "low").when(v > high, "high")


def is_rush_hour(ts: Column | str, tz: str = "UTC") -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    local = t if tz == "UTC" else F.from_utc_timestamp(t, tz)
    return F.hour(local).isin(*RUSH_HOURS)


def alert_id(vehicle_id: Column, event_time: Column, alert_type: Column) -> Column:
    """Stable id in 8-4-4-4-12 form from vehicle, event instant and type.

    The vehicle id is length-prefixed so that distinct triples never share
    the hashed text."""
    text = F.concat_ws("|", F.length(vehicle_id).cast("string"), vehicle_id,
                       F.unix_micros(event_time).cast("string"), alert_type)
    h = F.md5(text)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))
