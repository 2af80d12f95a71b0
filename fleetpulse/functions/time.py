"""Time windows, epoch-aligned buckets and ISO-8601 parsing.

Dashboard lookbacks are strict and open-ended: "last hour" keeps readings with
``event_time > now - 1 hour`` and no upper bound, so readings stamped after
``now`` (device clocks running ahead) still count. Ranges are strict at both
ends. ``now`` is always an argument; no checked query reads the wall clock.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc

# Default "now" of the dashboard queries and the default chart range.
DEFAULT_NOW = datetime(2026, 3, 5, 0, 0, 0, tzinfo=UTC)
DEFAULT_RANGE_START = datetime(2026, 3, 3, 6, 0, 0, tzinfo=UTC)
DEFAULT_RANGE_END = datetime(2026, 3, 3, 12, 0, 0, tzinfo=UTC)

# ISO-8601 date and time as devices send it: a 'T' separator, 0 to 6 fraction
# digits, and 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                       r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z")

_UNITS = {"microsecond": 1e-6, "millisecond": 1e-3, "second": 1, "minute": 60,
          "hour": 3600, "day": 86400, "week": 604800}


def as_timedelta(value) -> timedelta:
    """Accept a timedelta, a number of seconds or text such as '10 minutes'."""
    if isinstance(value, timedelta):
        return value
    if isinstance(value, (int, float)):
        return timedelta(seconds=value)
    match = re.fullmatch(r"\s*([0-9]+(?:\.[0-9]+)?)\s*([a-z]+?)s?\s*", str(value).lower())
    if not match or match.group(2) not in _UNITS:
        raise ValueError(f"not a duration: {value!r}")
    return timedelta(seconds=float(match.group(1)) * _UNITS[match.group(2)])


def interval_text(value) -> str:
    """A duration as the text Spark's window functions accept."""
    micros = to_micros(value)
    return f"{micros} microseconds"


def to_micros(value) -> int:
    delta = as_timedelta(value)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def as_instant(value) -> datetime:
    """A timezone-aware datetime; naive values and text are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value


def instant(value) -> Column:
    """A timestamp literal for an instant."""
    return F.lit(as_instant(value))


def within_last(col: Column | str, now=DEFAULT_NOW, lookback="1 hour") -> Column:
    """``col > now - lookback``, with no upper bound."""
    col = F.col(col) if isinstance(col, str) else col
    return col > F.lit(as_instant(now) - as_timedelta(lookback))


def strictly_between(col: Column | str, start=DEFAULT_RANGE_START,
                     end=DEFAULT_RANGE_END) -> Column:
    """``start < col < end``."""
    col = F.col(col) if isinstance(col, str) else col
    return (col > instant(start)) & (col < instant(end))


def bucket_index(col: Column | str, size) -> Column:
    """Index of the epoch-aligned, half-open bucket of ``size`` holding ``col``."""
    col = F.col(col) if isinstance(col, str) else col
    return F.floor(F.unix_micros(col) / F.lit(to_micros(size))).cast("long")


def bucket_start(col: Column | str, size) -> Column:
    """Start of the epoch-aligned bucket of ``size`` holding ``col``."""
    return bucket_index_start(bucket_index(col, size), size)


def bucket_index_start(index: Column, size) -> Column:
    return F.timestamp_micros(index * F.lit(to_micros(size)))


def micros_between(later: Column, earlier: Column) -> Column:
    """Exact microseconds from ``earlier`` to ``later`` as a long."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def hours_between(later: Column, earlier: Column) -> Column:
    return micros_between(later, earlier) / F.lit(3_600_000_000.0)


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text to a UTC instant truncated to milliseconds; NULL when the
    text has another shape or names no real calendar date and time."""
    parsed = F.try_to_timestamp(text)
    return F.when(text.rlike(ISO_INSTANT_PATTERN) & parsed.isNotNull(),
                  F.date_trunc("millisecond", parsed))
