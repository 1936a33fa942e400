"""Date and time arithmetic on TIMESTAMP_NTZ columns. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MINUTES_PER_DAY = 24 * 60
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_MICROSECOND = "INTERVAL 1 MICROSECOND"


def minutes_interval(minutes: int) -> Column:
    return F.expr(f"INTERVAL {minutes:d} MINUTES")


def week_start(ts: Column | str) -> Column:
    """Return the Monday of the timestamp's calendar week."""
    return F.trunc(F.to_date(ts), "week")


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which would apply the session time zone."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed seconds with microsecond precision."""
    return (F.col(end) - F.col(start)).cast("decimal(20, 6)").cast("double")


def to_microseconds(ts: Column | str) -> Column:
    """Convert a timestamp to epoch microseconds. Avoids ``timestamp_diff``, which would apply the session time zone."""
    return F.call_function(
        "div",
        (F.col(ts) if isinstance(ts, str) else ts) - F.expr(_EPOCH),
        F.expr(_MICROSECOND),
    )


def from_microseconds(micros_col: str) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of ``to_microseconds``."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * F.col(micros_col)


def time_bucket(ts: Column | str, width_minutes: int) -> Column:
    """Return a sequential time bucket index. Buckets span at most ``width_minutes`` and realign at each midnight."""
    buckets_per_day = -(-_MINUTES_PER_DAY // width_minutes)
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    return F.unix_date(F.to_date(ts)).cast("long") * buckets_per_day + F.floor(
        minute_of_day / width_minutes
    )
