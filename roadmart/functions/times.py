"""Date and time arithmetic independent of the session time zone.

Event times are wall-clock timestamps (`timestamp_ntz`). Functions such as `date_trunc` are avoided
because they convert through the session time zone, which shifts hours around daylight-saving transitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_DAY = 86_400


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal; `lit` would interpret the value in the system time zone."""
    if value.tzinfo is not None:
        raise ValueError(f"Event times have no zone, but got {value.isoformat()}")
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def iso_day_of_week(time: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(time) + 1


def is_weekend(time: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return iso_day_of_week(time) >= 6


def to_epoch_hour(time: Column | str) -> Column:
    """Return the number of wall-clock hours since the epoch, so consecutive hours differ by one."""
    return F.unix_date(F.to_date(time)).cast("long") * 24 + F.hour(time)


def hour_start(epoch_hour: Column | str) -> Column:
    """Return the start of an epoch hour as a `timestamp_ntz`."""
    return F.timestamp_add("HOUR", epoch_hour, timestamp_ntz_lit(EPOCH))


def subtract_hours(time: Column | str, hours: Column | int) -> Column:
    """Subtract `hours` from a wall-clock timestamp."""
    return F.timestamp_add("HOUR", -F.lit(hours), time)


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a zone-aware timestamp to a `timestamp_ntz` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_ntz_lit(EPOCH)
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a zone-aware timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
