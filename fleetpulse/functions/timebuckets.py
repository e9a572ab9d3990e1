"""Wall-clock time buckets for zone-less timestamps.

``date_trunc`` converts a ``timestamp_ntz`` to the session time zone and back,
which moves readings inside a daylight-saving gap to the next hour. These
helpers rebuild the bucket from the timestamp's own fields instead, so the
result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to its hour, as ``timestamp_ntz``."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def check_tiles_day(minutes: int) -> None:
    """Refuse a bucket width that neither divides an hour nor is whole hours that divide a day."""
    if minutes <= 0 or (60 % minutes and (minutes % 60 or 1440 % minutes)):
        raise ValueError(f"bucket of {minutes} minutes does not tile a day")


def minute_bucket_start(ts: str | Column, minutes: int) -> Column:
    """The start of the ``minutes``-wide bucket holding ``ts``; ``minutes`` divides 60 or is a multiple of 60 dividing 1440."""
    check_tiles_day(minutes)
    t = _col(ts)
    if minutes >= 60:
        hours = minutes // 60
        h = F.floor(F.hour(t) / hours) * hours
        return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), h, F.lit(0), F.lit(0))
    m = F.floor(F.minute(t) / minutes) * minutes
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), m, F.lit(0))


def day_start(ts: str | Column) -> Column:
    """Midnight of the timestamp's calendar day, as ``timestamp_ntz``."""
    return _col(ts).cast("date").cast("timestamp_ntz")


def reading_date(ts: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return _col(ts).cast("date")
