"""Calendar helpers that are independent of the session time zone.

Session dates and years are defined in UTC. Deriving them from the epoch
microseconds keeps results stable even when a session is configured with a
local time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_year(ts: str | Column) -> Column:
    """The UTC calendar year of a timestamp, as int."""
    return F.year(utc_date(ts)).cast("int")


def day_number(day: str | Column) -> Column:
    """Days since 1970-01-01 of a date, for range frames over days."""
    return F.unix_date(_col(day))
