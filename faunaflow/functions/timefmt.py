"""Wall-clock date and time parts of naive timestamps.

Staging timestamps are TIMESTAMP_NTZ, so casting to string or date applies no
time zone; ``date_format`` is avoided because it goes through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock_time(ts: Column) -> Column:
    """'HH:mm:ss' plus '.fraction' (no trailing zeros) when there are microseconds."""
    return F.substring(ts.cast("string"), 12, 15)


def hour_or_unknown(ts: Column) -> Column:
    """The wall-clock time of ``ts``, NULL when it is exactly midnight (hour unknown)."""
    t = wall_clock_time(ts)
    return F.when(t != F.lit("00:00:00"), t)


def seconds_time(ts: Column) -> Column:
    """'HH:mm:ss' of a timestamp, fraction dropped."""
    return F.substring(ts.cast("string"), 12, 8)
