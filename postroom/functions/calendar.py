"""Calendar expressions on the intake's timestamps (UTC wall-clock time without zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def month_of(ts: Column | str) -> Column:
    """The 'YYYY-MM' label of a timestamp's month."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def weekday_of(ts: Column | str) -> Column:
    """ISO weekday, 1 = Monday to 7 = Sunday."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return ((F.dayofweek(col) + 5) % 7 + 1).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (towards minus infinity)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = F.timestamp_diff("MICROSECOND", s, e)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
