"""Calendar arithmetic on zone-free timestamps.

All inputs are ``timestamp_ntz``: wall-clock times as written in the dumps.
Every expression here works on the calendar fields only, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Sunday first, indexed by Spark's dayofweek (1..7).
WEEKDAYS_FROM_SUNDAY = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_boundaries(start: Column | str, end: Column | str) -> Column:
    """Midnights crossed from ``start`` to ``end`` (negative when end is earlier).

    23:30 to 00:10 the next day is one day, although only 40 minutes pass.
    """
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Whole-minute marks crossed from ``start`` to ``end``.

    Equal to the difference of both times cut to the minute, so 10:00:59 to
    11:00:00 counts 60 although 59 seconds short of an hour pass.
    """
    s, e = _col(start), _col(end)
    return (
        F.datediff(F.to_date(e), F.to_date(s)).cast("long") * 1440
        + (F.hour(e) - F.hour(s)) * 60
        + (F.minute(e) - F.minute(s))
    )


def weekday_number(ts: Column | str) -> Column:
    """Weekday of a time, Sunday 1 to Saturday 7."""
    return F.dayofweek(_col(ts))


def weekday_name(ts: Column | str) -> Column:
    """English weekday name of a time, independent of locale and zone."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS_FROM_SUNDAY])
    return F.element_at(names, F.dayofweek(_col(ts)))


def shifted_weekday_name(day_number: Column | str) -> Column:
    """Name of the day ``day_number`` days after Monday 1900-01-01.

    This is what a weekday *name* function returns when it is handed a weekday
    *number* as if it were a date: 1 (Sunday) comes out as Tuesday, and every
    label is two days late. The as-written weekday report keeps this labelling.
    """
    base = F.lit("1900-01-01").cast("date")
    return weekday_name(F.date_add(base, _col(day_number).cast("int")))
