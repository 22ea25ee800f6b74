"""Decoding of the scheduler's packed integer dates, times and durations.

Run history stores a start as ``run_date`` (``yyyyMMdd``) and ``run_time``
(``HHmmss``), and a duration as ``run_duration`` (``H..Hmmss``, hours
unbounded).  Everything here is integer arithmetic and built-in
constructors, so it runs inside whole-stage code generation and never
depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(col: Column, n: int) -> Column:
    """Integer division truncating toward zero, like SQL ``div``."""
    c = col.cast("long")
    return ((c - c % n) / n).cast("long")


def packed_seconds(col: Column) -> Column:
    """Seconds of a packed ``H..Hmmss`` value: h*3600 + m*60 + s.

    Hours are unbounded and minutes or seconds are not range-checked, so
    a duration is never parsed as a clock time.  NULL stays NULL.
    """
    c = col.cast("long")
    return int_div(c, 10000) * 3600 + (int_div(c, 100) % 100) * 60 + c % 100


def run_date_midnight(run_date: Column) -> Column:
    """Midnight of a packed ``yyyyMMdd`` date as ``timestamp_ntz``.

    NULL when the value is not a real calendar date (0, 20260230, ...).
    """
    d = run_date.cast("long")
    year, month, day = int_div(d, 10000), int_div(d, 100) % 100, d % 100
    valid = (d >= 10000101) & (d <= 99991231)
    return F.when(valid, F.try_make_timestamp_ntz(
        year.cast("int"), month.cast("int"), day.cast("int"),
        F.lit(0), F.lit(0), F.lit(0)))


def valid_run_date(run_date: Column) -> Column:
    """True when ``run_date`` is a real ``yyyyMMdd`` calendar date."""
    return run_date_midnight(run_date).isNotNull()


def run_start(run_date: Column, run_time: Column) -> Column:
    """Start time: midnight of ``run_date`` plus ``secs(run_time)``."""
    return F.timestamp_add("SECOND", packed_seconds(run_time),
                           run_date_midnight(run_date))


def run_end(start: Column, run_duration: Column) -> Column:
    """End time: start plus ``secs(run_duration)``, a NULL duration as 0."""
    return F.timestamp_add("SECOND", F.coalesce(packed_seconds(run_duration),
                                                F.lit(0)), start)


def status_label(run_status: Column) -> Column:
    """Failure / Success / Retry / Canceled for 0-3, Unknown otherwise."""
    return (F.when(run_status == 0, "Failure").when(run_status == 1, "Success")
            .when(run_status == 2, "Retry").when(run_status == 3, "Canceled")
            .otherwise("Unknown"))


def packed_date(value: datetime) -> int:
    """The ``yyyyMMdd`` integer of a Python datetime."""
    return value.year * 10000 + value.month * 100 + value.day


def lookback_date_bound(as_of: datetime, minutes: int) -> int:
    """Smallest ``run_date`` a row starting after the cutoff can carry.

    A clock value ``run_time`` in 0..239999 adds less than two days to
    midnight of ``run_date``, so any such row starting after the cutoff
    has ``run_date`` at most two days before it.  A lookback reaching
    before year 1 has no bound (0).
    """
    try:
        return packed_date(as_of - timedelta(minutes=minutes) - timedelta(days=2))
    except OverflowError:
        return 0


def clock_run_time() -> Column:
    """True when ``run_time`` is within 0..239999 (adds under two days)."""
    return (F.col("run_time") >= 0) & (F.col("run_time") <= 239999)


def ntz_literal(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    text = (f"{value.year:04d}-{value.month:02d}-{value.day:02d} "
            f"{value.hour:02d}:{value.minute:02d}:{value.second:02d}")
    return F.lit(text).cast("timestamp_ntz")


EPOCH = datetime(1970, 1, 1)


def epoch_seconds(col: Column) -> Column:
    """Whole seconds of a ``timestamp_ntz`` since 1970-01-01, zone-free."""
    return F.timestamp_diff("SECOND", ntz_literal(EPOCH), col)


def from_epoch_seconds(col: Column) -> Column:
    """The ``timestamp_ntz`` that lies ``col`` seconds after 1970-01-01."""
    return F.timestamp_add("SECOND", col, ntz_literal(EPOCH))
