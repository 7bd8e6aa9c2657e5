"""Timestamp helpers. Values are UTC stored as ``timestamp_ntz``, so they are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
TICK = timedelta(microseconds=1)
_MAX_SEQ = 2**63 - 1


def at(dt: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    return F.lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_to_day(col_name: str) -> Column:
    """Truncate a timestamp column to its date."""
    return F.col(col_name).cast("date")


def truncate_to_hour(col_name: str) -> Column:
    """Truncate a timestamp column to the start of the hour."""
    return truncate_to_day(col_name).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(col_name)
    )


def month_number(ts: Column) -> Column:
    """Return the number of months since year 0, so months can be added and subtracted as integers."""
    return F.year(ts) * 12 + F.month(ts) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a :func:`month_number` value."""
    return F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1))


def to_instant(ts: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the time-zone-aware ``timestamp`` that watermarks and windows require."""
    return F.timestamp_seconds((ts - at(EPOCH)).cast("decimal(18,6)"))


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``; the inverse of :func:`to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), at(EPOCH))


def position() -> Column:
    """Return a call's log position as a ``(ts, seq)`` struct. Positions sort in the order calls are applied."""
    return F.struct("ts", "seq")


def log_position(ts: Column, seq: Column) -> Column:
    """Build a log position from a timestamp and a sequence number."""
    return F.struct(ts.alias("ts"), seq.alias("seq"))


def log_position_after(ts: Column) -> Column:
    """Return a position that sorts after every call made at ``ts``."""
    return log_position(ts, F.lit(_MAX_SEQ))


def log_start_position() -> Column:
    """Return the minimum sentinel position, used for state that predates the log."""
    return log_position(at(datetime.min), F.lit(-_MAX_SEQ))


def log_end_position() -> Column:
    """Return the maximum sentinel position, used for events that have not occurred by the end of the log."""
    return log_position_after(at(datetime.max))
