"""Zone-free calendar arithmetic on ``timestamp_ntz`` columns.

All helpers avoid the session time zone: they work on the date part and the
wall-clock fields of NTZ values, so results do not change with
``spark.sql.session.timeZone`` or daylight-saving transitions.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F



def ntz(value: date | datetime) -> Column:
    """A ``timestamp_ntz`` literal built from text, so no time zone is involved."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _epoch_ntz() -> Column:
    return ntz(datetime(1970, 1, 1))


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_index(ts: str | Column) -> Column:
    """Whole minutes from 1900-01-01 00:00 to ``ts`` cut to the minute.

    Differences of this index count minute boundaries crossed, so 10:00:59 to
    10:01:00 is one minute.
    """
    t = col(ts)
    days = F.datediff(F.to_date(t), F.lit(date(1900, 1, 1))).cast("long")
    return days * 1440 + F.hour(t).cast("long") * 60 + F.minute(t).cast("long")


def month_start(ts: str | Column) -> Column:
    """First instant of the month holding ``ts`` (``timestamp_ntz``)."""
    return F.trunc(F.to_date(col(ts)), "month").cast("timestamp_ntz")


def add_months_ntz(ts: str | Column, n: int | Column) -> Column:
    """Shift a month-start ``timestamp_ntz`` by ``n`` months."""
    nn = n if isinstance(n, Column) else F.lit(n)
    return F.add_months(F.to_date(col(ts)), nn).cast("timestamp_ntz")


def from_epoch(clock: str | Column) -> Column:
    """Epoch seconds read as UTC wall time, as ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", col(clock), _epoch_ntz())


def epoch_of(ts: str | Column) -> Column:
    """Whole epoch seconds of an NTZ value read as UTC wall time (inverse of :func:`from_epoch`)."""
    t = col(ts)
    days = F.datediff(F.to_date(t), F.lit(date(1970, 1, 1))).cast("long")
    return days * 86400 + F.hour(t).cast("long") * 3600 + F.minute(t).cast("long") * 60 + F.second(t).cast("long")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def week_index(ts: str | Column) -> Column:
    """Week number that increases on every Sunday (weeks counted from 1899-12-31)."""
    return F.floor(F.datediff(F.to_date(col(ts)), F.lit(date(1899, 12, 31))) / 7).cast("int")


def periods_holding(ts: str | Column) -> Column:
    """Month starts of every period ``[B, E]`` (inclusive at both ends) holding ``ts``.

    A time exactly at midnight of the 1st closes the previous month and opens
    the next, so it belongs to both.
    """
    m = month_start(ts)
    return F.when(col(ts) == m, F.array(add_months_ntz(m, -1), m)).otherwise(F.array(m))
