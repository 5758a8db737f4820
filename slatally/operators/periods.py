"""Reporting periods ``[B, E]``: calendar months as a small generated table, or periods of any length.

A backfill is one plan over a grid of months instead of a loop of per-month
runs.  The grid is generated from two dates, so its size is bounded by the
number of months and it is always safe to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slatally.functions.timefn import add_months_ntz, month_start, ntz, periods_holding


def _month_floor(d: date | datetime) -> date:
    return date(d.year, d.month, 1)


def _shift(d: date, n: int) -> date:
    m = d.year * 12 + (d.month - 1) + n
    return date(m // 12, m % 12 + 1, 1)


@dataclass(frozen=True)
class MonthGrid:
    """Consecutive months from ``first`` to ``last`` (both month starts, inclusive)."""

    first: date
    last: date

    def __post_init__(self):
        object.__setattr__(self, "first", _month_floor(self.first))
        object.__setattr__(self, "last", _month_floor(self.last))
        if self.last < self.first:
            raise ValueError(f"empty month grid {self.first}..{self.last}")

    @property
    def months(self) -> list[date]:
        out, m = [], self.first
        while m <= self.last:
            out.append(m)
            m = _shift(m, 1)
        return out

    @property
    def after(self) -> date:
        """First day of the month after the last one."""
        return _shift(self.last, 1)

    @property
    def first_ts(self) -> Column:
        return ntz(self.first)

    @property
    def last_ts(self) -> Column:
        return ntz(self.last)

    def contains(self, period_start: str | Column) -> Column:
        p = F.col(period_start) if isinstance(period_start, str) else period_start
        return p.between(self.first_ts, self.last_ts)

    def frame(self, spark: SparkSession) -> DataFrame:
        """``(period_start, period_end)`` rows, one per month."""
        return (
            spark.range(1)
            .select(
                F.explode(
                    F.sequence(self.first_ts, self.last_ts, F.expr("INTERVAL 1 MONTH"))
                ).alias("period_start")
            )
            .select("period_start", add_months_ntz("period_start", 1).alias("period_end"))
        )

    def explode_between(self, lo: Column, hi: Column) -> Column:
        """Months of this grid between two month-start columns (null bounds mean the grid edge)."""
        lo_c = F.greatest(F.coalesce(lo, self.first_ts), self.first_ts)
        hi_c = F.least(F.coalesce(hi, self.last_ts), self.last_ts)
        return F.explode(
            F.when(lo_c <= hi_c, F.sequence(lo_c, hi_c, F.expr("INTERVAL 1 MONTH"))).otherwise(
                F.array().cast("array<timestamp_ntz>")
            )
        )

    def overlapping(self, first: Column, last: Column) -> Column:
        """Months that end after ``first`` and start no later than ``last`` (null bounds are open), exploded."""
        return self.explode_between(month_start(first), month_start(last))

    def holding(self, ts: str) -> Column:
        """Starts of the months ``[B, E]`` that hold ``ts``, as an array."""
        return F.filter(periods_holding(ts), self.contains)

    def start_of(self, period: str) -> Column:
        return F.col(period)

    def end_of(self, period_start: str) -> Column:
        return add_months_ntz(period_start, 1)


@dataclass(frozen=True)
class Period:
    """One report period of any length, from ``start`` to ``end``, both included."""

    start: datetime
    end: datetime

    def __post_init__(self):
        if self.end <= self.start:
            raise ValueError(f"empty period {self.start}..{self.end}")

    def _when(self, met: Column) -> Column:
        return F.when(met, F.array(ntz(self.start))).otherwise(F.array().cast("array<timestamp_ntz>"))

    def overlapping(self, first: Column, last: Column) -> Column:
        """The period's start if it ends after ``first`` and starts no later than ``last`` (null bounds are open), exploded."""
        open_bound = F.lit(True)
        return F.explode(self._when(
            F.coalesce(first < ntz(self.end), open_bound) & F.coalesce(last >= ntz(self.start), open_bound)
        ))

    def holding(self, ts: str) -> Column:
        """The period's start if it holds ``ts``, as an array."""
        return self._when(F.col(ts).between(ntz(self.start), ntz(self.end)))

    def start_of(self, period: str) -> Column:
        return F.col(period)

    def end_of(self, period_start: str) -> Column:
        return ntz(self.end)


@dataclass(frozen=True)
class Periods:
    """Several periods of any length, which may overlap and share their starts.

    Rows name their period by both of its bounds, a struct in the column ``period_start``.
    """

    periods: tuple[Period, ...]

    def _where(self, met) -> Column:
        bounds = F.array(*[F.struct(ntz(p.start).alias("start"), ntz(p.end).alias("end")) for p in dict.fromkeys(self.periods)])
        return F.filter(bounds, met)

    def overlapping(self, first: Column, last: Column) -> Column:
        """The periods that end after ``first`` and start no later than ``last`` (null bounds are open), exploded."""
        open_bound = F.lit(True)
        return F.explode(self._where(
            lambda p: F.coalesce(first < p["end"], open_bound) & F.coalesce(last >= p["start"], open_bound)
        ))

    def holding(self, ts: str) -> Column:
        """The periods that hold ``ts``, both bounds included, as an array."""
        return self._where(lambda p: F.col(ts).between(p["start"], p["end"]))

    def start_of(self, period: str) -> Column:
        return F.col(period)["start"]

    def end_of(self, period: str) -> Column:
        return F.col(period)["end"]


Grid = MonthGrid | Period | Periods


def single_month(year: int, month: int) -> MonthGrid:
    d = date(year, month, 1)
    return MonthGrid(d, d)


def month_grid(start: date, as_of: date, include_next: bool = False) -> MonthGrid:
    """Months from ``start`` up to the last finished one as seen on ``as_of``.

    A month counts as finished from its last day on: the horizon is the month
    of ``as_of`` plus one day, exclusive.  ``include_next`` keeps that month
    too (the uptime history runs through it).
    """
    stop = _month_floor(as_of + timedelta(days=1))
    last = stop if include_next else _shift(stop, -1)
    return MonthGrid(start, last)


def default_period(df: DataFrame, as_of_col: str) -> DataFrame:
    """Add the previous full month of ``as_of_col`` as ``def_ddate`` (first day) and ``def_ddatee`` (next first day).

    This is the report's default selection: run on any day of a month, it
    proposes the month before.
    """
    d = F.to_date(F.col(as_of_col))
    this_month = F.trunc(d, "month")
    return df.withColumn("def_ddate", F.add_months(this_month, -1)).withColumn("def_ddatee", this_month)
