"""Open intervals of issues: the corrected minute count, reopens and month-end backlog.

Steps are ordered by time with opens before closes at equal times, and a step
repeating its predecessor's state is dropped.  What remains alternates, so
each remaining open is the earliest open among those that share the same
*first close at or after them*; that close ends its interval.  Grouping the
opens by that close (a forward as-of join, see
:func:`slatally.operators.sequence.next_at_or_after`) gives every interval
with plain aggregates, without ordering any issue's history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatally.functions.timefn import add_months_ntz, minute_index, month_start
from slatally.operators.periods import Grid, MonthGrid
from slatally.operators.sequence import bucket_of, next_at_or_after
from slatally.operators.timeline import CLOSE


def opens_with_close(steps: DataFrame) -> DataFrame:
    """Distinct open times per issue with ``next_close``: the first close at or after them."""
    bucket = bucket_of(steps, F.to_date("ts")).alias("bucket")
    distinct = steps.select("issue_id", "ts", (F.col("state") == CLOSE).alias("is_close"), bucket).distinct()
    paired = next_at_or_after(distinct, ["issue_id"], "ts", F.col("bucket"), F.col("is_close"), out="next_close")
    return paired.filter(~F.col("is_close")).select("issue_id", "ts", "next_close")


def open_intervals(steps: DataFrame) -> DataFrame:
    """``(issue_id, start, end)`` per remaining open; ``end`` is null while still open."""
    return opens_with_close(steps).groupBy("issue_id", "next_close").agg(F.min("ts").alias("start")).select(
        "issue_id", "start", F.col("next_close").alias("end")
    )


def leading_close_intervals(bounds: DataFrame, issues: DataFrame) -> DataFrame:
    """``[created, first close]`` for issues whose first step is a close."""
    first_is_close = F.col("first_close").isNotNull() & (
        F.col("first_open").isNull() | (F.col("first_close") < F.col("first_open"))
    )
    return (
        bounds.filter(first_is_close)
        .join(issues.select(F.col("id").alias("issue_id"), "created"), "issue_id")
        .select("issue_id", F.col("created").alias("start"), F.col("first_close").alias("end"))
    )


def interval_minutes(intervals: DataFrame, grid: Grid) -> DataFrame:
    """Per (issue, month): Σ M(min(end, E)) − M(max(start, B)) over intervals, positive parts only."""
    months = intervals.select(
        "issue_id", "start", "end",
        grid.overlapping(F.col("start"), F.col("end")).alias("period_start"),
    )
    e = grid.end_of("period_start")
    part = minute_index(F.least(F.coalesce("end", e), e)) - minute_index(F.greatest("start", grid.start_of("period_start")))
    return months.groupBy("issue_id", "period_start").agg(
        F.sum(F.when(part > 0, part).otherwise(F.lit(0))).alias("minutes")
    )


def reopens(steps: DataFrame, bounds: DataFrame) -> DataFrame:
    """``(issue_id, ts)`` of every remaining open that follows a close."""
    return (
        open_intervals(steps)
        .join(bounds.select("issue_id", "first_close"), "issue_id")
        .filter(F.col("first_close") < F.col("start"))
        .select("issue_id", F.col("start").alias("ts"))
    )


def open_at_month_end(steps: DataFrame, grid: MonthGrid) -> DataFrame:
    """``(issue_id, period_start, opened_in_month)`` for issues in work at the month's end E.

    An issue is in work at E when its latest step before E is an open (a close
    at the same time counts as later), that is when an interval has
    ``start < E <= end``.  ``opened_in_month`` is true when that latest open
    lies in ``[B, E)``.
    """
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    opens = opens_with_close(steps).withColumn("grp", F.coalesce("next_close", far))
    groups = opens.groupBy("issue_id", "grp").agg(F.min("ts").alias("start"), F.max("next_close").alias("end"))
    hi = F.when(F.col("end").isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        add_months_ntz(month_start("end"), -1)
    )
    at_end = groups.select("issue_id", "grp", grid.explode_between(month_start("start"), hi).alias("period_start"))
    opened = opens.select("issue_id", "grp", month_start("ts").alias("period_start")).distinct()
    flagged = opened.withColumn("opened_in_month", F.lit(True))
    return at_end.join(flagged, ["issue_id", "grp", "period_start"], "left").select(
        "issue_id", "period_start", F.coalesce("opened_in_month", F.lit(False)).alias("opened_in_month")
    )


def latest_open_at_month_end(steps: DataFrame, grid: MonthGrid) -> DataFrame:
    """``(issue_id, period_start, latest_open)`` for issues in work at E: their latest open step before E.

    Within one open interval the latest open before E is the largest of the
    per-month latest opens up to E's month, a running maximum over at most the
    grid's months per interval.
    """
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    opens = opens_with_close(steps).withColumn("grp", F.coalesce("next_close", far))
    per_month = opens.groupBy("issue_id", "grp", month_start("ts").alias("m")).agg(F.max("ts").alias("last"))
    at_end = open_month_ends(opens)
    w = Window.partitionBy("issue_id", "grp").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    running = per_month.select("issue_id", "grp", "m", F.max("last").over(w).alias("latest"))
    months = at_end.select(
        "issue_id", "grp", grid.explode_between(month_start("start"), F.col("hi")).alias("period_start")
    )
    # the latest open before E is the running maximum of the last month with opens at or before E's month
    joined = months.join(running, ["issue_id", "grp"]).filter(F.col("m") <= F.col("period_start"))
    return joined.groupBy("issue_id", "period_start").agg(F.max("latest").alias("latest_open"))


def open_month_ends(opens: DataFrame) -> DataFrame:
    """Per open interval: its start and the last month start whose end it covers (null: still open)."""
    groups = opens.groupBy("issue_id", "grp").agg(F.min("ts").alias("start"), F.max("next_close").alias("end"))
    return groups.withColumn(
        "hi",
        F.when(F.col("end").isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
            add_months_ntz(month_start("end"), -1)
        ),
    )
