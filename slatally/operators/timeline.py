"""Time in state from a change log: the core of the penalty and reward schemes.

Pipeline (all DataFrame operators, one plan for every issue and month):

1. :func:`status_steps` – status changes to open or close, items joined to their group.
2. :func:`lifecycle_bounds` – first open, first close, last close per issue over all history.
3. :func:`numbered_steps` – ``numb`` (steps at or before this time; ties share the
   highest number) and ``kept`` (false for a repeat of the previous step's state).
4. :func:`period_counts` – per issue and month, the kept steps inside ``[B, E]``
   reduced to sums of minute indexes plus the synthetic edge steps.
5. :func:`active_months` / :func:`time_in_state` – the months an issue is charged and
   its minutes, counted the way the schemes count them (unbalanced step counts keep
   the 1900-epoch artefact, which ``unbalanced`` flags).

Skew: one ticket may hold a large share of all steps.  Nothing here gathers an
issue's whole history in one task: numbering runs in windows per (issue, stretch
of time) with offsets carried by a small per-issue window over stretch totals, and
every per-issue or per-month reduction is a partial (map-side) aggregate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatally.config import DEFAULT, SlaConfig
from slatally.functions.timefn import minute_index, ntz
from slatally.operators.periods import Grid, MonthGrid
from slatally.operators.sequence import bucket_of
from slatally.session import not_broadcast

OPEN, CLOSE = "open", "close"


def _micros(ts: Column) -> Column:
    """Zone-free microsecond index of an NTZ value (orders and offsets window frames)."""
    days = F.datediff(F.to_date(ts), F.lit(date(1970, 1, 1))).cast("long")
    secs = F.date_part(F.lit("SECOND"), ts)
    return (
        days * 86_400_000_000
        + F.hour(ts).cast("long") * 3_600_000_000
        + F.minute(ts).cast("long") * 60_000_000
        + (secs * 1_000_000).cast("long")
    )


def status_changes(change_groups: DataFrame, change_items: DataFrame, values: tuple[str, ...] = ()) -> DataFrame:
    """Every status item (of any value, or one of ``values``) with its group's issue and time, repeats removed.

    ``field`` is compared ignoring case and trailing spaces.  Rows that share an
    id are copies, so de-duplicating by id removes exact repeats.
    """
    wanted = F.col("newvalue").isin(*values) if values else F.lit(True)
    items = (
        change_items.filter((F.lower(F.rtrim("field")) == "status") & wanted)
        .select(F.col("id").alias("item_id"), F.col("groupid").alias("group_id"), "newvalue")
        .dropDuplicates(["item_id"])
    )
    groups = change_groups.select(
        F.col("id").alias("group_id"), F.col("issueid").alias("issue_id"), F.col("created").alias("ts")
    ).dropDuplicates(["group_id"])
    return not_broadcast(items).join(groups, "group_id").select("item_id", "group_id", "issue_id", "ts", "newvalue")


def status_steps(change_groups: DataFrame, change_items: DataFrame, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """Status changes to open or close: ``item_id, group_id, issue_id, ts, state``."""
    changes = status_changes(change_groups, change_items, (cfg.open_code, cfg.close_code))
    return changes.select(
        "item_id", "group_id", "issue_id", "ts",
        F.when(F.col("newvalue") == cfg.open_code, F.lit(OPEN)).otherwise(F.lit(CLOSE)).alias("state"),
    )


def lifecycle_bounds(steps: DataFrame) -> DataFrame:
    """First open, first close and last close of every issue with steps."""
    is_open, is_close = F.col("state") == OPEN, F.col("state") == CLOSE
    return steps.groupBy("issue_id").agg(
        F.min(F.when(is_open, F.col("ts"))).alias("first_open"),
        F.min(F.when(is_close, F.col("ts"))).alias("first_close"),
        F.max(F.when(is_close, F.col("ts"))).alias("last_close"),
    )


def numbered_steps(steps: DataFrame) -> DataFrame:
    """Add ``numb`` and ``kept`` to status steps.

    ``numb`` counts the issue's steps at or before this step's time, so tied
    steps share the highest number.  ``kept`` is false when a step numbered
    ``numb - 1`` has the same state; that can only happen for a step alone at
    its time, whose previous time group then holds a step of the same state.

    Both are computed per issue and stretch of time (see
    :mod:`slatally.operators.sequence`): a stretch's offset is the count of the
    issue's steps in earlier ones, and the state flags of the previous stretch's
    last time group are carried in for the first group of a stretch.
    """
    s = steps.withColumn("bucket", bucket_of(steps, F.to_date("ts"))).withColumn("us", _micros(F.col("ts")))
    is_open = (F.col("state") == OPEN).cast("int")
    is_close = (F.col("state") == CLOSE).cast("int")

    buckets = s.groupBy("issue_id", "bucket").agg(
        F.count(F.lit(1)).alias("n_bucket"),
        F.max("us").alias("last_us"),
        F.max(F.when(is_open == 1, F.col("us"))).alias("last_open_us"),
        F.max(F.when(is_close == 1, F.col("us"))).alias("last_close_us"),
    )
    by_issue = Window.partitionBy("issue_id").orderBy("bucket")
    buckets = buckets.select(
        "issue_id", "bucket",
        F.coalesce(
            F.sum("n_bucket").over(by_issue.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
        F.lag(F.col("last_open_us") == F.col("last_us")).over(by_issue).alias("carry_open"),
        F.lag(F.col("last_close_us") == F.col("last_us")).over(by_issue).alias("carry_close"),
    )

    in_bucket = Window.partitionBy("issue_id", "bucket").orderBy("us")
    upto = in_bucket.rangeBetween(Window.unboundedPreceding, 0)
    here = in_bucket.rangeBetween(0, 0)
    before = in_bucket.rangeBetween(Window.unboundedPreceding, -1)
    w = not_broadcast(s).join(buckets, ["issue_id", "bucket"]).select(
        "item_id", "issue_id", "ts", "state", "offset", "carry_open", "carry_close",
        F.count(F.lit(1)).over(upto).alias("local_numb"),
        F.count(F.lit(1)).over(here).alias("n_here"),
        F.max("us").over(before).alias("prev_us"),
        F.max(F.when(is_open == 1, F.col("us"))).over(before).alias("prev_open_us"),
        F.max(F.when(is_close == 1, F.col("us"))).over(before).alias("prev_close_us"),
    )
    prev_open = F.when(F.col("prev_us").isNull(), F.coalesce("carry_open", F.lit(False))).otherwise(
        F.coalesce(F.col("prev_open_us") == F.col("prev_us"), F.lit(False))
    )
    prev_close = F.when(F.col("prev_us").isNull(), F.coalesce("carry_close", F.lit(False))).otherwise(
        F.coalesce(F.col("prev_close_us") == F.col("prev_us"), F.lit(False))
    )
    repeat = (F.col("n_here") == 1) & (
        ((F.col("state") == OPEN) & prev_open) | ((F.col("state") == CLOSE) & prev_close)
    )
    return w.select(
        "item_id", "issue_id", "ts", "state",
        (F.col("offset") + F.col("local_numb")).alias("numb"),
        (~repeat).alias("kept"),
    )


def period_counts(numbered: DataFrame, grid: Grid) -> DataFrame:
    """Kept steps inside each month ``[B, E]`` reduced per (issue, month).

    Columns: ``issue_id, period_start, n_open, n_close, sum_open_m, sum_close_m,
    max_close_ts, synth_close, synth_open``.  ``synth_close`` is the number of
    opens at the month's last remaining step time (each gets a close at E);
    ``synth_open`` the number of closes numbered 1 (each gets an open at B).
    """
    kept = numbered.filter("kept").select(
        "issue_id", "ts", "state", "numb",
        F.explode(grid.holding("ts")).alias("period_start"),
    )
    is_open = F.col("state") == OPEN
    is_close = F.col("state") == CLOSE
    per_ts = kept.groupBy("issue_id", "period_start", "ts").agg(
        F.sum(is_open.cast("long")).alias("o"),
        F.sum(is_close.cast("long")).alias("c"),
        F.sum((is_close & (F.col("numb") == 1)).cast("long")).alias("c1"),
    ).withColumn("m", minute_index("ts"))
    return per_ts.groupBy("issue_id", "period_start").agg(
        F.sum("o").alias("n_open"),
        F.sum("c").alias("n_close"),
        F.sum(F.col("o") * F.col("m")).alias("sum_open_m"),
        F.sum(F.col("c") * F.col("m")).alias("sum_close_m"),
        F.max(F.when(F.col("c") > 0, F.col("ts"))).alias("max_close_ts"),
        F.max(F.struct("ts", "o")).getField("o").alias("synth_close"),
        F.sum("c1").alias("synth_open"),
    )


def active_months(
    issues: DataFrame,
    bounds: DataFrame,
    grid: Grid,
    defer_changes: bool = False,
) -> DataFrame:
    """Months each issue is charged: not closed for good before B, not first opened at or after E.

    ``issues`` has ``issue_id`` and, when ``defer_changes``, a boolean
    ``is_change``: a change first closed at or after E is also left out.  A
    missing bound never prunes, so an issue without steps is active in every
    month.  For month periods the rules become a contiguous range of months,
    generated per issue, so no issue-by-month comparison is made.  The same rules
    hold for a single period of any length.
    """
    joined = not_broadcast(issues).join(bounds, "issue_id", "left")
    first = F.col("first_open")
    if defer_changes:
        first = F.when(F.col("is_change"), F.greatest("first_open", "first_close")).otherwise(first)
    extra = [c for c in issues.columns if c != "issue_id"]
    return joined.select("issue_id", *extra, grid.overlapping(first, F.col("last_close")).alias("period_start"))


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("long"))


def time_in_state(active: DataFrame, counts: DataFrame, grid: Grid, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """Minutes in work per active (issue, month), counted the way the schemes count them.

    ``minutes = (ΣM(closes) or M(E)) − (ΣM(opens) or M(B))`` over the month's kept
    steps plus synthetic edge steps; ``posted`` is the latest close, or
    1899-12-31 without one.
    """
    e = grid.end_of("period_start")
    m_b, m_e = minute_index(grid.start_of("period_start")), minute_index(e)
    opens = _zero("n_open") + _zero("synth_open")
    closes = _zero("n_close") + _zero("synth_close")
    close_sum = _zero("sum_close_m") + _zero("synth_close") * m_e
    open_sum = _zero("sum_open_m") + _zero("synth_open") * m_b
    minutes = F.when(closes > 0, close_sum).otherwise(m_e) - F.when(opens > 0, open_sum).otherwise(m_b)
    posted = F.coalesce(
        F.greatest(F.col("max_close_ts"), F.when(_zero("synth_close") > 0, e)),
        ntz(cfg.no_close_posted),
    )
    return not_broadcast(active).join(counts, ["issue_id", "period_start"], "left").select(
        *active.columns,
        minutes.alias("minutes"),
        posted.alias("posted"),
        opens.alias("opens"),
        closes.alias("closes"),
        (opens != closes).alias("unbalanced"),
    )


def period_steps(numbered: DataFrame, bounds: DataFrame, grid: MonthGrid) -> DataFrame:
    """Explicit per-month step rows: kept steps in ``[B, E]`` of unpruned issues plus synthetic ones."""
    active = active_months(bounds.select("issue_id"), bounds, grid)
    kept = (
        numbered.filter("kept")
        .select("issue_id", "item_id", "ts", "state", "numb", F.explode(grid.holding("ts")).alias("period_start"))
        .join(active, ["issue_id", "period_start"], "left_semi")
    )
    real = kept.select(
        "period_start", "issue_id", "item_id", "ts", "state", "numb", F.lit(False).alias("synthetic")
    )
    counts = period_counts(numbered, grid).join(active, ["issue_id", "period_start"], "left_semi")
    e = grid.end_of("period_start")
    closes = counts.filter(F.col("synth_close") > 0).select(
        "period_start", "issue_id", F.lit(None).cast("bigint").alias("item_id"), e.alias("ts"),
        F.lit(CLOSE).alias("state"), F.lit(999).cast("bigint").alias("numb"), F.lit(True).alias("synthetic"),
        F.explode(F.sequence(F.lit(1), F.col("synth_close").cast("int"))).alias("_k"),
    ).drop("_k")
    opens = counts.filter(F.col("synth_open") > 0).select(
        "period_start", "issue_id", F.lit(None).cast("bigint").alias("item_id"), F.col("period_start").alias("ts"),
        F.lit(OPEN).alias("state"), F.lit(0).cast("bigint").alias("numb"), F.lit(True).alias("synthetic"),
        F.explode(F.sequence(F.lit(1), F.col("synth_open").cast("int"))).alias("_k"),
    ).drop("_k")
    return real.unionByName(closes).unionByName(opens)
