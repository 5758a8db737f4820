"""Service-level reports: minutes in work, availability, payout and reward prices.

Every function works on a grid of months, so a one-month report and a
multi-year history are the same plan, or on one or several periods of any length.  Reports
first compute narrow rows (issue, component, period, weighted minutes) and store
them once.  Per-component totals (availability ``q``) are partial aggregates of
them, joined back; the total table is bounded by components × periods, so the
join back is a broadcast and a component holding many incidents never lands in
one task.  Summaries, names and dates are joined last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatally.operators.periods import Grid, Periods
from slatally.operators.scope import INCIDENT_REPORT, PENALTY, REWARD
from slatally.plans.context import SlaJobs
from slatally.session import materialize, not_broadcast

DETAIL = ["pkey", "summary", "priority_name", "minutes", "responsible", "created"]


def _weighted(jobs: SlaJobs, scheme: str, tis: DataFrame) -> DataFrame:
    """A scheme's issues per component and period with minutes, priority and weight, without details."""
    pairs = jobs.pairs.filter(F.col("scheme") == scheme).select(
        "issue_id", "component_id", "pkey", "type_name"
    )
    return (
        not_broadcast(pairs).join(tis, "issue_id")
        .join(not_broadcast(jobs.priorities), "issue_id", "left")
        .join(jobs.weights, ["component_id", "priority"], "left")
    )


def _with_details(jobs: SlaJobs, rows: DataFrame) -> DataFrame:
    return rows.join(not_broadcast(jobs.issue_details), "issue_id", "left").join(jobs.priority_names, "priority", "left")


def incident_rows(jobs: SlaJobs, grid: Grid) -> DataFrame:
    """Resolved incidents with minutes in work and priority weight, per component and month."""
    tis = jobs.charged(grid, (PENALTY, INCIDENT_REPORT))
    return _with_details(jobs, _weighted(jobs, INCIDENT_REPORT, tis)).select(
        "period_start", "component_id", "issue_id", *DETAIL, "factor", "posted", "unbalanced"
    )


def _override_or(k: F.Column) -> F.Column:
    return F.coalesce(F.col("override"), k)


def penalty_rows(jobs: SlaJobs, grid: Grid) -> DataFrame:
    """Penalty-scheme incident rows with weighted downtime ``k`` and ``ti`` (no component totals)."""
    tis = jobs.charged(grid, (PENALTY, INCIDENT_REPORT))
    return (
        _weighted(jobs, PENALTY, tis)
        .withColumn("k", F.col("factor") * F.col("minutes"))
        .withColumn("ti", _override_or(F.col("k")))
    )


def availability_rows(jobs: SlaJobs, grid: Grid) -> DataFrame:
    """Penalty-scheme rows: weighted downtime ``k``/``ti`` with the component's ``q`` and ``money``."""
    rows = materialize(penalty_rows(jobs, grid))
    totals = component_totals(rows, jobs).select("component_id", "period_start", "q", "money")
    return _with_details(jobs, rows.join(totals, ["component_id", "period_start"])).select(
        "period_start", "component_id", "issue_id", *DETAIL, "factor", "k", "ti", "q", "money",
        "posted", "unbalanced",
    )


def component_totals(rows: DataFrame, jobs: SlaJobs) -> DataFrame:
    """Per component and month: incidents, Σti, ``q = 1 − Σti/43200`` and ``money = a·q + b``."""
    t = rows.groupBy("component_id", "period_start").agg(
        F.count(F.lit(1)).alias("incidents"), F.sum("ti").alias("sum_ti")
    )
    q = F.lit(1.0) - F.col("sum_ti") / F.lit(float(jobs.cfg.month_minutes))
    return (
        t.withColumn("q", q)
        .join(jobs.params.select("component_id", "a", "b"), "component_id", "left")
        .select(
            "component_id", "period_start", "incidents", "sum_ti", "q",
            (F.coalesce("a", F.lit(0.0)) * F.col("q") + F.coalesce("b", F.lit(0.0))).alias("money"),
        )
    )


def component_availability(jobs: SlaJobs, grid: Grid) -> DataFrame:
    return component_totals(penalty_rows(jobs, grid), jobs)


def max_payout(jobs: SlaJobs) -> DataFrame:
    """Best possible penalty-scheme payout ``a + b`` of every component."""
    return (
        jobs.src.components.select(F.col("id").alias("component_id"), "cname")
        .join(jobs.params.select("component_id", "a", "b"), "component_id", "left")
        .select(
            "component_id", "cname",
            (F.coalesce("a", F.lit(0.0)) + F.coalesce("b", F.lit(0.0))).alias("max_payout"),
        )
    )


def reward_prices(jobs: SlaJobs, grid: Grid, minutes: DataFrame | None = None) -> DataFrame:
    """Reward-scheme incidents priced by normalised availability and changes at a flat price, without details.

    ``minutes`` (``issue_id, period_start, minutes``) replaces the counted
    minutes, for example by corrected interval minutes (0 where it has no
    row), and adds incidents that it finds in work in months not counted.
    """
    cfg = jobs.cfg
    tis = jobs.charged(grid, (REWARD,), defer_changes=True).drop("is_change")
    if minutes is not None:
        incidents = jobs.pairs.filter((F.col("scheme") == REWARD) & (F.col("type_name") != cfg.change_type))
        added = (
            minutes.filter(F.col("minutes") > 0)
            .join(incidents, "issue_id", "left_semi")
            .join(tis, ["issue_id", "period_start"], "left_anti")
        )
        tis = tis.unionByName(added, allowMissingColumns=True)
        tis = tis.drop("minutes").join(minutes, ["issue_id", "period_start"], "left").withColumn(
            "minutes", F.coalesce(F.col("minutes"), F.lit(0).cast("long"))
        )
    is_change = F.col("type_name") == cfg.change_type
    rows = materialize(
        _weighted(jobs, REWARD, tis)
        .join(jobs.params.select("component_id", "qpl", "change_price", "incident_price"), "component_id", "left")
        .withColumn("factor", F.when(is_change, F.lit(0.0)).otherwise(F.col("factor")))
        .withColumn(
            "issue_max_price",
            F.coalesce(F.when(is_change, F.col("change_price")).otherwise(F.col("incident_price")), F.lit(0.0)),
        )
        .withColumn("k", F.col("factor") * F.col("minutes"))
        .withColumn("ti", _override_or(F.col("k")))
    )
    totals = rows.groupBy("component_id", "period_start").agg(F.sum("ti").alias("sum_ti"))
    q = F.lit(1.0) - F.col("sum_ti") / F.lit(float(cfg.month_minutes))
    qpl = F.coalesce(F.col("qpl"), F.lit(0.0))
    return (
        rows.join(totals, ["component_id", "period_start"])
        .withColumn("qn", F.try_divide(q - qpl, F.lit(1.0) - qpl))
        .withColumn(
            "price",
            F.when(is_change, F.col("issue_max_price")).otherwise(F.col("qn") * F.col("issue_max_price")),
        )
        .filter(F.col("issue_max_price") != 0)
    )


def reward_rows(jobs: SlaJobs, grid: Grid, minutes: DataFrame | None = None) -> DataFrame:
    """Rows of :func:`reward_prices` with summaries, names and dates."""
    return _with_details(jobs, reward_prices(jobs, grid, minutes)).select(
        "period_start", "component_id", "issue_id", "pkey", "summary",
        F.col("type_name").alias("issue_type"), "priority_name", "minutes", "responsible", "created",
        "factor", "issue_max_price", "k", "ti", "qn", "price", "posted",
    )


def period_report(jobs: SlaJobs, periods: Periods) -> DataFrame:
    """Penalty and reward report rows of several periods in one plan.

    Each period is a grouping key of its own, so overlapping periods don't mix.
    ``quality`` is the component's availability (normalised for rewards), ``amount`` its
    payout under the penalty scheme and the issue's price under the reward scheme.
    """
    penalty = materialize(penalty_rows(jobs, periods))
    totals = component_totals(penalty, jobs).select("component_id", "period_start", F.col("q").alias("quality"), F.col("money").alias("amount"))
    penalty = penalty.join(totals, ["component_id", "period_start"]).withColumn("scheme", F.lit(PENALTY))
    reward = reward_prices(jobs, periods).withColumnsRenamed({"qn": "quality", "price": "amount"}).withColumn("scheme", F.lit(REWARD))
    columns = ["component_id", "issue_id", "minutes", "ti", "quality", "amount"]
    return penalty.select("scheme", "period_start", *columns).unionByName(reward.select("scheme", "period_start", *columns)).select(
        "scheme", periods.start_of("period_start").alias("period_start"), periods.end_of("period_start").alias("period_end"), *columns
    )
