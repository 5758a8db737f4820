"""Bring the ledger table up to date with what came since the last run, without recomputing everything.

A late edit can change every month of its ticket's components, as a ticket's steps are
numbered over its whole history.  So the penalty and reward ledgers of those components
are recomputed for all months, and all components only for the months that are new.  Alerts
change the months they fall into.  Only partitions with changed rows are rewritten.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatally.functions.timefn import ntz
from slatally.operators import outages
from slatally.operators.periods import MonthGrid
from slatally.operators.scope import component_links
from slatally.plans import ledgers
from slatally.plans.context import SlaJobs
from slatally.session import materialize, not_broadcast
from slatally.sources.ledger_table import read_ledger, write_ledger
from slatally.sources.tables import Sources

SAME = 1e-9  # share by which sums may differ through rounding
GROUP = ["scheme", "period_start", "component"]


def touched_components(src: Sources, since: datetime) -> DataFrame:
    """``id, cname`` of the components with tickets created or edited from ``since`` on, and of their namesakes.

    Ledger rows name a component, so components of one name are recomputed together.
    """
    late = F.col("created") >= ntz(since)
    edited = src.change_groups.filter(late).select(F.col("issueid").alias("issue_id"))
    tickets = src.issues.filter(late).select(F.col("id").alias("issue_id")).union(edited)
    ids = not_broadcast(component_links(src.links, src.components)).join(tickets, "issue_id", "left_semi").select(F.col("component_id").alias("id"))
    names = src.components.join(ids, "id", "left_semi").select("cname")
    return src.components.join(names, "cname", "left_semi")


def _fresh(src: Sources, touched: DataFrame, months: MonthGrid, uptime: MonthGrid, known: MonthGrid) -> DataFrame:
    """Recomputed ledger rows: touched components in known months, everything in new ones, and the months of ``uptime``."""
    parts = []
    everyone = SlaJobs(src)
    grids = [(SlaJobs(src.with_table("components", touched)), known)]
    if months.last > known.last:
        new = MonthGrid(known.after, months.last)
        grids.append((everyone, new))
        parts.append(ledgers.fixed_ledger(everyone, new).withColumn("scheme", F.lit("fixed")))
    for jobs, grid in grids:
        parts.append(ledgers.penalty_ledger(jobs, grid).withColumn("scheme", F.lit("penalty")))
        parts.append(ledgers.reward_ledger(jobs, grid).withColumn("scheme", F.lit("reward")))
    signals = outages.alert_signals(src.alerts, src.owners, everyone.cfg, per_alert=False)
    parts.append(outages.uptime_ledger(signals, src.owners, uptime, everyone.cfg).withColumn("scheme", F.lit("uptime")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Scheme, month and component of ledger rows that differ, apart from rounding, with their numbers and sums.

    Rows equal in all but their bonus are compared by their number, their nulls and their sum.
    """
    other = [c for c in after.columns if c not in ("bonus", "downtime_minutes")]
    both = before.withColumn("side", F.lit("before")).unionByName(after.withColumn("side", F.lit("after")))

    def per_side(value: F.Column, total) -> list[F.Column]:
        return [total(F.when(F.col("side") == side, value)) for side in ("before", "after")]

    (rows_b, rows_a), (paid_b, paid_a), (sum_b, sum_a) = per_side(F.lit(1), F.count), per_side(F.col("bonus"), F.count), per_side(F.col("bonus"), F.sum)
    alike = both.groupBy(*other).agg(
        rows_b.alias("rows_before"), rows_a.alias("rows_after"), paid_b.alias("paid_before"), paid_a.alias("paid_after"),
        F.coalesce(sum_b, F.lit(0.0)).alias("bonus_before"), F.coalesce(sum_a, F.lit(0.0)).alias("bonus_after"),
    )
    gap = F.abs(F.col("bonus_after") - F.col("bonus_before"))
    differ = (
        (F.col("rows_before") != F.col("rows_after")) | (F.col("paid_before") != F.col("paid_after"))
        | (gap > SAME * F.greatest(F.abs("bonus_before"), F.abs("bonus_after"), F.lit(1.0)))
    )
    columns = ["rows_before", "rows_after", "bonus_before", "bonus_after"]
    return alike.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in columns], F.max(differ).alias("differ")).filter("differ").drop("differ")


def catch_up(src: Sources, path: str, since: datetime, known: MonthGrid, months: MonthGrid, uptime: MonthGrid) -> DataFrame:
    """Update the ledger table at ``path`` and return what changed.

    ``since`` is the moment up to which the last run knew tickets, edits and alerts, ``known``
    its months, ``months`` and ``uptime`` those the table must cover now.  A stopped run can be
    repeated: rows already written are found unchanged.
    """
    touched = materialize(touched_components(src, since), required=True)
    month_before = (since.replace(day=1) - timedelta(days=1)).date().replace(day=1)  # holds an alert at midnight of the 1st too
    open_uptime = MonthGrid(max(uptime.first, month_before), uptime.last)
    after = materialize(_fresh(src, touched, months, open_uptime, known))

    names = touched.select(F.col("cname").alias("component"), F.lit(True).alias("touched")).distinct()
    stored = read_ledger(src.spark, path).join(names, "component", "left")
    new_month = F.col("period_start") > ntz(known.last)
    recomputed = (
        F.when(F.col("scheme") == "uptime", F.col("period_start") >= ntz(open_uptime.first))
        .when(F.col("scheme") == "fixed", new_month)
        .otherwise(new_month | F.col("touched").isNotNull())
    )
    columns = after.columns
    changed = materialize(differences(stored.filter(recomputed).select(*columns), after))
    partitions = changed.select("scheme", "period_start").distinct()
    left = stored.filter(~recomputed).select(*columns)
    rows = materialize(left.unionByName(after).join(F.broadcast(partitions), ["scheme", "period_start"], "left_semi"))
    write_ledger(rows, path, partitions)
    return changed
