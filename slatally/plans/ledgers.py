"""Bonus ledgers of the penalty, reward and fixed-fee schemes.

Ledger rows: ``period_start, component, date_uid, person_uid, issuetype_uid,
bonustype_uid, bonus, issueid``.  One call covers every component and every
month of a grid: the per-month, per-component loop of a procedural backfill
becomes grouping keys, and the month axis is generated per row with
``explode(sequence(...))`` rather than joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatally.operators.lookups import name_key, user_ids
from slatally.operators.periods import MonthGrid
from slatally.plans import reports
from slatally.plans.context import SlaJobs

LEDGER_COLUMNS = [
    "period_start", "component", "date_uid", "person_uid", "issuetype_uid", "bonustype_uid", "bonus", "issueid",
]


def to_ledger(df: DataFrame) -> DataFrame:
    """Cast and order ledger columns."""
    return df.select(
        F.col("period_start").cast("timestamp_ntz"),
        F.col("component").cast("string"),
        F.col("date_uid").cast("timestamp_ntz"),
        F.col("person_uid").cast("int"),
        F.col("issuetype_uid").cast("string"),
        F.col("bonustype_uid").cast("int"),
        F.col("bonus").cast("double"),
        F.col("issueid").cast("bigint"),
    )


def _grid_months(grid: MonthGrid) -> F.Column:
    return grid.explode_between(grid.first_ts, grid.last_ts)


def penalty_components(jobs: SlaJobs) -> DataFrame:
    """Components paid under the penalty scheme, matched to owner rows by name.

    ``n`` counts the matching owner rows (repeats included, at least 1),
    ``owners`` the distinct owners among them.
    """
    cfg = jobs.cfg
    owners = jobs.src.owners.filter(F.col("sla_type") == cfg.penalty_type).select("owner", "component_info")
    comps = jobs.src.components.select(F.col("id").alias("component_id"), "cname")
    matched = comps.join(owners, name_key("cname") == name_key("component_info"))
    return matched.groupBy("component_id", "cname").agg(
        F.greatest(F.count(F.lit(1)), F.lit(1)).alias("n"),
        F.countDistinct("owner").alias("owners"),
        F.collect_set("owner").alias("owner_ids"),
    )


def penalty_ledger(jobs: SlaJobs, grid: MonthGrid) -> DataFrame:
    """Base credit ``(a + b)/n`` per owner and month, and a debit ``−a·ti/43200/n`` per incident and owner."""
    cfg = jobs.cfg
    comps = penalty_components(jobs).join(jobs.params.select("component_id", "a", "b"), "component_id", "left")
    comps = comps.select(
        "component_id", "cname", "n", "owner_ids",
        F.coalesce("a", F.lit(0.0)).alias("a"), F.coalesce("b", F.lit(0.0)).alias("b"),
    )
    base = comps.select(
        "cname", "a", "b", "n", F.explode("owner_ids").alias("owner"), _grid_months(grid).alias("period_start")
    ).select(
        "period_start", F.col("cname").alias("component"), F.col("period_start").alias("date_uid"),
        F.col("owner").alias("person_uid"), F.lit(cfg.month_bonus_label).alias("issuetype_uid"),
        F.lit(cfg.bonus_penalty).alias("bonustype_uid"),
        ((F.col("a") + F.col("b")) / F.col("n")).alias("bonus"), F.lit(-1).alias("issueid"),
    )
    owners_by_id = jobs.src.owners.filter(F.col("sla_type") == cfg.penalty_type).select(
        "component_id", "owner"
    )
    rows = reports.penalty_rows(jobs, grid).select("period_start", "component_id", "issue_id", "pkey", "ti", "posted")
    debits = rows.join(comps.select("component_id", "cname", "a", "n"), "component_id").join(
        owners_by_id, "component_id"
    ).select(
        "period_start", F.col("cname").alias("component"), F.col("posted").alias("date_uid"),
        F.col("owner").alias("person_uid"),
        F.concat(F.lit(cfg.penalty_label_prefix), F.col("pkey")).alias("issuetype_uid"),
        F.lit(cfg.bonus_penalty).alias("bonustype_uid"),
        (-F.col("a") * F.col("ti") / F.lit(float(cfg.month_minutes)) / F.col("n")).alias("bonus"),
        F.col("issue_id").alias("issueid"),
    )
    return to_ledger(base.unionByName(debits))


def reward_ledger(jobs: SlaJobs, grid: MonthGrid) -> DataFrame:
    """Each priced incident or change credited to its responsible person's user id."""
    cfg = jobs.cfg
    owners = jobs.src.owners.filter(F.col("sla_type") == cfg.reward_type).select(
        name_key("component_info").alias("k")
    ).distinct()
    comps = jobs.src.components.select(F.col("id").alias("component_id"), "cname").join(
        owners, name_key("cname") == F.col("k"), "left_semi"
    )
    rows = reports.reward_rows(jobs, grid).join(comps, "component_id")
    users = user_ids(jobs.src.users)
    out = rows.join(users, name_key("responsible") == F.col("name_key"), "left").select(
        "period_start", F.col("cname").alias("component"), F.col("posted").alias("date_uid"),
        F.col("user_id").alias("person_uid"),
        F.concat(F.lit(cfg.reward_label_prefix), F.col("pkey")).alias("issuetype_uid"),
        F.lit(cfg.bonus_penalty).alias("bonustype_uid"), F.col("price").alias("bonus"),
        F.col("issue_id").alias("issueid"),
    )
    return to_ledger(out)


def fixed_shares(jobs: SlaJobs) -> DataFrame:
    """Per fixed-fee component id: distinct owners, their number and the fee."""
    cfg = jobs.cfg
    owners = jobs.src.owners.filter(
        (F.col("sla_type") == cfg.fixed_type) & F.col("component_id").isNotNull()
    )
    per = owners.groupBy("component_id").agg(
        F.collect_set("owner").alias("owner_ids"),
        F.countDistinct("owner").alias("n"),
        F.min("component_info").alias("info"),
    )
    comps = jobs.src.components.select(F.col("id").alias("component_id"), "cname")
    return (
        per.join(comps, "component_id", "left")
        .join(jobs.params.select("component_id", "fee"), "component_id", "left")
        .select("component_id", F.coalesce("cname", "info").alias("component"), "owner_ids", "n", "fee")
    )


def fixed_ledger(jobs: SlaJobs, grid: MonthGrid) -> DataFrame:
    """Each component's flat fee split equally among its distinct fixed-fee owners, every month."""
    cfg = jobs.cfg
    out = fixed_shares(jobs).select(
        "component", "n", "fee", F.explode("owner_ids").alias("owner"), _grid_months(grid).alias("period_start")
    ).select(
        "period_start", "component", F.col("period_start").alias("date_uid"), F.col("owner").alias("person_uid"),
        F.lit(cfg.month_bonus_label).alias("issuetype_uid"), F.lit(cfg.bonus_fixed).alias("bonustype_uid"),
        (F.col("fee") / F.col("n")).alias("bonus"), F.lit(-1).alias("issueid"),
    )
    return to_ledger(out)


def restatement(paid: SlaJobs, due: SlaJobs, grid: MonthGrid) -> DataFrame:
    """What each person was paid per scheme, month and component, what is due now, and the difference.

    ``paid`` holds the tickets and edits known when the months were paid, ``due`` all of them.
    """
    def amounts(jobs: SlaJobs, column: str) -> DataFrame:
        ledgers = (("penalty", penalty_ledger(jobs, grid)), ("reward", reward_ledger(jobs, grid)))
        rows = [rows.select(F.lit(scheme).alias("scheme"), *key, F.col("bonus").alias(column)) for scheme, rows in ledgers]
        return rows[0].unionByName(rows[1])

    key = ["period_start", "component", "person_uid"]
    both = amounts(paid, "paid").unionByName(amounts(due, "due"), allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("paid", "due")]
    return both.groupBy("scheme", *key).agg(*sums).withColumn("correction", F.col("due") - F.col("paid"))


def scenario_factors(jobs: SlaJobs, changes: dict[int, float]) -> DataFrame:
    """The rate card with the factors of ``changes`` (by priority id) set for every component."""
    if not changes:
        return jobs.src.factors
    new = F.explode(F.array(*[F.struct(F.lit(p).alias("priority_id"), F.lit(float(f)).alias("factor")) for p, f in changes.items()]))
    added = jobs.src.components.select(F.col("id").alias("component_id"), new.alias("f")).select("component_id", "f.*")
    return jobs.src.factors.filter(~F.col("priority_id").isin(*changes)).unionByName(added)


def scenario_totals(jobs: SlaJobs, scenarios: dict[str, dict[int, float]], grid: MonthGrid) -> DataFrame:
    """Ledger rows and bonuses per scenario, scheme, month and component, from one count of minutes."""
    parts = []
    for name, changes in scenarios.items():
        priced = jobs.with_factors(scenario_factors(jobs, changes))
        for scheme, ledger in ("penalty", penalty_ledger), ("reward", reward_ledger), ("fixed", fixed_ledger):
            parts.append(ledger(priced, grid).groupBy("period_start", "component").agg(
                F.count(F.lit(1)).alias("rows"), F.sum("bonus").alias("total")
            ).select(F.lit(name).alias("scenario"), F.lit(scheme).alias("scheme"), "period_start", "component", "rows", "total"))
    return reduce(DataFrame.unionByName, parts)
