"""Piecework: every closing of a ticket priced against its due date.

A closing is a change group of the ticket inside the period (inclusive at both
ends) holding an item whose new value is the close code, whatever field it
changes.  On time (days late <= 0) pays +50, late pays -500, no due date pays
nothing.  Also the report pickers: the service project's components and the
on-call group's members.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatally.config import DEFAULT, SlaConfig
from slatally.functions.timefn import days_between, ntz, periods_holding, week_index
from slatally.operators.lookups import constants, name_key
from slatally.operators.periods import MonthGrid
from slatally.sources.tables import Sources

COLUMNS = [
    "pkey", "type", "status", "created", "closed", "duedate", "reporter", "days_late", "price", "assignee", "summary",
]


def piecework_tickets(
    src: Sources, cfg: SlaConfig = DEFAULT, assignee: str | None = None, status: int | None = None
) -> DataFrame:
    """Tickets the piecework scheme prices, with type and status names (optionally one stored status)."""
    i = src.issues.filter(
        F.col("issuetype").isin(*cfg.piecework_types)
        & (F.col("project") == cfg.piecework_project)
        & (F.col("resolution") == cfg.fixed)
        & ~F.col("pkey").isin(*cfg.exempt_keys)
    )
    if assignee is not None:
        i = i.filter(F.col("assignee") == assignee)
    if status is not None:
        i = i.filter(F.col("issuestatus") == status)
    linked = i.join(src.links.select(F.col("source_node_id").alias("id")), "id", "left_semi")
    types = constants(src.issue_constants, "IssueType").select(F.col("id").alias("issuetype"), F.col("pname").alias("type"))
    statuses = constants(src.issue_constants, "Status").select(F.col("id").alias("issuestatus"), F.col("pname").alias("status"))
    return linked.join(types, "issuetype").join(statuses, "issuestatus").select(
        F.col("id").alias("issue_id"), "pkey", "type", "status", "created", "duedate", "reporter", "assignee", "summary"
    )


def closings(src: Sources, start: Column, end: Column, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """``(issue_id, closed)`` for every change group from ``start`` to ``end`` holding an item set to the close code."""
    items = src.change_items.filter(F.col("newvalue") == cfg.close_code).select(F.col("groupid").alias("group_id"))
    groups = src.change_groups.filter(F.col("created").between(start, end)).select(
        F.col("id").alias("group_id"), F.col("issueid").alias("issue_id"), F.col("created").alias("closed")
    ).dropDuplicates(["group_id"])
    return groups.join(items, "group_id", "left_semi").select("issue_id", "closed")


def _price(days_late: Column, cfg: SlaConfig) -> Column:
    return (
        F.when(days_late <= 0, F.lit(cfg.on_time_price))
        .when(days_late > 0, F.lit(cfg.late_price))
        .cast("int")
    )


def _priced(rows: DataFrame, cfg: SlaConfig, business_days: bool = False) -> DataFrame:
    d = days_between("duedate", "closed")
    if business_days:
        d = d - 2 * (week_index("closed") - week_index("duedate"))
    return rows.withColumn("days_late", d.cast("int")).withColumn("price", _price(F.col("days_late"), cfg))


def priced_closings(
    src: Sources,
    periods: Column,
    start: Column,
    end: Column,
    cfg: SlaConfig = DEFAULT,
    assignee: str | None = None,
    business_days: bool = False,
    status: int | None = None,
) -> DataFrame:
    """Distinct (pkey, closed) closings from ``start`` to ``end`` per period, with days late and price.

    ``periods`` maps a ``closed`` column to the array of period starts holding it.
    """
    c = closings(src, start, end, cfg).select("issue_id", "closed", F.explode(periods).alias("period_start"))
    rows = _priced(c.join(piecework_tickets(src, cfg, assignee, status), "issue_id"), cfg, business_days)
    return rows.select("period_start", *COLUMNS).dropDuplicates(["period_start", "pkey", "closed"])


def _one_period(start: datetime, end: datetime) -> Column:
    s, e = ntz(start), ntz(end)
    return F.when(F.col("closed").between(s, e), F.array(s)).otherwise(F.array().cast("array<timestamp_ntz>"))


def due_date_piecework(
    src: Sources,
    start: datetime,
    end: datetime,
    cfg: SlaConfig = DEFAULT,
    assignee: str | None = None,
    business_days: bool = False,
    status: int | None = None,
) -> DataFrame:
    """Closings between ``start`` and ``end`` (inclusive) priced against the due date, ordered by pkey.

    ``assignee`` restricts to one person, ``status`` to tickets in one stored
    status (for example closed), ``business_days`` counts lateness in working days.
    """
    rows = priced_closings(src, _one_period(start, end), ntz(start), ntz(end), cfg, assignee, business_days, status)
    return rows.select(*COLUMNS).orderBy("pkey", "closed")


def group_piecework(
    src: Sources, start: datetime, end: datetime, persons: list[str] | None = None, status: int | None = None, cfg: SlaConfig = DEFAULT
) -> DataFrame:
    """Closings between ``start`` and ``end`` (inclusive) of several persons' tickets, by default the on-call group's.

    Names compare ignoring case and trailing spaces.
    """
    if persons is None:
        names = group_members(src, cfg)
    else:
        names = src.spark.createDataFrame([(p,) for p in persons], "user_name string")
    tickets = piecework_tickets(src, cfg, status=status).withColumn("person", name_key("assignee")).join(
        names.select(name_key("user_name").alias("person")), "person", "left_semi"
    )
    rows = _priced(closings(src, ntz(start), ntz(end), cfg).distinct().join(tickets, "issue_id"), cfg)
    return rows.select("person", "issue_id", *[c for c in COLUMNS if c != "assignee"]).orderBy("person", "pkey", "closed")


def late_closings(src: Sources, start: datetime, end: datetime, cfg: SlaConfig = DEFAULT) -> DataFrame:
    rows = priced_closings(src, _one_period(start, end), ntz(start), ntz(end), cfg)
    return rows.filter(F.col("days_late") > 0).select(*COLUMNS).orderBy("pkey", "closed")


def assignee_summary(src: Sources, grid: MonthGrid, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """Monthly piecework totals per assignee; a closing at midnight of the 1st counts in both months."""
    periods = F.filter(periods_holding("closed"), lambda p: p.between(grid.first_ts, grid.last_ts))
    rows = priced_closings(src, periods, grid.first_ts, ntz(grid.after), cfg)
    return rows.groupBy("assignee", "period_start").agg(
        F.count(F.lit(1)).alias("closings"),
        F.count(F.when(F.col("price") == cfg.on_time_price, F.lit(1))).alias("on_time"),
        F.count(F.when(F.col("price") == cfg.late_price, F.lit(1))).alias("late"),
        F.sum(F.col("price").isNull().cast("long")).alias("no_due"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("long").alias("pay"),
    )


def project_components(src: Sources, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """Component names of the service project, as stored, sorted."""
    return (
        src.components.filter(F.col("project") == cfg.service_project)
        .select(F.col("id").alias("component_id"), "cname")
        .orderBy("cname", "component_id")
    )


def group_members(src: Sources, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """User names of the on-call group, as stored."""
    return src.memberships.filter(F.col("group_name") == cfg.duty_group).select(
        F.col("id").alias("membership_id"), "user_name"
    )
