"""Runnable jobs: each function takes a SparkSession and the folder of source tables.

Every job reads the tables under ``location`` (see :mod:`slatally.sources.tables`)
and returns a DataFrame; the ledger jobs also write the bonus ledger table.
Defaults match the schemes' calendar: single-month reports for March 2014,
histories from January 2013 up to the last finished month as of 2015-06-30, and
uptime from February 2013 through the month after that date.  All of them are
plain parameters.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatally.config import DEFAULT, SlaConfig
from slatally.functions.timefn import epoch_of, from_epoch, month_start
from slatally.operators import histories, intervals, lookups, outages, periods, timeline
from slatally.operators.periods import MonthGrid, Period, Periods, month_grid, single_month
from slatally.operators.scope import PENALTY, REWARD, scope_ids
from slatally.plans import catch_up, ledgers, payroll, piecework, quality, reports
from slatally.plans.context import SlaJobs
from slatally.sources.ledger_table import ledger_location, read_ledger, write_ledger
from slatally.session import materialize
from slatally.sources.tables import Sources
from slatally.sources.tracker_load import load

REPORT_MONTH = (2014, 3)
AS_OF = date(2015, 6, 30)


def _sources(spark: SparkSession, location: str | Sources) -> Sources:
    """The source tables of a folder, or a bundle of tables that the caller supplies."""
    return location if isinstance(location, Sources) else Sources(spark, location)


def _jobs(spark: SparkSession, location: str | Sources, cfg: SlaConfig = DEFAULT) -> SlaJobs:
    return SlaJobs(_sources(spark, location), cfg)


def _month(month: tuple[int, int] | None) -> MonthGrid:
    return single_month(*(month or REPORT_MONTH))


def _period(period: tuple[int, int] | Period | None) -> MonthGrid | Period:
    """What a report covers: a (year, month) or any other period."""
    return period if isinstance(period, Period) else _month(period)


def history(as_of: date = AS_OF, cfg: SlaConfig = DEFAULT) -> MonthGrid:
    """Months of the penalty, reward and fixed-fee histories."""
    return month_grid(cfg.backfill_start, as_of)


def uptime_history(as_of: date = AS_OF, cfg: SlaConfig = DEFAULT) -> MonthGrid:
    """Months of the uptime history (it includes the month after ``as_of``)."""
    return month_grid(cfg.uptime_start, as_of, include_next=True)


# change log --------------------------------------------------------------------

def status_steps(spark: SparkSession, location: str) -> DataFrame:
    return SlaJobs(_sources(spark, location), checkpoint_steps=False).steps


def lifecycle_bounds(spark: SparkSession, location: str) -> DataFrame:
    return SlaJobs(_sources(spark, location), checkpoint_steps=False).bounds


def numbered_steps(spark: SparkSession, location: str) -> DataFrame:
    return _jobs(spark, location).numbered


def period_steps(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    j = _jobs(spark, location)
    return timeline.period_steps(j.numbered, j.bounds, history(as_of))


def scoped_issues(spark: SparkSession, location: str) -> DataFrame:
    return _jobs(spark, location).pairs.drop("type_name")


def time_in_state(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    return _jobs(spark, location).charged(history(as_of), (PENALTY,))


def active_issue_months(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    j = _jobs(spark, location)
    ids = scope_ids(j.pairs, REWARD, cfg=j.cfg)
    types = j.pairs.filter(F.col("scheme") == REWARD).select("issue_id", "type_name").distinct()
    act = timeline.active_months(ids, j.bounds, history(as_of), defer_changes=True)
    return act.join(types, "issue_id").select("issue_id", "period_start", "type_name")


def unbalanced_issues(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    j = _jobs(spark, location)
    tis = j.charged(history(as_of), (PENALTY,)).filter("unbalanced")
    keys = j.src.issues.select(F.col("id").alias("issue_id"), "pkey")
    return tis.join(keys, "issue_id").select("issue_id", "pkey", "period_start", "minutes", "opens", "closes")


def full_month_charges(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    j = _jobs(spark, location)
    tis = j.charged(history(as_of), (PENALTY,)).filter((F.col("opens") == 0) & (F.col("closes") == 0))
    issues = j.src.issues.select(F.col("id").alias("issue_id"), "pkey", "created")
    has = j.bounds.select("issue_id", F.lit(True).alias("h"))
    return (
        tis.join(issues, "issue_id")
        .join(has, "issue_id", "left")
        .select(
            "issue_id", "period_start", "pkey", "created", "minutes",
            F.coalesce("h", F.lit(False)).alias("has_history"),
        )
    )


def time_in_state_interval(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    return _interval_minutes(_jobs(spark, location), history(as_of))


def _open_intervals(j: SlaJobs, scheme: str) -> DataFrame:
    """When each issue of a scheme was in work: from every open, or from its creation if closed first, to the next close."""
    scope = scope_ids(j.pairs, scheme, cfg=j.cfg).select("issue_id")
    ivs = intervals.open_intervals(j.steps).unionByName(intervals.leading_close_intervals(j.bounds, j.src.issues))
    return ivs.join(scope, "issue_id", "left_semi")


def _interval_minutes(j: SlaJobs, grid: MonthGrid | Period) -> DataFrame:
    """Corrected minutes per in-scope incident and month: overlap of open intervals with the month."""
    tis = j.charged(grid, (PENALTY,)).select("issue_id", "period_start", F.lit(True).alias("charged"))
    mins = intervals.interval_minutes(_open_intervals(j, PENALTY), grid)
    return (
        tis.join(mins, ["issue_id", "period_start"], "full")
        .filter(F.col("charged").isNotNull() | (F.col("minutes") > 0))
        .select("issue_id", "period_start", F.coalesce("minutes", F.lit(0)).cast("long").alias("minutes"))
    )


# ticket histories ------------------------------------------------------------------

def ticket_history(spark: SparkSession, location: str) -> DataFrame:
    """Every ticket's status, priority, resolution and assignee over time."""
    s = _sources(spark, location)
    return histories.ticket_history(s.issues, s.change_groups, s.change_items)


def assignee_work_time(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    """Incidents and minutes in work per month and person, credited to whoever was assigned at the time."""
    j = _jobs(spark, location)
    assignees = histories.ticket_history(j.src.issues, j.src.change_groups, j.src.change_items, ("assignee",))
    return histories.work_by_assignee(histories.assigned_minutes(_open_intervals(j, PENALTY), assignees, history(as_of)))


# reports -----------------------------------------------------------------------

def incident_time_report(spark: SparkSession, location: str, period: tuple[int, int] | Period | None = None) -> DataFrame:
    rows = reports.incident_rows(_jobs(spark, location), _period(period))
    return rows.select(
        "component_id", "issue_id", "pkey", "summary", "priority_name", "minutes", "responsible", "created", "factor"
    ).orderBy(F.col("responsible").asc_nulls_first(), "issue_id", "component_id")


def availability_report(spark: SparkSession, location: str, period: tuple[int, int] | Period | None = None) -> DataFrame:
    rows = reports.availability_rows(_jobs(spark, location), _period(period))
    return rows.select(
        "component_id", "issue_id", "pkey", "summary", "priority_name", "minutes", "responsible", "created",
        "factor", "k", "ti", "q", "money",
    )


def availability_report_interval(spark: SparkSession, location: str, period: tuple[int, int] | Period | None = None) -> DataFrame:
    j = _jobs(spark, location)
    mins = _interval_minutes(j, _period(period))
    pairs = j.pairs.filter(F.col("scheme") == PENALTY).select("issue_id", "component_id", "pkey")
    rows = materialize(
        pairs.join(mins, "issue_id")
        .join(j.priorities, "issue_id")
        .join(j.weights, ["component_id", "priority"], "left")
        .withColumn("k", F.col("factor") * F.col("minutes"))
        .withColumn("ti", F.coalesce("override", "k"))
    )
    totals = reports.component_totals(rows, j).select("component_id", "period_start", "q", "money")
    return rows.join(totals, ["component_id", "period_start"]).select(
        "component_id", "issue_id", "pkey", "minutes", "factor", "k", "ti", "q", "money"
    )


def max_payout(spark: SparkSession, location: str) -> DataFrame:
    return reports.max_payout(_jobs(spark, location))


def reward_report(spark: SparkSession, location: str, period: tuple[int, int] | Period | None = None) -> DataFrame:
    return reports.reward_rows(_jobs(spark, location), _period(period)).drop("period_start", "posted")


def reward_report_interval(spark: SparkSession, location: str, period: tuple[int, int] | Period | None = None) -> DataFrame:
    """Reward report priced from corrected interval minutes instead of the counted ones.

    Same pricing as :func:`reward_report`, over its rows and the incidents that it leaves
    out although they were in work, such as reopened ones; comparing the two shows what
    unbalanced step counts cost or earn each responsible person.
    """
    j = _jobs(spark, location)
    grid = _period(period)
    mins = intervals.interval_minutes(_open_intervals(j, REWARD), grid)
    return reports.reward_rows(j, grid, minutes=mins).drop("period_start", "posted")


REPORT_PERIODS = (
    Period(datetime(2014, 3, 10), datetime(2014, 4, 20)),
    Period(datetime(2014, 1, 1), datetime(2014, 4, 1)),
    Period(datetime(2013, 1, 1), datetime(2014, 1, 1)),
)


def report_any_period(spark: SparkSession, location: str, report_periods: tuple[Period, ...] = REPORT_PERIODS) -> DataFrame:
    """Penalty and reward reports for any number of periods, which may overlap, in one run."""
    return reports.period_report(_jobs(spark, location), Periods(tuple(report_periods)))


def component_availability(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    return reports.component_availability(_jobs(spark, location), history(as_of))


# ledgers -------------------------------------------------------------------------

def _ledger_path(spark: SparkSession, location: str | Sources, path: str | None, name: str = "ledger") -> str:
    """``path``, or the default folder for results from the tables of a location."""
    if path:
        return path
    src = _sources(spark, location)
    if src.supplied:
        raise ValueError("tables supplied by the caller have no default folder for results: give its path")
    return ledger_location(spark, src.location, name)


def penalty_ledger(spark: SparkSession, location: str, month: tuple[int, int] | None = None) -> DataFrame:
    return ledgers.penalty_ledger(_jobs(spark, location), _month(month))


def reward_ledger(spark: SparkSession, location: str, month: tuple[int, int] | None = None) -> DataFrame:
    return ledgers.reward_ledger(_jobs(spark, location), _month(month))


def fixed_ledger(spark: SparkSession, location: str, month: tuple[int, int] | None = None) -> DataFrame:
    return ledgers.fixed_ledger(_jobs(spark, location), _month(month))


def _signals(j: SlaJobs) -> DataFrame:
    return outages.alert_signals(j.src.alerts, j.src.owners, j.cfg, per_alert=False)


def uptime_ledger(spark: SparkSession, location: str, month: tuple[int, int] | None = None) -> DataFrame:
    j = _jobs(spark, location)
    return outages.uptime_ledger(_signals(j), j.src.owners, _month(month), j.cfg)


def _written(spark: SparkSession, rows: DataFrame, path: str, scheme: str, grid: MonthGrid) -> DataFrame:
    write_ledger(rows, path, {scheme: grid}, scheme)
    t = read_ledger(spark, path).filter((F.col("scheme") == scheme) & grid.contains("period_start"))
    return t


def penalty_backfill(spark: SparkSession, location: str, ledger_path: str | None = None, as_of: date = AS_OF) -> DataFrame:
    """Penalty ledger of every finished month, written to the ledger table and read back."""
    grid = history(as_of)
    path = _ledger_path(spark, location, ledger_path)
    rows = ledgers.penalty_ledger(_jobs(spark, location), grid)
    return _written(spark, rows, path, "penalty", grid).select(*ledgers.LEDGER_COLUMNS)


def reward_backfill(spark: SparkSession, location: str, ledger_path: str | None = None, as_of: date = AS_OF) -> DataFrame:
    grid = history(as_of)
    path = _ledger_path(spark, location, ledger_path)
    rows = ledgers.reward_ledger(_jobs(spark, location), grid)
    return _written(spark, rows, path, "reward", grid).select(*ledgers.LEDGER_COLUMNS)


def fixed_backfill(spark: SparkSession, location: str, ledger_path: str | None = None, as_of: date = AS_OF) -> DataFrame:
    grid = history(as_of)
    path = _ledger_path(spark, location, ledger_path)
    rows = ledgers.fixed_ledger(_jobs(spark, location), grid)
    return _written(spark, rows, path, "fixed", grid).select(*ledgers.LEDGER_COLUMNS)


def uptime_backfill(spark: SparkSession, location: str, ledger_path: str | None = None, as_of: date = AS_OF) -> DataFrame:
    """Uptime history across both monitoring servers, routed by month to a subject format."""
    j = _jobs(spark, location)
    grid = uptime_history(as_of, j.cfg)
    path = _ledger_path(spark, location, ledger_path)
    rows = outages.uptime_ledger(_signals(j), j.src.owners, grid, j.cfg)
    return _written(spark, rows, path, "uptime", grid).select(*ledgers.LEDGER_COLUMNS, "downtime_minutes")


def all_ledgers(j: SlaJobs, as_of: date = AS_OF) -> DataFrame:
    """Rows of all four schemes with a ``scheme`` column, as one plan."""
    grid, up = history(as_of, j.cfg), uptime_history(as_of, j.cfg)
    parts = [
        ledgers.penalty_ledger(j, grid).withColumn("scheme", F.lit("penalty")),
        ledgers.reward_ledger(j, grid).withColumn("scheme", F.lit("reward")),
        ledgers.fixed_ledger(j, grid).withColumn("scheme", F.lit("fixed")),
        outages.uptime_ledger(_signals(j), j.src.owners, up, j.cfg).withColumn("scheme", F.lit("uptime")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def ledger_refresh(spark: SparkSession, location: str, ledger_path: str | None = None, as_of: date = AS_OF) -> DataFrame:
    """Recompute every scheme's ledger for all months and replace them in the ledger table.

    One write job: partitions it recomputes are replaced, others are left.  The
    returned rows are the table's content after the run.
    """
    path = _ledger_path(spark, location, ledger_path)
    grid = history(as_of)
    covered = {"penalty": grid, "reward": grid, "fixed": grid, "uptime": uptime_history(as_of)}
    write_ledger(all_ledgers(_jobs(spark, location), as_of), path, covered)
    return read_ledger(spark, path).select("scheme", *ledgers.LEDGER_COLUMNS)


def person_month_totals(spark: SparkSession, location: str, ledger_path: str | None = None, as_of: date = AS_OF) -> DataFrame:
    t = ledger_refresh(spark, location, ledger_path, as_of)
    return t.groupBy("person_uid", "period_start", "scheme").agg(
        F.sum("bonus").alias("total"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("bonus") > 0, F.lit(1))).alias("credits"),
        F.count(F.when(F.col("bonus") < 0, F.lit(1))).alias("debits"),
    )


PAID_UNTIL = (date(2014, 6, 30), datetime(2014, 7, 1))


def ledger_restatement(
    spark: SparkSession, location: str, as_of: date = PAID_UNTIL[0], closing: datetime = PAID_UNTIL[1]
) -> DataFrame:
    """What edits after the ``closing`` date change in the bonuses of the months up to ``as_of``."""
    src = _sources(spark, location)
    return ledgers.restatement(SlaJobs(src.known_before(closing)), SlaJobs(src), history(as_of))


LAST_RUN = date(2015, 5, 31)


def ledger_catch_up(
    spark: SparkSession, location: str, ledger_path: str | None = None, last_run: date = LAST_RUN, as_of: date = AS_OF
) -> DataFrame:
    """Update a ledger table written at the end of ``last_run`` and list the rows that changed.

    The table then equals one that :func:`ledger_refresh` writes, but only partitions with
    changed rows are replaced.
    """
    since = datetime(last_run.year, last_run.month, last_run.day) + timedelta(days=1)
    path = _ledger_path(spark, location, ledger_path)
    return catch_up.catch_up(_sources(spark, location), path, since, history(last_run), history(as_of), uptime_history(as_of))


def pay_sheet(
    spark: SparkSession, location: str, ledger_path: str | None = None, unpaid_path: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """What each person gets per month from all ledgers and from piecework.

    Amounts that belong to nobody in the user table are written to ``unpaid_path``.
    """
    unpaid_path = _ledger_path(spark, location, unpaid_path, "unpaid")
    src = _sources(spark, location)
    amounts = materialize(payroll.amounts(
        ledger_refresh(spark, location, ledger_path, as_of), assignee_piecework_summary(spark, location, as_of), src.users
    ))
    payroll.unpaid(amounts).write.mode("overwrite").parquet(unpaid_path)
    return payroll.pay_sheet(amounts)


# factors that each scenario sets, by priority id: weights, budgets, planned availability and prices
SCENARIOS = {
    "current": {},
    "target": {997: 0.99},
    "prices": {998: 200, 999: 250},
    "weights": {1: 2.0, 2: 1.0},
    "budget": {995: 6000, 996: 5000, 1000: 4000},
}


def rate_card_scenarios(
    spark: SparkSession, location: str, scenarios: dict[str, dict[int, float]] = SCENARIOS, as_of: date = AS_OF
) -> DataFrame:
    """What the penalty, reward and fixed-fee schemes would have paid under other rate cards."""
    return ledgers.scenario_totals(SlaJobs(_sources(spark, location), store_charged=True), scenarios, history(as_of))


# uptime --------------------------------------------------------------------------

def alert_signals(spark: SparkSession, location: str) -> DataFrame:
    j = _jobs(spark, location)
    return outages.alert_signals(j.src.alerts, j.src.owners, j.cfg).drop("clock")


def outage_list(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    j = _jobs(spark, location)
    return outages.newest_first(outages.outage_list(_signals(j), uptime_history(as_of, j.cfg), j.cfg))


def service_downtime(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    j = _jobs(spark, location)
    return outages.downtime(outages.outage_list(_signals(j), uptime_history(as_of, j.cfg), j.cfg)).select(
        "service", "period_start", "outages", "unfinished", "downtime_minutes"
    )


def uptime_interval(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    j = _jobs(spark, location)
    return outages.uptime_interval(_signals(j), j.src.owners, uptime_history(as_of, j.cfg), j.cfg)


def alarm_history(spark: SparkSession, location: str) -> DataFrame:
    """When every monitored check failed, for how long, and whether anybody was reached."""
    j = _jobs(spark, location)
    return outages.alarm_history(j.src.alerts, j.cfg)


def shared_outages(spark: SparkSession, location: str) -> DataFrame:
    """Times when several monitored services were down at once."""
    j = _jobs(spark, location)
    return outages.shared_outages(_signals(j), j.cfg)


def alert_audit(
    spark: SparkSession, location: str, pattern: str = ": pos-gw",
    start: datetime = datetime(2014, 3, 1), end: datetime = datetime(2014, 4, 1),
) -> DataFrame:
    """Distinct subjects and times of one check's alerts in a period (inclusive), newest first."""
    lo = int((start - datetime(1970, 1, 1)).total_seconds())
    hi = int((end - datetime(1970, 1, 1)).total_seconds())
    a = _sources(spark, location).alerts
    return (
        a.filter(F.col("clock").between(lo, hi) & F.col("subject").contains(pattern))
        .select("subject", from_epoch("clock").alias("ts"))
        .distinct()
        .orderBy(F.col("ts").desc(), "subject")
    )


def outage_duration_quantiles(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    j = _jobs(spark, location)
    o = outages.outage_list(_signals(j), uptime_history(as_of, j.cfg), j.cfg).filter(F.col("seconds").isNotNull())
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], 10000)
    return o.groupBy("service").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "service", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def alerting_checks_approx(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    """Alerts per month with estimated distinct subjects and recipients (HyperLogLog++, 1% rsd)."""
    grid = history(as_of)
    a = _sources(spark, location).alerts.select(month_start(from_epoch("clock")).alias("period_start"), "subject", "sendto")
    return (
        a.filter(grid.contains("period_start"))
        .groupBy("period_start")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.approx_count_distinct("subject", 0.01).alias("subjects"),
            F.approx_count_distinct("sendto", 0.01).alias("recipients"),
        )
    )


# piecework and pickers ------------------------------------------------------------

PIECEWORK_PERIOD = (datetime(2014, 3, 1), datetime(2014, 4, 1))


def due_date_piecework(
    spark: SparkSession, location: str, assignee: str | None = None, status: int | None = None,
    period: tuple[datetime, datetime] = PIECEWORK_PERIOD, business_days: bool = False,
) -> DataFrame:
    """Closings of a period (both ends included) priced against the due date, for all persons and statuses or one."""
    return piecework.due_date_piecework(
        _sources(spark, location), *period, assignee=assignee, status=status, business_days=business_days
    )


def piecework_business_days(
    spark: SparkSession, location: str, assignee: str | None = None, status: int | None = None,
    period: tuple[datetime, datetime] = PIECEWORK_PERIOD,
) -> DataFrame:
    return due_date_piecework(spark, location, assignee, status, period, business_days=True)


GROUP_PERIOD = (datetime(2014, 3, 10), datetime(2014, 4, 20))
CLOSED = 6


def group_piecework(
    spark: SparkSession, location: str, persons: list[str] | None = None, status: int | None = CLOSED,
    period: tuple[datetime, datetime] = GROUP_PERIOD,
) -> DataFrame:
    """Piecework report of several persons, by default the on-call group; no ``status`` means any."""
    return piecework.group_piecework(_sources(spark, location), *period, persons=persons, status=status)


def late_closings(
    spark: SparkSession, location: str, period: tuple[datetime, datetime] = PIECEWORK_PERIOD
) -> DataFrame:
    return piecework.late_closings(_sources(spark, location), *period)


def assignee_piecework_summary(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    return piecework.assignee_summary(_sources(spark, location), history(as_of))


def default_period(spark: SparkSession, location: str) -> DataFrame:
    """The report period proposed on each day a ticket was created: the full month before."""
    days = _sources(spark, location).issues.select(F.to_date("created").alias("as_of")).filter("as_of IS NOT NULL").distinct()
    return periods.default_period(days, "as_of")


def project_components(spark: SparkSession, location: str) -> DataFrame:
    return piecework.project_components(_sources(spark, location))


def group_members(spark: SparkSession, location: str) -> DataFrame:
    return piecework.group_members(_sources(spark, location))


# loading -----------------------------------------------------------------------------

def tracker_load(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Write clean copies of the tracker's tables under ``target``, set orphaned rows aside, and count both."""
    return load(_sources(spark, location), _ledger_path(spark, location, target, "tracker"))


# lookups ---------------------------------------------------------------------------

def component_params(spark: SparkSession, location: str) -> DataFrame:
    return _jobs(spark, location).params


def issue_custom_fields(spark: SparkSession, location: str) -> DataFrame:
    return _jobs(spark, location).fields


def user_lookup(spark: SparkSession, location: str) -> DataFrame:
    s = _sources(spark, location)
    return lookups.user_lookup(s.custom_fields, s.users)


def location_flag(spark: SparkSession, location: str) -> DataFrame:
    return quality.location_flag(_sources(spark, location))


def owner_counts(spark: SparkSession, location: str) -> DataFrame:
    j = _jobs(spark, location)
    comps = j.src.components.select(F.col("id").alias("component_id"))
    pen = ledgers.penalty_components(j).select("component_id", "n", "owners")
    fix = ledgers.fixed_shares(j).select("component_id", F.col("n").alias("fn"))
    return comps.join(pen, "component_id", "left").join(fix, "component_id", "left").select(
        "component_id",
        F.coalesce("n", F.lit(1)).cast("long").alias("penalty_divisor"),
        F.coalesce("owners", F.lit(0)).cast("long").alias("penalty_owners"),
        F.greatest(F.coalesce("fn", F.lit(0)), F.lit(1)).cast("long").alias("fixed_divisor"),
    )


def component_month_grid(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    j = _jobs(spark, location)
    grid = history(as_of)
    comps = ledgers.penalty_components(j).join(j.params.select("component_id", "a", "b"), "component_id", "left")
    return comps.select(
        "component_id", "cname", grid.explode_between(grid.first_ts, grid.last_ts).alias("period_start"),
        F.coalesce("a", F.lit(0.0)).alias("a"), F.coalesce("b", F.lit(0.0)).alias("b"),
        F.col("n").cast("long").alias("divisor"),
    )


# data quality ------------------------------------------------------------------------

def status_drift(spark: SparkSession, location: str) -> DataFrame:
    return quality.status_drift(_sources(spark, location))


def component_name_conflicts(spark: SparkSession, location: str) -> DataFrame:
    return quality.component_name_conflicts(_sources(spark, location))


def owner_name_mismatches(spark: SparkSession, location: str) -> DataFrame:
    return quality.owner_name_mismatches(_sources(spark, location))


def repeated_change_rows(spark: SparkSession, location: str) -> DataFrame:
    return quality.repeated_change_rows(_sources(spark, location))


def lookup_conflicts(spark: SparkSession, location: str) -> DataFrame:
    return quality.lookup_conflicts(_sources(spark, location))


def reference_integrity(spark: SparkSession, location: str) -> DataFrame:
    return quality.reference_integrity(_sources(spark, location))


# analyses over the history ---------------------------------------------------------------

def ledger_reconciliation(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    """Per component name and month: the penalty ledger's total against the payout availability implies."""
    j = SlaJobs(_sources(spark, location), store_charged=True)
    grid = history(as_of)
    led = ledgers.penalty_ledger(j, grid).groupBy("component", "period_start").agg(F.sum("bonus").alias("ledger_total"))
    comps = ledgers.penalty_components(j).join(j.params.select("component_id", "a", "b"), "component_id", "left")
    avail = reports.component_availability(j, grid).select("component_id", "period_start", "money")
    per = comps.select(
        "component_id", F.col("cname").alias("component"), "n", "owners",
        (F.coalesce("a", F.lit(0.0)) + F.coalesce("b", F.lit(0.0))).alias("ab"),
        grid.explode_between(grid.first_ts, grid.last_ts).alias("period_start"),
    ).join(avail, ["component_id", "period_start"], "left")
    exp = per.groupBy("component", "period_start").agg(
        F.sum(F.coalesce("money", "ab")).alias("expected"),
        F.max("n").cast("long").alias("divisor"),
        F.max("owners").cast("long").alias("owners"),
    )
    return led.join(exp, ["component", "period_start"], "left").select(
        "component", "period_start", "ledger_total", "expected", "divisor", "owners",
        (F.col("ledger_total") - F.col("expected")).alias("diff"),
    )


def component_scorecard(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    j = SlaJobs(_sources(spark, location), store_charged=True)
    grid = history(as_of)
    comps = reports.max_payout(j).select(
        "component_id", "cname", "max_payout", grid.explode_between(grid.first_ts, grid.last_ts).alias("period_start")
    )
    avail = reports.component_availability(j, grid).select("component_id", "period_start", "incidents", "sum_ti", "q", "money")

    def totals(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("component").alias("cname"), "period_start").agg(F.sum("bonus").alias(name))

    return (
        comps.join(avail, ["component_id", "period_start"], "left")
        .join(totals(ledgers.reward_ledger(j, grid), "reward_total"), ["cname", "period_start"], "left")
        .join(totals(ledgers.penalty_ledger(j, grid), "ledger_total"), ["cname", "period_start"], "left")
        .select(
            "component_id", "period_start", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"),
            "sum_ti", "q", "money", "max_payout", "reward_total", "ledger_total",
        )
    )


def sla_breaches(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    j = _jobs(spark, location)
    qpl = (
        j.src.factors.filter(F.col("priority_id") == j.cfg.code_qpl)
        .groupBy("component_id").agg(F.max("factor").alias("qpl"))
    )
    avail = reports.component_availability(j, history(as_of)).filter(F.col("q").isNotNull())
    return avail.join(qpl, "component_id").filter(F.col("q") < F.col("qpl")).select(
        "component_id", "period_start", "q", "qpl",
        (F.col("qpl") - F.col("q")).alias("shortfall"),
        ((F.col("qpl") - F.col("q")) * F.lit(float(j.cfg.month_minutes))).alias("lost_minutes"),
    )


def priority_volume(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    j = _jobs(spark, location)
    rows = reports.penalty_rows(j, history(as_of)).join(j.priority_names, "priority", "left")
    return rows.groupBy("component_id", "period_start", "priority_name").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("minutes").cast("long").alias("minutes_total"),
        F.sum("ti").alias("ti_total"),
        F.sum(F.col("unbalanced").cast("long")).alias("unbalanced"),
    )


def time_in_work_quantiles(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    rows = reports.penalty_rows(_jobs(spark, location), history(as_of))
    q = F.percentile_approx("minutes", [0.5, 0.9], 10000)
    return rows.groupBy("component_id", "period_start").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "component_id", "period_start", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def _penalty_pairs(j: SlaJobs) -> DataFrame:
    return j.pairs.filter(F.col("scheme") == PENALTY).select("issue_id", "component_id")


def open_backlog(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    j = _jobs(spark, location)
    at_end = intervals.open_at_month_end(j.steps, history(as_of))
    return (
        _penalty_pairs(j).join(at_end, "issue_id")
        .groupBy("component_id", "period_start")
        .agg(
            F.count(F.lit(1)).alias("open_at_end"),
            F.sum(F.col("opened_in_month").cast("long")).alias("opened_in_month"),
        )
    )


AGE_BUCKETS = ((1, "under 1 day"), (7, "1 to 7 days"), (30, "7 to 30 days"))


def backlog_age_buckets(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    """Incidents in work at each month end per component, by age of their latest open step."""
    j = _jobs(spark, location)
    latest = intervals.latest_open_at_month_end(j.steps, history(as_of))
    e = F.add_months(F.to_date("period_start"), 1).cast("timestamp_ntz")
    age_days = (epoch_of(e) - epoch_of("latest_open")) / F.lit(86400.0)
    bucket = F.lit("over 30 days")
    for limit, label in reversed(AGE_BUCKETS):
        bucket = F.when(age_days < limit, F.lit(label)).otherwise(bucket)
    return (
        _penalty_pairs(j).join(latest, "issue_id")
        .groupBy("component_id", "period_start", bucket.alias("age_bucket"))
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


def incidents_after_changes(spark: SparkSession, location: str, days: int = 7) -> DataFrame:
    """Incidents on a component in the ``days`` before and after each rewarded change was first closed."""
    j = _jobs(spark, location)
    done = j.bounds.filter("first_close IS NOT NULL").select("issue_id", F.col("first_close").alias("done"))
    changes = j.pairs.filter((F.col("scheme") == REWARD) & (F.col("type_name") == j.cfg.change_type)).select("issue_id", "component_id", "pkey")
    created = j.src.issues.select(F.col("id").alias("issue_id"), "created")
    return histories.incidents_around(changes.join(done, "issue_id"), _penalty_pairs(j).join(created, "issue_id"), days)


def reopen_counts(spark: SparkSession, location: str, as_of: date = AS_OF) -> DataFrame:
    j = _jobs(spark, location)
    grid = history(as_of)
    r = intervals.reopens(j.steps, j.bounds).select("issue_id", month_start("ts").alias("period_start")).filter(
        grid.contains("period_start")
    )
    return (
        _penalty_pairs(j).join(r, "issue_id")
        .groupBy("component_id", "period_start")
        .agg(F.count(F.lit(1)).alias("reopens"), F.countDistinct("issue_id").alias("issues"))
    )
