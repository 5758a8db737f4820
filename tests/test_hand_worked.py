"""Whole jobs on made-up tables small enough to work out every row by hand."""

from datetime import date, datetime as dt

import pytest
from pyspark.sql import functions as F

from builder import ChangeLog, bundle
from slatally import jobs
from slatally.functions.timefn import ntz
from slatally.operators.periods import MonthGrid, Period
from slatally.sources.ledger_table import read_ledger, write_ledger

FACTORS = [(1, 1.0), (995, 100.0), (996, 1000.0), (997, 0.9), (998, 50.0), (999, 200.0)]


def issue(number, kind, created, **more):
    return {"id": number, "pkey": f"T-{number}", "project": 10070, "issuetype": kind, "priority": 1, "resolution": 1,
            "issuestatus": 5, "summary": f"case {number}", "created": created, **more}


def tables(spark, issues, log):
    return bundle(
        spark, issues=issues, change_groups=log.groups, change_items=log.items,
        links=[{"source_node_id": i["id"], "sink_node_id": 100, "association_type": "IssueComponent"} for i in issues],
        components=[{"id": 100, "project": 10070, "cname": "alpha"}],
        factors=[{"component_id": 100, "priority_id": p, "factor": f} for p, f in FACTORS],
    )


@pytest.fixture(scope="module")
def src(spark):
    """1: an incident closed, reopened and closed as April begins; 2: a change closed in April; 3: an incident without steps."""
    log = ChangeLog()
    log.steps(1, ("O", dt(2014, 3, 3, 10)), ("C", dt(2014, 3, 3, 12)), ("O", dt(2014, 3, 10)), ("C", dt(2014, 4, 1)))
    log.steps(2, ("O", dt(2014, 3, 20)), ("C", dt(2014, 4, 5)))
    log.add(1, dt(2014, 3, 4), "3")
    issues = [issue(1, 32, dt(2014, 3, 3), assignee="ann", duedate=dt(2014, 3, 31), reporter="bob"),
              issue(2, 38, dt(2014, 1, 1, 23), assignee="cid", duedate=dt(2014, 4, 5, 18)), issue(3, 32, dt(2014, 3, 3, 8))]
    return tables(spark, issues, log)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_steps_and_bounds(spark, src):
    assert len(rows(jobs.status_steps(spark, src), "issue_id", "ts", "state")) == 6
    assert rows(jobs.lifecycle_bounds(spark, src), "issue_id", "first_open", "first_close", "last_close") == [
        (1, dt(2014, 3, 3, 10), dt(2014, 3, 3, 12), dt(2014, 4, 1)), (2, dt(2014, 3, 20), dt(2014, 4, 5), dt(2014, 4, 5))]


def test_period_steps(spark, src):
    march, april = dt(2014, 3, 1), dt(2014, 4, 1)
    got = rows(jobs.period_steps(spark, src), "issue_id", "period_start", "ts", "state", "numb", "synthetic")
    assert got == sorted([
        (1, march, dt(2014, 3, 3, 10), "open", 1, False), (1, march, dt(2014, 3, 3, 12), "close", 2, False),
        (1, march, dt(2014, 3, 10), "open", 3, False), (1, march, april, "close", 4, False), (1, april, april, "close", 4, False),
        (2, march, dt(2014, 3, 20), "open", 1, False), (2, march, april, "close", 999, True), (2, april, dt(2014, 4, 5), "close", 2, False),
    ], key=str)


def test_active_months_and_full_charges(spark, src):
    active = rows(jobs.active_issue_months(spark, src).filter("issue_id < 3"), "issue_id", "period_start", "type_name")
    assert active == [(1, dt(2014, 3, 1), "Инцидент"), (1, dt(2014, 4, 1), "Инцидент"), (2, dt(2014, 4, 1), "Изменение")]
    full = jobs.full_month_charges(spark, src).collect()
    assert len(full) == 30 and {(r.issue_id, r.has_history) for r in full} == {(3, False)}
    assert {r.period_start: r.minutes for r in full}[dt(2014, 2, 1)] == 28 * 1440


def test_backlog_and_reopens(spark, src):
    assert rows(jobs.open_backlog(spark, src), "component_id", "period_start", "open_at_end", "opened_in_month") == [(100, dt(2014, 3, 1), 1, 1)]
    assert rows(jobs.reopen_counts(spark, src), "component_id", "period_start", "reopens", "issues") == [(100, dt(2014, 3, 1), 1, 1)]


def test_history_of_a_component(spark, src):
    march, april = dt(2014, 3, 1), dt(2014, 4, 1)
    # March: incident 1 in work for 2 hours and 22 days, incident 3 for the whole month; April: only the close of incident 1
    used, spring = 120 + 22 * 1440 + 31 * 1440, F.col("period_start").isin(ntz(march), ntz(april))
    volume = jobs.priority_volume(spark, src).filter(spring)
    assert rows(volume, "period_start", "priority_name", "incidents", "minutes_total", "ti_total", "unbalanced") == [
        (march, "P1", 2, used, float(used), 0), (april, "P1", 2, 30 * 1440, 30.0 * 1440, 1)]
    in_work = jobs.time_in_work_quantiles(spark, src).filter(F.col("period_start") == ntz(march))
    assert rows(in_work, "n", "p50", "p90") == [(2, 120 + 22 * 1440, 31 * 1440)]
    breach = jobs.sla_breaches(spark, src).filter(F.col("period_start") == ntz(march)).first()
    assert breach.lost_minutes == pytest.approx(used - 0.1 * 43_200)
    card = jobs.component_scorecard(spark, src).filter(F.col("period_start") == ntz(march))
    assert rows(card, "incidents", "sum_ti", "max_payout", "reward_total", "ledger_total") == [(2, float(used), 1100.0, None, None)]
    assert rows(jobs.backlog_age_buckets(spark, src), "period_start", "age_bucket", "incidents") == [(march, "7 to 30 days", 1)]


def test_owners_of_a_component(spark):
    src = bundle(spark, components=[{"id": 100, "project": 10070, "cname": "alpha"}, {"id": 101, "project": 10070, "cname": "beta"}],
                 owners=[{"owner": 1, "component_info": "Alpha ", "sla_type": 0}, {"owner": 2, "component_info": "alpha", "sla_type": 0},
                         {"owner": 1, "component_id": 101, "component_info": "beta", "sla_type": 3}])
    assert rows(jobs.owner_counts(spark, src), "component_id", "penalty_divisor", "penalty_owners", "fixed_divisor") == [
        (100, 2, 2, 1), (101, 1, 0, 1)]


def test_piecework_for_a_period_person_and_status(spark, src):
    spring = (dt(2014, 3, 1), dt(2014, 4, 30))
    columns = "pkey", "closed", "days_late", "price"
    on_time, late = ("T-1", dt(2014, 3, 3, 12), -28, 50), ("T-1", dt(2014, 4, 1), 1, -500)
    assert rows(jobs.due_date_piecework(spark, src, period=spring), *columns) == [on_time, late, ("T-2", dt(2014, 4, 5), 0, 50)]
    assert rows(jobs.due_date_piecework(spark, src, assignee="ann", period=spring), *columns) == [on_time, late]
    assert rows(jobs.due_date_piecework(spark, src, status=6, period=spring), *columns) == []
    assert rows(jobs.late_closings(spark, src), *columns) == [late]


def test_reports_for_a_period_across_months(spark, src):
    day = 1440
    spring, days = Period(dt(2014, 3, 10), dt(2014, 4, 20)), Period(dt(2014, 3, 10), dt(2014, 3, 20))
    # incident 1 is open from 10 March to 1 April; incident 3 has no steps and is charged throughout
    assert rows(jobs.availability_report(spark, src, spring), "issue_id", "minutes") == [(1, 22 * day), (3, 41 * day)]
    assert rows(jobs.availability_report(spark, src, days), "issue_id", "minutes") == [(1, 10 * day), (3, 10 * day)]
    late = Period(dt(2014, 3, 20), dt(2014, 4, 20))
    assert rows(jobs.availability_report_interval(spark, src, late), "issue_id", "minutes") == [(1, 12 * day), (3, 0)]
    # change 2 is left out until the period in which it was first closed
    assert 2 in {i for i, in rows(jobs.reward_report(spark, src, spring), "issue_id")}
    assert 2 not in {i for i, in rows(jobs.reward_report(spark, src, days), "issue_id")}


def test_piecework_totals_by_person(spark, src):
    # the close at midnight of 1 April counts in both months
    got = rows(jobs.assignee_piecework_summary(spark, src), "assignee", "period_start", "closings", "on_time", "late", "no_due", "pay")
    assert got == [("ann", dt(2014, 3, 1), 2, 1, 1, 0, -450), ("ann", dt(2014, 4, 1), 1, 0, 1, 0, -500), ("cid", dt(2014, 4, 1), 1, 1, 0, 0, 50)]


def test_a_close_without_an_open_is_unbalanced(spark, src):
    assert rows(jobs.unbalanced_issues(spark, src), "pkey", "period_start", "opens", "closes") == [("T-1", dt(2014, 4, 1), 0, 1)]


def test_every_month_of_a_component_without_incidents(spark):
    src = bundle(spark, components=[{"id": 100, "project": 10070, "cname": "alpha"}],
                 owners=[{"owner": n, "component_info": "alpha", "sla_type": 0} for n in (1, 2)],
                 factors=[{"component_id": 100, "priority_id": 996, "factor": 30.0}])
    got = rows(jobs.component_month_grid(spark, src, date(2013, 3, 31)), "component_id", "period_start", "a", "b", "divisor")
    assert got == [(100, dt(2013, m, 1), 30.0, 0.0, 2) for m in (1, 2, 3)]


def test_default_period(spark, src):
    assert rows(jobs.default_period(spark, src), "as_of", "def_ddate", "def_ddatee") == [
        (date(2014, 1, 1), date(2013, 12, 1), date(2014, 1, 1)), (date(2014, 3, 3), date(2014, 2, 1), date(2014, 3, 1))]


def test_reopened_incident_is_priced_in_the_corrected_report(spark):
    log = ChangeLog()
    log.steps(1, ("O", dt(2013, 9, 1)), ("C", dt(2013, 9, 2)), ("O", dt(2013, 10, 10)))
    src = tables(spark, [issue(1, 32, dt(2013, 9, 1))], log)
    assert jobs.reward_report(spark, src, (2013, 10)).count() == 0
    row = jobs.reward_report_interval(spark, src, (2013, 10)).first()
    assert (row.issue_id, row.minutes) == (1, 31_680)
    assert row.qn == pytest.approx((1 - 31_680 / 43_200 - 0.9) / 0.1)


def test_a_month_recomputed_to_no_rows_is_emptied(spark, tmp_path):
    path = str(tmp_path / "ledger")
    schema = ("period_start timestamp_ntz, component string, date_uid timestamp_ntz, person_uid int, issuetype_uid string, "
              "bonustype_uid int, bonus double, issueid bigint")

    def bonuses(*months):
        return spark.createDataFrame([(dt(2014, m, 1), "c", dt(2014, m, 1), 1, "x", 20, float(m), -1) for m in months], schema)

    spring = MonthGrid(date(2014, 1, 1), date(2014, 3, 1))
    write_ledger(bonuses(1, 2, 3), path, {"reward": spring}, "reward")
    write_ledger(bonuses(1, 2), path, {"fixed": spring}, "fixed")
    write_ledger(bonuses(1), path, {"reward": MonthGrid(date(2014, 1, 1), date(2014, 2, 1))}, "reward")
    assert rows(read_ledger(spark, path), "scheme", "bonus") == [("fixed", 1.0), ("fixed", 2.0), ("reward", 1.0), ("reward", 3.0)]
    write_ledger(bonuses(), path, {"fixed": spring}, "fixed")
    assert rows(read_ledger(spark, path), "scheme", "bonus") == [("reward", 1.0), ("reward", 3.0)]
