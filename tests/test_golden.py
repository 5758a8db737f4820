"""Hand-traced cases of the time-in-state count, the ledgers, uptime and piecework.

All tables here are made up for the tests.
"""

from datetime import date, datetime as dt

import pytest

from builder import ChangeLog, bundle
from slatally.operators import intervals, outages
from slatally.operators.periods import MonthGrid, single_month
from slatally.operators.scope import PENALTY, REWARD, scope_ids
from slatally.plans import ledgers, piecework, reports
from slatally.plans.context import SlaJobs
from slatally import jobs as job_mod

OCT = dt(2013, 10, 1)
SENTINEL = dt(1899, 12, 31)

# case: (steps, expected October (minutes, posted) or None, corrected minutes or None)
CASES = {
    1: ([("O", dt(2013, 10, 2, 10)), ("C", dt(2013, 10, 2, 12))], (120, dt(2013, 10, 2, 12)), 120),
    2: ([("O", dt(2013, 9, 30, 23)), ("C", dt(2013, 10, 1, 1))], (60, dt(2013, 10, 1, 1)), 60),
    3: ([("O", dt(2013, 10, 31, 23))], (60, dt(2013, 11, 1)), 60),
    4: ([("C", dt(2013, 10, 1, 2))], (120, dt(2013, 10, 1, 2)), 120),
    5: ([("O", dt(2013, 10, 3, 10)), ("O", dt(2013, 10, 3, 10, 30)), ("C", dt(2013, 10, 3, 11)),
         ("C", dt(2013, 10, 3, 11, 30))], (60, dt(2013, 10, 3, 11)), 60),
    6: ([("O", dt(2013, 10, 4, 10)), ("C", dt(2013, 10, 4, 11)), ("O", dt(2013, 10, 5, 10)),
         ("C", dt(2013, 10, 5, 10, 30))], (90, dt(2013, 10, 5, 10, 30)), 90),
    7: ([("O", dt(2013, 9, 10)), ("C", dt(2013, 9, 11))], None, None),
    8: ([("O", dt(2013, 11, 2)), ("C", dt(2013, 11, 3))], None, None),
    9: ([("O", dt(2013, 9, 15)), ("C", dt(2013, 11, 15))], (44640, SENTINEL), 44640),
    10: ([], (44640, SENTINEL), 0),
    11: ([("O", dt(2013, 9, 30)), ("C", dt(2013, 10, 1, 1)), ("O", dt(2013, 10, 2)), ("C", dt(2013, 10, 2, 1))],
         (59826360, dt(2013, 10, 2, 1)), 120),
    12: ([("O", dt(2013, 9, 1)), ("C", dt(2013, 9, 2)), ("O", dt(2013, 10, 10))], None, 31680),
    13: ([("O", dt(2013, 9, 1)), ("C", dt(2013, 9, 2)), ("C", dt(2013, 10, 10))], (44640, SENTINEL), 0),
    14: ([("O", dt(2013, 10, 6, 10, 0, 59)), ("C", dt(2013, 10, 6, 10, 1))], (1, dt(2013, 10, 6, 10, 1)), 1),
    15: ([("O", dt(2013, 10, 31, 23)), ("C", dt(2013, 11, 1))], (60, dt(2013, 11, 1)), 60),
    16: ([("O", dt(2013, 10, 7, 10)), ("O", dt(2013, 10, 7, 10)), ("C", dt(2013, 10, 7, 11))],
         (-59835420, dt(2013, 10, 7, 11)), 60),
}


def _incident_bundle(spark, cases):
    log = ChangeLog()
    issues, links = [], []
    for n, (spec, _, _) in cases.items():
        created = dt(2013, 12, 1) if n == 10 else dt(2013, 9, 1)
        issues.append({"id": n, "pkey": f"T-{n}", "project": 10070, "issuetype": 32, "priority": 1,
                       "resolution": 1, "issuestatus": 5, "summary": f"case {n}", "created": created})
        links.append({"source_node_id": n, "sink_node_id": 100, "association_type": "IssueComponent"})
        log.steps(n, *spec)
    return bundle(
        spark, issues=issues, links=links, change_groups=log.groups, change_items=log.items,
        components=[{"id": 100, "project": 10070, "cname": "alpha"}],
    )


@pytest.fixture(scope="module")
def tis_rows(spark):
    jobs = SlaJobs(_incident_bundle(spark, CASES))
    grid = MonthGrid(date(2013, 10, 1), date(2013, 11, 1))
    return {(r.issue_id, r.period_start): r for r in jobs.charged(grid, (PENALTY,)).collect()}


@pytest.mark.parametrize("case", sorted(CASES))
def test_time_in_state_october(tis_rows, case):
    expected = CASES[case][1]
    row = tis_rows.get((case, OCT))
    if expected is None:
        assert row is None
    else:
        assert (row.minutes, row.posted) == expected
        assert row.unbalanced == (row.opens != row.closes)
        if case in (11, 16):
            assert row.unbalanced


def test_event_at_month_end_counts_in_both_months(tis_rows):
    assert tis_rows[(15, dt(2013, 11, 1))].minutes == 0


@pytest.fixture(scope="module")
def interval_rows(spark):
    j = SlaJobs(_incident_bundle(spark, CASES))
    out = job_mod._interval_minutes(j, single_month(2013, 10))
    return {r.issue_id: r.minutes for r in out.collect()}


@pytest.mark.parametrize("case", sorted(CASES))
def test_corrected_minutes_october(interval_rows, case):
    assert interval_rows.get(case) == CASES[case][2]


# ledgers --------------------------------------------------------------------------

def _ledger_bundle(spark, extra_issue=False):
    log = ChangeLog()
    t1 = [("O", dt(2013, 10, 2, 10)), ("C", dt(2013, 10, 2, 12))]
    spec = {
        1: (32, 1, 1, t1), 2: (32, 2, 1, [("O", dt(2013, 9, 30, 23)), ("C", dt(2013, 10, 1, 1))]),
        3: (32, 1, None, [("O", dt(2013, 10, 31, 23))]),
        4: (38, 1, 1, [("O", dt(2013, 10, 8, 9)), ("C", dt(2013, 10, 8, 10))]),
        5: (32, 1, 2, t1), 6: (38, 1, 1, [("O", dt(2013, 10, 20)), ("C", dt(2013, 11, 2))]),
    }
    if extra_issue:
        spec[7] = (32, 3, 1, t1)
    issues, links, fields = [], [], []
    for n, (typ, prio, res, steps) in spec.items():
        issues.append({"id": n, "pkey": f"T-{n}", "project": 10070, "issuetype": typ, "priority": prio,
                       "resolution": res, "issuestatus": 5, "summary": f"issue {n}", "created": dt(2013, 9, 1)})
        links.append({"source_node_id": n, "sink_node_id": 100, "association_type": "IssueComponent"})
        fields.append({"id": n, "issue": n, "customfield": 10510, "stringvalue": "u1"})
        log.steps(n, *steps)
    fields.append({"id": 99, "issue": 2, "customfield": 11020, "numbervalue": 96.0})
    factors = [(1, 1.0), (2, 0.5), (995, 1000.0), (996, 4320.0), (997, 0.99), (998, 200.0), (999, 100.0), (1000, 3000.0)]
    return bundle(
        spark, issues=issues, links=links, change_groups=log.groups, change_items=log.items, custom_fields=fields,
        components=[{"id": 100, "project": 10070, "cname": "alpha"}],
        factors=[{"component_id": 100, "priority_id": p, "factor": f} for p, f in factors],
        owners=[{"owner": 11, "component_id": 100, "component_info": "alpha", "sla_type": 0},
                {"owner": 12, "component_id": 100, "component_info": "alpha", "sla_type": 0},
                {"owner": 11, "component_id": 100, "component_info": "alpha", "sla_type": 1},
                {"owner": 11, "component_id": 100, "component_info": "alpha", "sla_type": 3}],
        users=[{"id": 21, "username": "u1", "lower_user_name": "u1"}],
    )


def test_availability_report_and_payout(spark):
    j = SlaJobs(_ledger_bundle(spark))
    rows = reports.availability_rows(j, single_month(2013, 10)).collect()
    assert sorted(r.issue_id for r in rows) == [1, 2, 3]
    assert sum(r.ti for r in rows) == pytest.approx(276)
    assert rows[0].q == pytest.approx(1 - 276 / 43200)
    assert rows[0].money == pytest.approx(5292.4)
    assert reports.max_payout(j).collect()[0].max_payout == pytest.approx(5320)
    incident = reports.incident_rows(j, single_month(2013, 10)).collect()
    assert sorted(r.issue_id for r in incident) == [1, 2]


def test_penalty_ledger_balances(spark):
    rows = ledgers.penalty_ledger(SlaJobs(_ledger_bundle(spark)), single_month(2013, 10)).collect()
    assert len(rows) == 8
    for owner in (11, 12):
        got = sorted(round(r.bonus, 6) for r in rows if r.person_uid == owner)
        assert got == sorted([2660.0, -6.0, -4.8, -3.0])
    assert sum(r.bonus for r in rows) == pytest.approx(5292.4)
    labels = {r.issuetype_uid for r in rows}
    assert "type of:T-1" in labels and "type of: month bonus" in labels


def test_reward_report_and_ledger(spark):
    j = SlaJobs(_ledger_bundle(spark))
    rows = {r.issue_id: r for r in reports.reward_rows(j, single_month(2013, 10)).collect()}
    assert sorted(rows) == [1, 2, 4]
    assert rows[1].qn == pytest.approx(0.5)
    assert [rows[i].price for i in (1, 2, 4)] == pytest.approx([50, 50, 200])
    led = ledgers.reward_ledger(j, single_month(2013, 10)).collect()
    assert {(r.person_uid, r.issuetype_uid) for r in led} == {(21, "type of: T-1"), (21, "type of: T-2"), (21, "type of: T-4")}


def test_reward_report_interval_equals_counted_when_steps_pair_up(spark):
    j = SlaJobs(_ledger_bundle(spark))
    counted = {r.issue_id: (r.minutes, r.price) for r in reports.reward_rows(j, single_month(2013, 10)).collect()}
    j2 = SlaJobs(_ledger_bundle(spark))
    scope = scope_ids(j2.pairs, REWARD).select("issue_id")
    ivs = intervals.open_intervals(j2.steps).unionByName(intervals.leading_close_intervals(j2.bounds, j2.src.issues))
    mins = intervals.interval_minutes(ivs.join(scope, "issue_id", "left_semi"), single_month(2013, 10))
    corrected = {r.issue_id: (r.minutes, r.price)
                 for r in reports.reward_rows(j2, single_month(2013, 10), minutes=mins).collect()}
    assert corrected.keys() == counted.keys()
    for k in counted:
        assert corrected[k][0] == counted[k][0]
        assert corrected[k][1] == pytest.approx(counted[k][1])


def test_fixed_ledger_splits_fee(spark):
    rows = ledgers.fixed_ledger(SlaJobs(_ledger_bundle(spark)), single_month(2013, 10)).collect()
    assert [(r.person_uid, r.bonus, r.bonustype_uid) for r in rows] == [(11, 3000.0, 22)]


def test_missing_weight_gives_null_downtime(spark):
    j = SlaJobs(_ledger_bundle(spark, extra_issue=True))
    rows = {r.issue_id: r for r in reports.availability_rows(j, single_month(2013, 10)).collect()}
    assert rows[7].ti is None and rows[7].k is None
    assert rows[1].q == pytest.approx(1 - 276 / 43200)
    debits = [r for r in ledgers.penalty_ledger(j, single_month(2013, 10)).collect() if r.issueid == 7]
    assert debits and all(r.bonus is None for r in debits)


# uptime ----------------------------------------------------------------------------

UPTIME = {
    "z1": ([("P", dt(2014, 3, 3, 10)), ("P", dt(2014, 3, 3, 10)), ("OK", dt(2014, 3, 3, 10, 43, 12))], 43.2, 5250.0, 5250.0),
    "z2": ([("P", dt(2014, 3, 3, 10)), ("P", dt(2014, 3, 3, 10, 10)), ("OK", dt(2014, 3, 3, 10, 30))],
           50.0, 4974.537037, 5784.722222),
    "z3": ([("P", dt(2014, 3, 3, 10)), ("OK", dt(2014, 3, 3, 13, 20))], 200.0, 0.0, 0.0),
    "z4": ([], None, None, 7000.0),
    "z5": ([("P", dt(2014, 3, 31, 23)), ("OK", dt(2014, 4, 1, 1))], None, None, 4569.444444),
    "z6": ([("P", dt(2014, 3, 3, 10)), ("OK", dt(2014, 3, 3, 10))], 0.0, 7000.0, 7000.0),
    "z7": ([("P", dt(2014, 3, 31, 23)), ("OK", dt(2014, 4, 1))], 60.0, 4569.444444, 4569.444444),
}


@pytest.fixture(scope="module")
def uptime_src(spark):
    alerts, owners, n = [], [], 0
    for svc, (events, *_rest) in UPTIME.items():
        owners.append({"owner": 500 + len(owners), "component_info": svc, "sla_type": 2})
        for kind, when in events:
            n += 1
            subject = f"PROBLEM: {svc}" if kind == "P" else f"OK: {svc}"
            clock = int((when - dt(1970, 1, 1)).total_seconds())
            alerts.append({"alertid": n, "server": "mon2", "clock": clock, "subject": subject, "status": 1})
    return bundle(spark, alerts=alerts, owners=owners)


def test_uptime_ledger_cases(uptime_src):
    sig = outages.alert_signals(uptime_src.alerts, uptime_src.owners)
    rows = {r.component: r for r in outages.uptime_ledger(sig, uptime_src.owners, single_month(2014, 3)).collect()}
    for svc, (_, minutes, bonus, _) in UPTIME.items():
        r = rows[svc]
        assert (r.downtime_minutes is None) == (minutes is None), svc
        if minutes is not None:
            assert r.downtime_minutes == pytest.approx(minutes), svc
            assert r.bonus == pytest.approx(bonus, abs=1e-5), svc
        assert r.bonustype_uid == 21 and r.issueid == -1


def test_uptime_interval_cases(uptime_src):
    sig = outages.alert_signals(uptime_src.alerts, uptime_src.owners)
    rows = {r.service: r.bonus for r in outages.uptime_interval(sig, uptime_src.owners, single_month(2014, 3)).collect()}
    for svc, (*_, corrected) in UPTIME.items():
        assert rows[svc] == pytest.approx(corrected, abs=1e-5), svc


# piecework -------------------------------------------------------------------------

def test_piecework_cases(spark):
    log = ChangeLog()
    issues, links = [], []

    def ticket(n, key, due=dt(2013, 10, 10), n_links=1):
        issues.append({"id": n, "pkey": key, "project": 10070, "issuetype": 32, "resolution": 1, "issuestatus": 6,
                       "summary": key, "created": dt(2013, 9, 1), "duedate": due, "assignee": "a"})
        for k in range(n_links):
            links.append({"source_node_id": n, "sink_node_id": 100 + k, "association_type": "IssueComponent"})

    ticket(1, "P-1"); log.add(1, dt(2013, 10, 10, 23, 59), "5")
    ticket(2, "P-2"); log.add(2, dt(2013, 10, 11, 0, 1), "5")
    ticket(3, "P-3", due=None); log.add(3, dt(2013, 10, 9), "5")
    ticket(4, "P-4"); log.add(4, dt(2013, 10, 9), "5"); log.add(4, dt(2013, 10, 12), "5")
    ticket(5, "P-5"); log.add(5, dt(2013, 10, 9), "5", field="priority")
    ticket(6, "P-6", n_links=2); log.add(6, dt(2013, 10, 10, 23, 59), "5")
    ticket(7, "P-7", n_links=0); log.add(7, dt(2013, 10, 10, 23, 59), "5")
    ticket(8, "OPS-17"); log.add(8, dt(2013, 10, 10, 23, 59), "5")
    src = bundle(spark, issues=issues, links=links, change_groups=log.groups, change_items=log.items)
    rows = piecework.due_date_piecework(src, dt(2013, 10, 1), dt(2013, 11, 1)).collect()
    got = [(r.pkey, r.days_late, r.price) for r in rows]
    assert got == [("P-1", 0, 50), ("P-2", 1, -500), ("P-3", None, None), ("P-4", -1, 50), ("P-4", 2, -500),
                   ("P-5", -1, 50), ("P-6", 0, 50)]
    business = piecework.due_date_piecework(src, dt(2013, 10, 1), dt(2013, 11, 1), business_days=True).collect()
    assert sorted(r.days_late for r in business if r.pkey == "P-4") == [-1, 2]


def test_business_days_discount_weekends(spark):
    log = ChangeLog()
    issue = {"id": 1, "pkey": "B-1", "project": 10070, "issuetype": 38, "resolution": 1, "issuestatus": 6,
             "summary": "b", "created": dt(2013, 9, 1), "duedate": dt(2013, 10, 11)}
    log.add(1, dt(2013, 10, 14, 9), "5")
    src = bundle(spark, issues=[issue], links=[{"source_node_id": 1, "sink_node_id": 5, "association_type": "IssueVersion"}],
                 change_groups=log.groups, change_items=log.items)
    calendar = piecework.due_date_piecework(src, dt(2013, 10, 1), dt(2013, 11, 1)).collect()
    business = piecework.due_date_piecework(src, dt(2013, 10, 1), dt(2013, 11, 1), business_days=True).collect()
    assert [(r.days_late, r.price) for r in calendar] == [(3, -500)]
    assert [(r.days_late, r.price) for r in business] == [(1, -500)]
