"""Ticket histories, work by assignee, alarms and period reports on made-up tables, and their laws on larger ones."""

import random
from collections import defaultdict
from datetime import datetime as dt, timedelta

import pytest
from pyspark.sql import functions as F

from builder import ChangeLog, bundle
from conftest import data_dir
from slatally import jobs
from slatally.functions.timefn import ntz
from slatally.operators import histories
from slatally.operators.periods import Period, month_grid
from slatally.operators.sequence import bucket_of, in_stretches, neighbour, so_far
from slatally.operators.timeline import numbered_steps


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def issue(number, created, **more):
    return {"id": number, "pkey": f"T-{number}", "project": 10070, "issuetype": 32, "priority": 2, "resolution": 1, "issuestatus": 5,
            "summary": "x", "created": created, **more}


def change(log, number, when, field, old, new):
    log.add(number, when, new, field)
    log.items[-1]["oldvalue"] = old


@pytest.fixture(scope="module")
def src(spark):
    """An incident handed from ann to Bob and to nobody while it is open from 30 March to 2 April."""
    log = ChangeLog()
    change(log, 1, dt(2014, 3, 30), "status", "10000", "1")
    change(log, 1, dt(2014, 3, 31), "assignee", "ann", "Bob ")
    change(log, 1, dt(2014, 4, 1, 12), "Assignee ", "Bob ", None)
    change(log, 1, dt(2014, 4, 2), "status", "1", "5")
    change(log, 1, dt(2014, 4, 2), "resolution", None, "2")
    change(log, 1, dt(2014, 4, 2), "resolution", "2", "1")
    change(log, 1, dt(2014, 4, 3), "resolution", "1", "1")
    change(log, 2, dt(2014, 1, 1), "priority", "1", "2")  # older than its ticket
    change(log, 9, dt(2014, 1, 1), "priority", "1", "2")  # of a ticket that is gone
    issues = [issue(1, dt(2014, 3, 1), assignee=None), issue(2, dt(2014, 2, 1), assignee="cid", issuetype=3)]
    return bundle(
        spark, issues=issues, change_groups=log.groups + log.groups[:2], change_items=log.items + log.items[:2],
        links=[{"source_node_id": 1, "sink_node_id": c, "association_type": "IssueComponent"} for c in (100, 101)],
        components=[{"id": c, "project": 10070, "cname": str(c)} for c in (100, 101)])


def test_history_of_two_tickets(spark, src):
    assert rows(jobs.ticket_history(spark, src), "issue_id", "field", "valid_from", "valid_to", "value") == sorted([
        (1, "status", dt(2014, 3, 1), dt(2014, 3, 30), "10000"), (1, "status", dt(2014, 3, 30), dt(2014, 4, 2), "1"), (1, "status", dt(2014, 4, 2), None, "5"),
        (1, "assignee", dt(2014, 3, 1), dt(2014, 3, 31), "ann"), (1, "assignee", dt(2014, 3, 31), dt(2014, 4, 1, 12), "Bob "),
        (1, "assignee", dt(2014, 4, 1, 12), None, None), (1, "priority", dt(2014, 3, 1), None, "2"),
        (1, "resolution", dt(2014, 3, 1), dt(2014, 4, 2), None), (1, "resolution", dt(2014, 4, 2), None, "1"),
        (2, "status", dt(2014, 2, 1), None, "5"), (2, "priority", dt(2014, 1, 1), None, "2"), (2, "resolution", dt(2014, 2, 1), None, "1"),
        (2, "assignee", dt(2014, 2, 1), None, "cid"),
    ], key=str)


def test_minutes_go_to_whoever_was_assigned(spark, src):
    march, april, day = dt(2014, 3, 1), dt(2014, 4, 1), 1440
    assert rows(jobs.assignee_work_time(spark, src), "assignee", "period_start", "incidents", "minutes") == sorted(
        [("ann", march, 1, day), ("bob", march, 1, day), ("bob", april, 1, day // 2), (None, april, 1, day // 2)], key=str)


def test_minutes_by_assignee_add_up(spark):
    folder = data_dir("sf0.01")
    by_person = jobs.assignee_work_time(spark, folder).groupBy("period_start").agg(F.sum("minutes").alias("m"))
    in_total = jobs.time_in_state_interval(spark, folder).groupBy("period_start").agg(F.sum("minutes").alias("m")).filter("m > 0")
    assert rows(by_person, "period_start", "m") == rows(in_total, "period_start", "m")


def test_often_reopened_and_often_reassigned_ticket(spark):
    """Pieces of one busy ticket against a minute-by-minute count."""
    draw, start = random.Random(8), dt(2014, 3, 31)
    cuts = sorted(draw.sample(range(0, 3000), 80))
    work = [(1, start + timedelta(minutes=a), start + timedelta(minutes=b)) for a, b in zip(cuts[::2], cuts[1::2])]
    turns = [0, *sorted(draw.sample(range(1, 3000), 60))]
    names = [draw.choice(["ann", "bob", None]) for _ in turns]
    who = spark.createDataFrame([(1, start + timedelta(minutes=t), n) for t, n in zip(turns, names)], "issue_id long, valid_from timestamp_ntz, value string")
    spans = spark.createDataFrame(work, "issue_id long, start timestamp_ntz, end timestamp_ntz")
    want = defaultdict(int)
    for a, b in zip(cuts[::2], cuts[1::2]):
        for minute in range(a, b):
            holder = [n for t, n in zip(turns, names) if t <= minute][-1]
            month = (start + timedelta(minutes=minute)).replace(day=1, hour=0, minute=0)
            want[holder, month] += 1
    got = histories.assigned_minutes(spans, who, month_grid(dt(2014, 1, 1), dt(2014, 6, 30)))
    assert {(r.assignee, r.period_start): r.minutes for r in got.collect()} == want


def test_busy_day_is_ordered_in_many_stretches(spark):
    """All steps of one ticket on one day: stretches carry counts, last values and neighbours over their edges."""
    draw = random.Random(9)
    times = [dt(2014, 3, 3) + timedelta(seconds=s) for s in draw.sample(range(86_400), 3000)]
    steps = spark.createDataFrame([(i, 1, t, draw.choice(["open", "close"])) for i, t in enumerate(times)], "item_id long, issue_id long, ts timestamp_ntz, state string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        cut = in_stretches(steps, ["issue_id"], "ts")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert cut.select("stretch").distinct().count() > 4
    by_day = rows(numbered_steps(steps), "item_id", "numb", "kept")
    assert rows(numbered_steps(cut), "item_id", "numb", "kept") == by_day
    bucket = bucket_of(cut, F.lit(None))
    opened = F.when(F.col("state") == "open", F.col("item_id"))
    known = so_far(cut, ["issue_id"], "ts", bucket, {"n": F.lit(1)}, {"last_open": opened})
    beside = neighbour(neighbour(known, ["issue_id"], "ts", bucket, F.col("item_id"), "before"), ["issue_id"], "ts", bucket, F.col("item_id"), "after", after=True)
    order = sorted(steps.collect(), key=lambda r: r.ts)
    want, last = [], None
    for i, r in enumerate(order):
        last = r.item_id if r.state == "open" else last
        want.append((r.item_id, i + 1, last, order[i - 1].item_id if i else None, order[i + 1].item_id if i + 1 < len(order) else None))
    assert rows(beside, "item_id", "n", "last_open", "before", "after") == sorted(want, key=str)


def test_alarms_of_a_check(spark):
    """Made-up notices: a repeated alarm, one that is over at once, one that never ends, and an OK without alarm."""
    def alert(i, minute, subject, to="a@example.org", status=1):
        return {"alertid": i, "server": "m", "eventid": i, "clock": 1_388_534_400 + 60 * minute, "sendto": to, "subject": subject, "message": "",
                "status": status, "retries": 0, "error": "", "esc_step": 1}
    alerts = [alert(1, 0, "OK: disk"), alert(2, 1, "PROBLEM: disk"), alert(3, 1, "PROBLEM: disk", "b@example.org", 2), alert(4, 5, "disk:PROBLEM"),
              alert(5, 9, "disk:OK"), alert(6, 9, "PROBLEM: disk", "c@example.org"), alert(7, 20, "disk:PROBLEM", status=2), alert(8, 7, "Problem: disk"),
              alert(9, 3, "PROBLEM: fan:OK"), alert(10, 4, "fan:OK"), alert(11, 30, "OK: fan:OK")]
    src = bundle(spark, alerts=alerts + alerts[:4])
    at = lambda minute: dt(2014, 1, 1) + timedelta(minutes=minute)
    assert rows(jobs.alarm_history(spark, src), "check_name", "start_time", "end_time", "seconds", "notices", "recipients", "reached") == [
        ("disk", at(1), at(9), 480, 4, 3, 2), ("disk", at(20), None, None, 1, 1, 0), ("fan:OK", at(3), at(30), 1620, 1, 1, 1)]


def test_periods_do_not_affect_each_other(spark):
    """One run over overlapping periods holds the rows of each period's own report; a month gives the month's."""
    folder = data_dir("sf0.001")
    march = Period(dt(2014, 3, 1), dt(2014, 4, 1))
    both = jobs.report_any_period(spark, folder, (march, Period(dt(2014, 3, 1), dt(2014, 6, 1)), Period(dt(2014, 3, 10), dt(2014, 4, 20)))).collect()
    assert len({(r.period_start, r.period_end) for r in both}) == 3
    key = "component_id", "issue_id", "minutes"
    for scheme, report, quality, amount in ("penalty", jobs.availability_report, "q", "money"), ("reward", jobs.reward_report, "qn", "price"):
        for period, alone in (march, None), (Period(dt(2014, 3, 10), dt(2014, 4, 20)),) * 2:
            got = {tuple(r[c] for c in key): (r.ti, r.quality, r.amount) for r in both if (r.scheme, r.period_end) == (scheme, period.end)}
            want = {tuple(r[c] for c in key): (r.ti, r[quality], r[amount]) for r in report(spark, folder, alone).collect()}
            assert got.keys() == want.keys() and got
            for k in got:
                assert got[k] == pytest.approx(want[k])


def test_period_report_of_one_incident(spark, src):
    """Two and a half days in work from 30 March to 2 April, seen in periods that cut it."""
    start, end = dt(2014, 3, 31), dt(2014, 4, 1, 12)
    got = jobs.report_any_period(spark, src, (Period(start, end), Period(start, dt(2014, 5, 1)))).filter("scheme = 'penalty' AND component_id = 100")
    assert rows(got, "period_start", "period_end", "minutes") == [(start, end, 2160), (start, dt(2014, 5, 1), 2880)]


def test_services_down_together(spark):
    """Three made-up services: A from 10:00 to 11:00, B from 10:30 to 12:00, C from 11:00 to 11:30, and A again over midnight."""
    ten = 1_388_570_400
    spans = [("A", 0, 60), ("B", 30, 120), ("C", 60, 90), ("A", 600, 2000), ("B", 1999, 2100), ("C", 2000, 2050), ("C", 3000, 3000)]
    alerts = [{"alertid": i, "server": "m", "eventid": i, "clock": ten + 60 * minute, "sendto": "x@example.org", "subject": f"{name}:{state}", "message": "",
               "status": 1, "retries": 0, "error": "", "esc_step": 1}
              for i, (name, minute, state) in enumerate((n, m, s) for n, a, b in spans for m, s in ((a, "PROBLEM"), (b, "OK")))]
    src = bundle(spark, alerts=alerts, owners=[{"owner": 1, "component_info": s, "sla_type": 2} for s in "ABC"])
    at = lambda minute: dt(2014, 1, 1, 10) + timedelta(minutes=minute)
    assert rows(jobs.shared_outages(spark, src), "start_time", "end_time", "seconds", "peak", "services") == [
        (at(30), at(90), 3600, 2, ["A", "B", "C"]), (at(1999), at(2050), 51 * 60, 2, ["A", "B", "C"])]


def test_incidents_around_a_change(spark):
    log, done = ChangeLog(), dt(2014, 3, 10)
    log.steps(1, ("O", dt(2014, 3, 1)), ("C", done), ("O", dt(2014, 3, 20)), ("C", dt(2014, 3, 21)))
    created = [done - timedelta(days=7), done - timedelta(days=7, seconds=1), done - timedelta(seconds=1), done, done + timedelta(days=6), done + timedelta(days=7)]
    issues = [issue(1, dt(2014, 3, 1), issuetype=38), issue(2, dt(2014, 3, 1), issuetype=38), *[issue(10 + i, t) for i, t in enumerate(created)]]
    at = {1: (100, 101), 2: (100,), 13: (101,)}
    src = bundle(spark, issues=issues, change_groups=log.groups, change_items=log.items,
                 links=[{"source_node_id": i["id"], "sink_node_id": c, "association_type": "IssueComponent"} for i in issues for c in at.get(i["id"], (100,))],
                 components=[{"id": c, "project": 10070, "cname": "same name"} for c in (100, 101)])
    got = jobs.incidents_after_changes(spark, src)
    assert rows(got, "issue_id", "component_id", "pkey", "done", "incidents_before", "incidents_after") == [
        (1, 100, "T-1", done, 2, 1), (1, 101, "T-1", done, 0, 1)]
