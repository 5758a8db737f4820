"""Restatements, the pay sheet, catching up with late edits, and the tracker load."""

import glob
import os
from datetime import date, datetime as dt

import pytest
from pyspark.sql import functions as F

from builder import ChangeLog, bundle
from compare import rows_of, spark_rows
from conftest import data_dir
from slatally import jobs
from slatally.functions.timefn import ntz
from slatally.sources.ledger_table import read_ledger
from slatally.sources.tables import Sources
from slatally.sources.tracker_load import PARENTS, clean_sources, clean_table, orphans

FACTORS = [(1, 1.0), (995, 100.0), (996, 432.0), (997, 0.9), (998, 50.0), (999, 200.0), (1000, 30.0)]
PRICES = [{"component_id": c, "priority_id": p, "factor": f} for c in (100, 101) for p, f in FACTORS]


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def issue(number, component, created, **more):
    return {"id": number, "pkey": f"T-{number}", "project": 10070, "issuetype": 32, "priority": 1, "resolution": 1, "issuestatus": 5,
            "summary": "x", "created": created, "component": component, **more}


def tables(spark, issues, log, **more):
    return bundle(
        spark, issues=issues, change_groups=log.groups, change_items=log.items, factors=PRICES,
        links=[{"source_node_id": i["id"], "sink_node_id": i["component"], "association_type": "IssueComponent"} for i in issues],
        components=[{"id": 100, "project": 10070, "cname": "alpha"}, {"id": 101, "project": 10070, "cname": "beta"}],
        owners=[{"owner": 1, "component_id": 100, "component_info": "Alpha", "sla_type": 0},
                {"owner": 2, "component_id": 101, "component_info": "beta", "sla_type": 0},
                {"owner": 2, "component_id": 101, "component_info": "beta", "sla_type": 3}],
        users=[{"id": 1, "username": "Ann", "display_name": "Ann A."}, {"id": 2, "username": "bob", "display_name": "Bob B."}], **more)


@pytest.fixture(scope="module")
def src(spark):
    """An incident per component; the one of alpha gets a close added in July for a day in April."""
    log = ChangeLog()
    log.steps(1, ("O", dt(2014, 4, 10)), ("C", dt(2014, 4, 12)))
    log.steps(2, ("O", dt(2014, 4, 10)), ("C", dt(2014, 4, 11)))
    log.steps(1, ("O", dt(2014, 7, 5)), ("C", dt(2014, 7, 6)))
    return tables(spark, [issue(1, 100, dt(2014, 4, 1)), issue(2, 101, dt(2014, 4, 1))], log)


def test_late_edit_changes_only_its_own_rows(spark, src):
    """Known until July, incident 1 is closed for good in April; reopened in July, it was also there in May and June."""
    got = jobs.ledger_restatement(spark, src, date(2014, 7, 31), dt(2014, 7, 1))
    changed = rows(got.filter("correction <> 0"), "scheme", "period_start", "component", "person_uid", "correction")
    # a month without steps is charged in full: 432 is the variable budget
    full = {m: 432.0 * days / 30 for m, days in ((5, 31), (6, 30))}
    assert [c[:4] for c in changed] == [("penalty", dt(2014, m, 1), "alpha", 1) for m in (5, 6, 7)]
    assert [c[4] for c in changed] == pytest.approx([-full[5], -full[6], -432.0 / 30])
    later = jobs.ledger_restatement(spark, src, date(2014, 7, 31), dt(2014, 8, 1))
    assert later.filter("correction <> 0").count() == 0 and later.count() == got.count()


def test_pay_sheet_of_three_sources(spark, tmp_path):
    log = ChangeLog()
    log.steps(1, ("O", dt(2014, 4, 10)), ("C", dt(2014, 4, 12)))
    log.steps(2, ("O", dt(2014, 4, 10)), ("C", dt(2014, 4, 11)))
    tickets = [issue(1, 100, dt(2014, 4, 1), assignee="ANN ", duedate=dt(2014, 4, 30)), issue(2, 101, dt(2014, 4, 1), assignee="gone", duedate=dt(2014, 4, 1))]
    src = tables(spark, tickets, log)
    with pytest.raises(ValueError):
        jobs.pay_sheet(spark, src)
    sheet = jobs.pay_sheet(spark, src, str(tmp_path / "ledger"), str(tmp_path / "unpaid"), date(2014, 4, 30))
    april = sheet.filter(F.col("period_start") == ntz(dt(2014, 4, 1)))
    # ann: budget 532 less two days of 432 a month, and a closing on time; bob: one day less, and the fixed fee of 30
    assert [r[:5] for r in rows(april, "person_uid", "display_name", "piecework_pay", "email_address", "period_start")] == [
        (1, "Ann A.", 50, None, dt(2014, 4, 1)), (2, "Bob B.", 0, None, dt(2014, 4, 1))]
    assert [r.total for r in april.orderBy("person_uid").collect()] == pytest.approx([532 - 2 * 14.4 + 50, 532 - 14.4 + 30])
    assert rows(spark.read.parquet(str(tmp_path / "unpaid")), "source", "name", "amount") == [("piecework", "gone", -500.0)]


def test_pay_sheet_and_amounts_set_aside_add_up(spark, tmp_path):
    folder, ledger, aside = data_dir("odd"), str(tmp_path / "ledger"), str(tmp_path / "unpaid")
    sheet = jobs.pay_sheet(spark, folder, ledger, aside).groupBy("period_start").agg(F.sum("total").alias("x"))
    unpaid = spark.read.parquet(aside).groupBy("period_start").agg(F.sum("amount").alias("x"))
    bonuses = read_ledger(spark, ledger).groupBy("period_start").agg(F.sum("bonus").alias("x"))
    piecework = jobs.assignee_piecework_summary(spark, folder).groupBy("period_start").agg(F.sum("pay").cast("double").alias("x"))

    def total(*parts):
        out = {}
        for part in parts:
            for r in part.collect():
                out[r.period_start] = out.get(r.period_start, 0) + (r.x or 0)
        return out

    assert total(sheet, unpaid) == pytest.approx(total(bonuses, piecework))


def partitions(path):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{path}/scheme=*/period_start=*")}


def test_late_edits_rewrite_only_their_months(spark, tmp_path):
    """A ticket closed in April and edited in July: the months between change, in its component only."""
    path = str(tmp_path / "ledger")
    log = ChangeLog()
    log.steps(1, ("O", dt(2014, 4, 10)), ("C", dt(2014, 4, 12)))
    log.steps(2, ("O", dt(2014, 4, 10)), ("C", dt(2014, 4, 11)))
    tickets = [issue(1, 100, dt(2014, 4, 1)), issue(2, 101, dt(2014, 4, 1))]
    jobs.ledger_refresh(spark, tables(spark, tickets, log), path, date(2014, 7, 31))
    before = partitions(path)
    log.steps(1, ("C", dt(2014, 8, 2)))
    now = tables(spark, tickets, log)
    changed = jobs.ledger_catch_up(spark, now, path, date(2014, 7, 31), date(2014, 7, 31))
    assert rows(changed, "scheme", "period_start", "component", "rows_before", "rows_after") == [
        ("penalty", dt(2014, m, 1), "alpha", 1, 2) for m in (5, 6, 7)]
    after = partitions(path)
    assert before.keys() == after.keys()
    assert {p.split("=")[-1][:7] for p in after if before[p] != after[p]} == {"2014-05", "2014-06", "2014-07"}
    fresh = jobs.ledger_refresh(spark, now, str(tmp_path / "fresh"), date(2014, 7, 31))
    assert spark_rows(read_ledger(spark, path).select(*fresh.columns)) == spark_rows(fresh)


def test_catching_up_equals_a_full_refresh(spark, tmp_path):
    src, path = Sources(spark, data_dir("sf0.001")), str(tmp_path / "ledger")
    jobs.ledger_refresh(spark, src.known_before(dt(2015, 6, 1)), path, date(2015, 5, 31))
    changed = jobs.ledger_catch_up(spark, src, path)
    assert changed.count() > 0
    fresh = jobs.ledger_refresh(spark, src, str(tmp_path / "fresh"))
    got, want = spark_rows(read_ledger(spark, path).select(*fresh.columns)), spark_rows(fresh)
    assert rows_of([r[:-2] for r in got]) == rows_of([r[:-2] for r in want])
    assert sum(r[-2] or 0 for r in got) == pytest.approx(sum(r[-2] or 0 for r in want))
    assert jobs.ledger_catch_up(spark, src, path).count() == 0


def test_load_sets_orphans_aside(spark, tmp_path):
    """Made-up rows: a repeated ticket, links, edits and fields of missing tickets, and items that go with them."""
    target = str(tmp_path / "clean")
    log = ChangeLog()
    log.steps(1, ("O", dt(2014, 4, 10)))
    log.steps(7, ("O", dt(2014, 4, 10)), ("C", dt(2014, 4, 11)))
    log.items.append({"id": 50, "groupid": 99, "fieldtype": "system", "field": "status", "newvalue": "1"})
    one = issue(1, 100, dt(2014, 4, 1))
    links = [{"source_node_id": i, "sink_node_id": 5, "association_type": "IssueComponent"} for i in (1, 1, 7)]
    src = bundle(spark, issues=[one, one], links=links, change_groups=log.groups, change_items=log.items, custom_fields=[{"id": 1, "issue": None, "customfield": 3}])
    want = [("change_groups", 3, 0, 2, 1), ("change_items", 4, 0, 3, 1), ("custom_fields", 1, 0, 1, 0), ("issues", 2, 1, 0, 1), ("links", 3, 1, 1, 1)]
    for _ in range(2):  # a rerun replaces the first load
        assert rows(jobs.tracker_load(spark, src, target), "table_name", "rows_in", "repeats", "orphans", "kept") == want
    assert rows(orphans(spark, target, "change_items"), "groupid") == [(2,), (3,), (99,)]
    assert rows(clean_table(spark, target, "links"), "source_node_id", "sink_node_id") == [(1, 5)]


def test_clean_tables_give_the_same_ledgers(spark, tmp_path):
    src, target = Sources(spark, data_dir("sf0.001")), str(tmp_path / "clean")
    jobs.tracker_load(spark, src, target)
    clean = clean_sources(src, target)
    again = jobs.tracker_load(spark, clean, str(tmp_path / "again"))
    assert again.count() == len(PARENTS) and again.filter("repeats <> 0 OR orphans <> 0").count() == 0
    for job in jobs.penalty_ledger, jobs.reward_ledger, jobs.due_date_piecework:
        assert spark_rows(job(spark, clean)) == spark_rows(job(spark, src))


def test_piecework_of_a_group(spark):
    log = ChangeLog()
    log.steps(1, ("C", dt(2014, 3, 10)), ("C", dt(2014, 3, 10)), ("C", dt(2014, 4, 20)))
    log.steps(2, ("C", dt(2014, 4, 1)))
    log.steps(3, ("C", dt(2014, 4, 1)))
    tickets = [issue(1, 100, dt(2014, 3, 1), assignee="Ann ", duedate=dt(2014, 4, 1), issuestatus=6), issue(2, 100, dt(2014, 3, 1), assignee="bob"),
               issue(3, 100, dt(2014, 3, 1), assignee="cid", issuestatus=6)]
    members = [{"id": i, "user_name": n, "group_name": "infra-duty"} for i, n in enumerate(["ann", "ANN", "bob"])]
    src = tables(spark, tickets, log, memberships=members)
    ann = [("ann", 1, dt(2014, 3, 10), 50), ("ann", 1, dt(2014, 4, 20), -500)]
    columns = "person", "issue_id", "closed", "price"
    assert rows(jobs.group_piecework(spark, src), *columns) == ann
    assert rows(jobs.group_piecework(spark, src, status=None), *columns) == [*ann, ("bob", 2, dt(2014, 4, 1), None)]
    assert rows(jobs.group_piecework(spark, src, ["CID", "cid "]), *columns) == [("cid", 3, dt(2014, 4, 1), None)]


def test_other_rate_cards(spark, src):
    """Budgets only change the penalty scheme, and the current card pays what the ledgers say."""
    got = jobs.rate_card_scenarios(spark, src, {"current": {}, "budget": {996: 0.0, 1000: 60}}, date(2014, 4, 30))
    april = got.filter(F.col("period_start") == ntz(dt(2014, 4, 1)))
    want = {("current", "penalty", "alpha"): 532 - 2 * 14.4, ("current", "penalty", "beta"): 532 - 14.4, ("current", "fixed", "beta"): 30,
            ("budget", "penalty", "alpha"): 100, ("budget", "penalty", "beta"): 100, ("budget", "fixed", "beta"): 60}
    assert {(r.scenario, r.scheme, r.component): r.total for r in april.collect()} == pytest.approx(want)


def test_tickets_and_their_links_are_not_broadcast(spark, src):
    """Both grow with the tickets, however small their ids compress."""
    for df in (jobs.scoped_issues(spark, src), jobs.time_in_state(spark, src)):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
        assert "SortMergeJoin [issue_id" in plan
        assert "BroadcastHashJoin [issue_id" not in plan
