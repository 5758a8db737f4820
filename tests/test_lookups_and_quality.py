"""Lookups, pickers, alerts and data-quality lists on made-up tables, with every row worked out by hand."""

from datetime import datetime as dt, timezone

import pytest

from builder import ChangeLog, bundle
from slatally import jobs


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def alert(number, when, subject, server="mon2"):
    return {"alertid": number, "server": server, "clock": int(when.replace(tzinfo=timezone.utc).timestamp()), "subject": subject, "status": 1}


@pytest.fixture(scope="module")
def src(spark):
    log = ChangeLog()
    log.steps(1, ("O", dt(2014, 3, 3)), ("C", dt(2014, 3, 4)))
    log.steps(2, ("O", dt(2014, 3, 3)))
    log.steps(9, ("O", dt(2014, 3, 3)))  # a deleted ticket
    log.groups += [log.groups[0], {**log.groups[1], "author": "late"}]  # one exact copy, one that differs
    issue = {"project": 10070, "issuetype": 32, "priority": 1, "resolution": 1, "summary": "made up", "created": dt(2014, 3, 3)}
    return bundle(
        spark, change_groups=log.groups, change_items=log.items,
        issues=[{**issue, "id": 1, "pkey": "T-1", "issuestatus": 5}, {**issue, "id": 2, "pkey": "T-2", "issuestatus": 6, "priority": 7}],
        components=[{"id": 100, "project": 10070, "cname": "beta"}, {"id": 101, "project": 10070, "cname": "Alpha "},
                    {"id": 102, "project": 10071, "cname": "alpha"}],
        links=[{"source_node_id": 1, "sink_node_id": 100, "association_type": "IssueComponent"},
               {"source_node_id": 2, "sink_node_id": 199, "association_type": "IssueComponent"},
               {"source_node_id": 2, "sink_node_id": 199, "association_type": "IssueVersion"}],
        custom_fields=[{"id": 1, "issue": 1, "customfield": 10510, "stringvalue": "Bob "}, {"id": 2, "issue": 1, "customfield": 10510, "stringvalue": "ann"},
                       {"id": 3, "issue": 1, "customfield": 11020, "numbervalue": 5.0}, {"id": 4, "issue": 2, "customfield": 11020},
                       {"id": 5, "issue": 2, "customfield": 10510, "stringvalue": "Bob "}],
        users=[{"id": 8, "username": "bob"}, {"id": 7, "username": "BOB"}],
        memberships=[{"id": 1, "user_name": "Bob ", "group_name": "infra-duty"}, {"id": 2, "user_name": "ann", "group_name": "developers"}],
        factors=[{"component_id": 100, "priority_id": p, "factor": f} for p, f in [(995, 10.0), (996, 20.0), (996, 20.0), (997, 0.9), (1, 1.0), (1, 2.0)]],
        owners=[{"owner": 1, "component_id": 100, "component_info": "beta", "sla_type": 0},
                {"owner": 2, "component_id": 101, "component_info": "alpha", "sla_type": 0},
                {"owner": 3, "component_id": 100, "component_info": "gamma", "sla_type": 1},
                {"owner": 4, "component_id": 199, "component_info": "delta", "sla_type": 3},
                {"owner": 5, "component_info": "beta", "sla_type": 3},
                {"owner": 6, "component_info": "shop web check", "sla_type": 2}],
        alerts=[alert(1, dt(2014, 3, 5, 10), "PROBLEM: shop web check"), alert(1, dt(2014, 3, 5, 10), "PROBLEM: shop web check"),
                alert(2, dt(2014, 3, 5, 10, 30), "OK: shop web check"), alert(3, dt(2014, 3, 5, 11), "PROBLEM: disk full"),
                alert(1, dt(2014, 1, 5, 10), "shop web check:PROBLEM", "mon1")],
    )


def test_pickers(spark, src):
    assert [tuple(r) for r in jobs.project_components(spark, src).collect()] == [(101, "Alpha "), (100, "beta")]
    assert rows(jobs.group_members(spark, src), "membership_id", "user_name") == [(1, "Bob ")]


def test_lookups(spark, src):
    assert rows(jobs.component_params(spark, src), "component_id", "a", "b", "qpl", "change_price", "fee") == [(100, 20.0, 10.0, 0.9, 0.0, None)]
    assert rows(jobs.issue_custom_fields(spark, src), "issue_id", "responsible", "override") == [(1, "Bob ", 5.0), (2, "Bob ", None)]
    assert rows(jobs.user_lookup(spark, src), "responsible", "user_id") == [("Bob ", 7), ("ann", None)]


def test_alerts(spark, src):
    january, problem, ok = dt(2014, 1, 5, 10), dt(2014, 3, 5, 10), dt(2014, 3, 5, 10, 30)
    assert rows(jobs.alert_signals(spark, src), "server", "alertid", "service", "ts", "is_ok") == sorted([
        ("mon1", 1, "shop web check", january, False), ("mon2", 1, "shop web check", problem, False), ("mon2", 2, "shop web check", ok, True)], key=str)
    assert [tuple(r) for r in jobs.alert_audit(spark, src, ": shop").collect()] == [("OK: shop web check", ok), ("PROBLEM: shop web check", problem)]
    down = jobs.service_downtime(spark, src).filter("outages > unfinished")
    assert rows(down, "service", "period_start", "outages", "downtime_minutes") == [("shop web check", dt(2014, 3, 1), 1, 30)]


def test_names_and_statuses_that_disagree(spark, src):
    assert rows(jobs.status_drift(spark, src), "pkey", "issuestatus", "last_status", "last_change") == [("T-2", 6, "1", dt(2014, 3, 3))]
    assert rows(jobs.component_name_conflicts(spark, src), "component_id", "name_key", "others") == [(101, "alpha", 1), (102, "alpha", 1)]
    assert rows(jobs.owner_name_mismatches(spark, src), "owner", "problem") == [
        (2, "stored_differently"), (3, "name_differs"), (4, "unknown_component"), (5, "no_component_id")]


def test_repeated_and_conflicting_rows(spark, src):
    assert rows(jobs.repeated_change_rows(spark, src), "table_name", "row_id", "copies", "all_equal") == [
        ("change_groups", 1, 2, True), ("change_groups", 2, 2, False)]
    assert rows(jobs.lookup_conflicts(spark, src), "kind", "key_value", "n_values") == [
        ("factor", "100/1", 2), ("responsible", "1", 2), ("user", "bob", 2)]


def test_references_to_missing_rows(spark, src):
    assert rows(jobs.reference_integrity(spark, src), "table_name", "column_name", "missing_id", "rows") == [
        ("change_groups", "issueid", 9, 1), ("issues", "priority", 7, 1), ("links", "sink_node_id", 199, 1)]
