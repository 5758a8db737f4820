"""Approximate jobs against exact brute force, and the location flag on made-up rows."""

import math

import pytest

from builder import bundle
from compare import duck
from conftest import data_dir
from slatally import jobs
from slatally.plans import quality
from slatally.plans import reports
from slatally.plans.context import SlaJobs
from slatally.plans.reference_sql import OUTAGE_LIST
from slatally.sources.tables import Sources


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


def test_distinct_estimates_within_five_percent(spark, con):
    got = {r.period_start: r for r in jobs.alerting_checks_approx(spark, data_dir("sf0.01")).collect()}
    exact = con.execute("""
        SELECT date_trunc('month', make_timestamp(clock * 1000000)) AS m, count(*), count(DISTINCT subject),
               count(DISTINCT sendto)
        FROM alerts GROUP BY m HAVING m >= TIMESTAMP '2013-01-01' AND m < TIMESTAMP '2015-07-01'
    """).fetchall()
    assert len(got) == len(exact)
    for m, n, subjects, recipients in exact:
        r = got[m]
        assert r.alerts == n
        assert abs(r.subjects - subjects) <= 0.05 * subjects
        assert abs(r.recipients - recipients) <= 0.05 * recipients


def _rank_ok(values: list, v, q: float) -> bool:
    """``v`` is a value whose rank (1-based, from the smallest) is within 1% of n of ceil(q·n)."""
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_outage_quantiles_rank_error(spark, con):
    got = {r.service: r for r in jobs.outage_duration_quantiles(spark, data_dir("sf0.01")).collect()}
    rows = con.execute(f"SELECT service, seconds FROM ({OUTAGE_LIST}) WHERE seconds IS NOT NULL").fetchall()
    per: dict[str, list] = {}
    for svc, sec in rows:
        per.setdefault(svc, []).append(sec)
    assert set(got) == set(per)
    for svc, values in per.items():
        values.sort()
        r = got[svc]
        assert r.n == len(values)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q), (svc, q, v)


def test_time_in_work_quantiles_rank_error(spark):
    got = {(r.component_id, r.period_start): r for r in jobs.time_in_work_quantiles(spark, data_dir("sf0.01")).collect()}
    j = SlaJobs(Sources(spark, data_dir("sf0.01")))
    per: dict[tuple, list] = {}
    for r in reports.penalty_rows(j, jobs.history()).select("component_id", "period_start", "minutes").collect():
        per.setdefault((r.component_id, r.period_start), []).append(r.minutes)
    assert set(got) == set(per)
    for key, values in per.items():
        values.sort()
        r = got[key]
        assert r.n == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p90, 0.9), key


def test_location_flag_marks_the_site(spark):
    # Tickets and locations are made up for the test.
    src = bundle(
        spark,
        issues=[{"id": i, "pkey": f"L-{i}", "project": 10070, "issuetype": 32, "issuestatus": 1, "summary": "x",
                 "created": None} for i in (1, 2, 3)],
        custom_fields=[
            {"id": 1, "issue": 1, "customfield": 10511, "stringvalue": "Филиал «Юг»"},
            {"id": 2, "issue": 2, "customfield": 10511, "stringvalue": "Главный офис"},
        ],
    )
    got = {r.issue_id: (r.location, r.flag) for r in quality.location_flag(src).collect()}
    assert got == {1: ("Филиал «Юг»", 100), 2: ("Главный офис", 0), 3: (None, 0)}
