"""A backfill equals the union of single-month runs, and a ledger refresh is repeatable."""

import math
import tempfile
from datetime import date

from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from slatally import jobs
from slatally.operators.periods import single_month
from slatally.plans import ledgers
from slatally.plans.context import SlaJobs
from slatally.sources.tables import Sources

MONTHS = [(2013, 1), (2014, 2), (2014, 3), (2015, 6)]


def _same(a, b):
    """Equal rows up to floating-point summation order in money columns."""
    got, want = spark_rows(a), spark_rows(b)
    assert len(got) == len(want)
    for x, y in zip(got, want):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)


def _months(df):
    keys = [F.lit(f"{y}-{m:02d}-01 00:00:00").cast("timestamp_ntz") for y, m in MONTHS]
    return df.filter(F.col("period_start").isin(*keys))


def test_backfills_equal_single_month_runs(spark):
    loc = data_dir("sf0.01")
    path = tempfile.mkdtemp(prefix="ledger-")
    j = SlaJobs(Sources(spark, loc))
    for backfill, monthly in (
        (jobs.penalty_backfill, ledgers.penalty_ledger),
        (jobs.reward_backfill, ledgers.reward_ledger),
        (jobs.fixed_backfill, ledgers.fixed_ledger),
    ):
        got = _months(backfill(spark, loc, ledger_path=path))
        parts = [monthly(j, single_month(y, m)) for y, m in MONTHS]
        want = parts[0]
        for p in parts[1:]:
            want = want.unionByName(p)
        _same(got, want)


def test_ledger_refresh_is_repeatable(spark):
    loc = data_dir("sf0.001")
    path = tempfile.mkdtemp(prefix="ledger-")
    first = jobs.ledger_refresh(spark, loc, ledger_path=path).collect()
    second = jobs.ledger_refresh(spark, loc, ledger_path=path)
    assert second.count() == len(first)
    assert second.exceptAll(spark.createDataFrame(first, second.schema)).count() == 0
    schemes = {r.scheme for r in first}
    assert schemes == {"penalty", "reward", "fixed", "uptime"}
    assert {r.period_start.date() for r in first if r.scheme == "uptime"} >= {date(2013, 2, 1), date(2015, 7, 1)}


def test_single_owner_ledgers_balance_to_payout(spark):
    rows = jobs.ledger_reconciliation(spark, data_dir("sf0.01"))
    one = rows.filter((F.col("divisor") == 1) & (F.col("owners") == 1)).collect()
    assert one
    for r in one:
        assert math.isclose(r.ledger_total, r.expected, rel_tol=1e-9, abs_tol=1e-6), r
