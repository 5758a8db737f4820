"""Streaming jobs equal their batch counterparts after out-of-order, repeated and resumed input."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from slatally import jobs
from slatally.sources.ledger_table import read_ledger
from slatally.sources.tables import MissingColumnError
from slatally.streaming import jobs as streams


def _split(spark, table: str, order_key, parts: int, repeat_every: int):
    """Write a table as ``parts`` arrival files in a scrambled order, with some rows delivered twice."""
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
    again = src.filter(F.col("id" if table != "alerts" else "alertid") % repeat_every == 0)
    rows = src.unionByName(again).withColumn("_part", F.pmod(F.hash(order_key), F.lit(parts)))
    folders = []
    base = tempfile.mkdtemp(prefix=f"arrivals-{table}-")
    for p in range(parts):
        out = os.path.join(base, f"part{p}")
        rows.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
        folders.append(out)
    return base, folders


def _deliver(folders, target, upto):
    os.makedirs(target, exist_ok=True)
    for i, folder in enumerate(folders[:upto]):
        for f in os.listdir(folder):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(target, f"{i}-{f}")):
                os.link(os.path.join(folder, f), os.path.join(target, f"{i}-{f}"))


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def alert_arrivals(spark):
    return _split(spark, "alerts", F.col("alertid") * 7919 % 1009, 4, 5)


def test_outage_stream_resumes_to_batch_result(spark, alert_arrivals):
    base, folders = alert_arrivals
    inbox, state = os.path.join(base, "inbox-outages"), tempfile.mkdtemp(prefix="state-")
    _deliver(folders, inbox, 2)
    streams.outage_stream(spark, data_dir("sf0.001"), source=inbox, state=state, files_per_batch=1).count()
    _deliver(folders, inbox, 4)
    got = streams.outage_stream(spark, data_dir("sf0.001"), source=inbox, state=state, files_per_batch=1)
    _same(got, jobs.outage_list(spark, data_dir("sf0.001")))
    assert spark.read.parquet(f"{state}/outages").filter("NOT _marker").count() == got.count()  # only the latest version


def test_uptime_stream_equals_backfill(spark, alert_arrivals):
    base, folders = alert_arrivals
    inbox, state = os.path.join(base, "inbox-uptime"), tempfile.mkdtemp(prefix="state-")
    _deliver(folders, inbox, 4)
    got = streams.uptime_stream(spark, data_dir("sf0.001"), source=inbox, state=state, files_per_batch=1)
    written = read_ledger(spark, f"{state}/ledger").filter("scheme = 'uptime'")
    assert written.count() == written.select("component", "period_start").distinct().count() > 0
    ledger = tempfile.mkdtemp(prefix="ledger-")
    want = jobs.uptime_backfill(spark, data_dir("sf0.001"), ledger_path=ledger)
    _same(got.select(*want.columns), want)


def test_change_log_streams_equal_batch(spark):
    gbase, groups = _split(spark, "change_groups", F.col("id") * 31 % 97, 3, 7)
    ibase, items = _split(spark, "change_items", F.col("id") * 17 % 89, 3, 11)
    ginbox, iinbox = os.path.join(gbase, "inbox"), os.path.join(ibase, "inbox")
    state = tempfile.mkdtemp(prefix="state-")
    # Items arrive before their groups: all item files first, groups in two steps.
    _deliver(items, iinbox, 3)
    _deliver(groups, ginbox, 1)
    loc = data_dir("sf0.001")
    streams.time_in_state_stream(spark, loc, groups=ginbox, items=iinbox, state=state, files_per_batch=1).count()
    _deliver(groups, ginbox, 3)
    got = streams.time_in_state_stream(spark, loc, groups=ginbox, items=iinbox, state=state, files_per_batch=1)
    _same(got, jobs.time_in_state(spark, loc))

    ostate = tempfile.mkdtemp(prefix="state-")
    open_now = streams.open_incident_stream(spark, loc, groups=ginbox, items=iinbox, state=ostate, files_per_batch=2)
    steps = jobs.status_steps(spark, loc)
    latest = steps.groupBy("issue_id").agg(
        F.max(F.when(F.col("state") == "open", F.col("ts"))).alias("o"),
        F.max(F.when(F.col("state") == "close", F.col("ts"))).alias("c"),
    ).filter(F.col("o").isNotNull() & (F.col("c").isNull() | (F.col("o") > F.col("c"))))
    pairs = jobs.scoped_issues(spark, loc).filter(F.col("scheme") == "penalty")
    want = pairs.join(latest, "issue_id").groupBy("component_id").agg(
        F.count(F.lit(1)).alias("open_incidents"), F.min("o").alias("oldest_open")
    )
    _same(open_now, want)


def test_a_source_without_a_declared_column_fails(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "alerts.parquet")).drop("subject").limit(5).write.parquet(inbox)
    with pytest.raises(MissingColumnError, match="subject"):
        streams.outage_stream(spark, data_dir("sf0.001"), source=inbox, state=str(tmp_path / "state"))
