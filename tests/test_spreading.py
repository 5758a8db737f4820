"""Large tables are dealt out over all shuffle partitions, and none are merged because they compress well."""

from datetime import datetime as dt

import pytest

from builder import ChangeLog, bundle, frame
from slatally.operators.histories import FIELDS, field_changes
from slatally.operators.sequence import in_stretches
from slatally.sources.tracker_load import without_repeats
from slatally.streaming import jobs as streams


@pytest.fixture(scope="module")
def tasks(spark):
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_stretches_of_one_busy_key(spark, tasks):
    events = spark.range(10_000).selectExpr("'busy' AS k", "id AS t")
    assert in_stretches(events, ["k"], "t").select("stretch").distinct().count() == tasks


def test_signal_log_holds_only_what_pairing_reads(spark, tmp_path):
    # alerts made up for the test: one check fails for a minute, and its end is delivered twice
    base = {"server": "mon1", "sendto": "a", "message": "", "status": 1}
    alerts = [(1, "PROBLEM: shop", 1393632060), (2, "OK: shop", 1393632120), (2, "OK: shop", 1393632120)]
    frame(spark, "alerts", [{**base, "alertid": i, "subject": s, "clock": c} for i, s, c in alerts]).write.parquet(str(tmp_path / "alerts.parquet"))
    frame(spark, "owners", [{"owner": 1, "component_info": "shop", "sla_type": streams.DEFAULT.uptime_type}]).write.parquet(str(tmp_path / "owners.parquet"))
    got = streams.uptime_stream(spark, str(tmp_path), state=str(tmp_path / "state"))
    assert [r.downtime_minutes for r in got.filter("bonus IS NOT NULL").collect()] == [1.0]
    assert set(spark.read.parquet(str(tmp_path / "state/signals")).columns) == {"service", "format", "clock", "is_ok", "month", "_batch"}


def test_field_changes(spark, tasks):
    log = ChangeLog()
    log.steps(1, ("O", dt(2014, 4, 10)), ("C", dt(2014, 4, 12)))
    src = bundle(spark, issues=[{"id": 1, "created": dt(2014, 4, 1)}], change_groups=log.groups, change_items=log.items)
    changes = field_changes(src.issues, src.change_groups, src.change_items, tuple(FIELDS))
    assert changes.count() == 2
    assert changes.rdd.getNumPartitions() == tasks


def test_rows_without_repeats(spark, tasks):
    rows = without_repeats(frame(spark, "links", [{"source_node_id": i % 3} for i in range(9)]))
    assert rows.count() == 3
    assert rows.rdd.getNumPartitions() == tasks
