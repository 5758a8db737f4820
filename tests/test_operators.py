"""Operators checked against brute-force versions on small made-up inputs."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from builder import frame
from slatally.functions.timefn import from_epoch
from slatally.operators.periods import MonthGrid, month_grid, single_month
from slatally.operators.sequence import next_at_or_after
from slatally.operators.timeline import numbered_steps
from slatally.sources.ledger_table import read_ledger, write_ledger
from slatally.sources.tables import MissingColumnError, Sources


def _random_steps(seed=7):
    rng = random.Random(seed)
    rows, item = [], 0
    base = datetime(2013, 10, 1)
    for issue in range(1, 8):
        # issue 1 is a hot ticket with many steps over several days, including ties
        n = 300 if issue == 1 else rng.randint(0, 12)
        times = []
        for _ in range(n):
            t = base + timedelta(minutes=rng.randint(0, 60 * 24 * 5))
            times.append(t)
            if rng.random() < 0.2:
                times.append(t)  # a tie at the same instant
        for t in times:
            item += 1
            rows.append((item, issue, t, rng.choice(["open", "close"])))
    return rows


def _brute_numbering(rows):
    out = {}
    for item, issue, ts, state in rows:
        same = [r for r in rows if r[1] == issue]
        numb = sum(1 for r in same if r[2] <= ts)
        out[item] = numb
    kept = {}
    for item, issue, ts, state in rows:
        numb = out[item]
        kept[item] = not any(r[1] == issue and out[r[0]] == numb - 1 and r[3] == state for r in rows)
    return out, kept


def test_numbering_matches_brute_force(spark):
    rows = _random_steps()
    df = spark.createDataFrame(rows, "item_id bigint, issue_id bigint, ts timestamp_ntz, state string")
    got = {r.item_id: (r.numb, r.kept) for r in numbered_steps(df).collect()}
    numb, kept = _brute_numbering(rows)
    assert got == {i: (numb[i], kept[i]) for i in numb}


def test_as_of_next_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for key in ("a", "b"):
        for _ in range(400 if key == "a" else 30):
            rows.append((key, rng.randint(0, 86400 * 6), rng.random() < 0.3))
    rows = list(set(rows))
    df = spark.createDataFrame(rows, "k string, t long, hit boolean")
    got = {(r.k, r.t, r.hit): r.next_t for r in
           next_at_or_after(df, ["k"], "t", F.floor(F.col("t") / 86400), F.col("hit")).collect()}
    for k, t, hit in rows:
        later = [u for kk, u, h in rows if kk == k and h and u >= t]
        assert got[(k, t, hit)] == (min(later) if later else None)


def test_month_grid_horizon():
    g = month_grid(date(2013, 1, 1), date(2015, 6, 30))
    assert (g.first, g.last, len(g.months)) == (date(2013, 1, 1), date(2015, 6, 1), 30)
    up = month_grid(date(2013, 2, 1), date(2015, 6, 30), include_next=True)
    assert up.last == date(2015, 7, 1)
    assert month_grid(date(2013, 1, 1), date(2015, 6, 29)).last == date(2015, 5, 1)


def test_epoch_conversion_ignores_session_zone(spark):
    # 2014-03-09 07:30 UTC is inside the New York daylight-saving change of that night.
    clock = int((datetime(2014, 3, 9, 7, 30) - datetime(1970, 1, 1)).total_seconds())
    row = spark.createDataFrame([(clock,)], "clock long").select(from_epoch("clock").alias("ts")).collect()[0]
    assert row.ts == datetime(2014, 3, 9, 7, 30)


def test_missing_declared_column_fails(spark, tmp_path):
    path = tmp_path / "groups"
    spark.createDataFrame([(1, 2)], "id bigint, issueid bigint").write.parquet(str(path / "change_groups.parquet"))
    with pytest.raises(MissingColumnError):
        Sources(spark, str(path)).change_groups


def test_ledger_rewrite_replaces_only_its_partitions(spark, tmp_path):
    path = str(tmp_path / "ledger")
    cols = "period_start timestamp_ntz, component string, date_uid timestamp_ntz, person_uid int, " \
           "issuetype_uid string, bonustype_uid int, bonus double, issueid bigint"

    def rows(month, bonus):
        t = datetime(2014, month, 1)
        return spark.createDataFrame([(t, "c", t, 1, "x", 20, bonus, -1)], cols)

    one = lambda month: single_month(2014, month)
    write_ledger(rows(1, 1.0).unionByName(rows(2, 2.0)), path, {"penalty": MonthGrid(one(1).first, one(2).first)}, "penalty")
    write_ledger(rows(1, 5.0), path, {"fixed": one(1)}, "fixed")
    write_ledger(rows(2, 7.0), path, {"penalty": one(2)}, "penalty")
    write_ledger(rows(2, 7.0), path, {"penalty": one(2)}, "penalty")
    got = sorted((r.scheme, r.period_start.month, r.bonus) for r in read_ledger(spark, path).collect())
    assert got == [("fixed", 1, 5.0), ("penalty", 1, 1.0), ("penalty", 2, 7.0)]
    assert {f.name: f.dataType.simpleString() for f in read_ledger(spark, path).schema}["period_start"] == "timestamp_ntz"


def test_frame_helper_declares_all_columns(spark):
    df = frame(spark, "owners", [{"owner": 1, "component_info": "x", "sla_type": 2}])
    assert df.columns == ["owner", "component_id", "component_info", "sla_type"]


def test_default_period_is_previous_month(spark):
    from slatally.operators.periods import default_period

    df = spark.createDataFrame([(date(2014, 3, 17),), (date(2014, 1, 1),)], "d date")
    got = [(r.def_ddate, r.def_ddatee) for r in default_period(df, "d").collect()]
    assert got == [(date(2014, 2, 1), date(2014, 3, 1)), (date(2013, 12, 1), date(2014, 1, 1))]


def test_alert_time_zone_shifts_wall_time(spark):
    from builder import bundle
    from slatally.operators.outages import alert_signals

    clock = int((datetime(2014, 1, 31, 22, 30) - datetime(1970, 1, 1)).total_seconds())
    src = bundle(spark, alerts=[{"alertid": 1, "server": "mon2", "clock": clock, "subject": "OK: s", "status": 1}],
                 owners=[{"owner": 1, "component_info": "s", "sla_type": 2}])
    utc = alert_signals(src.alerts, src.owners).collect()[0].ts
    msk = alert_signals(src.alerts, src.owners, time_zone="Europe/Moscow").collect()[0].ts
    assert utc == datetime(2014, 1, 31, 22, 30) and msk == datetime(2014, 2, 1, 2, 30)
