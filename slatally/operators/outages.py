"""Monitoring alerts: typed signals, outages and downtime per service and month.

Signals come from two monitoring servers whose subjects differ
(``<check>:PROBLEM`` / ``<check>:OK`` on the old one, ``PROBLEM: <check>`` /
``OK: <check>`` on the new one).  Every month reads one subject format: months
before the cut-over the old one, later months the new one.  Each PROBLEM time is
paired with the first OK at or after it (a forward as-of join per service and
format); a month keeps the pair when the OK falls inside the month.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatally.config import DEFAULT, SlaConfig
from slatally.functions.timefn import add_months_ntz, epoch_of, from_epoch, month_start, ntz, periods_holding
from slatally.operators.lookups import services
from slatally.operators.periods import MonthGrid
from slatally.operators.sequence import bucket_of, in_stretches, next_at_or_after, so_far
from slatally.session import materialize, spread

OLD, NEW = "old", "new"


def _candidates(subject: Column, cfg: SlaConfig) -> Column:
    """Every (service, is_ok, format) reading of a subject; the service is checked later."""
    def suffix(sfx: str, ok: bool) -> Column:
        return F.when(
            subject.endswith(sfx),
            F.struct(F.expr(f"substring(subject, 1, length(subject) - {len(sfx)})").alias("service"),
                     F.lit(ok).alias("is_ok"), F.lit(OLD).alias("format")),
        )

    def prefix(pfx: str, ok: bool) -> Column:
        return F.when(
            subject.startswith(pfx),
            F.struct(F.substring(subject, len(pfx) + 1, 1 << 30).alias("service"),
                     F.lit(ok).alias("is_ok"), F.lit(NEW).alias("format")),
        )

    arr = F.array(
        suffix(cfg.old_problem_suffix, False), suffix(cfg.old_ok_suffix, True),
        prefix(cfg.new_problem_prefix, False), prefix(cfg.new_ok_prefix, True),
    )
    return F.filter(arr, lambda x: x.isNotNull())


def alert_signals(
    alerts: DataFrame, owners: DataFrame, cfg: SlaConfig = DEFAULT, per_alert: bool = True,
    time_zone: str | None = None,
) -> DataFrame:
    """``server, alertid, service, ts, is_ok, format, status, clock`` for service-check alerts.

    Subjects are parsed and matched to the (broadcast, bounded) service list
    before anything is shuffled, so only service-check alerts move.  With
    ``per_alert`` repeated deliveries of one alert (same server and id) are
    collapsed; outage pairing skips that shuffle because it keeps only distinct
    (service, format, time, state) signals anyway.  ``ts`` is the epoch read as
    UTC wall time, or as wall time in ``time_zone`` when one is given (month
    boundaries then follow that zone; ``clock`` stays the raw epoch).
    """
    a = alerts.select("server", "alertid", "clock", "subject", "status")
    parsed = a.select("server", "alertid", "clock", "status", F.explode(_candidates(F.col("subject"), cfg)).alias("c"))
    svc = services(owners, cfg).select("service")
    out = parsed.select("server", "alertid", "clock", "status", "c.*").join(svc, "service")
    if per_alert:
        out = out.dropDuplicates(["server", "alertid", "service", "format"])
    ts = from_epoch("clock")
    if time_zone:
        ts = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), ts)
    return out.select("server", "alertid", "service", ts.alias("ts"), "is_ok", "format", "status", "clock")


def month_format(period_start: Column, cfg: SlaConfig = DEFAULT) -> Column:
    """Subject format a month reads: old before the cut-over month, new from it on."""
    return F.when(period_start < ntz(cfg.format_cutover), F.lit(OLD)).otherwise(F.lit(NEW))


def paired_problems(signals: DataFrame) -> DataFrame:
    """Distinct PROBLEM times per (service, format) with the first OK at or after each (``next_ok``)."""
    # Pairing reads the signals twice; stored once, they cost one scan of the alerts.
    distinct = spread(signals.select("service", "format", "clock", "is_ok"), "service", "format", "clock").distinct()
    distinct = in_stretches(distinct, ["service", "format"], "clock")
    bucket = bucket_of(distinct, F.floor(F.col("clock") / 86400))
    paired = next_at_or_after(distinct, ["service", "format"], "clock", bucket, F.col("is_ok"), out="next_ok")
    return paired.filter(~F.col("is_ok")).select("service", "format", "clock", "next_ok")


def outage_list(signals: DataFrame, grid: MonthGrid, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """Per service and month: each PROBLEM time in ``[B, E]`` with the first OK in ``[t, E]``.

    Columns ``service, period_start, start_time, end_time, seconds``; the OK is
    null when it falls after E.  Not sorted (see :func:`newest_first`).
    """
    span = [int((datetime(d.year, d.month, 1) - datetime(1970, 1, 1)).total_seconds()) for d in (grid.first, grid.after)]
    p = paired_problems(signals.filter(F.col("clock").between(*span))).withColumn("start_time", from_epoch("clock"))
    p = p.select("*", F.explode(periods_holding("start_time")).alias("period_start")).filter(
        grid.contains("period_start") & (month_format(F.col("period_start"), cfg) == F.col("format"))
    )
    end = from_epoch("next_ok")
    in_month = F.col("next_ok").isNotNull() & (end <= add_months_ntz("period_start", 1))
    return p.select(
        "service", "period_start", "start_time",
        F.when(in_month, end).alias("end_time"),
        F.when(in_month, F.col("next_ok") - F.col("clock")).alias("seconds"),
    )


def newest_first(outages: DataFrame) -> DataFrame:
    return outages.orderBy(F.col("start_time").desc(), "service", "period_start")


def service_months(owners: DataFrame, grid: MonthGrid, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """Every monitored service with its owner, for every month of the grid."""
    return services(owners, cfg).select(
        "service", "person_uid", grid.explode_between(grid.first_ts, grid.last_ts).alias("period_start")
    )


def downtime(outages: DataFrame) -> DataFrame:
    """Per service and month: outages, unfinished ones, downtime minutes of finished ones."""
    return outages.groupBy("service", "period_start").agg(
        F.count(F.lit(1)).alias("outages"),
        F.sum(F.col("end_time").isNull().cast("long")).alias("unfinished"),
        (F.sum("seconds") / F.lit(60.0)).alias("downtime_minutes"),
    )


def uptime_bonus(downtime_minutes: Column, cfg: SlaConfig = DEFAULT, margin: float | None = None) -> Column:
    """``x = prize · ((1 − d/43200) − target) / (1 − target)``; 0 when negative, null with null ``d``."""
    m = F.lit(1.0) - F.lit(cfg.uptime_target) if margin is None else F.lit(margin)
    x = F.lit(cfg.uptime_prize) * ((F.lit(1.0) - downtime_minutes / F.lit(float(cfg.month_minutes))) - F.lit(cfg.uptime_target)) / m
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def uptime_ledger(signals: DataFrame, owners: DataFrame, grid: MonthGrid, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """One uptime ledger row per service and month, also for months without alerts (bonus null)."""
    dt = downtime(outage_list(signals, grid, cfg)).select("service", "period_start", "downtime_minutes")
    rows = service_months(owners, grid, cfg).join(dt, ["service", "period_start"], "left")
    return rows.select(
        F.col("period_start").cast("timestamp_ntz").alias("period_start"),
        F.col("service").alias("component"),
        F.col("period_start").alias("date_uid"),
        F.col("person_uid").cast("int").alias("person_uid"),
        F.lit(cfg.month_bonus_label).alias("issuetype_uid"),
        F.lit(cfg.bonus_uptime).cast("int").alias("bonustype_uid"),
        uptime_bonus(F.col("downtime_minutes"), cfg).cast("double").alias("bonus"),
        F.lit(-1).cast("bigint").alias("issueid"),
        F.col("downtime_minutes").cast("double").alias("downtime_minutes"),
    )


def merged_outages(signals: DataFrame, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """``service, s, e``: when each service was down, as epoch seconds.

    Each service reads one stream: old-format alerts before the cut-over,
    new-format ones from it on.  PROBLEMs that share their first OK form one
    merged outage ``[earliest PROBLEM, OK]``; a PROBLEM with no later OK is ignored.
    """
    cut = int((cfg.format_cutover - datetime(1970, 1, 1)).total_seconds())
    stream = signals.filter(
        ((F.col("format") == OLD) & (F.col("clock") < cut)) | ((F.col("format") == NEW) & (F.col("clock") >= cut))
    ).withColumn("format", F.lit("one"))
    return (
        paired_problems(stream)
        .filter(F.col("next_ok").isNotNull())
        .groupBy("service", "next_ok")
        .agg(F.min("clock").alias("s"))
        .select("service", F.col("s"), F.col("next_ok").alias("e"))
    )


def uptime_interval(signals: DataFrame, owners: DataFrame, grid: MonthGrid, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """Corrected uptime: merged outages, split at month ends, no outage meaning full uptime."""
    merged = merged_outages(signals, cfg)
    s_ts, e_ts = from_epoch("s"), from_epoch("e")
    months = merged.select(
        "service", "s", "e", grid.explode_between(month_start(s_ts), month_start(e_ts)).alias("period_start")
    )
    b_epoch, e_epoch = epoch_of("period_start"), epoch_of(add_months_ntz("period_start", 1))
    overlap = F.least(F.col("e"), e_epoch) - F.greatest(F.col("s"), b_epoch)
    per = months.groupBy("service", "period_start").agg(
        F.sum(F.when(overlap > 0, overlap).otherwise(F.lit(0))).alias("secs")
    )
    rows = service_months(owners, grid, cfg).join(per, ["service", "period_start"], "left")
    dm = F.coalesce(F.col("secs"), F.lit(0)) / F.lit(60.0)
    return rows.select(
        "service", "period_start", dm.alias("downtime_minutes"),
        uptime_bonus(dm, cfg, margin=1.0 - cfg.uptime_target).alias("bonus"),
    )


def alarm_history(alerts: DataFrame, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """Every alarm of every check, host checks included, with the notices sent while it lasted.

    PROBLEM alerts that share the first OK at or after them are one alarm, which starts with
    the earliest of them; without a later OK it never ended.  ``recipients`` counts who was
    written to, ``reached`` those among them who got at least one notice.
    """
    subject, reading = F.col("subject"), F.lit(None)
    for affix, is_ok in ((cfg.old_ok_suffix, True), (cfg.old_problem_suffix, False)):
        check = F.struct(F.expr(f"substring(subject, 1, length(subject) - {len(affix)})").alias("check_name"), F.lit(is_ok).alias("is_ok"))
        reading = F.when(subject.endswith(affix), check).otherwise(reading)
    for affix, is_ok in ((cfg.new_ok_prefix, True), (cfg.new_problem_prefix, False)):
        check = F.struct(F.substring(subject, len(affix) + 1, 1 << 30).alias("check_name"), F.lit(is_ok).alias("is_ok"))
        reading = F.when(subject.startswith(affix), check).otherwise(reading)
    read = alerts.select("server", "alertid", "clock", "sendto", "status", reading.alias("r")).filter("r IS NOT NULL")
    notices = read.dropDuplicates(["server", "alertid"]).groupBy("r.check_name", "r.is_ok", "clock", "sendto").agg(
        F.count(F.lit(1)).alias("notices"), F.max((F.col("status") == 1).cast("int")).alias("sent")
    )
    notices = in_stretches(notices, ["check_name"], "clock")
    bucket = bucket_of(notices, F.floor(F.col("clock") / 86400))
    problems = next_at_or_after(notices, ["check_name"], "clock", bucket, F.col("is_ok"), out="over").filter(~F.col("is_ok"))
    per_person = problems.groupBy("check_name", "over", "sendto").agg(
        F.min("clock").alias("began"), F.sum("notices").alias("notices"), F.max("sent").alias("sent")
    )
    return per_person.groupBy("check_name", "over").agg(
        F.min("began").alias("began"), F.sum("notices").alias("notices"), F.count("sendto").alias("recipients"),
        F.count(F.when(F.col("sent") == 1, F.col("sendto"))).alias("reached"),
    ).select(
        "check_name", from_epoch("began").alias("start_time"), from_epoch("over").alias("end_time"),
        (F.col("over") - F.col("began")).alias("seconds"), "notices", "recipients", "reached",
    )


def shared_outages(signals: DataFrame, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """Stretches of time with at least two services down at every moment.

    A running count over the starts and ends of all outages tells how many are down; the
    moments with two or more that share the next moment with fewer form one stretch.  Times
    are cut into stretches of their own, so no task orders all of them.
    """
    down = materialize(merged_outages(signals, cfg).filter("e > s"))
    edge = F.explode(F.array(F.struct(F.col("s").alias("t"), F.lit(1).alias("n")), F.struct(F.col("e").alias("t"), F.lit(-1).alias("n"))))
    points = down.select(edge.alias("p")).groupBy(F.lit(0).alias("all"), F.col("p.t").alias("t")).agg(F.sum("p.n").alias("n"))
    points = in_stretches(points, ["all"], "t")
    points = points.withColumn("bucket", bucket_of(points, F.floor(F.col("t") / 86400)))
    counted = so_far(points, ["all"], "t", F.col("bucket"), {"down": F.col("n")}, {})
    until = next_at_or_after(counted, ["all"], "t", F.col("bucket"), F.col("down") < 2, out="until").filter("down >= 2")
    shared = materialize(until.groupBy("until").agg(F.min("t").alias("began"), F.max("down").alias("peak")))
    # outages and stretches meet on the days that they share
    def by_day(df: DataFrame, start: str, end: str) -> DataFrame:
        return df.withColumn("day", F.explode(F.sequence(F.floor(F.col(start) / 86400), F.floor(F.col(end) / 86400))))
    met = by_day(shared, "began", "until").join(by_day(down, "s", "e"), "day").filter("s < until AND e > began")
    return met.groupBy("began", "until", "peak").agg(F.sort_array(F.collect_set("service")).alias("services")).select(
        from_epoch("began").alias("start_time"), from_epoch("until").alias("end_time"), (F.col("until") - F.col("began")).alias("seconds"), "peak", "services"
    )
