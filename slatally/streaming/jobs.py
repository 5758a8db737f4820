"""Streaming jobs: outages, month-to-date uptime, minutes in work and open incidents.

Each job reads its growing table(s) as a file stream, processes every
micro-batch with :func:`foreachBatch` (see :mod:`slatally.streaming.incremental`)
and returns the current content of its sink once everything available has
been processed.  Late and repeated rows are handled by recomputing only the
entities a batch touches (a service-month, an issue) from the input logs, so
after the whole input has arrived the sink equals the batch job over the whole
table.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatally.config import DEFAULT, SlaConfig
from slatally.functions.timefn import from_epoch, month_start, ntz, periods_holding
from slatally.operators import outages
from slatally.operators.periods import MonthGrid, month_grid
from slatally.operators.scope import PENALTY
from slatally.plans.context import SlaJobs
from slatally.session import materialize
from slatally.sources.ledger_table import read_ledger, write_ledger
from slatally.sources.tables import SCHEMAS, Sources, ddl, table_path
from slatally.streaming.incremental import (
    BATCH, BUCKETS, UpsertTable, append_log, read_log, read_stream, run_available, state_location,
)

AS_OF = date(2015, 6, 30)
SIGNAL_DDL = "service string, format string, clock bigint, is_ok boolean, month timestamp_ntz"
OUTAGE_DDL = "service string, period_start timestamp_ntz, start_time timestamp_ntz, end_time timestamp_ntz, seconds bigint"
UPTIME_DDL = (
    "period_start timestamp_ntz, component string, date_uid timestamp_ntz, person_uid int, issuetype_uid string, "
    "bonustype_uid int, bonus double, issueid bigint, downtime_minutes double"
)
TIS_DDL = (
    "issue_id bigint, period_start timestamp_ntz, minutes bigint, posted timestamp_ntz, opens bigint, "
    "closes bigint, unbalanced boolean"
)
LATEST_DDL = "issue_id bigint, last_open timestamp_ntz, last_close timestamp_ntz"


def add_month(d: datetime) -> datetime:
    return datetime(d.year + d.month // 12, d.month % 12 + 1, 1)


def _uptime_grid(as_of: date, cfg: SlaConfig) -> MonthGrid:
    return month_grid(cfg.uptime_start, as_of, include_next=True)


def _history(as_of: date, cfg: SlaConfig) -> MonthGrid:
    return month_grid(cfg.backfill_start, as_of)


# alerts ------------------------------------------------------------------------------

class _AlertState:
    def __init__(self, spark: SparkSession, location: str, state: str, as_of: date, cfg: SlaConfig):
        self.src = Sources(spark, location)
        self.state = state
        self.grid = _uptime_grid(as_of, cfg)
        self.cfg = cfg
        self.signals_path = f"{state}/signals"

    def ingest(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Log the batch's service signals; return (all signals, touched service-months)."""
        spark = batch.sparkSession
        # Repeated deliveries stay in the log; pairing reads distinct signals only.
        sig = outages.alert_signals(batch, self.src.owners, self.cfg, per_alert=False).select(
            "service", "format", "clock", "is_ok", month_start("ts").alias("month"))
        append_log(sig, self.signals_path, batch_id, ("month",))
        logged = read_log(spark, self.signals_path, SIGNAL_DDL)
        new = logged.filter(F.col(BATCH) == batch_id)
        touched = (
            new.select("service", "format", F.explode(periods_holding(from_epoch("clock"))).alias("period_start"))
            .filter(self.grid.contains("period_start")
                    & (outages.month_format(F.col("period_start"), self.cfg) == F.col("format")))
            .select("service", "period_start")
            .distinct()
        )
        # A month's outages need its own signals and the first instant of the next
        # month; the month keys are bounded by the grid, so they are fetched to
        # prune the log's month partitions.
        months = sorted({r.period_start for r in touched.select("period_start").distinct().collect()})
        needed = set(months) | {add_month(m) for m in months}
        services = touched.select("service").distinct()
        signals = logged.filter(F.col("month").isin(*[ntz(m) for m in sorted(needed)]) if needed else F.lit(False))
        return signals.join(F.broadcast(services), "service", "left_semi"), touched


def outage_stream(
    spark: SparkSession, location: str, source: str | None = None, state: str | None = None,
    files_per_batch: int | None = None, as_of: date = AS_OF, cfg: SlaConfig = DEFAULT,
) -> DataFrame:
    """Keep the outage list current while alerts arrive; returns the sink's content, newest first."""
    source = source or table_path(location, "alerts")
    state = state or state_location(spark, "outage_stream", source, f"{as_of}|{cfg}")
    st = _AlertState(spark, location, state, as_of, cfg)
    sink = UpsertTable(f"{state}/outages", ["service", "period_start"], OUTAGE_DDL)

    def process(batch: DataFrame, batch_id: int) -> None:
        signals, touched = st.ingest(batch, batch_id)
        rows = outages.outage_list(signals, st.grid, cfg).join(touched, ["service", "period_start"], "left_semi")
        sink.write(rows, touched)

    run_available(read_stream(spark, source, ddl("alerts"), files_per_batch), f"{state}/checkpoint", process)
    return outages.newest_first(sink.current(spark))


def uptime_stream(
    spark: SparkSession, location: str, source: str | None = None, state: str | None = None,
    files_per_batch: int | None = None, as_of: date = AS_OF, cfg: SlaConfig = DEFAULT, ledger_path: str | None = None,
) -> DataFrame:
    """Month-to-date uptime bonus per service and month, upserted into the ledger table from the alert stream.

    The ledger table lies with the stream's state unless ``ledger_path`` names another.
    """
    source = source or table_path(location, "alerts")
    state = state or state_location(spark, "uptime_stream", source, f"{as_of}|{cfg}")
    path = ledger_path or f"{state}/ledger"
    st = _AlertState(spark, location, state, as_of, cfg)
    key = ["component", "period_start"]
    columns = [c.split(" ")[0] for c in UPTIME_DDL.split(", ")]

    def stored() -> DataFrame:
        return read_ledger(spark, path).filter((F.col("scheme") == "uptime") & st.grid.contains("period_start")).select(*columns)

    def process(batch: DataFrame, batch_id: int) -> None:
        signals, touched = st.ingest(batch, batch_id)
        touched = materialize(touched.select(F.col("service").alias("component"), "period_start"), required=True)
        months = touched.select("period_start").distinct()
        rows = outages.uptime_ledger(signals, st.src.owners, st.grid, cfg).join(touched, key, "left_semi")
        others = stored().join(months, "period_start", "left_semi").join(touched, key, "left_anti")
        write_ledger(materialize(rows.unionByName(others)), path, months.withColumn("scheme", F.lit("uptime")), "uptime")

    write_ledger(spark.createDataFrame([], UPTIME_DDL), path, {}, "uptime")  # so that there is a table to read
    run_available(read_stream(spark, source, ddl("alerts"), files_per_batch), f"{state}/checkpoint", process)
    current = stored()
    empty = outages.uptime_ledger(
        spark.createDataFrame([], SIGNAL_DDL), st.src.owners, st.grid, cfg
    ).join(current.select(*key), key, "left_anti")
    return current.unionByName(empty)


# change log --------------------------------------------------------------------------

def _change_stream(spark: SparkSession, groups: str, items: str, files_per_batch: int | None) -> DataFrame:
    g = read_stream(spark, groups, ddl("change_groups"), files_per_batch).withColumn("kind", F.lit("g"))
    i = read_stream(spark, items, ddl("change_items"), files_per_batch)
    i = i.withColumnRenamed("id", "item_id").withColumn("kind", F.lit("i"))
    return g.unionByName(i, allowMissingColumns=True)


def _bucket(c: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(c)), F.lit(BUCKETS)).cast("int")


def _bucket_filter(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` in the hash buckets ``keys`` falls in (at most BUCKETS values, read to prune partitions)."""
    wanted = sorted({r[0] for r in keys.select("b").distinct().collect()})
    return df.filter(F.col(column).isin(*wanted) if wanted else F.lit(False))


class _ChangeState:
    """Input logs of the change-log streams, hash-bucketed so a batch reads only what it touches.

    Groups are logged by issue bucket, items by group bucket, and a small
    group-to-issue index by group bucket; a batch then reads the buckets of the
    issues and groups it touches instead of the whole history.
    """

    def __init__(self, spark: SparkSession, location: str, state: str):
        self.src = Sources(spark, location)
        self.groups_path = f"{state}/change_groups"
        self.items_path = f"{state}/change_items"
        self.index_path = f"{state}/group_index"

    def ingest(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Log the batch's groups and status items; return (groups, items, touched issue ids)."""
        spark = batch.sparkSession
        gcols = [c for c, _ in SCHEMAS["change_groups"]]
        icols = [c for c, _ in SCHEMAS["change_items"]]
        groups_new = batch.filter(F.col("kind") == "g").select(*gcols)
        items_new = (
            batch.filter((F.col("kind") == "i") & (F.lower(F.rtrim("field")) == "status"))
            .withColumnRenamed("id", "_gid").withColumnRenamed("item_id", "id")
            .select(*icols)
        )
        append_log(groups_new.withColumn("ibucket", _bucket("issueid")), self.groups_path, batch_id, ("ibucket",))
        append_log(groups_new.select("id", "issueid").withColumn("gbucket", _bucket("id")),
                   self.index_path, batch_id, ("gbucket",))
        append_log(items_new.withColumn("gbucket", _bucket("groupid")), self.items_path, batch_id, ("gbucket",))

        groups = read_log(spark, self.groups_path, ddl("change_groups") + ", ibucket int")
        index = read_log(spark, self.index_path, "id bigint, issueid bigint, gbucket int")
        items = read_log(spark, self.items_path, ddl("change_items") + ", gbucket int")

        g_new = groups.filter(F.col(BATCH) == batch_id).select(F.col("issueid").alias("issue_id"))
        i_new = items.filter(F.col(BATCH) == batch_id).select(F.col("groupid").alias("id"), F.col("gbucket").alias("b"))
        via_items = (
            _bucket_filter(index, "gbucket", i_new)
            .join(i_new.select("id"), "id", "left_semi")
            .select(F.col("issueid").alias("issue_id"))
        )
        touched = g_new.unionByName(via_items).distinct()

        mine = _bucket_filter(groups, "ibucket", touched.select(_bucket("issue_id").alias("b")))
        mine = mine.join(touched.select(F.col("issue_id").alias("issueid")), "issueid", "left_semi")
        their_items = _bucket_filter(items, "gbucket", mine.select(_bucket("id").alias("b")))
        return mine.drop(BATCH, "ibucket"), their_items.drop(BATCH, "gbucket"), touched

    def sources_for(self, groups: DataFrame, items: DataFrame, issues: DataFrame) -> Sources:
        """Sources restricted to some issues, with the logged change history."""
        ids = issues.select(F.col("issue_id").alias("issueid"))
        g = groups.join(ids, "issueid", "left_semi")
        i = items.join(g.select(F.col("id").alias("groupid")), "groupid", "left_semi")
        src = self.src.with_table("change_groups", g).with_table("change_items", i)
        return src.with_table("issues", self.src.issues.join(issues.select(F.col("issue_id").alias("id")), "id", "left_semi"))


def _sources(location: str, groups: str | None, items: str | None) -> tuple[str, str]:
    return groups or table_path(location, "change_groups"), items or table_path(location, "change_items")


def time_in_state_stream(
    spark: SparkSession, location: str, groups: str | None = None, items: str | None = None,
    state: str | None = None, files_per_batch: int | None = None, as_of: date = AS_OF, cfg: SlaConfig = DEFAULT,
) -> DataFrame:
    """Minutes in work per incident and month, maintained while change-log rows stream in."""
    groups, items = _sources(location, groups, items)
    state = state or state_location(spark, "time_in_state_stream", groups + "|" + items, f"{as_of}|{cfg}")
    st = _ChangeState(spark, location, state)
    grid = _history(as_of, cfg)
    sink = UpsertTable(f"{state}/time_in_state", ["issue_id"], TIS_DDL)

    def process(batch: DataFrame, batch_id: int) -> None:
        g, i, touched = st.ingest(batch, batch_id)
        jobs = SlaJobs(st.sources_for(g, i, touched), cfg)
        sink.write(jobs.charged(grid, (PENALTY,)), touched)

    run_available(_change_stream(spark, groups, items, files_per_batch), f"{state}/checkpoint", process)
    current = sink.current(spark)
    untouched = st.src.issues.select(F.col("id").alias("issue_id")).join(sink.entities(spark), "issue_id", "left_anti")
    empty_g = spark.createDataFrame([], ddl("change_groups"))
    empty_i = spark.createDataFrame([], ddl("change_items"))
    rest = SlaJobs(st.sources_for(empty_g, empty_i, untouched), cfg, checkpoint_steps=False).charged(grid, (PENALTY,))
    return current.unionByName(rest.select(*current.columns))


def open_incident_stream(
    spark: SparkSession, location: str, groups: str | None = None, items: str | None = None,
    state: str | None = None, files_per_batch: int | None = None, cfg: SlaConfig = DEFAULT,
) -> DataFrame:
    """Incidents currently in work per component, maintained from the change-log streams."""
    groups, items = _sources(location, groups, items)
    state = state or state_location(spark, "open_incident_stream", groups + "|" + items, f"{cfg}")
    st = _ChangeState(spark, location, state)
    sink = UpsertTable(f"{state}/latest", ["issue_id"], LATEST_DDL)

    def process(batch: DataFrame, batch_id: int) -> None:
        g, i, touched = st.ingest(batch, batch_id)
        src = st.sources_for(g, i, touched)
        b = SlaJobs(src, cfg, checkpoint_steps=False).steps.groupBy("issue_id").agg(
            F.max(F.when(F.col("state") == "open", F.col("ts"))).alias("last_open"),
            F.max(F.when(F.col("state") == "close", F.col("ts"))).alias("last_close"),
        )
        sink.write(b, touched)

    run_available(_change_stream(spark, groups, items, files_per_batch), f"{state}/checkpoint", process)
    latest = sink.current(spark).filter(
        F.col("last_open").isNotNull() & (F.col("last_close").isNull() | (F.col("last_open") > F.col("last_close")))
    )
    pairs = SlaJobs(st.src, cfg).pairs.filter(F.col("scheme") == PENALTY).select("issue_id", "component_id")
    return pairs.join(latest, "issue_id").groupBy("component_id").agg(
        F.count(F.lit(1)).alias("open_incidents"), F.min("last_open").alias("oldest_open")
    )
