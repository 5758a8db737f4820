"""The bonus ledger table: parquet partitioned by ``scheme`` and ``period_start``.

Writes use dynamic partition overwrite, so a run replaces exactly the
(scheme, month) partitions it recomputes and leaves the others.  Every month a run
covers gets one marker row without an issue id, which readers leave out: a month
recomputed to no rows is thereby replaced too.  A write is
one Spark job whose output is committed at the end, so a run stopped part-way
leaves the previous content and a rerun produces the same table as one
uninterrupted run.  Rows are rebalanced by partition key before the write, so
each month gets few files while adaptive execution still splits a large month.
Readers get the declared schema back (``period_start`` stays ``timestamp_ntz``)
and prune partitions by scheme and month.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatally.operators.periods import MonthGrid

LEDGER_DDL = (
    "component string, date_uid timestamp_ntz, person_uid int, issuetype_uid string, bonustype_uid int, "
    "bonus double, issueid bigint, downtime_minutes double, scheme string, period_start timestamp_ntz"
)
LEDGER_COLUMNS = [
    "period_start", "component", "date_uid", "person_uid", "issuetype_uid", "bonustype_uid", "bonus", "issueid",
]


def write_ledger(rows: DataFrame, path: str, covered: dict[str, MonthGrid] | DataFrame, scheme: str | None = None) -> None:
    """Replace the (scheme, month) partitions that ``covered`` names, with or without rows in ``rows``.

    ``covered`` gives a grid of months per scheme, or single months as ``scheme, period_start`` rows.

    ``rows`` holds the ledger columns and either a ``scheme`` column or the
    ``scheme`` argument; ``downtime_minutes`` is optional.
    """
    df = rows if scheme is None else rows.withColumn("scheme", F.lit(scheme))
    if "downtime_minutes" not in df.columns:
        df = df.withColumn("downtime_minutes", F.lit(None).cast("double"))
    cols = [c.split(" ")[0] for c in LEDGER_DDL.split(", ")]
    df = df.select(*cols)
    if isinstance(covered, dict):
        markers = [grid.frame(rows.sparkSession).select("period_start", F.lit(name).alias("scheme")) for name, grid in covered.items()]
    else:
        markers = [covered.select("scheme", "period_start")]
    for months in markers:
        df = df.unionByName(months, allowMissingColumns=True)
    (
        df
        .hint("rebalance", "scheme", "period_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("scheme", "period_start")
        .parquet(path)
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_DDL).parquet(path).filter(F.col("issueid").isNotNull())


def ledger_location(spark: SparkSession, source: str, name: str = "ledger") -> str:
    """The default ledger table of one source folder, under the cluster's shared ``spark.checkpoint.dir``.

    Keying the folder by the source keeps ledgers computed from different
    source tables apart.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit ledger path")
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{name}/{digest}"
