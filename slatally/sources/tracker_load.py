"""Load the raw tracker exports: clean tables without repeats, and orphaned rows set aside.

An orphan refers to a ticket or an edit that is not there; an edit of a missing ticket
orphans its items too.  Each table is one Parquet folder partitioned by ``orphan``, so a
row is either clean or set aside and both are written by one job.  A rerun replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatally.session import not_broadcast, spread
from slatally.sources.tables import SCHEMAS, Sources, ddl

# Column of each table that refers to a row of another one; edits come before their items.
PARENTS = {
    "issues": None,
    "links": ("source_node_id", "issues"),
    "change_groups": ("issueid", "issues"),
    "custom_fields": ("issue", "issues"),
    "change_items": ("groupid", "change_groups"),
}


def _folder(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/{name}"


def _read(spark: SparkSession, target: str, name: str) -> DataFrame:
    return spark.read.schema(f"{ddl(name)}, orphan boolean").parquet(_folder(target, name))


def clean_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A loaded table without the rows set aside."""
    return _read(spark, target, name).filter("NOT orphan").drop("orphan")


def orphans(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The rows of a table that were set aside."""
    return _read(spark, target, name).filter("orphan").drop("orphan")


def clean_sources(src: Sources, target: str) -> Sources:
    """The tables of ``src`` with the loaded ones in place of the raw ones, for any job."""
    return Sources(src.spark, src.location, {n: src.table(n) for n in SCHEMAS} | {n: clean_table(src.spark, target, n) for n in PARENTS})


def without_repeats(rows: DataFrame) -> DataFrame:
    """One of every group of equal rows."""
    return spread(rows, *rows.columns).distinct()


def load(src: Sources, target: str) -> DataFrame:
    """Write all tables of :data:`PARENTS` under ``target`` and count their rows.

    Of exact repeated rows one stays.  Columns: ``table_name, rows_in, repeats, orphans, kept``.
    """
    spark, counts = src.spark, []
    for name, parent in PARENTS.items():
        rows = without_repeats(src.table(name))
        if parent is None:
            rows = rows.withColumn("orphan", F.lit(False))
        else:
            column, of = parent
            known = clean_table(spark, target, of).select(F.col("id").alias(column)).distinct().withColumn("orphan", F.lit(False))
            rows = not_broadcast(rows).join(known, column, "left").fillna(True, ["orphan"])
        rows.select(*src.table(name).columns, "orphan").write.mode("overwrite").partitionBy("orphan").parquet(_folder(target, name))
        raw = src.table(name).select(F.lit(1).alias("rows_in"), F.lit(0).alias("orphans"), F.lit(0).alias("kept"))
        written = _read(spark, target, name).select(F.lit(0), F.col("orphan").cast("int"), (~F.col("orphan")).cast("int"))
        counts.append(raw.union(written).withColumn("table_name", F.lit(name)))
    every = counts[0]
    for more in counts[1:]:
        every = every.union(more)
    sums = every.groupBy("table_name").agg(*[F.sum(c).alias(c) for c in ("rows_in", "orphans", "kept")])
    return sums.select("table_name", "rows_in", (F.col("rows_in") - F.col("orphans") - F.col("kept")).alias("repeats"), "orphans", "kept")
