"""Building blocks of the incremental (streaming) jobs.

The streaming jobs use Structured Streaming's ``foreachBatch``: every
micro-batch

1. appends its input rows to an *input log* partitioned by batch id (a replayed
   batch overwrites its own partition, so a restart never duplicates input);
2. finds the entities the new rows can change (an issue, a service-month);
3. recomputes those entities from the logs with the ordinary batch operators;
4. upserts the result into an :class:`UpsertTable` or the ledger table: the rows of
   the touched entities are replaced, so only their latest version is kept.

Progress is tracked by the stream checkpoint; the log is keyed by batch id and an
upsert replaces rows, so replaying a batch after a failure gives the same tables
and the result is exactly-once.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from slatally.session import materialize
from slatally.sources.tables import MissingColumnError

BATCH = "_batch"
BUCKETS = 64


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as that file system takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def read_stream(spark: SparkSession, path: str, ddl: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a folder, or over a single file by a glob that matches only it.

    Fails if files are there that lack a declared column, which would read as nulls.
    """
    source = path.rstrip("/")
    files = f"{source}/*.parquet"
    if source.endswith(".parquet") and not _is_folder(spark, source):
        head, tail = os.path.split(source)
        source = files = f"{head}/[{tail[0]}]{tail[1:]}"
    fs, pattern = _file_system(spark, files)
    if fs.globStatus(pattern):
        found = {c.lower() for c in spark.read.parquet(files).columns}
        missing = [c for c in (part.split(" ")[0].strip("`") for part in ddl.split(", ")) if c.lower() not in found]
        if missing:
            raise MissingColumnError(f"{path} lacks declared columns {missing}")
    reader: DataStreamReader = spark.readStream.schema(ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


# Version of the state layout and of what the streaming jobs store; a change of
# either starts new state instead of reading snapshots written by an older build.
STATE_VERSION = "5"


def state_location(spark: SparkSession, job: str, source: str, params: str = "") -> str:
    """Per-job state folder under the cluster's shared ``spark.checkpoint.dir``.

    The folder is keyed by the source, the job parameters and the state
    version, so a rerun over the same input resumes its own state.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit state folder")
    digest = hashlib.sha1(f"{STATE_VERSION}|{source}|{params}".encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/streams/{job}/{digest}"


def append_log(rows: DataFrame, path: str, batch_id: int, extra_partitions: tuple[str, ...] = ()) -> None:
    """Write a batch's rows to a log partitioned by batch id (idempotent on replay)."""
    (
        rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*extra_partitions, BATCH)
        .parquet(path)
    )


def read_log(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """All rows of a log (empty with the right schema before the first write)."""
    full = f"{ddl}, {BATCH} long"
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


class UpsertTable:
    """A table that holds the latest rows of every entity and nothing else.

    Entities are spread over hash buckets, the table's partitions.  A batch reads the buckets
    of the entities it touches, puts their new rows in place of the old ones and replaces
    these partitions.  Repeating a batch gives the same table.
    """

    def __init__(self, path: str, entity: list[str], ddl: str):
        self.path = path
        self.entity = entity
        self.ddl = ddl  # DDL of entity and payload columns
        self.columns = [c.split(" ")[0].strip("`") for c in ddl.split(", ")]

    def _read(self, spark: SparkSession) -> DataFrame:
        full = f"{self.ddl}, _marker boolean, _bucket int"
        return spark.read.schema(full).parquet(self.path) if _exists(spark, self.path) else spark.createDataFrame([], full)

    def write(self, rows: DataFrame, touched: DataFrame) -> None:
        """Replace the rows of every ``touched`` entity by ``rows`` (possibly none)."""
        spark, bucket = touched.sparkSession, F.pmod(F.xxhash64(*self.entity), F.lit(BUCKETS)).cast("int").alias("_bucket")
        touched = materialize(touched.select(*self.entity).distinct(), required=True)
        numbers = [r[0] for r in touched.select(bucket).distinct().collect()]  # at most BUCKETS
        others = self._read(spark).filter(F.col("_bucket").isin(*numbers) if numbers else F.lit(False)).join(touched, self.entity, "left_anti")
        # Every entity has a marker, so that one without rows is known too and its partition is replaced.
        new = rows.select(*self.columns, F.lit(False).alias("_marker")).unionByName(
            touched.withColumn("_marker", F.lit(True)), allowMissingColumns=True)
        whole = materialize(new.select("*", bucket).unionByName(others))
        whole.hint("rebalance", "_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(self.path)

    def current(self, spark: SparkSession) -> DataFrame:
        return self._read(spark).filter("NOT _marker").select(*self.columns)

    def entities(self, spark: SparkSession) -> DataFrame:
        """Every entity that was ever touched, with or without rows."""
        return self._read(spark).filter("_marker").select(*self.entity)


def run_available(stream: DataFrame, checkpoint: str, process) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
