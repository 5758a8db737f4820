"""Session helpers: reliable checkpoints in the cluster's shared checkpoint folder, and joins of large tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The SparkContext checkpoint folder, taken from ``spark.checkpoint.dir`` when not yet set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame, required: bool = False) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Several consumers of one intermediate then share a single computation, and
    lost executors recompute from the checkpoint instead of the whole lineage.
    Without a checkpoint folder the plan is returned unchanged, or fails if it is
    ``required``: rows read from a table must be stored before their partitions are replaced.
    """
    if checkpoint_dir(df.sparkSession) is None:
        if required:
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder that all executors share")
        return df
    return df.checkpoint(eager=True)


def task_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Deal rows out by ``keys`` over as many tasks as ``spark.sql.shuffle.partitions`` says.

    Left to itself, Spark merges partitions until they have a certain compressed size.  Narrow
    rows compress so well that one task would then sort or collect tens of millions of them.
    """
    return df.repartition(task_count(df.sparkSession), *keys)


def not_broadcast(df: DataFrame) -> DataFrame:
    """``df`` as one side of a join between tables that both grow with the tickets.

    Millions of ticket ids compress to a few MB of shuffle files.  Spark would take them for a
    small table and broadcast them, which takes hundreds of MB on the driver.
    """
    return df.hint("merge")
