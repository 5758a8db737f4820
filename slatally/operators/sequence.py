"""Ordered-sequence operators that stay parallel under hot keys.

A window partitioned by an entity puts the entity's whole history in one task.
These helpers partition by (entity, bucket) instead and carry what crosses a
bucket edge through a small per-entity window over bucket summaries (one row per
non-empty bucket).  Buckets are the stretches of a range partitioning by entity
and time (:func:`in_stretches`), so a busy entity spreads over many tasks even if
all its events fall on one day; without stretches a day is a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatally.session import checkpoint_dir, materialize, not_broadcast, spread, task_count


def in_stretches(events: DataFrame, keys: list[str], t: str) -> DataFrame:
    """Store events in order of key and time, cut into stretches of similar size that ``stretch`` numbers.

    Events of one key at one time share a stretch.  Cutting anew could give other
    stretches, so they are stored; without a checkpoint folder the events come back as
    they are.
    """
    if checkpoint_dir(events.sparkSession) is None:
        return events
    return materialize(events.repartitionByRange(task_count(events.sparkSession), *keys, t).withColumn("stretch", F.spark_partition_id()))


def bucket_of(events: DataFrame, otherwise: Column) -> Column:
    """The stretch of each event, or ``otherwise`` where events were not cut into stretches."""
    return F.col("stretch") if "stretch" in events.columns else otherwise


def next_at_or_after(
    events: DataFrame,
    keys: list[str],
    t: str,
    bucket: Column,
    is_target: Column,
    out: str = "next_t",
) -> DataFrame:
    """Add ``out``: the earliest ``t`` of a target event of the same key with time ``>= t``.

    This is a forward as-of join of every event to the next target (for
    example, each PROBLEM alert to the first OK at or after it).  ``bucket``
    must be monotone in ``t`` within a key (see :func:`bucket_of`).
    """
    ev = events.withColumn("_bucket", bucket).withColumn("_target", is_target)
    # newest first, so that both windows run on instead of starting anew at every row
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(F.desc(t)).rangeBetween(Window.unboundedPreceding, 0)
    buckets = ev.groupBy(*keys, "_bucket").agg(
        F.min(F.when(F.col("_target"), F.col(t))).alias("_first_target")
    )
    later = Window.partitionBy(*keys).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(*keys, "_bucket", F.min("_first_target").over(later).alias("_later"))
    return (
        not_broadcast(spread(ev, *keys, "_bucket")).join(buckets, [*keys, "_bucket"])
        .withColumn(out, F.coalesce(F.min(F.when(F.col("_target"), F.col(t))).over(in_bucket), F.col("_later")))
        .drop("_bucket", "_target", "_later")
    )


def neighbour(events: DataFrame, keys: list[str], t: str, bucket: Column, value: Column, out: str, after: bool = False) -> DataFrame:
    """Add ``out``: ``value`` of the same key's event just before (or ``after``) this one, null at the end.

    Times must be distinct within a key.
    """
    ev = events.withColumn("_bucket", bucket).withColumn("_value", F.struct(value.alias("v")))
    edge, step = (F.min_by, F.lead) if after else (F.max_by, F.lag)
    buckets = ev.groupBy(*keys, "_bucket").agg(edge("_value", t).alias("_edge"))
    beyond = step("_edge").over(Window.partitionBy(*keys).orderBy("_bucket"))
    buckets = buckets.select(*keys, "_bucket", beyond.alias("_beyond"))
    beside = step("_value").over(Window.partitionBy(*keys, "_bucket").orderBy(t))
    return (
        not_broadcast(spread(ev, *keys, "_bucket")).join(buckets, [*keys, "_bucket"])
        .withColumn(out, F.coalesce(beside, F.col("_beyond"))["v"])
        .drop("_bucket", "_value", "_beyond")
    )


def so_far(events: DataFrame, keys: list[str], t: str, bucket: Column, sums: dict[str, Column], latest: dict[str, Column]) -> DataFrame:
    """Add running values over the same key's events up to and including each time.

    ``sums`` adds up a number; ``latest`` carries the last value that is not null forward.
    """
    ev = events.withColumn("_bucket", bucket)
    for name, value in sums.items():
        ev = ev.withColumn(f"_{name}", value)
    for name, value in latest.items():
        ev = ev.withColumn(f"_{name}", F.when(value.isNotNull(), F.struct(F.col(t).alias("t"), value.alias("v"))))
    totals = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(latest, F.max)}
    buckets = ev.groupBy(*keys, "_bucket").agg(*[total(f"_{name}").alias(f"_{name}") for name, total in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(*keys, "_bucket", *[total(f"_{name}").over(earlier).alias(f"_before_{name}") for name, total in totals.items()])
    upto = Window.partitionBy(*keys, "_bucket").orderBy(t).rangeBetween(Window.unboundedPreceding, 0)
    out = not_broadcast(spread(ev, *keys, "_bucket")).join(buckets, [*keys, "_bucket"])
    for name in sums:
        out = out.withColumn(name, F.coalesce(f"_before_{name}", F.lit(0)) + F.coalesce(F.sum(f"_{name}").over(upto), F.lit(0)))
    for name in latest:
        out = out.withColumn(name, F.coalesce(F.max(f"_{name}").over(upto), F.col(f"_before_{name}"))["v"])
    return out.drop("_bucket", *[f"_{name}" for name in totals], *[f"_before_{name}" for name in totals])
