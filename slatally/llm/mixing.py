"""Mixing of sources to target weights, through a tree that splits block quotas among output shards.

Documents are dealt by hash into blocks of one source, about ``BLOCK_DOCS`` documents
each.  A source's target says how many passes over its blocks it gives, and how far the
last pass goes: whole blocks first, then single documents of one more block.  These block
quotas are split in half again and again until there is one part per output shard.  What
one half of a node gets of each source is a multivariate-hypergeometric draw, as if half of
its blocks were drawn without replacement, and the totals stay exact.  Shards take disjoint
ranges of each source's permuted blocks and shuffle their documents locally.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slatally.llm.common import stored, table
from slatally.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
BLOCK_DOCS = 1000
BLOCKS_PER_SHARD = 16
LEVELS_PER_STEP = 8
BROADCAST_ENTRIES = 1_000_000
BLOCKS_PER_STRETCH = 1000
PRIME = 2**31 - 1  # above any number of blocks, so that multiplying by it permutes them
SEED = 17


def doc_key(id_col: str, text_col: str) -> Column:
    """A stable pseudo-random number per document; exact repeats of a row share it and are drawn together."""
    return F.xxhash64(F.col(id_col), F.col(text_col), F.lit(SEED))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Per source: source_size, docs, target.

    Sources in code-point order (null last) take the weights in turn and share the total
    size by them.  No target exceeds ``max_passes`` times its source; what is above is
    shared again by weight.  With sources in order of cap / weight, the level that all
    uncapped sources reach per unit of weight is the largest one that any prefix of capped
    sources leaves for the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    cap = F.col("source_size") * max_passes
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (ranked.withColumn("level", left / weight_left).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "docs", F.least(cap, F.col("weight") * F.col("level")).cast("double").alias("target")))


def _sendable(df: DataFrame, entries: int) -> DataFrame:
    """``df``, marked for a broadcast if its ``entries`` are few; otherwise Spark joins it by a shuffle."""
    return F.broadcast(df) if entries <= BROADCAST_ENTRIES else df


def _stored_targets(sized: DataFrame) -> DataFrame:
    targets = stored(source_targets(sized))
    return _sendable(targets, targets.count())


def _with_block(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``rows`` (source, key, ...) with their source's figures and the block that their key falls in."""
    blocks = F.ceil(F.col("docs") / BLOCK_DOCS)
    named = targets.withColumnRenamed("source", "of_source")
    return (rows.join(named, rows["source"].eqNullSafe(named["of_source"])).drop("of_source")
            .withColumn("block", F.pmod("key", blocks)))


def _cut_blocks(keys: DataFrame, cut: DataFrame) -> DataFrame:
    """The documents taken from the one block of each source where the last pass ends.

    They are tried in the order of their keys, and each that still fits is taken.  At the
    end comes one more, if that brings the source nearer to its target.
    """
    on = keys["source"].eqNullSafe(cut["of_source"]) & (keys["block"] == cut["of_block"])
    items = keys.join(cut, on).groupBy("of_source", "of_block", "room", "key").agg(F.sum("size").alias("size"))
    lists = items.groupBy("of_source", "of_block", "room").agg(F.array_sort(F.collect_list(F.struct("key", "size"))).alias("items"))
    start = F.struct(F.col("room").alias("room"), F.array().cast("array<bigint>").alias("only"))

    def take(state: Column, item: Column) -> Column:
        fits = item["size"] <= state["room"]
        return F.struct(F.when(fits, state["room"] - item["size"]).otherwise(state["room"]).alias("room"),
                        F.when(fits, F.array_append(state["only"], item["key"])).otherwise(state["only"]).alias("only"))

    taken = lists.withColumn("taken", F.aggregate("items", start, take))
    room, only = F.col("taken.room"), F.col("taken.only")
    others = F.filter("items", lambda item: ~F.array_contains(only, item["key"]) & (item["size"] < 2 * room))
    last = F.array_min(F.transform(others, lambda item: F.struct(F.abs(item["size"] - room).alias("off"), item["key"].alias("key"))))
    return taken.select("of_source", "of_block", F.when(last.isNull(), only).otherwise(F.array_append(only, last["key"])).alias("only"))


def block_plan(keys: DataFrame) -> DataFrame:
    """(source, block, passes, only) per block: full passes, and the keys of one partial pass or null."""
    sizes = keys.groupBy("source", "block", "source_size", "target").agg(F.sum("size").alias("size"))
    stretch = F.floor(F.col("block") / BLOCKS_PER_STRETCH)
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    room = F.col("target") - F.col("full") * F.col("source_size") - F.col("before")
    sizes = stored(sizes.withColumn("stretch", stretch))
    starts = sizes.groupBy(F.col("source").alias("of_source"), F.col("stretch").alias("of_stretch")).agg(F.sum("size").alias("in_stretch"))
    starts = starts.withColumn("start", F.sum("in_stretch").over(Window.partitionBy("of_source").orderBy("of_stretch")) - F.col("in_stretch"))
    within = F.sum("size").over(Window.partitionBy("source", "stretch").orderBy("block")) - F.col("size")
    sizes = sizes.withColumn("within", within)
    rows = stored(sizes.join(starts, sizes["source"].eqNullSafe(starts["of_source"]) & (sizes["stretch"] == starts["of_stretch"]))
                  .withColumn("full", full).withColumn("before", F.col("start") + F.col("within")).withColumn("room", room))
    whole = (F.col("size") <= F.col("room")) & (F.col("room") > 0)
    cut = rows.where((F.col("room") > 0) & ~whole & (F.col("size") > 0))
    only = _cut_blocks(keys, cut.select(F.col("source").alias("of_source"), F.col("block").alias("of_block"), "room"))
    return stored(rows.join(only, rows["source"].eqNullSafe(only["of_source"]) & (rows["block"] == only["of_block"]), "left")
                  .select("source", "block", (F.col("full") + whole.cast("int")).cast("int").alias("passes"), "only"))


def _share_drawn(rest: Column, marked: Column, draws: Column, *seed: Column) -> Column:
    """How many of ``marked`` blocks are among ``draws`` taken from ``rest`` without replacement.

    A hypergeometric draw: the possible counts are walked with weights in the ratio of their
    probabilities, and each replaces the choice so far with its share of the weight seen.
    What lies over ten standard deviations from the mean is below the precision of doubles.
    """
    mean = draws * marked / rest
    spread = F.sqrt(mean * (rest - marked) / rest * (rest - draws) / F.greatest(rest - 1, F.lit(1)))
    reach = F.ceil(spread * 10) + 20
    least = F.greatest(F.lit(0), draws + marked - rest, F.floor(mean) - reach)
    most = F.least(marked, draws, F.floor(mean) + reach)

    def step(state: Column, count: Column) -> Column:
        seen = state["seen"] + state["weight"]
        chance = F.pmod(F.xxhash64(count, *seed), F.lit(2**53)) / 2**53
        ratio = (marked - count) * (draws - count) / ((count + 1) * (rest - marked - draws + count + 1))
        return F.struct((state["weight"] * ratio).alias("weight"), seen.alias("seen"),
                        F.when(chance * seen < state["weight"], count).otherwise(state["choice"]).alias("choice"))

    start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("seen"), least.alias("choice"))
    return F.aggregate(F.sequence(least, most), start, step, lambda state: state["choice"])


def _halved(nodes: DataFrame, level: int) -> DataFrame:
    """Two rows (shard, parts) for each one: its blocks of every source, dealt to two halves."""
    total = F.aggregate("parts", F.lit(0).cast("long"), lambda sum_, part: sum_ + part["count"])
    start = F.struct(total.alias("rest"), F.floor((total + F.pmod("shard", F.lit(2))) / 2).alias("draws"),
                     F.array().cast("array<bigint>").alias("left"))

    def draw(state: Column, part: Column) -> Column:
        drawn = _share_drawn(state["rest"], part["count"], state["draws"], part["source"], F.col("shard"), F.lit(SEED + level))
        return F.transform(F.array(drawn), lambda share: F.struct(
            (state["rest"] - part["count"]).alias("rest"), (state["draws"] - share).alias("draws"),
            F.array_append(state["left"], share).alias("left")))[0]

    def half(shard: Column, first: Callable[[Column], Column], count: Callable[[Column], Column]) -> Column:
        parts = F.transform(F.arrays_zip("parts", "left"), lambda both: F.struct(
            both["parts"]["source"].alias("source"), first(both).alias("first"), count(both).alias("count")))
        return F.struct(shard.alias("shard"), F.filter(parts, lambda part: part["count"] > 0).alias("parts"))

    left = half(F.col("shard") * 2, lambda both: both["parts"]["first"], lambda both: both["left"])
    right = half(F.col("shard") * 2 + 1, lambda both: both["parts"]["first"] + both["left"],
                 lambda both: both["parts"]["count"] - both["left"])
    nodes = nodes.withColumn("left", F.aggregate("parts", start, draw, lambda state: state["left"]))
    return nodes.select(F.explode(F.array(left, right)).alias("node")).select("node.*")


def split_quotas(quotas: DataFrame, depth: int) -> DataFrame:
    """(shard, source, first, count): the block quotas (source, count) split among 2**depth shards.

    A shard gets the ``count`` blocks of a source that are numbered from ``first``.  Every node
    of the tree is one row with its quota of each source, so a split moves no blocks.
    """
    part = F.struct("source", F.lit(0).cast("long").alias("first"), F.col("count").cast("long").alias("count"))
    nodes = quotas.where("count > 0").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    nodes = nodes.select(F.lit(0).cast("long").alias("shard"), "parts")
    for level in range(depth):
        if level and level % LEVELS_PER_STEP == 0:
            nodes = stored(nodes.repartition("shard"))
        nodes = _halved(nodes, level)
    return nodes.select("shard", F.inline("parts"))


def split_tree(plan: DataFrame, depth: int) -> DataFrame:
    """(source, block, pass, shard, only): every drawn block with one of 2**depth output shards.

    ``only`` limits a partial pass to the listed documents.  The passes over a source's blocks
    are numbered one after the other and permuted; the quotas say which numbers a shard gets.
    """
    last = F.col("passes") + (F.coalesce(F.size("only"), F.lit(0)) > 0).cast("int")
    blocks = plan.groupBy(F.col("source").alias("of_source")).agg(
        (F.max("block") + 1).alias("blocks"), F.max(F.when(last > 0, F.struct(last.alias("pass"), "block"))).alias("end"))
    blocks = stored(blocks.where("end is not null").select(
        "of_source", "blocks", ((F.col("end.pass") - 1) * F.col("blocks") + F.col("end.block") + 1).alias("count")))
    drawn = plan.where(last > 0).withColumn("pass", F.explode(F.sequence(F.lit(1), last)))
    drawn = drawn.join(_sendable(blocks, blocks.count()), drawn["source"].eqNullSafe(blocks["of_source"]))
    number = (F.col("pass") - 1) * F.col("blocks") + F.col("block")
    number = F.pmod(number * PRIME + F.pmod(F.xxhash64("source", F.lit(SEED)), "count"), "count")
    drawn = drawn.select("source", "block", "pass", F.when(F.col("pass") > F.col("passes"), F.col("only")).alias("only"),
                         number.alias("number"))
    shards = split_quotas(blocks.select(F.col("of_source").alias("source"), "count"), depth).select(
        F.col("source").alias("of_source"), "shard", F.explode(F.expr("sequence(first, first + count - 1)")).alias("of_number"))
    return (drawn.join(shards.hint("merge"), drawn["source"].eqNullSafe(shards["of_source"]) & (drawn["number"] == shards["of_number"]))
            .select("source", "block", "pass", "shard", "only"))


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    return stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
                              doc_key(id_col, text_col).alias("key")))


def mixing_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: id, size, source_size, target (its source's) and taken, in words.

    taken counts repeats and is at most ``MAX_PASSES`` times the size.  Null and empty texts
    have size 0; a null source is a source of its own, the last.  The mix is written to the
    folder of ``spark.checkpoint.dir``, and taken is what it holds of each document.
    """
    sized = _sized(docs, id_col, text_col, source_col)
    targets = _stored_targets(sized)
    path = f"{checkpoint_dir(docs.sparkSession)}/mix-{uuid.uuid4().hex}"
    mixed = _mixed(docs, sized, targets, id_col, text_col, source_col)
    mixed.write.parquet(path)
    drawn = docs.sparkSession.read.schema(mixed.schema).parquet(path).groupBy(
        F.col(source_col).alias("of_source"), doc_key(id_col, text_col).alias("of_key")).agg(F.count("*").alias("drawn"))
    rows = sized.groupBy(F.col("source").alias("in_source"), F.col("key").alias("in_key")).agg(F.count("*").alias("rows"))
    times = rows.join(drawn, rows["in_source"].eqNullSafe(drawn["of_source"]) & (rows["in_key"] == drawn["of_key"]))
    times = times.select("in_source", "in_key", F.expr("drawn div rows").alias("times"))  # repeated rows are drawn together
    named = targets.select(F.col("source").alias("of_source"), "source_size", "target")
    return (sized.join(named, sized["source"].eqNullSafe(named["of_source"]))
            .join(times, sized["source"].eqNullSafe(times["in_source"]) & (sized["key"] == times["in_key"]), "left")
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("size") * F.coalesce("times", F.lit(0))).alias("taken")))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        depth: int | None = None) -> DataFrame:
    """The mixed data: rows of ``docs`` as often as they are drawn, all columns as they were.

    A shard's documents lie together, shuffled.  There are 2**depth shards, by default one
    for about ``BLOCKS_PER_SHARD`` blocks, so that shards keep their size as the data grows.  Documents without words weigh nothing in
    the mix and go in as often as their block is drawn.
    """
    sized = _sized(docs, id_col, text_col, source_col)
    return _mixed(docs, sized, _stored_targets(sized), id_col, text_col, source_col, depth)


def _mixed(docs: DataFrame, sized: DataFrame, targets: DataFrame, id_col: str, text_col: str, source_col: str,
           depth: int | None = None) -> DataFrame:
    plan = block_plan(_with_block(sized, targets))
    blocks, listed = plan.agg(F.sum("passes"), F.sum(F.coalesce(F.size("only"), F.lit(0)))).first()
    if depth is None:
        depth = max(0, math.ceil(math.log2((blocks or 1) / BLOCKS_PER_SHARD)))
    drawn = split_tree(plan, depth).withColumnsRenamed({"source": "of_source", "block": "of_block"})
    drawn = _sendable(drawn, (blocks or 0) + (listed or 0))  # texts then move once, to their shard
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"), doc_key(id_col, text_col).alias("key"))
    rows = _with_block(rows, targets).select("doc", "source", "key", "block")
    mixed = rows.join(drawn, rows["source"].eqNullSafe(drawn["of_source"]) & (rows["block"] == drawn["of_block"]))
    mixed = mixed.where(F.col("only").isNull() | F.array_contains("only", F.col("key")))
    mixed = mixed.select("doc", "shard", F.xxhash64("key", "pass", F.lit(SEED)).alias("place"))
    return mixed.repartitionById(2**depth, F.col("shard").cast("int")).sortWithinPartitions("place").select("doc.*")


def mixing_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document."""
    return mixing_report(table(spark, folder, "documents"))
