"""Exact de-duplication of texts with a heavy-hitter split.

A Misra-Gries summary of the digests names every text that may hold more than
``support`` of all rows.  Those few candidates are counted exactly, and the rows
that stay for them are broadcast: their copies are settled where they are read and
never meet in one task.  All other digests are rare enough for an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slatally.llm.common import ascii_lower, free_name, stored, table

SUPPORT = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text in UTF-8 after lower-casing A-Z; null counts as empty."""
    return F.sha2(ascii_lower(text).cast("binary"), 256)


def _keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One narrow stored row (id, digest, row) per document; ``row`` tells repeated rows apart."""
    keys = docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
    return stored(keys.withColumn("row", F.monotonically_increasing_id()))


def _winners(keys: DataFrame) -> DataFrame:
    """Per digest the row that stays (largest id, nulls last) and the number of rows."""
    best = F.max(F.struct("id", "row"))
    return keys.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))


def heavy_winners(keys: DataFrame, support: float = SUPPORT) -> DataFrame:
    """The winners of all digests that hold at least ``support`` of the rows: at most 1/support rows."""
    floor = support * keys.count()
    summary = keys.stat.freqItems(["digest"], support)
    candidates = summary.select(F.explode(F.col(summary.columns[0])).alias("digest"))
    counted = _winners(keys.join(F.broadcast(candidates), "digest"))
    return stored(counted.where((F.col("group_size") >= floor) & (F.col("group_size") > 1)))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                support: float = SUPPORT) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id stays; ids that are null lose to all
    others, and of rows that repeat the winning id just one stays.  Null texts count
    as empty.  An empty table gives an empty result.  Other columns are not read.
    """
    keys = _keys(docs, id_col, text_col)
    heavy = heavy_winners(keys, support)
    rest = keys.join(F.broadcast(heavy.select("digest")), "digest", "left_anti")
    settled = keys.join(F.broadcast(heavy), "digest").unionByName(rest.join(_winners(rest), "digest"))
    return settled.select(F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
                          (F.col("row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                support: float = SUPPORT) -> DataFrame:
    """``docs`` with one row of each text (see ``mark_copies``), all its columns as they were.

    Copies of heavy hitters go before the shuffle, so a text that fills a third of the
    table sends one row per winning id and task.
    """
    heavy = heavy_winners(_keys(docs, id_col, text_col), support)
    digest, keep, rank = (free_name(docs, c) for c in ("digest", "keep", "rank"))
    winners = heavy.select(F.col("digest").alias(digest), F.struct(F.col("best.id").alias("id")).alias(keep))
    left = docs.withColumn(digest, text_digest(F.col(text_col))).join(F.broadcast(winners), digest, "left")
    left = left.where(F.col(keep).isNull() | F.col(f"{keep}.id").eqNullSafe(F.col(id_col)))
    first = F.row_number().over(Window.partitionBy(digest).orderBy(F.col(id_col).desc_nulls_last()))
    return left.withColumn(rank, first).where(F.col(rank) == 1).select(*docs.columns)


def exact_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Which of all documents are exact copies, and which row of each group stays."""
    return mark_copies(table(spark, folder, "documents"))
