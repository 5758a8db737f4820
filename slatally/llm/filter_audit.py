"""How document filters interact: what each removes at every place in every order, and its fair share.

Every document is reduced to the set of filters that it fails.  From the documents per such
set follows how many any coalition of filters removes, and from those numbers everything
else: a filter's removals at a step are the difference of two coalitions, and its Shapley
value (its removals averaged over all orders) solves a small least-squares problem.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slatally.llm.common import table

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT = 80  # percent of the words
MAX_CAPITALS = 10  # percent of the characters
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
RESULT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)


def shapley(value: list[int], players: int) -> list[Fraction]:
    """Exact Shapley values of a game; ``value`` is indexed by the coalition's bits.

    They minimise the squared gaps between each coalition's value and the sum of its
    members' shares, weighted by the Shapley kernel, while all shares add up to the value
    of the grand coalition.  The normal equations are solved in rational numbers.
    """
    everyone = (1 << players) - 1
    rows = [[Fraction(0)] * players + [Fraction(1), Fraction(0)] for _ in range(players)]
    for s in range(1, everyone):
        size = s.bit_count()
        weight = Fraction(players - 1, comb(players, size) * size * (players - size))
        members = [i for i in range(players) if s >> i & 1]
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][-1] += weight * (value[s] - value[0])
    rows.append([Fraction(1)] * players + [Fraction(0), Fraction(value[everyone] - value[0])])
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[-1] for row in rows[:players]]


def removal_steps(failed: pd.DataFrame) -> pd.DataFrame:
    """Every order and step of one part, from its documents per set of failed filters.

    ``failed`` holds ``part``, ``mask`` (bit i: fails filter i), ``n``, ``good`` and ``toxic``.
    """
    def removals(column: str) -> list[int]:
        """Documents that each coalition of filters removes."""
        pairs = list(zip(failed["mask"].tolist(), failed[column].tolist()))
        return [sum(n for mask, n in pairs if mask & s) for s in range(1 << len(FILTERS))]

    removed, good, toxic = removals("n"), removals("good"), removals("toxic")
    total, everyone = int(failed["n"].sum()), (1 << len(FILTERS)) - 1
    orders = factorial(len(FILTERS))
    shares = [int(share * orders) for share in shapley(removed, len(FILTERS))]
    rows = []
    for order in permutations(range(len(FILTERS))):
        before, name = 0, "".join(FILTERS[i] for i in order)
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            rows.append((
                failed["part"].iloc[0], name, step, total - removed[after], here, removed[1 << i] - here,
                removed[everyone] - removed[everyone ^ 1 << i], good[after] - good[before], toxic[after] - toxic[before], shares[i],
            ))
            before = after
    return pd.DataFrame(rows, columns=["part", "filter_order", "step", *COUNTS])


def text_failures(docs: DataFrame, text: Column) -> DataFrame:
    """Add ``digest`` of the text and ``mask`` of the filters that it fails by itself: A 1, B 2, C 4, D 8."""
    length = F.length(text)
    capitals = length - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    # one pass over the words gives both of their counts
    counted = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    fails = [
        F.col("_words.n") < MIN_WORDS,
        100 * F.col("_words.distinct") < MIN_DISTINCT * F.col("_words.n"),
        100 * capitals > MAX_CAPITALS * length,
        text.rlike("[#$%&*|]"),
    ]
    mask = sum((F.when(f, F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(fails)), F.lit(0))
    return docs.withColumn("_words", counted).withColumn("digest", F.sha2(text, 256)).withColumn("mask", mask).drop("_words")


def failed_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, n, good, toxic``: documents per language and set of failed filters.

    A text's first document (smallest id) passes filter E, its later copies fail it.  Copies
    are counted per text before the texts' groups meet, so that no group of copies is
    gathered anywhere.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = text_failures(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part")), text).drop("text")
    marks = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    alike = ["digest", "part", "mask", "good", "toxic"]
    known = narrow.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"]).groupBy("doc_id", *alike).agg(F.count(F.lit(1)).alias("rows"))
    groups = known.groupBy(*alike).agg(
        F.sum("rows").alias("n"), F.min("doc_id").alias("first"),
        F.coalesce(F.min_by("rows", "doc_id"), F.lit(0)).alias("at_first"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNotNull(), F.col("rows"))), F.lit(0)).alias("with_id"))
    leads = F.coalesce(F.col("first") == F.min("first").over(Window.partitionBy("digest")), F.lit(False))
    copies = F.col("with_id") - F.when(leads, F.col("at_first")).otherwise(F.lit(0))
    split = groups.withColumn("copies", copies).select(
        "part", "good", "toxic",
        F.explode(F.array(
            F.struct((F.col("mask") + F.lit(16)).alias("mask"), F.col("copies").alias("n")),
            F.struct(F.col("mask").alias("mask"), (F.col("n") - F.col("copies")).alias("n")))).alias("s"))
    return split.select("part", "good", "toxic", "s.*").groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good").cast("long")).alias("good"),
        F.sum(F.col("n") * F.col("toxic").cast("long")).alias("toxic"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per language, order of the five filters and step, with what that step removes.

    A: under 100 words; B: fewer than 80% of the words distinct; C: over 10% capital letters;
    D: one of ``#$%&*|``; E: the same text as a document with a smaller id.  ``docs`` has
    ``doc_id``, ``text`` and ``lang``, ``labels`` has ``doc_id``, ``quality`` and ``toxic``;
    other columns are ignored.  Null texts count as empty and null languages as the empty
    name.  Rows without an id pass E and have no labels; repeated rows count as often as they
    occur and are no copies of each other.  Without documents the result is empty.
    """
    return failed_sets(docs, labels).groupBy("part").applyInPandas(removal_steps, RESULT)


def filter_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction of the five filters over all documents."""
    return audit(table(spark, folder, "documents"), table(spark, folder, "labels"))
