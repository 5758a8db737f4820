"""Approximate nearest neighbours: a forest of random-projection trees with exact reranking.

The trees are grown on a bounded sample; every vector is then filed under one leaf of each
tree.  A query searches all trees through one priority queue: the branch that its vector
misses by the least comes first, whichever tree it belongs to.  The vectors of the leaves
found that way are compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slatally.llm.common import stored, table

TREES = 10
SAMPLE_ROWS = 20_000
LEAF_ROWS = 100  # of the sample
SEARCHED = 0.1  # share of all leaves that a query opens
ROWS_PER_TASK = 20_000
SEED = 11


class Forest:
    """Random-projection trees as flat arrays: a node's direction and offset, and its children, negative for leaves."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = SEED):
        self.rng, self.leaf_rows = np.random.default_rng(seed), leaf_rows
        self.directions, self.offsets, self.children, self.leaves = [], [], [], 0
        self.roots = [self._grow(sample) for _ in range(trees)]
        self.directions = np.array(self.directions, np.float32).reshape(len(self.offsets), sample.shape[1])
        self.offsets = np.array(self.offsets, np.float32)
        del self.rng

    def _grow(self, rows: np.ndarray) -> int:
        if len(rows) > self.leaf_rows:
            a, b = rows[self.rng.choice(len(rows), 2, replace=False)]
            side = rows @ (b - a)
            offset = np.median(side)
            left = side <= offset
            if 0 < left.sum() < len(rows):
                scale, node = max(float(np.linalg.norm(b - a)), 1e-12), len(self.offsets)
                self.directions.append((b - a) / scale)
                self.offsets.append(offset / scale)
                self.children.append(None)
                self.children[node] = (self._grow(rows[left]), self._grow(rows[~left]))
                return node
        self.leaves += 1
        return -self.leaves

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree."""
        out = np.empty((len(rows), len(self.roots)), np.int64)
        for t, root in enumerate(self.roots):
            todo = [(root, np.arange(len(rows)))]
            while todo:
                node, which = todo.pop()
                if node < 0:
                    out[which, t] = -node
                elif len(which):
                    left = rows[which] @ self.directions[node] <= self.offsets[node]
                    todo += [(self.children[node][0], which[left]), (self.children[node][1], which[~left])]
        return out

    def search(self, vector: np.ndarray, leaves: int) -> list[int]:
        """The ``leaves`` leaves, of all trees together, that the vector misses by the least."""
        sides, found = self.directions @ vector - self.offsets, []
        queue = [(0.0, root) for root in self.roots]
        while queue and len(found) < leaves:
            missed, node = heapq.heappop(queue)
            while node >= 0:
                right = bool(sides[node] > 0)
                heapq.heappush(queue, (max(missed, abs(float(sides[node]))), self.children[node][not right]))
                node = self.children[node][right]
            found.append(-node)
        return found


def usable(vector: Column) -> Column:
    """True for vectors that are not null or zero and hold only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), float).reshape(len(vectors), -1)


def nearest(rows: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            trees: int = TREES, searched: float = SEARCHED) -> DataFrame:
    """(query_id, rank, id, score): for each row with ``is_query`` its ``k`` nearest others by Euclidean distance.

    Ties go to the smaller id.  Vectors that are null, zero or not finite, rows without an
    id and vectors of another length than most take no part.  Of equal vectors only the k + 1
    smallest ids can be among anyone's k nearest, so just these are filed; equal queries are
    searched once.  With few vectors every leaf is opened and the result is exact.
    """
    spark, vector = rows.sparkSession, F.col(vector_col).cast("array<double>")
    rows = rows.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), vector.alias("vector"), is_query.alias("asks"))
    rows = stored(rows.where(usable(F.col("vector"))).withColumn("same", F.xxhash64("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, id long, score double"
    if sizes is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    rows = rows.where(F.size("vector") == sizes["size"])
    first = F.row_number().over(Window.partitionBy("same", "vector").orderBy("id"))
    distinct = stored(rows.withColumn("nth", first).where(F.col("nth") <= k + 1).select("id", "vector", "same", "nth"))
    sample = distinct.where("nth = 1").orderBy(F.xxhash64("same", F.lit(SEED)), "id").limit(SAMPLE_ROWS).select("vector").toArrow().to_pandas()
    forest = Forest(_matrix(sample["vector"]).astype(np.float32), trees)
    opened = max(int(searched * forest.leaves), min(forest.leaves, 20 * trees))
    parts = max(1, round(distinct.count() / ROWS_PER_TASK * trees / max(1, forest.leaves)))  # of a leaf

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            leaf = forest.file(_matrix(b["vector"]).astype(np.float32))
            out = b.loc[b.index.repeat(leaf.shape[1])]
            yield pd.DataFrame({"leaf": leaf.ravel(), "part": out["id"].to_numpy() % parts, "id": out["id"], "vector": out["vector"]})

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for same, v in zip(b["same"], b["vector"]):
                leaves = np.repeat(forest.search(np.asarray(v, np.float32), opened), parts)
                yield pd.DataFrame({"leaf": leaves, "part": np.tile(np.arange(parts), len(leaves) // parts), "same": same,
                                    "vector": [v] * len(leaves)})

    def compare(asked: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(filed):
            return pd.DataFrame({"same": [], "id": [], "score": []})
        filed = filed.sort_values("id")
        have, ids, want, found = _matrix(filed["vector"]), filed["id"].to_numpy(), _matrix(asked["vector"]), []
        for some in np.array_split(np.arange(len(want)), have.size * len(want) // 4_000_000 + 1):
            score = np.sqrt(((have[None] - want[some, None]) ** 2).sum(axis=2))
            best = np.argsort(score, axis=1, kind="stable")[:, :k + 1]
            found.append(pd.DataFrame({"same": asked["same"].to_numpy()[some].repeat(best.shape[1]), "id": ids[best].ravel(),
                                       "score": np.take_along_axis(score, best, axis=1).ravel()}))
        return pd.concat(found)

    asks = rows.where("asks")
    queries = asks.dropDuplicates(["same"]).select("same", "vector")
    filed = distinct.select("id", "vector").mapInPandas(file, "leaf long, part long, id long, vector array<double>")
    asked = queries.mapInPandas(ask, "leaf long, part long, same long, vector array<double>")
    pairs = asked.groupBy("leaf", "part").cogroup(filed.groupBy("leaf", "part")).applyInPandas(compare, "same long, id long, score double")
    closest = F.row_number().over(Window.partitionBy("same").orderBy("score", "id"))
    near = stored(pairs.distinct().withColumn("nth", closest).where(F.col("nth") <= k + 1).drop("nth"))
    own = asks.select(F.col("id").alias("query_id"), "same").distinct().join(near, "same").where(F.col("id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (own.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def neighbours_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all others."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
