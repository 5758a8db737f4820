"""Exact search for the largest inner products through a pivot-distance index.

Vectors of one length M have their largest inner product with a query where they are
nearest to it.  One more component, the root of M^2 less the squared length, gives all
vectors that length, so the search can use distances.  Each vector is filed under its
nearest pivot and the distance to it; the vectors of a pivot form rings.  A query looks
into the ring nearest to it first.  By the triangle inequality no vector of a ring is
nearer to the query than the ring's edge is, so rings beyond the best finds stay closed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slatally.llm.common import stored, table

PIVOTS = 8
RINGS = 8  # of each pivot
SAMPLE_ROWS = 4_000
ROWS_PER_TASK = 50_000  # vectors of a ring compared in one task
QUERIES_PER_TASK = 20_000
OPENED_FIRST = 4  # rings that give each query its first finds
SEED = 13
EXACT = 2 ** 53  # doubles hold all whole numbers up to here
FOUND = "query_id long, id long, score long"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.int64).reshape(len(vectors), -1)


class Pivots:
    """Pivots and the distances at which their rings end, from a sample of whole-number vectors."""

    def __init__(self, sample: np.ndarray, largest: float, pivots: int = PIVOTS, rings: int = RINGS):
        self.largest = largest
        lifted = self.lift(sample)
        chosen = [0]
        gap = np.linalg.norm(lifted - lifted[0], axis=1)
        while len(chosen) < min(pivots, len(sample)) and gap.max() > 0:  # each the farthest from those before
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, np.linalg.norm(lifted - lifted[chosen[-1]], axis=1))
        self.at, self.rings = lifted[chosen], rings
        nearest, distance = self.nearest(lifted)
        self.edges = np.array([np.quantile(distance[nearest == p], np.arange(1, rings) / rings) for p in range(len(chosen))])

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors with the component that gives all of them one length."""
        vectors = vectors.astype(float)
        return np.column_stack([vectors, np.sqrt(np.maximum(self.largest - (vectors ** 2).sum(axis=1), 0))])

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        return np.stack([np.linalg.norm(lifted - p, axis=1) for p in self.at], axis=1)

    def nearest(self, lifted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = self.distances(lifted)
        pivot = distance.argmin(axis=1)
        return pivot, distance[np.arange(len(pivot)), pivot]

    def file(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ring of each vector and its distance to the pivot."""
        pivot, distance = self.nearest(self.lift(vectors))
        return pivot * self.rings + (self.edges[pivot] < distance[:, None]).sum(axis=1), distance


def _quantised(vector: Column, scale: int) -> Column:
    """Whole-number components, or null for vectors that are null or hold null or non-finite ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x * scale).cast("long")))


def _best(scores: np.ndarray, queries: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k largest scores of each query without its own row, ties to the smaller id; ``ids`` ascend."""
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k + 1]
    found = pd.DataFrame({"query_id": queries.repeat(order.shape[1]), "id": ids[order].ravel(), "score": np.take_along_axis(scores, order, axis=1).ravel()})
    found = found[found["query_id"] != found["id"]]
    return found[found.groupby("query_id").cumcount() < k]


def largest_products(rows: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): for each row with ``is_query`` the ``k`` others of largest inner product.

    Components are first turned into ``floor(scale * x)``; scores are exact and ties go to the
    smaller id.  Vectors that are null or hold null or non-finite components, rows without an
    id, vectors of another length than most and those whose squared length passes 2^62 take no
    part.  Of equal vectors only the k + 1 smallest ids can be among anyone's best, so only
    these are filed.  Of rows that share an id the one with the smallest vector counts.
    """
    spark = rows.sparkSession
    vector = _quantised(F.col(vector_col).cast("array<double>"), scale)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = rows.where("id IS NOT NULL AND size(vector) > 0").groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    rows = stored(rows.withColumn("square", square).where(F.col("square") < 2.0 ** 62))
    size = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max("square").alias("largest")).orderBy(F.desc("n"), "size").first()
    if size is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    rows = rows.where(F.size("vector") == size["size"])
    number = np.float64 if size["largest"] < EXACT else np.int64  # doubles multiply faster, and exactly up to there

    nth = F.row_number().over(Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id"))
    filed = rows.withColumn("nth", nth).where(F.col("nth") <= k + 1)
    share = F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(max(1, size["n"] // (2 * SAMPLE_ROWS)))) == 0
    sample = filed.where((F.col("nth") == 1) & share).select("vector").limit(SAMPLE_ROWS).toPandas()["vector"]
    sample = sample if len(sample) else rows.select("vector").limit(1).toPandas()["vector"]
    pivots = Pivots(_matrix(sample), size["largest"])

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                ring, distance = pivots.file(_matrix(b["vector"]))
                yield pd.DataFrame({"ring": ring, "distance": distance, "id": b["id"], "vector": b["vector"]})

    filed = stored(filed.mapInPandas(file, "ring int, distance double, id long, vector array<long>"))
    rings = filed.groupBy("ring").agg(F.min("distance").alias("inner"), F.max("distance").alias("outer"), F.count(F.lit(1)).alias("n")).toPandas()
    parts = (rings["n"] // ROWS_PER_TASK + 1).to_numpy()
    inner, outer, of_pivot = rings["inner"].to_numpy(), rings["outer"].to_numpy(), rings["ring"].to_numpy() // RINGS
    queries = rows.where("asks").select(F.col("id").alias("query_id"), "vector")
    turns = queries.count() // QUERIES_PER_TASK + 1

    def ask(first: bool):
        """Send queries to the rings nearest to them, or to all others that may hold more than ``worst``, their k-th find."""
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                if not len(b):
                    continue
                vectors = _matrix(b["vector"])
                square = (vectors.astype(float) ** 2).sum(axis=1)
                # the query's own added component is 0, which keeps the order of its distances
                to_pivot = pivots.distances(np.column_stack([vectors, np.zeros(len(vectors))]))[:, of_pivot]
                gap = np.maximum(np.maximum(inner - to_pivot, to_pivot - outer), 0)
                order = np.argsort(gap, axis=1, kind="stable")
                opened = np.zeros(gap.shape, bool)
                np.put_along_axis(opened, order[:, :OPENED_FIRST], True, axis=1)
                if not first:
                    worst = b["worst"].fillna(-np.inf).to_numpy(float)
                    reach = np.sqrt(np.maximum(square + pivots.largest - 2 * worst, 0))
                    slack = 1e-6 * (1 + np.sqrt(square + pivots.largest))  # rounding must close no ring
                    opened = ~opened & (gap <= (reach + slack)[:, None])
                row, ring = np.nonzero(opened)
                row, ring = row.repeat(parts[ring]), ring.repeat(parts[ring])
                part = np.concatenate([np.arange(parts[r]) for r in np.nonzero(opened)[1]]) if len(row) else row
                yield pd.DataFrame({"ring": rings["ring"].to_numpy()[ring], "part": part, "turn": b["query_id"].to_numpy()[row] % turns,
                                    "query_id": b["query_id"].to_numpy()[row], "vector": b["vector"].to_numpy()[row]})
        return run

    def compare(asked: pd.DataFrame, have: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(have):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        have = have.sort_values("id")
        vectors, wanted, ids = _matrix(have["vector"]).astype(number).T, _matrix(asked["vector"]).astype(number), have["id"].to_numpy()
        blocks = np.array_split(np.arange(len(wanted)), len(wanted) * len(ids) // 4_000_000 + 1)
        return pd.concat(_best((wanted[some] @ vectors).astype(np.int64), asked["query_id"].to_numpy()[some], ids, k) for some in blocks if len(some))

    part_of = F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(rings["ring"], parts) for x in pair]), F.col("ring"))
    blocks = filed.select("ring", F.pmod("id", part_of).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"), "id", "vector")
    cell = ["ring", "part", "turn"]

    def search(asked: DataFrame, first: bool) -> DataFrame:
        sent = asked.mapInPandas(ask(first), "ring int, part long, turn int, query_id long, vector array<long>")
        return sent.groupBy(*cell).cogroup(blocks.groupBy(*cell)).applyInPandas(compare, FOUND)

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    near = stored(search(queries, True).withColumn("rank", rank).where(F.col("rank") <= k))
    worst = near.where(F.col("rank") == k).select("query_id", F.col("score").alias("worst"))
    far = search(queries.join(worst, "query_id", "left"), False)
    best = near.drop("rank").unionByName(far).withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(id_col), "score")


def exact_search_query(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    return largest_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
