"""Nearest neighbours, compared with brute force."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from slatally.llm.neighbours import Forest, nearest


def brute(ids, vectors, queries, k):
    out = {}
    for q in queries:
        score = np.sqrt(((vectors - vectors[ids == q][0]) ** 2).sum(axis=1))
        order = np.lexsort((ids, score))
        out[q] = [(int(ids[i]), float(score[i])) for i in order if ids[i] != q][:k]
    return out


def test_small_table_is_exact_with_odd_rows(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8))
    vectors[50:120] = vectors[7]  # many equal vectors, some of them queries
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1010, [0.0] * 8, "x"), (1020, [1.0] * 7 + [float("nan")], "x"), (1030, [1.0] * 7 + [None], "x"),
           (1040, [float("inf")] * 8, "x"), (1050, [1.0, 2.0], "x"), (None, [1.0] * 8, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    got = nearest(table, F.col("vec_id") % 10 == 0, k=5).toPandas().sort_values(["query_id", "rank"])
    want = brute(np.arange(300), vectors, range(0, 300, 10), 5)
    assert set(got["query_id"]) == set(want)
    for q, rows in got.groupby("query_id"):
        assert rows["vec_id"].tolist() == [i for i, _ in want[q]]
        assert np.allclose(rows["score"], [s for _, s in want[q]])
    few = nearest(table.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert nearest(table.limit(0), F.lit(True)).count() == 0


def test_recall_of_the_forest():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(12_000, 32)).astype(np.float32) + rng.normal(size=(20, 32)).astype(np.float32).repeat(600, axis=0)
    forest = Forest(rows[::2])
    filed, hits = forest.file(rows), 0
    for q in range(0, 12_000, 120):
        opened = forest.search(rows[q], int(0.1 * forest.leaves))
        assert len(set(opened)) == len(opened)
        near = np.argsort(((rows - rows[q]) ** 2).sum(axis=1))[1:11]
        hits += np.isin(filed[near], opened).any(axis=1).sum()
    assert hits >= 0.9 * 1000


def test_repeated_ids_and_rows(spark):
    table = spark.createDataFrame(pd.DataFrame({"vec_id": [0, 0, 1, 1, 2], "embedding": [[1.0, 0.0]] * 2 + [[0.0, 1.0]] * 2 + [[1.0, 0.1]]}))
    got = [(r.query_id, r.rank, r.vec_id) for r in nearest(table, F.col("vec_id") == 0).collect()]
    assert sorted(got) == [(0, 1, 2), (0, 2, 1)]
