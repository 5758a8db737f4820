"""The pivot-distance index, compared with all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from slatally.llm import exact_search
from slatally.llm.exact_search import largest_products

COLUMNS = "query_id", "rank", "vec_id", "score"


def brute(vectors, queries, k):
    """(query, rank, id, score) over a dict of id to vector, in whole numbers."""
    whole = {i: [int(np.floor(float(x) * 256)) for x in v] for i, v in vectors.items()}
    out = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return out


def found(df):
    return sorted(map(tuple, df.select(*COLUMNS).collect()))


def test_ties_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(260, 6)) * rng.uniform(0.1, 3, size=(260, 1)))}
    vectors |= {i: vectors[20] for i in range(60, 130)} | {140: [0.0] * 6, 150: [0.5] + [0.0] * 5, 151: [0.5] + [0.0] * 5}
    odd = [(1000, None), (1010, [1.0] * 5 + [float("nan")]), (1020, [1.0] * 5 + [None]), (1030, [float("inf")] * 6), (1040, [1.0]), (None, [1.0] * 6)]
    rows = [(i, v, 1, "x") for i, v in [*vectors.items(), *odd]]
    table = spark.createDataFrame(rows + rows[:5], "vec_id long, embedding array<double>, score int, ring string")
    assert found(largest_products(table, F.col("vec_id") % 10 == 0)) == brute(vectors, range(0, 260, 10), 5)


def test_rings_beyond_the_best_finds_stay_closed_without_loss(spark, monkeypatch):
    """Clustered vectors, one ring first, small blocks: most rings are excluded and every split is used."""
    monkeypatch.setattr(exact_search, "OPENED_FIRST", 1)
    monkeypatch.setattr(exact_search, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(exact_search, "QUERIES_PER_TASK", 7)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 5))
    vectors = {i: (centres[i % 8] + 0.01 * rng.normal(size=5)).tolist() for i in range(600)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    vectors = {r.vec_id: r.embedding for r in table.collect()}
    assert found(largest_products(table, F.col("vec_id") % 20 == 0)) == brute(vectors, range(0, 600, 20), 5)


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_few_and_large_vectors(spark, scale):
    vectors = {1: [scale, 0.0], 2: [0.0, scale], 50: [scale, scale]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    assert found(largest_products(table, F.col("vec_id") == 50)) == brute(vectors, [50], 5)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert found(largest_products(table, F.lit(True))) == []
