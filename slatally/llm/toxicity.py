"""Toxicity of texts: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

The n-grams of a text, present or not, are hashed into a fixed space.  Labelled texts
give each n-gram the log ratio of its frequencies in toxic and other texts.  The n-grams
with the clearest ratios become the features of a logistic regression, each scaled by its
ratio, so that evidence counts by its strength from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slatally.llm.common import stored, table

LENGTHS = (3, 4, 5, 6)
HASH_BITS = 22
MAX_TRAINING_ROWS = 20_000
MAX_FEATURES = 8_192
MIN_EVIDENCE = 3.0  # standard errors between a ratio and zero
PENALTY = 1.0
THRESHOLD = 0.3


def ngram_slots(text: str | None) -> np.ndarray:
    """Hashed character n-grams of a text in lower case, white space as one blank, with blanks around it."""
    chars = np.frombuffer(f" {' '.join((text or '').lower().split())} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    out, rolling = [], chars
    for n in range(2, LENGTHS[-1] + 1):
        rolling = rolling[:-1] * np.uint64(1_000_003) + chars[n - 1:]
        if n in LENGTHS:
            out.append((rolling * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS))
        if len(rolling) < 2:
            break
    return np.concatenate(out).astype(np.int64) if out else np.zeros(0, np.int64)


class Model:
    """Weights by n-gram slot, zero for most, and an intercept."""

    def __init__(self, slots: np.ndarray, weights: np.ndarray, intercept: float):
        self.slots, self.weights, self.intercept, self.dense = slots, weights, intercept, None

    def score(self, text: str | None) -> float:
        if self.dense is None:
            self.dense = np.zeros(1 << HASH_BITS, np.float32)
            self.dense[self.slots] = self.weights
        found = ngram_slots(text)
        found = np.unique(found[self.dense[found] != 0])
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.dense[found].sum(dtype=float), -30, 30)))


def _labelled(docs: DataFrame, labels: DataFrame, trains: Column, max_rows: int) -> DataFrame:
    """Texts with their label, of at most ``max_rows`` labelled ids, chosen by hash; conflicting labels count as toxic."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & trains)
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and other texts of a partition have each slot."""
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for b in batches:
        for toxic, text in zip(b["toxic"] > 0, b["text"]):
            counts[int(toxic), np.unique(ngram_slots(text))] += 1
    slots = np.nonzero(counts.any(axis=0))[0]
    for part in np.array_split(slots, len(slots) // 100_000 + 1):
        yield pd.DataFrame({"slot": part, "toxic": counts[1, part], "other": counts[0, part]})


def train(docs: DataFrame, labels: DataFrame, trains: Column | None = None, max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """The classifier learnt from ``labels`` (doc_id, toxic) whose rows satisfy ``trains``.

    Learns from at most ``max_rows`` labelled ids and keeps at most ``MAX_FEATURES`` n-grams.
    Without toxic examples nothing is toxic.
    """
    texts = stored(_labelled(docs, labels, F.lit(True) if trains is None else trains, max_rows))
    n = {bool(r["toxic"]): r["n"] for r in texts.groupBy((F.col("toxic") > 0).alias("toxic")).agg(F.count("*").alias("n")).collect()}
    toxic, other = n.get(True, 0), n.get(False, 0)
    if not toxic:
        return Model(np.zeros(0, np.int64), np.zeros(0), -30.0)
    counts = texts.mapInPandas(_counts, "slot long, toxic long, other long").groupBy("slot").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    odds = F.log((F.col("toxic") + 1) / F.lit(toxic + 2)) - F.log((F.col("other") + 1) / F.lit(other + 2))
    error = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1))
    best = (counts.select("slot", odds.alias("ratio"), (F.abs(odds) / error).alias("evidence"))
            .where(F.col("evidence") >= MIN_EVIDENCE).orderBy(F.desc("evidence"), "slot").limit(MAX_FEATURES).toArrow().to_pandas().sort_values("slot"))
    slots, ratio = best["slot"].to_numpy(np.int64), best["ratio"].to_numpy(float)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [np.nonzero(np.isin(slots, ngram_slots(t)))[0].astype("<i4").tobytes() for t in b["text"]]
            yield pd.DataFrame({"toxic": b["toxic"] > 0, "found": found})

    rows = texts.mapInPandas(features, "toxic boolean, found binary").toArrow().to_pandas()
    found = [np.frombuffer(f, "<i4") for f in rows["found"]]
    weights, intercept = fit(found, rows["toxic"].to_numpy(float), ratio)
    return Model(slots, weights * ratio, intercept)


def fit(found: list[np.ndarray], y: np.ndarray, scale: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty by accelerated gradient descent; row i has features ``found[i]`` at ``scale``."""
    row, col = np.repeat(np.arange(len(y)), [len(f) for f in found]), np.concatenate([*found, np.zeros(0, np.int32)])
    value, n = scale[col], len(y)

    def times(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, value * w[col], n)

    def back(v: np.ndarray) -> np.ndarray:
        return np.bincount(col, value * v[row], len(scale))

    v = np.ones(len(scale))
    for _ in range(15):  # the largest curvature, by power iteration
        v = back(times(v)) if len(v) else v
        norm = max(np.linalg.norm(v), 1e-12)
        v /= norm
    rate = 1 / (0.25 * (1.2 * norm + n) + PENALTY)
    w, b = np.zeros(len(scale)), float(np.log((y.sum() + 0.1) / (n - y.sum() + 0.1)))
    ahead_w, ahead_b = w, b
    for step in range(steps):
        wrong = 1 / (1 + np.exp(-np.clip(times(ahead_w) + ahead_b, -30, 30))) - y
        new_w, new_b = ahead_w - rate * (back(wrong) + PENALTY * ahead_w), ahead_b - rate * wrong.sum()
        pull = step / (step + 3)
        ahead_w, ahead_b = new_w + pull * (new_w - w), new_b + pull * (new_b - b)
        w, b = new_w, new_b
    return w, b


def with_score(docs: DataFrame, model: Model, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability of being toxic; null and empty texts get that of a text without n-grams."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    return docs.withColumn(name, score(F.col(text_col)))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; columns as they were."""
    model = train(docs, labels)
    scored = with_score(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where(F.col("score") < threshold).select("doc.*")


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs, part = table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = train(docs, table(spark, folder, "labels"), part != 2)
    return with_score(docs, model).select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "score",
                                          (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
