"""Context-tree weighting, compared with the textbook recursion on small texts."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from slatally.llm import context_tree as ct


def log_kt(a, b):
    return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)


def textbook(texts, scored):
    """log2 probability of each scored text: the weighted mixture over all suffixes of the context, bit by bit."""
    counts = Counter()
    spell = lambda t: b"\n" * ct.DEPTH + b" ".join(t.lower().encode().split()) + b"\n"
    for text in map(spell, texts):
        for i in range(ct.DEPTH, len(text)):
            for k in range(8):
                for d in range(ct.DEPTH + 1):
                    counts[text[i - d:i], (text[i] | 256) >> 8 - k, text[i] >> 7 - k & 1] += 1
    below = {}
    for context, node, _ in counts:
        if context:
            below.setdefault((context[1:], node), set()).add(context)

    def mixed(context, node):
        own = log_kt(counts[context, node, 0], counts[context, node, 1])
        if len(context) == ct.DEPTH:
            return own
        rest = sum(mixed(c, node) for c in below.get((context, node), ()))
        return np.logaddexp(own, rest) - math.log(2)

    def one(full, node, d=0):
        context = full[len(full) - d:]
        a, b = counts[context, node, 0], counts[context, node, 1]
        longer = full[len(full) - d - 1:] if d < ct.DEPTH else None
        if longer is None or not counts[longer, node, 0] + counts[longer, node, 1]:
            return (b + 0.5) / (a + b + 1)
        share = math.exp(log_kt(a, b) - math.log(2) - mixed(context, node))
        return share * (b + 0.5) / (a + b + 1) + (1 - share) * one(full, node, d + 1)

    out = []
    for text in map(spell, scored):
        bits = 0.0
        for i in range(ct.DEPTH, len(text)):
            for k in range(8):
                p = one(text[i - ct.DEPTH:i], (text[i] | 256) >> 8 - k)
                bits += math.log2(p if text[i] >> 7 - k & 1 else 1 - p)
        out.append(bits)
    return out


@pytest.mark.parametrize("rare", [ct.RARE, 0.06, 1.0])
def test_scores_equal_the_textbook(spark, monkeypatch, rare):
    monkeypatch.setattr(ct, "RARE", rare)  # however few contexts count as frequent, all of them score
    train, held = ["Abra cadabra", "abra abra\tcab", "a é"], ["abra cab", "", "zq"]
    rows = [(i, t) for i, t in enumerate(train + held)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in ct.score(docs, F.col("doc_id") < 3).collect()}
    for i, want in enumerate(textbook(train, train + held)):
        assert got[i].score == pytest.approx(want * math.log10(2), rel=1e-5)


def test_base_scores_and_odd_rows(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("ab Cd efg é h").split(" ")[0] + str(int(rng.expovariate(0.05))) for _ in range(60)) for _ in range(80)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(100, None, "x"), (101, "", "x"), (None, "only here", "x"), (5, texts[5], "x"),
                                                         (102, "w " * 100_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    held = F.col("doc_id") % 5 == 1
    counts = Counter(w for i, t, _ in rows if i is None or i % 5 != 1 for w in ct.tokens(t))
    n, v = sum(counts.values()), len(counts)
    got = sorted(ct.score(docs, ~held).collect(), key=lambda r: (str(r.doc_id), r.base_score))
    want = []
    for i, t, _ in rows:
        own = ct.tokens(t)
        want.append((str(i), sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own), len(own), sum(counts[w] > 0 for w in own)))
    assert len(got) == len(rows)
    for r, (i, base, tokens, known) in zip(got, sorted(want)):
        assert (str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens) == (i, tokens, known, n)
        assert r.base_score == pytest.approx(base, rel=1e-9)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    row = ct.score(docs, F.lit(False)).first()
    assert row.train_tokens == 0 and row.n_known == 0
    assert row.score == pytest.approx(-10 * 8 * math.log10(2))  # nine letters and the end, all bits even
    assert ct.score(docs.limit(0), F.lit(True)).count() == 0


def test_disk_stays_within_a_few_times_the_texts(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(400)]
    local = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    folders = [Path(str(d)) for d in local] + [Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))]
    files = lambda: {f: f.stat().st_size for d in folders for f in d.rglob("*") if f.is_file()}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = files()
    assert len(ct.score(docs, F.col("doc_id") % 5 != 1).collect()) == len(texts)
    written = sum(size for f, size in files().items() if f not in before)
    assert written < 10 * sum(map(len, texts))  # few texts share few contexts
