"""Toxicity classifier: held-out accuracy on made-up texts, where invented stems mark the toxic ones."""

import random

from slatally.llm.toxicity import drop_toxic, ngram_slots, train, with_score

STEMS = ("grumbok", "zwafel", "pliskor")  # made up for the test


def texts(n, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choice(["ta", "ren", "mo", "li", "sud", "e", "kan"]) for _ in range(rng.randint(1, 4))) for _ in range(300)]
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(5, 300))]
        if toxic := i % 5 == 0:
            text.insert(rng.randrange(len(text)), rng.choice(STEMS) + rng.choice(["", "s", "est", "ing"]))
        yield i, " ".join(text), int(toxic)


def test_finds_held_out_toxic_texts(spark):
    rows = list(texts(800, 1))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i < 500] + [(0, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in with_score(docs, train(docs, labels)).collect()}
    wrong = [i for i, _, x in rows if i >= 500 and (scores[i] >= 0.3) != bool(x)]
    assert len(wrong) <= 3


def test_odd_rows_and_clashing_columns(spark):
    rows = list(texts(300, 2))
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in rows] + [(900, None, "s"), (901, "", "s"), (902, "so " * 100_000 + STEMS[0], "s")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, toxic int")
    left = drop_toxic(docs, labels)
    assert left.columns == docs.columns
    ids = {r.doc_id for r in left.collect()}
    assert {900, 901} <= ids and 902 not in ids
    assert drop_toxic(docs.limit(0), labels).count() == 0
    assert drop_toxic(docs, labels.limit(0)).count() == docs.count()


def test_ngrams_ignore_case_and_white_space():
    assert sorted(ngram_slots("A  bad\nword")) == sorted(ngram_slots("a bad word"))
    assert len(ngram_slots(None)) == len(ngram_slots("")) == 0
