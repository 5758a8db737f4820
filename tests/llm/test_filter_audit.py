"""The filter audit, compared with filters that are really applied one after the other."""

import random
import re
from fractions import Fraction
from itertools import permutations

from slatally.llm.filter_audit import audit, shapley

COLUMNS = ("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def fails(rows):
    """The letters of the filters that each (doc_id, text, lang) fails."""
    for i, text, _ in rows:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        yield {letter for letter, failed in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows),
        }.items() if failed}


def brute(rows, good, toxic):
    documents, out = [(i, lang or "", f) for (i, _, lang), f in zip(rows, fails(rows))], []
    for part in {d[1] for d in documents}:
        mine, removed_at = [d for d in documents if d[1] == part], dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                gone, left = [d for d in left if letter in d[2]], [d for d in left if letter not in d[2]]
                removed_at[letter] += len(gone)
                steps.append((letter, part, "".join(order), step, len(left), len(gone), sum(letter in d[2] for d in mine) - len(gone),
                              sum(d[2] == {letter} for d in mine), sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)))
        out += [(*s[1:], removed_at[s[0]]) for s in steps]
    return sorted(out)


def test_all_orders_of_odd_documents(spark):
    """Texts are made up so that every filter fails alone and together with others."""
    draw = random.Random(5)
    texts = [None, "", "few words", "x " * 150, "LOUD few", "a|b", " ".join(f"w{i}" for i in range(120)), " ".join(f"W{i % 90}" for i in range(120)) + " #",
             " ".join(f"v{i}" for i in range(120)), "\t".join(f"\U0001f600{i}" for i in range(101)), "long" * 5000]
    rows = [(i, draw.choice(texts), draw.choice(["en", "de", None, ""])) for i in range(1, 160)]
    rows += [rows[3], rows[3], (None, texts[2], "en"), (None, texts[6], "de")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(1, 160, 2)]
    docs = spark.createDataFrame([(*r, "s", 1) for r in rows], "doc_id long, text string, lang string, part string, mask int")
    marks = spark.createDataFrame(labels + labels[:3], "doc_id long, quality int, toxic int")
    got = sorted(map(tuple, audit(docs, marks).select(*COLUMNS).collect()))
    assert got == brute(rows, {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1})


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_shapley_shares_of_a_known_game():
    """A left glove and two right ones: a pair is worth 1, and the left glove gets two thirds."""
    worth = [int(s & 1 and s > 1) for s in range(8)]
    assert shapley(worth, 3) == [Fraction(2, 3), Fraction(1, 6), Fraction(1, 6)]
