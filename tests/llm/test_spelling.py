"""Spelling variants, compared with all pairs of words."""

import random
from collections import Counter

import pytest

from slatally.llm import spelling
from slatally.llm.spelling import letter_runs, spelling_variants, variants, word_counts

COLUMNS = ("word", "form", "root", "n", "n_near", "form_n")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def brute(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


def found(df):
    return sorted(map(tuple, df.select(*COLUMNS).collect()))


@pytest.mark.parametrize("cell_words", [30_000, 40])
def test_all_pairs_of_similar_words(spark, monkeypatch, cell_words):
    """Short words over few letters have many neighbours and ties; small cells use the upper levels of the trie."""
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling, "COMPARED", 500)
    draw = random.Random(6)
    counts = {"".join(draw.choices("abqréÿ", k=draw.randint(1, 7))): draw.choice([1, 2, 3, 4, 8, 16, 40, 900]) for _ in range(700)}
    counts |= {"z" * 3000: 5, "z" * 3001: 10, "z" * 1500 + "y" + "z" * 1500: 4, "żółw𝒳": 7, "żółw": 14, "zółw": 30}
    words = spark.createDataFrame([(w, n, w) for w, n in counts.items()] + [(None, 3, "x"), ("", 9, "x")], "word string, n int, form string")
    assert found(variants(words)) == brute(counts)


def test_words_of_texts(spark):
    texts = ["Colour colour COLOUR, color! color x1colour", None, "", "colour-colour Élan élan Élan Élan", "naïve" * 400, "the the the the"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(7, "color", "x"), (7, "color", "x")], "doc_id long, text string, word string")
    counts = Counter({"colour": 6, "color": 4})
    assert dict(map(tuple, word_counts(letter_runs(docs)).collect())) == counts
    assert found(spelling_variants(docs)) == brute(counts)
    assert found(spelling_variants(docs.limit(0))) == []
