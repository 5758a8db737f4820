"""Exact copies, compared with grouping in plain Python."""

import hashlib
from collections import defaultdict

from slatally.llm.exact_dedup import drop_copies, mark_copies

SCHEMA = "doc_id long, text string, digest string, ROW int"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def rows():
    hot = [(i, "The SAME line", "x", 1) for i in range(400)]
    odd = [(1000, None, None, None), (1001, "", "y", 2), (None, "alone", "y", 2), (None, "the same LINE", "z", 0),
           (1002, "É", "a", 1), (1003, "é", "a", 1), (1004, "word " * 50_000, "b", 1), (1005, "WORD " * 50_000, "b", 1)]
    return hot + odd + [(2000, "twice", "c", 1), (2000, "Twice", "c", 1), (7, "other text of a used id", "d", 1)]


def test_marks_equal_brute_force(spark):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows():
        groups[lower(text)].append(doc_id)
    for support in (0.001, 0.3):
        marked = mark_copies(spark.createDataFrame(rows(), SCHEMA), support=support).collect()
        assert len(marked) == len(rows())
        want = {hashlib.sha256(t.encode()).hexdigest(): (max((i for i in ids if i is not None), default=None), len(ids))
                for t, ids in groups.items()}
        assert {r.text_sha256: (r.keep_id, r.group_size) for r in marked} == want
        kept = [r.text_sha256 for r in marked if r.kept]
        assert sorted(kept) == sorted(want)
        assert all(r.doc_id == r.keep_id for r in marked if r.kept)


def test_drop_keeps_one_row_of_each_text_with_its_columns(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(lower(r.text) for r in left.collect()) == sorted({lower(t) for _, t, *_ in rows()})
    assert left.where("text ilike 'the same line'").first().doc_id == 399


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mark_copies(docs).count() == 0
    assert drop_copies(docs).count() == 0
