"""Fingerprints and near-duplicate components, compared with brute force."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from slatally.llm.components import connected_components
from slatally.llm.simhash import drop_near_copies, fingerprint, mark_near_copies, near_links


def components(nodes, linked):
    """Smallest reachable node per node, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_fingerprint_counts_the_bits_of_spark_hashes(spark):
    for text in ["", "one", "A b\tc", "the cat sat on\x0bthe mat the cat sat on the mat", "über x É a b c d"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [r.h for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s").alias("h")).collect()]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text) == want
    assert fingerprint(None) == 0
    long_text = " ".join(str(i % 977) for i in range(200_000))
    assert fingerprint(long_text) != 0


def test_links_connect_what_all_pairs_connect(spark):
    rng = np.random.default_rng(3)
    values = set()
    for start in rng.integers(-2**63, 2**63 - 1, 150):
        value = int(start) % 2**64
        for _ in range(4):  # chains: each step flips up to five bits
            values.add(value)
            for bit in rng.choice(64, rng.integers(1, 6), replace=False):
                value ^= 1 << int(bit)
    values |= {0, 1, 3, 2**63}
    fps = np.array(sorted(values), np.uint64)
    pairs = [(int(a), int(b)) for i, a in enumerate(fps) for b in fps[i + 1:][np.bitwise_count(fps[i + 1:] ^ a) <= 4]]
    want = components(map(int, fps), pairs)
    table = spark.createDataFrame([(int(v),) for v in fps.view(np.int64)], "fp long")
    got = {r.node % 2**64: r.root for r in connected_components(near_links(table)).collect()}
    groups = {}
    for value, low in want.items():
        groups.setdefault(low, set()).add(got.get(value, value))
    assert all(len(roots) == 1 for roots in groups.values())
    assert len({next(iter(r)) for r in groups.values()}) == len(groups)


@pytest.mark.parametrize("links", [[], [(1, 1)], [(i, i + 1) for i in range(60)], [(0, i) for i in range(1, 40)] + [(50, 51), (51, 50)]])
def test_connected_components(spark, links):
    want = components({n for link in links for n in link}, links)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in want.items() if (n, n) not in links}


def test_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base, "a"), (9, base + " tail", "b"), (3, base.upper(), "c"), (3, base.upper(), "c"), (20, None, "d"), (21, " \n", "e"),
            (None, base, "f"), (30, "something else entirely, told in other words", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    marked = [(r.doc_id, r.component_id) for r in mark_near_copies(docs).collect()]
    assert sorted(marked, key=str) == sorted([(5, 3), (9, 3), (3, 3), (3, 3), (20, 20), (21, 20), (None, 3), (30, 30)], key=str)
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [3, 20, 30]
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_groups_that_share_an_id_or_have_none_keep_a_document_each(spark):
    texts = [" ".join(f"{name}{i}" for i in range(300)) for name in ("red", "green", "blue", "grey")]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (1, texts[2]), (2, texts[2]), (1, texts[3]), (3, texts[3])]
    left = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in left) == sorted(zip(texts, [None, None, 1, 1]))
