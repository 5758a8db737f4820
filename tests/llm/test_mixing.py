"""Targets and draws of the mix, compared with a plain loop over sources."""

from collections import Counter

import pytest

from slatally.llm import mixing
from slatally.llm.mixing import block_plan, mix, mixing_report, source_targets, split_quotas, split_tree

SCHEMA = "doc_id long, text string, source string, target string"


def fair_targets(sizes, passes=3):
    """Shares by weight, what exceeds a cap shared again until nothing does."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight, capped = {s: i % 3 + 1 for i, s in enumerate(order)}, {}
    while True:
        left = sum(sizes.values()) - sum(capped.values())
        open_ = [s for s in order if s not in capped]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = [s for s in open_ if share[s] >= passes * sizes[s]]
        if not above:
            return {**capped, **share}
        capped.update({s: passes * sizes[s] for s in above})


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 5, "c": 1000, None: 3},
                                   {"é": 10, "z": 0, "Z": 500, "": 7, "q": 90}, {"only": 4}])
def test_targets(spark, sizes):
    rows = [(s, n, 1) for s, n in sizes.items()]
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(rows, "source string, size long, key long")).collect()}
    assert got == pytest.approx(fair_targets(sizes))


def documents(spark):
    rows = [(i, "w " * (1 + i * 7 % 40), f"s{i % 4 if i % 3 else 0}", "x") for i in range(1500)]
    rows += [(5000 + i, "one two", None, None) for i in range(5)] + [(6000, None, "s1", ""), (6001, "", "s2", ""), (6002, "v " * 9, "s1", "")] * 2
    return spark.createDataFrame(rows, SCHEMA)


def test_report_meets_targets_and_repeats(spark):
    docs = documents(spark)
    report = mixing_report(docs).collect()
    assert len(report) == docs.count()
    sources = {r.doc_id: r.source for r in docs.collect()}
    taken, target = Counter(), {}
    for r in report:
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    for source, want in target.items():
        assert abs(taken[source] - want) <= max(2, 0.01 * want)
    assert sorted(map(str, mixing_report(docs.repartition(3)).collect())) == sorted(map(str, report))


def test_mix_draws_what_the_report_says(spark):
    docs = documents(spark)
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len((r.text or "").split())
    want = Counter()
    for r in mixing_report(docs).collect():
        want[r.doc_id] += r.taken
    assert +words == +want


def test_report_counts_the_rows_of_the_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "split_tree", lambda plan, depth: split_tree(plan, depth).where("source = 's1'"))
    docs = documents(spark)
    sources = {r.doc_id: r.source for r in docs.collect()}
    assert {sources[r.doc_id] for r in mixing_report(docs).collect() if r.taken} == {"s1"}


def test_tree_splits_quotas_exactly_and_disjointly(spark):
    plan = spark.createDataFrame([(s, b, 2, None) for s, n in (("a", 61), ("b", 33), (None, 4)) for b in range(n)],
                                 "source string, block long, passes int, only array<long>")
    drawn = split_tree(plan, depth=3).collect()
    assert len({(r.source, r.block, r["pass"]) for r in drawn}) == len(drawn) == 2 * 98
    per_shard = Counter(r.shard for r in drawn)
    assert len(per_shard) == 8 and max(per_shard.values()) - min(per_shard.values()) <= 1
    assert len({sum(r.source == "a" for r in drawn if r.shard == s) for s in range(8)}) > 1  # drawn, not dealt out evenly


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing_report(empty).count() == 0
    assert mix(empty).count() == 0
    assert block_plan(spark.createDataFrame([], "source string, block long, source_size long, target double, size long, key long")).count() == 0


def test_quotas_of_shards_are_hypergeometric_draws(spark):
    quotas = spark.createDataFrame([("a", 3000), ("b", 1000), (None, 96)], "source string, count long")
    rows = split_quotas(quotas, depth=9).collect()
    per_shard, of_a = Counter(), Counter()
    for r in rows:
        per_shard[r.shard] += r["count"]
        of_a[r.shard] += r["count"] * (r.source == "a")
    assert set(per_shard.values()) == {8} and len(per_shard) == 512
    for source, count in (("a", 3000), ("b", 1000), (None, 96)):
        ranges = sorted((r["first"], r["count"]) for r in rows if r.source == source)
        assert [first for first, _ in ranges] == [sum(n for _, n in ranges[:i]) for i in range(len(ranges))]
        assert sum(n for _, n in ranges) == count
    share = 3000 / 4096
    variance = sum((of_a[s] - 8 * share) ** 2 for s in range(512)) / 512
    assert variance == pytest.approx(8 * share * (1 - share), rel=0.25)


def test_more_blocks_than_can_be_broadcast(spark, monkeypatch):
    docs = documents(spark)
    want = sorted(map(str, mix(docs, depth=2).collect()))
    monkeypatch.setattr(mixing, "BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(mixing, "BLOCKS_PER_STRETCH", 1)
    assert sorted(map(str, mix(docs, depth=2).collect())) == want
