"""SimHash near-duplicates, found by covering the fingerprint space with anchor points.

A 64-bit fingerprint is cut into three parts.  Fingerprints that differ in at most
four bits differ in at most one bit of some part.  The anchors of a part are the words
of a covering code: a perfect Hamming code on 15 of its bits (every value lies within
one bit of exactly one code word) joined with the free remaining bits.  Each fingerprint
is sent to its nearest anchor, its home, and to all anchors that may be the home of a
fingerprint one bit away.  Any two linked fingerprints therefore meet at an anchor,
where they are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slatally.llm.common import free_name, stored, table
from slatally.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
PARTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
CODE_BITS = 15
SLICE = 65_280  # shingles counted at once, a multiple of 255
ROWS_AT_ONCE = 1_000_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of the word shingles of a text, A-Z lower-cased; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    ones, left = np.zeros(64, np.int64), len(words) - size + 1
    total = left
    while left:
        n = min(left, SLICE)
        part = np.zeros(-(-n // 255) * 255, ">u8")
        part[:n] = np.fromiter(hashes, np.uint64, n) if n == left else np.fromiter(islice(hashes, n), np.uint64, n)
        bits = np.unpackbits(part.view(np.uint8)).reshape(-1, 255, 64)
        ones += bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)  # 255 ones fit a byte
        left -= n
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text_col: str, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with its fingerprints (the 64 bits as a signed long) in column ``name``."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(name, of(F.col(text_col)))


def _near_words() -> np.ndarray:
    """For each of the 16 syndromes, the bit flips that lead to a code word within two bits, the nearest first."""
    table = np.zeros((16, 8), np.int64)
    for s in range(1, 16):
        pairs = [(1 << i - 1) | (1 << (i ^ s) - 1) for i in range(1, 16) if i < i ^ s]
        table[s] = [1 << s - 1, *pairs]
    return table


def anchors(part: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(home anchor, every anchor to visit), the second with a row per value and repeats where there are fewer."""
    code, syndrome = part & (1 << CODE_BITS) - 1, np.zeros(len(part), np.int64)
    for i in range(1, CODE_BITS + 1):
        syndrome ^= (part >> i - 1 & 1) * i
    free = part ^ code
    near = (code[:, None] ^ _near_words()[syndrome]) | free[:, None]
    flips = 1 << np.arange(CODE_BITS, width, dtype=np.int64)
    return near[:, 0], np.hstack([near, near[:, :1] ^ flips])


def visits(fingerprints: np.ndarray) -> pd.DataFrame:
    """(anchor, home, fp): the anchors that each distinct fingerprint goes to."""
    out = []
    for number, (start, width) in enumerate(PARTS):
        home, every = anchors((fingerprints.view(np.uint64) >> np.uint64(start)).astype(np.int64) & (1 << width) - 1, width)
        first = np.ones(every.shape, bool)
        first[:, 1:8] = every[:, 1:8] != home[:, None]  # a code word itself has no second near word
        rows, cols = np.nonzero(first)
        out.append(pd.DataFrame({"anchor": every[rows, cols] | number << 32, "home": cols == 0, "fp": fingerprints[rows]}))
    return pd.concat(out, ignore_index=True)


def whole_groups(batches: Iterator[pd.DataFrame], key: str, rows: int = ROWS_AT_ONCE) -> Iterator[pd.DataFrame]:
    """Joins batches sorted by ``key`` into frames of about ``rows`` rows that never split a key."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows and held[0][key].iloc[0] != batch[key].iloc[-1]:
            both = pd.concat(held, ignore_index=True)
            cut = int(np.searchsorted(both[key].to_numpy(), both[key].iloc[-1]))
            yield both.iloc[:cut]
            held = [both.iloc[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def links_at_anchors(group: pd.DataFrame, max_bits: int = MAX_BITS) -> pd.DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` that meet at an anchor.

    Rows are sorted by anchor, homes first.  All rows are compared with the row k places
    below at once, k = 1, 2, ...; a link between fingerprints already connected is left out,
    so a group of n near copies gives n - 1 links, not n squared.
    """
    anchor = group["anchor"].to_numpy()
    known, fp = np.unique(group["fp"].to_numpy(), return_inverse=True)
    bits = known.view(np.uint64)
    ends = np.searchsorted(anchor, anchor, side="right")
    active, parent, links, k = np.nonzero(group["home"].to_numpy())[0], np.arange(len(known)), [], 1
    while len(active := active[active + k < ends[active]]):
        a, b = fp[active], fp[active + k]
        near = np.bitwise_count(bits[a] ^ bits[b]) <= max_bits
        a, b = _roots(parent, a[near]), _roots(parent, b[near])
        for x, y in set(zip(a[a != b].tolist(), b[a != b].tolist())):
            x, y = int(_roots(parent, np.array([x]))[0]), int(_roots(parent, np.array([y]))[0])
            if x != y:
                parent[max(x, y)] = min(x, y)
                links.append((known[x], known[y]))
        k += 1
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parent[nodes] != nodes).any():
        nodes = parent[nodes]
    return nodes


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of column ``fp``; their components are those of all pairs."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield visits(b["fp"].to_numpy())

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "anchor"):
            yield links_at_anchors(group, max_bits)

    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"three parts with one bit each cover up to {MAX_BITS} differing bits")
    met = fingerprints.select("fp").mapInPandas(spread, "anchor long, home boolean, fp long")
    met = met.repartition("anchor").sortWithinPartitions("anchor", F.desc("home"))
    return met.mapInPandas(compare, "a long, b long").distinct()


def mark_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: id, text_key, fp, root, component_id.

    component_id is the smallest id reachable over links of at most ``max_bits`` differing
    bits.  Null and empty texts have fingerprint 0 and are linked like any other.  Null ids
    never name a component unless it has no other.  Repeated rows share their component.
    ``text_key`` is a 64-bit hash of the text as it stands.  ``root`` is a fingerprint that
    tells components apart even where their ids don't, as ids may be null or occur in several.
    """
    keyed = with_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", "fp", shingle_words)
    keys = stored(keyed.select("id", F.xxhash64("text").alias("text_key"), "fp"))
    distinct = stored(keys.groupBy("fp").agg(F.min("id").alias("low")))
    roots = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lows = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    return keys.join(rooted.select("fp", "root").join(lows, "root").select("fp", "root", "component_id"), "fp").select(
        F.col("id").alias(id_col), "text_key", "fp", "root", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each component: that of the smallest id, all columns as they were.

    Should the smallest id occur on several rows of its component, one of them stays.
    """
    marked = mark_near_copies(docs, id_col, text_col, shingle_words, max_bits)
    key, rank = free_name(docs, "text_key"), free_name(docs, "rank")
    best = (marked.where(F.col(id_col).eqNullSafe(F.col("component_id"))).groupBy("root", "component_id")
            .agg(F.min("text_key").alias(key)))
    keyed = docs.withColumn(key, F.xxhash64(text_col))
    found = keyed.join(best, (keyed[key] == best[key]) & keyed[id_col].eqNullSafe(best["component_id"]), "left_semi")
    first = F.row_number().over(Window.partitionBy(key, id_col).orderBy(F.lit(1)))
    return found.withColumn(rank, first).where(F.col(rank) == 1).select(*docs.columns)


def simhash_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    marked = mark_near_copies(table(spark, folder, "documents"))
    return marked.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
