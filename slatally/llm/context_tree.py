"""Language-model scores of texts by context-tree weighting over bytes.

A byte is eight binary decisions, each with a tree of contexts: the bytes before it, the
nearest first, up to ``DEPTH``.  Every context holds the Krichevsky-Trofimov estimate of
its decisions and is mixed with the longer contexts below it, half and half before seeing
data, by how well they told the training texts apart afterwards.  Contexts are counted
over all training texts with Spark, and every one of them takes part in the scores.  What
the most frequent bytes in context score is sent to the executors; the others, of which
each makes up less than ``RARE`` of all bytes, are looked up by a shuffle.

Only counts are kept, once per byte in context.  They are shuffled as sorted lists, by the
nearest ``SHARED`` bytes of context, so that one task sees all longer contexts and can weigh them.

Texts are read as tokens: words with A-Z in lower case, one blank between them, and an end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slatally.llm.common import stored_table, table

DEPTH = 6
SHARED = 3  # contexts that agree in so many of the nearest bytes are kept in one task
RARE = 2.0**-22
FREQUENT_WORD = 2.0**-18
BYTES_AT_ONCE = 1_000_000
ENTRIES_AT_ONCE = 1_000_000
LISTED_AT_ONCE = 4_000_000
BUCKETS = 31  # of contexts, and as many of tokens; each adds at most about one partial sum to a text
SLOT_BITS = 20
END = b"\n"
LISTS = pa.schema([("bucket", pa.int32()), ("start", pa.int64()), ("size", pa.int64()), ("total", pa.int64()), ("keys", pa.binary()), ("numbers", pa.binary())])
SCORED = pa.schema([("row", pa.int64()), ("trained", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                    ("logs", pa.float64()), ("bits", pa.float64()), ("n_bytes", pa.int64())])


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def word_key(word: bytes) -> int:
    """A 63-bit hash of a token, as a negative number; bytes in context have the others."""
    return (xxh64_intdigest(word) >> 1) - (1 << 63)


def grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts behind its ``DEPTH`` predecessors as one number, and how many bytes each text has.

    A text begins as if ends stood before it.
    """
    pad = END * DEPTH
    spelled = [b" ".join(words[:-1]) + END for words in texts]
    data = np.frombuffer(pad + pad.join(spelled), np.uint8)
    out = np.zeros(len(data) - DEPTH, np.int64)
    for i in range(DEPTH + 1):
        out <<= 8
        out |= data[i:len(data) - DEPTH + i]
    sizes = np.array([len(s) for s in spelled])
    inside = np.ones(len(out), bool)
    for gap in (np.cumsum(sizes + DEPTH) - DEPTH)[:-1]:
        inside[gap:gap + DEPTH] = False
    return out[inside], sizes


class Slots:
    """A table of numbers found by hash in one step; a number whose place is taken is not in it."""

    def __init__(self):
        self.keys = np.full(1 << SLOT_BITS, -1, np.int64)

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, whether it is the number's own)."""
        at = ((numbers.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        return at, self.keys[at] == numbers

    def add(self, numbers: np.ndarray, at: np.ndarray) -> None:
        free = self.keys[at] < 0
        self.keys[at[free]] = numbers[free]


def _parts(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Bounds of groups of about ``BYTES_AT_ONCE`` characters."""
    of = np.cumsum([len(t or "") + 1 for t in texts]) // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(of)) + 1).tolist(), len(texts)]
    return zip(cuts[:-1], cuts[1:]) if texts else iter(())


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of ``n`` for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[new], np.add.reduceat(n[order], new) if len(new) else n


def bucket(keys: np.ndarray) -> np.ndarray:
    """Bytes whose contexts share the nearest ``SHARED`` bytes have one bucket."""
    context = (keys >> 8) & (1 << 8 * SHARED) - 1
    return np.where(keys < 0, BUCKETS + keys % BUCKETS, context % BUCKETS).astype(np.int16)


def lists(keys: np.ndarray, numbers: np.ndarray, start: int = -1) -> pa.RecordBatch:
    """Sorted keys and their numbers as a compressed list per bucket; of the keys the gaps are kept, which take less space.

    The numbers are counts in the training texts or, with a ``start``, the rows from there on that ask for the key.
    """
    of = bucket(keys)
    order = np.argsort(of, kind="stable")
    of, keys, numbers = of[order], keys[order], numbers[order]
    first = np.flatnonzero(np.diff(of, prepend=-1))
    gaps = np.diff(keys, prepend=0)
    gaps[first] = keys[first]
    size = np.diff(first, append=len(of))
    packed = ([pa.compress(x[a:a + n].tobytes(), "zstd", asbytes=True) for a, n in zip(first, size)] for x in (gaps, numbers))
    total = np.add.reduceat(numbers, first) if len(first) else size
    return pa.record_batch([of[first].astype(np.int32), np.full(len(first), start), size, total, *(pa.array(x, pa.binary()) for x in packed)], schema=LISTS)


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 8 * size, "zstd"), np.int64)


class Entries(NamedTuple):
    """Keys with their counts in training texts, and keys that rows ask for."""

    keys: np.ndarray
    n: np.ndarray
    asked: np.ndarray
    rows: np.ndarray


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
    """Unpacks lists sorted by bucket and start.  No bucket's counts are split.

    They are given again if too many rows ask for one bucket to take them at once; texts that
    stand together ask together, so few of them are answered twice by a bucket.
    """
    none = np.zeros(0, np.int64)
    held, size, most = [Entries(none, none, none, none)], 0, ENTRIES_AT_ONCE

    def joined() -> Entries:
        keys, n, asked, rows = map(np.concatenate, zip(*held))
        return Entries(*summed(keys, n), asked, rows)

    for last, start, n, _, gaps, numbers in (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
        keys, numbers = np.cumsum(_unpacked(gaps, n)), _unpacked(numbers, n)
        held.append(Entries(keys, numbers, none, none) if start < 0 else Entries(none, none, keys, numbers + start))
        size += n
        if size >= most:
            every = joined()
            here, asking = bucket(every.keys) == last, start >= 0
            open_ = Entries(every.keys[here], every.n[here], none, none)
            yield every if asking else Entries(every.keys[~here], every.n[~here], every.asked, every.rows)
            held, size = [open_], len(open_.keys)
            most = max(ENTRIES_AT_ONCE, 2 * size)
    yield joined()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of how often a partition has each token and each byte with its context."""
    held, size, words = [], 0, Counter()
    for batch in batches:
        every = batch.column("text").to_pylist()
        for first, end in _parts(every):
            texts = [tokens(t) for t in every[first:end]]
            for t in texts:
                words.update(t)
            held.append(np.unique(grams(texts)[0], return_counts=True))
            size += len(held[-1][0])
            if len(words) > 500_000:
                held.append(_word_counts(words))
                size += len(words)
                words.clear()
            if size > LISTED_AT_ONCE:
                held = [summed(*map(np.concatenate, zip(*held)))]
                size = len(held[0][0])
                if size > LISTED_AT_ONCE // 2:
                    yield lists(*held.pop())
                    size = 0
    held.append(_word_counts(words))
    yield lists(*summed(*map(np.concatenate, zip(*held))))


def _word_counts(words: Counter) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(map(word_key, words), np.int64, len(words)), np.fromiter(words.values(), np.int64, len(words))


def _sum_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entries in whole_buckets(batches):
        yield lists(entries.keys, entries.n)


def _log_rising(start: float, n: np.ndarray) -> np.ndarray:
    """Log of start * (start + 1) * ... with n factors: a table for small n, Stirling's series for others."""
    table_ = RISING[start]
    out = table_[np.minimum(n, len(table_) - 1)]
    large = np.flatnonzero(n >= len(table_))
    x = n[large] + start
    out[large] = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - math.lgamma(start)
    return out


RISING = {start: np.concatenate([[0.0], np.cumsum(np.log(np.arange(1 << 12) + start))]) for start in (0.5, 1.0)}


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of that many zeros and ones in any one order."""
    return _log_rising(0.5, zeros) + _log_rising(0.5, ones) - _log_rising(1.0, zeros + ones)


class Level(NamedTuple):
    """Decisions in contexts of one length, sorted by key: the decision, then the context's bytes, the nearest first."""

    keys: np.ndarray
    shorter: np.ndarray  # place of the same decision in the context without its farthest byte
    seen: np.ndarray
    estimate: np.ndarray  # the context's own probability of a one
    own: np.ndarray  # the share that this estimate keeps against longer contexts


def climb(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None, levels: int) -> tuple[list[Level], tuple]:
    """So many levels from the longest contexts on, and (keys, zeros, ones, longer) of the next one.

    ``longer`` is the log probability that the longer contexts give to what was seen; None if there are none.
    """
    out = []
    for _ in range(levels):
        mixed, own = log_kt(zeros, ones), np.ones(len(keys))
        if longer is not None:
            half = mixed - math.log(2)
            mixed = np.logaddexp(half, longer - math.log(2))
            own = np.exp(half - mixed)
        above = keys >> 8
        new = np.flatnonzero(np.diff(above, prepend=-1))
        shorter = np.repeat(np.arange(len(new)), np.diff(new, append=len(keys)))
        out.append(Level(keys, shorter, zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), own))
        keys = above[new]
        zeros, ones, longer = (np.add.reduceat(x, new) if len(new) else x for x in (zeros, ones, mixed))
    return out, (keys, zeros, ones, longer)


class Known(NamedTuple):
    """What contexts settle: the probability of a one if no longer one is known, else a part of it and the share left."""

    ones: np.ndarray
    settled: np.ndarray
    left: np.ndarray

    def descend(self, level: Level) -> Known:
        ones, settled, left = (x[level.shorter] for x in self)
        return Known(np.where(level.seen, settled + left * level.estimate, ones),
                     settled + left * level.own * level.estimate, left * (1 - level.own))


class ShortContexts:
    """The contexts of less than ``SHARED`` bytes, from what ``climb`` gives for the longest of them."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray):
        self.levels, known = [], Known(np.full(1, 0.5), np.zeros(1), np.ones(1))
        for level in reversed(climb(keys, zeros, ones, longer, SHARED)[0]):
            known = known.descend(level)
            self.levels.append((level.keys, known))

    def find(self, keys: np.ndarray) -> Known:
        out = Known(np.full(len(keys), 0.5), np.zeros(len(keys)), np.ones(len(keys)))
        for depth, (have, known) in enumerate(self.levels):
            if len(have):
                wanted = keys >> 8 * (SHARED - 1 - depth)
                at = np.minimum(np.searchsorted(have, wanted), len(have) - 1)
                own = have[at] == wanted
                for x, y in zip(out, known):
                    x[own] = y[at[own]]
        return out


def decisions(found: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[Level], tuple]]:
    """For each of a byte's eight decisions: the place of each byte in context in the longest level, its bit, and what ``climb`` gives."""
    context = (found >> 8).byteswap() >> 8 * (8 - DEPTH) & (1 << 8 * DEPTH) - 1
    for k in range(8):
        path = ((found & 255 | 256) >> 8 - k << 8 * DEPTH) + context
        one = found >> 7 - k & 1
        order = np.argsort(path)
        path = path[order]
        new = np.flatnonzero(np.diff(path, prepend=-1))
        place = np.empty(len(path), np.int64)
        place[order] = np.repeat(np.arange(len(new)), np.diff(new, append=len(path)))
        ones, every = (np.add.reduceat(x[order], new) if len(new) else x for x in (n * one, n))
        yield place, one, *climb(path[new], every - ones, ones, None, DEPTH - SHARED + 1)


def log2_bytes(found: np.ndarray, n: np.ndarray, short: ShortContexts) -> np.ndarray:
    """log2 of the probability of each distinct byte in context, given how often the training texts have it.

    All that they have behind the same ``SHARED`` bytes must be among them.
    """
    total = np.zeros(len(found))
    for place, one, levels, (keys, *_) in decisions(found, n):
        known = short.find(keys)
        for level in reversed(levels):
            known = known.descend(level)
        p = known.ones[place]
        total += np.log2(np.where(one, p, 1 - p))
    return total


def _short_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entries in whole_buckets(batches):
        for _, _, _, sums in decisions(entries.keys, entries.n):
            yield pa.record_batch(dict(zip(("key", "zeros", "ones", "longer"), sums)))


class Scores:
    """The log2 probabilities of bytes in context (key, bits), given from the rarest to the most frequent."""

    def __init__(self, keys: np.ndarray, bits: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.bits = keys[order], bits[order]
        self.slots, self.cached = Slots(), np.zeros(1 << SLOT_BITS)
        at, _ = self.slots.find(keys)
        self.slots.add(keys, at)  # the last, most frequent one gets the place
        mine = self.slots.keys[at] == keys
        self.cached[at[mine]] = bits[mine]

    def find(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(log2 probability or 0, whether it is known)."""
        at, known = self.slots.find(found)
        out = np.where(known, self.cached[at], 0.0)
        rest = np.nonzero(~known)[0]
        if len(rest) and len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, found[rest]), len(self.keys) - 1)
            own = self.keys[at] == found[rest]
            out[rest[own]], known[rest[own]] = self.bits[at[own]], True
        return out, known


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.float64(): "double", pa.bool_(): "boolean", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _filled(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """The columns in the order of the schema, and nulls for those that are missing."""
    size = len(next(iter(columns.values())))
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)


def _by_bucket(entries: DataFrame) -> DataFrame:
    return entries.repartition("bucket").sortWithinPartitions("bucket", "start")


def score(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, trained, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    Learns from the rows that satisfy ``trains``.  ``score`` is the log10 probability of the
    whole text under the context trees, ``base_score`` that under smoothed token frequencies.
    Null and empty texts consist of an end.  Tokens are counted by a 63-bit hash.  Frequent
    tokens and bytes in context are scored where they are read, the others asked for by a shuffle.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(trains, F.lit(True)).alias("trained"))
    counted = docs.where("trained").select("text").mapInArrow(_count, _ddl(LISTS))
    counts = stored_table(_by_bucket(counted).mapInArrow(_sum_lists, _ddl(LISTS)))
    of_words = F.col("bucket") >= BUCKETS
    sums = {r.words: r for r in counts.groupBy(of_words.alias("words")).agg(F.sum("total").alias("n"), F.sum("size").alias("distinct")).collect()}
    total, distinct = (sums[True].n, sums[True].distinct) if sums else (0, 0)
    least, least_word = max(1.0, RARE * (sums[False].n if sums else 0)), max(1.0, FREQUENT_WORD * total)
    short_sums = _by_bucket(counts.where(~of_words)).mapInArrow(_short_sums, "key long, zeros long, ones long, longer double")
    short_sums = short_sums.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "longer"))).toArrow().to_pandas().sort_values("key")
    short = ShortContexts(*(short_sums[c].to_numpy() for c in ("key", "zeros", "ones", "longer")))

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n, _, _ in whole_buckets(batches):
            word, value = keys < 0, np.log10(n + 0.5)
            value[~word] = log2_bytes(keys[~word], n[~word], short)
            often = n >= np.where(word, least_word, least)
            yield pa.record_batch({"key": keys[often], "n": n[often], "value": value[often]})

    common = _by_bucket(counts).mapInArrow(frequent, "key long, n long, value double").toArrow().to_pandas().sort_values(["n", "key"])
    word = common["key"] < 0
    scores = Scores(common.loc[~word, "key"].to_numpy(np.int64), common.loc[~word, "value"].to_numpy(float))
    often = common[word].sort_values("key")
    often_keys, often_logs = often["key"].to_numpy(np.int64), often["value"].to_numpy(float)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with what frequent tokens and bytes score, and lists of the others."""
        asked, size = [], 0

        def questions() -> pa.RecordBatch:
            keys, rows = map(np.concatenate, zip(*asked))
            order = np.argsort(keys)
            start = int(rows.min()) if len(rows) else 0
            asked.clear()
            return _filled(dict(zip(LISTS.names, lists(keys[order], rows[order] - start, start))), schema)

        for batch in batches:
            schema = pa.schema([batch.schema.field("id"), *SCORED, *LISTS])
            every = batch.column("text").to_pylist()
            for first, end in _parts(every):
                texts = [tokens(t) for t in every[first:end]]
                rows = batch.column("row").to_numpy()[first:end]
                found, sizes = grams(texts)
                each, scored = scores.find(found)
                asked.append((found[~scored], np.repeat(rows, sizes)[~scored]))
                own = [Counter(t) for t in texts]
                ns = np.fromiter((n for c in own for n in c.values()), np.int64)
                keys = np.fromiter((word_key(w) for c in own for w in c), np.int64, len(ns))
                of = np.repeat(np.arange(len(own)), [len(c) for c in own])
                at = np.minimum(np.searchsorted(often_keys, keys), max(0, len(often_keys) - 1))
                known = often_keys[at] == keys if len(often_keys) else np.zeros(len(keys), bool)
                asked.append((np.repeat(keys[~known], ns[~known]), np.repeat(rows[of[~known]], ns[~known])))
                part = batch.slice(first, end - first)
                yield _filled({"id": part.column("id"), "trained": part.column("trained"), "row": rows, "bucket": (rows % BUCKETS).astype(np.int32),
                               "n_tokens": [len(t) for t in texts], "n_known": np.bincount(of[known], ns[known], len(own)).astype(np.int64),
                               "logs": np.bincount(of[known], ns[known] * often_logs[at[known]], len(own)),
                               "bits": np.add.reduceat(each, np.cumsum(sizes) - sizes), "n_bytes": sizes}, schema)
                size += len(asked[-1][0]) + len(asked[-2][0])
                if size > LISTED_AT_ONCE:
                    yield questions()
                    size = 0
        if asked:
            yield questions()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows as they are, and for each what the tokens and bytes it asked for add to it."""
        rows, schema = [], None

        def entries() -> Iterator[pa.RecordBatch]:
            nonlocal schema
            for batch in batches:
                listed = pc.is_valid(batch.column("keys"))
                rows.append(batch.filter(pc.invert(listed)).select(["id", *SCORED.names]))
                schema = rows[-1].schema
                if pc.any(listed).as_py():
                    yield batch.filter(listed).select(LISTS.names)

        for keys, n, asked, by in whole_buckets(entries()):
            yield from rows
            rows.clear()
            if len(asked):
                keys, n = summed(np.concatenate([keys, asked]), np.concatenate([n, np.zeros(len(asked), np.int64)]))
                word = keys < 0
                bits, logs = np.zeros(len(keys)), np.where(word, np.log10(n + 0.5), 0.0)
                bits[~word] = log2_bytes(keys[~word], n[~word], short)
                at = np.searchsorted(keys, asked)
                row, of = np.unique(by, return_inverse=True)
                yield _filled({"row": row, "n_known": np.bincount(of, (word & (n > 0))[at]).astype(np.int64),
                               "logs": np.bincount(of, logs[at]), "bits": np.bincount(of, bits[at])}, schema)

    kind = docs.schema["id"].dataType.simpleString()
    scored = f"id {kind}, {_ddl(SCORED)}"
    asking = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(read, f"{scored}, {_ddl(LISTS)}")
    rows = _by_bucket(asking.unionByName(counts, allowMissingColumns=True)).mapInArrow(answer, scored).groupBy("row").agg(
        F.first("id", ignorenulls=True).alias("id"), F.max("trained").alias("trained"),
        *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "logs", "bits", "n_bytes")))
    return rows.select(
        F.col("id").alias(id_col), "trained", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * math.log10(total + 0.5 * (distinct + 1))).alias("base_score"),
        (F.col("bits") * math.log10(2)).alias("score"), (-F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"))


def context_tree_query(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by models learnt from four fifths of them."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    scored = score(table(spark, folder, "documents"), part != 1)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
