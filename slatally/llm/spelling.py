"""Spelling variants: groups each word with the more frequent words that one edit away.

Two words one edit apart have nearly the same letters: sorted into groups of letters, one
word has at most one letter too many in one group and one too few in another.  A trie of
letter-group counts finds such words: its levels are the groups, and a depth-first search
follows equal counts, spending one surplus and one deficit on the way.  The words at the
leaves are then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatally.llm.common import ascii_lower, stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
LETTER_GROUPS = 16
CELL_WORDS = 30_000  # most words whose trie is built in one task
SEARCHED = 100_000  # words searched together
COMPARED = 200_000  # pairs compared together


class Spelled:
    """Words as numbers: lengths, letter-group counts, and letters from the front and from the back."""

    def __init__(self, words: list[str]):
        self.length = np.array([len(w) for w in words], np.int64)
        self.codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.row = np.repeat(np.arange(len(words)), self.length)
        self.at = np.arange(len(self.codes)) - np.repeat(np.cumsum(self.length) - self.length, self.length)
        places = self.row * LETTER_GROUPS + self.codes % LETTER_GROUPS
        self.counts = np.bincount(places, minlength=len(words) * LETTER_GROUPS).reshape(-1, LETTER_GROUPS)

    def letters(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        front, back = np.zeros((2, len(self.length), width), np.min_scalar_type(self.codes.max(initial=0)))
        front[self.row, self.at] = self.codes
        back[self.row, self.length[self.row] - 1 - self.at] = self.codes
        return front, back


class CountTrie:
    """Words arranged by the counts of one letter group after another.

    A level holds its nodes as sorted keys made of the parent node and the count.
    """

    def __init__(self, counts: np.ndarray):
        self.base = int(counts.max(initial=0)) + 3
        self.levels, node = [], np.zeros(len(counts), np.int64)
        for group in counts.T:
            keys, node = np.unique(node * self.base + group + 1, return_inverse=True)
            self.levels.append(keys)
        self.words = np.argsort(node, kind="stable")
        self.starts = np.searchsorted(node[self.words], np.arange(len(self.levels[-1]) + 1))

    def search(self, counts: np.ndarray, surplus: int, deficit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(rows of ``counts``, leaves) whose counts differ by at most that surplus and deficit, found depth first.

        All rows that spent their budget at the same levels descend together.
        """
        clipped = np.minimum(counts, self.base - 2)  # no word here has that many letters of a group
        stack = [(0, np.arange(len(counts)), np.zeros(len(counts), np.int64), surplus, deficit)]
        while stack:
            level, who, node, more, less = stack.pop()
            if level == len(self.levels):
                yield who, node
                continue
            keys = self.levels[level]
            for step in [0] + [1] * (more > 0) + [-1] * (less > 0):
                wanted = node * self.base + clipped[who, level] + 1 + step
                child = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                there = keys[child] == wanted
                if there.any():
                    stack.append((level + 1, who[there], child[there], more - (step == 1), less - (step == -1)))


def one_edit_apart(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> np.ndarray:
    """True where two words differ by one inserted, deleted or replaced letter; rows are (length, front, back)."""
    (length, front, back), (other, other_front, other_back) = a, b
    differ = front != other_front
    same_start, same_end = differ.argmax(axis=1), (back != other_back).argmax(axis=1)
    longer = np.maximum(length, other)
    return differ.any(axis=1) & (abs(length - other) <= 1) & (same_start + same_end >= longer - 1)


def _keys(letters: np.ndarray) -> np.ndarray:
    """One number per row; equal rows get equal ones."""
    factors = np.random.default_rng(0).integers(1, 2 ** 63, letters.shape[1], dtype=np.uint64) | np.uint64(1)
    return (letters * factors).sum(axis=1, dtype=np.uint64)


def cell_moves(depth: int) -> np.ndarray:
    """How the counts of the first ``depth`` groups and of all the rest can change by one edit."""
    units = np.vstack([np.zeros(depth + 1, int), np.eye(depth + 1, dtype=int)])
    return np.unique((units[:, None] - units[None]).reshape(-1, depth + 1), axis=0)


def _slots(counts: np.ndarray, depth: int) -> np.ndarray:
    return np.column_stack([counts[:, :depth], counts[:, depth:].sum(axis=1)])


def _near_in_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word that visits a cell of the trie: how many near words it finds there, and the most frequent."""
    here = rows[rows["home"]].sort_values(["n", "word"], ascending=[False, True])
    near, best = np.zeros(len(rows), np.int64), np.full(len(rows), len(here))
    if len(here):
        have, want = Spelled(here["word"].tolist()), Spelled(rows["word"].tolist())
        width = int(max(have.length.max(), want.length.max())) + 1
        trie, (front, back), (asked_front, asked_back) = CountTrie(have.counts), have.letters(width), want.letters(width)
        compared = max(1, COMPARED * 16 // width)
        longer = have.length[0] - want.length  # all words of a cell have one length
        for difference, surplus, deficit in (0, 1, 1), (1, 1, 0), (-1, 0, 1):
            asking = np.flatnonzero(longer == difference)
            # one edit leaves at least one half of the word as it is
            half = (have.length[0] + (difference < 0)) // 2
            start, end, asked_start, asked_end = (_keys(letters[:, :half]) for letters in (front, back, asked_front, asked_back))
            for some in np.array_split(asking, len(asking) // SEARCHED + 1):
                for who, leaf in trie.search(want.counts[some], surplus, deficit):
                    sizes = trie.starts[leaf + 1] - trie.starts[leaf]
                    ends = np.cumsum(sizes)
                    for first in range(0, int(ends[-1]) if len(ends) else 0, compared):
                        pair = np.arange(first, min(first + compared, ends[-1]))
                        which = np.searchsorted(ends, pair, side="right")
                        q = some[who[which]]
                        t = trie.words[trie.starts[leaf[which]] + pair - ends[which] + sizes[which]]
                        likely = (asked_start[q] == start[t]) | (asked_end[q] == end[t])
                        q, t = q[likely], t[likely]
                        hit = one_edit_apart((want.length[q], asked_front[q], asked_back[q]), (have.length[t], front[t], back[t]))
                        np.add.at(near, q[hit], 1)
                        np.minimum.at(best, q[hit], t[hit])
    keep = rows["home"].to_numpy() | (near > 0)
    found = here.reset_index(drop=True).reindex(best[keep])
    return pd.DataFrame({"word": rows["word"].to_numpy()[keep], "n": rows["n"].to_numpy()[keep], "near": near[keep],
                         "form": found["word"].to_numpy(), "form_n": found["n"].astype("Int64").to_numpy()})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, n_near, form, form_n``: per distinct word its near words and the most frequent of them.

    The upper levels of the trie spread the words over cells, as many levels as it takes until
    each cell fits a task.  A word visits the few cells that one edit can lead to.
    """
    def cells(depth: int, moves: np.ndarray):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                slots = _slots(Spelled(b["word"].tolist()).counts, depth)
                for move in moves:
                    to = slots + move
                    fits = (to >= 0).all(axis=1)
                    yield pd.DataFrame({"cell": [c.tobytes() for c in to[fits]], "home": not move.any(), "word": b["word"][fits], "n": b["n"][fits]})
        return words.mapInPandas(run, "cell binary, home boolean, word string, n long")

    depth = 0
    while depth < LETTER_GROUPS:
        largest = cells(depth, np.zeros((1, depth + 1), int)).groupBy("cell").count().agg(F.max("count")).first()[0]
        if (largest or 0) <= CELL_WORDS:
            break
        depth += 1
    found = cells(depth, cell_moves(depth)).groupBy("cell").applyInPandas(
        _near_in_cell, "word string, n long, near long, form string, form_n long")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form"))).alias("best")
    return found.groupBy("word", "n").agg(F.sum("near").alias("n_near"), best).select(
        "word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: the end of the chain of forms that starts at the word, or the word itself.

    Every round doubles the steps that are followed.  As a form is at least twice as
    frequent as its word, a chain has at most 62 steps and six rounds end it.
    """
    links = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        longer = stored(links.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")))
        links = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for a table of distinct words and their counts ``n``.

    Words are near if one inserted, deleted or replaced code point turns one into the other.
    A word's form is its most frequent near word (ties: the first in code-point order) if that
    is at least twice as frequent, else null; ``root`` follows forms to the last.  Words
    repeated with one count are one word; null and empty words are left out.
    """
    words = words.select("word", F.col("n").cast("long").alias("n")).where("word <> '' AND n IS NOT NULL").distinct()
    near = near_words(words)
    clear = F.col("form_n") >= 2 * F.col("n")
    forms = stored(near.select("word", "n", "n_near", F.when(clear, F.col("form")).alias("form"), F.when(clear, F.col("form_n")).alias("form_n")))
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of letters in the texts, A-Z in lower case; null texts have none."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("word"))


def word_counts(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: how often each word occurs, without short and rare ones."""
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return stored(counted.where(F.col("n") >= min_count))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The :func:`variants` among the words of all texts (columns ``doc_id`` and ``text``)."""
    return variants(word_counts(letter_runs(docs)))
