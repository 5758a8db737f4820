"""Packing of tokenised documents into sequences, improved by swaps.

Documents longer than a sequence are cut into full pieces.  What remains is dealt to
packers of about ``PIECES_PER_PACKER`` pieces.  A packer places the longest pieces first,
each where it leaves the least room, and then searches among the underfull sequences:
it moves a piece, or exchanges one for one or two for one, whenever that fills the fuller
of two sequences further.  The sum of squared fills rises with each step, so the search
ends, and sequences run empty on the way.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_right, insort
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatally.llm.common import stored, table

SEQUENCE_TOKENS = 2048
END_ID = 0
PIECES_PER_PACKER = 50_000
CACHED_WORDS = 1_000_000
PUNCTUATION = ".,;:!?%&*$#"
LAST_LATIN = "\u017f"
PIECES = "piece int, start long, length long, ids_crc32 long"


class Known(dict):
    """Words and their ids; a word that is asked for the first time is encoded."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.encode(word)
        return found


class WordEncoder:
    """Token ids of texts as little-endian 32-bit numbers.

    For tokenizers that ignore case and never join characters across white space, or
    letters with punctuation.  Each word between blanks or line ends is encoded once and
    remembered until there are ``CACHED_WORDS`` of them; Latin words are looked up by their
    lower-case letters and the punctuation behind them.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = Tokenizer.from_str(definition)  # for words that are already normal
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known = Known(self._word)

    def encode(self, text: str) -> bytes:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" ")))

    def _word(self, word: str) -> bytes:
        core = word.rstrip(PUNCTUATION)
        lower, tail = core.lower(), word[len(core):]
        if not lower.isalpha() or max(lower) > LAST_LATIN:
            return _bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if lower not in self.known:
            self.known[lower] = _bytes(self.letters.encode(lower, add_special_tokens=False).ids)
        if tail and tail not in self.known:
            self.known[tail] = _bytes(self.tokenizer.encode(tail, add_special_tokens=False).ids)
        return self.known[lower] + (self.known[tail] if tail else b"")


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer, kept with its words between the tasks of a worker."""
    return WordEncoder(definition)


def _bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def cut(ids: bytes, size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, crc32 of the ids) of each piece of a document."""
    step = 4 * size
    return [(i // step, i // 4, len(part := ids[i:i + step]) // 4, zlib.crc32(part)) for i in range(0, len(ids), step)]


def pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
           size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document: id, piece, start, length, ids_crc32.  A null text is empty and has just the end id."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(definition)
        for b in batches:
            rows = [(i, *p) for i, text in enumerate(b["text"]) for p in cut(encoder.encode(text) + end, size)]
            out = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids_crc32"])
            out.insert(0, "id", b["id"].to_numpy()[out.pop("row")])
            yield out

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(encode, f"id {kind}, {PIECES}").withColumnRenamed("id", id_col)


class Bins:
    """Sequences under construction: the lengths and pieces in each, and which have how much room."""

    def __init__(self, size: int):
        self.size, self.items, self.room = size, [], []
        self.with_room: list[list[int]] = [[] for _ in range(size + 1)]
        self.mask = 0  # bit r: some sequence has room r

    def place(self, length: int, piece: int) -> None:
        """Into the sequence that it leaves the least room in, or a new one."""
        fits = self.mask >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            b = self.with_room[room].pop()
            if not self.with_room[room]:
                self.mask ^= 1 << room
        else:
            b, room = len(self.items), self.size
            self.items.append([])
            self.room.append(room)
        self.items[b].append((length, piece))
        self.room[b] = room - length
        self.with_room[room - length].append(b)
        self.mask |= 1 << room - length


def improve(bins: Bins) -> bool:
    """One pass over the underfull sequences, fullest first, filling each from the others; tells if anything moved."""
    moved = False
    under = sorted((b for b, r in enumerate(bins.room) if r), key=lambda b: bins.room[b])
    stock = sorted((length, piece, b) for b in under for length, piece in bins.items[b])
    for b in under:
        if not bins.items[b]:
            continue
        for item in bins.items[b]:
            stock.pop(bisect_right(stock, (*item, b)) - 1)
        while bins.room[b] and (step := _best_step(bins, b, stock)):
            out, into = step
            moved = True
            for length, piece, giver in into:
                stock.pop(bisect_right(stock, (length, piece, giver)) - 1)
                bins.items[giver].remove((length, piece))
                bins.items[b].append((length, piece))
                bins.room[giver] += length
                bins.room[b] -= length
            if out:
                giver = into[0][2]
                bins.items[b].remove(out)
                bins.items[giver].append(out)
                bins.room[b] += out[0]
                bins.room[giver] -= out[0]
                insort(stock, (*out, giver))
    return moved


def _best_step(bins: Bins, b: int, stock: list[tuple[int, int, int]]) -> tuple | None:
    """The exchange that fills sequence ``b`` most: (piece that leaves or None, pieces that come from one other)."""
    room, best, gain = bins.room[b], None, 0
    for out in [None, *{length: (length, piece) for length, piece in bins.items[b]}.values()]:
        space = room + (out[0] if out else 0)
        at = bisect_right(stock, (space, float("inf"), 0)) - 1
        if at < 0:
            continue
        one = stock[at]
        if one[0] - (space - room) > gain:
            best, gain = (out, [one]), one[0] - (space - room)
        if gain == room:
            break
        if out:  # the longest piece that leaves place for another of the same sequence
            others = sorted(x for x in bins.items[one[2]] if x != one[:2])
            second = bisect_right(others, (space - one[0], float("inf"))) - 1
            if second >= 0 and one[0] + others[second][0] - out[0] > gain:
                best, gain = (out, [one, (*others[second], one[2])]), one[0] + others[second][0] - out[0]
    return best


def pack(lengths: Iterable[int], size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; no piece is longer than ``size``."""
    lengths = np.asarray(lengths, np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = np.nonzero(lengths == size)[0]
    sequence[full] = np.arange(len(full))
    bins = Bins(size)
    for i in np.argsort(-lengths, kind="stable")[len(full):].tolist():
        bins.place(int(lengths[i]), i)
    while improve(bins):  # every exchange raises the sum of squared fills, so this ends
        pass
    for number, items in enumerate((x for x in bins.items if x), len(full)):
        at = 0
        for length, i in items:
            sequence[i], offset[i] = number, at
            at += length
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id, offset.

    Pieces lie in their sequence without gaps, from offset 0.  Repeated rows are packed
    as often as they occur; an empty table gives no sequence.
    """
    cuts = stored(pieces(docs, tokenizer_file, id_col, text_col, size, end_id))
    packers = max(1, round(cuts.count() / PIECES_PER_PACKER))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if held:
            out = pd.concat(held, ignore_index=True)
            sequence, offset = pack(out["length"], size)
            yield out.assign(sequence_id=sequence + (TaskContext.get().partitionId() << 40), offset=offset)

    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, {PIECES}, sequence_id long, offset long"
    return cuts.repartition(packers).mapInPandas(place, schema)


def packing_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
