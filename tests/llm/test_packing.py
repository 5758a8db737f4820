"""Packing: token ids against the tokenizer itself, gapless sequences, and few of them."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from slatally.llm.packing import Bins, WordEncoder, cut, improve, pack, pack_documents

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no folder of tokenizers")
TEXTS = ["", "The cat, sat... on THE mat!?", "it's don't we'll", "Überraschung großer Straße.\nétait-ce", "a\tb\r\nc d　e", "ΑΣ Σ x́ 12,5% #tag",
         "<|endoftext|> and<|startoftext|>", "é café İstanbul ſ", "\x1cfile\x85next"]


@needs_tokenizer
def test_word_encoder_equals_the_tokenizer():
    with open(FILE, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    plain = Tokenizer.from_file(FILE)
    for text in TEXTS + TEXTS:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_cut():
    ids = np.arange(5, dtype="<u4").tobytes()
    assert cut(ids, 2) == [(0, 0, 2, zlib.crc32(ids[:8])), (1, 2, 2, zlib.crc32(ids[8:16])), (2, 4, 1, zlib.crc32(ids[16:]))]


def check(lengths, size):
    sequence, offset = pack(lengths, size)
    order = np.lexsort((offset, sequence))
    at = {}
    for i in order:
        assert offset[i] == at.get(sequence[i], 0)
        at[sequence[i]] = offset[i] + lengths[i]
    assert not at or max(at.values()) <= size
    return len(at)


def test_pack_is_gapless_and_tight():
    rng = np.random.default_rng(5)
    assert check([], 10) == 0 and check([10, 10], 10) == 2 and check([10, 5, 5, 1], 10) == 3
    lengths = rng.integers(1, 300, 4000)
    assert check(lengths, 2048) == -(-lengths.sum() // 2048)


def test_swaps_save_sequences_that_best_fit_leaves():
    rng = np.random.default_rng(2)
    lengths = rng.integers(400, 1400, 3000)
    bins = Bins(2048)
    for i in np.argsort(-lengths, kind="stable").tolist():
        bins.place(int(lengths[i]), i)
    before, squares = len(bins.items), sum((2048 - r) ** 2 for r in bins.room)
    improve(bins)
    assert sum((2048 - r) ** 2 for r in bins.room) > squares
    assert sum(bool(x) for x in bins.items) < before
    assert sorted(i for x in bins.items for _, i in x) == list(range(3000))


@needs_tokenizer
def test_documents(spark):
    rows = [(1, None, "a"), (2, "", "b"), (2, "", "b"), (None, "some words here", "c"), (4, "word " * 5000, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    got = pack_documents(docs, FILE).toPandas()
    assert sorted(got["length"]) == [1, 1, 1, 4, 905, 2048, 2048]
    assert got["sequence_id"].nunique() == 3
    assert pack_documents(docs.limit(0), FILE).count() == 0


def test_search_goes_on_until_nothing_moves():
    """Pieces of about half a sequence, where one pass is not enough."""
    rng = np.random.default_rng(0)
    lengths = np.sort(rng.integers(1, 2048, 4000) * 8 // 9 + 1)[::-1].tolist()
    bins = Bins(2048)
    for i, length in enumerate(lengths):
        bins.place(length, i)
    passes = 0
    while improve(bins):
        passes += 1
    assert passes > 1 and not improve(bins)
    assert check(lengths, 2048) == sum(map(bool, bins.items))
