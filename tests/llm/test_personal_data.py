"""Personal data: patterns against plain regular expressions, and the network on held-out texts.  All data is made up."""

import random
import re

import numpy as np
import pytest

from slatally.llm.personal_data import altered, emails, luhn, network_spans, pattern_spans, train, windows, with_spans

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def card(rng):
    digits = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(digits + c for c in "0123456789" if luhn(digits + c))


def made_up(n, seed):
    """Texts with one invented item of personal data each, and some with harmless numbers."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abdefiklmnorstu") for _ in range(rng.randint(2, 9)))
    for _ in range(n):
        item = rng.choice([f"{word()}.{word()}@{word()}.example.com", ".".join(str(rng.randint(1, 255)) for _ in range(4)), card(rng),
                           f"+1 ({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}", f"page {rng.randint(1, 400)}"])
        before, after = ([word() for _ in range(rng.randint(3, 40))] for _ in range(2))
        yield " ".join([*before, item, *after])


@pytest.fixture(scope="module")
def tagger():
    return train([(t, pattern_spans(t)) for t in made_up(700, 1)])


def test_patterns():
    text = "é a.b@c.example, 10.0.0.1 and 300.1.1.1 or 1.2.3.4.5; 4111 1111-1111 1111, 4111111111111112 +1 (202) 555-0100 +12"
    assert pattern_spans(text) == [("email", 2, 15), ("ip", 17, 25), ("ip", 43, 50), ("card", 54, 73), ("phone", 92, 109)]
    assert pattern_spans("") == []


def test_emails_equal_the_regular_expression():
    rng = random.Random(4)
    for text in ["a@b@c.d@e.f", "@x.y", "a@b..c", "x@y.z@w.v", "a" * 300 + "@b.c", "..@a.b,q@c.d-"] + [
            "".join(rng.choice("ab.@- %é") for _ in range(40)) for _ in range(3000)]:
        assert list(emails(text)) == [("email", m.start(), m.end()) for m in EMAIL.finditer(text)]


def test_network_finds_held_out_items_and_leaves_clean_text_alone(tagger):
    texts = list(made_up(300, 2))
    found = network_spans(texts, [[] for _ in texts], tagger)
    labels = [pattern_spans(t) for t in texts]
    assert sum(f == s for f, s in zip(found, labels) if s) >= 0.6 * sum(map(bool, labels))
    assert not any(f for f, s in zip(found, labels) if not s)


def test_network_adds_what_patterns_miss(tagger):
    rng = np.random.default_rng(1)
    changed = [altered(t, pattern_spans(t), rng) for t in made_up(300, 3)]
    missed = [(t, s) for t, s in changed if s and not pattern_spans(t)]
    found = network_spans([t for t, _ in missed], [[] for _ in missed], tagger)
    assert sum(bool(f) and f[0][0] == s[0][0] for f, (_, s) in zip(found, missed)) >= 0.3 * len(missed)


def test_windows_cover_every_digit():
    text = "x" * 500 + "1" + "y" * 31 + "@" + "z" * 300 + "7"
    starts, codes = windows(text)
    assert codes.shape == (len(starts), 64)
    for at in (500, 532, 833):
        assert ((starts <= at) & (at < starts + 64)).sum() == 2


def test_table(spark, tagger):
    rows = [(1, None, "a"), (1, "", "b"), (2, "mail a@b.example", "c"), (2, "mail a@b.example", "c"), (None, "long " * 50_000 + "10.0.0.1", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    got = [[(s.kind, s.start, s.end, s.matched) for s in r.spans] for r in with_spans(docs, tagger).collect()]
    assert got == [[], [], [("email", 5, 16, True)], [("email", 5, 16, True)], [("ip", 250_000, 250_008, True)]]
    assert with_spans(docs.limit(0), tagger).count() == 0


def test_long_numbers_are_read_once():
    """A megabyte of digits, made up; starting anew at every digit would take hours."""
    assert pattern_spans("1" * 1_000_000) == []
    assert pattern_spans("9" * 1_000_000 + ".1.2.3 and 1.2.3.4.5.6.7.8") == [("ip", 1_000_011, 1_000_018), ("ip", 1_000_019, 1_000_026)]
