"""Personal data in texts: exact patterns, and a character-level bidirectional LSTM with CRF transitions.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers in their
usual forms.  The network learns from such labelled spans, and from the same spans in
altered notation, to find what is written differently.  It reads overlapping windows around
every digit and @ sign (none of the four kinds can do without one); its spans are accepted
where all windows together are sure, the digits add up and no pattern has matched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatally.llm.common import table

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")  # not from within a number: long ones are read once
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")

WINDOW = 64
STEP = 32
HIDDEN = 24
MAX_TRAINING_TEXTS = 2_000
TRAINING_WINDOWS = 1_500
TRAINING_STEPS = 250
SURE = 0.98
GROUP_WINDOWS = 4_096
SYMBOLS = 48

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """True if the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def valid(kind: str, found: str) -> bool:
    if kind == "ip":
        parts = found.split(".")
        return len(parts) == 4 and all(p.isdigit() and int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in parts)
    if kind == "card":
        return 16 <= len(_digits(found)) <= 19 and luhn(_digits(found))
    return kind == "email" or 8 <= len(_digits(found)) <= 15


def emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their @ signs: what stands before one can only begin after the last address."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end:  # look back in steps, so that a long word is read once
            low = max(end, start - 64)
            found = LOCAL.search(text, low, start)
            start = found.start()
            if start > low:
                break
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        else:
            end = max(end, at)
        at = text.find("@", max(end, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all pattern matches, by kind and start, in code points."""
    if not MARK.search(text):
        return []
    found = list(emails(text))
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return found


def symbols(text: str) -> np.ndarray:
    """Character classes: digits and common signs alone, letters by case and place in the alphabet, the rest together."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return TABLE[np.minimum(codes, 128)]


SIGNS = "@.+-_() \n:,;/%*#"
TABLE = np.full(129, 1, np.int64)
TABLE[[ord(c) for c in "0123456789"]] = 2
for _i, _c in enumerate(SIGNS):
    TABLE[ord(_c)] = 3 + _i
for _i in range(26):
    TABLE[ord("a") + _i] = 20 + _i
    TABLE[ord("A") + _i] = 46
PAD = 47


class Tagger:
    """Bidirectional LSTM over character classes with a linear-chain CRF over tags (0: none, then the kinds)."""

    def __init__(self, seed: int = 5):
        rng, tags = np.random.default_rng(seed), len(KINDS) + 1

        def start(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.2, shape)

        self.p = {"xf": start(SYMBOLS, 4 * HIDDEN), "hf": start(HIDDEN, 4 * HIDDEN), "xb": start(SYMBOLS, 4 * HIDDEN),
                  "hb": start(HIDDEN, 4 * HIDDEN), "out": start(2 * HIDDEN, tags), "bias": np.zeros(tags), "move": start(tags, tags)}

    @staticmethod
    def _lstm(x: np.ndarray, wx: np.ndarray, wh: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (time, batch, hidden) and what the way back needs; gates in the order in, forget, out, new."""
        h = c = np.zeros((x.shape[1], HIDDEN), wx.dtype)
        states, kept = np.empty((*x.shape, HIDDEN), wx.dtype), []
        for t, now in enumerate(x):
            z = wx[now] + h @ wh
            z[:, HIDDEN:2 * HIDDEN] += 1
            gates = 1 / (1 + np.exp(-z[:, :3 * HIDDEN]))
            new = np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            before, c = c, f * c + i * new
            squashed = np.tanh(c)
            kept.append((h, before, i, f, o, new, squashed))
            states[t] = h = o * squashed
        return states, kept

    @staticmethod
    def _lstm_back(x: np.ndarray, grad: np.ndarray, kept: list, wh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dx, dwh = np.zeros((SYMBOLS, 4 * HIDDEN)), np.zeros_like(wh)
        dh = dc = np.zeros((x.shape[1], HIDDEN))
        for t in range(len(x) - 1, -1, -1):
            h, before, i, f, o, new, squashed = kept[t]
            dh = dh + grad[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.hstack([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)])
            np.add.at(dx, x[t], dz)
            dwh += h.T @ dz
            dh, dc = dz @ wh.T, dc * f
        return dx, dwh

    def _emit(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, kept_f = self._lstm(x, self.p["xf"], self.p["hf"])
        back, kept_b = self._lstm(x[::-1], self.p["xb"], self.p["hb"])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return states @ self.p["out"] + self.p["bias"], states, kept_f, kept_b

    def _chain(self, emit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Marginals of tags and of tag pairs, by the forward-backward algorithm with scaling."""
        weight, move = np.exp(emit - emit.max(axis=2, keepdims=True)), np.exp(self.p["move"])
        ahead, back = np.empty_like(weight), np.ones_like(weight)
        ahead[0] = weight[0] / weight[0].sum(axis=1, keepdims=True)
        for t in range(1, len(emit)):
            a = ahead[t - 1] @ move * weight[t]
            ahead[t] = a / a.sum(axis=1, keepdims=True)
            s = len(emit) - 1 - t
            b = (weight[s + 1] * back[s + 1]) @ move.T
            back[s] = b / b.sum(axis=1, keepdims=True)
        tags = ahead * back
        tags /= tags.sum(axis=2, keepdims=True)
        pairs = ahead[:-1, :, :, None] * move * (weight[1:] * back[1:])[:, :, None]
        return tags, pairs / pairs.sum(axis=(2, 3), keepdims=True), move

    def marginals(self, x: np.ndarray) -> np.ndarray:
        """Probability of each tag: (window, place, tag) for windows of symbols."""
        return self._chain(self._emit(x.T)[0])[0].transpose(1, 0, 2)

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = TRAINING_STEPS, batch: int = 64, rate: float = 0.01, seed: int = 7) -> None:
        """Maximum likelihood of the tag sequences ``y`` by Adam on random batches."""
        rng, tags = np.random.default_rng(seed), np.eye(len(KINDS) + 1)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            some = rng.integers(0, len(x), batch)
            xs, ys = x[some].T, tags[y[some].T]
            emit, states, kept_f, kept_b = self._emit(xs)
            found, pairs, _ = self._chain(emit)
            wrong = (found - ys) / batch
            ds = wrong @ self.p["out"].T
            grad = {"out": np.tensordot(states, wrong, ((0, 1), (0, 1))), "bias": wrong.sum(axis=(0, 1)),
                    "move": (pairs.sum(axis=(0, 1)) - np.tensordot(ys[:-1], ys[1:], ((0, 1), (0, 1)))) / batch}
            grad["xf"], grad["hf"] = self._lstm_back(xs, ds[:, :, :HIDDEN], kept_f, self.p["hf"])
            grad["xb"], grad["hb"] = self._lstm_back(xs[::-1], ds[::-1, :, HIDDEN:], kept_b, self.p["hb"])
            size = np.sqrt(sum((g**2).sum() for g in grad.values()))
            for k, g in grad.items():
                g = g * min(1, 5 / max(size, 1e-9))
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                self.p[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(starts, symbols) of the overlapping windows that hold a digit or @; starts are multiples of ``STEP``."""
    codes = symbols(text)
    marks = np.nonzero((codes == 2) | (codes == 3))[0] // STEP
    starts = np.unique(np.concatenate([marks, marks - 1])) * STEP
    padded = np.concatenate([np.full(STEP, PAD), codes, np.full(WINDOW, PAD)])
    return starts, padded[starts[:, None] + STEP + np.arange(WINDOW)]


def network_spans(texts: list[str], known: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """What the network adds to the ``known`` spans of each text.

    The tag probabilities of all windows over a place are averaged, those near a window's
    middle counting most; runs of one kind become spans.
    """
    out: list[list[Span]] = [[] for _ in texts]
    group, held = [], 0
    for n, text in enumerate(texts):
        if MARK.search(text):
            group.append((n, *windows(text)))
            held += len(group[-1][1])
        if group and (held >= GROUP_WINDOWS or n == len(texts) - 1):
            _add_group(texts, known, tagger, group, out)
            group, held = [], 0
    if group:
        _add_group(texts, known, tagger, group, out)
    return out


def _add_group(texts: list[str], known: list[list[Span]], tagger: Tagger, group: list, out: list[list[Span]]) -> None:
    """Decodes the windows of several texts together, their places told apart by an offset for each text."""
    offsets = np.cumsum([0, *(int(starts[-1]) + 2 * WINDOW for _, starts, _ in group)])
    starts = np.concatenate([s + o for (_, s, _), o in zip(group, offsets)])
    codes, spread = np.concatenate([x for _, _, x in group]), np.arange(WINDOW)
    places = np.unique((starts[:, None] + spread).ravel())
    weight, sums = np.minimum(spread + 1, WINDOW - spread)[:, None].astype(float), np.zeros((len(places), len(KINDS) + 1))
    for low in range(0, len(codes), 512):
        at = np.searchsorted(places, starts[low:low + 512, None] + spread)
        np.add.at(sums, at, tagger.marginals(codes[low:low + 512]) * weight)
    share = sums / sums.sum(axis=1, keepdims=True)
    tags = np.where(share.max(axis=1) >= 0.5, share.argmax(axis=1), 0)
    cuts = np.nonzero(np.diff(tags) | (np.diff(places) > 1))[0] + 1
    for a, b in zip(np.r_[0, cuts].tolist(), np.r_[cuts, len(tags)].tolist()):
        if tags[a] and share[a:b, tags[a]].mean() >= SURE:
            i = int(np.searchsorted(offsets, places[a] + STEP, side="right")) - 1
            n, start = group[i][0], int(places[a] - offsets[i])
            span = _trimmed(texts[n], KINDS[tags[a] - 1], start, start + b - a)
            if span and not any(s < span[2] and span[1] < e for _, s, e in known[n] + out[n]):
                out[n].append(span)


def _trimmed(text: str, kind: str, start: int, end: int) -> Span | None:
    """The span without blanks and stops at its ends, if it can be of its kind at all."""
    start, end = max(start, 0), min(end, len(text))
    found = text[start:end]
    start += len(found) - len(found.lstrip(" .,;:\n"))
    found = found.strip(" .,;:\n")
    alone = not re.match(r"\w", text[start + len(found):start + len(found) + 1]) and not re.search(r"\w\Z", text[max(0, start - 1):start])
    numbers = re.findall(r"[0-9]+", found)
    fits = {"email": "@" in found and "." in found.partition("@")[2], "ip": len(numbers) == 4 and all(len(x) <= 3 and int(x) <= 255 for x in numbers),
            "card": 16 <= len(_digits(found)) <= 19 and luhn(_digits(found)), "phone": 9 <= len(_digits(found)) <= 15}
    return (kind, start, start + len(found)) if found and alone and fits[kind] else None


def altered(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """The text with its labelled spans in other notation: no plus sign, other separators, blanks around the @."""
    out, moved, at = [], [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start < at:
            continue
        found = text[start:end]
        if kind == "phone":
            found = rng.choice(["00" + found[1:], found[1:], found.replace(" ", "/"), found.replace("-", ".")])
        elif kind == "card":
            found = rng.choice([".", "/", "_"]).join(re.findall("[0-9]{1,4}", _digits(found)))
        elif kind == "email":
            found = found.replace("@", rng.choice([" @ ", "@ ", " @"]))
        elif kind == "ip":
            found = found.replace(".", rng.choice([" . ", "-", ":"]))
        out += [text[at:start], str(found)]
        begin = sum(map(len, out[:-1]))
        moved.append((kind, begin, begin + len(found)))
        at = end
    return "".join([*out, text[at:]]), moved


def train(labelled: list[tuple[str, list[Span]]], seed: int = 3) -> Tagger:
    """A tagger learnt from texts with labelled spans, each also in altered notation; at most ``TRAINING_WINDOWS`` windows."""
    rng, xs, ys = np.random.default_rng(seed), [], []
    for text, spans in labelled:
        for t, s in ((text, spans), altered(text, spans, rng)):
            tags = np.zeros(len(t) + STEP + WINDOW, np.int64)
            for kind, start, end in s:
                tags[start + STEP:end + STEP] = KINDS.index(kind) + 1
            starts, x = windows(t)
            xs.append(x)
            ys.append(tags[starts[:, None] + STEP + np.arange(WINDOW)])
        if sum(map(len, xs)) > 20 * TRAINING_WINDOWS:
            break
    tagger = Tagger()
    x, y = (np.concatenate([*a, np.zeros((0, WINDOW), np.int64)]) for a in (xs, ys))
    if len(x):
        some = rng.permutation(len(x))[:TRAINING_WINDOWS]
        tagger.fit(x[some], y[some])
    return tagger


def labelled_sample(docs: DataFrame, text_col: str = "text", max_texts: int = MAX_TRAINING_TEXTS) -> list[tuple[str, list[Span]]]:
    """Pieces of at most ``max_texts`` texts with digits or @ signs, chosen by hash, with their pattern spans as labels."""
    marked = docs.where(F.col(text_col).rlike("[0-9@]")).select(F.regexp_extract(text_col, "(?s).{0,200}[0-9@].{0,400}", 0).alias("text"))
    # Tasks only send texts whose hash is low enough to be among the first, about twice as many as are taken.
    share = min(1.0, 2 * max_texts / max(1, marked.count()))
    low = marked.where(F.xxhash64("text") <= int((share - 0.5) * 2 ** 64 * (1 - 1e-9)))
    rows = low.orderBy(F.xxhash64("text"), "text").limit(max_texts).collect()
    return [(r["text"], pattern_spans(r["text"])) for r in rows]


def with_spans(docs: DataFrame, tagger: Tagger, text_col: str = "text", name: str = "spans") -> DataFrame:
    """``docs`` with an array of (kind, start, end, matched) in column ``name``: by kind and start, in code points.

    ``matched`` tells pattern matches from what the network adds.  Null and empty texts have none,
    repeated rows the same each; a column called ``name`` is replaced.
    """

    @F.pandas_udf("array<struct<kind:string,start:long,end:long,matched:boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        texts = [t or "" for t in texts]
        known = [pattern_spans(t) for t in texts]
        added = network_spans(texts, known, tagger)
        order = KINDS.index
        return pd.Series([[{"kind": k, "start": s, "end": e, "matched": m} for k, s, e, m in
                           sorted([(*x, True) for x in a] + [(*x, False) for x in b], key=lambda x: (order(x[0]), x[1]))]
                          for a, b in zip(known, added)])

    return docs.withColumn(name, find(F.col(text_col)))


def personal_data_query(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: pattern matches by kind and their digest, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = with_spans(docs, train(labelled_sample(docs))).select("doc_id", "spans")
    matched = F.filter("spans", lambda s: s["matched"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter(matched, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(joined(matched).cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))
