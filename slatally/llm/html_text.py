"""Main text of web pages: flat text blocks classified by a small decision tree.

A page is read once into blocks, the runs of text between block-level tags.  A block is
described by its number of words and link density, those of the blocks before and after
it, and by the nearest enclosing element that tells its role.  A decision tree, grown from
the labelled blocks of ``EXAMPLES``, keeps the blocks of the article.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatally.llm.common import table

# No tag runs over the start of another outside quotes, so broken tags cost no second look at the rest of the page.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^"'<>]|"[^"]*"|'[^']*')*)>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
UNSHOWN = {"script", "style", "template", "noscript", "title", "textarea", "svg", "iframe", "select", "button"}
CONTROLS = {"button", "select"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements and words in class, id and role that tell what a part of a page is for.
AROUND = {"nav", "footer", "aside", "form", "menu", "dialog"}
AROUND_WORDS = {"ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
                "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer", "form", "gdpr", "login", "menu", "modal", "nav",
                "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related", "replies", "search", "share",
                "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# These tell something alone, at the end of a name or with words for the parts of a page only: share-buttons, not share-prices.
AMBIGUOUS_WORDS = {"alert", "form", "login", "menu", "notice", "promotion", "related", "replies", "search", "share", "social"}
PART_WORDS = {"area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "group", "header", "icons", "inner", "item",
              "items", "left", "links", "list", "module", "outer", "panel", "posts", "right", "section", "stories", "title", "top", "wrap", "wrapper"}
# As part of a name, as in has-sidebar, these may also tell the layout of an element that holds the article.
LAYOUT_WORDS = {"ad", "ads", "banner", "footer", "form", "header", "menu", "nav", "navbar", "navigation", "search", "sidebar", "toolbar", "widget"}
ARTICLE = {"article", "main"}
ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}


class Block(NamedTuple):
    text: str
    words: int
    linked: int  # words inside links
    role: int  # 1 in an article, -1 in what surrounds it, 0 unknown


class Example(NamedTuple):
    """A labelled block: words and link density of it, of the one before and of the one after; role; kept."""
    words: int
    links: float
    words_before: int
    links_before: float
    words_after: int
    links_after: float
    role: int
    kept: int


EXAMPLES = [Example(*row) for row in (
    # paragraphs, headings and list items of articles
    (120, 0.0, 90, 0.0, 60, 0.0, 1, 1), (45, 0.1, 8, 0.0, 80, 0.0, 1, 1), (9, 0.0, 8, 0.0, 70, 0.0, 1, 1), (1, 0.0, 50, 0.0, 60, 0.1, 1, 1),
    (2, 0.0, 3, 0.0, 2, 0.0, 1, 1), (12, 0.0, 6, 1.0, 30, 0.0, 1, 1), (30, 0.4, 25, 0.0, 12, 0.0, 1, 1), (4, 0.0, 40, 0.0, 9, 0.2, 1, 1),
    (6, 0.0, 1, 1.0, 1, 0.0, 1, 1), (8, 1.0, 60, 0.0, 45, 0.0, 1, 1), (3, 1.0, 80, 0.0, 70, 0.0, 1, 1), (14, 0.2, 2, 0.0, 3, 0.0, 1, 1),
    (1, 0.0, 1, 0.0, 2, 1.0, 1, 1), (11, 0.0, 4, 0.0, 5, 1.0, 1, 1), (70, 0.0, 3, 0.0, 4, 1.0, 1, 1), (13, 0.0, 0, 0.0, 1, 0.0, 1, 1),
    (3, 0.0, 2, 1.0, 4, 1.0, 1, 1), (20, 0.5, 1, 0.0, 2, 0.0, 1, 1), (5, 0.0, 9, 0.0, 0, 0.0, 1, 1), (200, 0.0, 0, 0.0, 0, 0.0, 1, 1),
    (5, 0.4, 5, 0.0, 1, 0.0, 1, 1), (7, 0.3, 30, 0.0, 40, 0.0, 1, 1), (9, 0.5, 60, 0.1, 8, 0.0, 1, 1), (4, 0.2, 3, 0.0, 6, 0.0, 1, 1),
    (8, 0.1, 3, 0.0, 50, 0.0, 1, 1), (10, 0.6, 45, 0.0, 20, 0.3, 1, 1),
    # lists of links inside articles: sources, references
    (5, 1.0, 6, 1.0, 7, 1.0, 1, 1), (3, 1.0, 4, 1.0, 2, 1.0, 1, 1), (9, 1.0, 8, 1.0, 5, 1.0, 1, 1),
    # menus, footers, notices, adverts, forms, comments
    (1, 1.0, 1, 1.0, 1, 1.0, -1, 0), (2, 1.0, 0, 0.0, 2, 1.0, -1, 0), (8, 0.0, 1, 1.0, 10, 0.0, -1, 0), (12, 0.1, 60, 0.0, 0, 0.0, -1, 0),
    (35, 0.1, 0, 0.0, 4, 1.0, -1, 0), (60, 0.0, 5, 0.0, 55, 0.0, -1, 0),
    (9, 0.0, 4, 0.0, 6, 0.0, -1, 0), (3, 0.0, 2, 0.0, 90, 0.0, -1, 0), (14, 0.0, 80, 0.0, 75, 0.1, -1, 0), (40, 0.2, 50, 0.0, 3, 0.0, -1, 0), (150, 0.0, 4, 0.2, 90, 0.0, -1, 0), (5, 0.0, 90, 0.0, 70, 0.0, -1, 0),
    # pages whose elements tell nothing: long text with few links is the article, and so is what stands within it
    (80, 0.0, 70, 0.0, 60, 0.0, 0, 1), (40, 0.1, 7, 0.0, 50, 0.0, 0, 1), (25, 0.0, 45, 0.0, 6, 0.5, 0, 1), (18, 0.0, 3, 1.0, 40, 0.0, 0, 1),
    (5, 0.0, 60, 0.0, 55, 0.0, 0, 1), (7, 0.0, 2, 1.0, 65, 0.0, 0, 1), (3, 0.0, 35, 0.0, 42, 0.1, 0, 1), (22, 0.2, 0, 0.0, 0, 0.0, 0, 1),
    (60, 0.0, 2, 1.0, 2, 0.0, 0, 1), (60, 0.0, 2, 0.0, 2, 1.0, 0, 1), (100, 0.1, 0, 0.0, 3, 1.0, 0, 1), (35, 0.0, 1, 1.0, 1, 1.0, 0, 1),
    (300, 0.05, 5, 0.0, 2, 1.0, 0, 1), (2, 0.0, 60, 0.0, 60, 0.0, 0, 1), (10, 0.0, 80, 0.0, 90, 0.0, 0, 1),
    (2, 1.0, 2, 1.0, 60, 0.0, 0, 0), (3, 1.0, 80, 0.0, 2, 1.0, 0, 0), (1, 1.0, 3, 0.0, 45, 0.0, 0, 0), (4, 1.0, 30, 0.0, 0, 0.0, 0, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0), (3, 1.0, 2, 1.0, 5, 0.9, 0, 0), (6, 0.8, 30, 0.0, 2, 1.0, 0, 0), (4, 0.0, 2, 1.0, 3, 1.0, 0, 0),
    (7, 0.1, 40, 0.0, 0, 0.0, 0, 0), (25, 0.9, 5, 1.0, 4, 1.0, 0, 0), (8, 0.2, 3, 0.0, 4, 0.0, 0, 0), (5, 0.0, 0, 0.0, 2, 1.0, 0, 0),
)]


class Element(NamedTuple):
    """An element by what its tag and names say; ``parent`` is its place in the list of elements."""
    parent: int
    article: bool = False
    around: bool = False
    header: bool = False  # surroundings unless in an article
    layout: bool = False  # if surroundings, then by a form or a layout word only


def _element(tag: str, attributes: str, parent: int) -> Element:
    if tag in ("html", "body"):
        return Element(parent)
    names = [re.findall(r"[a-z]+", n) for found in NAMES.findall(attributes) for n in found.lower().split()] if attributes else []
    words = {w for name in names for i, w in enumerate(name)
             if w not in AMBIGUOUS_WORDS or i == len(name) - 1 or set(name) <= AROUND_WORDS | PART_WORDS}
    telling = words & (AROUND_WORDS | {"header"})
    alone = {name[0] for name in names if len(name) == 1} - {"form"}
    layout = tag not in (AROUND | {"header"}) - {"form"} and telling <= LAYOUT_WORDS - alone
    return Element(parent, tag in ARTICLE or bool(words & ARTICLE_WORDS), tag in AROUND or bool(words & AROUND_WORDS),
                   tag == "header" or "header" in words, layout)


def _roles(elements: list[Element], holders: set[int], words: list[int]) -> list[int]:
    """The role that each element gives to what it holds, or that of the element around it.

    ``holders`` hold the article, and so does a form or layout element with most of the page's
    ``words`` outside links; these are no surroundings, whatever their names.
    """
    words = words.copy()
    for i in range(len(elements) - 1, 0, -1):
        words[elements[i].parent] += words[i]
    roles = [0]
    for i, e in enumerate(elements[1:], 1):
        outer = roles[e.parent]
        around = (e.around or e.header and outer < 1) and i not in holders and not (e.layout and 2 * words[i] > words[0])
        roles.append(-1 if outer < 0 or around else 1 if e.article else outer)
    return roles


def _end_of_unshown(page: str, tag: str, at: int) -> int:
    """Where an element that is not shown ends.  A control that is never closed, or not before the next one, hides nothing."""
    control = tag in CONTROLS
    found = re.compile(rf"<(/?){tag}\b[^<>]*>", re.I).search(page, at) if control else re.compile(rf"</{tag}\s*>", re.I).search(page, at)
    if control and not (found and found[1]):
        return at
    return found.end() if found else len(page)


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order: character references decoded, white space as one blank, none empty."""
    out: list[Block] = []  # with the place of their element first, then with its role
    text, linked, in_link, at = [], 0, False, 0
    path: list[tuple[str, int]] = [("", 0)]
    elements, holders = [Element(0)], set()

    def end() -> None:
        nonlocal linked
        words = " ".join("".join(text).split())
        if words:
            out.append(Block(words, words.count(" ") + 1, linked, path[-1][1]))
        text.clear()
        linked = 0

    for m in TAG.finditer(page):
        tag = (m[2] or "").lower()
        if m.start() < at:
            continue
        if m.start() > at:
            text.append(piece := html.unescape(page[at:m.start()]))
            linked += len(piece.split()) if in_link else 0
        at = m.end()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            in_link = not m[1]
        if tag not in INLINE and tag != "br":
            end()
        if tag in UNSHOWN and not m[1]:
            if not m[3].endswith("/"):
                at = _end_of_unshown(page, tag, at)
        elif tag not in VOID and tag not in INLINE:
            if path[-1][0] == "p":  # ends with the next block
                path.pop()
            if not m[1]:
                elements.append(e := _element(tag, m[3], path[-1][1]))
                path.append((tag, len(elements) - 1))
                if tag == "main" or tag == "article" and (e.layout or not e.around):
                    for outer, i in reversed(path):  # a page has one main element, but also comments and teasers can be articles
                        if tag == "article" and elements[i].around and not elements[i].layout:
                            break
                        if tag == "main" or outer in ("article", "form"):
                            holders.add(i)
            elif any(t == tag for t, _ in path):
                while path.pop()[0] != tag:
                    pass
    text.append(html.unescape(page[at:]))
    end()
    words = [0] * len(elements)
    for b in out:
        words[b.role] += b.words - min(b.words, b.linked)
    roles = _roles(elements, holders, words)
    return [b._replace(role=roles[b.role]) for b in out]


def features(found: list[Block]) -> np.ndarray:
    """A row per block, in the order of ``Example``; there are no words before the first and after the last block."""
    own = np.array([(b.words, min(1, b.linked / b.words)) for b in found], float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    return np.hstack([own, around[:-2], around[2:], np.array([[b.role] for b in found], float).reshape(-1, 1)])


def grow(x: np.ndarray, y: np.ndarray) -> tuple | int:
    """A decision tree: a label, or (feature, limit, tree up to the limit, tree above), split by Gini impurity."""
    if len(set(y.tolist())) == 1:
        return int(y[0])
    best = None
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, f] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, f, limit
    if best is None:
        return int(y.mean() >= 0.5)
    _, f, limit = best
    low = x[:, f] <= limit
    return f, limit, grow(x[low], y[low]), grow(x[~low], y[~low])


def keep(tree: tuple | int, x: np.ndarray) -> np.ndarray:
    """The tree's label for each row."""
    if isinstance(tree, int):
        return np.full(len(x), bool(tree))
    f, limit, below, above = tree
    return np.where(x[:, f] <= limit, keep(below, x), keep(above, x))


def trained_tree(examples: list[Example] = EXAMPLES) -> tuple | int:
    rows = np.array(examples, float)
    return grow(rows[:, :-1], rows[:, -1])


def main_text(page: str | None, tree: tuple | int) -> str:
    """The article of a page, a line per block; empty for null, an empty page or one without an article."""
    found = blocks(page or "")
    return "\n".join(b.text for b, kept in zip(found, keep(tree, features(found))) if kept) if found else ""


def with_main_text(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in column ``name``, which replaces a column of that name.

    Repeated rows get the same text each; an empty table stays empty.
    """
    tree = trained_tree()

    @F.pandas_udf("string")
    def text(found: pd.Series) -> pd.Series:
        return found.map(lambda page: main_text(page, tree))

    return pages.withColumn(name, text(F.col(html_col)))


def html_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
