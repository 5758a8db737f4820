"""Main text of made-up pages."""

import numpy as np
import pytest

from slatally.llm.html_text import blocks, features, keep, main_text, trained_tree, with_main_text

TREE = trained_tree()
PAGE = """<!DOCTYPE html><html><head><title>Never shown</title><style>p{margin:0}</style><script>var t="<p>no</p>";</script></head>
<body class="has-sidebar nav-open"><header><a href="/">Home</a> <p>The site</p></header><nav><ul><li><a href=/a>One</a></li><li><a href=/b>Two</a></li></ul></nav>
<div id="cookie-notice">We use cookies to serve you better.</div><article><header><h1>A title &amp; more</h1></header>
<p><b>First   paragraph<br>goes on.<p>Second with <a href="x>y">a link</a>,&nbsp;and caf&eacute;.</p><!-- <p>hidden</p> --><p></p><p>End.</p>
<form>Your name</form><div class='ad banner'>Buy it now</div><section class="reader-comments"><p>I read all of this and I liked every word of it.</p></section></article>
<aside>See also</aside><footer>&copy; somebody</footer></body></html>"""


def test_article_of_a_page():
    assert main_text(PAGE, TREE) == "A title & more\nFirst paragraph goes on.\nSecond with a link, and café.\nEnd."


def test_broken_and_empty_pages():
    assert main_text(None, TREE) == main_text("", TREE) == main_text("<html><body></body>", TREE) == ""
    assert main_text("<article><p>Cut off in the mid", TREE) == "Cut off in the mid"
    assert main_text("<article><p>1 < 2 and 3 > 2</p><script>never closed", TREE) == "1 < 2 and 3 > 2"
    long = "word " * 200_000
    assert main_text(f"<main><p>{long}</p></main>", TREE) == long.strip()


def test_page_without_telling_elements():
    text, menu = "long " * 60, "".join(f"<div><a href=/{i}>Topic {i}</a></div>" for i in range(6))
    assert main_text(f"{menu}<div>{text}</div><div>Short line.</div><div>{text}</div>{menu}", TREE) == f"{text.strip()}\nShort line.\n{text.strip()}"


def test_lists_of_links_belong_to_the_article_unless_marked():
    items = "".join(f"<li><a href=/{i}>Source number {i}</a></li>" for i in range(4))
    page = f"<article><p>{'long ' * 50}</p><h2>Sources</h2><ul>{items}</ul><ul class=related-links>{items}</ul></article>"
    assert main_text(page, TREE).split("\n")[1:] == ["Sources", *(f"Source number {i}" for i in range(4))]


@pytest.mark.parametrize("wrapped", [
    "<form id=form1><nav>Menu</nav><article>{}</article></form>", "<form id=form1><nav>Menu</nav><div>{}</div></form>",
    "<div class='content-sidebar-wrap'><article>{}</article><div class=sidebar>Aside</div></div>", "<main class='has-sidebar'>{}</main>",
    "<div class='modal-open'><main>{}</main></div>", "<div class='page has-sidebar'><div>{}</div><aside>Other things</aside></div>"])
def test_elements_around_the_article_do_not_hide_it(wrapped):
    text = ("long " * 60).strip()
    comments = "<section class=comments><article><p>I read all of this and liked it.</p></article></section>"
    page = wrapped.format(f"<p>{text}</p>{comments}<form>Your name</form>")
    assert main_text(f"<body>{page}<div class=left-sidebar><article>A teaser of something else</article></div></body>", TREE) == text


@pytest.mark.parametrize(("inside", "kept"), [
    ("<p class='advertisement'>Buy now", []), ("<section id='related-work'><p>Others did it.</p></section>", ["Others did it."]),
    ("<div class='share-prices'><p>Up.</p></div><div class='share-buttons'>Send</div>", ["Up."]),
    ("<button>Go<p>After it.</p>", ["Go", "After it."]), ("<button>Go</button><p>After it.</p>", ["After it."])])
def test_names_and_controls_within_the_article(inside, kept):
    text = ("long " * 60).strip()
    assert main_text(f"<article><p>{text}</p>{inside}</article>", TREE).split("\n") == [text, *kept]


def test_broken_tags_take_time_in_proportion_to_the_page():
    """A megabyte of each; a second look at the rest for every tag would take hours."""
    for piece in "<a ", "<!", "<a '", '<a "b', "<button>", "<p class=x>":
        main_text(piece * (1_000_000 // len(piece)), TREE)


def test_words_and_links_decide_where_elements_tell_nothing():
    """Without the words and links of blocks the tree can't tell the text of a plain page from its menu."""
    page = f"<div><a href=/>Home</a></div><div><a href=/b>Topic</a></div><div>{'long ' * 60}</div><div><a href=/c>More</a></div>"
    x = features(blocks(page))
    blank = np.hstack([np.zeros_like(x[:, :-1]), x[:, -1:]])
    assert keep(TREE, x).tolist() == [False, False, True, False] and len(set(keep(TREE, blank).tolist())) == 1


def test_links_count_words():
    block = blocks("<p>see <a>these three words</a> now</p>")[0]
    assert (block.words, block.linked) == (5, 3)


def test_table_with_clashing_columns(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (1, PAGE, "x"), (None, None, None)], "page_id long, html string, words string")
    got = with_main_text(pages)
    assert got.columns == ["page_id", "html", "words", "text"]
    assert sorted(len(r.text) for r in got.collect()) == [0] + 2 * [len(main_text(PAGE, TREE))]
    assert with_main_text(pages.limit(0)).count() == 0
