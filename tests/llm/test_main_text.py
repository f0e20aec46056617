"""The pages are made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

from rentlens.llm import main_text

PROSE = "Plain words of a long story that nobody has told before, one after the other."
LABELLED = f"""<html><head><title>T</title><script>if (a < b) document.write("<p>{PROSE}</p>")</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><div class="promo-box">Buy this now</div>
<article><h1>Heading</h1><p>{PROSE}</p><p>{PROSE}</p></article><div class="teaser">More to read elsewhere</div><footer>&copy; us</footer></body></html>"""


def linked_list(items):
    return "<ul>" + "<li><a href='/x'>item</a></li>" * items + "</ul>"


@pytest.fixture(scope="module")
def weights(frame):
    return main_text.fit_weights(frame([(LABELLED,)] * 5 + [(None,), ("",)], "html string"))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (LABELLED, f"Heading\n\n{PROSE}\n\n{PROSE}"),
        ("<article><p><b>One &amp; two&nbsp; &lt;p&gt;\n three<br>four<p>five<i>six</i></article>", "One & two <p> three four\n\nfivesix"),
        (f"<article><p>{PROSE}</p><div class='ad'>Offer</div><aside>Side</aside><form>Name</form><p>End</p></article>", f"{PROSE}\n\nEnd"),
        (f"<div class=content><p>{PROSE}<p>{PROSE}</div><div id='comments'><p>First! {PROSE}</p></div>", f"{PROSE}\n\n{PROSE}"),
        (f"<ul><li><a>A</a><li><a>B</a><li><a>C</a></ul><div>{PROSE}</div><div class=teaser>More</div>", PROSE),
        (f"<article><p>{PROSE}</p>{linked_list(3)}</article><footer>Us</footer>", "\n\n".join([PROSE, *["item"] * 3])),
        (f"<article><p>{PROSE}</p>{linked_list(40)}<p>{PROSE}</p></article>", "\n\n".join([PROSE, *["item"] * 40, PROSE])),
        (f"<article><p>{PROSE}</p><ul>{'<li>item</li>' * 40}</ul><p>End</p></article>{linked_list(9)}", "\n\n".join([PROSE, *["item"] * 40, "End"])),
        (f"<body class='has-sidebar'><div class='no-comments'><article><p>{PROSE}</p></article></div></body>", PROSE),
        (f"<body class='page sidebar'><form id=f><nav>Home</nav><article><p>{PROSE}</p></article><footer>Us</footer></form></body>", PROSE),
        (f"<form><nav>Home</nav><div><p>{PROSE}</p><p>{PROSE}</p></div><footer>Us</footer></form>", f"{PROSE}\n\n{PROSE}"),
        (f"<header>Site</header><article><header><h1>Title</h1><a>Share</a></header><p>{PROSE}</p></article>", f"Title\n\n{PROSE}"),
        (f"<article><p>{PROSE}</p></article><div class=comments><article>{PROSE} {PROSE}</article></div>", PROSE),
        ("no markup", "no markup"),
        ("<p>cut off <a href='x", "cut off"),
        ("<nav>Home</nav><!-- <p>x</p>", ""),
        ("", ""),
        ("<article><p>" + "word " * 200_000, " ".join(["word"] * 200_000)),
    ],
)
def test_extraction(weights, page, text):
    assert weights.extract(page) == text


def test_the_region_has_the_highest_sum():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.choice([-3, -1, -0.5, 0, 1, 2.5]) for _ in range(rng.randint(0, 12))]
        sums = [sum(scores[a:b]) for a in range(len(scores) + 1) for b in range(a, len(scores) + 1)]
        first, end = main_text.best_region(scores)
        assert sum(scores[first:end]) == max(sums)


@pytest.mark.parametrize("comments", [0, 4, 5, 12, 100])
@pytest.mark.parametrize("around", ["<div class='comments'>{}</div>", "<div class='responses'>{}</div>"])
def test_comment_threads_of_any_length_leave_articles_whole(frame, comments, around):
    """Comments stand in paragraphs, like articles do, and quotations mostly in sidebars."""
    quote = f"<blockquote>{PROSE}</blockquote>"
    said = around.format(f"<div class='text'><p>{PROSE} {PROSE}</p></div>" * comments)
    body = f"<div class='text'><p>{PROSE}</p><p>{PROSE}</p>{{}}<p>{PROSE}</p><p>{PROSE}</p></div>"
    side = f"<aside>{quote * 20}</aside>"
    labelled = [f"<nav>Home</nav><article class='post'>{body.format(quote if i == 0 else '')}</article>{said}{side}" for i in range(40)]
    weights = main_text.fit_weights(frame([(page,) for page in labelled], "html string"))
    for element in ("article", "div"):
        for thread in (said, ""):
            page = f"<nav>Home</nav><{element} class='post'>{body.format(quote)}</{element}>{thread}{side}"
            assert weights.extract(page) == "\n\n".join([PROSE] * 5)


def test_every_row_gets_a_text_even_without_labelled_pages(frame):
    pages = frame([(1, f"<div>{PROSE}</div>"), (None, None), (1, f"<div>{PROSE}</div>")], "page_id long, html string").selectExpr("*", "1 as main", "2 as name")
    for sample in (pages, pages.limit(0)):
        learned = main_text.fit_weights(sample)
        got = pages.select("page_id", main_text.main_text(F.col("html"), learned).alias("text")).collect()
        assert sorted((r.page_id or 0, r.text) for r in got) == [(0, ""), (1, PROSE), (1, PROSE)]
