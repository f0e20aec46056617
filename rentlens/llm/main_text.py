"""Extract the main text of web pages.

A page is read as a row of words and tags. Words score positive and tags
negative, and the contiguous region with the highest sum is where the main text
lies: running prose gathers score, menus and link lists lose it. One linear scan
finds the region.

The weights come from labelled pages, those that mark their main text with an
``article`` element. They tell how likely words are main text inside each kind of
container (element or class name), and how likely each tag is to occur in it. Tags
are priced by their use in the same kind of container, so a list in an article costs
next to nothing even if other lists are menus.
Words in containers that hold page furniture score nothing and are left out of
the region's text. A container around most of an article or of the page's prose is
no furniture, whatever its name.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.sources.tables import read_table

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|noscript|template|title|textarea|select|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    | </?[a-z][^>]*(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
DIGITS = re.compile(r"[0-9]+")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that run inside a line of text; all others begin a new block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Container names, as elements or classes, that hold page furniture on nearly all sites.
FURNITURE = set(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs button comment comments consent cookie "
    "copyright dialog disqus footer form header login masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related reply search share sidebar social sponsored subscribe widget".split()
)
#: Furniture that has prose and articles of its own, often more than the main text.
TALK = {"comment", "comments", "disqus", "reply"}
#: Elements that say what their text is. All others, such as paragraphs, lists and quotations, occur in
#: articles, menus and comments alike, so the containers around them decide.
TELLING = FURNITURE | {"article", "main"}
UNKNOWN_WORD, MOST = 0.3, 4.0
#: A name is furniture when less than this share of the words under it is main text.
FURNITURE_SHARE = 0.01
#: Text runs of at least so many words are prose.
PROSE_WORDS = 10


@dataclass(frozen=True)
class Piece:
    """A run of text or a tag, with the container names around it.

    ``around`` has the names of containers that hold most of the page's main text
    as well, and ``inside`` those of all others.
    """

    block: int
    tag: str
    text: str
    inside: tuple[str, ...]
    around: tuple[str, ...] = ()


@dataclass(eq=False)
class Container:
    """An element with names, and how many words of articles and of prose it holds."""

    names: tuple[str, ...]
    article: int = 0
    prose: int = 0


def container_names(tag: str, attributes: str) -> tuple[str, ...]:
    """The element's name, if it tells anything, and its whole class names, id and role; numbers in them count as 0."""
    named = {DIGITS.sub("0", n) for m in NAMED.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()}
    return tuple(sorted(named | ({tag} & TELLING)))


def pieces(page: str) -> list[Piece]:
    """The text runs and tags of a page in order; scripts, styles and comments are skipped."""
    whole = Container(())
    open_tags: list[str] = []
    inside: list[tuple[Container, ...]] = [()]
    found_pieces: list[tuple[int, str, str, tuple[Container, ...]]] = []
    block = at = 0

    def close(depth: int) -> None:
        del open_tags[depth:], inside[depth + 1 :]

    def add_text(text: str) -> None:
        text = html.unescape(text)
        found_pieces.append((block, "", text, inside[-1]))
        words = len(text.split())
        article = words if "article" in open_tags else 0
        prose = words if words >= PROSE_WORDS else 0
        if article or prose:
            for container in (whole, *inside[-1]):
                container.article += article
                container.prose += prose

    for found in MARKUP.finditer(page):
        if found.start() > at:
            add_text(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            block += 1
        elif tag == "br":
            found_pieces.append((block, "", " ", inside[-1]))
        if found["end"]:
            found_pieces.append((block, tag, "", inside[-1]))
            if tag in open_tags:
                close(len(open_tags) - 1 - open_tags[::-1].index(tag))
        elif tag not in EMPTY:
            if tag not in INLINE and "p" in open_tags:
                # a paragraph ends where the next block begins
                close(open_tags.index("p"))
            outer = inside[-1]
            if tag in HEADINGS and "article" in open_tags and "header" in open_tags[open_tags.index("article") :]:
                # the title in an article's own header is main text
                outer = tuple(c for c in outer if "header" not in c.names)
            names = container_names(tag, found["attributes"])
            open_tags.append(tag)
            inside.append((*outer, Container(names)) if names else outer)
            found_pieces.append((block, tag, "", inside[-1]))
    if at < len(page):
        add_text(page[at:])

    def split_names(containers: tuple[Container, ...]) -> tuple[tuple[str, ...], tuple[str, ...]]:
        names: tuple[set[str], set[str]] = set(), set()
        for c in containers:
            most = 2 * c.article > whole.article if whole.article else 2 * c.prose > whole.prose
            names[most and TALK.isdisjoint(c.names)].update(c.names)
        return tuple(sorted(names[0])), tuple(sorted(names[1]))

    split = {containers: split_names(containers) for containers in {p[3] for p in found_pieces}}
    return [Piece(block, tag, text, *split[containers]) for block, tag, text, containers in found_pieces]


def main_text_counts(page: str) -> Counter[tuple[str, str, bool]]:
    """Of a labelled page: words per container name, tags per name and tags per container, inside and outside of the main text."""
    counts: Counter[tuple[str, str, bool]] = Counter()
    for piece in pieces(page):
        names = {*piece.inside, *piece.around}
        main = "article" in names and FURNITURE.isdisjoint(piece.inside)
        if piece.tag:
            counts["tag", piece.tag, main] += 1
            # furniture in an article doesn't tell how the article itself uses a tag
            for name in names if main or "article" not in names else ():
                counts["tag in", f"{name} {piece.tag}", main] += 1
        elif words := len(piece.text.split()):
            for name in names:
                counts["words", name, main] += words
    return counts


def tag_weight(odds: float) -> float:
    """The price of a tag from the log odds that it lies in main text."""
    return -max(0.01, min(MOST, 1 - odds / 2))


def best_region(scores: Sequence[float]) -> tuple[int, int]:
    """Begin and end of the first contiguous run of ``scores`` with the highest sum; empty if no sum is positive."""
    best = total = 0.0
    first = start = end = 0
    for at, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, at
        total += score
        if total > best:
            best, first, end = total, start, at + 1
    return first, end


@dataclass(frozen=True)
class Weights:
    """What a word in a container and a tag add to a region's score.

    ``containers`` holds names that speak for main text (positive) and names of
    furniture (negative); names used for both are not in it. ``tags`` holds tags by name, for text in unknown containers, and by container
    and name where such containers have the tag outside of main text too.
    """

    containers: dict[str, float]
    tags: dict[str, float]

    def word(self, piece: Piece) -> float:
        """Zero in furniture, else the best sign that this is main text."""
        known = [self.containers[name] for name in piece.inside if name in self.containers]
        if not FURNITURE.isdisjoint(piece.inside) or min(known, default=0) < 0:
            return 0.0
        # names around most of the main text can only speak for it
        known += [w for name in piece.around if (w := self.containers.get(name, 0)) > 0]
        return max(known, default=UNKNOWN_WORD)

    def tag(self, piece: Piece) -> float:
        """By the container that speaks most for main text, else by the tag alone."""
        names = [name for name in (*piece.inside, *piece.around) if self.containers.get(name, -1) > 0]
        known = [self.tags.get(f"{name} {piece.tag}", tag_weight(self.containers[name])) for name in names]
        return max(known, default=self.tags.get(piece.tag, -1.0))

    def extract(self, page: str) -> str:
        """The blocks of the best region, white space collapsed, joined by blank lines."""
        found = pieces(page)
        scores = []
        for piece in found:
            weight = self.word(piece)
            if piece.tag:
                # furniture inside an article is left out anyway, so it may lie in the region
                weight = self.tag(piece) if weight else -0.01
            scores.append(weight * (1 if piece.tag else len(piece.text.split())))
        first, end = best_region(scores)
        blocks: dict[int, list[str]] = {}
        for piece in found[first:end]:
            if piece.text and self.word(piece) > 0:
                blocks.setdefault(piece.block, []).append(piece.text)
        texts = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n\n".join(text for text in texts if text)


def fit_weights(pages: DataFrame, max_pages: int = 20_000, least_share: float = 1e-5) -> Weights:
    """Learn the weights from about ``max_pages`` of the labelled pages (column ``html``).

    A name or tag counts as unknown when it makes up less than ``least_share`` of
    all words or tags counted, which also bounds how many weights there are. NULL
    pages tell nothing, and without labelled pages all weights are the defaults.
    """
    labelled = pages.where(F.col("html").contains("<article")).select("html")
    share = min(1.0, max_pages / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, str, bool]] = Counter()
        for batch in batches:
            for page in batch["html"]:
                counts.update(main_text_counts(page.as_py()))
        rows = [{"kind": kind, "name": name, "main": main, "times": n} for (kind, name, main), n in counts.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("kind", pa.string()), ("name", pa.string()), ("main", pa.bool_()), ("times", pa.int64())]))

    main, times = F.col("main"), F.col("times")
    counted = sample.mapInArrow(count, "kind string, name string, main boolean, times long").groupBy("kind", "name")
    sums = counted.agg(F.sum(F.when(main, times).otherwise(0)).alias("main"), F.sum(F.when(main, 0).otherwise(times)).alias("rest"))
    share = (F.col("main") + F.col("rest")) / F.sum(F.col("main") + F.col("rest")).over(Window.partitionBy("kind"))
    containers, tags = {}, {}
    for row in sums.withColumn("share", share).where((F.col("share") >= least_share) & ((F.col("kind") != "tag in") | (F.col("rest") > 0))).collect():
        odds = math.log((row.main + 1) / (row.rest + 1))
        if row.kind != "words":
            tags[row.name] = tag_weight(odds)
        elif row.main < FURNITURE_SHARE * row.rest:
            containers[row.name] = -MOST
        elif odds > 0:
            containers[row.name] = min(MOST, odds)
    return Weights(containers, tags)


def main_text(page: Column, weights: Weights) -> Column:
    """The main text of the HTML in ``page``; empty for NULL and for pages without any."""

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([weights.extract(t.as_py() or "") for t in texts], pa.string())

    return extracted(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all ``pages`` and its length in characters."""
    pages = read_table(spark, folder, "pages")
    texts = pages.select("page_id", "url", main_text(F.col("html"), fit_weights(pages)).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
