"""Find training documents that contain benchmark items.

The benchmark items form a BM25 index. Every document is cut into overlapping
passages, and each passage queries the index for all items that score above a
threshold. A score is the share of an item's own BM25 weight that the passage's
words cover, so one threshold fits items of any length.

The index is inverted: every word has a list of the items that hold it, in blocks
with the largest weight in each (block-max WAND). The sum of these over a passage's
words bounds what any item of a block can score, and most passages reach the
threshold in no block. For the others, the lists of their words are walked side by
side, and stretches of items that can't reach the threshold are skipped.

Found items are then verified: the passage must repeat the item's question in order
and hold the words of its answer. Items of fewer than five words are too short
to compare in parts and are found as an exact sequence of words.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.sources.tables import read_table

WORD = re.compile(r"\w+")
#: Letters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = (
    r"\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u1000-\u103f\u1780-\u17d3\u3005-\u3007\u3041-\u309f\u30a1-\u30fa"
    r"\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
)
UNSPACED_LETTER = re.compile(f"[{UNSPACED}]")
WORD_OR_LETTER = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
BLOCK_ITEMS = 4
#: Rounding errors that a sum of weights may have.
SLACK = 1e-9
#: Sums of passages and blocks that are held at once.
MOST_SUMS = 1 << 22
SHINGLE_WORDS = 5


def words_of(text: str) -> list[str]:
    """The words of ``text`` in lower case; in scripts without spaces each letter is one."""
    return (WORD_OR_LETTER if UNSPACED_LETTER.search(text) else WORD).findall(text.lower())


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; a shorter list as a whole."""
    size = min(SHINGLE_WORDS, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


@dataclass(frozen=True)
class Item:
    item_id: int | None
    words: list[str]
    question: list[str]
    answer: list[str]

    @classmethod
    def parse(cls, item_id: int | None, text: str) -> Item:
        """The last sentence is the answer and the rest the question; a single sentence is both."""
        question, answer = text, text
        if len(parts := SENTENCE_END.split(text.strip())) > 1 and words_of(parts[-1]):
            question, answer = " ".join(parts[:-1]), parts[-1]
        return cls(item_id, words_of(text), words_of(question), words_of(answer))

    def overlaps(self, passage: list[str], share: float) -> bool:
        """Whether ``passage`` has at least ``share`` of the question's word runs and of the answer's words."""
        size = min(SHINGLE_WORDS, len(self.question))
        runs = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)}
        question, answer = shingles(self.question), set(self.answer)
        return len(question & runs) >= share * len(question) and len(answer & set(passage)) >= share * len(answer)


class Postings:
    """The items that hold one word, in order, with the word's weight in each, and the largest weight per block."""

    __slots__ = ("items", "weights", "most", "blocks", "peaks")

    def __init__(self, items: list[int], weights: list[float]):
        self.items, self.weights, self.most = items, weights, max(weights)
        peaks: dict[int, float] = {}
        for item, weight in zip(items, weights, strict=True):
            peaks[item // BLOCK_ITEMS] = max(weight, peaks.get(item // BLOCK_ITEMS, 0.0))
        self.blocks, self.peaks = list(peaks), list(peaks.values())


class BenchmarkIndex:
    """An inverted index over items, for passages that cover at least ``threshold`` of an item's BM25 weight."""

    def __init__(self, items: list[Item], threshold: float):
        self.least = threshold - SLACK
        self.short = [item for item in items if 0 < len(item.words) < SHINGLE_WORDS]
        self.short_sizes = {len(item.words) for item in self.short}
        items = [item for item in items if len(item.words) >= SHINGLE_WORDS]
        self.items = sorted(items, key=lambda item: len(item.words))
        self.stride = max((len(item.words) for item in items), default=1)
        spread = Counter(word for item in items for word in set(item.words))
        self.words = {word: at for at, word in enumerate(spread)}
        average = sum(len(item.words) for item in items) / max(1, len(items))
        lists: list[tuple[list[int], list[float]]] = [([], []) for _ in spread]
        for at, item in enumerate(self.items):
            dampening = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * len(item.words) / average)
            weights = {
                self.words[word]: float(np.log1p((len(items) - spread[word] + 0.5) / (spread[word] + 0.5)) * times / (times + dampening))
                for word, times in Counter(item.words).items()
            }
            total = sum(weights.values())
            for word, weight in weights.items():
                lists[word][0].append(at)
                lists[word][1].append(weight / total)
        self.postings = [Postings(*entries) for entries in lists]
        # the blocks of all words in a row, those of word w from self.begins[w] on
        self.begins = np.cumsum([0, *(len(p.blocks) for p in self.postings)])
        self.blocks = np.fromiter((b for p in self.postings for b in p.blocks), np.int64, self.begins[-1])
        self.peaks = np.fromiter((w for p in self.postings for w in p.peaks), float, self.begins[-1])

    def short_matches(self, words: list[str]) -> list[int | None]:
        """Ids of the short items whose words stand in ``words`` one after the other."""
        runs = {run for size in self.short_sizes for run in zip(*(words[i:] for i in range(size)), strict=False)}
        return [item.item_id for item in self.short if tuple(item.words) in runs]

    def retrieve(self, terms: list[int]) -> Iterator[int]:
        """Every item of whose weight the distinct words ``terms`` cover enough."""
        # a cursor is the current item, the place in the list, and the list
        cursors = [[p.items[0], 0, p] for p in map(self.postings.__getitem__, terms)]
        while cursors:
            cursors.sort(key=itemgetter(0))
            bound = 0.0
            for pivot, (item, _, postings) in enumerate(cursors):
                bound += postings.most
                if bound >= self.least:
                    break
            else:
                return
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            # the block of the pivot item gives a closer bound
            bound, following = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else len(self.items)
            block = item // BLOCK_ITEMS
            following = min(following, (block + 1) * BLOCK_ITEMS)
            for _, _, postings in cursors[: pivot + 1]:
                at = bisect_left(postings.blocks, block)
                if at < len(postings.blocks) and postings.blocks[at] == block:
                    bound += postings.peaks[at]
            if bound >= self.least:
                if cursors[0][0] == item:
                    if sum(p.weights[at] for _, at, p in cursors[: pivot + 1]) >= self.least:
                        yield item
                    following = item + 1
                else:
                    following = item
            # no item before `following` can be reached
            for cursor in cursors[: pivot + 1]:
                if cursor[0] < following:
                    postings = cursor[2]
                    cursor[1] = bisect_left(postings.items, following, cursor[1])
                    cursor[0] = postings.items[cursor[1]] if cursor[1] < len(postings.items) else -1
            cursors = [cursor for cursor in cursors if cursor[0] >= 0]

    def candidates(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Every (passage, item position) that reaches the threshold.

        Passage ``p`` is the ``2 * stride`` words from word ``p * stride`` on, so
        any run as long as the longest item lies whole in some passage.
        """
        known = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        last = max(0, -(-len(words) // self.stride) - 2)
        places = np.flatnonzero(known >= 0)
        halves, terms = places // self.stride, known[places]
        # a word belongs to the passage that begins with its half and to the one before
        passages = np.clip(np.concatenate([halves, halves - 1]), 0, last)
        passages, terms = np.divmod(np.unique(passages * len(self.words) + np.tile(terms, 2)), len(self.words))
        bounds = np.searchsorted(passages, np.arange(last + 2))
        blocks = -(-len(self.items) // BLOCK_ITEMS)
        at_once = max(1, MOST_SUMS // blocks)
        for first in range(0, last + 1, at_once):
            end = min(first + at_once, last + 1)
            held = slice(bounds[first], bounds[end])
            begins, counts = self.begins[terms[held]], np.diff(self.begins)[terms[held]]
            entries = np.repeat(begins + counts - np.cumsum(counts), counts) + np.arange(counts.sum())
            sums = np.repeat(passages[held] - first, counts) * blocks + self.blocks[entries]
            reached = np.bincount(sums, self.peaks[entries], (end - first) * blocks) >= self.least
            for passage in (first + np.flatnonzero(reached.reshape(-1, blocks).any(axis=1))).tolist():
                for item in self.retrieve(terms[bounds[passage] : bounds[passage + 1]].tolist()):
                    yield passage, item

    def search(self, text: str, share: float, short: bool = True) -> list[int | None]:
        """Ids of the items that ``text`` contains, short ones first unless left out, each item once."""
        words, found = words_of(text), {}
        for passage, at in self.candidates(words) if self.items else ():
            if at not in found and self.items[at].overlaps(words[passage * self.stride :][: 2 * self.stride], share):
                found[at] = self.items[at].item_id
        return (self.short_matches(words) if short else []) + list(found.values())

    def matches(self, text: Column, share: float, short: bool = True) -> Column:
        """Column form of :meth:`search`; NULL texts contain nothing."""
        index = self

        @F.arrow_udf("array<long>")
        def searched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array([index.search(t.as_py() or "", share, short) for t in texts], pa.list_(pa.int64()))

        return searched(text)


def index_parts(benchmark: DataFrame, threshold: float, part_items: int = 100_000) -> Iterator[BenchmarkIndex]:
    """Indexes over all items of ``benchmark`` (``item_id``, ``text``), each of about ``part_items`` items.

    An index passes through the driver and is held by every task, so its size is
    bounded; the documents are read once for each. Only items without any word are
    left out.
    """
    parts = max(1, -(-benchmark.count() // part_items))
    numbered = benchmark.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).alias("part"))
    for part in range(parts):
        rows = numbered.where((F.col("part") == part) & F.col("text").isNotNull()).collect()
        items = [item for r in rows if (item := Item.parse(r.item_id, r.text)).words]
        if items:
            yield BenchmarkIndex(items, threshold)


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, share: float = 0.8
) -> DataFrame:
    """Pairs ``doc_id``, ``item_id``: each document with each benchmark item its text contains.

    Documents without text contain nothing. A repeated document or item gives
    repeated pairs.
    """
    found = [
        docs.select("doc_id", F.explode(index.matches(F.col("text"), share)).alias("item_id"))
        for index in index_parts(benchmark, threshold)
    ]
    nothing = docs.select("doc_id", F.lit(None).cast("long").alias("item_id")).limit(0)
    return reduce(DataFrame.union, found) if found else nothing


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, share: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item of five or more words, with all their columns.

    Shorter items, such as a single name, stand in many clean documents, so they
    are no reason to remove one; :func:`contaminated_documents` reports them.
    """
    for index in index_parts(benchmark, threshold):
        docs = docs.where(F.size(index.matches(F.col("text"), share, short=False)) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` that contain an item of ``benchmark``, with the item."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
