"""Find and remove passages that occur more than once in a corpus.

A document is written as factors: stretches that also stand at another place of
the corpus (relative Lempel-Ziv parsing, with the corpus itself as reference).

Every run of ``length`` words is a window. Its key is the least hash of the short
word runs inside, so equal windows have equal keys wherever they stand. A phrase
is a stretch whose windows all get their key from the same words; phrases cut a
document into pieces of about half a window. The index holds all phrases. It is dealt over the cluster by key, so a
document is factored against every part of the reference while only phrases with
equal keys ever meet.

A document's phrases are looked up in order. Neighbours found in the same source
document extend a factor. At the ends of factors a phrase is usually known only in
part. Such phrases are taken apart, and their windows are looked up one by one, so
factors are exact to the word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm.columns import spare_names, stored
from rentlens.sources.tables import read_table

KEY_WORDS = 8
#: Rows in a batch that goes back to Spark.
BATCH_ROWS = 50_000
BASE = 0x9E3779B97F4A7C17


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(n, base % (1 << 64), np.uint64)))


class WordHashes:
    """Hashes of all runs of a text's words, from running totals."""

    def __init__(self, text: bytes | None):
        words = (text or b"").split()
        self.n = len(words)
        single = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, self.n)
        self.totals = np.append(np.uint64(0), np.cumsum(single * _powers(BASE, self.n)[: self.n], dtype=np.uint64))
        self.shift = _powers(pow(BASE, -1, 1 << 64), self.n)

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words from ``first`` up to but without ``end``."""
        mixed = (self.totals[end] - self.totals[first]) * self.shift[first]
        return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(BASE)

    def runs(self, length: int) -> np.ndarray:
        """Hashes of every run of ``length`` words, by first word."""
        first = np.arange(max(0, self.n - length + 1))
        return self.of(first, first + length)


def phrases(text: bytes | None, length: int) -> list[np.ndarray]:
    """The phrases of a text: first and last window, key, and hash of all their words."""
    hashes = WordHashes(text)
    if hashes.n < length:
        return [np.zeros(0, kind) for kind in (np.int32, np.int32, np.int64, np.int64)]
    short = min(KEY_WORDS, length)
    keys = hashes.runs(short)
    # the upper half decides which is least, the place in the lower half prefers the first of equal ones
    least = (keys & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(keys), dtype=np.uint64)
    span, size = length - short + 1, 1
    while size < span:
        step = min(size, span - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    places = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.append(0, np.flatnonzero(np.diff(places)) + 1)
    last = np.append(first[1:] - 1, len(places) - 1)
    return [first.astype(np.int32), last.astype(np.int32), keys[places[first]].view(np.int64), hashes.of(first, last + length).view(np.int64)]


def _rows(batch: pa.RecordBatch, keep: str, names: list[str], found: Iterator[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Give back the arrays found for each row of a batch, with the row's ``keep`` column beside them."""
    places: list[int] = []
    parts: list[list[np.ndarray]] = []
    size = 0

    def collected() -> pa.RecordBatch:
        counts = [len(part[0]) for part in parts]
        owner = batch[keep].take(pa.array(np.repeat(places, counts).astype(np.int64)))
        return pa.RecordBatch.from_arrays([owner, *[pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)]], [keep, *names])

    for place, part in enumerate(found):
        places.append(place)
        parts.append(part)
        size += len(part[0])
        if size >= BATCH_ROWS:
            yield collected()
            places, parts, size = [], [], 0
    if parts:
        yield collected()


def _cut(rows: DataFrame, keep: str, fields: str, found: Callable[[pa.RecordBatch], Iterator[list[np.ndarray]]]) -> DataFrame:
    """Rows with the columns ``fields`` for the arrays that ``found`` gives for each row of a batch."""
    names = [field.split()[0] for field in fields.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rows(batch, keep, names, found(batch))

    return rows.mapInArrow(cut, f"`{keep}` long, {fields}").withColumnRenamed(keep, "document")


def _factors(docs: DataFrame, document: str, text_col: str, length: int) -> DataFrame:
    """Factors by ``document``: ``begin``, ``end`` and the ``source``, the least document that has the same words.

    ``document`` names a column of ``docs`` with numbers for its rows.
    """
    texts = lambda batch: batch[text_col].cast(pa.binary())
    index = stored(
        _cut(docs.select(document, text_col), document, "first int, last int, key long, phrase long", lambda batch: (phrases(text.as_py(), length) for text in texts(batch)))
    )
    # a key with a single place is unique, and so are the windows of its phrase
    keys = index.groupBy("key").agg(
        F.count("*").alias("places"), F.min("document").alias("source"), (F.min("phrase") < F.max("phrase")).alias("mixed")
    )
    # stored, so that the join below can split a key that very many places share
    repeated_keys = stored(keys.where("places > 1").drop("places"))
    found = stored(index.join(repeated_keys, "key"))

    # different phrases with one key may still share windows, so one example of each is taken apart
    example = [F.first(name).alias(name) for name in ("document", "first", "last")]
    mixed = stored(found.where("mixed").groupBy("key", "phrase").agg(F.count("*").alias("times"), F.min("document").alias("source"), *example))
    wanted = mixed.groupBy(F.col("document").alias(document)).agg(F.collect_list(F.struct("first", "last", "key", "times")).alias("phrases"))

    def windows(text: bytes, found: pa.Scalar) -> list[np.ndarray]:
        first, last, key, times = (found.values.field(name).to_numpy() for name in ("first", "last", "key", "times"))
        sizes = last - first + 1
        start = np.repeat(last + 1 - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        hashes = WordHashes(text).of(start, start + length)
        return [start.astype(np.int32), np.repeat(key, sizes), hashes.view(np.int64), np.repeat(times, sizes)]

    apart = _cut(
        docs.join(wanted, document), document, "start int, key long, window long, times long",
        lambda batch: (windows(text.as_py(), wanted) for text, wanted in zip(texts(batch), batch["phrases"], strict=True)),
    )
    known = apart.groupBy("key", "window").agg(F.sum("times").alias("all"), F.min("document").alias("source")).where("all > 1").drop("all")
    parts = apart.where("times = 1").join(known, ["key", "window"])

    repeated = mixed.where("times > 1").select("key", "phrase", "source")
    whole = found.where("NOT mixed").unionByName(found.where("mixed").drop("source").join(repeated, ["key", "phrase"]))
    stretches = whole.select("document", F.col("first").alias("begin"), (F.col("last") + length).alias("end"), "source").union(
        parts.select("document", F.col("start").alias("begin"), (F.col("start") + length).alias("end"), "source")
    )

    # windows of one document only; equal rows have been joined before
    order = Window.partitionBy("document").orderBy("begin", "end")
    continues = (F.col("source") == F.lag("source").over(order)) & (F.col("begin") <= F.lag("end").over(order))
    starts = stretches.distinct().withColumn("starts", F.when(continues, 0).otherwise(1))
    factors = starts.withColumn("factor", F.sum("starts").over(order)).groupBy("document", "factor", "source")
    return factors.agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("factor")


def repeated_passages(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where ``docs`` hold passages of at least ``length`` words that also stand elsewhere, in the same document or another.

    One row per factor: the document's id, ``begin`` and ``end`` (in words, the
    end not included) and ``source_id``, a document that all documents with these
    words name as their source (one of them names itself). Words are runs of
    anything but ASCII white space. Factors of a document may overlap. Documents
    without repeated passages, NULL and short texts have no rows; fully repeated
    rows share theirs.
    """
    document, number = F.xxhash64(id_col, text_col).alias("document"), F.xxhash64(id_col, text_col).alias("source")
    factors = _factors(docs.select(document, F.col(text_col).alias("text")), "document", "text", length)
    named = factors.join(docs.select(document, id_col).distinct(), "document")
    return named.join(docs.select(number, F.col(id_col).alias("source_id")).distinct(), "source").select(id_col, "begin", "end", "source_id")


def remove_passages(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words of :func:`repeated_passages`, at all places where they stand.

    The words left of each text are joined by single spaces. ``n_words`` and
    ``n_removed`` count the words before and those taken out. NULL texts become
    empty. All rows and other columns stay; columns named like the two counts are
    replaced.
    """
    document, found = spare_names(docs, "document", "factors")
    # ids may repeat, so a row is known by its id and text
    keyed = docs.withColumn(document, F.xxhash64(id_col, text_col))
    spans = _factors(keyed, document, text_col, length).groupBy(F.col("document").alias(document)).agg(F.collect_list(F.struct("begin", "end")).alias(found))

    @F.arrow_udf("struct<kept: string, n_words: long, n_removed: long>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, factors in batches:
            kept, counts = [], []
            for text, spans in zip(texts, factors, strict=True):
                words = (text.as_py() or b"").split()
                n = len(words)
                if spans.is_valid:
                    inside = np.zeros(n + 1, np.int32)
                    np.add.at(inside, spans.values.field("begin").to_numpy(), 1)
                    np.add.at(inside, spans.values.field("end").to_numpy(), -1)
                    words = [words[at] for at in np.flatnonzero(np.cumsum(inside[:n]) == 0)]
                kept.append(b" ".join(words))
                counts.append((n, n - len(words)))
            sizes = np.array(counts, np.int64).reshape(-1, 2)
            yield pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes[:, 0]), pa.array(sizes[:, 1])], ["kept", "n_words", "n_removed"])

    cleaned = keyed.join(spans, document, "left").withColumn(found, cut(F.col(text_col).cast("binary"), F.col(found)))
    columns = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    return cleaned.select(*columns, F.col(found)["kept"].alias(text_col), F.col(found)["n_words"].alias("n_words"), F.col(found)["n_removed"].alias("n_removed"))


def unique_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all ``documents`` without passages of 35 words that stand elsewhere: counts and a digest."""
    cleaned = remove_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
