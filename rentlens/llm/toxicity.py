"""Toxicity scores from character n-grams.

A linear classifier over the character n-grams that occur in a text, each
scaled by its naive Bayes log-count ratio: how much more often the n-gram occurs
in toxic than in clean labelled texts. N-grams also catch inflected and
compounded forms of words that were never labelled.

The classifier is fitted on a bounded sample of labelled texts. Scores read the
whole text of every document and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.lineage import cut_lineage
from rentlens.sources.tables import read_table

SHORTEST, LONGEST = 3, 6
BUCKET_BITS = 20
PIECE = 1 << 18
#: Characters of a code point's hash are mixed with these odd multipliers.
STEP, SPREAD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all character n-grams of the lower-cased text, one array per length and piece."""
    lowered = f" {text.lower()} "
    for at in range(0, len(lowered), PIECE):
        piece = lowered[at : at + PIECE + LONGEST - 1].encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(piece, np.uint32).astype(np.uint64)
        rolled = codes
        for size in range(2, min(LONGEST, len(codes)) + 1):
            rolled = rolled[:-1] * STEP + codes[size - 1 :]
            if size >= SHORTEST:
                yield (rolled * SPREAD) >> np.uint64(64 - BUCKET_BITS)


@dataclass(frozen=True)
class NgramModel:
    """Selected n-gram ``buckets`` with one weight each, and the log-odds of a text that has none of them."""

    buckets: np.ndarray
    weights: np.ndarray
    base: float

    def lookup(self) -> np.ndarray:
        """Position of each bucket's weight, or -1."""
        table = np.full(1 << BUCKET_BITS, -1, np.int32)
        table[self.buckets] = np.arange(len(self.buckets), dtype=np.int32)
        return table

    def score(self, text: Column) -> Column:
        """Probability between 0 and 1 that ``text`` is toxic; NULL and empty texts get the base rate."""
        model = self

        @F.arrow_udf("double")
        def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = model.lookup()
            for texts in batches:
                sums = [model.weights[present(t.as_py() or "", table)].sum() for t in texts]
                yield pa.array(1 / (1 + np.exp(-np.clip(model.base + np.array(sums, float), -500, 500))))

        return scored(text)


def present(text: str, table: np.ndarray) -> np.ndarray:
    """Positions of the selected n-grams that occur in ``text``, each once."""
    found = [hits[hits >= 0] for hits in (table[b] for b in ngram_buckets(text))]
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int32)


def _text_counts(sample: DataFrame) -> DataFrame:
    """Per n-gram bucket, how many toxic and how many clean texts it occurs in."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                parts = list(ngram_buckets(text.as_py() or ""))
                if parts:
                    counts[int(toxic.as_py()), np.unique(np.concatenate(parts))] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[1, seen]), pa.array(counts[0, seen])], ["bucket", "toxic", "clean"])

    partial = sample.mapInArrow(count, "bucket long, toxic long, clean long")
    return partial.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _fit_weights(rows: list[np.ndarray], toxic: np.ndarray, scale: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression on presence times ``scale``, by accelerated gradient steps; returns weights and intercept."""
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    cols = np.concatenate(rows).astype(np.int64)
    values = scale[cols]
    weights, base = np.zeros(len(scale)), 0.0
    ahead, ahead_base = weights, base
    # the squared length of the longest row bounds how sharply the loss can bend
    longest = np.bincount(at, values**2, len(rows)).max() + 1
    rate = 4 / longest
    for step in range(steps):
        odds = np.bincount(at, values * ahead[cols], len(rows)) + ahead_base
        error = 1 / (1 + np.exp(-np.clip(odds, -500, 500))) - toxic
        slope = np.bincount(cols, values * error[at], len(scale)) / len(rows) + penalty * ahead
        new, new_base = ahead - rate * slope, ahead_base - rate * error.mean()
        push = step / (step + 3)
        ahead, ahead_base = new + push * (new - weights), new_base + push * (new_base - base)
        weights, base = new, new_base
    return weights * scale, base


def fit_toxicity(
    labelled: DataFrame, features: int = 8192, smoothing: float = 1.0, penalty: float = 1e-6, steps: int = 1000,
    max_entries: int = 30_000_000,
) -> NgramModel:
    """Fit the classifier on ``labelled`` (``text``, ``toxic`` boolean), a table small enough to fit on.

    N-grams are ranked by their log-count ratio times the root of the number of
    texts that have them, and the best ``features`` are kept. The weights are fitted
    in the driver's memory; if all texts together hold more than ``max_entries`` of
    these n-grams, as very long ones do, a share of the texts is picked by hash. When one of the
    two classes is missing, the model returns the share of toxic rows for every
    text (0 without any rows).
    """
    sample = cut_lineage(labelled.where(F.col("toxic").isNotNull()).select("text", "toxic"))
    sizes = sample.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")).first()
    if not sizes.toxic or not sizes.clean:
        return NgramModel(np.empty(0, np.int64), np.empty(0), 500.0 if sizes.toxic else -500.0)
    toxic_share = (F.col("toxic") + smoothing) / (sizes.toxic + 2 * smoothing)
    clean_share = (F.col("clean") + smoothing) / (sizes.clean + 2 * smoothing)
    best = (
        _text_counts(sample)
        .withColumn("ratio", F.log(toxic_share / clean_share))
        .orderBy(F.desc(F.abs("ratio") * F.sqrt(F.col("toxic") + F.col("clean"))), "bucket")
        .limit(features)
        .collect()
    )
    scale = np.array([r.ratio for r in best])
    model = NgramModel(np.array([r.bucket for r in best], np.int64), scale, 0.0)

    @F.arrow_udf("array<int>")
    def selected(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = model.lookup()
        for texts in batches:
            yield pa.array([present(t.as_py() or "", table) for t in texts], pa.list_(pa.int32()))

    found = cut_lineage(sample.select("toxic", selected("text").alias("found")))
    entries = found.agg(F.sum(F.size("found"))).first()[0] or 1
    if entries > max_entries:
        found = found.where(F.pmod(F.xxhash64("found"), F.lit(1 << 20)) < (1 << 20) * max_entries / entries)
    fitted = found.toArrow()
    rows = [np.asarray(r.values, np.int32) for r in fitted["found"]]
    weights, base = _fit_weights(rows, np.asarray(fitted["toxic"], float), scale, penalty, steps)
    return NgramModel(model.buckets, weights, base)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Texts with their label: at most ``max_rows`` labelled documents, picked by a hash of the id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). A document labelled more
    than once counts as toxic if any label says so; NULL labels are ignored.
    The picked ids are few enough to be sent to every task, so texts are not shuffled.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    picked = known.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    model = fit_toxicity(labelled_sample(docs, labels))
    return docs.where(model.score(F.col("text")) < threshold)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the labels of four fifths of them.

    ``held_out`` marks the fifth (by a checksum of the id) whose labels were not used.
    Every row gets a score, repeated ones the same; texts that are NULL or empty get
    the base rate.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_toxicity(labelled_sample(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
