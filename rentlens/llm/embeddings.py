"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random (sign flips and fast Hadamard transforms) and
hashed to the axis it lies closest to. A few such hashes form a bucket of one
table, and several tables are built. Besides its own bucket a vector also probes
those of the axes it nearly chose. Vectors that meet in a bucket are compared by
exact cosine.

A bucket of many vectors is cut into chunks that are compared pair by pair in
separate tasks, and tasks return counts per vector instead of pairs. Equal vectors
are compared once and count as often as they occur, so copies cost no comparisons.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.columns import stored
from rentlens.operators.components import connected_components
from rentlens.operators.lineage import cut_lineage
from rentlens.sources.tables import read_table

CHUNK_ROWS = 256
#: Axes of one hash that a probe may fall back to, its own included.
CHOICES = 4


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    width = 1
    while width < rows.shape[1]:
        halves = rows.reshape(len(rows), -1, 2, width)
        rows = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(rows.shape)
        width *= 2
    return rows / np.sqrt(rows.shape[1])


@dataclass(frozen=True)
class CrossPolytope:
    """Bucket numbers of vectors: ``tables`` tables of ``hashes`` hashes, each probed ``probes`` times."""

    tables: int = 8
    hashes: int = 3
    probes: int = 8
    seed: int = 11

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """Array (vector, table, probe); the first probe is the vector's own bucket."""
        size = 1 << max(1, (unit.shape[1] - 1).bit_length())
        signs = np.random.default_rng(self.seed).choice([-1.0, 1.0], (self.tables, self.hashes, 3, size))
        padded = np.pad(unit, ((0, 0), (0, size - unit.shape[1])))
        combinations = np.array(list(itertools.product(range(min(CHOICES, size)), repeat=self.hashes)))
        found = np.empty((len(unit), self.tables, self.probes), np.int64)
        for table in range(self.tables):
            codes = losses = 0
            for place in range(self.hashes):
                turned = padded
                for flips in signs[table, place]:
                    turned = hadamard(turned * flips)
                length = np.abs(turned)
                axes = np.argsort(-length, axis=1, kind="stable")[:, :CHOICES]
                near = np.take_along_axis(length, axes, 1)
                code = 2 * axes + (np.take_along_axis(turned, axes, 1) < 0)
                codes = codes * (2 * size) + code[:, combinations[:, place]]
                losses = losses + ((near[:, :1] - near) ** 2)[:, combinations[:, place]]
            best = np.argsort(losses, axis=1, kind="stable")[:, : self.probes]
            found[:, table] = np.take_along_axis(codes, best, 1) * self.tables + table
        return found


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Rows of equally long finite vectors, scaled to length one in double precision."""
    rows = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def first_meeting(own: np.ndarray, probed: np.ndarray) -> np.ndarray:
    """For pairs of (own buckets of one, all buckets of the other), the smallest common bucket per pair."""
    met = (own[:, :, None] == probed).any(axis=2)
    return np.where(met, own, np.iinfo(np.int64).max).min(axis=1)


def count_links(
    bucket: int, rows: np.ndarray, copies: np.ndarray, chunks: np.ndarray, own: np.ndarray, unit: np.ndarray, buckets: np.ndarray, least: float
) -> Iterator[tuple[int, int, int]]:
    """Compare the vectors of one bucket, or of two chunks of it.

    Yields (row, links, smallest row it is connected to here); a link counts once
    for each of the other vector's ``copies``. ``buckets`` (vector, table, probe)
    has all buckets of each vector: a pair counts only in the smallest one in which
    it meets, so it counts once over all tables.
    """
    close = unit @ unit.T >= least
    close &= own[:, None] | own[None, :]
    if chunks.min() != chunks.max():
        close &= chunks[:, None] != chunks[None, :]
    left, right = np.nonzero(np.triu(close, 1))
    if not len(left):
        return
    counted = np.zeros(len(left), bool)
    for at in range(0, len(left), 1 << 16):
        a, b = buckets[left[at : at + (1 << 16)]], buckets[right[at : at + (1 << 16)]]
        counted[at : at + (1 << 16)] = np.minimum(first_meeting(a[:, :, 0], b), first_meeting(b[:, :, 0], a)) == bucket
    left, right = left[counted], right[counted]
    links = np.zeros(len(rows), np.int64)
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    reach = rows.copy()
    while True:
        lower = reach.copy()
        np.minimum.at(lower, left, reach[right])
        np.minimum.at(lower, right, reach[left])
        if (lower == reach).all():
            break
        reach = lower
    for at in np.flatnonzero(links):
        yield int(rows[at]), int(links[at]), int(reach[at])


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9, hasher: CrossPolytope | None = None
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their cosine is at least ``least``. ``n_links`` counts the
    others linked directly, ``component_id`` is the smallest id that links reach,
    and ``kept`` says whether that is the vector's own. NULL, empty or zero
    vectors and those with NULL or non-finite parts link with nothing, nor do
    vectors of different lengths. Repeated rows are vectors of their own.

    The search is approximate: with the default hashes more than 99 % of pairs at
    the threshold are found, and nearly all closer ones. Beyond some ten million
    vectors, four hashes with more tables keep buckets small.
    """
    hasher = hasher or CrossPolytope()
    parts = F.col(vector_col)
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(parts, lambda x: x != 0)
    numbered = cut_lineage(
        vectors.select(F.col(id_col).alias("id"), F.when(finite, parts).alias("vector"), F.monotonically_increasing_id().alias("row"))
    )
    # equal vectors have equal pairs of hashes
    content = F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).alias("content")
    usable = numbered.where("vector is not null").select("row", content, "vector", F.size("vector").alias("length"))
    examples = cut_lineage(usable.groupBy("content").agg(F.min("row").alias("example"), F.count("*").alias("copies")))
    different = usable.join(examples.select(F.col("example").alias("row"), "copies"), "row").select("row", "copies", "length", "vector")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch["length"])
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                buckets = hasher.buckets(unit_vectors(part["vector"]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(buckets.reshape(len(buckets), -1)))], [*part.schema.names, "buckets"])

    kind = different.schema["vector"].dataType.simpleString()
    with_buckets = stored(different.mapInArrow(hashed, f"row long, copies long, length int, vector {kind}, buckets array<long>"))
    placed = cut_lineage(with_buckets.select("row", "length", F.posexplode("buckets").alias("probe", "bucket")))
    placed = placed.withColumn("own", F.col("probe") % hasher.probes == 0)
    sizes = placed.groupBy("length", "bucket").agg(F.count("*").alias("rows"), F.count_if("own").alias("owners")).where("rows > 1 and owners > 0")
    chunks = F.ceil(F.col("rows") / CHUNK_ROWS).cast("int")
    chunked = placed.join(sizes, ["length", "bucket"]).withColumns({"chunks": chunks, "chunk": F.pmod(F.xxhash64("row"), chunks).cast("int")})
    dealt = chunked.select("length", "bucket", "row", "own", "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
    keys = ["length", "bucket", "low", "high"]
    meeting = dealt.join(with_buckets.drop("length"), "row").select(
        "length", "bucket", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "row", "copies", "chunk", "own", "vector", "buckets"
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        schema = pa.schema([("row", pa.int64()), ("links", pa.int64()), ("reach", pa.int64())])

        def results(table: pa.Table) -> pa.RecordBatch:
            marks = np.stack([np.asarray(table[k]) for k in keys])
            starts = np.flatnonzero(np.append(True, (marks[:, 1:] != marks[:, :-1]).any(axis=0)))
            found: list[tuple[int, int, int]] = []
            rows, copies, chunk, own = (np.asarray(table[c]) for c in ("row", "copies", "chunk", "own"))
            vector = table["vector"].combine_chunks()
            buckets = np.asarray(table["buckets"].combine_chunks().flatten()).reshape(len(rows), hasher.tables, hasher.probes)
            for a, b in zip(starts, [*starts[1:], len(rows)], strict=True):
                if b - a > 1:
                    found += count_links(
                        int(marks[1, a]), rows[a:b], copies[a:b], chunk[a:b], own[a:b], unit_vectors(vector[a:b]), buckets[a:b], least
                    )
            columns = zip(*found, strict=True) if found else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

        # a group may go on in the next batch, so its rows wait for that
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*waiting, batch])
            marks = np.stack([np.asarray(table[k]) for k in keys])
            last = int(np.flatnonzero(np.append(True, (marks[:, 1:] != marks[:, :-1]).any(axis=0)))[-1])
            if last:
                yield results(table.slice(0, last))
            waiting = table.slice(last).combine_chunks().to_batches()
        if waiting:
            yield results(pa.Table.from_batches(waiting))

    grouped = meeting.repartition(*keys).sortWithinPartitions(*keys)
    found = cut_lineage(grouped.mapInArrow(compared, "row long, links long, reach long"))
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    components = connected_components(found, "row", "reach").withColumnRenamed("node", "row")
    grouped = cut_lineage(
        examples.withColumnRenamed("example", "row").join(links, "row", "left").join(components, "row", "left")
        .select("content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "row").alias("component"))
    )
    every = numbered.select("id", "row", F.when(F.col("vector").isNotNull(), content).alias("content"))
    joined = every.join(grouped, "content", "left").withColumn("component", F.coalesce("component", "row"))
    # stored, like the table above, so that the join can split a very large group
    smallest = cut_lineage(joined.groupBy("component").agg(F.min("id").alias("component_id")))
    return joined.join(smallest, "component").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``: cosine of 0.9 or more."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
