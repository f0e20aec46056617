"""Near-duplicate documents by SimHash fingerprints.

Every text gets a 64-bit fingerprint of its word shingles. Two texts are linked
when their fingerprints differ in at most ``max_bits`` bits, and documents that
links connect form one group.

Comparing all fingerprints is avoided by embedding each one as a vector of bit
counts: the 64 bits are cut into 32 segments of two bits, and a coordinate is
the number of ones in a segment. The Manhattan distance of two such vectors
never exceeds the number of differing bits. The segments are dealt into
``max_bits // 3 + 1`` bands, so a linked pair is at most two steps apart in some
band. Each band is a grid whose cells are its count vectors. A fingerprint is
listed in its own cell and in those one step away, so two that are two steps apart
meet half-way. Links are always verified on the full fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm.columns import spare_names
from rentlens.operators.components import connected_components
from rentlens.operators.lineage import cut_lineage
from rentlens.sources.tables import read_table

SEGMENTS = 32
LOW_BITS = 0x5555555555555555
HASH_SEED = 42
CHUNK = 1 << 16
#: Up to so many members of a cell are all compared with each other.
FEW = 16


def _count_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit ``hashes`` have each bit set, lowest bit first."""
    counts = np.zeros(64, np.int64)
    every_eighth = np.uint64(0x0101010101010101)
    padded = np.pad(hashes, (0, -len(hashes) % 255)).reshape(-1, 255)
    for shift in range(8):
        # sums of up to 255 ones fit the byte that holds them
        sums = ((padded >> np.uint64(shift)) & every_eighth).sum(axis=1)
        counts[shift::8] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return counts


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as an unsigned number; zero when it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - shingle_words + 1]
    ends = ends[shingle_words - 1 :]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist(), strict=True)
        counts += _count_bits(np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64))
    bits = np.packbits(2 * counts > len(starts), bitorder="little")
    return int(bits.view(np.uint64)[0])


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash fingerprint of ``text`` as a signed 64-bit number.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    each run of ``shingle_words`` words is hashed (a shorter text as a whole).
    A bit is set when more than half of the hashes have it. NULL and texts
    without words give zero.
    """

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.array(prints.view(np.int64))

    return hashed(text.cast("binary"))


def _bit_counts(value: Column) -> Column:
    """Two-bit fields that each hold how many of the same two bits of ``value`` are set."""
    above = F.shiftrightunsigned(value, 1)
    both = F.shiftleft(value.bitwiseAND(above).bitwiseAND(F.lit(LOW_BITS)), 1)
    return both.bitwiseOR(value.bitwiseXOR(above).bitwiseAND(F.lit(LOW_BITS)))


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def in_cells(prints: DataFrame, max_bits: int, near: bool = True) -> DataFrame:
    """List each value of ``prints.fingerprint`` by ``band`` under its ``cell`` and, if ``near``, those one step away."""
    bands = max_bits // 3 + 1
    counted = prints.select("fingerprint", _bit_counts(F.col("fingerprint")).alias("counts"))
    sides = []
    for band in range(bands):
        segments = range(band, SEGMENTS, bands)
        cell = F.col("counts").bitwiseAND(_signed(sum(3 << 2 * s for s in segments)))
        cells = [cell]
        for s in segments if near else ():
            count = F.shiftrightunsigned("counts", 2 * s).bitwiseAND(F.lit(3))
            # flipping the low bit moves a count between 0 and 1, flipping both between 1 and 2
            cells.append(F.when(count < 2, cell.bitwiseXOR(_signed(1 << 2 * s))))
            cells.append(F.when(count > 0, cell.bitwiseXOR(_signed(3 << 2 * s))))
        sides.append(F.struct(F.lit(band).alias("band"), F.array_compact(F.array(*cells)).alias("cells")))
    at = counted.select("fingerprint", F.explode(F.array(*sides)).alias("at"))
    return at.select("fingerprint", "at.band", F.explode("at.cells").alias("cell"))


def _close(one: str, other: str, max_bits: int) -> Column:
    return F.bit_count(F.col(one).bitwiseXOR(F.col(other))) <= max_bits


def linked_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``low < high`` of the distinct values in ``prints.fingerprint`` that differ in few bits.

    A pair may appear once for each cell in which it meets.
    """
    apart = max_bits // (max_bits // 3 + 1)
    own = in_cells(prints, max_bits, near=apart > 1).withColumnRenamed("fingerprint", "low")
    near = in_cells(prints, max_bits, near=apart > 0).withColumnRenamed("fingerprint", "high")
    met = own.join(near, ["band", "cell"]).where("low < high")
    return met.where(_close("low", "high", max_bits)).select("low", "high")


def _pairs_in_cells(members: DataFrame) -> DataFrame:
    """Pairs of ``low`` and ``high`` rows of ``members`` that share a cell and have components in this order."""
    member = F.struct("fingerprint", "component")
    low, high = (members.select("band", "cell", member.alias(side)) for side in ("low", "high"))
    return low.join(high, ["band", "cell"]).where("low.component < high.component")


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """Map each fingerprint that has links to the ``component`` it belongs to.

    Many near copies of one text have a link for almost every pair, and few of those
    links are needed to connect them. So in a cell with more than ``FEW`` members, they
    are first compared with its smallest and largest only. Then pairs are searched for
    links between the groups found so far, which adds what the first step has missed.
    """
    cell = Window.partitionBy("band", "cell")
    ends = {"members": F.count("*").over(cell), "first": F.min("fingerprint").over(cell), "last": F.max("fingerprint").over(cell)}
    met = cut_lineage(in_cells(prints, max_bits).withColumns(ends).where("members > 1"))
    close = _close("low.fingerprint", "high.fingerprint", max_bits)
    few = _pairs_in_cells(met.where(F.col("members") <= FEW).withColumn("component", F.col("fingerprint")))
    many = met.where(F.col("members") > FEW)
    to_ends = many.select("fingerprint", F.explode(F.array("first", "last")).alias("end")).where(_close("fingerprint", "end", max_bits))
    found = few.where(close).select("low.fingerprint", F.col("high.fingerprint").alias("end")).union(to_ends)
    joined = cut_lineage(connected_components(found, "fingerprint", "end"))
    grouped = many.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    between = _pairs_in_cells(grouped.withColumn("component", F.coalesce("component", "fingerprint"))).where(close)
    links = joined.union(between.select("low.component", "high.component"))
    return connected_components(links, "node", "component").withColumnRenamed("node", "fingerprint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id among the documents that links connect
    to this one, itself included. Equal texts share a fingerprint and are
    compared once. Texts that are NULL or have no words share fingerprint zero
    and link like any other. A NULL id is never the smallest; a group without
    any id has a NULL component. Repeated rows stay, other columns are ignored.
    """
    hashed = cut_lineage(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("fingerprint")))
    prints = cut_lineage(hashed.groupBy("fingerprint").agg(F.min("id").alias("smallest")))
    grouped = prints.join(_groups(prints, max_bits), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    # both are stored, so that the joins can split a component or fingerprint with very many rows
    smallest = cut_lineage(grouped.groupBy("component").agg(F.min("smallest").alias("component_id")))
    named = cut_lineage(grouped.join(smallest, "component").select("fingerprint", "component_id"))
    return hashed.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """The rows of ``docs`` with one document left of each near-duplicate group.

    The document with the smallest id stays (NULL ids come last, equal ids are
    decided by a hash of the text), with all its columns. Of fully repeated
    rows one stays.
    """
    text_hash = F.xxhash64(F.col(text_col))
    hashed = cut_lineage(
        docs.select(
            F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), text_hash.alias("hash")).alias("row"),
            simhash(F.col(text_col), shingle_words).alias("fingerprint"),
        )
    )
    prints = cut_lineage(hashed.groupBy("fingerprint").agg(F.min("row").alias("row")))
    kept = (
        prints.join(_groups(prints, max_bits), "fingerprint", "left")
        .groupBy(F.coalesce("component", "fingerprint"))
        .agg(F.min("row").alias("row"))
    )
    id_hash, hash_col = spare_names(docs, "id_hash", "text_hash")
    kept = kept.select(F.xxhash64("row.id").alias(id_hash), F.col("row.hash").alias(hash_col))
    keys = [id_hash, hash_col]
    keyed = docs.withColumns({id_hash: F.xxhash64(F.col(id_col)), hash_col: text_hash})
    return keyed.dropDuplicates(keys).join(kept, keys, "left_semi").select(*docs.columns)


def simhash_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: four-word shingles, at most four differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
