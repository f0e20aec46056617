"""Cut a corpus into shards along a Hilbert curve through its metadata.

Several metadata columns span a grid. Walking the grid along a Hilbert curve
keeps documents together that are close in all of them, so each shard, and each
file in it, covers a narrow range of every column. Readers that filter on any of
these columns can then skip most files.

Shards hold equal numbers of rows. Ranks come from counts per grid cell and hash
slice. The number of slices grows with a cell's rows, so slices stay small however
many rows one cell holds.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm.columns import spare_names
from rentlens.operators.lineage import cut_lineage
from rentlens.operators.ordering import group_prefix_sums
from rentlens.sources.tables import read_table

BITS = 3
#: A cell has so many slices at least, and one more for each SLICE_ROWS documents.
LEAST_SLICES, SLICE_ROWS = 16, 100_000


def hilbert_order(dimensions: int, bits: int) -> list[int]:
    """For each grid cell, its place on the Hilbert curve.

    A cell's number holds ``bits`` bits of each coordinate, the first
    coordinate lowest. Each level of the curve visits the corners of a cube in
    Gray-code order, turned so that it enters next to where the last one ended.
    """
    corners = 1 << dimensions

    def turned(value: int, by: int) -> int:
        by %= dimensions
        return (value << by | value >> (dimensions - by)) & (corners - 1)

    def trailing_ones(value: int) -> int:
        return (~value & (value + 1)).bit_length() - 1

    order = [0] * (corners**bits)
    for place in range(len(order)):
        cell, entry, axis = 0, 0, 0
        for level in reversed(range(bits)):
            digit = place >> level * dimensions & (corners - 1)
            corner = turned(digit ^ digit >> 1, axis + 1) ^ entry
            for d in range(dimensions):
                cell |= (corner >> d & 1) << (d * bits + level)
            if digit:
                start = 2 * ((digit - 1) // 2)
                entry ^= turned(start ^ start >> 1, axis + 1)
                axis += trailing_ones(digit if digit % 2 else digit - 1)
            axis = (axis + 1) % dimensions
        order[cell] = place
    return order


def _quantised(docs: DataFrame, value: Column) -> Column:
    """``value`` as a number below ``2 ** BITS``, cut so that its ranges hold about equal numbers of rows.

    The cut points are at most ``2 ** BITS - 1`` values of the column; NULL falls into the first range.
    """
    cells = 1 << BITS
    valued = docs.select(value.alias("value"), F.lit(1).alias("one")).where(F.col("value").isNotNull())
    sums = cut_lineage(group_prefix_sums(valued, [], "value", "one"))
    rows = sums.agg(F.max("through")).first()[0] or 1
    ranges = sums.groupBy(F.floor(F.col("before") * cells / rows).alias("range")).agg(F.min("value").alias("first"))
    cuts = [r["first"] for r in ranges.where("range > 0").orderBy("range").collect()]
    return sum((F.coalesce((value >= F.lit(cut)).cast("int"), F.lit(0)) for cut in cuts), F.lit(0))


def shard(docs: DataFrame, dimensions: Mapping[str, Column], shards: int = 8, id_col: str = "doc_id") -> DataFrame:
    """``docs`` ordered along the curve, with ``shard`` and ``slot`` after its columns.

    ``dimensions`` maps names to the metadata expressions that span the grid.
    Shard sizes differ by at most one row, and ``slot`` counts the rows of a
    shard from 0 without gaps. Rows lie in curve order across partitions, so the
    files of a written result cover narrow ranges. Rows of one cell are ordered by
    a hash of the id. A repeated row takes a slot of its own behind the other rows
    of its slice, so copies are not read one after the other. Existing columns
    named ``shard`` and ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    curve, at, rank, first, copy = spare_names(docs, "curve", "slice", "rank", "first", "copy")
    coordinates = [F.shiftleft(_quantised(docs, value), BITS * i) for i, value in enumerate(dimensions.values())]
    order = F.lit(hilbert_order(len(dimensions), BITS))
    id_hash = F.xxhash64(F.col(id_col))
    placed = docs.withColumn(curve, F.get(order, sum(coordinates, F.lit(0))))
    # one number per cell of the grid
    slices = [LEAST_SLICES] * (1 << BITS * len(dimensions))
    for row in placed.groupBy(curve).count().collect():
        slices[row[0]] = LEAST_SLICES + row["count"] // SLICE_ROWS
    placed = placed.withColumn(at, F.pmod(id_hash, F.get(F.lit(slices), F.col(curve))).cast("int"))

    counts = cut_lineage(placed.groupBy(F.col(curve).alias("curve"), F.col(at).alias("slice")).agg(F.count("*").alias("rows")))
    preceding = (Window.unboundedPreceding, -1)
    cells = counts.groupBy("curve").agg(F.sum("rows").alias("cell_rows"))
    cells = cells.withColumn("cell_first", F.coalesce(F.sum("cell_rows").over(Window.orderBy("curve").rowsBetween(*preceding)), F.lit(0)))
    inside = F.sum("rows").over(Window.partitionBy("curve").orderBy("slice").rowsBetween(*preceding))
    starts = counts.join(cells, "curve").select(
        F.col("curve").alias(curve), F.col("slice").alias(at), (F.col("cell_first") + F.coalesce(inside, F.lit(0))).alias(first)
    )
    total = F.lit(counts.agg(F.sum("rows")).first()[0] or 1)

    # LEAST_SLICES rows for each cell, and one for each SLICE_ROWS documents
    ranged = placed.repartitionByRange(curve, at).join(F.broadcast(starts), [curve, at])
    ranged = ranged.withColumn(copy, F.row_number().over(Window.partitionBy(curve, at, id_col).orderBy(id_hash)))
    within = Window.partitionBy(curve, at).orderBy(copy, id_hash, id_col)
    ranked = ranged.withColumn(rank, F.col(first) + F.row_number().over(within) - 1)
    numbered = ranked.withColumn("shard", F.floor(F.col(rank) * shards / total).cast("int"))
    start = F.ceil(F.col("shard") * total / shards)
    return numbered.withColumn("slot", F.col(rank) - start).select(*docs.columns, "shard", "slot")


def metadata_dimensions() -> dict[str, Column]:
    """Language, source and text length: what readers of a corpus filter on."""
    return {"lang": F.col("lang"), "source": F.col("source"), "length": F.coalesce(F.octet_length("text"), F.lit(0))}


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """The shard and slot of all ``documents``, with each text's size in bytes plus one and its CRC-32."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "lang",
        "source",
    )
    placed = shard(docs, {"lang": F.col("lang"), "source": F.col("source"), "length": F.col("size")}, shards)
    return placed.select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
