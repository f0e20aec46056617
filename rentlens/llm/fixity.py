"""Audit replicas of WARC archives with Merkle trees.

Every record is hashed. The hashes of one range of offsets, in order, are hashed
into a node, ranges of nodes into larger nodes, up to one root per archive. Two
replicas with equal roots are equal. Where roots differ, only the branches that
differ are followed down, level by level, to the damaged records. Trees are
stored, so the records themselves are read once per replica.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators.lineage import cut_lineage

LEAF_RANGE = 1 << 20
FANOUT = 32


def _hash_in_order(df: DataFrame, *keys: str) -> DataFrame:
    """One ``hash`` per key over the (``place``, ``hash``) rows below it."""
    parts = F.array_sort(F.collect_list(F.struct("place", "hash")))
    lines = F.transform(parts, lambda p: F.concat_ws(" ", p["place"].cast("string"), p["hash"]))
    return df.groupBy(*keys).agg(F.sha2(F.array_join(lines, "\n").cast("binary"), 256).alias("hash"))


def merkle_tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """Tables ``archive``, ``place``, ``hash``: records by offset first, the root of each archive last."""
    hashed = records.select(
        F.coalesce("archive", F.lit("")).alias("archive"),
        F.coalesce("offset", F.lit(-1)).cast("long").alias("offset"),
        F.sha2(F.coalesce("record", F.lit("").cast("binary")), 256).alias("hash"),
    )
    # rows sent twice for one offset become one leaf
    tree = [cut_lineage(_hash_in_order(hashed.withColumn("place", F.lit(0)), "archive", "offset").withColumnRenamed("offset", "place"))]
    for level in range(levels):
        width = LEAF_RANGE if level == 0 else FANOUT
        above = tree[-1].withColumn("node", F.floor(F.col("place") / width))
        tree.append(cut_lineage(_hash_in_order(above, "archive", "node").withColumnRenamed("node", "place")))
    return tree


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which ``replica`` differs from ``primary``: ``archive``, ``offset``, ``damage`` and both hashes.

    Both tables have ``archive`` (name), ``offset`` (bytes into it) and
    ``record`` (its bytes). ``damage`` is ``changed``, ``missing`` (not in the
    replica) or ``extra`` (only there). A NULL archive counts as an archive
    without a name, a NULL offset as offset -1 and a NULL record as empty.
    Other columns are ignored.
    """
    farthest = primary.select("offset").union(replica.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels, covered = 1, LEAF_RANGE
    while covered <= farthest:
        levels, covered = levels + 1, covered * FANOUT
    left, right = merkle_tree(primary, levels), merkle_tree(replica, levels)
    suspects = None
    for level in range(levels, -1, -1):
        mine, theirs = left[level], right[level]
        if suspects is not None:
            width = LEAF_RANGE if level == 0 else FANOUT
            parents = suspects.select("archive", F.col("place").alias("node"))
            mine, theirs = (
                side.withColumn("node", F.floor(F.col("place") / width)).join(parents, ["archive", "node"], "left_semi").drop("node")
                for side in (mine, theirs)
            )
        pairs = mine.withColumnRenamed("hash", "expected").join(theirs.withColumnRenamed("hash", "found"), ["archive", "place"], "full_outer")
        suspects = pairs.where(~F.col("expected").eqNullSafe(F.col("found")))
    damage = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return suspects.select("archive", F.col("place").alias("offset"), damage.alias("damage"), "expected", "found")
