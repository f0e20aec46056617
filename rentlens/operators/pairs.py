"""Co-occurrence counts of item pairs that share a group, balanced for large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators.skew import split_join


def co_occurrence_pairs(
    links: DataFrame,
    group_col: str,
    item_col: str,
    left_name: str = "item_a",
    right_name: str = "item_b",
    count_name: str = "shared",
    block_size: int = 1024,
) -> DataFrame:
    """For items a < b, the number of distinct groups that contain both.

    Links are made distinct first. A group of ``k`` items has ``k(k-1)/2``
    pairs; to keep one large group from landing in one task, a group with more
    than ``block_size`` items is cut into blocks by a hash of the item, and any
    two blocks meet under their own join key. What travels between tasks is not
    a row per pair but, for each item of a group, one list of the larger items
    it meets. The lists of an item come together in one task, which counts them.
    """
    distinct = (
        links.select(F.col(group_col).alias("_g"), F.col(item_col).alias("_item"))
        .where(F.col("_g").isNotNull() & F.col("_item").isNotNull())
        .distinct()
    )
    sizes = distinct.groupBy("_g").agg(F.count("*").alias("_size"))
    blocked = (
        split_join(distinct, sizes.where(F.col("_size") > 1), "_g", "_item")
        .withColumn("_blocks", F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(block_size))).cast("int"))
        .withColumn("_blk", F.pmod(F.xxhash64("_item"), F.col("_blocks")).cast("int"))
    )
    every_block = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    items = blocked.select("_g", F.col("_item").alias("_low"), F.col("_blk").alias("_i"), every_block.alias("_j"))
    lists = blocked.groupBy("_g", "_blk", "_blocks").agg(F.collect_list("_item").alias("_items"))
    lists = lists.select("_g", every_block.alias("_i"), F.col("_blk").alias("_j"), "_items").hint("merge")
    met = items.join(lists, ["_g", "_i", "_j"]).select(
        "_low", F.filter("_items", lambda item: item > F.col("_low")).alias("_larger")
    )
    pairs = met.where(F.size("_larger") > 0).repartition("_low").select(
        F.col("_low").alias(left_name), F.explode("_larger").alias(right_name)
    )
    return pairs.groupBy(left_name, right_name).agg(F.count("*").alias(count_name))
