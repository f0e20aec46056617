"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators.lineage import cut_lineage


def _pull_to_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("_near")).select(
        F.col("high").alias("_node"), F.least("high", "_near").alias("_least")
    )
    return (
        both.where(F.col("low") > F.col("high"))
        .join(smallest, F.col("high") == F.col("_node"))
        .select(F.col("low").alias("high"), F.col("_least").alias("low"))
        .distinct()
    )


def _pull_smaller_together(links: DataFrame) -> DataFrame:
    """Link the smaller neighbours of a node, and the node itself, to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("_least")).withColumnRenamed("high", "_node")
    joined = links.join(smallest, F.col("high") == F.col("_node"))
    return (
        joined.where(F.col("low") != F.col("_least"))
        .select(F.col("low").alias("high"), F.col("_least").alias("low"))
        .union(smallest.select(F.col("_node").alias("high"), F.col("_least").alias("low")))
        .distinct()
    )


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """For every linked node, the smallest node it can reach: columns ``node`` and ``component``.

    ``left`` and ``right`` name the two ends of each link; links with a NULL end
    or two equal ends connect nothing. The two steps above alternate until the
    links stop changing, which leaves one star per component. Each pair of
    steps shrinks long chains by a constant factor, so the rounds grow with the
    logarithm of the longest path. Nodes with very many links are handled by
    aggregates with a map-side part and by joins whose hot keys can be split.
    """
    current = cut_lineage(
        links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .distinct()
    )
    seen = None
    while True:
        digest = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if digest == seen:
            break
        seen = digest
        current = cut_lineage(_pull_smaller_together(_pull_to_smallest(current)))
    centres = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(centres)
