"""Top-k with a deterministic order, and top-k that keeps every row tied at the cut."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column | str]) -> DataFrame:
    """First ``k`` rows by ``order``.

    ``orderBy().limit()`` is planned as ``TakeOrderedAndProject``: every
    partition keeps its own best ``k`` and only those reach the final merge, so
    no full sort or single-partition shuffle of the input happens.
    """
    return df.orderBy(*order).limit(k)


def top_k_with_ties(
    df: DataFrame,
    k: int,
    order: Sequence[Column | str],
    partition_by: Sequence[str],
    rank_col: str = "place",
    dense: bool = False,
) -> DataFrame:
    """Rows whose ``rank()`` (or ``dense_rank()``) by ``order`` within their group is at most ``k``.

    Spark inserts a partial window-group limit before the shuffle, so each
    input partition forwards only its own top ``k`` (with ties) per group.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order)
    ranker = F.dense_rank() if dense else F.rank()
    return df.withColumn(rank_col, ranker.over(window)).where(F.col(rank_col) <= k)


def top_values(df: DataFrame, k: int, column: str) -> DataFrame:
    """Every row whose ``column`` is at least the ``k``-th largest; NULLs never are.

    Only that value is looked up, by :func:`top_k`, so rows tied at the cut
    stay where they are however many they are.
    """
    best = top_k(df.select(column).where(F.col(column).isNotNull()), k, [F.desc(column)])
    return df.where(F.col(column) >= best.select(F.min(column)).scalar())
