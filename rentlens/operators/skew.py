"""Joins to a lookup table when one key may hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 8


def part_of(*columns: str, parts: int = PARTS) -> Column:
    """A number below ``parts`` by a hash of ``columns``, so a task run again deals its rows the same way."""
    return F.pmod(F.xxhash64(*columns), F.lit(parts))


def every_part(parts: int = PARTS) -> Column:
    """Repeat a row once per part."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint")))


def split_join(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` to the much smaller ``lookup`` on ``key``, with every key split into parts.

    A plain join sends all rows of a key to one task, and a left join all rows
    without a key. Here the rows of a key are dealt by a hash of ``spread_by``
    and the lookup rows are repeated for each part. They are never broadcast:
    Spark estimates the size of a table before its rows are repeated.
    """
    columns = [spread_by] if isinstance(spread_by, str) else spread_by
    dealt = rows.withColumn("_part", part_of(*columns))
    repeated = lookup.withColumn("_part", every_part()).hint("merge")
    return dealt.join(repeated, [key, "_part"], how).drop("_part")
