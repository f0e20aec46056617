"""Collapse a feed of row versions to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_versions(
    df: DataFrame,
    key: str | Sequence[str] = "rental_id",
    version: str = "last_update",
) -> DataFrame:
    """Keep, for every key, the row with the largest ``version``.

    Rows that tie on (key, version) are identical copies in the rental feed,
    so every column can be taken independently with ``max_by(column,
    version)``: a hash aggregate with a map-side partial step, no sort, and
    repeated versions combined before the shuffle. Catalyst drops the
    ``max_by`` of every column a caller does not use.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != version]
    newest = df.groupBy(*keys).agg(
        *[F.max_by(c, version).alias(c) for c in others],
        F.max(version).alias(version),
    )
    return newest.select(*df.columns)


def dedup_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key for tables whose rows sharing a key are identical copies.

    Planned as a hash aggregate with a map-side partial step, so copies are
    combined before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)
