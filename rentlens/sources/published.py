"""Sets of stored tables that change together.

A new version of a set is written beside the old one and becomes current in one
step, when its list of files is added to the set's log. So a reader, or a job that
starts after a stop, never sees tables of two runs. A version may take over parts
of the one before, so a small change to a large table writes little.

Older versions stay on disk; delete their folders when nobody reads them any more.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.sources.tablestore import TableStore

LOG_SCHEMA = "version BIGINT, table STRING, path STRING, condition STRING"


@dataclass(frozen=True)
class Part:
    """Stored rows of a table; only those that meet the SQL ``condition`` count."""

    path: str
    condition: str = "true"

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).where(self.condition)


class PublishedTables:
    """The tables of the set ``name`` under the store's folder."""

    def __init__(self, spark: SparkSession, name: str, store: TableStore | None = None):
        self.spark = spark
        self.root = (store or TableStore(spark)).path(name)
        self.store = TableStore(spark, self.root)

    def parts(self) -> dict[str, list[Part]]:
        """What the current version of each table consists of; empty before anything is published."""
        log = self.store.read_or_empty("log", LOG_SCHEMA)
        newest = log.where(F.col("version") == log.select(F.max("version")).scalar())
        found = defaultdict(list)
        for row in newest.collect():
            found[row.table].append(Part(row.path, row.condition))
        return dict(found)

    def write(self, df: DataFrame) -> Part:
        """Store rows that a later :meth:`publish` can make part of a table."""
        part = Part(self.store.path(f"part-{uuid.uuid4()}"))
        df.write.parquet(part.path)
        return part

    def publish(self, tables: Mapping[str, DataFrame | Sequence[Part]]) -> None:
        """Make ``tables`` the current version, all at once; tables that are not named are no longer in the set."""
        parts = {name: [self.write(t)] if isinstance(t, DataFrame) else t for name, t in tables.items()}
        newest = self.store.read_or_empty("log", LOG_SCHEMA).agg(F.max("version")).first()[0] or 0
        rows = [(newest + 1, name, part.path, part.condition) for name, listed in parts.items() for part in listed]
        # one file, so either all rows are there or none
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.store.path("log"))

    def read(self, table: str) -> DataFrame:
        """The current rows of ``table``."""
        return read_parts(self.spark, self.parts()[table])


def read_parts(spark: SparkSession, parts: Sequence[Part]) -> DataFrame:
    return reduce(DataFrame.unionByName, [part.read(spark) for part in parts])
