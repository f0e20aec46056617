"""JDBC readers: whole tables, tables read in parallel slices, and pushed-down queries.

A relational source such as PostgreSQL is read through Spark's ``jdbc`` data
source. Without partitioning options Spark reads a table through one
connection in one task; ``JdbcSource.table(..., slices=n)`` instead asks the
database for the bounds of the slicing column and reads ``n`` ranges in
parallel. ``JdbcSource.query`` sends a SELECT to the database, so its filter
and projection run there rather than after a full transfer.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rentlens.sources.tables import RENTAL_TABLES, require_columns

#: Tables that film-rental databases commonly keep under another name.
SOURCE_NAMES = {"renter": "customer"}


def postgres_url(host: str, port: int | str, dbname: str) -> str:
    """JDBC URL of a PostgreSQL database."""
    return f"jdbc:postgresql://{host}:{port}/{dbname}"


def slice_options(column: str, lowest, highest, slices: int) -> dict[str, str]:
    """Reader options that split a table into ``slices`` ranges of ``column``.

    Spark turns them into one ``WHERE`` range per task; the first range also
    takes NULLs and values below ``lowest``, the last values above
    ``highest``, so no row is lost. Returns no options when a split is
    pointless (one slice, no bounds, or a single value).
    """
    if slices <= 1 or lowest is None or highest is None or highest <= lowest:
        return {}
    return {
        "partitionColumn": column,
        "lowerBound": str(lowest),
        "upperBound": str(highest + 1),
        "numPartitions": str(min(slices, highest - lowest + 1)),
    }


@dataclass(frozen=True)
class JdbcSource:
    """One set of connection settings shared by every table read.

    Credentials are passed in by the caller and never logged; ``repr`` hides them.
    """

    url: str
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    fetchsize: int = 10_000
    extra: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str) -> JdbcSource:
        """Settings of a PostgreSQL database from a JSON file with ``host``, ``dbname``, ``user``, ``password`` and ``port``."""
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        url = postgres_url(settings["host"], settings.get("port", 5432), settings["dbname"])
        return cls(url, settings.get("user"), settings.get("password"), driver="org.postgresql.Driver")

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "fetchsize": str(self.fetchsize)}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        opts.update(self.extra)
        return opts

    def _reader(self, spark: SparkSession):
        # timestamps without a zone stay as stored, whatever the session's time zone
        return spark.read.format("jdbc").option("preferTimestampNTZ", "true").options(**self.options())

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Run ``sql`` in the database and read its result."""
        return self._reader(spark).option("query", sql).load()

    def bounds(self, spark: SparkSession, table: str, column: str) -> tuple[int | None, int | None]:
        """Smallest and largest value of ``column``, computed by the database."""
        row = self.query(
            spark, f'SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table}'
        ).first()
        return (row["lo"], row["hi"]) if row is not None else (None, None)

    def table(
        self,
        spark: SparkSession,
        table: str,
        slices: int = 1,
        slice_column: str | None = None,
        check: bool = True,
    ) -> DataFrame:
        """Read ``table``; with ``slices > 1`` read ranges of ``slice_column`` in parallel.

        Spark's range split sends rows whose slicing column is NULL to the first
        slice, so every row is read exactly once.
        """
        reader = self._reader(spark).option("dbtable", table)
        if slices > 1:
            column = slice_column
            if column is None:
                column = reader.load().columns[0]
            lo, hi = self.bounds(spark, table, column)
            reader = reader.options(**slice_options(column, lo, hi, slices))
        df = reader.load()
        return require_columns(df, table) if check else df

    def catalog(
        self,
        spark: SparkSession,
        tables: Iterable[str] = RENTAL_TABLES,
        slices: int = 1,
        source_names: Mapping[str, str] = SOURCE_NAMES,
    ) -> dict[str, DataFrame]:
        """Read a named set of tables with these connection settings.

        ``source_names`` maps our table names to the database's where they differ.
        """
        read = {name: self.table(spark, source_names.get(name, name), slices=slices, check=False) for name in tables}
        return {name: require_columns(df, name) for name, df in read.items()}
