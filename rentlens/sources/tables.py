"""Table names, required columns and a lazy catalog over a folder of tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Columns each rental table must provide; any others are carried along unread.
TABLE_COLUMNS: Mapping[str, tuple[str, ...]] = {
    "category": ("category_id", "name", "last_update"),
    "city": ("city_id", "city", "country_id", "last_update"),
    "store": ("store_id", "manager_staff_id", "address_id", "last_update"),
    "staff": ("staff_id", "first_name", "last_name", "email", "store_id", "active", "last_update"),
    "film": (
        "film_id", "title", "description", "release_year", "language_id",
        "rental_duration", "rental_rate", "length", "replacement_cost",
        "rating", "special_features", "last_update",
    ),
    "actor": ("actor_id", "first_name", "last_name", "last_update"),
    "film_actor": ("actor_id", "film_id", "last_update"),
    "film_category": ("film_id", "category_id", "last_update"),
    "inventory": ("inventory_id", "film_id", "store_id", "last_update"),
    "renter": (
        "customer_id", "store_id", "first_name", "last_name", "email",
        "address_id", "activebool", "create_date", "last_update", "active",
    ),
    "address": (
        "address_id", "address", "address2", "district", "city_id",
        "postal_code", "phone", "last_update",
    ),
    "rental": (
        "rental_id", "rental_date", "inventory_id", "customer_id",
        "return_date", "staff_id", "last_update",
    ),
    "payment": (
        "payment_id", "customer_id", "staff_id", "rental_id", "amount",
        "payment_date",
    ),
}

# The thirteen tables of the rental database, catalog tables first.
RENTAL_TABLES: tuple[str, ...] = tuple(TABLE_COLUMNS)


class MissingColumnError(ValueError):
    """A table lacks a column that a query needs."""

    def __init__(self, table: str, column: str):
        super().__init__(f"table '{table}' has no column '{column}'")
        self.table = table
        self.column = column


def require_columns(df: DataFrame, table: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Return ``df`` unchanged, or raise naming the table and the first missing column.

    Only the schema is inspected, so no Spark job runs.
    """
    wanted = TABLE_COLUMNS.get(table, ()) if columns is None else tuple(columns)
    present = set(df.columns)
    for column in wanted:
        if column not in present:
            raise MissingColumnError(table, column)
    return df


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


#: Schemas by path, with what the files looked like when they were read.
_schemas: dict[str, tuple[tuple[int, int, int], StructType]] = {}


def _files_now(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Change time, total size and number of the files at ``path``; a table written anew differs in one of them."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    contents = files.getContentSummary(location)
    return files.getFileStatus(location).getModificationTime(), contents.getLength(), contents.getFileCount()


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files lazily, without the Spark job that finds out their schema if they haven't changed since the last read."""
    try:
        files = _files_now(spark, path)
    except Py4JJavaError:
        # a pattern, or nothing there: let Spark find the files or name the fault
        return spark.read.parquet(path)
    known = _schemas.get(path)
    if known and known[0] == files:
        return spark.read.schema(known[1]).parquet(path)
    df = spark.read.parquet(path)
    _schemas[path] = files, df.schema
    return df


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read one Parquet table lazily; the scan only reads the columns a query uses."""
    df = read_parquet(spark, table_path(root, name))
    return require_columns(df, name) if check else df


class Catalog(Mapping[str, DataFrame]):
    """Lazy, checked mapping from table name to DataFrame over one folder.

    Each table is read at most once per catalog object, so a query that uses a
    table twice shares one relation (and Spark can reuse its exchanges).
    """

    def __init__(self, spark: SparkSession, root: str, names: Iterable[str] = RENTAL_TABLES):
        self.spark = spark
        self.root = root
        self._names = tuple(names)
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
