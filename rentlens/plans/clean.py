"""Build tables that a database with keys and references would accept."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.plans.common import current_rentals
from rentlens.sources.published import PublishedTables

#: The id column of each table that others refer to. A column of that name in another table is a reference.
IDS = {
    "city": "city_id", "address": "address_id", "store": "store_id", "staff": "staff_id", "category": "category_id", "film": "film_id",
    "actor": "actor_id", "inventory": "inventory_id", "renter": "customer_id", "rental": "rental_id",
}
#: Tables after those they refer to. Stores and employees refer to each other.
ORDER = (
    "city", "address", "store", "staff", "category", "film", "actor", "film_category", "film_actor", "inventory", "renter", "rental", "payment",
)
MUTUAL = ("store", "staff")


def references(table: str, columns: list[str]) -> dict[str, str]:
    """The referring columns of a table and the tables they refer to."""
    found = {column: parent for parent, column in IDS.items() if parent != table and column in columns}
    return found | ({"manager_staff_id": "staff"} if "manager_staff_id" in columns else {})


def with_reason(rows: DataFrame, table: str, ids: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``reason``: the first column whose value no row of ``ids`` has, NULL if all references hold.

    A key that very many rows refer to stays whole in its join, which adaptive
    execution can split.
    """
    checked, reasons = rows, []
    for column, parent in references(table, rows.columns).items():
        known = ids[parent].select(F.col(IDS[parent]).alias(column), F.lit(True).alias(f"_{column}"))
        checked = checked.join(known, column, "left")
        reasons.append(F.when(F.col(column).isNotNull() & F.col(f"_{column}").isNull(), F.lit(column)))
    if table == "film":
        reasons.append(F.when(F.col("film_id").isNull(), F.lit("film_id")))
    return checked.select(*rows.columns, F.coalesce(*reasons, F.lit(None).cast("string")).alias("reason"))


def build_clean_database(spark: SparkSession, tables: Mapping[str, DataFrame], name: str = "clean_database") -> DataFrame:
    """Publish the largest clean part of ``tables`` and the rejected rows (``rejected_<table>``, with a ``reason``); count both.

    Repeated rows are kept once and each rental in its newest version. A row is
    rejected when it refers to a row that is missing or rejected itself. Tables are
    checked after those they refer to. Stores and employees refer to each other, so
    those two small tables are checked in turn until no more rows go.
    """
    published = PublishedTables(spark, name)
    single = {table: (current_rentals(rows) if table == "rental" else rows.distinct()) for table, rows in tables.items()}
    ids: dict[str, DataFrame] = {}
    judged = {}

    def judge(table: str) -> int:
        judged[table] = published.write(with_reason(single[table], table, ids)).read(spark)
        clean = judged[table].where("reason IS NULL")
        if table in IDS:
            ids[table] = clean.select(IDS[table]).distinct()
        return clean.count()

    for table in MUTUAL:
        ids[table] = single[table].select(IDS[table]).distinct()
    for table in ORDER:
        if table == MUTUAL[0]:
            before = None
            while before != (before := [judge(each) for each in MUTUAL]):
                pass
        elif table not in MUTUAL:
            judge(table)

    parts = {table: judged[table].where("reason IS NULL").drop("reason") for table in ORDER}
    published.publish(parts | {f"rejected_{table}": judged[table].where("reason IS NOT NULL") for table in ORDER})
    counts = []
    for table in ORDER:
        counted = judged[table].agg(F.count("*").alias("candidates"), F.count("reason").alias("rows_rejected"))
        counts.append(counted.withColumn("rows_read", tables[table].select(F.count("*")).scalar()).select(
            F.lit(table).alias("table"), "rows_read", (F.col("rows_read") - F.col("candidates")).alias("rows_dropped"), "rows_rejected",
            (F.col("candidates") - F.col("rows_rejected")).alias("rows_clean"),
        ))
    return reduce(DataFrame.unionByName, counts)
