"""Cleaning and checking the raw exports: blank rows, duplicates, versions and references."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators import cut_lineage, newest_versions, split_join
from rentlens.plans.common import current_rentals, unique_payments
from rentlens.sources.tablestore import TableStore


def film_drop_blank_rows(film: DataFrame) -> DataFrame:
    """Film rows with at least one non-NULL column; partly blank and repeated rows stay."""
    return film.dropna(how="all")


FILM_DROP_BLANK_ROWS_SQL = """
SELECT * FROM film
WHERE NOT (film_id IS NULL AND title IS NULL AND description IS NULL AND release_year IS NULL
           AND language_id IS NULL AND rental_duration IS NULL AND rental_rate IS NULL AND length IS NULL
           AND replacement_cost IS NULL AND rating IS NULL AND special_features IS NULL AND last_update IS NULL)
"""


def film_extract_sql(rating: str = "PG-13", table: str = "film") -> str:
    """SELECT that a source database runs to extract the films of one rating."""
    quoted = rating.replace("'", "''")
    return f"SELECT film_id, title, rental_rate FROM {table} WHERE rating = '{quoted}'"


def film_query_extract(film: DataFrame, rating: str = "PG-13") -> DataFrame:
    """Films of one rating (exact match) with id, title and rental rate.

    Over Parquet the equality filter and the three-column projection are
    pushed into the scan (``PushedFilters`` and ``ReadSchema`` in the plan);
    over a database, run :func:`film_extract_sql` through
    ``JdbcSource.query`` so the database does the filtering.
    """
    return film.where(F.col("rating") == F.lit(rating)).select("film_id", "title", "rental_rate")


def extract_films_from_database(spark, source, rating: str = "PG-13") -> DataFrame:
    """Films of one rating read through ``source`` (a ``JdbcSource``): the database filters and projects."""
    return source.query(spark, film_extract_sql(rating))


FILM_QUERY_EXTRACT_SQL = """
SELECT film_id, title, rental_rate FROM film WHERE rating = 'PG-13'
"""


def payment_dedup(payment: DataFrame) -> DataFrame:
    """One row per payment_id with all columns as stored."""
    return unique_payments(payment).select(
        "payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date"
    )


PAYMENT_DEDUP_SQL = """
SELECT DISTINCT payment_id, customer_id, staff_id, rental_id, amount, payment_date FROM payment
"""

RENTAL_COLUMNS = ("rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update")


def rental_current_state(rental: DataFrame) -> DataFrame:
    """One row per rental_id: the version with the largest last_update, all columns as stored."""
    return current_rentals(rental).select(*RENTAL_COLUMNS)


RENTAL_CURRENT_STATE_SQL = """
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM (
  SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
) WHERE rn = 1
"""


BLOCK_SIZE = 1_000_000


def in_blocks(df: DataFrame, key: str | Sequence[str], block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``id_block``, the range of ``block_size`` keys that the row's key (the first of several) lies in."""
    first = key if isinstance(key, str) else key[0]
    return df.withColumn("id_block", F.floor(F.col(first) / F.lit(block_size)))


def touched_blocks(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """The rows of a table partitioned by ``id_block`` in blocks that ``incoming`` has rows for.

    The lowest and highest block prune the table's partitions when the query is
    planned, and the list of blocks prunes those between when it runs. That list
    has one number per block at most, so it is small enough to send everywhere.
    """
    lowest, highest = incoming.agg(F.min("id_block"), F.max("id_block")).first()
    within = F.col("id_block").between(F.lit(lowest), F.lit(highest))
    blocks = incoming.where(within).select("id_block").distinct()
    return current.where(within).join(F.broadcast(blocks), "id_block", "left_semi")


def upsert_current_state(
    versions: DataFrame,
    table: str,
    key: str | Sequence[str] = "rental_id",
    version: str = "last_update",
    block_size: int = BLOCK_SIZE,
    store: TableStore | None = None,
) -> None:
    """Merge row versions into a current-state table keyed by ``key``; the newest version wins.

    The table is partitioned by ``id_block = floor(key / block_size)``. A merge
    reads only the blocks the incoming rows touch, keeps the newest
    version per key over old and new rows, and replaces just those blocks
    (dynamic partition overwrite). Because the newest version always wins and
    equal versions are identical, merging batches in any order or merging the
    same rows again gives the same table. Feeds that arrive roughly in key
    order touch few blocks per merge; ``block_size`` trades the number of
    partitions against the bytes rewritten per touched block.

    The touched blocks are joined to the table on the block column, so the scan
    reads their partitions only, and rows are gathered by block before writing,
    so files grow with the data.
    """
    tables = store or TableStore(versions.sparkSession)
    incoming = cut_lineage(in_blocks(newest_versions(versions, key, version), key, block_size))
    tables.finish_write(table, ["id_block"])
    if tables.exists(table):
        current = tables.read(table)
        touched = touched_blocks(current, incoming)
        incoming = newest_versions(touched.unionByName(incoming.select(*current.columns)), key, version)
        incoming = incoming.select(*current.columns)
    tables.overwrite_partitions(table, incoming.hint("rebalance", "id_block"), ["id_block"])


RENTAL_SCHEMA = (
    "rental_id BIGINT, rental_date TIMESTAMP_NTZ, inventory_id BIGINT, customer_id BIGINT, "
    "return_date TIMESTAMP_NTZ, staff_id BIGINT, last_update TIMESTAMP_NTZ"
)


def current_state_table(
    spark, table: str, store: TableStore | None = None, schema: str = RENTAL_SCHEMA
) -> DataFrame:
    """Read a current-state table written by :func:`upsert_current_state` without its block column.

    An empty ``schema`` frame stands in while no row has been merged yet.
    """
    return (store or TableStore(spark)).read_or_empty(table, schema).drop("id_block")


# Checks in order; the first that fails is the row's reason.
QUARANTINE_REASONS = ("null_inventory", "return_before_rental", "unknown_inventory", "unknown_customer")


def rental_validation(rental: DataFrame, inventory: DataFrame, renter: DataFrame) -> DataFrame:
    """Every rental row with ``reason``: the first failed check, NULL when the row is clean.

    Existence is tested by left joins to the distinct ids, which keeps every
    input row (repeats included) exactly once.
    """
    copies = inventory.select("inventory_id").distinct().withColumn("_copy_known", F.lit(True))
    renters = renter.select("customer_id").distinct().withColumn("_renter_known", F.lit(True))
    checked = split_join(rental, copies, "inventory_id", "rental_id", "left")
    checked = split_join(checked, renters, "customer_id", "rental_id", "left")
    reason = (
        F.when(F.col("inventory_id").isNull(), F.lit(QUARANTINE_REASONS[0]))
        .when(F.col("return_date") < F.col("rental_date"), F.lit(QUARANTINE_REASONS[1]))
        .when(F.col("_copy_known").isNull(), F.lit(QUARANTINE_REASONS[2]))
        .when(F.col("_renter_known").isNull(), F.lit(QUARANTINE_REASONS[3]))
    )
    return checked.select(*rental.columns, reason.alias("reason"))


def rental_validate_quarantine(rental: DataFrame, inventory: DataFrame, renter: DataFrame) -> DataFrame:
    """Quarantined rental rows with their rental_id, last_update and reason."""
    return (
        rental_validation(rental, inventory, renter)
        .where(F.col("reason").isNotNull())
        .select("rental_id", "last_update", "reason")
    )


RENTAL_VALIDATE_QUARANTINE_SQL = """
SELECT rental_id, last_update,
       CASE WHEN inventory_id IS NULL THEN 'null_inventory'
            WHEN return_date < rental_date THEN 'return_before_rental'
            WHEN inventory_id NOT IN (SELECT inventory_id FROM inventory) THEN 'unknown_inventory'
            WHEN customer_id NOT IN (SELECT customer_id FROM renter) THEN 'unknown_customer' END AS reason
FROM rental
WHERE inventory_id IS NULL OR return_date < rental_date
   OR inventory_id NOT IN (SELECT inventory_id FROM inventory)
   OR customer_id NOT IN (SELECT customer_id FROM renter)
"""


CLEAN = "clean"


def split_validated(validated: DataFrame, table: str, store: TableStore | None = None) -> None:
    """Write validated rows to ``table``, partitioned by reason, in one pass.

    Passing rows go to a partition of their own, whose files have just the columns
    of the feed (:func:`clean_rows`); the others are the quarantine
    (:func:`quarantined_rows`).
    """
    tables = store or TableStore(validated.sparkSession)
    tables.overwrite(table, validated.withColumn("reason", F.coalesce("reason", F.lit(CLEAN))), ["reason"])


def clean_rows(spark, table: str, store: TableStore | None = None) -> DataFrame:
    """The rows that passed every check, unchanged."""
    return (store or TableStore(spark)).read_or_empty(f"{table}/reason={CLEAN}", RENTAL_SCHEMA)


def quarantined_rows(spark, table: str, store: TableStore | None = None) -> DataFrame:
    """The rows that failed a check, with the ``reason``."""
    return (store or TableStore(spark)).read_or_empty(table, f"{RENTAL_SCHEMA}, reason STRING").where(F.col("reason") != CLEAN)


# Foreign keys between the rental tables: (child table, column, parent table).
RELATIONS: tuple[tuple[str, str, str], ...] = (
    ("film_actor", "film_id", "film"),
    ("film_actor", "actor_id", "actor"),
    ("film_category", "film_id", "film"),
    ("film_category", "category_id", "category"),
    ("inventory", "film_id", "film"),
    ("inventory", "store_id", "store"),
    ("renter", "store_id", "store"),
    ("renter", "address_id", "address"),
    ("store", "address_id", "address"),
    ("address", "city_id", "city"),
    ("rental", "inventory_id", "inventory"),
    ("rental", "customer_id", "renter"),
    ("payment", "rental_id", "rental"),
    ("payment", "customer_id", "renter"),
)


def referential_integrity_report(
    tables, relations: Sequence[tuple[str, str, str]] = RELATIONS
) -> DataFrame:
    """Per relation ``child.column``: child rows, NULL references and references to no parent row.

    Child references are first counted per distinct value (a map-side
    partial aggregate), so a value held by a third of the rows reaches the
    join as one row; the counts are then left-joined to the parent's
    distinct ids. The fourteen results are unioned into one.
    """
    parts = []
    for child, column, parent in relations:
        parent_ids = tables[parent].select(F.col(column).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
        parent_ids = parent_ids.withColumn("_found", F.lit(True))
        refs = (
            tables[child].groupBy(F.col(column).alias("_ref")).agg(F.count("*").alias("_rows"))
            .join(parent_ids, "_ref", "left")
        )
        parts.append(
            refs.agg(
                F.sum("_rows").alias("child_rows"),
                F.sum(F.when(F.col("_ref").isNull(), F.col("_rows")).otherwise(F.lit(0))).alias("null_refs"),
                F.sum(
                    F.when(F.col("_ref").isNotNull() & F.col("_found").isNull(), F.col("_rows")).otherwise(F.lit(0))
                ).alias("orphan_refs"),
            ).select(
                F.lit(f"{child}.{column}").alias("relation"),
                F.coalesce(F.col("child_rows"), F.lit(0)).cast("bigint").alias("child_rows"),
                F.coalesce(F.col("null_refs"), F.lit(0)).cast("bigint").alias("null_refs"),
                F.coalesce(F.col("orphan_refs"), F.lit(0)).cast("bigint").alias("orphan_refs"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{column}' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE c.{column} IS NULL) AS null_refs,
       count(*) FILTER (WHERE c.{column} IS NOT NULL
                          AND c.{column} NOT IN (SELECT {column} FROM {parent} WHERE {column} IS NOT NULL)) AS orphan_refs
FROM {child} c"""
    for child, column, parent in RELATIONS
)
