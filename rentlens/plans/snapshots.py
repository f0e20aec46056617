"""Keep stored snapshots of a source database up to date by reading only what changed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.sources.jdbc import SOURCE_NAMES
from rentlens.sources.published import Part, PublishedTables, read_parts

#: Parts of a snapshot after which it is written anew as one.
MAX_PARTS = 20
#: Columns that tell the rows of link tables apart; other tables go by their first column.
LINK_KEYS = {"film_actor": ("actor_id", "film_id"), "film_category": ("film_id", "category_id")}


def change_column(df: DataFrame) -> str:
    """When a row last changed: ``last_update``, or in payments, which never change, ``payment_date``."""
    return "last_update" if "last_update" in df.columns else "payment_date"


def changed_since(changed: str, since: dt.datetime) -> Column:
    """Rows that changed after ``since`` or don't say when. The source can apply this filter itself."""
    return F.col(changed).isNull() | (F.col(changed) > F.lit(since))


def bring_up_to_date(snapshots: PublishedTables, source: DataFrame, parts: Sequence[Part], since: dt.datetime, key: Sequence[str]) -> tuple[list[Part], int, int, dt.datetime]:
    """New parts of one snapshot, its changed rows, all its rows, and the next ``since``.

    Rows of the old parts count as far as they changed by ``since``; what changed
    later is read from the source. The source also counts its rows, which shows
    whether the two together are the source's rows. If they are more, the source
    replaced rows in place, so old rows with the key of a changed one go. If they
    still differ, rows were deleted or came late, and the table is read whole.
    """
    spark, changed = snapshots.spark, change_column(source)
    total, latest = source.agg(F.count("*"), F.max(changed)).first()
    following = max(since, latest or since)
    fresh = snapshots.write(source.where(changed_since(changed, since)))
    new = fresh.read(spark).count()

    bound = f"{changed} <= TIMESTAMP_NTZ'{since.isoformat(sep=' ')}'"
    old = [Part(part.path, part.condition if part.condition.endswith(bound) else f"{part.condition} AND {bound}") for part in parts]
    sizes = [part.read(spark).count() for part in old]
    old = [part for part, size in zip(old, sizes, strict=True) if size]
    kept = sum(sizes)
    if kept + new > total and old:
        same = [F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in key]
        current = read_parts(spark, old).alias("old").join(fresh.read(spark).select(*key).distinct().alias("new"), same, "left_anti")
        old = [snapshots.write(current)]
        kept = old[0].read(spark).count()
    if kept + new != total:
        whole = snapshots.write(source)
        return [whole], new, whole.read(spark).count(), following
    result = [*old, fresh]
    if len(result) > MAX_PARTS:
        result = [snapshots.write(read_parts(spark, result))]
    return result, new, kept + new, following


def load_changes(
    spark: SparkSession,
    source: Mapping[str, DataFrame],
    tables: Sequence[str],
    since: dt.datetime,
    name: str = "rental_snapshots",
    source_names: Mapping[str, str] = SOURCE_NAMES,
) -> DataFrame:
    """Bring the snapshots of ``tables`` up to date and report on each.

    ``source`` maps the source's own table names to lazily read tables, such as
    those of a ``JdbcSource``; ``source_names`` gives these names where they
    differ from ours. The snapshots, the table set ``name``, hold what had not
    changed after ``since`` from earlier loads; a table without a snapshot gets
    that part first. All snapshots become current together, and loading again with
    the same ``since`` leaves their rows as they are.

    Per table: ``changed_rows`` read from the source, ``snapshot_rows`` after the
    load and ``next_since``, from which the next load should go on.
    """
    snapshots = PublishedTables(spark, name)
    stored, updated, report = snapshots.parts(), {}, []
    for table in tables:
        rows = source[source_names.get(table, table)]
        parts = stored.get(table)
        if parts is None:
            parts = [snapshots.write(rows.where(~changed_since(change_column(rows), since)))]
        key = LINK_KEYS.get(table, rows.columns[:1])
        updated[table], *numbers = bring_up_to_date(snapshots, rows, parts, since, key)
        report.append((table, source_names.get(table, table), *numbers))
    snapshots.publish({**stored, **updated})
    return spark.createDataFrame(report, "table STRING, source_table STRING, changed_rows BIGINT, snapshot_rows BIGINT, next_since TIMESTAMP_NTZ")


CATALOG_INCREMENTAL_LOAD_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS "table", '{SOURCE_NAMES.get(table, table)}' AS source_table,
       count(*) FILTER (WHERE {changed} IS NULL OR {changed} > TIMESTAMP '2026-12-01') AS changed_rows, count(*) AS snapshot_rows,
       greatest(max({changed}), TIMESTAMP '2026-12-01') AS next_since
FROM {table}"""
    for table, changed in (
        ("film", "last_update"), ("film_category", "last_update"), ("category", "last_update"), ("film_actor", "last_update"),
        ("actor", "last_update"), ("inventory", "last_update"), ("city", "last_update"), ("address", "last_update"),
        ("renter", "last_update"), ("store", "last_update"), ("staff", "last_update"), ("rental", "last_update"), ("payment", "payment_date"),
    )
)
