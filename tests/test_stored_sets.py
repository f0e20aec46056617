"""Table sets that change together: the star schema and incremental snapshots. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentlens import jobs
from rentlens.plans import clean, quality, snapshots, warehouse
from rentlens.sources.published import PublishedTables
from row_compare import same_rows
from tiny_tables import SCHEMAS, tiny_tables

SINCE = dt.datetime(2024, 1, 10)
STORE_SCHEMA = SCHEMAS["store"]


def at(day: int | None) -> dt.datetime | None:
    return None if day is None else dt.datetime(2024, 1, day)


def stores(spark, *rows):
    return spark.createDataFrame([(i, i, address, at(day)) for i, address, day in rows], STORE_SCHEMA)


def load(spark, name, source, since=SINCE):
    report = snapshots.load_changes(spark, {"store": source}, ["store"], since, name).first()
    assert same_rows(PublishedTables(spark, name).read("store").collect(), source.collect())
    assert report.snapshot_rows == source.count()
    return report


def test_snapshots_follow_their_source(spark):
    first = stores(spark, (1, 1, 1), (1, 1, 1), (2, 2, 9), (3, 3, 12), (None, None, None))
    report = load(spark, "follow", first)
    assert (report.changed_rows, report.next_since) == (2, at(12))
    before = PublishedTables(spark, "follow").read("store").collect()
    assert load(spark, "follow", first) == report
    assert same_rows(PublishedTables(spark, "follow").read("store").collect(), before)

    # rows added, and one replaced in place
    second = stores(spark, (1, 1, 1), (1, 1, 1), (2, 7, 14), (3, 3, 12), (4, 4, 15), (4, 4, 15), (None, None, None))
    assert load(spark, "follow", second, at(12)).changed_rows == 4
    # a row deleted, then one that came late with an old time
    assert load(spark, "follow", stores(spark, (1, 1, 1), (4, 4, 15)), at(15)).changed_rows == 0
    assert load(spark, "follow", stores(spark, (1, 1, 1), (4, 4, 15), (5, 5, 2)), at(15)).changed_rows == 0
    # back to an earlier time, and to an empty table
    assert load(spark, "follow", second, at(1)).changed_rows == 5
    assert load(spark, "follow", stores(spark)).next_since == SINCE


def test_unchanged_rows_are_neither_read_nor_written_again(spark):
    rows = [(i, i, 1 + i % 9) for i in range(50)]
    load(spark, "append", stores(spark, *rows))
    old = PublishedTables(spark, "append").parts()["store"][0].path
    load(spark, "append", stores(spark, *rows, (90, 1, 20)))
    parts = PublishedTables(spark, "append").parts()["store"]
    assert [part.path == old for part in parts] == [True, False]
    assert spark.read.parquet(parts[1].path).count() == 1


def test_many_loads_are_joined_into_one_part(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_PARTS", 3)
    rows = []
    for day in range(11, 17):
        rows.append((day, day, day))
        load(spark, "often", stores(spark, *rows), at(day - 1))
        assert len(PublishedTables(spark, "often").parts()["store"]) <= 3


def test_a_stop_leaves_the_previous_set(spark):
    tables = tiny_tables(spark)
    published = warehouse.rental_star_schema(spark, tables, "stopped")
    before = {name: published.read(name).collect() for name in published.parts()}
    assert set(before) == {"rental_fact", "film", "renter", "store", "employee", "calendar_day"}
    broken = tables | {"rental": tables["rental"].limit(2), "staff": tables["staff"].withColumn("active", F.raise_error(F.lit("stopped")))}
    with pytest.raises(Exception, match="stopped"):
        warehouse.rental_star_schema(spark, broken, "stopped")
    assert {name: published.read(name).collect() for name in published.parts()} == before
    warehouse.rental_star_schema(spark, tables, "stopped")
    assert all(same_rows(published.read(name).collect(), rows) for name, rows in before.items())


def test_facts_find_their_lookup_rows(spark):
    published = warehouse.rental_star_schema(spark, tiny_tables(spark), "lookups")
    facts = published.read("rental_fact")
    for table, key in (("film", "film_id"), ("renter", "customer_id"), ("store", "store_id"), ("employee", "staff_id"), ("calendar_day", "rental_day")):
        assert facts.where(F.col(key).isNotNull()).join(published.read(table), key, "left_anti").count() == 0
        assert published.read(table).groupBy(key).count().where("count > 1").count() == 0
    assert {r.store_id: r.city for r in published.read("store").collect()} == {1: "Avon", 2: "Bel-Air", 3: "Nowhere"}


def plain_clean(rows: dict[str, list[dict]]) -> dict[str, int]:
    """Reject rows with dangling references until none is left."""
    ids = clean.IDS
    while True:
        known = {table: {row[key] for row in rows[table]} for table, key in ids.items()}
        kept = {
            table: [
                row for row in listed
                if all(row[c] is None or row[c] in known[parent] for c, parent in clean.references(table, list(row)).items())
                and (table != "film" or row["film_id"] is not None)
            ]
            for table, listed in rows.items()
        }
        if {t: len(r) for t, r in kept.items()} == {t: len(r) for t, r in rows.items()}:
            return {t: len(r) for t, r in rows.items()}
        rows = kept


def test_the_clean_database_is_the_largest_without_broken_references(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.001")
    report = {r["table"]: r for r in jobs.clean_database_build(spark, folder, "t_clean_database").collect()}
    published = PublishedTables(spark, "t_clean_database")
    rows = {}
    for table in report:
        source = spark.read.parquet(f"{folder}/{table}.parquet")
        single = quality.rental_current_state(source) if table == "rental" else source.distinct()
        rows[table] = [r.asDict() for r in single.collect()]
        r = report[table]
        assert r.rows_read == source.count() == r.rows_dropped + r.rows_rejected + r.rows_clean
        assert published.read(table).columns == source.columns
        assert published.read(f"rejected_{table}").where("reason IS NOT NULL").count() == r.rows_rejected
    assert {t: r.rows_clean for t, r in report.items()} == plain_clean(rows)
    assert sum(r.rows_rejected for r in report.values()) > 0
    again = clean.build_clean_database(spark, {t: published.read(t) for t in report}, "t_clean_again").collect()
    assert {r.rows_dropped + r.rows_rejected for r in again} == {0}


def test_erasing_and_merging_leave_all_else_as_it_was(spark, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    erased = jobs.renter_data_erasure(spark, sf001, "t_erased")
    gone = {r.customer_id for r in erased.collect()}
    after = PublishedTables(spark, "t_erased")
    assert gone and after.read("renter").columns == read("renter").columns
    stays = ~F.col("customer_id").isin(gone)
    assert same_rows(after.read("renter").where(stays).collect(), read("renter").where(stays).collect())
    assert after.read("renter").where(~stays & F.coalesce("first_name", "last_name", "email").isNotNull()).count() == 0
    homes = {r.address_id for r in erased.where("address_erased").collect()}
    assert homes and after.read("address").count() == read("address").count()
    blank = after.read("address").where(F.col("address_id").isin(homes))
    assert blank.where(F.coalesce("address", "address2", "postal_code", "phone").isNotNull()).count() == 0

    people = jobs.renter_account_merge(spark, sf001, "t_merged").collect()
    merged = PublishedTables(spark, "t_merged")
    assert merged.read("renter").count() == len(people) < read("renter").count()
    for table in ("rental", "payment"):
        assert same_rows(merged.read(table).drop("customer_id").collect(), read(table).drop("customer_id").collect())
    joined = {i for p in people for i in p.account_ids if i != p.customer_id}
    assert joined and merged.read("rental").where(F.col("customer_id").isin(joined)).count() == 0


def test_reports_run_on_tables_in_memory(spark):
    tables = tiny_tables(spark)
    assert jobs.films_per_category(spark, tables).first().category_name == "Children"
    assert jobs.staff_monthly_activity(spark, tables).agg(F.sum("rentals")).first()[0] == 5
    assert {r["table"]: r.snapshot_rows for r in jobs.catalog_incremental_load(spark, tables).collect()} == {
        name: df.count() for name, df in tables.items()
    }
