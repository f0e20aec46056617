"""Readers: column checks, the lazy catalog, JDBC settings and table snapshots."""

from __future__ import annotations

import pytest

from rentlens.operators import cut_lineage
from rentlens.plans import quality
from rentlens.sources import Catalog, JdbcSource, MissingColumnError, postgres_url, require_columns, slice_options
from rentlens.sources.tables import read_table
from rentlens.sources.tablestore import TableStore
from tiny_tables import SCHEMAS


def test_missing_column_names_table_and_column(spark):
    df = spark.createDataFrame([(1, "x")], "category_id bigint, label string")
    with pytest.raises(MissingColumnError) as err:
        require_columns(df, "category")
    assert "category" in str(err.value) and "name" in str(err.value)


def test_catalog_reads_each_table_once(spark, sf001):
    catalog = Catalog(spark, sf001)
    assert catalog["film"] is catalog["film"]
    assert len(catalog) == 13
    with pytest.raises(KeyError):
        catalog["lineitem"]


def test_jdbc_settings_keep_credentials_out_of_repr():
    # made-up credentials for the test
    source = JdbcSource(postgres_url("db.example", 5432, "rentals"), user="reader", password="not-a-real-secret")
    assert source.url == "jdbc:postgresql://db.example:5432/rentals"
    assert source.options()["password"] == "not-a-real-secret"
    assert "not-a-real-secret" not in repr(source)


def test_jdbc_settings_come_from_a_file(tmp_path):
    # made-up credentials for the test
    path = tmp_path / "settings.json"
    path.write_text('{"host": "db.example", "dbname": "rentals", "user": "reader", "password": "not-a-real-secret", "port": 5433}')
    source = JdbcSource.from_file(str(path))
    assert source.url == "jdbc:postgresql://db.example:5433/rentals"
    assert (source.options()["user"], source.options()["password"]) == ("reader", "not-a-real-secret")


def test_a_rewritten_table_is_read_with_its_new_columns(spark, tmp_path):
    path = f"{tmp_path}/film.parquet"
    spark.range(3).write.parquet(path)
    assert read_table(spark, str(tmp_path), "film", check=False).columns == ["id"]
    spark.range(3).selectExpr("id", "'x' AS title").write.mode("overwrite").parquet(path)
    assert read_table(spark, str(tmp_path), "film", check=False).columns == ["id", "title"]


def test_extract_sql_quotes_its_literal():
    assert quality.film_extract_sql("PG-13") == "SELECT film_id, title, rental_rate FROM film WHERE rating = 'PG-13'"
    assert quality.film_extract_sql("O'Neil").endswith("'O''Neil'")


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    rental = spark.read.parquet(f"{sf001}/rental.parquet")
    early, late = rental.where("rental_id % 2 = 0"), rental.where("rental_id % 2 = 1")
    quality.upsert_current_state(late, "t_upsert", block_size=1000)
    quality.upsert_current_state(early, "t_upsert", block_size=1000)
    quality.upsert_current_state(rental, "t_upsert", block_size=1000)
    got = quality.current_state_table(spark, "t_upsert").select(*quality.RENTAL_COLUMNS)
    expected = quality.rental_current_state(rental)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert spark.table("t_upsert").count() == expected.count()


def test_a_merge_stopped_while_replacing_blocks_loses_nothing(spark, sf001, monkeypatch):
    rental = spark.read.parquet(f"{sf001}/rental.parquet")
    store = TableStore(spark)
    quality.upsert_current_state(rental.where("rental_id % 3 > 0"), "t_stopped", block_size=1000, store=store)
    with monkeypatch.context() as stopped:
        # the merged rows are written, but a block is gone before they are in place
        stopped.setattr(TableStore, "finish_write", lambda self, name, partition_by: None)
        quality.upsert_current_state(rental, "t_stopped", block_size=1000, store=store)
    left = cut_lineage(store.read("t_stopped").where("id_block > 2"))
    store.overwrite("t_stopped", left, ["id_block"])
    quality.upsert_current_state(rental.limit(1), "t_stopped", block_size=1000, store=store)
    got = quality.current_state_table(spark, "t_stopped").select(*quality.RENTAL_COLUMNS)
    expected = quality.rental_current_state(rental)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_a_column_lost_by_a_rewrite_is_reported(spark, scratch):
    folder = str(scratch / "rewritten")
    category = spark.createDataFrame([(1, "Drama", None)], "category_id bigint, name string, last_update timestamp_ntz")
    category.write.parquet(f"{folder}/category.parquet")
    assert read_table(spark, folder, "category").count() == 1
    category.drop("name").write.mode("overwrite").parquet(f"{folder}/category.parquet")
    with pytest.raises(MissingColumnError, match="'category' has no column 'name'"):
        read_table(spark, folder, "category")


def test_database_names_and_timestamps(spark, monkeypatch):
    asked = {}

    def table(self, session, name, slices=1, slice_column=None, check=True):
        asked[name] = slices
        return session.createDataFrame([], SCHEMAS["renter" if name == "customer" else name])

    monkeypatch.setattr(JdbcSource, "table", table)
    assert set(JdbcSource("jdbc:x").catalog(spark, ["renter", "category"], slices=3)) == {"renter", "category"}
    assert asked == {"customer": 3, "category": 3}


def test_slice_options_cover_the_whole_key_range():
    assert slice_options("film_id", 1, 1000, 8) == {
        "partitionColumn": "film_id", "lowerBound": "1", "upperBound": "1001", "numPartitions": "8",
    }
    assert slice_options("film_id", 5, 7, 16)["numPartitions"] == "3"
    assert slice_options("film_id", None, None, 8) == {}
    assert slice_options("film_id", 4, 4, 8) == {}
    assert slice_options("film_id", 1, 1000, 1) == {}


def test_quarantine_split_keeps_every_row_once(spark, odd):
    from rentlens import jobs

    quarantined = jobs.rental_validate_quarantine(spark, odd, table="t_checked")
    rental = spark.read.parquet(f"{odd}/rental.parquet")
    clean = quality.clean_rows(spark, "t_checked")
    assert clean.columns == rental.columns
    bad = quality.quarantined_rows(spark, "t_checked").select(*rental.columns)
    both = clean.unionByName(bad)
    assert both.exceptAll(rental).count() == 0 and rental.exceptAll(both).count() == 0
    assert quarantined.count() == bad.count()
    assert {r[0] for r in quarantined.select("reason").distinct().collect()} <= set(quality.QUARANTINE_REASONS)
