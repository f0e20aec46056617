"""Streams over a rental feed split into many files: restarts and replays change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentlens.plans import quality, rentals
from rentlens.sources.tablestore import TableStore
from rentlens.streaming import feeds, matches
from rentlens.streaming.state import merge_with_deltas
from row_compare import same_rows


def split_feed(spark, folder: str, name: str, target: str, parts: int = 6) -> str:
    """Write table ``name`` as ``parts`` files in a shuffled order (newer versions before older)."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    shuffled = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    shuffled.repartition(parts, "_part").drop("_part").write.mode("overwrite").parquet(target)
    return target


@pytest.fixture(scope="module")
def rental_feed(spark, sf001, scratch):
    return split_feed(spark, sf001, "rental", str(scratch / "feeds" / "rental"))


@pytest.fixture(scope="module")
def payment_feed(spark, sf001, scratch):
    return split_feed(spark, sf001, "payment", str(scratch / "feeds" / "payment"))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_current_state_stream_survives_restart(spark, sf001, rental_feed, scratch):
    checkpoint = str(scratch / "ck_state")
    run(feeds.rental_current_state_stream(spark, rental_feed, checkpoint, "t_state", max_files_per_trigger=2))
    first = feeds.read_table(spark, "t_state").select(*quality.RENTAL_COLUMNS).collect()
    run(feeds.rental_current_state_stream(spark, rental_feed, checkpoint, "t_state", max_files_per_trigger=2))
    again = feeds.read_table(spark, "t_state").select(*quality.RENTAL_COLUMNS).collect()
    expected = quality.rental_current_state(spark.read.parquet(f"{sf001}/rental.parquet")).collect()
    assert same_rows(first, expected)
    assert same_rows(again, expected)


def test_store_day_counts_stream_equals_batch(spark, sf001, rental_feed, scratch):
    inventory = spark.read.parquet(f"{sf001}/inventory.parquet")
    checkpoint = str(scratch / "ck_counts")
    run(
        feeds.rental_store_day_counts(
            spark, rental_feed, inventory, checkpoint, "t_days", max_files_per_trigger=1, rollup_every=2
        )
    )
    got = feeds.read_table(spark, "t_days_counts").collect()
    expected = rentals.daily_rentals_per_store(spark.read.parquet(f"{sf001}/rental.parquet"), inventory).collect()
    assert same_rows(got, expected)


def test_open_rentals_stream_equals_batch(spark, sf001, rental_feed, scratch):
    inventory = spark.read.parquet(f"{sf001}/inventory.parquet")
    checkpoint = str(scratch / "ck_open")
    run(
        feeds.open_rentals_per_store(
            spark, rental_feed, inventory, checkpoint, "t_open", max_files_per_trigger=1, rollup_every=4
        )
    )
    got = feeds.read_table(spark, "t_open_open").collect()
    current = quality.rental_current_state(spark.read.parquet(f"{sf001}/rental.parquet"))
    expected = (
        current.where(F.col("return_date").isNull())
        .join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id").agg(F.count("*").alias("open_rentals"))
        .collect()
    )
    assert same_rows(got, expected)


def test_replayed_batch_is_not_counted_twice(spark, sf001, scratch):
    inventory = spark.read.parquet(f"{sf001}/inventory.parquet").select("inventory_id", "store_id")
    batch = spark.read.parquet(f"{sf001}/rental.parquet").where(F.col("rental_id") % 3 == 0)

    def contribution(rows):
        return rows.join(inventory, "inventory_id").select("store_id", F.lit(1).alias("weight"))

    for _ in range(2):
        merge_with_deltas(batch, 0, "t_replay_state", "t_replay_deltas", contribution, ["store_id"])
    total = TableStore(spark).read("t_replay_deltas").agg(F.sum("weight")).first()[0]
    expected = quality.rental_current_state(batch).join(inventory, "inventory_id").count()
    assert total == expected


def test_payment_totals_ignore_resent_rows(spark, sf001, payment_feed, scratch):
    checkpoint = str(scratch / "ck_pay")
    run(feeds.payment_customer_totals(spark, payment_feed, checkpoint, "t_pay", max_files_per_trigger=2))
    run(feeds.payment_customer_totals(spark, payment_feed, checkpoint, "t_pay", max_files_per_trigger=2))
    got = feeds.read_table(spark, "t_pay").select("customer_id", "payments", "total").collect()
    payment = spark.read.parquet(f"{sf001}/payment.parquet").dropDuplicates(["payment_id"])
    expected = payment.groupBy("customer_id").agg(
        F.count("*").alias("payments"), F.sum("amount").cast("decimal(15,2)").alias("total")
    ).collect()
    assert same_rows(got, expected)


def test_late_versions_split_depends_only_on_rows(spark, sf001, rental_feed, scratch):
    checkpoint = str(scratch / "ck_late")
    run(feeds.late_rental_versions(spark, rental_feed, checkpoint, "t_late", "t_main", max_files_per_trigger=2))
    store = TableStore(spark)
    late = store.read("t_late")
    main = store.read("t_main")
    source = spark.read.parquet(f"{sf001}/rental.parquet")
    assert late.count() + main.count() == source.count()
    expected = feeds.classify_lateness(source).where("is_late").select("rental_id", "last_update", "delay_hours").distinct()
    assert same_rows(late.select("rental_id", "last_update", "delay_hours").distinct().collect(), expected.collect())


def test_counts_stay_right_when_files_arrive_later(spark, sf001, scratch):
    """New files after a stop are picked up once; nothing is lost or counted twice."""
    source = spark.read.parquet(f"{sf001}/rental.parquet")
    landing = str(scratch / "feeds" / "landing")
    first = source.where(F.pmod(F.xxhash64("rental_id", "last_update"), F.lit(3)) != 0)
    later = source.where(F.pmod(F.xxhash64("rental_id", "last_update"), F.lit(3)) == 0)
    first.repartition(3).write.mode("append").parquet(landing)
    inventory = spark.read.parquet(f"{sf001}/inventory.parquet")
    checkpoint = str(scratch / "ck_landing")
    run(feeds.rental_store_day_counts(spark, landing, inventory, checkpoint, "t_land", max_files_per_trigger=1))
    partial = feeds.read_table(spark, "t_land_counts").collect()
    assert same_rows(partial, rentals.daily_rentals_per_store(first, inventory).collect())
    later.repartition(2).write.mode("append").parquet(landing)
    run(feeds.rental_store_day_counts(spark, landing, inventory, checkpoint, "t_land", max_files_per_trigger=1))
    final = feeds.read_table(spark, "t_land_counts").collect()
    assert same_rows(final, rentals.daily_rentals_per_store(source, inventory).collect())


def expected_matches(spark, sf001, rental=None):
    rental = spark.read.parquet(f"{sf001}/rental.parquet") if rental is None else rental
    payment = spark.read.parquet(f"{sf001}/payment.parquet").dropDuplicates(["payment_id"])
    paid = payment.groupBy("rental_id").agg(F.count("*").alias("payments"), F.sum("amount").alias("paid"))
    return (
        quality.rental_current_state(rental).join(paid, "rental_id", "left")
        .select("rental_id", "customer_id", F.col("return_date").isNotNull(), F.coalesce("payments", F.lit(0)), F.coalesce("paid", F.lit(0)))
        .collect()
    )


def test_matches_survive_a_stop_between_writes(spark, sf001, rental_feed, payment_feed, scratch, monkeypatch):
    """The job stops after a batch's events are stored but before its matches are."""
    overwrite = TableStore.overwrite_partitions
    writes = []

    def stopping(self, name, df, partition_by):
        writes.append(name)
        if writes.count("t_match_matches") == 2:
            raise RuntimeError("stopped for the test")
        overwrite(self, name, df, partition_by)

    start = lambda: matches.rental_payment_matches(spark, rental_feed, payment_feed, str(scratch / "ck_match"), "t_match", max_files_per_trigger=1)
    monkeypatch.setattr(TableStore, "overwrite_partitions", stopping)
    with pytest.raises(Exception, match="stopped for the test"):
        start().awaitTermination()
    assert writes[-2:] == ["t_match_events", "t_match_matches"]
    monkeypatch.undo()
    run(start())
    assert same_rows(feeds.read_table(spark, "t_match_matches").collect(), expected_matches(spark, sf001))


def test_payments_wait_for_rentals_that_come_much_later(spark, sf001, payment_feed, scratch):
    source = spark.read.parquet(f"{sf001}/rental.parquet")
    landing = str(scratch / "feeds" / "late_rentals")
    early, late = (source.where(F.pmod("rental_id", F.lit(5)) == 0), source.where(F.pmod("rental_id", F.lit(5)) != 0))
    for rows, known in ((early, early), (late, source)):
        rows.repartition(2).write.mode("append").parquet(landing)
        run(matches.rental_payment_matches(spark, landing, payment_feed, str(scratch / "ck_waiting"), "t_waiting"))
        assert same_rows(feeds.read_table(spark, "t_waiting_matches").collect(), expected_matches(spark, sf001, known))
