"""Streaming jobs: current rental state, store-day counts, open rentals, payment totals, late versions."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentlens.functions import calendar_day, hours_between
from rentlens.plans.quality import RENTAL_COLUMNS, RENTAL_SCHEMA, upsert_current_state
from rentlens.sources.tablestore import TableStore
from rentlens.streaming.state import merge_with_deltas, totals_from_deltas, write_batch_partition

PAYMENT_SCHEMA = (
    "payment_id BIGINT, customer_id BIGINT, staff_id BIGINT, rental_id BIGINT, "
    "amount DECIMAL(5,2), payment_date TIMESTAMP_NTZ"
)

_GLOB_CHARS = set("*?[]{}")


def _as_pattern(path: str) -> str:
    """A glob matching exactly ``path``.

    The file source treats a plain path as the base of partition discovery,
    which must be a folder; a one-character class turns the path into a
    pattern that matches a single file or a folder of files alike.
    """
    trimmed = path.rstrip("/")
    if any(ch in _GLOB_CHARS for ch in trimmed):
        return trimmed
    return f"{trimmed[:-1]}[{trimmed[-1]}]"


def stream_table(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files at ``path`` as an unbounded stream; new files become new micro-batches."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_as_pattern(path))


def start_batches(stream: DataFrame, each_batch, checkpoint: str, name: str, available_now: bool, interval: str) -> StreamingQuery:
    """Run ``each_batch`` on every micro-batch of ``stream``, until the source is drained or for good."""
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def rental_current_state_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    state_table: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of the rental feed into a current-state table keyed by rental_id."""

    def each(batch: DataFrame, batch_id: int) -> None:
        upsert_current_state(batch, state_table)

    stream = stream_table(spark, source, RENTAL_SCHEMA, max_files_per_trigger)
    return start_batches(stream, each, checkpoint, f"current_state_{state_table}", available_now, interval)


def _store_day(inventory: DataFrame):
    copies = inventory.select("inventory_id", "store_id")

    def contribution(rows: DataFrame) -> DataFrame:
        return rows.join(copies, "inventory_id").select(
            "store_id", calendar_day("rental_date").alias("rental_day"), F.lit(1).alias("weight")
        )

    return contribution


def _open_by_store(inventory: DataFrame):
    copies = inventory.select("inventory_id", "store_id")

    def contribution(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("return_date").isNull()).join(copies, "inventory_id").select(
            "store_id", F.lit(1).alias("weight")
        )

    return contribution


def rental_store_day_counts(
    spark: SparkSession,
    source: str,
    inventory: DataFrame,
    checkpoint: str,
    table_prefix: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
    rollup_every: int = 20,
) -> StreamingQuery:
    """Keep ``<prefix>_counts`` = rentals per store and day, updated after every micro-batch.

    A rental counts once, under the store and day of its newest version, no
    matter how late or how often its versions arrive. State lives in
    ``<prefix>_state`` and per-batch changes in ``<prefix>_deltas``.
    """
    state, deltas, counts = f"{table_prefix}_state", f"{table_prefix}_deltas", f"{table_prefix}_counts"
    contribution = _store_day(inventory)

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_with_deltas(batch, batch_id, state, deltas, contribution, ["store_id", "rental_day"])
        empty = contribution(spark.createDataFrame([], RENTAL_SCHEMA))
        totals = totals_from_deltas(spark, deltas, ["store_id", "rental_day"], "rentals", empty, batch_id, rollup_every)
        TableStore(spark).overwrite(counts, totals)

    stream = stream_table(spark, source, RENTAL_SCHEMA, max_files_per_trigger)
    return start_batches(stream, each, checkpoint, f"store_day_{table_prefix}", available_now, interval)


def open_rentals_per_store(
    spark: SparkSession,
    source: str,
    inventory: DataFrame,
    checkpoint: str,
    table_prefix: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
    rollup_every: int = 20,
) -> StreamingQuery:
    """Keep ``<prefix>_open`` = copies currently out per store, updated after every micro-batch.

    A rental is out while its newest version has no return date; a return
    arriving later closes it, and an older checkout arriving after its return
    does not reopen it.
    """
    state, deltas, result = f"{table_prefix}_state", f"{table_prefix}_deltas", f"{table_prefix}_open"
    contribution = _open_by_store(inventory)

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_with_deltas(batch, batch_id, state, deltas, contribution, ["store_id"])
        empty = contribution(spark.createDataFrame([], RENTAL_SCHEMA))
        totals = totals_from_deltas(spark, deltas, ["store_id"], "open_rentals", empty, batch_id, rollup_every)
        TableStore(spark).overwrite(result, totals)

    stream = stream_table(spark, source, RENTAL_SCHEMA, max_files_per_trigger)
    return start_batches(stream, each, checkpoint, f"open_{table_prefix}", available_now, interval)


def payment_customer_totals(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    totals_table: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep running payment count and total per customer; a payment_id seen before adds nothing.

    Streaming ``dropDuplicates`` remembers every payment_id in the checkpointed
    state store, and the per-customer aggregate emits changed totals in
    update mode; each batch upserts those totals, tagged with the batch id,
    so the newest totals win even when a batch is replayed.
    """
    stream = stream_table(spark, source, PAYMENT_SCHEMA, max_files_per_trigger)
    totals = (
        stream.dropDuplicates(["payment_id"])
        .groupBy("customer_id")
        .agg(F.count("*").alias("payments"), F.sum("amount").cast("decimal(15,2)").alias("total"))
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        versioned = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        upsert_current_state(versioned, totals_table, key="customer_id", version="batch_id")

    writer = (
        totals.writeStream.queryName(f"payment_totals_{totals_table}")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(each)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def classify_lateness(rows: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Add ``delay_hours`` (last_update after the event) and ``is_late`` (more than ``max_delay_days``).

    The event is the return when the version has one, else the checkout.
    """
    event = F.coalesce("return_date", "rental_date")
    late_after = F.timestamp_add("DAY", F.lit(max_delay_days), event)
    return rows.withColumn("delay_hours", hours_between(event, F.col("last_update"))).withColumn(
        "is_late", F.col("last_update") > late_after
    )


def late_rental_versions(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    late_table: str,
    main_table: str,
    max_delay_days: int = 7,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Route rental versions arriving more than ``max_delay_days`` after their event to ``late_table``.

    The split depends only on each row's own values. Both tables are
    partitioned by batch id and each batch replaces its own partition, so a
    replayed batch is written once.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lateness(batch, max_delay_days)
        write_batch_partition(classified.where(F.col("is_late")).drop("is_late"), late_table, batch_id)
        write_batch_partition(
            classified.where(~F.col("is_late")).select(*RENTAL_COLUMNS), main_table, batch_id
        )

    stream = stream_table(spark, source, RENTAL_SCHEMA, max_files_per_trigger)
    return start_batches(stream, each, checkpoint, f"late_{late_table}", available_now, interval)


def stream_names(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """Stable table prefix and checkpoint folder for running ``job`` over ``source``.

    The checkpoint sits under the shared folder named by
    ``spark.checkpoint.dir``; running the same job over the same source, with
    the same table folder, again resumes from it. The name covers the table
    folder too, so a checkpoint is never paired with tables it did not write.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; streaming jobs keep their progress there")
    identity = f"{source}\n{TableStore(spark).root}"
    tag = hashlib.sha1(identity.encode("utf-8")).hexdigest()[:10]
    return f"{job}_{tag}", f"{root.rstrip('/')}/streams/{job}_{tag}"


def read_table(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """Read a table maintained by these jobs (current-state tables without their block column).

    With ``schema``, an empty frame of that shape stands in for a table no batch has written yet.
    """
    store = TableStore(spark)
    df = store.read_or_empty(table, schema) if schema else store.read(table)
    return df.drop("id_block")


# Results the streams must reach once the whole feed is processed.
RENTAL_STREAM_CURRENT_STATE_SQL = """
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM (
  SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
) WHERE rn = 1
"""

RENTAL_STREAM_STORE_DAY_COUNTS_SQL = """
WITH cr AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental)
  WHERE rn = 1
)
SELECT i.store_id, CAST(cr.rental_date AS DATE) AS rental_day, count(*) AS rentals
FROM cr JOIN inventory i ON cr.inventory_id = i.inventory_id
GROUP BY 1, 2
"""

OPEN_RENTALS_STREAM_PER_STORE_SQL = """
WITH cr AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental)
  WHERE rn = 1
)
SELECT i.store_id, count(*) AS open_rentals
FROM cr JOIN inventory i ON cr.inventory_id = i.inventory_id
WHERE cr.return_date IS NULL
GROUP BY 1
"""

PAYMENT_STREAM_CUSTOMER_TOTALS_SQL = """
SELECT customer_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(15,2)) AS total
FROM (SELECT DISTINCT * FROM payment) GROUP BY customer_id
"""

LATE_RENTAL_VERSIONS_STREAM_SQL = """
SELECT DISTINCT rental_id, last_update,
       date_diff('microsecond', coalesce(return_date, rental_date), last_update) / 3600000000 AS delay_hours
FROM rental
WHERE last_update > coalesce(return_date, rental_date) + INTERVAL 7 DAY
"""
