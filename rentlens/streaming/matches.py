"""Match two unbounded streams, rentals and payments, with no limit on how late either side comes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentlens.operators import cut_lineage
from rentlens.plans.quality import RENTAL_SCHEMA, in_blocks, touched_blocks, upsert_current_state
from rentlens.sources.tablestore import TableStore
from rentlens.streaming.feeds import PAYMENT_SCHEMA, start_batches, stream_table

MATCH_SCHEMA = "rental_id BIGINT, customer_id BIGINT, returned BOOLEAN, payments BIGINT, paid DECIMAL(15,2)"


def rental_payment_events(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Both feeds as one stream of events about a rental.

    An event is a version of the rental (without ``payment_id``) or a payment for
    it. ``version`` tells newer versions from older ones; copies of a payment share
    theirs.
    """
    versions = rentals.select(
        "rental_id", F.lit(None).cast("bigint").alias("payment_id"), F.col("last_update").alias("version"),
        "customer_id", F.col("return_date").isNotNull().alias("returned"), F.lit(None).cast("decimal(5,2)").alias("amount"),
    )
    paid = payments.where("rental_id IS NOT NULL AND payment_id IS NOT NULL").select(
        "rental_id", "payment_id", F.col("payment_date").alias("version"),
        F.lit(None).cast("bigint").alias("customer_id"), F.lit(None).cast("boolean").alias("returned"), "amount",
    )
    return versions.unionByName(paid)


def match_events(events: DataFrame) -> DataFrame:
    """One row per rental of which a version is known, with its number and sum of payments.

    ``events`` has the newest version of each rental once and each payment once.
    """
    rental = F.col("payment_id").isNull()
    matched = events.groupBy("id_block", "rental_id").agg(
        F.max(F.when(rental, F.col("customer_id"))).alias("customer_id"),
        F.bool_or(F.when(rental, F.col("returned"))).alias("returned"),
        F.count("payment_id").alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(15,2)").alias("paid"),
        F.count_if(rental).alias("versions"),
    )
    return matched.where("versions > 0").drop("versions")


def rental_payment_matches(
    spark: SparkSession,
    rental_source: str,
    payment_source: str,
    checkpoint: str,
    table_prefix: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``<prefix>_matches``: for every rental whether it is back and what was paid, updated after every batch.

    ``<prefix>_events`` remembers each payment and the newest version of each
    rental, so a payment may come long before its rental and either may come years
    late. Both tables are divided by blocks of rental ids, and a batch reads and
    replaces only the blocks it touches. Merging keeps one row per event whatever
    the order or number of its copies. So batches may be split and ordered in any
    way, and a batch that is repeated after a stop changes nothing.
    """
    events, matches = f"{table_prefix}_events", f"{table_prefix}_matches"

    def each(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession)
        incoming = cut_lineage(batch)
        upsert_current_state(incoming, events, ["rental_id", "payment_id"], "version", store=store)
        if store.exists(events):
            touched = touched_blocks(store.read(events), in_blocks(incoming, "rental_id"))
            store.overwrite_partitions(matches, match_events(touched), ["id_block"])

    stream = rental_payment_events(
        stream_table(spark, rental_source, RENTAL_SCHEMA, max_files_per_trigger),
        stream_table(spark, payment_source, PAYMENT_SCHEMA, max_files_per_trigger),
    )
    return start_batches(stream, each, checkpoint, f"matches_{table_prefix}", available_now, interval)


RENTAL_PAYMENT_STREAM_MATCH_SQL = """
SELECT r.rental_id, r.customer_id, r.return_date IS NOT NULL AS returned, coalesce(p.payments, 0) AS payments,
       CAST(coalesce(p.paid, 0) AS DECIMAL(15,2)) AS paid
FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental) r
     LEFT JOIN (SELECT rental_id, count(*) AS payments, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY 1) p
       ON r.rental_id = p.rental_id
WHERE r.rn = 1
"""
