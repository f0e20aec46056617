"""Renters' accounts: erase those long unused, and merge those of one person."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions import trimmed_lower
from rentlens.operators import split_join
from rentlens.plans.common import current_rentals, unique_payments
from rentlens.plans.rentals import DEFAULT_AS_OF
from rentlens.sources.published import PublishedTables

PERSONAL_COLUMNS = ("first_name", "last_name", "email")
ADDRESS_COLUMNS = ("address", "address2", "postal_code", "phone")


def inactive_renters(
    renter: DataFrame, rental: DataFrame, payment: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF, keep_days: int = 730
) -> DataFrame:
    """Every renter row with its ``last_activity`` and whether it is ``erased``.

    A renter is erased when nothing happened for ``keep_days`` and no copy is out.
    """
    loans = current_rentals(rental).groupBy("customer_id").agg(
        F.greatest(F.max("rental_date"), F.max("return_date")).alias("_rented"), F.count_if(F.col("return_date").isNull()).alias("_out")
    )
    paid = payment.groupBy("customer_id").agg(F.max("payment_date").alias("_paid"))
    known = renter.join(loans, "customer_id", "left").join(paid, "customer_id", "left")
    last = F.coalesce(F.greatest("_rented", "_paid"), F.col("create_date").cast("timestamp_ntz"))
    limit = F.timestamp_add("DAY", F.lit(-keep_days), F.lit(as_of).cast("timestamp_ntz"))
    erased = F.coalesce((last < limit) & (F.coalesce("_out", F.lit(0)) == 0), F.lit(False))
    return known.select(*renter.columns, last.alias("last_activity"), erased.alias("erased"))


def erase_inactive_renters(spark: SparkSession, tables: Mapping[str, DataFrame], name: str = "renters_erased", **limits) -> DataFrame:
    """Publish ``renter`` and ``address`` without the personal data of inactive renters, and list those erased.

    Rentals and payments keep their renter ids and so still count. An address is
    erased too, unless a store or a renter who stays uses it. ``limits`` are those of
    :func:`inactive_renters`.
    """
    published = PublishedTables(spark, name)
    judged = published.write(inactive_renters(tables["renter"], tables["rental"], tables["payment"], **limits)).read(spark)
    address = tables["address"]
    used = judged.where("NOT erased").select("address_id").union(tables["store"].select("address_id")).where("address_id IS NOT NULL").distinct()
    left = judged.where("erased AND address_id IS NOT NULL").select("address_id").distinct().join(used, "address_id", "left_anti")
    gone = left.join(address, "address_id", "left_semi").withColumn("address_erased", F.lit(True))

    def blanked(rows: DataFrame, columns: tuple[str, ...], condition: str) -> DataFrame:
        return rows.withColumns({c: F.when(~F.coalesce(condition, F.lit(False)), F.col(c)) for c in columns})

    published.publish({
        "renter": blanked(judged, PERSONAL_COLUMNS, "erased").select(*tables["renter"].columns),
        "address": blanked(address.join(gone, "address_id", "left"), ADDRESS_COLUMNS, "address_erased").select(*address.columns),
    })
    erased = judged.where("erased").join(gone, "address_id", "left")
    return erased.select("customer_id", "last_activity", "address_id", F.coalesce("address_erased", F.lit(False)).alias("address_erased"))


RENTER_DATA_ERASURE_SQL = """
WITH current_rental AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
  ) WHERE rn = 1
),
loans AS (SELECT customer_id, greatest(max(rental_date), max(return_date)) AS rented, count(*) FILTER (WHERE return_date IS NULL) AS out
          FROM current_rental GROUP BY 1),
paid AS (SELECT customer_id, max(payment_date) AS paid FROM payment GROUP BY 1),
judged AS (
  SELECT k.customer_id, k.address_id, coalesce(greatest(l.rented, p.paid), CAST(k.create_date AS TIMESTAMP)) AS last_activity,
         coalesce(last_activity < TIMESTAMP '2027-01-01' - INTERVAL 730 DAY AND coalesce(l.out, 0) = 0, false) AS erased
  FROM renter k LEFT JOIN loans l ON k.customer_id = l.customer_id LEFT JOIN paid p ON k.customer_id = p.customer_id
)
SELECT customer_id, last_activity, address_id,
       coalesce(address_id IN (SELECT address_id FROM address)
         AND address_id NOT IN (SELECT address_id FROM store WHERE address_id IS NOT NULL)
         AND address_id NOT IN (SELECT address_id FROM judged WHERE NOT erased AND address_id IS NOT NULL), false) AS address_erased
FROM judged WHERE erased
"""


def people_of(renter: DataFrame) -> DataFrame:
    """Each distinct account id with the id that its person keeps (``kept_id``): accounts with one e-mail are one person's.

    White space around an e-mail and its case don't matter. Accounts without an
    e-mail belong to a person each.
    """
    mail = F.nullif(trimmed_lower("email"), F.lit(""))
    accounts = renter.select("customer_id", F.coalesce(F.concat(F.lit("@"), mail), F.col("customer_id").cast("string")).alias("_person")).distinct()
    kept = accounts.groupBy("_person").agg(F.min("customer_id").alias("kept_id"))
    return accounts.join(kept, "_person").select("customer_id", "kept_id")


def merge_renter_accounts(spark: SparkSession, tables: Mapping[str, DataFrame], name: str = "renters_merged") -> DataFrame:
    """Publish ``renter`` with one row per person, and ``rental`` and ``payment`` under the kept accounts; report each person."""
    published = PublishedTables(spark, name)
    renter, rental, payment = tables["renter"], tables["rental"], tables["payment"]
    people = published.write(people_of(renter)).read(spark)

    def moved(rows: DataFrame, spread_by: str) -> DataFrame:
        joined = split_join(rows, people, "customer_id", spread_by, "left")
        return joined.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*rows.columns)

    published.publish({
        "renter": renter.join(people.where("customer_id = kept_id"), "customer_id", "left_semi"),
        "rental": moved(rental, "rental_id"),
        "payment": moved(payment, "payment_id"),
    })
    accounts = renter.join(people, "customer_id").groupBy("kept_id").agg(
        F.array_sort(F.collect_set("customer_id")).alias("account_ids"),
        F.coalesce(F.bool_or(F.col("active") == 1), F.lit(False)).alias("active"), F.min("create_date").alias("member_since"),
    ).withColumnRenamed("kept_id", "customer_id")
    rented = current_rentals(published.read("rental")).groupBy("customer_id").agg(F.count("*").alias("rentals"))
    paid = unique_payments(published.read("payment")).groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    return accounts.join(rented, "customer_id", "left").join(paid, "customer_id", "left").select(
        "customer_id", "account_ids", "active", "member_since", F.coalesce("rentals", F.lit(0)).alias("rentals"),
        F.coalesce("paid", F.lit(0)).cast("decimal(15,2)").alias("paid"),
    )


RENTER_ACCOUNT_MERGE_SQL = """
WITH current_rental AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
  ) WHERE rn = 1
),
accounts AS (SELECT *, coalesce('@' || nullif(lower(trim(email, E' \\t\\n\\r')), ''), CAST(customer_id AS VARCHAR)) AS person FROM renter),
people AS (
  SELECT min(customer_id) AS customer_id, list_sort(list(DISTINCT customer_id)) AS account_ids,
         coalesce(bool_or(active = 1), false) AS active, min(create_date) AS member_since
  FROM accounts GROUP BY person
)
SELECT p.*, (SELECT count(*) FROM current_rental r WHERE list_contains(p.account_ids, r.customer_id)) AS rentals,
       CAST(coalesce((SELECT sum(amount) FROM (SELECT DISTINCT * FROM payment) m WHERE list_contains(p.account_ids, m.customer_id)), 0)
            AS DECIMAL(15,2)) AS paid
FROM people p
"""
