"""A star schema for reporting: one fact per rental, with lookup tables around it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions import calendar_day, hours_between
from rentlens.operators import dedup_by_key, split_join
from rentlens.plans.common import current_rentals, unique_payments
from rentlens.sources.published import PublishedTables

FACT = "rental_fact"


def with_city(places: DataFrame, key: str, address: DataFrame, city: DataFrame, name: str) -> DataFrame:
    """One row of ``places`` per ``key`` with the ``name`` of the city of its address, NULL where either is unknown.

    Addresses are never broadcast: the two columns read here are a small part of their
    files, by which Spark estimates their size, so it would broadcast millions of rows.
    """
    cities = dedup_by_key(city.select("city_id", F.col("city").alias(name)), "city_id")
    addresses = dedup_by_key(address.select("address_id", "city_id"), "address_id").join(cities, "city_id")
    return dedup_by_key(places, key).join(addresses.drop("city_id").hint("merge"), "address_id", "left")


def rental_facts(rental: DataFrame, payment: DataFrame, inventory: DataFrame, renters: DataFrame) -> DataFrame:
    """One row per rental id with its keys and measures; ``renters`` has the ``home_city`` of each renter.

    Every lookup is a left join to one row per key, so no rental is lost or
    repeated. The rentals of one renter are dealt over several tasks.
    """
    measures = current_rentals(rental).select(
        "rental_id", calendar_day("rental_date").alias("rental_day"), "customer_id", "staff_id", "inventory_id",
        F.when(F.col("return_date") >= F.col("rental_date"), hours_between("rental_date", "return_date")).alias("hours_out"),
    )
    paid = unique_payments(payment).where("rental_id IS NOT NULL").groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    copies = dedup_by_key(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
    facts = measures.join(paid, "rental_id", "left").join(copies, "inventory_id", "left")
    facts = split_join(facts, renters.select("customer_id", "home_city"), "customer_id", "rental_id", "left")
    return facts.select(
        "rental_id", "rental_day", "customer_id", "staff_id", "film_id", "store_id", "home_city", "hours_out",
        F.coalesce("paid", F.lit(0)).cast("decimal(15,2)").alias("paid"),
    )


def calendar_days(facts: DataFrame) -> DataFrame:
    """Every day from the first to the last fact, with the parts of its date."""
    span = facts.agg(F.min("rental_day").alias("first"), F.max("rental_day").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("rental_day"))
    return days.select(
        "rental_day", F.year("rental_day").alias("year"), F.quarter("rental_day").alias("quarter"),
        F.month("rental_day").alias("month"), F.weekofyear("rental_day").alias("week"), (F.weekday("rental_day") + 1).alias("weekday"),
    )


def rental_star_schema(spark: SparkSession, tables: Mapping[str, DataFrame], name: str = "rental_warehouse") -> PublishedTables:
    """Build and publish the star schema as the table set ``name``.

    It holds ``rental_fact`` and the tables its keys refer to: ``film``, ``renter``
    (with home city), ``store`` (with its city), ``employee`` and ``calendar_day``.
    All become visible together; a run that stops leaves the previous set in place.
    """
    published = PublishedTables(spark, name)
    places = tables["address"], tables["city"]
    renters = with_city(tables["renter"], "customer_id", *places, "home_city")
    fact = published.write(rental_facts(tables["rental"], tables["payment"], tables["inventory"], renters))
    published.publish({
        FACT: [fact],
        "film": dedup_by_key(tables["film"].where("film_id IS NOT NULL"), "film_id"),
        "renter": renters,
        "store": with_city(tables["store"], "store_id", *places, "city"),
        "employee": dedup_by_key(tables["staff"], "staff_id"),
        "calendar_day": calendar_days(fact.read(spark)),
    })
    return published


RENTAL_STAR_SCHEMA_BUILD_SQL = """
WITH current_rental AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
  ) WHERE rn = 1
),
money AS (SELECT rental_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY 1)
SELECT r.rental_id, CAST(r.rental_date AS DATE) AS rental_day, r.customer_id, r.staff_id, i.film_id, i.store_id, c.city AS home_city,
       CASE WHEN r.return_date >= r.rental_date
            THEN date_diff('microsecond', r.rental_date, r.return_date) / 3600000000 END AS hours_out,
       CAST(coalesce(m.paid, 0) AS DECIMAL(15,2)) AS paid
FROM current_rental r
     LEFT JOIN (SELECT DISTINCT inventory_id, film_id, store_id FROM inventory) i ON r.inventory_id = i.inventory_id
     LEFT JOIN (SELECT DISTINCT customer_id, address_id FROM renter) k ON r.customer_id = k.customer_id
     LEFT JOIN (SELECT DISTINCT address_id, city_id FROM address) a ON k.address_id = a.address_id
     LEFT JOIN (SELECT DISTINCT city_id, city FROM city) c ON a.city_id = c.city_id
     LEFT JOIN money m ON r.rental_id = m.rental_id
"""
