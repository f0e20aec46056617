"""Derived relations that many queries start from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.operators import dedup_by_key, newest_versions


def current_rentals(rental: DataFrame) -> DataFrame:
    """One row per rental_id: its newest version (largest ``last_update``)."""
    return newest_versions(rental, "rental_id", "last_update")


def rentals_with_copy(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Current rentals joined to their copy's film and store; rentals with no known copy drop out."""
    copies = inventory.select("inventory_id", "film_id", "store_id")
    return current_rentals(rental).join(copies, "inventory_id")


def rentals_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Current rentals per film_id (copies with a NULL film_id form one NULL group).

    Rentals are counted per copy first, so only one row per rented copy -
    not one per rental - meets the inventory table.
    """
    per_copy = current_rentals(rental).groupBy("inventory_id").agg(F.count("*").alias("_rentals"))
    return (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("_rentals").alias("rentals"))
    )


def unique_payments(payment: DataFrame) -> DataFrame:
    """One row per payment_id (rows sharing an id are identical copies)."""
    return dedup_by_key(payment, "payment_id")


def film_category_names(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Distinct (film_id, category name) pairs; namesake categories merge."""
    return (
        film_category.select("film_id", "category_id")
        .join(category.select("category_id", F.col("name").alias("category_name")), "category_id")
        .select("film_id", "category_name")
        .distinct()
    )


def distinct_links(film_actor: DataFrame) -> DataFrame:
    """Distinct (actor_id, film_id) links; a link sent twice counts once."""
    return film_actor.select("actor_id", "film_id").distinct()


def copy_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame, **periods: Column) -> DataFrame:
    """Sum (``amount``) and number (``payments``) of unique payments per rented copy, with its film and store.

    ``periods`` name further grouping columns computed from a payment. A payment
    belongs to the copy of its rental's newest version; payments with no rental
    id, or whose rental or copy is unknown, drop out. Payments are distributed by
    rental once, which serves both removing their duplicates and the join.
    """
    rentals = current_rentals(rental).select("rental_id", "inventory_id")
    paid = dedup_by_key(payment.where(F.col("rental_id").isNotNull()).repartition("rental_id"), ["rental_id", "payment_id"])
    per_copy = (
        paid.join(rentals, "rental_id")
        .groupBy("inventory_id", *[period.alias(name) for name, period in periods.items()])
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("payments"))
    )
    return per_copy.join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")


def film_loan_days(inventory: DataFrame, film: DataFrame, *film_columns: str) -> DataFrame:
    """Copies with their film's loan period, and more of the film's columns; films without one drop out.

    Loans meet this table by copy, so a film that is rented very often is never one join key.
    """
    known = film.where(F.col("film_id").isNotNull() & F.col("rental_duration").isNotNull())
    films = known.select("film_id", "rental_duration", *film_columns)
    return inventory.select("inventory_id", "film_id", "store_id").join(films, "film_id")
