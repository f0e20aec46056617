"""Approximate and exact distribution summaries of rentals.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg`` and
``hll_union_agg``) and quantiles use Greenwald-Khanna summaries
(``percentile_approx``); both are aggregate buffers of bounded size that
merge map-side, so their cost does not depend on how skewed the groups are. The exact median is computed with the
skew-safe order-statistics operator instead of an aggregate that holds every
value of a group in one buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions import calendar_day, micros_between
from rentlens.functions.columns import MICROS_PER_HOUR
from rentlens.operators import order_statistics
from rentlens.plans.common import current_rentals, film_category_names


def approx_distinct_renters_per_film(rental: DataFrame, inventory: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct renters per film from mergeable HyperLogLog sketches.

    One sketch of renters is built per rented copy, so only one row per copy
    (not one per rental) meets the inventory table; the copies' sketches are
    then unioned per film. With ``lg_config_k = 14`` the relative error is
    below 1 % (about 0.8 % standard error), and small sets are counted
    exactly.
    """
    per_copy = (
        current_rentals(rental)
        .groupBy("inventory_id")
        .agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("_sketch"))
    )
    return (
        per_copy.join(inventory.select("inventory_id", "film_id").where(F.col("film_id").isNotNull()), "inventory_id")
        .groupBy("film_id")
        .agg(F.hll_union_agg("_sketch").alias("_sketch"))
        .select("film_id", F.hll_sketch_estimate("_sketch").cast("double").alias("renters_estimate"))
    )


def approx_daily_active_renters(rental: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct renters per calendar day of rental_date.

    A DataSketches HyperLogLog sketch per day (about 0.4 % standard error at
    ``lg_config_k = 16``) keeps small days in a compact exact list and only
    grows to its full size on busy days, so partial aggregates stay small.
    """
    return (
        current_rentals(rental)
        .groupBy(calendar_day("rental_date").alias("rental_day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("double").alias("active_estimate"))
    )


def category_rental_hours(
    rental: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """(category name, hours) per returned rental, once per distinct category name of its film.

    Rentals returned before they started are left out.
    """
    returned = (
        current_rentals(rental)
        .where(F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date")))
        .select("inventory_id", (micros_between("rental_date", "return_date") / F.lit(float(MICROS_PER_HOUR))).alias("hours"))
    )
    # categories meet the copies first, so a film that is rented very often is never one join key
    copies = inventory.select("inventory_id", "film_id").join(film_category_names(film_category, category), "film_id")
    return returned.join(copies, "inventory_id").select("category_name", "hours")


def approx_rental_hours_quantiles(
    rental: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Per category name: exact rental count and approximate 50th, 90th and 99th percentile hours.

    With ``accuracy = 10000`` each returned value's rank is within n/10000 of
    the asked rank.
    """
    hours = category_rental_hours(rental, inventory, film_category, category)
    quantiles = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    summary = hours.groupBy("category_name").agg(F.count("*").alias("rentals"), quantiles.alias("_q"))
    return summary.select(
        "category_name",
        "rentals",
        F.col("_q")[0].alias("p50_hours"),
        F.col("_q")[1].alias("p90_hours"),
        F.col("_q")[2].alias("p99_hours"),
    )


def category_rental_hours_median(
    rental: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """Per category name: rentals and the exact lower median of their hours (position ceil(n/2))."""
    hours = category_rental_hours(rental, inventory, film_category, category)
    stats = order_statistics(
        hours, ["category_name"], "hours", {"median_hours": lambda n: F.ceil(n / F.lit(2))}, size_col="rentals"
    )
    return stats.select("category_name", F.col("rentals").cast("bigint"), "median_hours")


CATEGORY_RENTAL_HOURS_MEDIAN_SQL = """
WITH cr AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental)
  WHERE rn = 1
), names AS (
  SELECT DISTINCT fc.film_id, c.name AS category_name FROM film_category fc JOIN category c ON fc.category_id = c.category_id
), h AS (
  SELECT n.category_name, date_diff('microsecond', cr.rental_date, cr.return_date) / 3600000000 AS hours
  FROM cr JOIN inventory i ON cr.inventory_id = i.inventory_id JOIN names n ON n.film_id = i.film_id
  WHERE cr.return_date IS NOT NULL AND cr.return_date >= cr.rental_date
)
SELECT category_name, count(*) AS rentals, quantile_disc(hours, 0.5) AS median_hours
FROM h GROUP BY category_name
"""
