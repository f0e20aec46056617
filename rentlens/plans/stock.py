"""How many copies each store holds and should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.operators import split_join
from rentlens.plans.common import current_rentals


def largest_remainder(total, weight, weights, group, tie):
    """Share whole ``total`` units out in proportion to ``weight`` within ``group``, as a column.

    Everyone gets the whole part of their share. The units left over go one each
    to the largest fractions, ties to the smallest ``tie``. ``weights`` is the
    group's sum of ``weight`` and must not be zero.
    """
    # sums of products of two counts can exceed 64 bits
    product = total.cast("decimal(19,0)") * weight.cast("decimal(19,0)")
    whole = F.floor((product - product % weights) / weights).cast("bigint")
    place = F.row_number().over(Window.partitionBy(group).orderBy(F.desc(product % weights), tie))
    return whole, place


def film_store_demand(inventory: DataFrame, rental: DataFrame, renter: DataFrame) -> DataFrame:
    """Current rentals per film and home store of the renter: ``film_id``, ``store_id``, ``demand``.

    Rentals are counted per copy and renter first, and a renter's counts are dealt
    over several tasks, so a house account is no bottleneck.
    """
    counted = current_rentals(rental).groupBy("inventory_id", "customer_id").agg(F.count("*").alias("rentals"))
    copies = inventory.select("inventory_id", "film_id").where("film_id IS NOT NULL").distinct()
    homes = renter.select("customer_id", "store_id").where("store_id IS NOT NULL").distinct()
    per_film = counted.join(copies, "inventory_id").groupBy("film_id", "customer_id").agg(F.sum("rentals").alias("rentals"))
    return split_join(per_film, homes, "customer_id", "film_id").groupBy("film_id", "store_id").agg(F.sum("rentals").alias("demand"))


def stock_rebalance_plan(inventory: DataFrame, rental: DataFrame, renter: DataFrame) -> DataFrame:
    """Share each film's copies out to the stores in proportion to where its renters are registered.

    Copies are whole, so the largest-remainder method is used: per film the
    changes sum to zero. A film nobody rents stays where it is.
    """
    held = inventory.where("film_id IS NOT NULL").groupBy("film_id", "store_id").agg(F.count("*").alias("copies"))
    wanted = film_store_demand(inventory, rental, renter)
    both = held.withColumn("demand", F.lit(0)).unionByName(wanted.withColumn("copies", F.lit(0)))
    stores = both.groupBy("film_id", "store_id").agg(F.sum("copies").alias("copies"), F.sum("demand").alias("demand"))
    # one row per store: the groups of these windows stay small
    film = Window.partitionBy("film_id")
    totals = stores.withColumn("film_copies", F.sum("copies").over(film)).withColumn("film_demand", F.sum("demand").over(film))
    share, place = largest_remainder(F.col("film_copies"), F.col("demand"), F.nullif(F.col("film_demand"), F.lit(0)), "film_id", "store_id")
    shared = totals.withColumn("share", share).withColumn("place", place)
    left_over = F.col("film_copies") - F.sum("share").over(film)
    target = F.col("share") + (F.col("place") <= left_over).cast("bigint")
    return shared.select(
        "film_id", "store_id", "copies", "demand", F.coalesce(target, F.col("copies")).alias("target_copies")
    ).withColumn("change", F.col("target_copies") - F.col("copies"))


STOCK_REBALANCE_PLAN_SQL = """
WITH current_rental AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
  ) WHERE rn = 1
),
held AS (SELECT film_id, store_id, count(*) AS copies FROM inventory WHERE film_id IS NOT NULL GROUP BY 1, 2),
wanted AS (
  SELECT i.film_id, c.store_id, count(DISTINCT r.rental_id) AS demand
  FROM current_rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN renter c ON r.customer_id = c.customer_id
  WHERE i.film_id IS NOT NULL AND c.store_id IS NOT NULL GROUP BY 1, 2
),
stores AS (
  SELECT coalesce(h.film_id, w.film_id) AS film_id, coalesce(h.store_id, w.store_id) AS store_id,
         coalesce(copies, 0) AS copies, coalesce(demand, 0) AS demand
  FROM held h FULL JOIN wanted w ON h.film_id = w.film_id AND h.store_id = w.store_id
),
totals AS (SELECT *, CAST(sum(copies) OVER f AS BIGINT) AS c, CAST(sum(demand) OVER f AS BIGINT) AS r
           FROM stores WINDOW f AS (PARTITION BY film_id)),
shares AS (SELECT *, CASE WHEN r > 0 THEN c * demand // r END AS share, CASE WHEN r > 0 THEN c * demand % r END AS rest FROM totals),
placed AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY rest DESC, store_id) AS place,
                  c - sum(share) OVER (PARTITION BY film_id) AS left_over FROM shares)
SELECT film_id, store_id, copies, demand,
       CAST(CASE WHEN r = 0 THEN copies ELSE share + CASE WHEN place <= left_over THEN 1 ELSE 0 END END AS BIGINT) AS target_copies,
       CAST(target_copies - copies AS BIGINT) AS change
FROM placed
"""
