"""Reports that answer the catalog questions with the rental and payment feeds.

The catalog reports approximate "rented most", "money spent" and "hours
rented" from catalog attributes. These read the actual feeds: rentals are
counted once per rental_id through their newest version, and payments once
per payment_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions import full_name, micros_between
from rentlens.functions.columns import MICROS_PER_HOUR
from rentlens.operators import split_join, top_k, top_k_with_ties, top_values
from rentlens.plans.common import (
    copy_revenue,
    current_rentals,
    distinct_links,
    film_category_names,
    rentals_per_film,
)
from rentlens.plans.reports import city_activity


def top_actors_by_rental_count(
    rental: DataFrame, inventory: DataFrame, film_actor: DataFrame, actor: DataFrame, limit: int = 10
) -> DataFrame:
    """Actors whose films were rented most, counted in distinct rentals."""
    per_actor = (
        distinct_links(film_actor)
        .join(rentals_per_film(rental, inventory), "film_id")
        .groupBy("actor_id")
        .agg(F.sum("rentals").alias("rental_count"))
    )
    named = per_actor.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
    best = top_k(named, limit, [F.desc("rental_count"), F.asc("actor_id")])
    return best.select(full_name().alias("actor_name"), F.col("rental_count").cast("bigint"))


# Newest version per rental: the row with the largest last_update.
_CURRENT_RENTAL_CTE = """
current_rental AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
  ) WHERE rn = 1
)"""

TOP_ACTORS_BY_RENTAL_COUNT_SQL = f"""
WITH {_CURRENT_RENTAL_CTE},
links AS (SELECT DISTINCT actor_id, film_id FROM film_actor)
SELECT a.first_name || a.last_name AS actor_name, count(*) AS rental_count
FROM current_rental r JOIN inventory i ON r.inventory_id = i.inventory_id
     JOIN links l ON l.film_id = i.film_id JOIN actor a ON a.actor_id = l.actor_id
GROUP BY a.actor_id, a.first_name, a.last_name
ORDER BY rental_count DESC, a.actor_id
LIMIT 10
"""


def category_revenue(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """Money taken per category name; a film in two categories credits both in full."""
    per_film = (
        copy_revenue(payment, rental, inventory)
        .groupBy("film_id")
        .agg(F.sum("amount").alias("_amount"))
    )
    return (
        per_film.join(film_category_names(film_category, category), "film_id")
        .groupBy("category_name")
        .agg(F.sum("_amount").cast("decimal(15,2)").alias("revenue"))
    )


def top_category_by_revenue(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """The category on which renters spent the most, refunds included."""
    revenue = category_revenue(payment, rental, inventory, film_category, category)
    return top_k(revenue, 1, [F.desc_nulls_last("revenue"), F.asc("category_name")])


_FILM_CATEGORY_NAMES_CTE = """
film_names AS (
  SELECT DISTINCT fc.film_id, c.name AS category_name
  FROM film_category fc JOIN category c ON fc.category_id = c.category_id
)"""

_UNIQUE_PAYMENT_CTE = """
unique_payment AS (SELECT DISTINCT * FROM payment)"""

TOP_CATEGORY_BY_REVENUE_SQL = f"""
WITH {_CURRENT_RENTAL_CTE}, {_FILM_CATEGORY_NAMES_CTE}, {_UNIQUE_PAYMENT_CTE}
SELECT fn.category_name, CAST(sum(p.amount) AS DECIMAL(15,2)) AS revenue
FROM unique_payment p JOIN current_rental r ON p.rental_id = r.rental_id
     JOIN inventory i ON r.inventory_id = i.inventory_id
     JOIN film_names fn ON fn.film_id = i.film_id
GROUP BY fn.category_name
ORDER BY revenue DESC NULLS LAST, fn.category_name
LIMIT 1
"""


def top_actors_in_category_with_ties(
    actor: DataFrame,
    film_actor: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    category_name: str = "Children",
    places: int = 3,
) -> DataFrame:
    """Actors ranked by distinct films in one category; everyone ranked at most ``places`` stays."""
    chosen = category.where(F.col("name") == F.lit(category_name)).select("category_id")
    films = (
        film_category.select("film_id", "category_id")
        .join(chosen, "category_id", "left_semi")
        .select("film_id")
        .distinct()
    )
    per_actor = (
        distinct_links(film_actor)
        .join(films, "film_id")
        .groupBy("actor_id")
        .agg(F.count("*").alias("film_count"))
    )
    named = per_actor.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
    return top_values(named, places, "film_count").orderBy(F.desc("film_count"), "actor_id").select(
        full_name().alias("actor_name"), "film_count"
    )


TOP_ACTORS_IN_CATEGORY_WITH_TIES_SQL = """
WITH films AS (
  SELECT DISTINCT fc.film_id FROM film_category fc JOIN category c ON fc.category_id = c.category_id
  WHERE c.name = 'Children'
), counts AS (
  SELECT a.actor_id, a.first_name || a.last_name AS actor_name, count(*) AS film_count
  FROM (SELECT DISTINCT actor_id, film_id FROM film_actor) l
       JOIN films f ON l.film_id = f.film_id JOIN actor a ON a.actor_id = l.actor_id
  GROUP BY a.actor_id, a.first_name, a.last_name
)
SELECT actor_name, film_count FROM (
  SELECT *, rank() OVER (ORDER BY film_count DESC) AS place FROM counts
) WHERE place <= 3
ORDER BY film_count DESC, actor_id
"""


def cities_by_inactive_customers(city: DataFrame, address: DataFrame, renter: DataFrame) -> DataFrame:
    """Every home city with active and inactive renter counts, most inactive first."""
    return city_activity(city, address, renter).orderBy(F.desc("non_active"), F.asc_nulls_last("city"))


CITIES_BY_INACTIVE_CUSTOMERS_SQL = """
SELECT ci.city, count(CASE WHEN r.active = 1 THEN 1 END) AS active,
       count(CASE WHEN r.active = 0 THEN 1 END) AS non_active
FROM city ci JOIN address ad ON ci.city_id = ad.city_id JOIN renter r ON ad.address_id = r.address_id
GROUP BY ci.city
ORDER BY non_active DESC, ci.city NULLS LAST
"""


def top_category_by_rental_hours(
    rental: DataFrame,
    inventory: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    renter: DataFrame,
    address: DataFrame,
    city: DataFrame,
) -> DataFrame:
    """Per city group, the category with the most hours rented by renters living there.

    Groups: ``starts_with_a`` (city name's first character is a or A) and
    ``has_hyphen`` (name contains '-'); a city may be in both. Each returned
    rental counts once through its newest version, with its hours as they
    are (even when negative). Hours are summed as whole microseconds, so the
    total does not depend on the order of summation.
    """
    tagged_cities = city.select(
        "city_id",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.substring("city", 1, 1).isin("a", "A"), F.lit("starts_with_a")),
                    F.when(F.col("city").contains("-"), F.lit("has_hyphen")),
                )
            )
        ).alias("city_group"),
    )
    renter_groups = (
        renter.select("customer_id", "address_id")
        .join(address.select("address_id", "city_id"), "address_id")
        .join(tagged_cities, "city_id")
        .select("customer_id", "city_group")
    )
    micros = (
        current_rentals(rental)
        .where(F.col("return_date").isNotNull())
        .select("rental_id", "inventory_id", "customer_id", micros_between("rental_date", "return_date").alias("_micros"))
    )
    # renters of other cities drop out before anything is summed or meets the copies
    per_copy = (
        split_join(micros, renter_groups, "customer_id", "rental_id")
        .groupBy("city_group", "inventory_id")
        .agg(F.sum("_micros").alias("_micros"))
    )
    per_group_film = (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("city_group", "film_id")
        .agg(F.sum("_micros").alias("_micros"))
    )
    totals = (
        per_group_film.join(film_category_names(film_category, category), "film_id")
        .groupBy("city_group", "category_name")
        .agg(F.sum("_micros").alias("_micros"))
    )
    best = top_k_with_ties(
        totals, 1, [F.desc("_micros"), F.asc("category_name")], partition_by=["city_group"], dense=False
    )
    return best.orderBy("city_group").select(
        "city_group",
        "category_name",
        (F.col("_micros") / F.lit(float(MICROS_PER_HOUR))).alias("rental_hours"),
    )


TOP_CATEGORY_BY_RENTAL_HOURS_SQL = f"""
WITH {_CURRENT_RENTAL_CTE}, {_FILM_CATEGORY_NAMES_CTE},
groups AS (
  SELECT city_id, 'starts_with_a' AS city_group FROM city WHERE substr(city, 1, 1) IN ('a', 'A')
  UNION ALL
  SELECT city_id, 'has_hyphen' FROM city WHERE contains(city, '-')
),
totals AS (
  SELECT g.city_group, fn.category_name,
         sum(date_diff('microsecond', r.rental_date, r.return_date)) AS micros
  FROM current_rental r JOIN inventory i ON r.inventory_id = i.inventory_id
       JOIN film_names fn ON fn.film_id = i.film_id
       JOIN renter cu ON cu.customer_id = r.customer_id
       JOIN address ad ON ad.address_id = cu.address_id
       JOIN groups g ON g.city_id = ad.city_id
  WHERE r.return_date IS NOT NULL
  GROUP BY g.city_group, fn.category_name
)
SELECT city_group, category_name, CAST(micros AS DOUBLE) / 3600000000 AS rental_hours FROM (
  SELECT *, row_number() OVER (PARTITION BY city_group ORDER BY micros DESC, category_name) AS place FROM totals
) WHERE place = 1
ORDER BY city_group
"""
