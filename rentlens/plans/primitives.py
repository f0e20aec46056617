"""Single-operator queries over the rental tables.

Each function shows one DataFrame operation the reports are built from -
projection, renaming, equality and pattern filters, the join kinds, grouped
counts and sums, conditional counts, de-duplication, sorting and top-k, and
the two scalar functions - applied to the whole table it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions import full_name
from rentlens.operators import top_k
from rentlens.plans.reports import category_city_pair_counts


def project_columns(film: DataFrame) -> DataFrame:
    """Film id and title of every film row."""
    return film.select("film_id", "title")


PROJECT_COLUMNS_SQL = "SELECT film_id, title FROM film"


def alias_columns(category: DataFrame) -> DataFrame:
    """Category names under the output name ``category_name``."""
    return category.select("category_id", F.col("name").alias("category_name"))


ALIAS_COLUMNS_SQL = "SELECT category_id, name AS category_name FROM category"


def rename_column(film: DataFrame) -> DataFrame:
    """Summed replacement cost per title, the generated sum column renamed to ``cost``."""
    return film.groupBy("title").sum("replacement_cost").withColumnRenamed("sum(replacement_cost)", "cost")


RENAME_COLUMN_SQL = "SELECT title, sum(replacement_cost) AS cost FROM film GROUP BY title"


def filter_equals(category: DataFrame, name: str = "Children") -> DataFrame:
    """Categories whose name equals ``name`` exactly (case-sensitive; NULL never matches)."""
    return category.where(F.col("name") == F.lit(name)).select("category_id", "name")


FILTER_EQUALS_SQL = "SELECT category_id, name FROM category WHERE name = 'Children'"


def filter_like_prefix(film: DataFrame, pattern: str = "A%") -> DataFrame:
    """Films whose title matches a case-sensitive LIKE prefix pattern."""
    return film.where(F.col("title").like(pattern)).select("film_id", "title")


FILTER_LIKE_PREFIX_SQL = "SELECT film_id, title FROM film WHERE title LIKE 'A%'"


def filter_like_contains(film: DataFrame, pattern: str = "%-%") -> DataFrame:
    """Films whose title contains a hyphen (LIKE '%-%')."""
    return film.where(F.col("title").like(pattern)).select("film_id", "title")


FILTER_LIKE_CONTAINS_SQL = "SELECT film_id, title FROM film WHERE title LIKE '%-%'"


def join_inner(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Every film link with its category's name; links to unknown categories drop out."""
    return film_category.select("film_id", "category_id").join(
        category.select("category_id", "name"), "category_id", "inner"
    )


JOIN_INNER_SQL = """
SELECT fc.category_id, fc.film_id, c.name FROM film_category fc JOIN category c ON fc.category_id = c.category_id
"""


def join_then_filter(film: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Films with their cast links, written as a join followed by a key-equality filter.

    Catalyst turns the filter into the join condition, so this is planned
    as an equi-join, not a Cartesian product.
    """
    f = film.select("film_id", "title").alias("f")
    fa = film_actor.select("actor_id", "film_id").alias("fa")
    return f.join(fa).where(F.col("f.film_id") == F.col("fa.film_id")).select("f.film_id", "f.title", "fa.actor_id")


JOIN_THEN_FILTER_SQL = """
SELECT f.film_id, f.title, fa.actor_id FROM film f, film_actor fa WHERE f.film_id = fa.film_id
"""


def join_left_anti(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Ids of films with no copy (NOT EXISTS semantics: NULL copy ids block nothing)."""
    return film.select("film_id").join(inventory.select("film_id"), "film_id", "left_anti")


JOIN_LEFT_ANTI_SQL = """
SELECT film_id FROM film f WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""


def join_bridge(actor: DataFrame, film_actor: DataFrame, film: DataFrame) -> DataFrame:
    """Actor and title pairs through the film_actor link table (repeated links repeat)."""
    return (
        actor.select("actor_id", "first_name", "last_name")
        .join(film_actor.select("actor_id", "film_id"), "actor_id")
        .join(film.select("film_id", "title"), "film_id")
        .select("actor_id", "title")
    )


JOIN_BRIDGE_SQL = """
SELECT a.actor_id, f.title FROM actor a JOIN film_actor fa ON a.actor_id = fa.actor_id JOIN film f ON f.film_id = fa.film_id
"""


def join_snowflake_fanout(
    film: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    inventory: DataFrame,
    store: DataFrame,
    address: DataFrame,
    city: DataFrame,
    renter: DataFrame,
) -> DataFrame:
    """Copy-and-store-renter combinations per (category name, store city) over all titles."""
    counts = category_city_pair_counts(
        film, film_category, category, inventory, store, address, city, renter, "%"
    )
    return counts.select(F.col("name").alias("category_name"), "city", "count")


JOIN_SNOWFLAKE_FANOUT_SQL = """
SELECT c.name AS category_name, ci.city, CAST(sum(rs.renters) AS BIGINT) AS count
FROM film f JOIN film_category fc ON f.film_id = fc.film_id
     JOIN category c ON fc.category_id = c.category_id
     JOIN inventory i ON i.film_id = f.film_id
     JOIN store s ON s.store_id = i.store_id
     JOIN address ad ON ad.address_id = s.address_id
     JOIN city ci ON ci.city_id = ad.city_id
     JOIN (SELECT store_id, count(*) AS renters FROM renter GROUP BY store_id) rs ON rs.store_id = s.store_id
WHERE f.title LIKE '%'
GROUP BY c.name, ci.city
"""


def group_count(inventory: DataFrame) -> DataFrame:
    """Copies per (film, store)."""
    return inventory.groupBy("film_id", "store_id").count()


GROUP_COUNT_SQL = "SELECT film_id, store_id, count(*) AS count FROM inventory GROUP BY film_id, store_id"


def group_sum_integer(film: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Summed loan period per actor id over the joined link rows (NULL if all NULL)."""
    return (
        film.select("film_id", "rental_duration")
        .join(film_actor.select("actor_id", "film_id"), "film_id")
        .groupBy("actor_id")
        .agg(F.sum("rental_duration").alias("rental_sum"))
    )


GROUP_SUM_INTEGER_SQL = """
SELECT fa.actor_id, sum(f.rental_duration) AS rental_sum
FROM film f JOIN film_actor fa ON f.film_id = fa.film_id GROUP BY fa.actor_id
"""


def group_sum_decimal(film: DataFrame, film_category: DataFrame) -> DataFrame:
    """Summed replacement cost per category id, kept as a decimal."""
    return (
        film.select("film_id", "replacement_cost")
        .join(film_category.select("film_id", "category_id"), "film_id")
        .groupBy("category_id")
        .agg(F.sum("replacement_cost").alias("cost"))
    )


GROUP_SUM_DECIMAL_SQL = """
SELECT fc.category_id, sum(f.replacement_cost) AS cost
FROM film f JOIN film_category fc ON f.film_id = fc.film_id GROUP BY fc.category_id
"""


def group_conditional_counts(renter: DataFrame) -> DataFrame:
    """Active and inactive renters per store in one pass (0 when none match)."""
    return renter.groupBy("store_id").agg(
        F.count(F.when(F.col("active") == 1, True)).alias("active"),
        F.count(F.when(F.col("active") == 0, True)).alias("non_active"),
    )


GROUP_CONDITIONAL_COUNTS_SQL = """
SELECT store_id, count(CASE WHEN active = 1 THEN 1 END) AS active, count(CASE WHEN active = 0 THEN 1 END) AS non_active
FROM renter GROUP BY store_id
"""


def distinct_rows(film: DataFrame) -> DataFrame:
    """Distinct titles; all NULL titles form one row."""
    return film.select("title").distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT title FROM film"


def sort_descending(film: DataFrame) -> DataFrame:
    """Films by replacement cost, most costly first, NULL last; ties by id."""
    return film.select("film_id", "replacement_cost").orderBy(
        F.col("replacement_cost").desc(), F.asc_nulls_last("film_id")
    )


SORT_DESCENDING_SQL = """
SELECT film_id, replacement_cost FROM film ORDER BY replacement_cost DESC NULLS LAST, film_id NULLS LAST
"""


def sort_by_hidden_key(film: DataFrame, limit: int | None = None) -> DataFrame:
    """Titles in film id order (NULL ids first); the id orders the rows but is not output.

    ``limit`` keeps only the first rows, for display.
    """
    order = [F.asc_nulls_first("film_id"), F.asc_nulls_last("title")]
    films = film.select("film_id", "title")
    ordered = top_k(films, limit, order) if limit is not None else films.orderBy(*order)
    return ordered.select("title")


SORT_BY_HIDDEN_KEY_SQL = "SELECT title FROM film ORDER BY film_id NULLS FIRST, title NULLS LAST"


def top_one(renter: DataFrame) -> DataFrame:
    """The store with the most renters, as one row (ties to the smaller id)."""
    counts = renter.groupBy("store_id").agg(F.count("*").alias("customers"))
    return top_k(counts, 1, [F.desc("customers"), F.asc("store_id")])


TOP_ONE_SQL = "SELECT store_id, count(*) AS customers FROM renter GROUP BY store_id ORDER BY customers DESC, store_id LIMIT 1"


def top_k_copies(inventory: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` films with the most copies (NULL film ids ignored), ties to the smaller id."""
    counts = inventory.where(F.col("film_id").isNotNull()).groupBy("film_id").agg(F.count("*").alias("copies"))
    return top_k(counts, k, [F.desc("copies"), F.asc("film_id")])


TOP_K_SQL = """
SELECT film_id, count(*) AS copies FROM inventory WHERE film_id IS NOT NULL
GROUP BY film_id ORDER BY copies DESC, film_id LIMIT 10
"""


def concat_strings(actor: DataFrame) -> DataFrame:
    """Actor names as first name immediately followed by last name; NULL if either is NULL."""
    return actor.select("actor_id", full_name().alias("actor_name"))


CONCAT_STRINGS_SQL = "SELECT actor_id, first_name || last_name AS actor_name FROM actor"


def case_when(renter: DataFrame) -> DataFrame:
    """An ``is_active`` marker per renter: TRUE when active = 1, otherwise NULL."""
    return renter.select("customer_id", F.when(F.col("active") == 1, True).alias("is_active"))


CASE_WHEN_SQL = "SELECT customer_id, CASE WHEN active = 1 THEN TRUE END AS is_active FROM renter"


DROP_ALL_NULL_ROWS_SQL = """
SELECT * FROM film
WHERE NOT (film_id IS NULL AND title IS NULL AND description IS NULL AND release_year IS NULL
           AND language_id IS NULL AND rental_duration IS NULL AND rental_rate IS NULL AND length IS NULL
           AND replacement_cost IS NULL AND rating IS NULL AND special_features IS NULL AND last_update IS NULL)
"""
