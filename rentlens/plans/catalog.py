"""Queries about the film catalog, cast and stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions import full_name, normalized_text, trimmed_lower
from rentlens.operators import top_k, top_k_with_ties
from rentlens.plans.common import distinct_links, film_category_names, rentals_per_film


def films_by_replacement_cost(film: DataFrame) -> DataFrame:
    """Every film row, most costly to replace first (NULL cost last), then by id (NULL last).

    A global ``orderBy`` is a range-partitioned sort: every task sorts one
    value range, so it scales with the cluster.
    """
    return film.select("film_id", "title", "replacement_cost").orderBy(
        F.desc_nulls_last("replacement_cost"), F.asc_nulls_last("film_id")
    )


FILMS_BY_REPLACEMENT_COST_SQL = """
SELECT film_id, title, replacement_cost FROM film
ORDER BY replacement_cost DESC NULLS LAST, film_id NULLS LAST
"""


def top_stocked_films(inventory: DataFrame, film: DataFrame, limit: int = 10) -> DataFrame:
    """The films with the most copies across all stores, ties to the smaller id."""
    copies = (
        inventory.where(F.col("film_id").isNotNull())
        .groupBy("film_id")
        .agg(F.count("*").alias("copies"))
    )
    joined = copies.join(film.select("film_id", "title").where(F.col("film_id").isNotNull()), "film_id")
    return top_k(joined, limit, [F.desc("copies"), F.asc("film_id")]).select("film_id", "title", "copies")


TOP_STOCKED_FILMS_SQL = """
SELECT f.film_id, f.title, count(*) AS copies
FROM inventory i JOIN film f ON i.film_id = f.film_id
GROUP BY f.film_id, f.title
ORDER BY copies DESC, f.film_id
LIMIT 10
"""


def store_with_most_customers(renter: DataFrame) -> DataFrame:
    """The home store with the most renter rows, ties to the smaller id."""
    counts = renter.groupBy("store_id").agg(F.count("*").alias("customers"))
    return top_k(counts, 1, [F.desc("customers"), F.asc("store_id")])


STORE_WITH_MOST_CUSTOMERS_SQL = """
SELECT store_id, count(*) AS customers FROM renter
GROUP BY store_id ORDER BY customers DESC, store_id LIMIT 1
"""


def actor_film_pairs(actor: DataFrame, film_actor: DataFrame, film: DataFrame) -> DataFrame:
    """Every distinct (actor, film) link whose actor and film exist, with name and title."""
    return (
        distinct_links(film_actor)
        .join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
        .join(film.select("film_id", "title").where(F.col("film_id").isNotNull()), "film_id")
        .select("actor_id", "film_id", full_name().alias("actor_name"), "title")
    )


ACTOR_FILM_PAIRS_SQL = """
SELECT l.actor_id, l.film_id, a.first_name || a.last_name AS actor_name, f.title
FROM (SELECT DISTINCT actor_id, film_id FROM film_actor) l
     JOIN actor a ON a.actor_id = l.actor_id JOIN film f ON f.film_id = l.film_id
"""


def film_title_search(film: DataFrame, word: str = "harbor") -> DataFrame:
    """Films whose lower-cased title contains the lower-cased word (spaces kept)."""
    needle = F.lower(F.lit(word))
    return film.where(
        F.col("film_id").isNotNull() & F.contains(F.lower(F.col("title")), needle)
    ).select("film_id", "title")


FILM_TITLE_SEARCH_SQL = """
SELECT film_id, title FROM film
WHERE film_id IS NOT NULL AND contains(lower(title), 'harbor')
"""


def _shared_keys(df: DataFrame, key: str, id_col: str, count_name: str, ids_name: str) -> DataFrame:
    """Groups of rows sharing ``key`` (at least two), with their count and ids ascending."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias(count_name), F.array_sort(F.collect_list(id_col)).alias(ids_name))
        .where(F.col(count_name) >= 2)
    )


def duplicate_titles_normalized(film: DataFrame) -> DataFrame:
    """Films whose titles are equal once case and spacing are ignored."""
    titled = film.where(F.col("film_id").isNotNull() & F.col("title").isNotNull()).select(
        "film_id", normalized_text("title").alias("normalized_title")
    )
    return _shared_keys(titled, "normalized_title", "film_id", "films", "film_ids")


def actor_namesakes(actor: DataFrame) -> DataFrame:
    """Groups of different actors sharing a trimmed, lower-cased full name."""
    named = actor.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).select(
        "actor_id",
        F.concat_ws(" ", trimmed_lower("first_name"), trimmed_lower("last_name")).alias("full_name"),
    )
    return _shared_keys(named, "full_name", "actor_id", "actors", "actor_ids")


def renter_email_duplicates(renter: DataFrame) -> DataFrame:
    """Renter accounts sharing one e-mail address after trimming and lower-casing."""
    mails = renter.select("customer_id", trimmed_lower("email").alias("email")).where(
        F.col("email").isNotNull() & (F.col("email") != "")
    )
    return _shared_keys(mails, "email", "customer_id", "customers", "customer_ids")


def copies_per_film_store(inventory: DataFrame) -> DataFrame:
    """Copies of each film held by each store (NULL film ids form their own group)."""
    return inventory.groupBy("film_id", "store_id").agg(F.count("*").alias("copies"))


COPIES_PER_FILM_STORE_SQL = """
SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY film_id, store_id
"""

# Ratings reported in their own column, with the column's name.
RATING_COLUMNS = (("G", "g"), ("PG", "pg"), ("PG-13", "pg_13"), ("R", "r"), ("NC-17", "nc_17"))


def rating_mix_per_store(inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Copies per store split by their film's rating; anything else is ``unrated``."""
    ratings = film.where(F.col("film_id").isNotNull()).select("film_id", "rating")
    rated = copies_per_film_store(inventory).join(ratings, "film_id", "left")
    known = F.col("rating").isin(*[value for value, _ in RATING_COLUMNS])

    def copies(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)

    counts = [copies(F.col("rating") == value, name) for value, name in RATING_COLUMNS]
    return rated.groupBy("store_id").agg(*counts, copies(known.isNull() | ~known, "unrated"))


RATING_MIX_PER_STORE_SQL = """
SELECT i.store_id,
       count(*) FILTER (WHERE f.rating = 'G') AS g,
       count(*) FILTER (WHERE f.rating = 'PG') AS pg,
       count(*) FILTER (WHERE f.rating = 'PG-13') AS pg_13,
       count(*) FILTER (WHERE f.rating = 'R') AS r,
       count(*) FILTER (WHERE f.rating = 'NC-17') AS nc_17,
       count(*) FILTER (WHERE f.rating IS NULL OR f.rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')) AS unrated
FROM inventory i LEFT JOIN film f ON i.film_id = f.film_id
GROUP BY i.store_id
"""


def store_catalog_coverage(inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Per store, distinct catalog films stocked and their share of the whole catalog."""
    catalog = film.select("film_id").where(F.col("film_id").isNotNull()).distinct()
    catalog_size = catalog.select(F.count("*")).scalar()
    stocked = (
        inventory.select("store_id", "film_id")
        .join(catalog, "film_id", "left_semi")
        .distinct()
        .groupBy("store_id")
        .agg(F.count("*").alias("films_stocked"))
    )
    stores = inventory.select("store_id").distinct()
    return (
        stores.join(stocked, "store_id", "left")
        .select("store_id", F.coalesce("films_stocked", F.lit(0)).alias("films_stocked"))
        .withColumn("coverage", F.col("films_stocked") / catalog_size)
    )


STORE_CATALOG_COVERAGE_SQL = """
WITH cat AS (SELECT DISTINCT film_id FROM film WHERE film_id IS NOT NULL),
stocked AS (
  SELECT i.store_id, count(DISTINCT i.film_id) AS films_stocked
  FROM inventory i JOIN cat ON cat.film_id = i.film_id GROUP BY i.store_id
)
SELECT s.store_id, coalesce(st.films_stocked, 0) AS films_stocked,
       coalesce(st.films_stocked, 0) / (SELECT count(*) FROM cat) AS coverage
FROM (SELECT DISTINCT store_id FROM inventory) s LEFT JOIN stocked st ON s.store_id = st.store_id
"""


def actor_category_mix(
    actor: DataFrame, film_actor: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """Distinct films of each existing actor per category name."""
    return (
        distinct_links(film_actor)
        .join(actor.select("actor_id"), "actor_id", "left_semi")
        .join(film_category_names(film_category, category), "film_id")
        .groupBy("actor_id", "category_name")
        .agg(F.count("*").alias("films"))
    )


ACTOR_CATEGORY_MIX_SQL = """
WITH names AS (
  SELECT DISTINCT fc.film_id, c.name AS category_name
  FROM film_category fc JOIN category c ON fc.category_id = c.category_id
)
SELECT l.actor_id, n.category_name, count(*) AS films
FROM (SELECT DISTINCT actor_id, film_id FROM film_actor) l
     JOIN names n ON n.film_id = l.film_id
WHERE l.actor_id IN (SELECT actor_id FROM actor)
GROUP BY l.actor_id, n.category_name
"""


def film_catalog_wide(
    film: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    film_actor: DataFrame,
    actor: DataFrame,
    inventory: DataFrame,
) -> DataFrame:
    """One wide row per film: categories, cast and stock beside the film's own columns.

    Each side is aggregated to one row per film before the joins, so the
    joins never multiply rows.
    """
    names = (
        film_category_names(film_category, category)
        .groupBy("film_id")
        .agg(F.array_sort(F.collect_list("category_name")).alias("category_names"))
    )
    cast = (
        distinct_links(film_actor)
        .join(actor.select("actor_id"), "actor_id", "left_semi")
        .groupBy("film_id")
        .agg(F.array_sort(F.collect_list("actor_id")).alias("actor_ids"))
    )
    stock = (
        inventory.where(F.col("film_id").isNotNull())
        .groupBy("film_id")
        .agg(F.count("*").alias("copies"), F.count_distinct("store_id").alias("stores"))
    )
    films = film.where(F.col("film_id").isNotNull()).select("film_id", "title", "rating", "replacement_cost")
    return (
        films.join(names, "film_id", "left")
        .join(cast, "film_id", "left")
        .join(stock, "film_id", "left")
        .select(
            "film_id",
            "title",
            "rating",
            "replacement_cost",
            F.coalesce("category_names", F.array().cast("array<string>")).alias("category_names"),
            F.coalesce("actor_ids", F.array().cast("array<bigint>")).alias("actor_ids"),
            F.coalesce("copies", F.lit(0)).alias("copies"),
            F.coalesce("stores", F.lit(0)).alias("stores"),
        )
    )


def top_films_per_category_by_rentals(
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    places: int = 3,
) -> DataFrame:
    """The most rented films in each category name, keeping ties (rank at most ``places``)."""
    per_film = rentals_per_film(rental, inventory).where(F.col("film_id").isNotNull())
    in_category = per_film.join(film_category_names(film_category, category), "film_id")
    best = top_k_with_ties(in_category, places, [F.desc("rentals")], partition_by=["category_name"])
    titles = film.where(F.col("film_id").isNotNull()).select("film_id", "title")
    return best.join(titles, "film_id", "left").select(
        "category_name", "film_id", "title", "rentals", F.col("place").cast("int")
    )


DUPLICATE_TITLES_NORMALIZED_SQL = r"""
WITH t AS (
  SELECT film_id, lower(regexp_replace(trim(regexp_replace(title, '\s+', ' ', 'g')), '\s+', ' ', 'g')) AS normalized_title
  FROM film WHERE film_id IS NOT NULL AND title IS NOT NULL
)
SELECT normalized_title, count(*) AS films, list_sort(list(film_id)) AS film_ids
FROM t GROUP BY normalized_title HAVING count(*) >= 2
"""

ACTOR_NAMESAKES_SQL = """
WITH t AS (
  SELECT actor_id, lower(trim(first_name)) || ' ' || lower(trim(last_name)) AS full_name
  FROM actor WHERE first_name IS NOT NULL AND last_name IS NOT NULL
)
SELECT full_name, count(*) AS actors, list_sort(list(actor_id)) AS actor_ids
FROM t GROUP BY full_name HAVING count(*) >= 2
"""

RENTER_EMAIL_DUPLICATES_SQL = """
WITH t AS (SELECT customer_id, lower(trim(email)) AS email FROM renter)
SELECT email, count(*) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM t WHERE email IS NOT NULL AND email <> '' GROUP BY email HAVING count(*) >= 2
"""

TOP_FILMS_PER_CATEGORY_BY_RENTALS_SQL = """
WITH cr AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
  ) WHERE rn = 1
), per_film AS (
  SELECT i.film_id, count(*) AS rentals
  FROM cr JOIN inventory i ON cr.inventory_id = i.inventory_id GROUP BY i.film_id
), names AS (
  SELECT DISTINCT fc.film_id, c.name AS category_name
  FROM film_category fc JOIN category c ON fc.category_id = c.category_id
), ranked AS (
  SELECT n.category_name, p.film_id, p.rentals,
         rank() OVER (PARTITION BY n.category_name ORDER BY p.rentals DESC) AS place
  FROM per_film p JOIN names n ON n.film_id = p.film_id
)
SELECT r.category_name, r.film_id, f.title, r.rentals, CAST(r.place AS INTEGER) AS place
FROM ranked r LEFT JOIN film f ON f.film_id = r.film_id
WHERE r.place <= 3
"""

FILM_CATALOG_WIDE_SQL = """
WITH names AS (
  SELECT fc.film_id, list_sort(list(DISTINCT c.name)) AS category_names
  FROM film_category fc JOIN category c ON fc.category_id = c.category_id GROUP BY fc.film_id
), casts AS (
  SELECT fa.film_id, list_sort(list(DISTINCT fa.actor_id)) AS actor_ids
  FROM film_actor fa WHERE fa.actor_id IN (SELECT actor_id FROM actor) GROUP BY fa.film_id
), stock AS (
  SELECT film_id, count(*) AS copies, count(DISTINCT store_id) AS stores FROM inventory
  WHERE film_id IS NOT NULL GROUP BY film_id
)
SELECT f.film_id, f.title, f.rating, f.replacement_cost,
       coalesce(n.category_names, []) AS category_names, coalesce(ca.actor_ids, []) AS actor_ids,
       coalesce(s.copies, 0) AS copies, coalesce(s.stores, 0) AS stores
FROM film f LEFT JOIN names n ON n.film_id = f.film_id LEFT JOIN casts ca ON ca.film_id = f.film_id
     LEFT JOIN stock s ON s.film_id = f.film_id
WHERE f.film_id IS NOT NULL
"""


def film_title_fuzzy_pairs(film: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of different titles, white space and case aside, that at most ``max_edits`` typing errors tell apart.

    A title is cut into ``max_edits + 1`` pieces. Typing errors leave at least one
    piece whole, moved by no more places than there are errors. So each title is
    looked up by the parts of it that could be such a piece of another one, and only
    titles that share a piece are compared.
    """
    titles = film.select(normalized_text("title").alias("title")).where("title IS NOT NULL").distinct()
    pieces = max_edits + 1
    length = F.char_length("title")

    def piece(size: Column, number: int) -> tuple[Column, Column]:
        """Where piece ``number`` of a title of ``size`` characters starts (from 0), and its length; the last ones are longer."""
        base, longer = F.floor(size / pieces), size % pieces
        later = F.greatest(F.lit(0), longer - (pieces - 1 - number) - 1)
        return number * base + later, base + (longer > pieces - 1 - number).cast("int")

    def key(size: Column, number: int, start: Column, count: Column) -> Column:
        text = F.substring("title", (start + 1).cast("int"), count.cast("int"))
        return F.struct(size.cast("int").alias("size"), F.lit(number).alias("piece"), text.alias("text"))

    cut = titles.select("title", F.explode(F.array(*[key(length, i, *piece(length, i)) for i in range(pieces)])).alias("piece"))
    probes = []
    for shorter in range(max_edits + 1):
        size = length - shorter
        for i in range(pieces):
            start, count = piece(size, i)
            # errors before the piece move it, and those after it must make up for the rest
            for moved in range(-((max_edits - shorter) // 2), (max_edits + shorter) // 2 + 1):
                fits = (size >= 0) & (start + moved >= 0) & (start + moved + count <= length)
                probes.append(F.when(fits, key(size, i, start + moved, count)))
    looked_up = titles.select(F.col("title").alias("other"), F.explode(F.array_distinct(F.array_compact(F.array(*probes)))).alias("piece"))
    pairs = cut.join(looked_up, "piece").where(F.col("title") != F.col("other")).select(
        F.least("title", "other").alias("title_a"), F.greatest("title", "other").alias("title_b")
    )
    edits = F.levenshtein("title_a", "title_b", max_edits).alias("edits")
    return pairs.distinct().select("title_a", "title_b", edits).where("edits > 0")
