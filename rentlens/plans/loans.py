"""Loans as intervals of time: overlaps of one copy's loans, and how long loans last."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions import micros_between
from rentlens.operators import dedup_by_key, group_prefix_sums
from rentlens.plans.common import current_rentals, film_category_names

MICROS_PER_DAY = 86_400_000_000

_CURRENT_RENTAL_CTE = """current_rental AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
  ) WHERE rn = 1
)"""


def overlapping_copy_loans(rental: DataFrame, cell_days: int = 7) -> DataFrame:
    """Pairs of loans of one copy that are out at the same time, which points to wrong bookings.

    Of two overlapping loans one starts while the other is out. So the calendar is
    cut into cells of ``cell_days``, a loan is listed in every cell it touches, and
    each loan meets only those listed in the cell of its own start. Every pair is
    found once, and a copy with very many loans is spread over its cells. A loan
    without a return date stays out to the last start in the table.
    """
    loans = (
        current_rentals(rental)
        .where(F.col("inventory_id").isNotNull() & (F.col("return_date").isNull() | (F.col("return_date") > F.col("rental_date"))))
        .select("rental_id", "inventory_id", "rental_date", "return_date")
    )
    epoch = F.lit(dt.date(1970, 1, 1))
    cell = lambda moment: F.floor(F.date_diff(F.to_date(moment), epoch) / cell_days)
    latest = rental.select(F.max("rental_date")).scalar()
    # a return date beyond the last start can meet no further loan
    until = F.greatest("rental_date", F.least(F.coalesce("return_date", latest), latest))
    earlier = loans.select(
        "inventory_id", F.explode(F.sequence(cell(F.col("rental_date")), cell(until))).alias("cell"),
        F.struct("rental_date", "rental_id").alias("first"), F.col("return_date").alias("first_end"),
    )
    later = loans.select("inventory_id", cell(F.col("rental_date")).alias("cell"), F.struct("rental_date", "rental_id").alias("second"), F.col("return_date").alias("second_end"))
    meets = (F.col("first") < F.col("second")) & (F.col("first_end").isNull() | (F.col("first_end") > F.col("second.rental_date")))
    return earlier.join(later, ["inventory_id", "cell"]).where(meets).select(
        F.least("first.rental_id", "second.rental_id").alias("rental_a"),
        F.greatest("first.rental_id", "second.rental_id").alias("rental_b"),
        "inventory_id",
        F.col("second.rental_date").alias("overlap_start"),
        F.least("first_end", "second_end").alias("overlap_end"),
    )


OVERLAPPING_COPY_LOANS_SQL = f"""
WITH {_CURRENT_RENTAL_CTE},
loans AS (SELECT rental_id, inventory_id, rental_date, return_date FROM current_rental
          WHERE inventory_id IS NOT NULL AND (return_date IS NULL OR return_date > rental_date))
SELECT a.rental_id AS rental_a, b.rental_id AS rental_b, a.inventory_id,
       greatest(a.rental_date, b.rental_date) AS overlap_start, least(a.return_date, b.return_date) AS overlap_end
FROM loans a JOIN loans b ON a.inventory_id = b.inventory_id AND a.rental_id < b.rental_id
WHERE (a.return_date IS NULL OR b.rental_date < a.return_date) AND (b.return_date IS NULL OR a.rental_date < b.return_date)
"""


def loan_length_survival(
    rental: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame, as_of: dt.datetime = dt.datetime(2027, 1, 1)
) -> DataFrame:
    """Share of loans still out after each day, per category name (Kaplan-Meier estimate).

    Loans not back at ``as_of`` are censored: they count as at risk for the whole
    days they were watched and then leave the estimate without a return. Loans are
    counted per copy and day first, so the tables joined after that hold counts.
    """
    at = F.lit(as_of)
    known = current_rentals(rental).where((F.col("rental_date") < at) & (F.col("return_date").isNull() | (F.col("return_date") >= F.col("rental_date"))))
    back = F.coalesce(F.col("return_date") <= at, F.lit(False))
    days = F.when(back, F.greatest(F.ceil(micros_between("rental_date", "return_date") / MICROS_PER_DAY), F.lit(1))).otherwise(
        F.floor(micros_between("rental_date", at) / MICROS_PER_DAY)
    )
    counts = [F.count("*").alias("loans"), F.count_if("back").alias("returned")]
    per_copy = known.select("inventory_id", days.cast("int").alias("day"), back.alias("back")).groupBy("inventory_id", "day").agg(*counts)
    sums = [F.sum("loans").alias("loans"), F.sum("returned").alias("returned")]
    per_film = per_copy.join(inventory.select("inventory_id", "film_id").distinct(), "inventory_id").groupBy("film_id", "day").agg(*sums)
    per_day = per_film.join(film_category_names(film_category, category), "film_id").groupBy("category_name", "day").agg(*sums).where("day > 0")

    # days on which nothing happens have rows too
    spans = per_day.groupBy("category_name").agg(F.explode(F.sequence(F.lit(1), F.max("day"))).alias("day"))
    every = spans.join(per_day, ["category_name", "day"], "left")
    by_day = Window.partitionBy("category_name").orderBy("day")
    at_risk = F.sum(F.coalesce("loans", F.lit(0))).over(by_day.rowsBetween(0, Window.unboundedFollowing))
    watched = every.select("category_name", "day", at_risk.alias("at_risk"), F.coalesce("returned", F.lit(0)).alias("returned"))
    return watched.withColumn("still_out", F.product(1 - F.col("returned") / F.col("at_risk")).over(by_day))


LOAN_LENGTH_SURVIVAL_SQL = f"""
WITH {_CURRENT_RENTAL_CTE},
loans AS (
  SELECT inventory_id, coalesce(return_date <= TIMESTAMP '2027-01-01', false) AS back,
         CASE WHEN back THEN greatest(1, CAST(ceil(date_diff('microsecond', rental_date, return_date) / 86400000000.0) AS INT))
              ELSE CAST(floor(date_diff('microsecond', rental_date, TIMESTAMP '2027-01-01') / 86400000000.0) AS INT) END AS days
  FROM current_rental
  WHERE rental_date < TIMESTAMP '2027-01-01' AND (return_date IS NULL OR return_date >= rental_date)
),
named AS (
  SELECT c.name AS category_name, l.days, l.back
  FROM loans l JOIN (SELECT DISTINCT inventory_id, film_id FROM inventory) i ON l.inventory_id = i.inventory_id
       JOIN (SELECT DISTINCT fc.film_id, k.name FROM film_category fc JOIN category k ON fc.category_id = k.category_id) c
         ON c.film_id = i.film_id
),
days AS (SELECT category_name, unnest(generate_series(1, max(days))) AS day FROM named GROUP BY 1),
counted AS (
  SELECT d.category_name, d.day, count(*) FILTER (WHERE n.days >= d.day) AS at_risk,
         count(*) FILTER (WHERE n.back AND n.days = d.day) AS returned
  FROM days d JOIN named n ON n.category_name IS NOT DISTINCT FROM d.category_name GROUP BY 1, 2
)
SELECT category_name, CAST(day AS INT) AS day, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY category_name ORDER BY day) AS still_out
FROM counted WHERE at_risk > 0
"""


def store_daily_stock(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """How many of its copies every store holds, and how many were out on loan at the midnight that ended each day.

    A copy's loans are added up over time from its checkouts and returns, so a copy
    with several loans at once counts as out once, from the first checkout to the
    last return.
    """
    copies = inventory.groupBy("store_id").agg(F.count("*").alias("copies"))
    places = dedup_by_key(inventory.select("inventory_id", "store_id"), "inventory_id")
    known = current_rentals(rental).where("inventory_id IS NOT NULL AND (return_date IS NULL OR return_date > rental_date)")
    # midnights are numbered by the day they end; one belongs to a loan that begins at that instant
    day_of = lambda moment: F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), moment))
    out = known.select("inventory_id", day_of(F.col("rental_date")).alias("day"), F.lit(1).alias("loans"))
    back = known.where("return_date IS NOT NULL").select("inventory_id", day_of(F.col("return_date")).alias("day"), F.lit(-1).alias("loans"))
    totals = group_prefix_sums(out.union(back), ["inventory_id"], "day", "loans")
    turned = totals.withColumn("change", (F.col("through") > 0).cast("int") - (F.col("before") > 0).cast("int")).where("change != 0")
    changes = turned.join(places, "inventory_id").groupBy("store_id", "day").agg(F.sum("change").alias("change"))

    end = lambda bound: rental.select(F.to_date(bound("rental_date"))).scalar()
    days = copies.select("store_id", F.explode(F.sequence(end(F.min), end(F.max))).alias("day"), F.lit(True).alias("shown"))
    every = changes.join(days, ["store_id", "day"], "full")
    running = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("store_id").orderBy("day"))
    stock = every.withColumn("copies_out", running).where("shown").join(copies, "store_id")
    return stock.select("store_id", "day", "copies", F.col("copies_out").cast("bigint").alias("copies_out"))


STORE_DAILY_STOCK_SQL = f"""
WITH {_CURRENT_RENTAL_CTE},
days AS (SELECT CAST(unnest(generate_series(CAST(min(rental_date) AS DATE), CAST(max(rental_date) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM rental),
copies AS (SELECT store_id, count(*) AS copies FROM inventory GROUP BY 1),
out AS (
  SELECT i.store_id, d.day, count(DISTINCT r.inventory_id) AS copies_out
  FROM current_rental r JOIN (SELECT DISTINCT inventory_id, store_id FROM inventory) i ON r.inventory_id = i.inventory_id
       JOIN days d ON r.rental_date <= d.day + INTERVAL 1 DAY AND (r.return_date IS NULL OR r.return_date > d.day + INTERVAL 1 DAY)
  GROUP BY 1, 2
)
SELECT c.store_id, d.day, c.copies, coalesce(o.copies_out, 0) AS copies_out
FROM copies c CROSS JOIN days d LEFT JOIN out o ON o.store_id = c.store_id AND o.day = d.day
"""
