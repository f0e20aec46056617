"""Rental activity: volumes per store and day, loans, overdue copies and utilization.

Rentals are counted once per rental_id through their newest version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions import calendar_day, hours_between, micros_between, month_start
from rentlens.functions.columns import MICROS_PER_HOUR
from rentlens.operators import group_prefix_sums, top_k
from rentlens.plans.common import current_rentals, film_loan_days, rentals_per_film, rentals_with_copy

MICROS_PER_DAY = 24 * MICROS_PER_HOUR
DEFAULT_AS_OF = "2027-01-01 00:00:00"


def _timestamp(value: str | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.lit(value).cast("timestamp_ntz")


def _due_time(rental_date: str = "rental_date", days: str = "rental_duration") -> Column:
    return F.timestamp_add("DAY", F.col(days), F.col(rental_date))


def _whole_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_DAY)).cast("int")


_CURRENT_RENTAL_CTE = """current_rental AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
  ) WHERE rn = 1
)"""


def daily_rentals_per_store(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rentals started per store and calendar day."""
    return (
        rentals_with_copy(rental, inventory)
        .groupBy("store_id", calendar_day("rental_date").alias("rental_day"))
        .agg(F.count("*").alias("rentals"))
    )


DAILY_RENTALS_PER_STORE_SQL = f"""
WITH {_CURRENT_RENTAL_CTE}
SELECT i.store_id, CAST(r.rental_date AS DATE) AS rental_day, count(*) AS rentals
FROM current_rental r JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY 1, 2
"""


def peak_rental_hours(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rentals per store by hour of the day of ``rental_date``."""
    return (
        rentals_with_copy(rental, inventory)
        .groupBy("store_id", F.hour("rental_date").alias("hour_of_day"))
        .agg(F.count("*").alias("rentals"))
    )


PEAK_RENTAL_HOURS_SQL = f"""
WITH {_CURRENT_RENTAL_CTE}
SELECT i.store_id, CAST(hour(r.rental_date) AS INTEGER) AS hour_of_day, count(*) AS rentals
FROM current_rental r JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY 1, 2
"""


def rolling_7day_rentals_per_store(rental: DataFrame, inventory: DataFrame, days: int = 7) -> DataFrame:
    """Per store and day with rentals, rentals over the ``days`` days ending that day.

    The window runs over the daily totals (one row per store and day), so a
    store's partition is bounded by the number of calendar days.
    """
    daily = daily_rentals_per_store(rental, inventory).withColumn("_day", F.unix_date("rental_day"))
    window = Window.partitionBy("store_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select("store_id", "rental_day", F.sum("rentals").over(window).alias("rentals_7d"))


ROLLING_7DAY_RENTALS_PER_STORE_SQL = f"""
WITH {_CURRENT_RENTAL_CTE},
daily AS (
  SELECT i.store_id, CAST(r.rental_date AS DATE) AS rental_day, count(*) AS rentals
  FROM current_rental r JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1, 2
)
SELECT store_id, rental_day,
       CAST(sum(rentals) OVER (PARTITION BY store_id ORDER BY rental_day
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS rentals_7d
FROM daily
"""


def overdue_returns(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Returned rentals that came back after rental_date plus the film's loan days."""
    returned = current_rentals(rental).where(F.col("return_date").isNotNull()).select(
        "rental_id", "customer_id", "inventory_id", "rental_date", "return_date"
    )
    due = returned.join(film_loan_days(inventory, film), "inventory_id").withColumn("_due", _due_time())
    return due.where(F.col("return_date") > F.col("_due")).select(
        "rental_id", "customer_id", "film_id", hours_between("_due", "return_date").alias("overdue_hours")
    )


OVERDUE_RETURNS_SQL = f"""
WITH {_CURRENT_RENTAL_CTE}
SELECT r.rental_id, r.customer_id, f.film_id,
       date_diff('microsecond', r.rental_date + INTERVAL 1 DAY * f.rental_duration, r.return_date) / 3600000000 AS overdue_hours
FROM current_rental r JOIN inventory i ON r.inventory_id = i.inventory_id
     JOIN film f ON f.film_id = i.film_id
WHERE r.return_date IS NOT NULL AND f.rental_duration IS NOT NULL
  AND r.return_date > r.rental_date + INTERVAL 1 DAY * f.rental_duration
"""


def open_rentals_overdue_asof(
    rental: DataFrame, inventory: DataFrame, film: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rentals still out at ``as_of`` whose due time has passed, with whole days overdue."""
    moment = _timestamp(as_of)
    open_now = current_rentals(rental).where(
        F.col("return_date").isNull() & (F.col("rental_date") <= moment)
    ).select("rental_id", "customer_id", "inventory_id", "rental_date")
    due = open_now.join(film_loan_days(inventory, film), "inventory_id").withColumn("due_time", _due_time())
    return due.where(F.col("due_time") < moment).select(
        "rental_id", "customer_id", "store_id", "due_time", _whole_days(F.col("due_time"), moment).alias("days_overdue")
    )


OPEN_RENTALS_OVERDUE_ASOF_SQL = f"""
WITH {_CURRENT_RENTAL_CTE},
due AS (
  SELECT r.rental_id, r.customer_id, i.store_id,
         r.rental_date + INTERVAL 1 DAY * f.rental_duration AS due_time
  FROM current_rental r JOIN inventory i ON r.inventory_id = i.inventory_id
       JOIN film f ON f.film_id = i.film_id
  WHERE r.return_date IS NULL AND r.rental_date <= TIMESTAMP '2027-01-01 00:00:00'
    AND f.rental_duration IS NOT NULL
)
SELECT rental_id, customer_id, store_id, due_time,
       CAST(floor(date_diff('microsecond', due_time, TIMESTAMP '2027-01-01 00:00:00') / 86400000000) AS INTEGER) AS days_overdue
FROM due WHERE due_time < TIMESTAMP '2027-01-01 00:00:00'
"""


def idle_inventory(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Copies that no rental row (any version) names."""
    rented = rental.select("inventory_id").where(F.col("inventory_id").isNotNull()).distinct()
    return inventory.select("inventory_id", "film_id", "store_id").join(rented, "inventory_id", "left_anti")


IDLE_INVENTORY_SQL = """
SELECT inventory_id, film_id, store_id FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id)
"""


def inventory_utilization(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per rented copy: number of rentals and hours out over returned, well-ordered loans."""
    loans = current_rentals(rental).where(F.col("inventory_id").isNotNull())
    valid = F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date"))
    per_copy = loans.groupBy("inventory_id").agg(
        F.count("*").alias("rentals"),
        F.sum(F.when(valid, micros_between("rental_date", "return_date")).otherwise(F.lit(0))).alias("_micros"),
    )
    return per_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id").select(
        "inventory_id", "store_id", "rentals", (F.col("_micros") / F.lit(float(MICROS_PER_HOUR))).alias("hours_out")
    )


INVENTORY_UTILIZATION_SQL = f"""
WITH {_CURRENT_RENTAL_CTE}
SELECT i.inventory_id, i.store_id, count(*) AS rentals,
       coalesce(sum(CASE WHEN r.return_date IS NOT NULL AND r.return_date >= r.rental_date
                         THEN date_diff('microsecond', r.rental_date, r.return_date) ELSE 0 END), 0) / 3600000000 AS hours_out
FROM current_rental r JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY i.inventory_id, i.store_id
"""


def unpaid_rentals(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Returned rentals (newest version) whose id appears in no payment row."""
    paid = payment.select("rental_id").where(F.col("rental_id").isNotNull()).distinct()
    returned = current_rentals(rental).where(F.col("return_date").isNotNull())
    return returned.join(paid, "rental_id", "left_anti").select("rental_id", "customer_id", "return_date")


UNPAID_RENTALS_SQL = f"""
WITH {_CURRENT_RENTAL_CTE}
SELECT rental_id, customer_id, return_date FROM current_rental r
WHERE return_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
"""


def repeat_film_rentals(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Renters who rented the same film at least twice (any copy of the film)."""
    return (
        rentals_with_copy(rental, inventory)
        .where(F.col("film_id").isNotNull())
        .groupBy("customer_id", "film_id")
        .agg(F.count("*").alias("rentals"))
        .where(F.col("rentals") >= 2)
    )


REPEAT_FILM_RENTALS_SQL = f"""
WITH {_CURRENT_RENTAL_CTE}
SELECT r.customer_id, i.film_id, count(*) AS rentals
FROM current_rental r JOIN inventory i ON r.inventory_id = i.inventory_id
WHERE i.film_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def rental_arrival_lateness(rental: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per month of the reported event: versions, versions later than a day, and the largest delay.

    A version reports its return when it has one, else its checkout; its delay
    is ``last_update`` minus that event time.
    """
    versions = rental.distinct().select(
        F.coalesce("return_date", "rental_date").alias("_event"), "last_update"
    )
    delayed = versions.select(
        month_start("_event").alias("event_month"), hours_between("_event", "last_update").alias("_delay")
    )
    return delayed.groupBy("event_month").agg(
        F.count("*").alias("versions"),
        F.count_if(F.col("_delay") > late_after_hours).alias("late_versions"),
        F.max("_delay").alias("max_delay_hours"),
    )


RENTAL_ARRIVAL_LATENESS_SQL = """
WITH v AS (
  SELECT DISTINCT * FROM rental
), d AS (
  SELECT date_trunc('month', coalesce(return_date, rental_date))::DATE AS event_month,
         date_diff('microsecond', coalesce(return_date, rental_date), last_update) / 3600000000 AS delay
  FROM v
)
SELECT event_month, count(*) AS versions, count(*) FILTER (WHERE delay > 24) AS late_versions,
       max(delay) AS max_delay_hours
FROM d GROUP BY event_month
"""


def film_peak_concurrent_rentals(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per film, the most of its rentals out at one instant, beside the copies held.

    A rental is out from ``rental_date`` (included) to ``return_date``
    (excluded), forever if not returned, and never if returned at or before
    its start. Each loan becomes a +1 event at its start and a -1 event at its
    return; the number out at an instant is the running sum of events up to
    and including it, and the peak is the largest running sum at a start. The
    running sums come from the skew-safe prefix sums, so a very popular film
    is spread over many tasks.
    """
    loans = (
        rentals_with_copy(rental, inventory)
        .where(F.col("film_id").isNotNull())
        .where(F.col("return_date").isNull() | (F.col("return_date") > F.col("rental_date")))
        .select("film_id", "rental_date", "return_date")
    )
    starts = loans.select("film_id", F.col("rental_date").alias("_at"), F.lit(1).alias("_delta"))
    ends = loans.where(F.col("return_date").isNotNull()).select(
        "film_id", F.col("return_date").alias("_at"), F.lit(-1).alias("_delta")
    )
    running = group_prefix_sums(starts.unionByName(ends), ["film_id"], "_at", "_delta")
    peaks = running.groupBy("film_id").agg(F.max("through").cast("bigint").alias("peak_out"))
    copies = (
        inventory.where(F.col("film_id").isNotNull()).groupBy("film_id").agg(F.count("*").alias("copies"))
    )
    return peaks.join(copies, "film_id").select("film_id", "peak_out", "copies")


FILM_PEAK_CONCURRENT_RENTALS_SQL = f"""
WITH {_CURRENT_RENTAL_CTE},
loans AS (
  SELECT i.film_id, r.rental_date, r.return_date
  FROM current_rental r JOIN inventory i ON r.inventory_id = i.inventory_id
  WHERE i.film_id IS NOT NULL AND (r.return_date IS NULL OR r.return_date > r.rental_date)
),
ev AS (
  SELECT film_id, rental_date AS moment, 1 AS delta FROM loans
  UNION ALL SELECT film_id, return_date, -1 FROM loans WHERE return_date IS NOT NULL
),
net AS (SELECT film_id, moment, sum(delta) AS delta FROM ev GROUP BY film_id, moment),
run AS (SELECT film_id, sum(delta) OVER (PARTITION BY film_id ORDER BY moment) AS out_now FROM net)
SELECT run.film_id, CAST(max(out_now) AS BIGINT) AS peak_out, c.copies
FROM run JOIN (SELECT film_id, count(*) AS copies FROM inventory GROUP BY film_id) c ON c.film_id = run.film_id
GROUP BY run.film_id, c.copies
"""


def heavy_hitter_films(rental: DataFrame, inventory: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most rented films with their rental counts.

    The counts are exact: a hash aggregate with a map-side partial step is one
    pass over the rentals that keeps one counter per film per task, and
    ``TakeOrderedAndProject`` keeps only each task's best ``k``. Exact counts
    meet any error bound a one-pass sketch would promise.
    """
    counts = (
        rentals_per_film(rental, inventory)
        .where(F.col("film_id").isNotNull())
        .select("film_id", F.col("rentals").alias("rentals_estimate"))
    )
    return top_k(counts, k, [F.desc("rentals_estimate"), F.asc("film_id")])


def rental_sample_per_store(
    rental: DataFrame, inventory: DataFrame, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """A Bernoulli sample of current rentals, drawn independently in every store.

    Each rental is kept when a seeded hash of its id falls below ``fraction``.
    Unlike ``rand()``, the hash gives the same draw when a lost task is
    recomputed, so a retried job never keeps a different set of rows.
    """
    unit = F.pmod(F.xxhash64(F.col("rental_id"), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (
        rentals_with_copy(rental, inventory)
        .where(unit < F.lit(fraction))
        .select("rental_id", "store_id", "customer_id", "rental_date", "return_date")
    )
