"""Renter behaviour: lifetime value, lapses, cohorts, scores and visits.

Aggregates per customer use map-side partial aggregation, so the house
account that holds a tenth of all rentals is combined inside every task
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions import micros_between, month_start
from rentlens.operators import cut_lineage, dedup_by_key, smaller_counts
from rentlens.plans.common import current_rentals, unique_payments
from rentlens.plans.rentals import DEFAULT_AS_OF, MICROS_PER_DAY

_CURRENT_RENTAL_CTE = """current_rental AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
  ) WHERE rn = 1
)"""


def _timestamp(value: str | dt.datetime):
    return F.lit(value).cast("timestamp_ntz")


def _rental_summary(rental: DataFrame) -> DataFrame:
    """Per customer id: current rentals, first and last rental_date."""
    return current_rentals(rental).groupBy("customer_id").agg(
        F.count("*").alias("rentals"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )


def _paid(payment: DataFrame) -> DataFrame:
    return unique_payments(payment).groupBy("customer_id").agg(F.sum("amount").alias("_paid"))


def customer_lifetime_value(renter: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per renter row: rentals, total paid (refunds included) and first and last rental times."""
    return (
        renter.select("customer_id")
        .join(_rental_summary(rental), "customer_id", "left")
        .join(_paid(payment), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("rentals", F.lit(0)).alias("rentals"),
            F.coalesce("_paid", F.lit(0)).cast("decimal(15,2)").alias("total_paid"),
            "first_rental",
            "last_rental",
        )
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {_CURRENT_RENTAL_CTE},
rs AS (SELECT customer_id, count(*) AS rentals, min(rental_date) AS first_rental, max(rental_date) AS last_rental
       FROM current_rental GROUP BY customer_id),
ps AS (SELECT customer_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY customer_id)
SELECT r.customer_id, coalesce(rs.rentals, 0) AS rentals, CAST(coalesce(ps.paid, 0) AS DECIMAL(15,2)) AS total_paid,
       rs.first_rental, rs.last_rental
FROM renter r LEFT JOIN rs ON rs.customer_id = r.customer_id LEFT JOIN ps ON ps.customer_id = r.customer_id
"""


def lapsed_customers(
    renter: DataFrame, rental: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF, gap_days: int = 90
) -> DataFrame:
    """Renters whose latest rental is earlier than ``as_of`` minus ``gap_days`` days."""
    moment = _timestamp(as_of)
    cutoff = F.timestamp_add("DAY", F.lit(-gap_days), moment)
    last = current_rentals(rental).groupBy("customer_id").agg(F.max("rental_date").alias("last_rental"))
    return (
        last.join(renter.select("customer_id"), "customer_id", "left_semi")
        .where(F.col("last_rental") < cutoff)
        .select(
            "customer_id",
            "last_rental",
            F.floor(micros_between(F.col("last_rental"), moment) / F.lit(MICROS_PER_DAY)).cast("int").alias("days_since"),
        )
    )


LAPSED_CUSTOMERS_SQL = f"""
WITH {_CURRENT_RENTAL_CTE},
last AS (SELECT customer_id, max(rental_date) AS last_rental FROM current_rental GROUP BY customer_id)
SELECT l.customer_id, l.last_rental,
       CAST(floor(date_diff('microsecond', l.last_rental, TIMESTAMP '2027-01-01 00:00:00') / 86400000000) AS INTEGER) AS days_since
FROM last l JOIN renter r ON r.customer_id = l.customer_id
WHERE l.last_rental < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 90 DAY
"""


def customers_per_store_activity(renter: DataFrame) -> DataFrame:
    """Active and inactive renters per home store; other flag values count in neither."""
    return renter.groupBy("store_id").agg(
        F.count_if(F.col("active") == 1).alias("active"),
        F.count_if(F.col("active") == 0).alias("non_active"),
    )


CUSTOMERS_PER_STORE_ACTIVITY_SQL = """
SELECT store_id, count(*) FILTER (WHERE active = 1) AS active, count(*) FILTER (WHERE active = 0) AS non_active
FROM renter GROUP BY store_id
"""


def customer_cohort_retention(rental: DataFrame) -> DataFrame:
    """Per month of first rental and months since: cohort size and customers renting again.

    Activity is reduced to distinct (customer, month) rows before meeting the
    cohort table, so a customer contributes at most one row per month.
    """
    months = current_rentals(rental).select("customer_id", month_start("rental_date").alias("_month")).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    offset = (
        (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    ).cast("int")
    active = (
        months.join(cohorts, "customer_id")
        .groupBy("cohort_month", offset.alias("month_offset"))
        .agg(F.count("*").alias("active_customers"))
    )
    return active.join(sizes, "cohort_month").select("cohort_month", "month_offset", "cohort_size", "active_customers")


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {_CURRENT_RENTAL_CTE},
m AS (SELECT DISTINCT customer_id, date_trunc('month', rental_date)::DATE AS month FROM current_rental),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(m.month) - year(c.cohort_month)) * 12 + month(m.month) - month(c.cohort_month) AS INTEGER) AS month_offset,
       s.cohort_size, count(*) AS active_customers
FROM m JOIN c ON c.customer_id = m.customer_id JOIN s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 3
"""


def rfm_features(
    renter: DataFrame, rental: DataFrame, payment: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Recency (whole days since last rental), frequency (rentals) and money paid per renter with rentals."""
    moment = _timestamp(as_of)
    summary = _rental_summary(rental).join(renter.select("customer_id"), "customer_id", "left_semi")
    return summary.join(_paid(payment), "customer_id", "left").select(
        "customer_id",
        F.floor(micros_between(F.col("last_rental"), moment) / F.lit(MICROS_PER_DAY)).cast("int").alias("recency_days"),
        F.col("rentals").alias("frequency"),
        F.coalesce("_paid", F.lit(0)).cast("decimal(15,2)").alias("monetary"),
    )


def customer_rfm_scores(
    renter: DataFrame, rental: DataFrame, payment: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Recency, frequency and money scores from 1 to 5 by exact rank among all scored renters.

    A score is ``1 + floor(5 * (renters strictly worse) / n)``. The counts of
    strictly smaller values come from the skew-safe ranking operator rather
    than from a window over the whole table, which would run in one task.
    The per-renter features (one row per renter) are checkpointed once and
    ranked three times.
    """
    base = cut_lineage(rfm_features(renter, rental, payment, as_of))
    n = base.select(F.count("*")).scalar()
    ranked = smaller_counts(base, "frequency", out_col="_f_below")
    ranked = smaller_counts(ranked, "monetary", out_col="_m_below")
    ranked = smaller_counts(ranked.withColumn("_neg_recency", -F.col("recency_days")), "_neg_recency", out_col="_r_above")

    def score(below: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(below) / n)).cast("int")

    return ranked.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_r_above").alias("r_score"),
        score("_f_below").alias("f_score"),
        score("_m_below").alias("m_score"),
    )


CUSTOMER_RFM_SCORES_SQL = f"""
WITH {_CURRENT_RENTAL_CTE},
rs AS (SELECT customer_id, count(*) AS frequency, max(rental_date) AS last_rental FROM current_rental GROUP BY customer_id),
ps AS (SELECT customer_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY customer_id),
b AS (
  SELECT rs.customer_id,
         CAST(floor(date_diff('microsecond', rs.last_rental, TIMESTAMP '2027-01-01 00:00:00') / 86400000000) AS INTEGER) AS recency_days,
         rs.frequency, CAST(coalesce(ps.paid, 0) AS DECIMAL(15,2)) AS monetary
  FROM rs JOIN renter r ON r.customer_id = rs.customer_id LEFT JOIN ps ON ps.customer_id = rs.customer_id
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM b
"""


def customer_rental_sessions(rental: DataFrame, gap_hours: float = 2.0, partitions: int | None = None) -> DataFrame:
    """Each renter's rentals grouped into visits separated by more than ``gap_hours``.

    A window over all of a customer's rentals would put the house account in
    one task. Instead the current rentals are range-partitioned on
    (customer, rental time) and checkpointed with their range number, so even
    a customer holding a third of all rentals is cut into consecutive time
    ranges spread over many tasks. Windows run per (range, customer); what a
    range needs from the ranges before it - the customer's previous rental
    time and the start of the visit still open - comes from a summary with
    one row per (range, customer). Visits are then aggregated by
    (customer, visit start) with a map-side partial step.
    """
    gap = int(round(gap_hours * 3_600_000_000))
    n = partitions or int(rental.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = cut_lineage(
        current_rentals(rental)
        .select("customer_id", "rental_date")
        .repartitionByRange(n, "customer_id", "rental_date")
        .withColumn("_range", F.spark_partition_id())
    )
    in_range = Window.partitionBy("_range", "customer_id").orderBy("rental_date")
    over_ranges = Window.partitionBy("customer_id").orderBy("_range")

    ends = ranged.groupBy("_range", "customer_id").agg(F.max("rental_date").alias("_range_last"))
    ends = ends.withColumn("_prev_range_last", F.lag("_range_last").over(over_ranges))
    flagged = (
        ranged.withColumn("_prev_here", F.lag("rental_date").over(in_range))
        .join(ends.select("_range", "customer_id", "_prev_range_last"), ["_range", "customer_id"])
        .withColumn("_prev", F.coalesce("_prev_here", "_prev_range_last"))
        .withColumn(
            "_start",
            F.when(
                F.col("_prev").isNull() | (micros_between(F.col("_prev"), F.col("rental_date")) > F.lit(gap)),
                F.col("rental_date"),
            ),
        )
        # a RANGE frame treats rentals at the same instant alike, whatever their order
        .withColumn("_local_start", F.max("_start").over(in_range.rangeBetween(Window.unboundedPreceding, 0)))
    )
    opened = flagged.groupBy("_range", "customer_id").agg(F.max("_start").alias("_range_start"))
    carried = opened.withColumn(
        "_carried_start",
        F.last("_range_start", ignorenulls=True).over(over_ranges.rowsBetween(Window.unboundedPreceding, -1)),
    )
    sessions = flagged.join(carried.select("_range", "customer_id", "_carried_start"), ["_range", "customer_id"])
    return sessions.groupBy("customer_id", F.coalesce("_local_start", "_carried_start").alias("session_start")).agg(
        F.max("rental_date").alias("session_end"), F.count("*").alias("rentals")
    )


CUSTOMER_RENTAL_SESSIONS_SQL = f"""
WITH {_CURRENT_RENTAL_CTE},
o AS (
  SELECT customer_id, rental_date,
         CASE WHEN lag(rental_date) OVER w IS NULL
                OR date_diff('microsecond', lag(rental_date) OVER w, rental_date) > 7200000000 THEN 1 ELSE 0 END AS starts
  FROM current_rental WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date)
),
s AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY rental_date
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM o)
SELECT customer_id, min(rental_date) AS session_start, max(rental_date) AS session_end, count(*) AS rentals
FROM s GROUP BY customer_id, session_no
"""


def renter_balances_asof(
    renter: DataFrame, rental: DataFrame, payment: DataFrame, inventory: DataFrame, film: DataFrame,
    as_of: str | dt.datetime = DEFAULT_AS_OF, late_fee: float = 1.0,
) -> DataFrame:
    """Per renter row what their rentals cost by ``as_of``, what they paid and what they owe.

    A rental costs its film's rate and ``late_fee`` for every whole day that its
    copy was, or still is, out after the loan period.
    """
    at = _timestamp(as_of)
    films = dedup_by_key(film.select("film_id", "rental_rate", "rental_duration").where("film_id IS NOT NULL"), "film_id")
    copies = dedup_by_key(inventory.select("inventory_id", "film_id"), "inventory_id").join(films, "film_id")
    due = F.timestamp_add("DAY", F.col("rental_duration"), F.col("rental_date"))
    days_late = F.floor(micros_between(due, F.least(F.coalesce("return_date", at), at)) / MICROS_PER_DAY)
    fee = F.greatest(F.coalesce(days_late, F.lit(0)), F.lit(0)) * F.lit(late_fee).cast("decimal(7,2)")
    loans = current_rentals(rental).where(F.col("rental_date") < at).join(copies, "inventory_id", "left")
    money = lambda amount: F.coalesce(amount, F.lit(0)).cast("decimal(18,2)")
    charged = loans.groupBy("customer_id").agg(F.sum(money("rental_rate") + fee).alias("_charged"))
    paid = unique_payments(payment).where(F.col("payment_date") < at).groupBy("customer_id").agg(F.sum("amount").alias("_paid"))
    accounts = renter.select("customer_id").join(charged, "customer_id", "left").join(paid, "customer_id", "left")
    return accounts.select("customer_id", money("_charged").alias("charged"), money("_paid").alias("paid")).withColumn(
        "balance", (F.col("charged") - F.col("paid")).cast("decimal(18,2)")
    )


RENTER_BALANCES_ASOF_SQL = f"""
WITH {_CURRENT_RENTAL_CTE},
loans AS (
  SELECT r.customer_id, coalesce(f.rental_rate, 0) AS rate,
         date_diff('microsecond', r.rental_date + to_days(f.rental_duration),
                   least(coalesce(r.return_date, TIMESTAMP '2027-01-01'), TIMESTAMP '2027-01-01')) AS late
  FROM current_rental r LEFT JOIN (SELECT DISTINCT inventory_id, film_id FROM inventory) i ON r.inventory_id = i.inventory_id
       LEFT JOIN (SELECT DISTINCT film_id, rental_rate, rental_duration FROM film) f ON i.film_id = f.film_id
  WHERE r.rental_date < TIMESTAMP '2027-01-01'
),
charged AS (SELECT customer_id, sum(rate + CASE WHEN late > 0 THEN late // 86400000000 ELSE 0 END) AS charged FROM loans GROUP BY 1),
paid AS (SELECT customer_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment)
         WHERE payment_date < TIMESTAMP '2027-01-01' GROUP BY 1)
SELECT k.customer_id, CAST(coalesce(c.charged, 0) AS DECIMAL(18,2)) AS charged, CAST(coalesce(p.paid, 0) AS DECIMAL(18,2)) AS paid,
       CAST(coalesce(c.charged, 0) - coalesce(p.paid, 0) AS DECIMAL(18,2)) AS balance
FROM renter k LEFT JOIN charged c ON k.customer_id = c.customer_id LEFT JOIN paid p ON k.customer_id = p.customer_id
"""
