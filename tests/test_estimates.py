"""Approximate queries and models checked against exact answers and held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rentlens import jobs
from rentlens.plans import ml
from rentlens.plans.rentals import daily_rentals_per_store
from row_compare import duckdb_rows

CURRENT = """WITH cr AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental)
  WHERE rn = 1)"""


def test_distinct_renters_per_film_within_bounds(spark, sf001):
    exact = dict(duckdb_rows(sf001, f"""{CURRENT}
        SELECT i.film_id, count(DISTINCT cr.customer_id) FROM cr JOIN inventory i ON cr.inventory_id = i.inventory_id
        WHERE i.film_id IS NOT NULL GROUP BY 1"""))
    got = dict(jobs.approx_distinct_renters_per_film(spark, sf001).collect())
    assert set(got) == set(exact)
    for film, value in exact.items():
        tolerance = 1 if value < 20 else 0.05 * value
        assert abs(got[film] - value) <= tolerance


def test_daily_active_renters_within_two_percent(spark, sf001):
    exact = dict(duckdb_rows(sf001, f"""{CURRENT}
        SELECT CAST(rental_date AS DATE), count(DISTINCT customer_id) FROM cr GROUP BY 1"""))
    got = dict(jobs.approx_daily_active_renters(spark, sf001).collect())
    assert set(got) == set(exact)
    for day, value in exact.items():
        assert abs(got[day] - value) <= 0.02 * value


def test_rental_hours_quantiles_within_rank_bounds(spark, sf001):
    hours = duckdb_rows(sf001, f"""{CURRENT},
        names AS (SELECT DISTINCT fc.film_id, c.name FROM film_category fc JOIN category c ON fc.category_id = c.category_id)
        SELECT n.name, date_diff('microsecond', cr.rental_date, cr.return_date) / 3600000000
        FROM cr JOIN inventory i ON cr.inventory_id = i.inventory_id JOIN names n ON n.film_id = i.film_id
        WHERE cr.return_date IS NOT NULL AND cr.return_date >= cr.rental_date""")
    values = {}
    for name, h in hours:
        values.setdefault(name, []).append(h)
    got = {r["category_name"]: r for r in jobs.approx_rental_hours_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for name, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[name]["rentals"] == n
        for q, col in [(0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")]:
            positions = [i + 1 for i, v in enumerate(vals) if abs(v - got[name][col]) < 1e-9]
            assert positions and any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_heavy_hitters_within_bounds(spark, sf001):
    exact = dict(duckdb_rows(sf001, f"""{CURRENT}
        SELECT i.film_id, count(*) FROM cr JOIN inventory i ON cr.inventory_id = i.inventory_id
        WHERE i.film_id IS NOT NULL GROUP BY 1"""))
    total = sum(exact.values())
    slack = 0.001 * total
    got = dict(jobs.heavy_hitter_films(spark, sf001).collect())
    assert len(got) == min(20, len(exact))
    cut = sorted(exact.values(), reverse=True)[19]
    for film, estimate in got.items():
        assert exact[film] <= estimate <= exact[film] + slack
    for film, count in exact.items():
        if count > cut + slack:
            assert film in got


def test_sample_per_store_is_within_bounds_and_repeatable(spark, sf001):
    sample = jobs.rental_sample_per_store(spark, sf001)
    rows = sample.collect()
    ids = [r["rental_id"] for r in rows]
    assert len(ids) == len(set(ids))
    sizes = dict(duckdb_rows(sf001, f"""{CURRENT}
        SELECT i.store_id, count(*) FROM cr JOIN inventory i ON cr.inventory_id = i.inventory_id GROUP BY 1"""))
    kept = {}
    for r in rows:
        kept[r["store_id"]] = kept.get(r["store_id"], 0) + 1
    for store, n in sizes.items():
        assert abs(kept.get(store, 0) - 0.01 * n) <= 3 * math.sqrt(n * 0.01) + 1
    assert sorted(ids) == sorted(r["rental_id"] for r in jobs.rental_sample_per_store(spark, sf001).collect())


def test_kmeans_segments_obey_their_laws(spark, sf001):
    seg = jobs.customer_segments_kmeans(spark, sf001)
    rows = seg.collect()
    assert {r["segment"] for r in rows} == set(range(5))
    feats = ["recency_days", "frequency", "monetary"]
    cols = {f: [float(r[f]) for r in rows] for f in feats}
    stats = {}
    for f, vals in cols.items():
        mean = sum(vals) / len(vals)
        std = math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals))
        stats[f] = (mean, std)
    points = [tuple((float(r[f]) - stats[f][0]) / stats[f][1] if stats[f][1] else 0.0 for f in feats) for r in rows]
    members = {}
    for p, r in zip(points, rows):
        members.setdefault(r["segment"], []).append(p)
    means = {s: tuple(sum(c) / len(ps) for c in zip(*ps)) for s, ps in members.items()}
    for p, r in zip(points, rows):
        own = sum((a - b) ** 2 for a, b in zip(p, means[r["segment"]]))
        for m in means.values():
            assert math.sqrt(own) <= math.sqrt(sum((a - b) ** 2 for a, b in zip(p, m))) + 1e-6


def test_late_return_classifier_beats_chance(spark, sf001):
    scored = jobs.late_return_classifier(spark, sf001)
    assert scored.where(F.col("rental_id") % 5 != 0).count() == 0
    assert scored.where((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="late").evaluate(
        scored.withColumn("late", F.col("late").cast("double"))
    )
    assert auc >= 0.6


def test_recommendations_are_unseen_films(spark, sf001):
    recs = jobs.film_recommendations_als(spark, sf001)
    seen = {(c, f) for c, f in duckdb_rows(sf001, f"""{CURRENT}
        SELECT DISTINCT cr.customer_id, i.film_id FROM cr JOIN inventory i ON cr.inventory_id = i.inventory_id""")}
    films = {f for (f,) in duckdb_rows(sf001, "SELECT film_id FROM film WHERE film_id IS NOT NULL")}
    per_customer = {}
    for r in recs.collect():
        assert (r["customer_id"], r["film_id"]) not in seen
        assert r["film_id"] in films
        per_customer.setdefault(r["customer_id"], []).append(r["place"])
    renters = {c for c, _ in seen}
    assert set(per_customer) <= renters
    for customer, places in per_customer.items():
        assert sorted(places) == list(range(1, len(places) + 1))
        unseen = len(films) - len({f for c, f in seen if c == customer and f in films})
        assert len(places) == min(10, unseen)


def test_recommendations_follow_taste_whatever_the_size_of_ids(spark):
    """Made-up renters of two tastes: each gets the rest of the films of their own taste first."""
    wide = 1 << 40
    rented = [(wide + c, wide + f) for c in range(40) for f in range(12) if f % 2 == c % 2 and f // 2 != c // 2 % 6]
    rental = spark.createDataFrame(
        [(i, c, f) for i, (c, f) in enumerate(rented)], "rental_id long, customer_id long, inventory_id long"
    ).withColumn("last_update", F.lit("2024-01-01").cast("timestamp_ntz"))
    inventory = spark.createDataFrame([(wide + f, wide + f, 1) for f in range(12)], "inventory_id long, film_id long, store_id int")
    recommended = ml.film_recommendations_als(rental, inventory, inventory.select("film_id"), rank=4).collect()
    assert len(recommended) == 40 * 7
    first = {r["customer_id"] - wide: r["film_id"] - wide for r in recommended if r["place"] == 1}
    assert first == {c: c // 2 % 6 * 2 + c % 2 for c in range(40)}


def test_recommendations_are_the_best_of_all_unseen_films(spark, monkeypatch):
    """Made-up renters of films of uneven popularity, one of whom knows nearly all: every film counts, not only popular or related ones."""
    models = []

    class KeptALS(ml.ALS):
        def fit(self, ratings):
            models.append(super().fit(ratings))
            return models[-1]

    monkeypatch.setattr(ml, "ALS", KeptALS)
    rng = random.Random(8)
    rented = {(c, int(400 * rng.random() ** 2)) for c in range(1, 150) for _ in range(rng.randint(1, 12))}
    rented |= {(0, f) for f in range(400) if f % 50}
    rental = spark.createDataFrame(
        [(i, c, f) for i, (c, f) in enumerate(sorted(rented))], "rental_id long, customer_id long, inventory_id long"
    ).withColumn("last_update", F.lit("2024-01-01").cast("timestamp_ntz"))
    inventory = spark.createDataFrame([(f, f, 1) for f in range(400)], "inventory_id long, film_id long, store_id int")
    got = {}
    for r in ml.film_recommendations_als(rental, inventory, inventory.select("film_id")).collect():
        got.setdefault(r["customer_id"], {})[r["film_id"]] = r["score"]

    times = Counter(f for _, f in rented)
    films = sorted(times, key=lambda f: (-times[f], f))
    renters = {r["id"]: r["features"] for r in models[0].userFactors.collect()}
    for item in models[0].itemFactors.collect():
        film = films[item["id"]]
        for c, scores in got.items():
            if film not in scores and (c, film) not in rented:
                assert sum(a * b for a, b in zip(renters[c], item["features"], strict=True)) <= min(scores.values()) + 1e-5
    assert {c: len(scores) for c, scores in got.items()} == {c: min(10, len(films) - sum(x == c for x, _ in rented)) for c in renters}


def test_films_are_scored_only_while_they_can_matter(spark, monkeypatch):
    """Made-up factors, taken in blocks of four films."""
    rng = np.random.default_rng(3)
    factors = rng.normal(size=(200, 5)) * np.linspace(4, 0.01, 200)[:, None]
    renters = rng.normal(size=(30, 5))
    known = [sorted(rng.choice(200, rng.choice([0, 3, 195]), replace=False).tolist()) for _ in renters]
    blocks = []
    score = ml._score_films
    monkeypatch.setattr(ml, "_score_films", lambda numbers, *rest: blocks.append(numbers) or score(numbers, *rest))
    films = spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(factors)], "id int, features array<float>")
    make = lambda rows: spark.createDataFrame([(i, renters[i].tolist(), known[i]) for i in rows], "_user int, features array<float>, known array<int>")
    got = {r["_user"]: r["films"] for r in ml.best_unseen_films(make(range(30)), films, 10, first_block=4).collect()}
    for i, renter in enumerate(renters):
        order = [f for f in np.argsort(-(factors @ renter)).tolist() if f not in known[i]]
        assert got[i] == order[:10]
    blocks.clear()
    ml.best_unseen_films(make([i for i in range(30) if len(known[i]) < 100]), films, 10, first_block=4)
    assert sum(map(len, blocks)) < 200


def test_forecast_covers_fourteen_days_per_store(spark, sf001):
    forecast = jobs.store_demand_forecast(spark, sf001).collect()
    stores = {s for (s,) in duckdb_rows(sf001, "SELECT DISTINCT store_id FROM inventory")}
    per_store = {}
    for r in forecast:
        per_store.setdefault(r["store_id"], set()).add(r["forecast_day"])
        assert r["rentals_forecast"] >= 0
    assert set(per_store) <= stores
    assert all(len(days) == 14 for days in per_store.values())


@pytest.mark.parametrize("name", ["renter_churn_scores"])
def test_churn_scores_are_probabilities(spark, sf001, name):
    scores = getattr(jobs, name)(spark, sf001).collect()
    assert scores
    assert all(0.0 <= r["churn_score"] <= 1.0 for r in scores)
    assert len({r["customer_id"] for r in scores}) == len(scores)


def history_until(spark, folder, days_before_end):
    """The rental and payment feeds as they were some days before the last rental, and that moment."""
    rental, payment = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("rental", "payment"))
    moment = rental.agg(F.max("rental_date") - F.expr(f"interval {days_before_end} days")).first()[0]
    until = F.lit(moment).cast("timestamp_ntz")
    return rental.where(F.col("rental_date") < until), payment.where(F.col("payment_date") < until), until


def test_churn_scores_tell_who_comes_back(spark, sf001):
    renter = spark.read.parquet(f"{sf001}/renter.parquet")
    rental, payment, until = history_until(spark, sf001, 90)
    later = spark.read.parquet(f"{sf001}/rental.parquet").where(F.col("rental_date") >= until).select("customer_id").distinct()
    scores = ml.renter_churn_scores(renter, rental, payment)
    judged = scores.join(later.withColumn("back", F.lit(0.0)), "customer_id", "left").withColumn("churned", F.coalesce("back", F.lit(1.0)))
    assert BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="churned").evaluate(judged) > 0.6


def test_churn_scores_of_a_short_history_are_uninformed(spark, sf001):
    renter, rental, payment = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("renter", "rental", "payment"))
    start = rental.agg(F.max("rental_date") - F.expr("interval 30 days")).first()[0]
    recent = rental.where(F.col("rental_date") >= F.lit(start).cast("timestamp_ntz"))
    scores = ml.renter_churn_scores(renter, recent, payment).collect()
    assert scores and {r["churn_score"] for r in scores} == {0.5}


def test_forecast_beats_the_overall_mean(spark, sf001):
    inventory, whole = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("inventory", "rental"))
    rental, _, _ = history_until(spark, sf001, 14)
    actual = {(r[0], r[1]): r[2] for r in daily_rentals_per_store(whole, inventory).select("store_id", "rental_day", "rentals").collect()}
    known = daily_rentals_per_store(rental, inventory).select("store_id", "rental_day", "rentals").collect()
    mean = sum(r["rentals"] for r in known) / len({r["store_id"] for r in known}) / len({r["rental_day"] for r in known})
    forecast = ml.store_demand_forecast(rental, inventory).collect()
    truth = [actual.get((r["store_id"], r["forecast_day"]), 0) for r in forecast]
    error = sum(abs(r["rentals_forecast"] - t) for r, t in zip(forecast, truth, strict=True))
    assert error < 0.9 * sum(abs(mean - t) for t in truth)
