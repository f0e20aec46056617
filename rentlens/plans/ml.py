"""Models learned from the rental history with Spark MLlib.

Features are built with DataFrame expressions; fitting and scoring use
MLlib's distributed estimators (k-means, logistic regression, ALS), so data
never passes through the driver. Only model parameters and a handful of
summary numbers (means, standard deviations, cluster centres) do.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions import micros_between
from rentlens.operators import cut_lineage, group_prefix_sums, split_join
from rentlens.plans.common import current_rentals, film_loan_days, rentals_with_copy, unique_payments
from rentlens.plans.customers import rfm_features
from rentlens.plans.rentals import DEFAULT_AS_OF, MICROS_PER_DAY, daily_rentals_per_store

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def _standardized(df: DataFrame, columns) -> tuple[DataFrame, list[str]]:
    """Add ``z_<col>`` = (value - mean) / population std (0 when the column is constant)."""
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in columns],
    ).first()
    names = []
    for c in columns:
        mean, std = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(std) if std > 0 else F.lit(0.0)
        df = df.withColumn(f"z_{c}", z)
        names.append(f"z_{c}")
    return df, names


def _nearest(points: DataFrame, features: list[str], centres: list[tuple[float, ...]]) -> DataFrame:
    """Column ``segment``: index of the nearest centre (Euclidean), smallest index on ties."""
    distances = [
        sum((F.col(f) - F.lit(float(c[i]))) ** 2 for i, f in enumerate(features)) for c in centres
    ]
    best = F.lit(0)
    best_d = distances[0]
    for idx in range(1, len(distances)):
        closer = distances[idx] < best_d
        best = F.when(closer, F.lit(idx)).otherwise(best)
        best_d = F.when(closer, distances[idx]).otherwise(best_d)
    return points.withColumn("segment", best.cast("int"))


def customer_segments_kmeans(
    renter: DataFrame,
    rental: DataFrame,
    payment: DataFrame,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    k: int = 5,
    seed: int = 11,
) -> DataFrame:
    """Five behaviour segments of renters from standardized recency, frequency and spend.

    MLlib's k-means (k-means|| start) finds the centres; Lloyd rounds
    then make the assignment consistent with the final segment means, so
    every renter is nearest to the mean of its own segment. A segment left
    empty is restarted from the point farthest from its own mean. The
    per-renter features (one row per renter) are checkpointed once, so the
    rounds never go back to the rental feed.
    """
    features = cut_lineage(rfm_features(renter, rental, payment, as_of))
    if features.limit(1).count() == 0:
        return features.select("customer_id", *RFM_COLUMNS, F.lit(0).cast("int").alias("segment"))
    scaled, z_cols = _standardized(features, RFM_COLUMNS)
    assembled = VectorAssembler(inputCols=z_cols, outputCol="_features").transform(scaled)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="_features").fit(assembled)
    centres = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    points = scaled.select("customer_id", *RFM_COLUMNS, *z_cols)
    distinct_points = points.select(*z_cols).distinct().limit(k).count()
    assigned = _nearest(points, z_cols, centres)
    while True:
        rows = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in z_cols]).collect()
        means = {r["segment"]: tuple(r[c] for c in z_cols) for r in rows}
        if len(means) < min(k, distinct_points):
            far = _farthest_point(assigned, z_cols, means)
            for idx in range(k):
                if idx not in means:
                    means[idx] = far
                    break
        ordered = [means.get(i, (float("inf"),) * len(z_cols)) for i in range(k)]
        both = _nearest(assigned.withColumnRenamed("segment", "_before"), z_cols, ordered)
        settled = both.where(F.col("_before") != F.col("segment")).isEmpty()
        assigned = _nearest(points, z_cols, ordered)
        if settled and len(means) >= min(k, distinct_points):
            break
    return assigned.select("customer_id", *RFM_COLUMNS, "segment")


def _farthest_point(assigned: DataFrame, z_cols: list[str], means: dict) -> tuple[float, ...]:
    own = None
    for seg, centre in means.items():
        d = sum((F.col(f) - F.lit(float(centre[i]))) ** 2 for i, f in enumerate(z_cols))
        own = F.when(F.col("segment") == seg, d) if own is None else own.when(F.col("segment") == seg, d)
    row = assigned.withColumn("_d", own).orderBy(F.desc("_d")).select(*z_cols).first()
    return tuple(row[c] for c in z_cols)


def late_return_examples(rental: DataFrame, inventory: DataFrame, film: DataFrame, renter: DataFrame) -> DataFrame:
    """Returned rentals with a known copy and loan period, their features and the ``late`` label."""
    copies = film_loan_days(inventory, film, "rental_rate", "length", "replacement_cost")
    returned = current_rentals(rental).where(F.col("return_date").isNotNull())
    loans = returned.select("rental_id", "customer_id", "inventory_id", "rental_date", "return_date").join(copies, "inventory_id")
    examples = split_join(loans, renter.select("customer_id", "active"), "customer_id", "rental_id", "left")
    due = F.timestamp_add("DAY", F.col("rental_duration"), F.col("rental_date"))
    return examples.select(
        "rental_id",
        "customer_id",
        (F.col("return_date") > due).cast("int").alias("late"),
        F.col("rental_duration").cast("double").alias("f_duration"),
        F.coalesce(F.col("rental_rate").cast("double"), F.lit(0.0)).alias("f_rate"),
        F.coalesce(F.col("length").cast("double"), F.lit(0.0)).alias("f_length"),
        F.coalesce(F.col("replacement_cost").cast("double"), F.lit(0.0)).alias("f_cost"),
        F.hour("rental_date").cast("double").alias("f_hour"),
        F.dayofweek("rental_date").cast("double").alias("f_weekday"),
        F.coalesce(F.col("active") == 1, F.lit(False)).cast("double").alias("f_active"),
        F.coalesce(F.col("rental_duration") == 3, F.lit(False)).cast("double").alias("f_short"),
    )


def late_return_classifier(
    rental: DataFrame, inventory: DataFrame, film: DataFrame, renter: DataFrame, holdout_modulus: int = 5
) -> DataFrame:
    """Probability of a late return for held-out rentals (rental_id divisible by 5).

    Logistic regression is trained on the other rentals only. Besides film
    and timing features, each renter's smoothed late share is taken from their
    other training rentals, so no row's own label leaks into its features. The
    labelled examples are checkpointed once and read by both fitting and
    scoring.
    """
    examples = late_return_examples(rental, inventory, film, renter)
    held_out = F.col("rental_id") % holdout_modulus == 0
    train = examples.where(~held_out)
    prior = 0.5
    history = train.groupBy("customer_id").agg(F.sum("late").alias("_late"), F.count("*").alias("_n"))
    own = (~held_out).cast("int")
    others_late = F.coalesce(F.col("_late") - own * F.col("late"), F.lit(0))
    others = F.coalesce(F.col("_n") - own, F.lit(0))
    with_history = cut_lineage(
        split_join(examples, history, "customer_id", "rental_id", "left")
        .withColumn("f_customer_late", (others_late + prior * 5) / (others + 5))
        .drop("_late", "_n")
    )
    if with_history.where(~held_out).limit(1).count() == 0:
        # nothing to learn from: every held-out rental gets the uninformed probability
        return with_history.where(held_out).select(
            "rental_id", F.col("late").cast("int"), F.lit(prior).cast("double").alias("p_late")
        )
    feature_cols = [c for c in with_history.columns if c.startswith("f_")]
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="_features").transform(with_history)
    model = LogisticRegression(featuresCol="_features", labelCol="late", maxIter=50, regParam=0.01).fit(
        assembled.where(~held_out)
    )
    scored = model.transform(assembled.where(held_out))
    return scored.select(
        "rental_id", F.col("late").cast("int"), vector_to_array("probability")[1].alias("p_late")
    )


def _numbered(df: DataFrame, order: str, name: str) -> DataFrame:
    """The distinct values of ``order`` with their place from 0 in ascending order, as an int."""
    places = group_prefix_sums(df.select(order).distinct().withColumn("_one", F.lit(1)), [], order, "_one")
    return places.select(order, F.col("before").cast("int").alias(name))


def _score_films(numbers: np.ndarray, factors: np.ndarray, lengths: np.ndarray, count: int):
    """A step of :func:`best_unseen_films`: improve renters' lists by a block of films, the longest factors first."""
    order = np.argsort(numbers)

    def improved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                renters = np.array(part["features"].to_pylist(), np.float64).reshape(part.num_rows, -1)
                scores = renters @ factors.T
                lists, places, still = [], [], []
                for row, (known, films, best) in enumerate(zip(part["known"], part["films"], part["scores"], strict=True)):
                    known = known.values.to_numpy()
                    found = order[np.minimum(np.searchsorted(numbers, known, sorter=order), len(order) - 1)]
                    scores[row, found[numbers[found] == known]] = -np.inf
                    every = np.append(best.values.to_numpy(), scores[row])
                    ids = np.append(films.values.to_numpy(), numbers)
                    if len(every) > count:
                        near = every >= np.partition(every, -count)[-count]
                        every, ids = every[near], ids[near]
                    top = np.lexsort((ids, -every))[:count]
                    top = top[every[top] > -np.inf]
                    lists.append(ids[top])
                    places.append(every[top])
                    # no later film can score more than the product of both lengths
                    still.append(len(top) < count or every[top[-1]] < np.linalg.norm(renters[row]) * lengths[-1])
                yield pa.RecordBatch.from_arrays(
                    [part["_user"], part["features"], part["known"], pa.array(lists, pa.list_(pa.int32())), pa.array(places, pa.list_(pa.float64())), pa.array(still)],
                    ["_user", "features", "known", "films", "scores", "open"],
                )

    return improved


def best_unseen_films(renters: DataFrame, films: DataFrame, count: int, first_block: int = 4096, largest_block: int = 65_536) -> DataFrame:
    """For each renter the ``count`` films with the highest product of factors that they don't know: ``_user``, ``films``, ``scores``.

    ``renters`` has ``_user``, ``features`` and the array ``known`` of film numbers,
    ``films`` has ``id`` and ``features``. Films are taken in blocks, those with the
    longest factors first. A renter is finished when the length of the next factors
    can't reach their last place any more, so most films are scored for few renters,
    and the lists are still exact. Only one block at a time passes through the driver.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    ranked = films.select("id", "features", F.struct((-length).alias("length"), "id").alias("_order"), F.lit(1).alias("_one"))
    places = group_prefix_sums(ranked, [], "_order", "_one").select(F.col("_order.id").alias("id"), (-F.col("_order.length")).alias("length"), F.col("before").alias("place"))
    ranked = cut_lineage(films.join(places, "id"))
    shape = "_user int, features array<float>, known array<int>, films array<int>, scores array<double>, open boolean"
    waiting = renters.select("_user", "features", "known", F.array().cast("array<int>").alias("films"), F.array().cast("array<double>").alias("scores"))
    finished = []
    at, size = 0, first_block
    while True:
        block = ranked.where(F.col("place").between(at, at + size - 1)).orderBy("place").toArrow()
        if not block.num_rows:
            break
        factors = np.array(block["features"].to_pylist(), np.float64)
        step = _score_films(block["id"].to_numpy(), factors, block["length"].to_numpy(), count)
        scored = cut_lineage(waiting.select("_user", "features", "known", "films", "scores").mapInArrow(step, shape))
        finished.append(scored.where(~F.col("open")))
        waiting = scored.where("open")
        if waiting.isEmpty():
            break
        at, size = at + size, min(2 * size, largest_block)
    columns = ["_user", "films", "scores"]
    return reduce(DataFrame.union, [part.select(*columns) for part in [*finished, waiting]])


def film_recommendations_als(
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    count: int = 10,
    rank: int = 16,
    seed: int = 5,
) -> DataFrame:
    """Ten films each renter has not rented, ranked by an implicit-feedback ALS model.

    Every film that anyone has rented counts for every renter
    (:func:`best_unseen_films`). Renters who rented almost everything get as many
    films as remain.

    ALS needs small whole numbers: renters are numbered in order of their id and
    films in order of popularity, so ids of any size work.
    """
    films = film.where(F.col("film_id").isNotNull()).select("film_id").distinct()
    seen = cut_lineage(
        rentals_with_copy(rental, inventory)
        .where(F.col("customer_id").isNotNull())
        .join(films, "film_id", "left_semi")
        .groupBy("customer_id", "film_id")
        .agg(F.count("*").cast("float").alias("_rentals"))
    )
    if seen.isEmpty():
        return seen.select("customer_id", "film_id", F.lit(0.0).alias("score"), F.lit(0).alias("place"))
    popularity = seen.groupBy("film_id").agg(F.struct(-F.sum("_rentals"), "film_id").alias("_order"))
    items = cut_lineage(_numbered(popularity, "_order", "_item").select("_order.film_id", "_item"))
    users = cut_lineage(_numbered(seen, "customer_id", "_user"))
    ratings = split_join(split_join(seen, items, "film_id", "customer_id"), users, "customer_id", "film_id")
    ratings = cut_lineage(ratings.select("_user", "_item", "_rentals"))
    model = ALS(
        rank=rank, maxIter=10, regParam=0.05, implicitPrefs=True, alpha=10.0, seed=seed,
        userCol="_user", itemCol="_item", ratingCol="_rentals",
    ).fit(ratings)

    known = ratings.groupBy("_user").agg(F.collect_list("_item").alias("known"))
    renters = model.userFactors.withColumnRenamed("id", "_user").join(known, "_user")
    best = best_unseen_films(renters, model.itemFactors, count)
    listed = best.select("_user", F.posexplode(F.arrays_zip("films", "scores")).alias("at", "film"))
    named = listed.select("_user", F.col("film.films").alias("_item"), F.col("film.scores").alias("score"), (F.col("at") + 1).alias("place"))
    return named.join(users, "_user").join(items, "_item").select("customer_id", "film_id", "score", "place")


def store_demand_forecast(
    rental: DataFrame, inventory: DataFrame, horizon_days: int = 14, half_life_weeks: float = 4.0
) -> DataFrame:
    """Daily rentals per store for the ``horizon_days`` days after the last rental day.

    A seasonal-naive forecast: for each store and weekday, the mean of that
    weekday's rentals over the whole history, counting days without rentals
    as zero. A day ``half_life_weeks`` older counts half as much. All steps run
    on the per-store daily totals, which are checkpointed once.
    """
    daily = cut_lineage(daily_rentals_per_store(rental, inventory))
    first_day, last_day = daily.agg(F.min("rental_day"), F.max("rental_day")).first()
    if last_day is None:
        return daily.select(
            "store_id", F.col("rental_day").alias("forecast_day"), F.lit(0.0).alias("rentals_forecast")
        ).limit(0)
    stores = daily.select("store_id").distinct()
    grid = stores.select(
        "store_id", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("rental_day")
    )
    filled = grid.join(daily, ["store_id", "rental_day"], "left").select(
        "store_id",
        F.dayofweek("rental_day").alias("_weekday"),
        F.coalesce("rentals", F.lit(0)).alias("rentals"),
        F.pow(F.lit(0.5), F.datediff(F.lit(last_day), "rental_day") / (7 * half_life_weeks)).alias("_weight"),
    )
    mean = F.sum(F.col("rentals") * F.col("_weight")) / F.sum("_weight")
    profile = filled.groupBy("store_id", "_weekday").agg(mean.alias("rentals_forecast"))
    future = stores.select(
        "store_id",
        F.explode(
            F.sequence(F.lit(last_day + dt.timedelta(days=1)), F.lit(last_day + dt.timedelta(days=horizon_days)))
        ).alias("forecast_day"),
    ).withColumn("_weekday", F.dayofweek("forecast_day"))
    return future.join(profile, ["store_id", "_weekday"]).select("store_id", "forecast_day", "rentals_forecast")


def renter_churn_scores(
    renter: DataFrame, rental: DataFrame, payment: DataFrame, horizon_days: int = 90
) -> DataFrame:
    """Likelihood that each renter does not rent again within ``horizon_days``.

    A logistic regression learns from a past cut-off ``horizon_days`` before
    the end of the data: renters active before it are labelled by whether
    they rented in the following ``horizon_days``. The model then scores
    every renter's features as of the end of the data. Both snapshots -
    features at the cut-off and at the end - come from one conditional
    aggregate over the rentals and one over the payments, checkpointed as a
    table with one row per renter.
    """
    rentals = current_rentals(rental).select("customer_id", "rental_date").join(
        renter.select("customer_id"), "customer_id", "left_semi"
    )
    payments = unique_payments(payment).select("customer_id", "amount", "payment_date")
    end = rentals.agg(F.max("rental_date")).first()[0]
    if end is None:
        return renter.select(
            "customer_id", F.lit(0.0).alias("churn_score"), F.lit(0.0).alias("days_since_last_rental")
        ).limit(0)
    now = end + dt.timedelta(microseconds=1)
    cutoff = end - dt.timedelta(days=horizon_days)
    marks = {"cut": cutoff, "now": now}

    def ts(value):
        return F.lit(value).cast("timestamp_ntz")

    date = F.col("rental_date")
    per_renter = rentals.groupBy("customer_id").agg(
        F.min("rental_date").alias("_first"),
        F.count_if(date >= ts(cutoff)).alias("_came_back"),
        *[
            agg
            for tag, moment in marks.items()
            for agg in (
                F.count_if(date < ts(moment)).alias(f"_rentals_{tag}"),
                F.count_if((date < ts(moment)) & (date >= ts(moment - dt.timedelta(days=90)))).alias(f"_recent_{tag}"),
                F.max(F.when(date < ts(moment), date)).alias(f"_last_{tag}"),
            )
        ],
    )
    paid = payments.groupBy("customer_id").agg(
        *[
            F.sum(F.when(F.col("payment_date") < ts(moment), F.col("amount"))).cast("double").alias(f"_paid_{tag}")
            for tag, moment in marks.items()
        ]
    )
    table = cut_lineage(per_renter.join(paid, "customer_id", "left"))

    def features(tag: str):
        moment = ts(marks[tag])
        return [
            F.col(f"_rentals_{tag}").cast("double").alias("f_rentals"),
            F.col(f"_recent_{tag}").cast("double").alias("f_recent_rentals"),
            F.coalesce(F.col(f"_paid_{tag}"), F.lit(0.0)).alias("f_paid"),
            (micros_between(F.col(f"_last_{tag}"), moment) / F.lit(float(MICROS_PER_DAY))).alias("f_recency_days"),
            (micros_between(F.col("_first"), moment) / F.lit(float(MICROS_PER_DAY))).alias("f_tenure_days"),
        ]

    train = table.where(F.col("_rentals_cut") > 0).select(
        *features("cut"), F.when(F.col("_came_back") == 0, 1.0).otherwise(0.0).alias("churned")
    )
    current = table.select("customer_id", *features("now"))
    if train.limit(1).count() == 0:
        # a history shorter than the horizon teaches nothing about coming back
        return current.select(
            "customer_id", F.lit(0.5).alias("churn_score"), F.col("f_recency_days").alias("days_since_last_rental")
        )
    feature_cols = ["f_rentals", "f_recent_rentals", "f_paid", "f_recency_days", "f_tenure_days"]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol="churned", maxIter=50, regParam=0.01).fit(
        assembler.transform(train)
    )
    scored = model.transform(assembler.transform(current))
    return scored.select(
        "customer_id",
        vector_to_array("probability")[1].alias("churn_score"),
        F.col("f_recency_days").alias("days_since_last_rental"),
    )
