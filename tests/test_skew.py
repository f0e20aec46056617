"""Queries over made-up feeds where one renter holds most rows, against plain-Python answers."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from rentlens.plans import customers, rentals


def hot_feed(seed: int = 5):
    """Made-up rental versions: customer 1 holds about two thirds of them, some in tight bursts."""
    rnd = random.Random(seed)
    rows = []
    rental_id = 0
    start = dt.datetime(2024, 1, 1)
    for customer, count in [(1, 400), (2, 40), (3, 25), (4, 1)]:
        t = start
        for _ in range(count):
            t += dt.timedelta(minutes=rnd.choice([0, 5, 30, 119, 120, 121, 600, 3000]))
            rental_id += 1
            inventory = rnd.randint(1, 6)
            back = t + dt.timedelta(hours=rnd.randint(1, 200)) if rnd.random() < 0.9 else None
            first_seen = t + dt.timedelta(minutes=1)
            rows.append((rental_id, t, inventory, customer, None, 1, first_seen))
            if back is not None:
                rows.append((rental_id, t, inventory, customer, back, 1, back + dt.timedelta(minutes=1)))
    rows += rows[:15]  # resent copies
    return rows


SCHEMA = (
    "rental_id BIGINT, rental_date TIMESTAMP_NTZ, inventory_id BIGINT, customer_id BIGINT, "
    "return_date TIMESTAMP_NTZ, staff_id BIGINT, last_update TIMESTAMP_NTZ"
)


def brute_sessions(rows, gap=dt.timedelta(hours=2)):
    newest = {}
    for r in rows:
        if r[0] not in newest or r[6] > newest[r[0]][6]:
            newest[r[0]] = r
    by_customer = {}
    for r in newest.values():
        by_customer.setdefault(r[3], []).append(r[1])
    out = set()
    for customer, times in by_customer.items():
        times.sort()
        begin = prev = times[0]
        count = 1
        for t in times[1:]:
            if t - prev > gap:
                out.add((customer, begin, prev, count))
                begin, count = t, 0
            count += 1
            prev = t
        out.add((customer, begin, prev, count))
    return out


@pytest.mark.parametrize("partitions", [1, 3, 7, 16])
def test_sessions_with_a_hot_customer(spark, partitions):
    rows = hot_feed()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in customers.customer_rental_sessions(df, partitions=partitions).collect()}
    assert got == brute_sessions(rows)


def test_peak_concurrency_with_one_hot_film(spark):
    rows = hot_feed(7)
    df = spark.createDataFrame(rows, SCHEMA)
    # made-up stock: copies 1-4 hold film 10, copies 5-6 film 20
    inventory = spark.createDataFrame(
        [(i, 10 if i <= 4 else 20, 1, dt.datetime(2020, 1, 1)) for i in range(1, 7)],
        "inventory_id BIGINT, film_id BIGINT, store_id BIGINT, last_update TIMESTAMP_NTZ",
    )
    got = {r["film_id"]: r["peak_out"] for r in rentals.film_peak_concurrent_rentals(df, inventory).collect()}
    newest = {}
    for r in rows:
        if r[0] not in newest or r[6] > newest[r[0]][6]:
            newest[r[0]] = r
    film_of = {i: (10 if i <= 4 else 20) for i in range(1, 7)}
    loans = {}
    for r in newest.values():
        if r[4] is None or r[4] > r[1]:
            loans.setdefault(film_of[r[2]], []).append((r[1], r[4]))
    for film, spans in loans.items():
        peak = max(sum(1 for s, e in spans if s <= t and (e is None or e > t)) for t, _ in spans)
        assert got[film] == peak
