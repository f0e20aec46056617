"""A hand-made rental database small enough to work results out by hand.

Every row is made up for the tests. It holds the awkward cases: namesakes
(two 'Drama' categories, two 'ANN LEE' actors, two 'Avon' cities), letter
case ('ALPHA' and 'alpha'), a wholly blank film, NULL measures and name
parts, an activity flag that is neither 0 nor 1, a copy with no film, a store
without renters, an open rental and an unpaid one.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

T0 = dt.datetime(2021, 1, 1)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


SCHEMAS = {
    "category": "category_id BIGINT, name STRING, last_update TIMESTAMP_NTZ",
    "city": "city_id BIGINT, city STRING, country_id BIGINT, last_update TIMESTAMP_NTZ",
    "store": "store_id BIGINT, manager_staff_id BIGINT, address_id BIGINT, last_update TIMESTAMP_NTZ",
    "staff": (
        "staff_id BIGINT, first_name STRING, last_name STRING, email STRING, store_id BIGINT, active BOOLEAN, "
        "last_update TIMESTAMP_NTZ"
    ),
    "film": (
        "film_id BIGINT, title STRING, description STRING, release_year INT, language_id BIGINT, "
        "rental_duration INT, rental_rate DECIMAL(4,2), length INT, replacement_cost DECIMAL(5,2), "
        "rating STRING, special_features ARRAY<STRING>, last_update TIMESTAMP_NTZ"
    ),
    "actor": "actor_id BIGINT, first_name STRING, last_name STRING, last_update TIMESTAMP_NTZ",
    "film_actor": "actor_id BIGINT, film_id BIGINT, last_update TIMESTAMP_NTZ",
    "film_category": "film_id BIGINT, category_id BIGINT, last_update TIMESTAMP_NTZ",
    "inventory": "inventory_id BIGINT, film_id BIGINT, store_id BIGINT, last_update TIMESTAMP_NTZ",
    "renter": (
        "customer_id BIGINT, store_id BIGINT, first_name STRING, last_name STRING, email STRING, "
        "address_id BIGINT, activebool BOOLEAN, create_date DATE, last_update TIMESTAMP_NTZ, active INT"
    ),
    "address": (
        "address_id BIGINT, address STRING, address2 STRING, district STRING, city_id BIGINT, "
        "postal_code STRING, phone STRING, last_update TIMESTAMP_NTZ"
    ),
    "rental": (
        "rental_id BIGINT, rental_date TIMESTAMP_NTZ, inventory_id BIGINT, customer_id BIGINT, "
        "return_date TIMESTAMP_NTZ, staff_id BIGINT, last_update TIMESTAMP_NTZ"
    ),
    "payment": (
        "payment_id BIGINT, customer_id BIGINT, staff_id BIGINT, rental_id BIGINT, "
        "amount DECIMAL(5,2), payment_date TIMESTAMP_NTZ"
    ),
}


def _film(film_id, title, duration, cost):
    cost = None if cost is None else Decimal(cost)
    blank = film_id is None
    return (
        film_id, title, None, None if blank else 2006, None if blank else 1, duration,
        None if blank else Decimal("2.99"), None if blank else 90, cost,
        None if blank else "PG", None if blank else [], None if blank else T0,
    )


def tiny_tables(spark: SparkSession) -> dict[str, DataFrame]:
    rentals = [
        (1, 1, 1, "2024-01-01 00:00:00", "2024-01-01 10:00:00"),
        (2, 5, 5, "2024-01-01 00:00:00", "2024-01-02 00:30:00"),
        (3, 1, 3, "2024-01-03 00:00:00", "2024-01-03 05:00:00"),
        (4, 5, 4, "2024-01-03 00:00:00", None),
        (5, 2, 2, "2024-01-04 00:00:00", "2024-01-04 02:00:00"),
    ]
    data = {
        "film": [
            _film(1, "ALPHA", 3, "20.00"), _film(2, "AB-C", 5, "10.00"), _film(3, "alpha", 7, "18.00"),
            _film(4, "ZED", 4, "15.00"), _film(5, "MID", None, None), _film(6, "ZED", 6, "1.00"),
            _film(None, None, None, None),
        ],
        "category": [(1, "Children", T0), (2, "Drama", T0), (3, "Drama", T0), (4, "Empty", T0)],
        "film_category": [(f, c, T0) for f, c in [(1, 1), (2, 1), (5, 1), (2, 2), (3, 2), (4, 3), (6, 3)]],
        "actor": [
            (1, "ANN", "LEE", T0), (2, "ANN", "LEE", T0), (3, "BO", None, T0),
            (4, "CY", "RAY", T0), (5, "DI", "FOX", T0), (6, "ED", "KIM", T0),
        ],
        "film_actor": [
            (a, f, T0)
            for a, f in [(1, 1), (1, 2), (1, 5), (2, 1), (2, 2), (3, 1), (3, 5), (4, 5), (5, 2), (5, 3), (6, 4)]
        ],
        "inventory": [
            (i, f, s, T0) for i, f, s in [(1, 1, 1), (2, 1, 1), (3, 2, 1), (4, 2, 2), (5, 3, 2), (6, 2, 3), (7, None, 1)]
        ],
        "city": [(1, "Avon", 1, T0), (2, "Bel-Air", 1, T0), (3, "Avon", 2, T0), (4, "alma", 3, T0), (5, "Nowhere", 4, T0)],
        "address": [(a, f"{a} Main St", None, "D", c, None, None, T0) for a, c in [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]],
        "renter": [
            (c, s, f"F{c}", f"L{c}", None, a, True, dt.date(2020, 1, 1), T0, act)
            for c, s, a, act in [(1, 1, 1, 1), (2, 1, 3, 1), (3, 1, 2, 0), (4, 2, 2, 0), (5, 1, 4, None), (6, 2, 4, 2)]
        ],
        "staff": [(1, "FAY", "ORR", None, 1, True, T0), (2, "GUS", None, None, None, False, T0)],
        "store": [(1, 1, 1, T0), (2, 2, 2, T0), (3, 3, 5, T0)],
        "rental": [
            (r, ts(start), inv, cust, ts(end) if end else None, 1, ts(end) if end else ts(start))
            for r, inv, cust, start, end in rentals
        ],
        "payment": [
            (p, cust, 1, r, Decimal(a), ts("2024-02-01 00:00:00"))
            for p, r, cust, a in [(1, 1, 1, "4.99"), (2, 2, 5, "2.99"), (3, 3, 3, "4.99"), (4, 4, 4, "0.99")]
        ],
    }
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in data.items()}


def write_tiny(spark: SparkSession, folder: str) -> str:
    """Write the tiny tables as ``<folder>/<name>.parquet`` and return the folder."""
    for name, df in tiny_tables(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
