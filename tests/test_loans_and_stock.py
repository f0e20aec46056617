"""Loans as intervals, stock plans, similar titles and dense groups against plain versions. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from rentlens.plans import catalog, loans, stock
from tiny_tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def rental_rows(spark, rows):
    """Rentals from (id, copy, renter, start in hours, end in hours or None)."""
    made = [(r, T0 + dt.timedelta(hours=a), copy, who, None if b is None else T0 + dt.timedelta(hours=b), 1, T0) for r, copy, who, a, b in rows]
    return spark.createDataFrame(made, SCHEMAS["rental"]).repartition(4)


def test_overlaps_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    rows = []
    for r in range(600):
        start = rng.choice([rng.randint(0, 9000), 24 * rng.randint(0, 30)])
        # copy 1 has most of the loans; some are open, some end before they start
        rows.append((r, 1 if r % 3 else rng.choice([None, 2, 3, 4]), 1, start, rng.choice([None] + [start + h for h in (-5, 0, 1, 24, 90, 3000)] * 4)))
    rows += rows[:50]
    found = {(r.rental_a, r.rental_b): (r.inventory_id, r.overlap_start, r.overlap_end) for r in loans.overlapping_copy_loans(rental_rows(spark, rows)).collect()}
    expected = {}
    hour = lambda h: None if h is None else T0 + dt.timedelta(hours=h)
    for (a, copy, _, a0, a1), (b, other, _, b0, b1) in combinations(sorted(set(rows), key=lambda r: r[0]), 2):
        ends = [end for end in (a1, b1) if end is not None]
        if copy == other and copy is not None and max(a0, b0) < min(ends, default=1e9) and (a1 is None or a1 > a0) and (b1 is None or b1 > b0):
            expected[a, b] = copy, hour(max(a0, b0)), hour(min(ends, default=None))
    assert found == expected and len(found) > 5000


def test_survival_equals_a_hand_computation(spark):
    # lengths of 1, 1, 2 and 4 days, one loan watched for 2 whole days, one never counted
    rows = [(1, 1, 1, 0, 24), (2, 1, 1, 0, 0), (3, 1, 1, 0, 25), (4, 1, 1, 0, 96), (5, 1, 1, 24 * 7 + 1, None), (6, 1, 1, 50, 20)]
    at = T0
    inventory = spark.createDataFrame([(1, 10, 1, at)], SCHEMAS["inventory"])
    links = spark.createDataFrame([(10, 1, at), (10, 2, at), (10, 2, at)], SCHEMAS["film_category"])
    names = spark.createDataFrame([(1, "Drama", at), (2, "Drama", at)], SCHEMAS["category"])
    got = loans.loan_length_survival(rental_rows(spark, rows), inventory, links, names, as_of=T0 + dt.timedelta(days=10)).orderBy("day").collect()
    assert [(r.day, r.at_risk, r.returned) for r in got] == [(1, 5, 2), (2, 3, 1), (3, 1, 0), (4, 1, 1)]
    assert [round(r.still_out, 12) for r in got] == [0.6, 0.4, 0.4, 0.0]


def test_copies_are_shared_out_by_largest_remainder(spark):
    rng = random.Random(2)
    inventory = [(i, rng.choice([None, 1, 2, 3, 4]), rng.randint(1, 5), T0) for i in range(80)]
    homes = {c: rng.randint(1, 6) for c in range(40)}
    renters = [(c, s, None, None, None, None, True, None, T0, 1) for c, s in homes.items()]
    rows = [(r, rng.randrange(60), 0 if r % 3 == 0 else rng.randrange(45), r, None) for r in range(500)]
    rows = [r for r in rows if inventory[r[1]][1] != 4]
    got = stock.stock_rebalance_plan(
        spark.createDataFrame(inventory, SCHEMAS["inventory"]), rental_rows(spark, rows), spark.createDataFrame(renters, SCHEMAS["renter"])
    ).collect()

    copies = Counter((film, store) for _, film, store, _ in inventory if film)
    demand = Counter((inventory[copy][1], homes[who]) for _, copy, who, *_ in rows if inventory[copy][1] and who in homes)
    expected = {}
    for film in {f for f, _ in copies}:
        held = sum(n for (f, _), n in copies.items() if f == film)
        wanted = {s: n for (f, s), n in demand.items() if f == film}
        shares = {s: Fraction(held * n, sum(wanted.values())) for s, n in wanted.items()}
        target = {s: int(share) for s, share in shares.items()} if wanted else {s: n for (f, s), n in copies.items() if f == film}
        for store in sorted(shares, key=lambda s: (int(shares[s]) - shares[s], s))[: held - sum(target.values())]:
            target[store] += 1
        for store in set(wanted) | {s for f, s in copies if f == film}:
            expected[film, store] = copies[film, store], demand[film, store], target.get(store, 0)
    assert {(r.film_id, r.store_id): (r.copies, r.demand, r.target_copies) for r in got} == expected
    assert all(r.change == r.target_copies - r.copies for r in got)
    assert {sum(r.change for r in got if r.film_id == film) for film in (1, 2, 3, 4)} == {0}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i] + [0] * len(b) if i == 0 else row
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_titles_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    titles = {"", "a", "b", "ab", "ba", "abc", "xyz", "é", "🎬", "long " * 100 + "title", "long " * 100 + "titel"}
    while len(titles) < 300:
        titles.add("".join(rng.choices("abé🎬 ", k=rng.randint(0, 9))).strip())
        word = list(rng.choice(sorted(titles)))
        for _ in range(rng.randint(1, 3)):
            word.insert(rng.randint(0, len(word)), rng.choice("abc"))
        titles.add("".join(word).strip())
    titles = {" ".join(t.split()) for t in titles}
    written = [(f"  {t.upper().replace(' ', '  ')} ",) for t in titles] + [(t,) for t in titles] + [(None,)]
    got = {(r.title_a, r.title_b): r.edits for r in catalog.film_title_fuzzy_pairs(spark.createDataFrame(written, "title string")).collect()}
    assert got == {(a, b): n for a, b in combinations(sorted(titles), 2) if abs(len(a) - len(b)) < 3 and (n := edits(a, b)) < 3}
    assert len(got) > 500
