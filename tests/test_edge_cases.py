"""Results on the hand-made tables, worked out by hand, in the order the reports promise."""

from __future__ import annotations

import datetime as dt

import pytest

from rentlens import jobs
from row_compare import rows
from tiny_tables import write_tiny


@pytest.fixture(scope="module")
def tiny(spark, scratch):
    return write_tiny(spark, str(scratch / "tiny"))


EXPECTED = {
    # grouped by id, so both Drama rows appear; 'Empty' has no links
    "films_per_category": [("Children", 3), ("Drama", 2), ("Drama", 2)],
    # no separator in names; a NULL sum ranks last
    "top_actors_by_rental_duration": [("DIFOX", 12), ("ANNLEE", 8), ("ANNLEE", 8), ("EDKIM", 4), (None, 3), ("CYRAY", None)],
    # grouped by name: 10 + 18 + 15 + 1 beats 20 + 10
    "top_category_by_replacement_cost": [("Drama", 44.0)],
    # the blank film is unstocked and comes first; then by smallest id
    "films_not_in_inventory": [(None,), ("ZED",), ("MID",)],
    "top_actors_in_category": [("ANNLEE",), ("ANNLEE",), (None,), ("CYRAY",)],
    # both Avons merge; NULL and 2 count nowhere
    "top_cities_by_active_customers": [("Avon", 2, 0), ("Bel-Air", 0, 2), ("alma", 0, 0)],
    # 3 copies x 4 renters of store 1
    "top_category_by_title_prefix": [("Children", 12)],
    "category_counts_by_title_substring": [("Children", 4), ("Drama", 4), ("Children", 2), ("Drama", 2)],
    "top_actors_by_rental_count": [("ANNLEE", 3), ("ANNLEE", 3), (None, 3), ("DIFOX", 2)],
    "top_category_by_revenue": [("Children", 9.98)],
    "top_actors_in_category_with_ties": [("ANNLEE", 3), ("ANNLEE", 2), (None, 2)],
    "cities_by_inactive_customers": [("Bel-Air", 0, 2), ("Avon", 2, 0), ("alma", 0, 0)],
    # the open rental is ignored
    "top_category_by_rental_hours": [("has_hyphen", "Children", 5.0), ("starts_with_a", "Drama", 24.5)],
    "top_stocked_films": [(2, "AB-C", 3), (1, "ALPHA", 2), (3, "alpha", 1)],
    "store_with_most_customers": [(1, 4)],
}

UNORDERED = {
    "copies_per_film_store": [(1, 1, 2), (2, 1, 1), (2, 2, 1), (3, 2, 1), (2, 3, 1), (None, 1, 1)],
    "duplicate_titles_normalized": [("alpha", 2, (1, 3)), ("zed", 2, (4, 6))],
    "actor_namesakes": [("ann lee", 2, (1, 2))],
    "idle_inventory": [(3, 2, 1), (4, 2, 2), (6, 2, 3), (7, None, 1)],
    "unpaid_rentals": [(5, 2, dt.datetime(2024, 1, 4, 2, 0))],
    "customers_per_store_activity": [(1, 2, 1), (2, 0, 1)],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_ordered_result(spark, tiny, name):
    assert rows(getattr(jobs, name)(spark, tiny).collect()) == EXPECTED[name]


@pytest.mark.parametrize("name", sorted(UNORDERED))
def test_unordered_result(spark, tiny, name):
    got = sorted(map(repr, rows(getattr(jobs, name)(spark, tiny).collect())))
    assert got == sorted(map(repr, UNORDERED[name]))


def test_report_suite_counts_rows_of_each_report(spark, tiny):
    counts = dict(jobs.report_suite_run(spark, tiny, prefix="tiny_report_").collect())
    assert counts["films_per_category"] == 3
    assert counts["top_actors_by_rental_duration"] == 6
    assert counts["films_not_in_inventory"] == 3
    assert counts["category_counts_by_title_substring"] == 4
    assert counts["top_category_by_title_prefix"] == 1
