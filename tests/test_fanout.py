"""The category x store-city counts equal the literal row-by-row eight-table join."""

from __future__ import annotations

import pytest

from rentlens import jobs
from row_compare import duckdb_rows, same_rows

LITERAL = """
SELECT c.name AS category_name, count(*) AS count
FROM film f JOIN film_category fc ON f.film_id = fc.film_id
     JOIN category c ON fc.category_id = c.category_id
     JOIN inventory i ON i.film_id = f.film_id
     JOIN store s ON s.store_id = i.store_id
     JOIN address ad ON ad.address_id = s.address_id
     JOIN city ci ON ci.city_id = ad.city_id
     JOIN renter r ON r.store_id = s.store_id
WHERE f.title LIKE '{pattern}'
GROUP BY c.name, ci.city
"""


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01"])
def test_substring_counts_equal_literal_join(spark, sf001, folder_name):
    folder = sf001.replace("sf0.01", folder_name)
    got = jobs.category_counts_by_title_substring(spark, folder).collect()
    assert same_rows(got, duckdb_rows(folder, LITERAL.format(pattern="%-%")))


def test_prefix_winner_is_a_literal_group(spark, sf001):
    literal = duckdb_rows(sf001, LITERAL.format(pattern="A%"))
    best = jobs.top_category_by_title_prefix(spark, sf001).collect()
    assert len(best) == 1
    top = max(count for _, count in literal)
    assert best[0]["count"] == top
    assert (best[0]["category_name"], top) in literal
