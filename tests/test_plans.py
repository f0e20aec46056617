"""Physical plans: filters and columns reach the scan, no Cartesian products or Python UDFs."""

from __future__ import annotations

import pytest

from rentlens import jobs
from rentlens.__main__ import available
from rentlens.plans import ml, quality, stock, warehouse
from rentlens.sources import Catalog


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "films_per_category", "top_actors_by_rental_duration", "top_category_by_title_prefix",
        "category_counts_by_title_substring", "top_category_by_rental_hours", "customer_rental_sessions",
        "film_peak_concurrent_rentals", "co_actor_pairs", "film_co_rental_pairs", "customer_rfm_scores",
    ],
)
def test_no_cartesian_product_or_python(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_extract_filter_and_projection_reach_the_scan(spark, sf001):
    text = plan(jobs.film_query_extract(spark, sf001))
    assert "PushedFilters: [IsNotNull(rating), EqualTo(rating,PG-13)]" in text
    assert "ReadSchema: struct<film_id:bigint,title:string,rental_rate:decimal(4,2),rating:string>" in text


def test_title_pattern_is_pushed_into_the_scan(spark, sf001):
    text = plan(jobs.top_category_by_title_prefix(spark, sf001))
    assert "StringStartsWith(title,A)" in text


def test_top_k_does_not_sort_everything(spark, sf001):
    df = jobs.top_actors_by_rental_duration(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in text


def test_newest_version_is_combined_before_the_shuffle(spark, sf001):
    text = plan(jobs.daily_rentals_per_store(spark, sf001))
    assert "partial_max_by" in text
    assert "Window" not in text


def test_pair_counts_never_join_renters_row_by_row(spark, sf001):
    df = jobs.category_counts_by_title_substring(spark, sf001)
    # renters are aggregated per store before they meet the copies
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [store_id" in text


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", sorted(available()))
def test_every_plan_is_join_keyed_and_jvm_only(spark, data_root_sf0001, name):
    text = plan(available()[name](spark, data_root_sf0001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert not any(node in text for node in PYTHON_NODES)


@pytest.fixture(scope="module")
def data_root_sf0001(sf001):
    return sf001.replace("sf0.01", "sf0.001")


def joins_in_parts(df) -> set[str]:
    """The kinds of join that meet lookup rows repeated for each part."""
    return {line.split("[")[0].split()[-1] for line in plan(df).splitlines() if "Join [" in line and "_part#" in line}


def test_late_return_examples_do_not_broadcast_all_renters(spark, sf001):
    t = Catalog(spark, sf001)
    assert joins_in_parts(ml.late_return_examples(t["rental"], t["inventory"], t["film"], t["renter"])) == {"SortMergeJoin"}


def test_validation_does_not_broadcast_all_copies_and_renters(spark, sf001):
    t = Catalog(spark, sf001)
    assert joins_in_parts(quality.rental_validation(t["rental"], t["inventory"], t["renter"])) == {"SortMergeJoin"}


def test_store_demand_does_not_broadcast_all_renters(spark, sf001):
    t = Catalog(spark, sf001)
    assert joins_in_parts(stock.film_store_demand(t["inventory"], t["rental"], t["renter"])) == {"SortMergeJoin"}


def test_rental_facts_do_not_broadcast_all_renters(spark, sf001):
    t = Catalog(spark, sf001)
    renters = t["renter"].withColumnRenamed("email", "home_city")
    assert joins_in_parts(warehouse.rental_facts(t["rental"], t["payment"], t["inventory"], renters)) == {"SortMergeJoin"}


def test_home_cities_do_not_broadcast_all_addresses(spark, sf001):
    t = Catalog(spark, sf001)
    text = plan(warehouse.with_city(t["renter"], "customer_id", t["address"], t["city"], "home_city"))
    assert [line.split("Join [")[0].split()[-1] for line in text.splitlines() if "Join [address_id#" in line] == ["SortMerge"]
