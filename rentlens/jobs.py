"""One function per query, taking ``(spark, folder)``.

``folder`` holds the rental tables as ``<name>.parquet``. Each function reads
the tables it needs lazily through a :class:`~rentlens.sources.Catalog` and
returns the query's DataFrame with default parameters; nothing runs until the
caller acts on the result (jobs that write tables or run streams say so).

Instead of a folder, a mapping from table names to DataFrames can be given, such
as ``JdbcSource.catalog`` reads from a database. Only streams need a folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rentlens.plans import (
    accounts,
    approx,
    catalog,
    clean,
    customers,
    loans,
    ml,
    network,
    primitives,
    quality,
    rental_reports,
    rentals,
    reports,
    revenue,
    snapshots,
    stock,
    suite,
    warehouse,
)
from rentlens.sources import RENTAL_TABLES, Catalog
from rentlens.sources.jdbc import SOURCE_NAMES
from rentlens.sources.tables import read_table, table_path
from rentlens.sources.tablestore import TableStore
from rentlens.streaming import feeds, matches


Tables = str | Mapping[str, DataFrame]


def _tables(spark: SparkSession, folder: Tables) -> Mapping[str, DataFrame]:
    return Catalog(spark, folder) if isinstance(folder, str) else folder


# Catalog reports -----------------------------------------------------------

def films_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Film links per category (id and name), largest count first."""
    t = _tables(spark, folder)
    return reports.films_per_category(t["film_category"], t["category"])


def top_actors_by_rental_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Actors whose films have the largest summed loan period (``rental_duration``)."""
    t = _tables(spark, folder)
    return reports.top_actors_by_rental_duration(t["film"], t["film_actor"], t["actor"])


def top_category_by_replacement_cost(spark: SparkSession, folder: str) -> DataFrame:
    """The category name whose filed films have the largest summed replacement cost."""
    t = _tables(spark, folder)
    return reports.top_category_by_replacement_cost(t["film"], t["film_category"], t["category"])


def films_not_in_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct titles of films no store holds a copy of, by smallest film id (NULL first)."""
    t = _tables(spark, folder)
    return reports.films_not_in_inventory(t["film"], t["inventory"])


def top_actors_in_category(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the actors with the most film links in one category (exact name match)."""
    t = _tables(spark, folder)
    return reports.top_actors_in_category(t["actor"], t["film_actor"], t["film_category"], t["category"])


def top_cities_by_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The home cities with the most active renters, with active and inactive counts."""
    t = _tables(spark, folder)
    return reports.top_cities_by_active_customers(t["city"], t["address"], t["renter"])


def _pair_tables(t: Mapping[str, DataFrame]) -> tuple[DataFrame, ...]:
    return (
        t["film"], t["film_category"], t["category"], t["inventory"],
        t["store"], t["address"], t["city"], t["renter"],
    )


def top_category_by_title_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """The category of the single (category, store city) group with most combinations."""
    return reports.top_category_by_title_prefix(*_pair_tables(_tables(spark, folder)))


def category_counts_by_title_substring(spark: SparkSession, folder: str) -> DataFrame:
    """Combination counts for every (category, store city) group, largest first; city not shown."""
    return reports.category_counts_by_title_substring(*_pair_tables(_tables(spark, folder)))


# Reports over the rental and payment feeds ---------------------------------

def top_actors_by_rental_count(spark: SparkSession, folder: str) -> DataFrame:
    """Actors whose films were rented most, counted in distinct rentals."""
    t = _tables(spark, folder)
    return rental_reports.top_actors_by_rental_count(t["rental"], t["inventory"], t["film_actor"], t["actor"])


def top_category_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The category on which renters spent the most, refunds included."""
    t = _tables(spark, folder)
    return rental_reports.top_category_by_revenue(
        t["payment"], t["rental"], t["inventory"], t["film_category"], t["category"]
    )


def top_actors_in_category_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Actors ranked by distinct films in one category; everyone ranked at most ``places`` stays."""
    t = _tables(spark, folder)
    return rental_reports.top_actors_in_category_with_ties(
        t["actor"], t["film_actor"], t["film_category"], t["category"]
    )


def cities_by_inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every home city with active and inactive renter counts, most inactive first."""
    t = _tables(spark, folder)
    return rental_reports.cities_by_inactive_customers(t["city"], t["address"], t["renter"])


def top_category_by_rental_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Per city group, the category with the most hours rented by renters living there."""
    t = _tables(spark, folder)
    return rental_reports.top_category_by_rental_hours(
        t["rental"], t["inventory"], t["film_category"], t["category"], t["renter"], t["address"], t["city"]
    )


# Catalog, cast and stock -----------------------------------------------------

def films_by_replacement_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Every film row, most costly to replace first (NULL cost last), then by id (NULL last)."""
    return catalog.films_by_replacement_cost(_tables(spark, folder)["film"])


def top_stocked_films(spark: SparkSession, folder: str) -> DataFrame:
    """The films with the most copies across all stores, ties to the smaller id."""
    t = _tables(spark, folder)
    return catalog.top_stocked_films(t["inventory"], t["film"])


def store_with_most_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The home store with the most renter rows, ties to the smaller id."""
    return catalog.store_with_most_customers(_tables(spark, folder)["renter"])


def actor_film_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct (actor, film) link whose actor and film exist, with name and title."""
    t = _tables(spark, folder)
    return catalog.actor_film_pairs(t["actor"], t["film_actor"], t["film"])


def film_title_search(spark: SparkSession, folder: str) -> DataFrame:
    """Films whose lower-cased title contains the lower-cased word (spaces kept)."""
    return catalog.film_title_search(_tables(spark, folder)["film"])


def duplicate_titles_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Films whose titles are equal once case and spacing are ignored."""
    return catalog.duplicate_titles_normalized(_tables(spark, folder)["film"])


def actor_namesakes(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of different actors sharing a trimmed, lower-cased full name."""
    return catalog.actor_namesakes(_tables(spark, folder)["actor"])


def renter_email_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Renter accounts sharing one e-mail address after trimming and lower-casing."""
    return catalog.renter_email_duplicates(_tables(spark, folder)["renter"])


def copies_per_film_store(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of each film held by each store (NULL film ids form their own group)."""
    return catalog.copies_per_film_store(_tables(spark, folder)["inventory"])


def rating_mix_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Copies per store split by their film's rating; anything else is ``unrated``."""
    t = _tables(spark, folder)
    return catalog.rating_mix_per_store(t["inventory"], t["film"])


def store_catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per store, distinct catalog films stocked and their share of the whole catalog."""
    t = _tables(spark, folder)
    return catalog.store_catalog_coverage(t["inventory"], t["film"])


def actor_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct films of each existing actor per category name."""
    t = _tables(spark, folder)
    return catalog.actor_category_mix(t["actor"], t["film_actor"], t["film_category"], t["category"])


def film_catalog_wide(spark: SparkSession, folder: str, table: str = "film_catalog") -> DataFrame:
    """Build the wide catalog, replace table ``table`` with it and return the stored table."""
    t = _tables(spark, folder)
    wide = catalog.film_catalog_wide(
        t["film"], t["film_category"], t["category"], t["film_actor"], t["actor"], t["inventory"]
    )
    store = TableStore(spark)
    store.overwrite(table, wide)
    return store.read(table)


def top_films_per_category_by_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """The most rented films in each category name, keeping ties (rank at most ``places``)."""
    t = _tables(spark, folder)
    return catalog.top_films_per_category_by_rentals(
        t["rental"], t["inventory"], t["film"], t["film_category"], t["category"]
    )


# Rental activity -------------------------------------------------------------

def daily_rentals_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals started per store and calendar day."""
    t = _tables(spark, folder)
    return rentals.daily_rentals_per_store(t["rental"], t["inventory"])


def peak_rental_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals per store by hour of the day of ``rental_date``."""
    t = _tables(spark, folder)
    return rentals.peak_rental_hours(t["rental"], t["inventory"])


def rolling_7day_rentals_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and day with rentals, rentals over the ``days`` days ending that day."""
    t = _tables(spark, folder)
    return rentals.rolling_7day_rentals_per_store(t["rental"], t["inventory"])


def overdue_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Returned rentals that came back after rental_date plus the film's loan days."""
    t = _tables(spark, folder)
    return rentals.overdue_returns(t["rental"], t["inventory"], t["film"])


def open_rentals_overdue_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals still out at ``as_of`` whose due time has passed, with whole days overdue."""
    t = _tables(spark, folder)
    return rentals.open_rentals_overdue_asof(t["rental"], t["inventory"], t["film"])


def idle_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Copies that no rental row (any version) names."""
    t = _tables(spark, folder)
    return rentals.idle_inventory(t["inventory"], t["rental"])


def inventory_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Per rented copy: number of rentals and hours out over returned, well-ordered loans."""
    t = _tables(spark, folder)
    return rentals.inventory_utilization(t["rental"], t["inventory"])


def unpaid_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Returned rentals (newest version) whose id appears in no payment row."""
    t = _tables(spark, folder)
    return rentals.unpaid_rentals(t["rental"], t["payment"])


def repeat_film_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Renters who rented the same film at least twice (any copy of the film)."""
    t = _tables(spark, folder)
    return rentals.repeat_film_rentals(t["rental"], t["inventory"])


def rental_arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of the reported event: versions, versions later than a day, and the largest delay."""
    return rentals.rental_arrival_lateness(_tables(spark, folder)["rental"])


def film_peak_concurrent_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Per film, the most of its rentals out at one instant, beside the copies held."""
    t = _tables(spark, folder)
    return rentals.film_peak_concurrent_rentals(t["rental"], t["inventory"])


def heavy_hitter_films(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` most rented films with their rental counts."""
    t = _tables(spark, folder)
    return rentals.heavy_hitter_films(t["rental"], t["inventory"])


def rental_sample_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """A Bernoulli sample of current rentals, drawn independently in every store."""
    t = _tables(spark, folder)
    return rentals.rental_sample_per_store(t["rental"], t["inventory"])


# Revenue ---------------------------------------------------------------------

def monthly_revenue_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Money taken and payments per store and calendar month of payment."""
    t = _tables(spark, folder)
    return revenue.monthly_revenue_per_store(t["payment"], t["rental"], t["inventory"])


def monthly_revenue_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Money taken per category name and calendar month; a film in two categories credits both."""
    t = _tables(spark, folder)
    return revenue.monthly_revenue_per_category(
        t["payment"], t["rental"], t["inventory"], t["film_category"], t["category"]
    )


def store_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily takings per store with the running total from the store's first day."""
    t = _tables(spark, folder)
    return revenue.store_running_revenue(t["payment"], t["rental"], t["inventory"])


def revenue_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Money paid by renters living in each city name, and the number of payers."""
    t = _tables(spark, folder)
    return revenue.revenue_per_city(t["payment"], t["renter"], t["address"], t["city"])


def refunds_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Number and (negative) total of refunds per paying customer id."""
    return revenue.refunds_per_customer(_tables(spark, folder)["payment"])


def top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The renters who paid the most in total, ties to the smaller id."""
    t = _tables(spark, folder)
    return revenue.top_customers_by_spend(t["renter"], t["payment"])


def actor_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Money taken on rentals of each actor's films; every actor of a film gets the full amount."""
    t = _tables(spark, folder)
    return revenue.actor_revenue(t["payment"], t["rental"], t["inventory"], t["film_actor"], t["actor"])


def film_payback(spark: SparkSession, folder: str) -> DataFrame:
    """Per stocked film: copies, their replacement cost, money taken and whether it paid back."""
    t = _tables(spark, folder)
    return revenue.film_payback(t["film"], t["inventory"], t["rental"], t["payment"])


# Renters ---------------------------------------------------------------------

def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per renter row: rentals, total paid (refunds included) and first and last rental times."""
    t = _tables(spark, folder)
    return customers.customer_lifetime_value(t["renter"], t["rental"], t["payment"])


def lapsed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Renters whose latest rental is earlier than ``as_of`` minus ``gap_days`` days."""
    t = _tables(spark, folder)
    return customers.lapsed_customers(t["renter"], t["rental"])


def customers_per_store_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Active and inactive renters per home store; other flag values count in neither."""
    return customers.customers_per_store_activity(_tables(spark, folder)["renter"])


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of first rental and months since: cohort size and customers renting again."""
    return customers.customer_cohort_retention(_tables(spark, folder)["rental"])


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and money scores from 1 to 5 by exact rank among all scored renters."""
    t = _tables(spark, folder)
    return customers.customer_rfm_scores(t["renter"], t["rental"], t["payment"])


def customer_rental_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each renter's rentals grouped into visits separated by more than ``gap_hours``."""
    return customers.customer_rental_sessions(_tables(spark, folder)["rental"])


# Networks --------------------------------------------------------------------

def co_actor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of actors a < b with the number of distinct films they share."""
    return network.co_actor_pairs(_tables(spark, folder)["film_actor"])


def actor_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each actor's component (smallest actor id reachable through shared films) and its size."""
    return network.actor_connected_components(_tables(spark, folder)["film_actor"])


def actor_degrees_of_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Co-star steps from a source actor to every actor reachable from it."""
    return network.actor_degrees_of_separation(_tables(spark, folder)["film_actor"])


def actor_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of actors on the undirected co-star graph."""
    return network.actor_pagerank(_tables(spark, folder)["film_actor"])


def film_co_rental_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of films a < b rented by at least ``min_support`` of the same renters."""
    t = _tables(spark, folder)
    return network.film_co_rental_pairs(t["rental"], t["inventory"])


def similar_films_by_renters(spark: SparkSession, folder: str) -> DataFrame:
    """For each film, the ``places`` films with the highest Jaccard similarity of renter sets."""
    t = _tables(spark, folder)
    return network.similar_films_by_renters(t["rental"], t["inventory"])


def similar_films_minhash(spark: SparkSession, folder: str) -> DataFrame:
    """Film pairs whose renter sets are alike, found by MinHash banding instead of all pairs."""
    t = _tables(spark, folder)
    return network.similar_films_minhash(t["rental"], t["inventory"])


# Distributions ---------------------------------------------------------------

def approx_distinct_renters_per_film(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct renters per film from mergeable HyperLogLog sketches."""
    t = _tables(spark, folder)
    return approx.approx_distinct_renters_per_film(t["rental"], t["inventory"])


def approx_daily_active_renters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct renters per calendar day of rental_date."""
    return approx.approx_daily_active_renters(_tables(spark, folder)["rental"])


def approx_rental_hours_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per category name: exact rental count and approximate 50th, 90th and 99th percentile hours."""
    t = _tables(spark, folder)
    return approx.approx_rental_hours_quantiles(t["rental"], t["inventory"], t["film_category"], t["category"])


def category_rental_hours_median(spark: SparkSession, folder: str) -> DataFrame:
    """Per category name: rentals and the exact lower median of their hours (position ceil(n/2))."""
    t = _tables(spark, folder)
    return approx.category_rental_hours_median(t["rental"], t["inventory"], t["film_category"], t["category"])


# Models ----------------------------------------------------------------------

def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Five behaviour segments of renters from standardized recency, frequency and spend."""
    t = _tables(spark, folder)
    return ml.customer_segments_kmeans(t["renter"], t["rental"], t["payment"])


def late_return_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of a late return for held-out rentals (rental_id divisible by 5)."""
    t = _tables(spark, folder)
    return ml.late_return_classifier(t["rental"], t["inventory"], t["film"], t["renter"])


def film_recommendations_als(spark: SparkSession, folder: str) -> DataFrame:
    """Ten films each renter has not rented, ranked by an implicit-feedback ALS model."""
    t = _tables(spark, folder)
    return ml.film_recommendations_als(t["rental"], t["inventory"], t["film"])


def store_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rentals per store for the ``horizon_days`` days after the last rental day."""
    t = _tables(spark, folder)
    return ml.store_demand_forecast(t["rental"], t["inventory"])


def renter_churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood that each renter does not rent again within ``horizon_days``."""
    t = _tables(spark, folder)
    return ml.renter_churn_scores(t["renter"], t["rental"], t["payment"])


# Cleaning, checks and loading ------------------------------------------------

def film_drop_blank_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Film rows with at least one non-NULL column; partly blank and repeated rows stay."""
    return quality.film_drop_blank_rows(_tables(spark, folder)["film"])


def film_query_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Films of one rating (exact match) with id, title and rental rate."""
    return quality.film_query_extract(_tables(spark, folder)["film"])


def payment_dedup(spark: SparkSession, folder: str, table: str = "payment_unique") -> DataFrame:
    """Write the deduplicated payments to ``table`` and return the stored table."""
    store = TableStore(spark)
    store.overwrite(table, quality.payment_dedup(_tables(spark, folder)["payment"]))
    return store.read(table)


def rental_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the rental feed into a current-state table kept for this folder and return its rows.

    Running the job again over the same folder merges the same rows and
    leaves the table unchanged.
    """
    source = table_path(folder, "rental")
    table, _ = feeds.stream_names(spark, "rental_current", source)
    quality.upsert_current_state(_tables(spark, folder)["rental"], table)
    return quality.current_state_table(spark, table).select(*quality.RENTAL_COLUMNS)


def rental_validate_quarantine(spark: SparkSession, folder: str, table: str = "rental_checked") -> DataFrame:
    """Write clean and quarantined rental rows to separate parts of ``table``; return the quarantined rows."""
    t = _tables(spark, folder)
    quality.split_validated(quality.rental_validation(t["rental"], t["inventory"], t["renter"]), table)
    return quality.quarantined_rows(spark, table).select("rental_id", "last_update", "reason")


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per relation ``child.column``: child rows, NULL references and references to no parent row."""
    return quality.referential_integrity_report(_tables(spark, folder))


def catalog_table_load(spark: SparkSession, folder: str, prefix: str = "snapshot_") -> DataFrame:
    """Load all twelve tables, write one snapshot table each and return the rows stored per table."""
    t = _tables(spark, folder)
    return suite.snapshot_tables(spark, {name: t[name] for name in RENTAL_TABLES if name != "staff"}, prefix)


def report_suite_run(spark: SparkSession, folder: str, prefix: str = "report_") -> DataFrame:
    """Load the ten catalog tables once, write the eight reports and return their row counts."""
    # the reports check the columns they need themselves
    given = isinstance(folder, Mapping)
    tables = {name: folder[name] if given else read_table(spark, folder, name, check=False) for name in suite.REPORT_COLUMNS}
    return suite.run_report_suite(spark, tables, prefix)


def catalog_incremental_load(
    spark: SparkSession, folder: str, since: dt.datetime = dt.datetime(2026, 12, 1), name: str | None = None
) -> DataFrame:
    """Bring a snapshot of every table up to date with what changed after ``since``; report rows per table."""
    t = _tables(spark, folder)
    source = {SOURCE_NAMES.get(table, table): t[table] for table in RENTAL_TABLES}
    return snapshots.load_changes(spark, source, RENTAL_TABLES, since, name or _set_name("rental_snapshots", folder))


def _set_name(kind: str, folder: Tables) -> str:
    """A table set of its own for every folder that a job is run on."""
    return f"{kind}_{hashlib.sha1(folder.encode()).hexdigest()[:10]}" if isinstance(folder, str) else kind


def rental_star_schema_build(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Publish a fact table of all rentals with the tables its keys refer to, and return the facts."""
    published = warehouse.rental_star_schema(spark, _tables(spark, folder), name or _set_name("rental_warehouse", folder))
    return published.read(warehouse.FACT)


# Loans, stock and accounts ----------------------------------------------------

def overlapping_copy_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of loans of one copy that are out at the same time."""
    return loans.overlapping_copy_loans(_tables(spark, folder)["rental"])


def loan_length_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of loans still out after each day, per category, with open loans as censored."""
    t = _tables(spark, folder)
    return loans.loan_length_survival(t["rental"], t["inventory"], t["film_category"], t["category"])


def stock_rebalance_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How many copies of each film every store should hold, given where its renters are registered."""
    t = _tables(spark, folder)
    return stock.stock_rebalance_plan(t["inventory"], t["rental"], t["renter"])


def store_daily_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of every store, and how many were out when each day ended."""
    t = _tables(spark, folder)
    return loans.store_daily_stock(t["rental"], t["inventory"])


def renter_data_erasure(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Publish renters and addresses without the personal data of long inactive renters; list those erased."""
    return accounts.erase_inactive_renters(spark, _tables(spark, folder), name or _set_name("renters_erased", folder))


def renter_account_merge(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Publish renters, rentals and payments with one account per person; report each person."""
    return accounts.merge_renter_accounts(spark, _tables(spark, folder), name or _set_name("renters_merged", folder))


def clean_database_build(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Publish all tables without rows that break references, and the rejected rows; count both per table."""
    return clean.build_clean_database(spark, _tables(spark, folder), name or _set_name("clean_database", folder))


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Money taken by store, category and month with all subtotals and the grand total."""
    t = _tables(spark, folder)
    return revenue.revenue_cube(t["payment"], t["rental"], t["inventory"], t["film_category"], t["category"])


def staff_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals handled and money taken by each employee per calendar month."""
    t = _tables(spark, folder)
    return revenue.staff_monthly_activity(t["staff"], t["rental"], t["payment"])


def renter_balances_asof(spark: SparkSession, folder: str) -> DataFrame:
    """What every renter's rentals cost, what they paid and what they owe."""
    t = _tables(spark, folder)
    return customers.renter_balances_asof(t["renter"], t["rental"], t["payment"], t["inventory"], t["film"])


def film_title_fuzzy_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of film titles that at most two typing errors tell apart."""
    return catalog.film_title_fuzzy_pairs(_tables(spark, folder)["film"])


def actor_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """How deep each actor sits in the co-star network (k-core number)."""
    return network.actor_core_numbers(_tables(spark, folder)["film_actor"])


def film_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of three or more films that the same people rented."""
    t = _tables(spark, folder)
    return network.film_bundles(t["rental"], t["inventory"])


# Streams (run until the feed is drained, then return the maintained table) ----

def rental_stream_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the rental feed into a current-state table (newest version per rental) and return it once drained."""
    source = table_path(folder, "rental")
    prefix, checkpoint = feeds.stream_names(spark, "rental_stream_current_state", source)
    feeds.rental_current_state_stream(spark, source, checkpoint, prefix).awaitTermination()
    return feeds.read_table(spark, prefix, quality.RENTAL_SCHEMA).select(*quality.RENTAL_COLUMNS)


def rental_stream_store_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the rental feed, keep rentals per store and day up to date, and return the counts once drained."""
    source = table_path(folder, "rental")
    prefix, checkpoint = feeds.stream_names(spark, "rental_stream_store_day_counts", source)
    inventory = _tables(spark, folder)["inventory"]
    feeds.rental_store_day_counts(spark, source, inventory, checkpoint, prefix).awaitTermination()
    return feeds.read_table(spark, f"{prefix}_counts")


def open_rentals_stream_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the rental feed, keep the copies currently out per store, and return the counts once drained."""
    source = table_path(folder, "rental")
    prefix, checkpoint = feeds.stream_names(spark, "open_rentals_stream_per_store", source)
    inventory = _tables(spark, folder)["inventory"]
    feeds.open_rentals_per_store(spark, source, inventory, checkpoint, prefix).awaitTermination()
    return feeds.read_table(spark, f"{prefix}_open")


def payment_stream_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the payment feed, keep payment count and total per customer (resent rows ignored), return them."""
    source = table_path(folder, "payment")
    prefix, checkpoint = feeds.stream_names(spark, "payment_stream_customer_totals", source)
    feeds.payment_customer_totals(spark, source, checkpoint, prefix).awaitTermination()
    schema = "customer_id BIGINT, payments BIGINT, total DECIMAL(15,2)"
    return feeds.read_table(spark, prefix, schema).select("customer_id", "payments", "total")


def late_rental_versions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the rental feed, divert versions arriving over seven days late, and return the late rows."""
    source = table_path(folder, "rental")
    prefix, checkpoint = feeds.stream_names(spark, "late_rental_versions_stream", source)
    feeds.late_rental_versions(
        spark, source, checkpoint, f"{prefix}_late", f"{prefix}_main"
    ).awaitTermination()
    schema = "rental_id BIGINT, last_update TIMESTAMP_NTZ, delay_hours DOUBLE"
    late = feeds.read_table(spark, f"{prefix}_late", schema)
    return late.select("rental_id", "last_update", "delay_hours").distinct()


def rental_payment_stream_match(spark: SparkSession, folder: str) -> DataFrame:
    """Stream rentals and payments, match them however late they come, and return the matches once drained."""
    sources = [table_path(folder, name) for name in ("rental", "payment")]
    prefix, checkpoint = feeds.stream_names(spark, "rental_payment_match", "\n".join(sources))
    matches.rental_payment_matches(spark, *sources, checkpoint, prefix).awaitTermination()
    return feeds.read_table(spark, f"{prefix}_matches", matches.MATCH_SCHEMA)


# Single operators ------------------------------------------------------------

def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Film id and title of every film row."""
    return primitives.project_columns(_tables(spark, folder)["film"])


def alias_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Category names under the output name ``category_name``."""
    return primitives.alias_columns(_tables(spark, folder)["category"])


def rename_column(spark: SparkSession, folder: str) -> DataFrame:
    """Summed replacement cost per title, the generated sum column renamed to ``cost``."""
    return primitives.rename_column(_tables(spark, folder)["film"])


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Categories whose name equals ``name`` exactly (case-sensitive; NULL never matches)."""
    return primitives.filter_equals(_tables(spark, folder)["category"])


def filter_like_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Films whose title matches a case-sensitive LIKE prefix pattern."""
    return primitives.filter_like_prefix(_tables(spark, folder)["film"])


def filter_like_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Films whose title contains a hyphen (LIKE '%-%')."""
    return primitives.filter_like_contains(_tables(spark, folder)["film"])


def drop_all_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Film rows with at least one non-NULL column; partly blank and repeated rows stay."""
    return quality.film_drop_blank_rows(_tables(spark, folder)["film"])


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Every film link with its category's name; links to unknown categories drop out."""
    t = _tables(spark, folder)
    return primitives.join_inner(t["film_category"], t["category"])


def join_then_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Films with their cast links, written as a join followed by a key-equality filter."""
    t = _tables(spark, folder)
    return primitives.join_then_filter(t["film"], t["film_actor"])


def join_left_anti(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of films with no copy (NOT EXISTS semantics: NULL copy ids block nothing)."""
    t = _tables(spark, folder)
    return primitives.join_left_anti(t["film"], t["inventory"])


def join_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Actor and title pairs through the film_actor link table (repeated links repeat)."""
    t = _tables(spark, folder)
    return primitives.join_bridge(t["actor"], t["film_actor"], t["film"])


def join_snowflake_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Copy-and-store-renter combinations per (category name, store city) over all titles."""
    return primitives.join_snowflake_fanout(*_pair_tables(_tables(spark, folder)))


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Copies per (film, store)."""
    return primitives.group_count(_tables(spark, folder)["inventory"])


def group_sum_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Summed loan period per actor id over the joined link rows (NULL if all NULL)."""
    t = _tables(spark, folder)
    return primitives.group_sum_integer(t["film"], t["film_actor"])


def group_sum_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Summed replacement cost per category id, kept as a decimal."""
    t = _tables(spark, folder)
    return primitives.group_sum_decimal(t["film"], t["film_category"])


def group_conditional_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Active and inactive renters per store in one pass (0 when none match)."""
    return primitives.group_conditional_counts(_tables(spark, folder)["renter"])


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct titles; all NULL titles form one row."""
    return primitives.distinct_rows(_tables(spark, folder)["film"])


def sort_descending(spark: SparkSession, folder: str) -> DataFrame:
    """Films by replacement cost, most costly first, NULL last; ties by id."""
    return primitives.sort_descending(_tables(spark, folder)["film"])


def sort_by_hidden_key(spark: SparkSession, folder: str) -> DataFrame:
    """Titles in film id order (NULL ids first); the id orders the rows but is not output."""
    return primitives.sort_by_hidden_key(_tables(spark, folder)["film"])


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` films with the most copies (NULL film ids ignored), ties to the smaller id."""
    return primitives.top_k_copies(_tables(spark, folder)["inventory"])


def top_one(spark: SparkSession, folder: str) -> DataFrame:
    """The store with the most renters, as one row (ties to the smaller id)."""
    return primitives.top_one(_tables(spark, folder)["renter"])


def concat_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Actor names as first name immediately followed by last name; NULL if either is NULL."""
    return primitives.concat_strings(_tables(spark, folder)["actor"])


def case_when(spark: SparkSession, folder: str) -> DataFrame:
    """An ``is_active`` marker per renter: TRUE when active = 1, otherwise NULL."""
    return primitives.case_when(_tables(spark, folder)["renter"])
