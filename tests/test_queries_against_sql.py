"""Compare every query that has a SQL equivalent with DuckDB on typical, edge-case and empty tables."""

from functools import partial
from importlib import import_module

import pytest

from tests.support import assert_matches_sql
from tillhouse.plans import models
from tillhouse.plans.directory import QUERIES

# These are tested against brute force or their error bounds in other modules.
WITHOUT_SQL = {
    "append_validated",
    "approx_best_sellers",
    "approx_distinct_profile",
    "approx_order_quantiles",
    "listing_duplicate_groups",
    "load_shop_database",
    "migrate_legacy_tables",
    "post_orders",
    "post_orders_restart",
    "products_bought_together",
    "read_csv",
    "rejection_reasons",
    "stream_post_orders",
}
WITH_SQL = [
    name
    for name, query in QUERIES.items()
    if name not in WITHOUT_SQL and query.__module__ != models.__name__
]


def assert_query_matches_its_sql(spark, name, location):
    query = QUERIES[name]
    sql = getattr(import_module(f"{query.__module__}_sql"), name.upper())
    assert_matches_sql(query(spark, location), sql, location)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, on_every_shop, name):
    on_every_shop(partial(assert_query_matches_its_sql, spark, name))


@pytest.mark.parametrize(
    "name",
    ["customer_order_history", "listing_category_summary", "stream_stock_alerts"],
)
def test_sliced_running_totals_match_reference_sql(spark, awkward, thin_slices, name):
    assert_query_matches_its_sql(spark, name, awkward)
