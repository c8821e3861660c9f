"""Test every report and analysis against hand-computed results on a small synthetic dataset."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, csv_text, write_shop_tables
from tillhouse.plans.directory import QUERIES
from tillhouse.schema import LISTING_COLUMNS, SHEET_TYPES

AUGUST, SEPTEMBER, OCTOBER = (date(2024, month, 1) for month in (8, 9, 10))
AUG_10 = date(2024, 8, 10)
AUG_15 = date(2024, 8, 15)
AUG_26 = date(2024, 8, 26)
OCT_5 = date(2024, 10, 5)

IRA, JAY, KAI = CUSTOMERS = [
    (
        1,
        "Ira",
        "One",
        "ira@post.example",
        "Pune",
        "Maharashtra",
        date(2024, 8, 12),
        True,
    ),
    (
        2,
        "Jay",
        "Two",
        "jay@post.example",
        "Pune",
        "Maharashtra",
        date(2023, 12, 31),
        False,
    ),
    (3, "Kai", "Three", "kai@post.example", "Panaji", "Goa", date(2024, 12, 31), None),
]
CABLE, RADIO, SCREEN, VASE = PRODUCTS = [
    (10, "Cable", "Electronics", "A", Decimal(1000), 6),
    (11, "Radio", "Electronics", "A", Decimal(2000), 0),
    (12, "Screen", "Electronics", "B", Decimal(3003), 2),
    (13, "Vase", "électronics", "C", Decimal(999), 5),
]
FIRST, SECOND, THIRD, FOURTH = ORDERS = [
    (100, 1, AUG_10, "Delivered", Decimal(2800)),
    (101, 2, AUG_15, "Cancelled", Decimal(500)),
    (102, 1, AUG_26, "Delivered", Decimal(70)),
    (103, 2, OCT_5, "Shipped", Decimal(2000)),
]
ITEMS = [
    (1, 100, 10, 2, Decimal(500), Decimal(20)),
    (2, 100, 11, 1, Decimal(2000), None),
    (3, 101, 13, 1, Decimal(500), Decimal(50)),
    (4, 103, 10, 3, Decimal(900), Decimal(0)),
    (5, 999, 12, 1, Decimal(3003), None),
]
LISTINGS = [
    (0, 1, "Lamp", 5.0, None, "Ann", None, 10.0, "₹1,000", "home"),
    (2, 1, "Lamp v2", 5.0, 8, "Ann", "bright", 10.0, "₹800", "home"),
    (5, 2, " LAMP V2", None, 4, "ann", "", None, "ask", "home"),
    (6, 3, "Mat", 2.0, 6, None, "", 40.0, "200", "home"),
]
LATER_LISTINGS = [
    (1, "Lamp", 5, "", "Ann", "", 10, "1000.00", "home"),
    (3, "Rug", 2, 6, "", "", 40, "150", "home"),
    (4,),
]
SHEET = [
    (1, "A", "31/02/2024", "", "Pune", "Cable", 1, "1.005"),
    (2, "A", "05/03/2024", "Ira", "Goa", "Radio", 1, "-0.125"),
    (2, "B", "2024-03-06", "Jay", "Goa", "Radio", 1, "9"),
    (3, "", "2024-03-07", "Jay", "Goa", "Radio", 1, "9"),
    (3, "C", "2024-03-08", "Kai", "NA", "Vase", 1, "free"),
]
EXPECTED_RESULTS = {
    "scan_table": CUSTOMERS,
    "project_columns": [
        ("Ira", "One", "Pune"),
        ("Jay", "Two", "Pune"),
        ("Kai", "Three", "Panaji"),
    ],
    "distinct_values": [("Electronics",), ("électronics",)],
    "filter_equals": [FIRST, THIRD],
    "filter_category_price": [SCREEN],
    "filter_joined_in_state": [IRA],
    "filter_period_excluding": [FIRST],
    "filter_on_date": [SECOND],
    "filter_year_range": [IRA, KAI],
    "case_price_tier": [
        ("Cable", 1000, "Mid-Range"),
        ("Radio", 2000, "Mid-Range"),
        ("Screen", 3003, "Premium"),
        ("Vase", 999, "Budget"),
    ],
    "join_inner": [
        (100, AUG_10, "Ira", "One", 2800),
        (101, AUG_15, "Jay", "Two", 500),
        (102, AUG_26, "Ira", "One", 70),
        (103, OCT_5, "Jay", "Two", 2000),
    ],
    "join_left": [
        (1, "Ira", "One", 100, AUG_10, 2800),
        (1, "Ira", "One", 102, AUG_26, 70),
        (2, "Jay", "Two", 101, AUG_15, 500),
        (2, "Jay", "Two", 103, OCT_5, 2000),
        (3, "Kai", "Three", None, None, None),
    ],
    "join_three_way": [
        (100, "Cable", 2, 500, 20),
        (100, "Radio", 1, 2000, None),
        (101, "Vase", 1, 500, 50),
        (103, "Cable", 3, 900, 0),
    ],
    "agg_count": [(4,)],
    "agg_filtered_sum": [(2870,)],
    "agg_group_avg": [("Electronics", 2001), ("électronics", 999)],
    "agg_status_revenue": [
        ("Delivered", 2, 2870),
        ("Shipped", 1, 2000),
        ("Cancelled", 1, 500),
    ],
    "agg_group_min_max": [("Electronics", 3003, 1000), ("électronics", 999, 999)],
    "agg_having": [("Electronics", 2001)],
    "agg_conditional": [(2, 2)],
    "sort_desc": [(*FIRST, 1), (*FOURTH, 2), (*SECOND, 3), (*THIRD, 4)],
    "reconcile_order_totals": [
        (100, 2800, 2, 3000, 2800, 0, "matches_net"),
        (101, 500, 1, 500, 250, 250, "matches_gross"),
        (102, 70, 0, 0, 0, 70, "no_items"),
        (103, 2000, 1, 2700, 2700, -700, "mismatch"),
    ],
    "monthly_category_revenue": [
        (AUGUST, "Electronics", 1, 1, 3, 2800),
        (OCTOBER, "Electronics", 1, 1, 3, 2700),
    ],
    "monthly_order_funnel": [
        (AUGUST, 3, 0, 0, 2, 1, 2870, None, 2870),
        (SEPTEMBER, 0, 0, 0, 0, 0, 0, -2870, 2870),
        (OCTOBER, 1, 0, 1, 0, 0, 0, 0, 2870),
    ],
    "customer_demographics": [
        ("city", "Maharashtra", "Pune", 2, 1, 2, 2870),
        ("city", "Goa", "Panaji", 1, 0, 0, 0),
        ("state", "Maharashtra", None, 2, 1, 2, 2870),
        ("state", "Goa", None, 1, 0, 0, 0),
        ("all", None, None, 3, 1, 2, 2870),
    ],
    "customer_order_history": [
        (100, 1, AUG_10, 1, None, 2800),
        (102, 1, AUG_26, 2, 16, 2870),
        (103, 2, OCT_5, 1, None, 2000),
    ],
    "join_cohort_activity": [
        (AUGUST, 0, 1, 1, 70),
        (date(2023, 12, 1), 10, 1, 1, 2000),
    ],
    "inventory_status": [
        (10, 6, 6000, 3, OCT_5, 60),
        (11, 0, 0, 0, AUG_10, None),
        (12, 2, 6006, 0, None, None),
        (13, 5, 4995, 0, None, None),
    ],
    "top_products_per_category": [
        ("Electronics", 1, 11, "Radio", 1, 2000),
        ("Electronics", 2, 10, "Cable", 2, 800),
    ],
    "price_tier_sales": [
        ("Mid-Range", True, 2, 3, 3000, 200),
        ("Mid-Range", False, 1, 3, 2700, 0),
    ],
    "category_prices_any_spelling": [("Electronics", 2, 4, 1750.5, 12, 13)],
    "agg_median": [(5, 3)],
    "duplicate_count": [(1,)],
    "zero_price_count": [(1, 0, 1, 0)],
    "listing_category_summary": [("home", 3, 3, 2, 4, 600)],
    "duplicate_listing_conflicts": [(1, 2, 0, 2, 800, 1000, 2)],
    "listing_duplicate_groups": [(0, 0, 3), (2, 0, 3), (5, 0, 3), (6, 6, 1)],
    "diff_listing_collections": [
        (1, "unchanged", None, 1000, 1000),
        (2, "gone", None, 0, None),
        (3, "changed", "title,final_price", 200, 150),
        (4, "new", None, None, 0),
    ],
    "cleaning_impact": [
        ("raw", "rating", 3, 4, 3**0.5, 2, 3.5, 5, 5, 5),
        ("raw", "ratings_count", 3, 6, 2, 4, 5, 6, 7, 8),
        ("raw", "initial_price", 3, 20, 300**0.5, 10, 10, 10, 25, 40),
        ("raw", "price", 4, 500, (680_000 / 3) ** 0.5, 0, 150, 500, 850, 1000),
        ("cleaned", "rating", 3, 4, 3**0.5, 2, 3.5, 5, 5, 5),
        ("cleaned", "ratings_count", 3, 10 / 3, (28 / 3) ** 0.5, 0, 2, 4, 5, 6),
        ("cleaned", "initial_price", 2, 25, 450**0.5, 10, 17.5, 25, 32.5, 40),
        ("cleaned", "price", 3, 400, 280_000**0.5, 0, 100, 200, 600, 1000),
    ],
    "normalize_sales_sheet": [
        ("A", date(2024, 3, 5), "Ira", "Pune", 2, 0, Decimal("1.01"), Decimal("-0.13")),
        ("C", date(2024, 3, 8), "Kai", None, 1, 1, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_shop_tables(
        tmp_path_factory.mktemp("worked"),
        shop_customers=CUSTOMERS,
        shop_products=PRODUCTS,
        shop_orders=ORDERS,
        shop_order_items=ITEMS,
        listings=LISTINGS,
        listing_files=[(1, "later.csv", csv_text(LISTING_COLUMNS, LATER_LISTINGS))],
        sheet_files=[(1, "sheet.csv", csv_text(list(SHEET_TYPES), SHEET))],
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, shop, name):
    assert_same_rows(QUERIES[name](spark, shop), EXPECTED_RESULTS[name])


def test_filter_high_rated_logs_row_count(spark, shop, capsys, caplog):
    assert_same_rows(
        QUERIES["filter_high_rated"](spark, shop).select("row_ord"), [(0,), (2,), (5,)]
    )
    assert "3 listings are rated 4.0 or more." in capsys.readouterr().err + caplog.text
