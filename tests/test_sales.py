from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, make_df
from tillhouse.operators import sales
from tillhouse.schema import ORDER_ITEMS, ORDERS

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


@pytest.mark.parametrize("huge_above", [0, 2, 10_000])
def test_monthly_revenue_with_null_and_duplicate_keys_is_independent_of_skew_threshold(
    spark, monkeypatch, huge_above
):
    monkeypatch.setattr(sales, "HUGE_ORDER_ITEMS", huge_above)
    # These synthetic rows deliberately violate the table constraints.
    products = [(1, "Home"), (2, "Home"), (3, None), (4, ""), (4, ""), (None, "Home")]
    orders = [
        (1, 7, MAY, "Shipped"),
        (2, 7, date(2024, 5, 31), "cancelled"),
        (3, None, MAY, "Pending"),
        (4, 8, JUNE, "Pending"),
        (4, 8, JUNE, "Pending"),
        (5, 8, None, "Pending"),
        (6, 9, MAY, "Cancelled"),
        (7, 9, MAY, None),
        (None, 9, MAY, "Pending"),
    ]
    products_by_order = {
        1: [1, 1, 2, 3, 3, 4, 99, None],
        **{order: [1] for order in (2, 3, 4, 6, 7, 99, None)},
    }
    items = [
        (1, order, product, 1, Decimal("0.01"), Decimal(50))
        for order in products_by_order
        for product in products_by_order[order]
    ]
    items += [(1, 5, 1, None, None, None), (1, 2, 3, 2, Decimal(3), None)]
    revenue_df = sales.monthly_category_revenue(
        make_df(spark, ORDERS.schema, [(*order, None) for order in orders]),
        make_df(spark, ORDER_ITEMS.schema, items),
        make_df(spark, "product_id bigint, category string", products),
    )
    assert_same_rows(
        revenue_df,
        [
            (MAY, "Home", 3, 2, 5, Decimal("0.03")),
            (MAY, None, 2, 1, 4, Decimal("6.01")),
            (MAY, "", 1, 1, 2, Decimal("0.01")),
            (JUNE, "Home", 2, 1, 2, Decimal("0.01")),
            (None, "Home", 1, 1, None, 0),
        ],
    )
