"""Test duplicate groups and frequent itemsets against brute force, and sketches against their error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import assert_same_rows, make_df, read_table_rows
from tillhouse.operators.baskets import products_bought_together
from tillhouse.operators.listings import listing_duplicate_groups
from tillhouse.plans import analytics, listings
from tillhouse.schema import LISTING_COLUMNS


def find_groups_by_flood_fill(rows):
    def get_match_keys(row):
        name_key = tuple(
            (row[column] or "").strip(" ").lower()
            for column in ("title", "seller_name")
        )
        return [
            key
            for key in (row["product_id"], name_key if all(name_key) else None)
            if key is not None
        ]

    rows_by_key = defaultdict(list)
    for row in rows:
        for key in get_match_keys(row):
            rows_by_key[key].append(row)
    group_by_row = {}
    for root in sorted(rows, key=lambda row: row["row_ord"]):
        stack = [root]
        while stack:
            row = stack.pop()
            group_by_row.setdefault(row["row_ord"], root["row_ord"])
            stack += [
                neighbor
                for key in get_match_keys(row)
                for neighbor in rows_by_key.pop(key, [])
            ]
    group_sizes = Counter(group_by_row.values())
    return [(row, group, group_sizes[group]) for row, group in group_by_row.items()]


def find_itemsets_by_intersection(pairs):
    orders_by_product = defaultdict(set)
    for order, product in pairs:
        orders_by_product[product].add(order)
    min_support = max(5, math.ceil(len({order for order, _ in pairs}) / 2000))

    def extend_itemset(prefix, candidates):
        candidates = [
            (product, orders)
            for product, orders in candidates
            if len(orders) >= min_support
        ]
        for index, (product, orders) in enumerate(candidates):
            if prefix:
                yield ",".join(map(str, [*prefix, product])), len(prefix) + 1, len(
                    orders
                )
            yield from extend_itemset(
                [*prefix, product],
                [
                    (other, orders & other_orders)
                    for other, other_orders in candidates[index + 1 :]
                ],
            )

    return list(extend_itemset([], sorted(orders_by_product.items())))


def test_duplicate_groups_match_flood_fill(spark, on_every_shop):
    def check(location):
        assert_same_rows(
            listings.listing_duplicate_groups(spark, location),
            find_groups_by_flood_fill(read_table_rows(location, "listings")),
        )

    on_every_shop(check)


def test_graph_contraction_handles_long_chains_and_large_stars(spark):
    rng = random.Random(2)
    ids = rng.sample(range(10_000), 400)
    chains = [
        (ids[index + offset], f"name {index}")
        for index in range(299)
        for offset in (0, 1)
        if index != 200
    ]
    star = [(product, "common") for product in ids[300:]]
    rows = [
        (position, *edge, "seller")
        for position, edge in enumerate(rng.sample(chains + star, len(chains + star)))
    ]
    listings_df = make_df(
        spark,
        "row_ord bigint, product_id bigint, title string, seller_name string",
        rows,
    )

    expected = find_groups_by_flood_fill(listings_df.collect())
    assert len({group for _, group, _ in expected}) == 3
    assert_same_rows(listing_duplicate_groups(listings_df), expected)


def test_frequent_itemsets_match_set_intersection(spark, on_every_shop):
    def check(location):
        pairs = [
            (row["order_id"], row["product_id"])
            for row in read_table_rows(location, "shop_order_items")
        ]
        assert_same_rows(
            analytics.products_bought_together(spark, location),
            find_itemsets_by_intersection(pairs),
        )

    on_every_shop(check)


def test_very_large_basket_counts_toward_support(spark):
    pairs = [(0, product) for product in range(3000)]
    pairs += [
        (1 + 10 * (product // 3) + offset, product)
        for product in range(3000)
        for offset in range(4 + product % 2)
    ]
    itemsets_df = products_bought_together(
        make_df(spark, "order_id bigint, product_id bigint", pairs + pairs[:10])
    )
    assert_same_rows(itemsets_df, find_itemsets_by_intersection(pairs))


def test_support_counts_are_exact_across_itemset_sizes(spark):
    rng = random.Random(4)
    pairs = [
        (order, 2**60 + int(rng.expovariate(0.25)))
        for order in range(3000)
        for _ in range(rng.randrange(1, 7))
    ]
    items_df = make_df(spark, "order_id bigint, product_id bigint", pairs)
    expected = [
        itemset for itemset in find_itemsets_by_intersection(pairs) if itemset[2] >= 80
    ]
    assert len(expected) > 30
    assert_same_rows(products_bought_together(items_df, min_baskets=80), expected)


def test_large_bundle_just_below_min_support_avoids_combinatorial_explosion(spark):
    single_item_orders_df = spark.range(120_000).selectExpr(
        "id AS order_id", "id % 500 AS product_id"
    )
    bundles_df = spark.range(58).selectExpr("-1 - id", "explode(sequence(0L, 29L))")
    assert products_bought_together(single_item_orders_df.union(bundles_df)).isEmpty()


def test_approx_quantiles_are_observed_values_within_rank_error(spark, on_every_shop):
    def check(location):
        amounts = defaultdict(list)
        for row in sorted(
            read_table_rows(location, "shop_orders"),
            key=lambda row: row["total_amount"],
        ):
            amounts[row["status"]].append(row["total_amount"])
        quantiles = analytics.approx_order_quantiles(spark, location).collect()

        expected_keys = [
            (status, percentile)
            for status in sorted(amounts)
            for percentile in (25, 50, 75, 90, 99)
        ]
        assert sorted(row[:2] for row in quantiles) == expected_keys
        for status, percentile, count, amount in quantiles:
            assert count == len(amounts[status]) and amount in amounts[status]
            assert (
                bisect_left(amounts[status], amount)
                <= (percentile / 100 + 0.001) * count + 1
            )
            assert (
                bisect_right(amounts[status], amount)
                >= (percentile / 100 - 0.001) * count - 1
            )

    on_every_shop(check)


@pytest.mark.parametrize("shop", ["large_sample", "awkward", "empty"])
def test_approx_best_sellers_include_all_heavy_hitters_within_error_bounds(
    spark, request, shop
):
    location = request.getfixturevalue(shop)
    counts = Counter(
        row["product_id"] for row in read_table_rows(location, "shop_order_items")
    )
    best_sellers = analytics.approx_best_sellers(spark, location).collect()
    total = counts.total()

    heavy_hitters = {
        product for product, count in counts.items() if count >= 0.005 * total
    }
    assert heavy_hitters <= {row.product_id for row in best_sellers}
    for product, estimate, total_items in best_sellers:
        assert total_items == total and counts[product] >= 0.004 * total
        assert abs(estimate - counts[product]) <= 0.001 * total


def test_distinct_estimates_are_within_five_percent(spark, on_every_shop):
    def check(location):
        rows = read_table_rows(location, "listings")
        profile = listings.approx_distinct_profile(spark, location).collect()
        assert [row.column_name for row in profile] == LISTING_COLUMNS
        for name, present_count, estimate in profile:
            values = [row[name] for row in rows if row[name] is not None]
            non_missing = [
                value
                for value in values
                if not (isinstance(value, float) and math.isnan(value))
            ]
            assert estimate <= present_count == len(non_missing) and bool(
                estimate
            ) == bool(non_missing)
            assert estimate == pytest.approx(len(set(non_missing)), rel=0.05, abs=2)

    on_every_shop(check)
