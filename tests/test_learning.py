"""Tests for model quality on held-out data and for behavior with little or no training data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, read_table_rows
from tillhouse.learning import (
    cancellations,
    demand,
    imputation,
    linkage,
    recommendations,
)
from tillhouse.operators.dedup import dedup_keep_first
from tillhouse.operators.sales import exclude_cancelled
from tillhouse.plans import models
from tillhouse.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.sources.tables import read_tables, read_listings

PREDICTIONS = {
    models.learn_missing_ratings: "predicted_rating BETWEEN 1 AND 5",
    models.learn_missing_categories: "predicted_category IS NOT NULL",
    models.predict_cancellations: "cancel_risk BETWEEN 0 AND 1",
    models.forecast_category_demand: "forecast_units BETWEEN 0 AND 1e30",
    models.segment_customers: "segment BETWEEN 0 AND 4",
    models.recommend_products: "score BETWEEN 0 AND 1",
    models.match_sheet_customers: "(candidates = 1) = (customer_id IS NOT NULL)",
    models.sales_by_state_and_source: "buyers_in_both <= least(sheet_buyers, shop_buyers)",
}


@pytest.mark.parametrize("query", PREDICTIONS, ids=lambda query: query.__name__)
def test_models_handle_edge_case_and_empty_tables(spark, awkward, empty, query):
    assert_same_rows(
        query(spark, awkward).selectExpr(PREDICTIONS[query]).distinct(), [(True,)]
    )
    assert query(spark, empty).collect() == []


def test_predicted_ratings_beat_median_baseline_on_held_out_listings(spark, sample):
    products = dedup_keep_first(read_listings(spark, sample))
    median = products.where("row_ord % 5 != 0").agg(F.median("rating")).first()[0]
    predictions = models.learn_missing_ratings(spark, sample).toPandas()
    held_out = predictions.dropna()

    assert (
        len(predictions) == products.where("row_ord % 5 = 0 OR rating IS NULL").count()
    )
    mae = (held_out.actual_rating - held_out.predicted_rating).abs().mean()
    assert mae <= 0.9 * (held_out.actual_rating - median).abs().mean()


def test_category_accuracy_on_held_out_listings(spark, sample):
    held_out = (
        models.learn_missing_categories(spark, sample)
        .toPandas()
        .dropna(subset="actual_category")
    )
    assert (held_out.row_ord % 5 == 0).all()
    assert (held_out.actual_category == held_out.predicted_category).mean() >= 0.75


def test_category_prediction_handles_high_cardinality_labels(spark):
    title_expr = "concat('new brand', pmod(hash(id), 40), ' style', id % 60, ' kind', id % 4020 DIV 60, ' pack') AS title"
    other_exprs = (
        "id AS row_ord",
        "9.0D AS initial_price",
        "string(id % 4020) AS category",
    )
    listings = spark.range(24_120).selectExpr(title_expr, *other_exprs)
    predictions = imputation.predict_categories(
        listings.where("row_ord % 7 != 0"), listings.where("row_ord % 7 = 0")
    )
    assert (
        predictions.selectExpr("avg(int(category = predicted_category))").first()[0]
        > 0.95
    )


def make_titles_df(spark, labeled_titles):
    rows = [
        (row_ord, title, None, category)
        for row_ord, (title, category) in enumerate(labeled_titles)
    ]
    return make_df(
        spark,
        "row_ord bigint, title string, initial_price double, category string",
        rows,
    )


def test_tokens_shared_by_many_categories_contribute_to_predictions(spark):
    shared_examples = [
        (token, f"{token} {i}") for token in ("red", "wool") for i in range(24)
    ]
    # "soft" scores 1/19 for "toys", but "red" and "wool" together outweigh it with 1/26 each for "scarves".
    soft_examples = [("soft", "toys")] * 2 + [("soft", f"soft {i}") for i in range(35)]
    train_df = make_titles_df(
        spark,
        [
            *shared_examples,
            *soft_examples,
            ("red", "scarves"),
            ("wool", "scarves"),
            *[("lamp", "lamps")] * 9,
        ],
    )
    expected = [
        ("red wool", "scarves"),
        ("soft red wool", "scarves"),
        ("soft", "toys"),
        ("red lamp", "lamps"),
    ]
    predictions = imputation.predict_categories(
        train_df, make_titles_df(spark, [(title, None) for title, _ in expected])
    )
    assert_same_rows(predictions.select("title", "predicted_category"), expected)


@pytest.mark.parametrize(
    ("query", "target", "other"),
    [
        (models.learn_missing_ratings, "rating", 1.0),
        (models.learn_missing_categories, "category", "other"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward, tmp_path, query, target, other
):
    modified_target = F.when(
        imputation.is_held_out() & F.col(target).isNotNull(), other
    ).otherwise(F.col(target))
    read_listings(spark, awkward).withColumn(target, modified_target).write.parquet(
        f"{tmp_path}/listings.parquet"
    )
    before_df, after_df = (
        query(spark, source).drop(f"actual_{target}")
        for source in (awkward, str(tmp_path))
    )
    assert_same_rows(after_df, before_df.collect())


def test_empty_training_set_yields_null_predictions(spark, awkward):
    listings = read_listings(spark, awkward)
    for predict in (imputation.predict_ratings, imputation.predict_categories):
        assert [row[-1] for row in predict(listings.limit(0), listings).collect()] == [
            None
        ] * listings.count()


def test_cancellation_risk_auc_and_calibration_on_held_out_orders(spark, sample):
    predictions = models.predict_cancellations(spark, sample).toPandas()
    num_positive = predictions.was_cancelled.sum()
    num_negative = (~predictions.was_cancelled).sum()
    auc = (
        predictions.cancel_risk.rank()[predictions.was_cancelled].mean()
        - (num_positive + 1) / 2
    ) / num_negative
    assert auc >= 0.65
    assert (
        abs(predictions.cancel_risk.mean() - predictions.was_cancelled.mean()) <= 0.02
    )


def test_scored_order_status_does_not_leak_into_cancellation_risk(spark, awkward):
    orders, customers = read_tables(spark, awkward, ORDERS, CUSTOMERS)
    modified_orders = orders.withColumn(
        "status", F.expr("IF(order_date >= '2024-10-01', 'Cancelled', status)")
    )
    before_df, after_df = (
        cancellations.predict_cancellations(df, customers).drop("was_cancelled")
        for df in (orders, modified_orders)
    )
    assert dict(before_df.collect()) == pytest.approx(dict(after_df.collect()))


@pytest.mark.parametrize(
    ("training", "risk"),
    [("false", 0.5), ("status != 'Cancelled'", 0), ("status = 'Cancelled'", 1)],
)
def test_empty_or_single_class_training_set_yields_constant_risk(
    spark, awkward, training, risk
):
    orders, customers = read_tables(spark, awkward, ORDERS, CUSTOMERS)
    predictions = cancellations.predict_cancellations(
        orders.where(f"order_date >= '2024-10-01' OR {training}"), customers
    )
    assert {row.cancel_risk for row in predictions.collect()} == {risk}


def test_forecast_beats_category_mean_baseline(spark, large_sample):
    orders, items, products = read_tables(
        spark, large_sample, ORDERS, ORDER_ITEMS, PRODUCTS
    )
    first_day, last_day = orders.agg(F.min("order_date"), F.max("order_date")).first()
    cutoff = last_day - timedelta(27)
    sales = items.join(exclude_cancelled(orders), "order_id").join(
        products, "product_id"
    )
    train_units = dict(
        sales.where(F.col("order_date") < cutoff)
        .groupBy("category")
        .sum("quantity")
        .collect()
    )
    forecast = models.forecast_category_demand(spark, large_sample).toPandas()

    assert len(forecast) == 28 * products.select("category").distinct().count()
    assert (
        forecast.actual_units.sum()
        == sales.where(F.col("order_date") >= cutoff).agg(F.sum("quantity")).first()[0]
    )
    baseline = forecast.category.map(train_units).fillna(0) / (cutoff - first_day).days
    total_abs_error = (forecast.actual_units - forecast.forecast_units).abs().sum()
    assert total_abs_error <= 0.8 * (forecast.actual_units - baseline).abs().sum()


def test_held_out_sales_do_not_leak_into_forecast(spark, awkward):
    orders, items, products = read_tables(spark, awkward, ORDERS, ORDER_ITEMS, PRODUCTS)
    modified_orders = orders.withColumn(
        "status", F.expr("IF(order_date >= '2024-12-05', 'Cancelled', status)")
    )
    before_df, after_df = (
        demand.forecast_category_demand(df, items, products).drop("actual_units")
        for df in (orders, modified_orders)
    )
    assert_same_rows(before_df, after_df.collect())


def test_segments_have_low_inertia_and_assign_buyers_to_nearest_centroid(spark, sample):
    buyers = models.segment_customers(spark, sample).toPandas()
    features = np.log1p(
        buyers[["recency_days", "order_count", "total_spent"]]
        .astype(float)
        .clip(lower=0)
        .to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(buyers.segment) == set(range(5))

    centroids = np.array(
        [features[buyers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(features)), buyers.segment].sum()
        <= 0.35 * (features**2).sum()
    )


def test_recommendations_match_brute_force_scoring(spark, awkward):
    orders = {row["order_id"]: row for row in read_table_rows(awkward, "shop_orders")}
    products = {
        row["product_id"]: row for row in read_table_rows(awkward, "shop_products")
    }
    purchases_by_customer = {row["customer_id"]: set() for row in orders.values()}
    for row in read_table_rows(awkward, "shop_order_items"):
        order = orders.get(row["order_id"])
        if order and order["status"] != "Cancelled" and row["product_id"] in products:
            purchases_by_customer[order["customer_id"]].add(row["product_id"])
    buyer_counts = Counter(
        product for purchased in purchases_by_customer.values() for product in purchased
    )
    category_counts = Counter(
        products[product]["category"] for product in buyer_counts.elements()
    )

    def score(purchased, product):
        category = products[product]["category"]
        category_affinity = Fraction(
            sum(products[other]["category"] == category for other in purchased),
            category_counts[category] or 1,
        )
        return float(
            buyer_counts[product]
            * (category_affinity + Fraction(5, buyer_counts.total()))
            / (len(purchased) + 5)
        )

    recs_by_customer = defaultdict(list)
    for row in (
        models.recommend_products(spark, awkward).orderBy("offer_rank").collect()
    ):
        recs_by_customer[row.customer_id].append(row)
    for customer, purchased in purchases_by_customer.items():
        scores = {
            key: score(purchased, key)
            for key, row in products.items()
            if row["stock_qty"] > 0 and key not in purchased
        }
        top_scores = pytest.approx(sorted(scores.values(), reverse=True)[:5])
        assert [row.score for row in recs_by_customer[customer]] == top_scores
        assert [
            scores[row.product_id] for row in recs_by_customer[customer]
        ] == top_scores


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(
    spark, large_sample
):
    orders, items, products = read_tables(
        spark, large_sample, ORDERS, ORDER_ITEMS, PRODUCTS
    )
    is_held_out = F.col("order_date") >= date(2024, 10, 1)
    held_out_purchases = items.join(orders.where(is_held_out), "order_id")

    def count_hits(**options):
        recs_df = recommendations.recommend_products(
            orders.where(~is_held_out), items, products, **options
        )
        return recs_df.join(
            held_out_purchases, ["customer_id", "product_id"], "left_semi"
        ).count()

    assert count_hits() > 1.05 * count_hits(prior_weight=1e9)


def test_linkage_matches_name_variants_to_customers(spark):
    # The customer names and cities are fictional.
    customers = [
        (1, "Zoé", "Marlin", "Alder"),
        (2, "Tomas", "Reed", "Alder"),
        (3, "Tomas", "Reed", "Birch"),
        (4, "Tara", "Reed", "Cedar"),
        (5, "Solo", "", "Alder"),
        (6, "", "", "Alder"),
    ]
    expected = [
        (" ZOE  marlin ", "Birch", 1, "exact", 1),
        ("Marlin, Zoé", None, 1, "reversed", 1),
        ("Z. Marlin", "Alder", 1, "initial", 1),
        ("Zoe Marln", "Alder", 1, "typo", 1),
        ("Zoe Marllin", "Alder", 1, "typo", 1),
        ("Zoe Malrin", "Alder", 1, "typo", 1),
        ("Zoe Merlin", "Alder", 1, "typo", 1),
        ("Zoe Merln", "Alder", None, None, 0),
        ("Tomas Reed", "BIRCH", 3, "exact", 1),
        ("Tomas Reed", "BIRCH", 3, "exact", 1),
        ("Tomas Reed", "Cedar", None, "exact", 2),
        ("T. Reed", "Cedar", 4, "initial", 1),
        ("T. Reed", "Elm", None, "initial", 3),
        ("Solo ", "Alder", 5, "exact", 1),
        (" ", "Alder", None, None, 0),
        (None, "Alder", None, None, 0),
    ]
    linked_df = linkage.match_sheet_customers(
        make_df(
            spark,
            "customer_name string, ship_to_city string",
            [row[:2] for row in expected],
        ),
        make_df(
            spark,
            "customer_id bigint, first_name string, last_name string, city string",
            customers,
        ),
    )
    assert_same_rows(linked_df, expected)


def test_linkage_match_rate_on_named_sheet_records(spark, sample):
    linked_pdf = (
        models.match_sheet_customers(spark, sample)
        .toPandas()
        .dropna(subset="customer_name")
    )
    assert not linked_pdf.duplicated(["file_id", "record_no"]).any()
    assert linked_pdf.customer_id.notna().mean() >= 0.97


def test_linkage_precision_and_recall_on_noisy_names(spark, sample):
    (customers,) = read_tables(spark, sample, CUSTOMERS)
    # Add synthetic noise: reversed name order, a first initial, a deleted letter or extra whitespace.
    noisy_name_expr = """elt(int(customer_id % 4) + 1,
        last_name || ', ' || first_name, left(first_name, 1) || '. ' || last_name,
        first_name || ' ' || overlay(last_name, '', 2, 1), upper(' ' || first_name || '  ' || last_name))"""
    sheet = customers.selectExpr(
        "customer_id AS truth",
        f"{noisy_name_expr} AS customer_name",
        "city AS ship_to_city",
    )
    linked_pdf = linkage.match_sheet_customers(sheet, customers).toPandas()
    num_correct = (linked_pdf.customer_id == linked_pdf.truth).sum()
    assert (
        num_correct >= 0.99 * linked_pdf.customer_id.count()
        and num_correct >= 0.85 * len(linked_pdf)
    )


def test_sales_by_state_includes_both_sources_and_unmatched_rows(spark):
    linked_df = make_df(
        spark,
        "customer_id bigint, net_amount double",
        [(1, 5.0), (1, -2.0), (2, None), (None, 7.0), (None, 1.0)],
    )
    orders = [
        (1, "Delivered", Decimal(10)),
        (2, "Cancelled", Decimal(20)),
        (3, "Pending", Decimal(30)),
        (9, "Shipped", Decimal(40)),
    ]
    report = linkage.sales_by_state_and_source(
        linked_df,
        make_df(
            spark,
            "customer_id bigint, status string, total_amount decimal(12,2)",
            orders,
        ),
        make_df(
            spark,
            "customer_id bigint, state string",
            [(1, "North"), (2, "North"), (3, "South"), (4, "West")],
        ),
    )
    assert_same_rows(
        report,
        [("North", 2, 1, 1, 3, 10), ("South", 0, 1, 0, 0, 30), (None, 0, 1, 0, 8, 40)],
    )
