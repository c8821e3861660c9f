"""Test scalability on small inputs by checking query plans and partition skew."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, get_query_plan
from tillhouse import workspace
from tillhouse.learning.recommendations import generate_candidates
from tillhouse.operators import batches, constraints, customers, reports, sales
from tillhouse.operators.conform import conform_schema
from tillhouse.operators.ordering import sort_desc
from tillhouse.plans.directory import QUERIES
from tillhouse.schema import ORDERS
from tillhouse.session import settings
from tillhouse.sources.tables import read_incoming, read_shop

# Simulate large inputs by disabling automatic broadcast joins and lowering partition size thresholds to a few KB.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}
HOT_KEY_CASES = {
    "inner join": lambda orders_df, customers_df: reports.join_inner(
        orders_df, customers_df
    ),
    "left join": lambda orders_df, customers_df: reports.join_left(
        customers_df, orders_df
    ),
    "running totals": lambda orders_df, customers_df: customers.customer_order_history(
        orders_df
    ),
    "sort": lambda orders_df, customers_df: sort_desc(
        orders_df, "customer_id", "order_id"
    ),
    "shared values": lambda orders_df, customers_df: constraints.find_unique_conflicts(
        orders_df, ORDERS["customer_id"], customers_df
    ),
    "orphans": lambda orders_df, customers_df: constraints.orphans(
        orders_df, ORDERS["customer_id"], customers_df.filter("id > 4900")
    ),
    "best seller offered to all": lambda orders_df, customers_df: generate_candidates(
        orders_df.selectExpr(
            "order_id AS customer_id", "'shop' AS shelf", "0L AS purchases"
        ),
        customers_df.groupBy(
            F.lit("shop").alias("shelf"), F.col("id").alias("place")
        ).count(),
        n=1,
    ),
}


@pytest.mark.parametrize("case", HOT_KEY_CASES)
def test_hot_key_is_spread_across_partitions(spark, case):
    customers_df = spark.range(5_000).selectExpr(
        "id", "id AS customer_id", "'First' AS first_name", "'Last' AS last_name"
    )
    orders_df = spark.range(0, 150_000, 1, 16).selectExpr(
        "id AS order_id",
        "IF(id % 3 = 0, 0, pmod(xxhash64(id), 5000)) AS customer_id",
        "DATE '2024-08-15' AS order_date",
        "'Pending' AS status",
        "CAST(hash(id) AS decimal(12, 2)) AS total_amount",
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        result_df = workspace.checkpoint(HOT_KEY_CASES[case](orders_df, customers_df))
    partition_sizes = [
        size for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) > 140_000
        and max(partition_sizes) < sum(partition_sizes) / 8
    )


@pytest.mark.parametrize("buyers", [2_000, 8_000])
def test_candidate_partition_size_stays_bounded_as_customer_count_grows(
    spark, monkeypatch, buyers
):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 2_000)
    preferences_df = spark.range(buyers).selectExpr(
        "id AS customer_id", "'shop' AS shelf", "5L AS purchases"
    )
    rankings_df = spark.range(20).selectExpr("'shop' AS shelf", "id AS place")
    candidates_df = workspace.checkpoint(
        generate_candidates(preferences_df, rankings_df, n=5)
    )
    partition_sizes = [
        size
        for _, size in candidates_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10 * buyers and max(partition_sizes) < 3_000


@pytest.mark.parametrize("broadcast_rows", [0, 3, 10_000])
def test_top_ranked_candidates_appear_once_regardless_of_broadcast_threshold(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(
        "tillhouse.learning.recommendations.BROADCAST_ROWS", broadcast_rows
    )
    purchase_counts = [0, 1, 2, 998, 999, 2_100]
    preferences_df = make_df(
        spark,
        "customer_id bigint, shelf string, purchases bigint",
        [(k, "shop", k) for k in purchase_counts],
    )
    candidates_df = generate_candidates(
        preferences_df,
        spark.range(2_500).selectExpr("'shop' AS shelf", "id AS place"),
        n=2,
    )
    assert_same_rows(
        candidates_df.select("customer_id", "place"),
        [(k, rank) for k in purchase_counts for rank in range(k + 2)],
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("filter_equals", "EqualTo(status,Delivered)"),
        ("filter_category_price", "GreaterThan(unit_price,2000.00)"),
        ("filter_joined_in_state", "EqualTo(state,Maharashtra)"),
        ("filter_period_excluding", "LessThanOrEqual(order_date,2024-08-25)"),
        ("filter_on_date", "EqualTo(order_date,2024-08-15)"),
        ("filter_year_range", "GreaterThanOrEqual(join_date,2024-01-01)"),
        ("top_products_per_category", "EqualTo(status,Delivered)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample, name, pushed):
    assert pushed in "".join(
        re.findall("PushedFilters: .*", get_query_plan(QUERIES[name](spark, sample)))
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("join_three_way", "total_amount"),
        ("check_length", "unit_price"),
        ("check_predicates", "product_name"),
        ("check_primary_key", "email"),
        ("zero_price_count", "product_description"),
    ],
)
def test_unused_columns_are_pruned(spark, sample, name, unread):
    schemas = re.findall("ReadSchema: .*", get_query_plan(QUERIES[name](spark, sample)))
    assert schemas and unread not in "".join(schemas)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("parse_price", 0),
        ("fill_missing_values", 0),
        ("check_predicates", 0),
        ("clean_listings", 1),
        ("agg_having", 1),
    ],
)
def test_simple_queries_avoid_python_udfs_and_extra_shuffles(
    spark, sample, name, shuffles
):
    plan = get_query_plan(QUERIES[name](spark, sample), "simple")
    assert plan.count("Exchange") == shuffles and not re.search(
        "Python|Arrow|NestedLoop|Cartesian", plan
    )


def test_precheck_scans_each_table_at_most_twice(spark, sample):
    with settings(spark, CLUSTER_LIKE_CONF):
        plan = get_query_plan(QUERIES["precheck_transactions"](spark, sample), "simple")
    assert plan.count("FileScan") <= 8 and plan.count("Exchange") <= 15


def test_small_input_prunes_stored_keys_before_shuffle(spark, sample, monkeypatch):
    original_failed_claims = batches.failed_claims
    shuffle_inputs = []
    monkeypatch.setattr(
        batches,
        "failed_claims",
        lambda *args: shuffle_inputs.append(args[1]) or original_failed_claims(*args),
    )
    incoming_df = read_incoming(spark, sample, ORDERS).orderBy("row_id").limit(5)
    batches.find_rejections(
        {ORDERS: conform_schema(incoming_df, ORDERS)}, read_shop(spark, sample)
    )
    assert 0 < shuffle_inputs[
        0
    ].count() <= 10 and "Exchange hashpartitioning" not in get_query_plan(
        shuffle_inputs[0], "simple"
    )


def test_top_products_applies_window_group_limit_before_shuffle(spark, sample):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_query_plan(QUERIES["top_products_per_category"](spark, sample), "simple"),
    )


def test_monthly_revenue_shuffles_items_by_order_once_without_broadcast(spark, sample):
    with settings(spark, CLUSTER_LIKE_CONF):
        plan = get_query_plan(
            QUERIES["monthly_category_revenue"](spark, sample), "simple"
        )
    assert (
        plan.count("Exchange") == 6
        and plan.count("hashpartitioning(order_id") == 2
        and "Broadcast" not in plan
    )


def test_monthly_revenue_shuffle_puts_customer_id_before_low_cardinality_columns(
    spark, sample
):
    with settings(spark, CLUSTER_LIKE_CONF):
        plan = re.sub(
            r"#\d+L?",
            "",
            get_query_plan(QUERIES["monthly_category_revenue"](spark, sample)),
        )
    shuffle_inputs = "\n".join(re.findall(r"Exchange\nInput (.*)", plan))
    assert "[customer_id, order_month, category, spark_grouping_id" in shuffle_inputs


def test_skewed_order_is_preaggregated_before_shuffle(spark):
    products_df = spark.range(500).selectExpr(
        "id AS product_id", "string(id % 2) AS category"
    )
    items_df = spark.range(0, 60_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS order_id",
        "id % 500 AS product_id",
        "1 quantity",
        "2.5 unit_price",
        "0 discount_pct",
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        regular_df, skewed_df = map(
            workspace.checkpoint, sales._category_lines(items_df, products_df)
        )
    partition_sizes = [
        size for _, size in regular_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 40_000
        and max(partition_sizes) < sum(partition_sizes) / 8
    )
    assert_same_rows(skewed_df, [(0, category, 1, 10_000, 25_000) for category in "01"])


def make_stub_session(master, checkpoint_dir):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_cluster_uses_configured_checkpoint_dir():
    session, recorded_dirs = make_stub_session("yarn", "hdfs:///shared")
    assert (
        [workspace.get_checkpoint_dir(session)] == recorded_dirs == ["hdfs:///shared"]
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_stub_session("yarn", None)[0])
