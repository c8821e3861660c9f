"""Write the shop's standard reports and the clustered table layouts that speed up their filters."""

from __future__ import annotations

from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import reports
from tillhouse.operators.frames import single_row_df, union_all
from tillhouse.reporting import report
from tillhouse.schema import (
    CUSTOMERS,
    DELIVERED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
    ShopTables,
)
from tillhouse.sources.clustered import (
    CUSTOMERS_BY_STATE,
    LAYOUTS,
    ORDERS_BY_STATUS,
    Layout,
    measure_scan,
    read_clustered,
    write_clustered,
)
from tillhouse.sources.folders import require_source_outside_output
from tillhouse.sources.tables import read_shop, read_stored, write_tables
from tillhouse.workspace import run_concurrently


def run_shop_reports(
    spark: SparkSession, source: str, output: str, any_spelling: bool = False
) -> DataFrame:
    """Write each standard report to its own folder. With ``any_spelling``, comparisons ignore case and accents.

    Returns each written report's ``row_count`` and ``control_total``, the sum of all its decimal columns.
    """
    require_source_outside_output(spark, source, output)
    written = write_tables(
        build_shop_reports(read_shop(spark, source), any_spelling), output
    )

    def select_metrics(name: str, df: DataFrame) -> DataFrame:
        amounts = [
            f"coalesce({column}, 0)"
            for column, dtype in df.dtypes
            if dtype.startswith("decimal")
        ]
        return df.selectExpr(
            f"'{name}' AS report",
            "1 AS rows",
            f"{' + '.join([*amounts, '0.000000'])} AS amount",
        )

    # Add a row of zeros per report so that empty reports still appear in the result.
    zeros = (
        single_row_df(spark)
        .select(F.explode(F.lit(list(written))).alias("report"))
        .selectExpr("*", "0 rows", "0 amount")
    )
    by_report = union_all([zeros, *starmap(select_metrics, written.items())]).groupBy(
        "report"
    )
    control_total = F.sum("amount").cast("decimal(38,6)").alias("control_total")
    return by_report.agg(F.sum("rows").alias("row_count"), control_total)


def run_sql(
    spark: SparkSession, source: str, statement: str, any_spelling: bool = False
) -> DataFrame:
    """Run a SQL query over the views ``customers``, ``products``, ``orders`` and ``order_items``.

    With ``any_spelling``, string comparisons ignore case and accents.
    """
    for table, df in read_shop(spark, source).items():
        (
            reports.with_insensitive_collation(df) if any_spelling else df
        ).createOrReplaceTempView(table.name)
    return spark.sql(statement)


def build_shop_reports(
    shop: ShopTables, any_spelling: bool = False
) -> dict[str, DataFrame]:
    """Return the standard reports, keyed by name."""
    customers = shop[CUSTOMERS]
    products = shop[PRODUCTS]
    orders = shop[ORDERS]
    items = shop[ORDER_ITEMS]
    return {
        "scan_table": customers,
        "project_columns": reports.project_columns(customers),
        "distinct_values": reports.distinct_values(products, any_spelling=any_spelling),
        "primary_keys": primary_keys(customers.sparkSession),
        "filter_equals": reports.filter_equals(orders, any_spelling=any_spelling),
        "filter_category_price": reports.filter_category_price(
            products, any_spelling=any_spelling
        ),
        "filter_joined_in_state": reports.filter_joined_in_state(
            customers, any_spelling=any_spelling
        ),
        "filter_period_excluding": reports.filter_period_excluding(
            orders, any_spelling=any_spelling
        ),
        "filter_on_date": reports.filter_on_date(orders),
        "filter_year_range": reports.filter_year_range(customers),
        "agg_count": reports.agg_count(orders),
        "agg_filtered_sum": reports.agg_filtered_sum(orders, any_spelling=any_spelling),
        "agg_group_avg": reports.agg_group_avg(products, any_spelling=any_spelling),
        "agg_status_revenue": reports.agg_status_revenue(
            orders, any_spelling=any_spelling
        ),
        "agg_group_min_max": reports.agg_group_min_max(
            products, any_spelling=any_spelling
        ),
        "agg_having": reports.agg_having(products, any_spelling=any_spelling),
        "join_inner": reports.join_inner(orders, customers),
        "join_left": reports.join_left(customers, orders),
        "join_three_way": reports.join_three_way(orders, items, products),
        "case_price_tier": reports.case_price_tier(products),
        "agg_conditional": reports.agg_conditional(orders, any_spelling=any_spelling),
    }


def primary_keys(spark: SparkSession) -> DataFrame:
    """Return each table's name and declared primary key column."""
    keys = F.create_map(
        *(F.lit(name) for table in TABLES for name in (table.name, table.key.name))
    )
    return single_row_df(spark).select(
        F.explode(keys).alias("table_name", "column_name")
    )


def cluster_tables(
    spark: SparkSession, source: str, output: str
) -> dict[Layout, DataFrame]:
    """Write orders clustered by status and date and customers by state and city, then read both tables back."""
    require_source_outside_output(spark, source, output)

    def cluster_table(layout: Layout) -> DataFrame:
        path = f"{output}/{layout.table.name}"
        write_clustered(read_stored(spark, source, layout.table), path, layout)
        return read_clustered(spark, path, layout)

    return dict(
        zip(
            LAYOUTS,
            run_concurrently(
                spark, [partial(cluster_table, layout) for layout in LAYOUTS]
            ),
        )
    )


def lookup_clustered(
    spark: SparkSession,
    source: str,
    status: str = DELIVERED,
    state: str = "Maharashtra",
) -> DataFrame:
    """Run the day, period, status, state and city lookups against the tables written by ``cluster_tables``.

    The city is that of the customer with the lowest ID. Reports how many rows each lookup read and skipped.
    """
    read_orders, read_customers = (
        partial(read_clustered, spark, f"{source}/{layout.table.name}", layout)
        for layout in LAYOUTS
    )
    city, customer_count = (
        read_customers().agg(F.min_by("city", "customer_id"), F.count("*")).first()
    )
    row_counts = {
        ORDERS_BY_STATUS: read_orders().count(),
        CUSTOMERS_BY_STATE: customer_count,
    }
    columns = {
        ORDERS_BY_STATUS: [
            "order_id AS row_key",
            "order_date AS row_date",
            "status",
            "total_amount",
        ],
        CUSTOMERS_BY_STATE: [
            "customer_id AS row_key",
            "join_date AS row_date",
            "state",
            "city",
        ],
    }

    def run_lookup(name: str, layout: Layout, df: DataFrame) -> DataFrame:
        result, rows_read = measure_scan(
            df.selectExpr(f"'{name}' AS lookup", *columns[layout])
        )
        report(
            f"The {name} lookup read {rows_read} of {row_counts[layout]} rows and skipped {row_counts[layout] - rows_read}."
        )
        return result

    lookups = [
        partial(
            run_lookup, "day", ORDERS_BY_STATUS, reports.filter_on_date(read_orders())
        ),
        partial(
            run_lookup,
            "period",
            ORDERS_BY_STATUS,
            reports.filter_period_excluding(read_orders()),
        ),
        partial(run_lookup, "status", ORDERS_BY_STATUS, read_orders(status)),
        partial(
            run_lookup,
            "state",
            CUSTOMERS_BY_STATE,
            reports.filter_year_range(read_customers(state)),
        ),
        partial(
            run_lookup,
            "city",
            CUSTOMERS_BY_STATE,
            read_customers().filter(F.col("city") == city),
        ),
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        run_concurrently(spark, lookups),
    )
