"""DuckDB reference queries that define the expected results of ``plans.reports``."""

SCAN_TABLE = "SELECT * FROM shop_customers"

PROJECT_COLUMNS = "SELECT first_name, last_name, city FROM shop_customers"

DISTINCT_VALUES = "SELECT DISTINCT category FROM shop_products"

FILTER_EQUALS = "SELECT * FROM shop_orders WHERE status = 'Delivered'"

FILTER_CATEGORY_PRICE = (
    "SELECT * FROM shop_products WHERE category = 'Electronics' AND unit_price > 2000"
)

FILTER_JOINED_IN_STATE = "SELECT * FROM shop_customers WHERE state = 'Maharashtra' AND year(join_date) = 2024"

FILTER_PERIOD_EXCLUDING = """
SELECT * FROM shop_orders
WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25' AND status != 'Cancelled'
"""

FILTER_ON_DATE = "SELECT * FROM shop_orders WHERE order_date = DATE '2024-08-15'"

FILTER_YEAR_RANGE = "SELECT * FROM shop_customers WHERE year(join_date) = 2024"

TIERED_PRODUCTS = """
SELECT *, CASE WHEN unit_price < 1000 THEN 'Budget' WHEN unit_price <= 3000 THEN 'Mid-Range' ELSE 'Premium' END
    AS price_tier
FROM shop_products
"""

CASE_PRICE_TIER = (
    f"SELECT product_name, unit_price, price_tier FROM ({TIERED_PRODUCTS})"
)

JOIN_INNER = """
SELECT order_id, order_date, first_name, last_name, total_amount
FROM shop_orders JOIN shop_customers USING (customer_id)
"""

JOIN_LEFT = """
SELECT customer_id, first_name, last_name, order_id, order_date, total_amount
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
"""

JOIN_THREE_WAY = """
SELECT order_id, product_name, quantity, item.unit_price, discount_pct
FROM shop_order_items AS item JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
"""

AGG_COUNT = "SELECT count(*) AS total_orders FROM shop_orders"

AGG_FILTERED_SUM = f"SELECT sum(total_amount)::DECIMAL(22, 2) AS total_delivered_revenue FROM ({FILTER_EQUALS})"

# Compute the mean in millionths using integer division, because DuckDB divides decimals as doubles.
AVERAGE_PRICE = """
(sign(sum(unit_price)) * ((abs(sum(unit_price) * 2000000)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT * 0.000001)
    ::DECIMAL(14, 6) AS average_unit_price
"""

AGG_GROUP_AVG = f"SELECT category, {AVERAGE_PRICE} FROM shop_products GROUP BY category"

AGG_STATUS_REVENUE = """
SELECT status, count(*) AS order_count, sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM shop_orders GROUP BY ALL ORDER BY total_revenue DESC, status
"""

AGG_GROUP_MIN_MAX = """
SELECT category, max(unit_price) AS most_expensive_product, min(unit_price) AS cheapest_product
FROM shop_products GROUP BY ALL
"""

AGG_HAVING = f"SELECT * FROM ({AGG_GROUP_AVG}) WHERE average_unit_price > 2000"

AGG_CONDITIONAL = """
SELECT sum((status = 'Delivered')::INT)::BIGINT AS delivered, sum((status != 'Delivered')::INT)::BIGINT AS not_delivered
FROM shop_orders
"""

SORT_DESC = """
SELECT *, row_number() OVER (ORDER BY total_amount DESC, order_id) AS position FROM shop_orders ORDER BY position
"""

WRITE_CLUSTERED = """
SELECT 'orders' AS table_name, status AS outer_value, order_date::VARCHAR AS inner_value,
    count(*) AS row_count, min(order_id) AS min_id, max(order_id) AS max_id
FROM shop_orders GROUP BY status, order_date
UNION ALL
SELECT 'customers', state, city, count(*), min(customer_id), max(customer_id) FROM shop_customers GROUP BY state, city
"""

STANDING_REPORTS = {
    "scan_table": SCAN_TABLE,
    "project_columns": PROJECT_COLUMNS,
    "distinct_values": DISTINCT_VALUES,
    "primary_keys": """
        SELECT * FROM (
            VALUES ('customers', 'customer_id'), ('products', 'product_id'), ('orders', 'order_id'),
                ('order_items', 'item_id')
        ) AS keys (table_name, column_name)
    """,
    "filter_equals": FILTER_EQUALS,
    "filter_category_price": FILTER_CATEGORY_PRICE,
    "filter_joined_in_state": FILTER_JOINED_IN_STATE,
    "filter_period_excluding": FILTER_PERIOD_EXCLUDING,
    "filter_on_date": FILTER_ON_DATE,
    "filter_year_range": FILTER_YEAR_RANGE,
    "agg_count": AGG_COUNT,
    "agg_filtered_sum": AGG_FILTERED_SUM,
    "agg_group_avg": AGG_GROUP_AVG,
    "agg_status_revenue": AGG_STATUS_REVENUE,
    "agg_group_min_max": AGG_GROUP_MIN_MAX,
    "agg_having": AGG_HAVING,
    "join_inner": JOIN_INNER,
    "join_left": JOIN_LEFT,
    "join_three_way": JOIN_THREE_WAY,
    "case_price_tier": CASE_PRICE_TIER,
    "agg_conditional": AGG_CONDITIONAL,
}

RUN_SHOP_REPORTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({sql})"
    for name, sql in STANDING_REPORTS.items()
)


def _normalize_spelling(table: str, column: str, *canonical_values: str) -> str:
    """Build a CTE that lowercases ``column``, strips accents and maps any matches to ``canonical_values``."""
    normalized = f"lower(strip_accents({column}))"
    when_clauses = " ".join(
        f"WHEN '{value.lower()}' THEN '{value}'" for value in canonical_values
    )
    case_expr = f"CASE {normalized} {when_clauses} ELSE {normalized} END"
    return f"respelled_{table} AS (SELECT * REPLACE ({case_expr} AS {column}) FROM shop_{table})"


_NORMALIZED_TABLES = ", ".join(
    [
        _normalize_spelling("customers", "state", "Maharashtra"),
        _normalize_spelling("products", "category", "Electronics"),
        _normalize_spelling("orders", "status", "Delivered", "Cancelled"),
        "respelled_order_items AS (FROM shop_order_items)",
    ]
)
_DECIMALS = "list_value(*COLUMNS('^(zero|.*unit_price|total_amount|discount_pct|.*_revenue|.*_product)$'))"

RUN_SHOP_REPORTS_ANY_SPELLING = f"WITH {_NORMALIZED_TABLES}\n" + "\nUNION ALL\n".join(
    f"""
    SELECT '{name}' AS report, count(*) AS row_count,
        coalesce(sum(list_sum({_DECIMALS})), 0)::DECIMAL(38, 6) AS control_total
    FROM (SELECT *, 0.0 AS zero FROM ({sql.replace("shop_", "respelled_")}))"""
    for name, sql in STANDING_REPORTS.items()
)

_FIRST_CITY = "SELECT * FROM shop_customers WHERE city = (SELECT arg_min(city, customer_id) FROM shop_customers)"

LOOKUP_CLUSTERED = "\nUNION ALL BY NAME\n".join(
    f"SELECT '{name}' AS lookup, {columns} FROM ({sql})"
    for columns, lookups in {
        "order_id AS row_key, order_date AS row_date, status, total_amount": {
            "day": FILTER_ON_DATE,
            "period": FILTER_PERIOD_EXCLUDING,
            "status": FILTER_EQUALS,
        },
        "customer_id AS row_key, join_date AS row_date, state, city": {
            "state": FILTER_JOINED_IN_STATE,
            "city": _FIRST_CITY,
        },
    }.items()
    for name, sql in lookups.items()
)
