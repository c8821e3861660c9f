"""DuckDB reference queries for the exact results of ``plans.analytics``."""

from tillhouse.plans.reports_sql import AVERAGE_PRICE, TIERED_PRODUCTS

_VALUED_ITEMS = """(
    SELECT order_id, product_id, quantity, quantity * unit_price::DECIMAL(24, 2) AS gross,
        gross * coalesce(discount_pct, 0) * 0.01 AS discount, gross - discount AS net
    FROM shop_order_items
)"""

RECONCILE_ORDER_TOTALS = f"""
SELECT *, (total_amount - net_amount)::DECIMAL(28, 2) AS difference,
    CASE WHEN item_count = 0 THEN 'no_items' WHEN total_amount = net_amount THEN 'matches_net'
        WHEN total_amount = gross_amount THEN 'matches_gross' ELSE 'mismatch' END AS verdict
FROM (
    SELECT order_id, total_amount, count(quantity) AS item_count,
        coalesce(sum(gross), 0)::DECIMAL(28, 2) AS gross_amount,
        round(coalesce(sum(net), 0), 2)::DECIMAL(28, 2) AS net_amount
    FROM shop_orders LEFT JOIN {_VALUED_ITEMS} USING (order_id) GROUP BY ALL
)
"""

MONTHLY_CATEGORY_REVENUE = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month, category, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS buyer_count, sum(quantity)::BIGINT AS units,
    round(sum(net), 2)::DECIMAL(28, 2) AS net_revenue
FROM {_VALUED_ITEMS} JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
WHERE status != 'Cancelled' GROUP BY ALL
"""

MONTHLY_ORDER_FUNNEL = """
WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH))::DATE
        AS order_month
    FROM shop_orders
), months AS (
    SELECT order_month, count(order_id) AS order_count,
        count(*) FILTER (status = 'Pending') AS pending, count(*) FILTER (status = 'Shipped') AS shipped,
        count(*) FILTER (status = 'Delivered') AS delivered, count(*) FILTER (status = 'Cancelled') AS cancelled,
        coalesce(sum(total_amount) FILTER (status = 'Delivered'), 0)::DECIMAL(22, 2) AS delivered_revenue
    FROM calendar LEFT JOIN shop_orders ON date_trunc('month', order_date) = order_month GROUP BY ALL
)
SELECT *, (delivered_revenue - lag(delivered_revenue) OVER by_month)::DECIMAL(22, 2) AS revenue_change,
    (sum(delivered_revenue) OVER by_month)::DECIMAL(22, 2) AS revenue_to_date
FROM months WINDOW by_month AS (ORDER BY order_month)
"""

INVENTORY_STATUS = """
WITH sold AS (
    SELECT product_id, max(order_date) AS last_sold,
        sum(quantity) FILTER (order_date > (SELECT max(order_date) - 30 FROM shop_orders)) AS recent
    FROM shop_order_items JOIN shop_orders USING (order_id) WHERE status != 'Cancelled' GROUP BY product_id
)
SELECT product_id, stock_qty, (stock_qty * unit_price::DECIMAL(22, 2))::DECIMAL(22, 2) AS stock_value,
    coalesce(recent, 0)::BIGINT AS recent_units, last_sold, stock_qty::DOUBLE * 30 / nullif(recent, 0) AS days_of_cover
FROM shop_products LEFT JOIN sold USING (product_id)
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY net_revenue DESC, product_id))::INT AS revenue_rank,
    product_id, product_name, units, net_revenue
FROM shop_products JOIN (
    SELECT product_id, sum(quantity)::BIGINT AS units, round(sum(net), 2)::DECIMAL(28, 2) AS net_revenue
    FROM {_VALUED_ITEMS} JOIN shop_orders USING (order_id) WHERE status = 'Delivered' GROUP BY ALL
) USING (product_id)
QUALIFY revenue_rank <= 10
"""

PRICE_TIER_SALES = f"""
SELECT price_tier, is_premium, count(*) AS item_count, sum(quantity)::BIGINT AS units,
    sum(gross)::DECIMAL(28, 2) AS gross_amount, round(sum(discount), 2)::DECIMAL(28, 2) AS discount_amount
FROM {_VALUED_ITEMS} JOIN ({TIERED_PRODUCTS}) USING (product_id)
    JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
WHERE status != 'Cancelled' GROUP BY ALL
"""

CATEGORY_PRICES_ANY_SPELLING = f"""
SELECT min(category) AS category, count(DISTINCT category) AS spelling_count, count(*) AS product_count,
    {AVERAGE_PRICE},
    first(product_id ORDER BY unit_price DESC, product_id) AS dearest_product_id,
    first(product_id ORDER BY unit_price, product_id) AS cheapest_product_id
FROM shop_products GROUP BY lower(strip_accents(category))
"""

CUSTOMER_DEMOGRAPHICS = """
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS area_level, state, city,
    count(DISTINCT customer_id) AS customer_count, count(DISTINCT customer_id) FILTER (is_premium) AS premium_count,
    count(DISTINCT customer_id) FILTER (order_id IS NOT NULL) AS buyer_count,
    coalesce(sum(total_amount) FILTER (status = 'Delivered'), 0)::DECIMAL(22, 2) AS delivered_revenue
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
GROUP BY ROLLUP (state, city) HAVING count(*) > 0
"""

CUSTOMER_ORDER_HISTORY = """
SELECT order_id, customer_id, order_date, row_number() OVER history AS order_number,
    (order_date - lag(order_date) OVER history)::INT AS days_since_previous,
    (sum(total_amount) OVER history)::DECIMAL(22, 2) AS spent_to_date
FROM shop_orders WHERE status != 'Cancelled'
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""

JOIN_COHORT_ACTIVITY = """
WITH members AS (
    SELECT *, date_trunc('month', join_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', join_date)) AS cohort_size
    FROM shop_customers
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_after, cohort_size,
    count(DISTINCT customer_id) AS active_customers, sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM members JOIN shop_orders USING (customer_id)
WHERE status != 'Cancelled' AND order_date >= join_date GROUP BY ALL
"""
