"""DuckDB reference queries for the ``plans.writes`` results that do not depend on batch order."""

from tillhouse.plans.quality_sql import ROW_VIOLATIONS, TYPED

COUNTED_ITEMS = f"""(
    SELECT row_id, batch_id, product_id, typed.quantity AS units FROM {TYPED["order_items"]} WHERE typed.quantity > 0
)"""

DECREMENT_STOCK = f"""
SELECT product_id, stock_qty AS stock_before, coalesce(sum(units), 0)::BIGINT AS units_ordered,
    units_ordered > 0 AND units_ordered > stock_qty AS refused,
    IF(refused, stock_qty, stock_qty - units_ordered)::INT AS stock_after
FROM shop_products LEFT JOIN {COUNTED_ITEMS} USING (product_id) GROUP BY product_id, stock_qty
"""

UPSERT_PRODUCTS = f"""
WITH winners AS (
    SELECT product_id, product_name, category, brand, typed.*
    FROM {TYPED["products"]}
    WHERE row_id NOT IN (SELECT row_id FROM ({ROW_VIOLATIONS}) WHERE table_name = 'products')
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sent_at DESC, row_id DESC) = 1
)
SELECT *, IF(product_id IN (SELECT product_id FROM shop_products), 'updated', 'inserted') AS outcome FROM winners
UNION ALL
SELECT *, 'kept' FROM shop_products ANTI JOIN winners USING (product_id)
"""

PRECHECK_TRANSACTIONS = f"""
WITH violations AS (
    SELECT * FROM ({ROW_VIOLATIONS}) WHERE column_name != 'order_date'
), judged AS (
    SELECT batch_id, row_id IN (SELECT row_id FROM violations WHERE table_name = 'orders') AS is_bad,
        count(order_id) OVER (PARTITION BY batch_id, order_id) > 1
            OR order_id IN (SELECT order_id FROM shop_orders) AS conflicts,
        customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers) AS is_orphan
    FROM incoming_orders
    UNION ALL
    SELECT batch_id, row_id IN (SELECT row_id FROM violations WHERE table_name = 'order_items'),
        count(item_id) OVER (PARTITION BY batch_id, item_id) > 1 OR item_id IN (SELECT item_id FROM shop_order_items),
        product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products)
            OR order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders) AND NOT EXISTS (
                SELECT 1 FROM incoming_orders AS own WHERE own.batch_id = item.batch_id AND own.order_id = item.order_id
            )
    FROM incoming_order_items AS item
), shortages AS (
    SELECT batch_id FROM {COUNTED_ITEMS} JOIN shop_products USING (product_id)
    GROUP BY batch_id, product_id, stock_qty HAVING sum(units) > stock_qty
)
SELECT *, bad_rows + key_conflicts + orphan_rows + short_products = 0 AS would_commit
FROM (
    SELECT batch_id, count(*) FILTER (is_bad) AS bad_rows, count(*) FILTER (conflicts) AS key_conflicts,
        count(*) FILTER (is_orphan) AS orphan_rows,
        (SELECT count(*) FROM shortages WHERE shortages.batch_id = judged.batch_id) AS short_products
    FROM judged GROUP BY batch_id
)
"""
