"""DuckDB reference queries for the final results of ``plans.streams`` that do not depend on batch order."""

from tillhouse.plans.files_sql import READ_LISTINGS_CSV
from tillhouse.plans.listings_sql import COLUMNS, PRICE, fill_missing, dedup_keep_first
from tillhouse.plans.quality_sql import ROW_VIOLATIONS, TYPED
from tillhouse.plans.writes_sql import COUNTED_ITEMS

STREAM_STATUS_REVENUE = """
SELECT order_date, status, count(*) AS order_count, sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM shop_orders GROUP BY ALL
"""

STREAM_MATCH_ITEMS_TO_ORDERS = """
SELECT item.row_id AS item_row_id, parent.row_id AS order_row_id, item.order_id,
    epoch_us(item.sent_at) - epoch_us(parent.sent_at) AS lag_micros
FROM incoming_order_items AS item LEFT JOIN incoming_orders AS parent
    ON item.order_id = parent.order_id AND abs(epoch_us(item.sent_at) - epoch_us(parent.sent_at)) <= 3600000000
"""

STREAM_VALIDATE_ITEMS = f"""
SELECT row_id, typed.*,
    CASE WHEN 'null_value' IN rules THEN 'null_value' WHEN 'bad_type' IN rules THEN 'bad_type'
        WHEN 'failed_check' IN rules THEN 'failed_check'
        WHEN product_id NOT IN (SELECT product_id FROM shop_products) THEN 'unknown_product' ELSE 'valid' END AS verdict
FROM {TYPED["order_items"]} LEFT JOIN (
    SELECT row_id, list(rule) AS rules FROM ({ROW_VIOLATIONS}) WHERE table_name = 'order_items' GROUP BY row_id
) USING (row_id)
"""

STREAM_STOCK_ALERTS = f"""
SELECT * FROM (
    SELECT product_id, stock_qty, row_id,
        (sum(units) OVER (PARTITION BY product_id ORDER BY row_id))::BIGINT AS demand_at_alert
    FROM {COUNTED_ITEMS} JOIN shop_products USING (product_id)
)
WHERE demand_at_alert > stock_qty QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_id) = 1
"""

STREAM_CLEAN_LISTINGS = f"SELECT {COLUMNS}, {PRICE}, file_id FROM {dedup_keep_first(fill_missing(f'({READ_LISTINGS_CSV})'))}"
