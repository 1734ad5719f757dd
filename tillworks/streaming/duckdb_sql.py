"""DuckDB reference queries for each streaming job's final output, over a data folder's tables.

The queries favor clarity over scalability. The tests compare the Spark jobs against them.
"""

from tillworks.analytics.duckdb_sql import CATEGORY_SALES_SUMMARY
from tillworks.maintenance.duckdb_sql import LATEST_CHANGES
from tillworks.quality.duckdb_sql import PARSED_RECORD_CTES

STREAM_CSV_INGEST = f"""
WITH {PARSED_RECORD_CTES}
SELECT delivered_on, file_name, count(table_name) - count(reason) AS appended,
       count(reason) AS quarantined, count(*) - count(table_name) AS ignored
FROM csv_records LEFT JOIN judged USING (record_id, delivered_on) GROUP BY ALL
"""

STREAM_ORDER_UPSERT = f"""
SELECT order_id, customer_id, order_date, total_amount::DOUBLE AS total_amount, status,
       payment_method, change_id, changed_at, false AS deleted
FROM {LATEST_CHANGES} WHERE op <> 'delete'
UNION ALL BY NAME
SELECT order_id, change_id, changed_at, true AS deleted FROM {LATEST_CHANGES} WHERE op = 'delete'
"""

STREAM_STATUS_TOTALS = f"""
SELECT order_date, status, count(*) AS order_count,
       coalesce(sum(total_amount), 0)::DOUBLE AS stated_amount
FROM {LATEST_CHANGES} WHERE op <> 'delete' GROUP BY ALL
"""

STREAM_HOURLY_ORDER_ACTIVITY = """
SELECT date_trunc('hour', changed_at) AS hour_start, count(*) AS changes,
       count(*) FILTER (op = 'delete') AS deletes,
       count(*) FILTER (op <> 'delete' AND status = 'Cancelled') AS cancellations,
       count(*) FILTER (logged_at > changed_at + INTERVAL 10 MINUTE) AS late_changes
FROM (SELECT DISTINCT * FROM order_changes) GROUP BY 1
"""

STREAM_STALLED_ORDERS = """
SELECT change_id, order_id, status, changed_at,
       lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS resolved_at
FROM (SELECT DISTINCT * FROM order_changes)
QUALIFY op <> 'delete' AND status IN ('Pending', 'Processing', 'Shipped')
    AND coalesce(resolved_at, max(changed_at) OVER ()) > changed_at + INTERVAL 72 HOUR
"""

STREAM_CATEGORY_SALES = CATEGORY_SALES_SUMMARY

STREAM_ORDER_LINE_MATCH = """
SELECT order_item_id, l.order_id, product_id, subtotal::DOUBLE AS subtotal, customer_id, order_date,
       h.order_id IS NOT NULL AS matched
FROM (SELECT DISTINCT order_item_id, order_id, product_id, subtotal FROM stage_order_items) l
LEFT JOIN (SELECT DISTINCT order_id, customer_id, order_date FROM stage_orders) h
       ON h.order_id = l.order_id
"""

STREAM_RATING_ALERTS = """
SELECT product_id, window_start, count(*) AS rating_count, avg(rating) AS mean_rating,
       count(*) >= 3 AND avg(rating) < 3 AS alert
FROM (SELECT *, date_trunc('week', review_date)::DATE - unnest([0, 7, 14, 21]) AS window_start
      FROM shop_reviews WHERE rating IS NOT NULL AND review_date IS NOT NULL)
GROUP BY 1, 2
"""
