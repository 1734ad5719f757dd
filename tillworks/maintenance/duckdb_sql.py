"""DuckDB reference queries for each maintenance job's output, over a data folder's tables.

The queries favor clarity over scalability. Tests compare the Spark jobs' results against them.
"""

from tillworks.analytics.duckdb_sql import product_report
from tillworks.mining.duckdb_sql import DUPLICATE_CUSTOMER_ACCOUNTS
from tillworks.quality.duckdb_sql import union
from tillworks.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    TABLES,
    Table,
)


def _valid_rows_sql(table: Table) -> str:
    conditions = [f"{column} IS NOT NULL" for column in (table.key, *table.required)]
    conditions += [
        f"coalesce({column} BETWEEN 1 AND 5, true)" for column in table.ranges
    ]
    return f"""(
    SELECT * FROM (SELECT DISTINCT * FROM stage_{table.name})
    QUALIFY count(*) OVER (PARTITION BY {table.key}) = 1 AND {" AND ".join(conditions)})"""


def _upsert_sql(table: Table, incoming: str) -> str:
    unmatched = f"shop_{table.name} ANTI JOIN {incoming} USING ({table.key})"
    return f"(FROM {incoming} UNION ALL FROM {unmatched})"


def _merge_ctes(table: Table) -> str:
    conditions = [
        f"{column} IN (SELECT {column} FROM merged_{parent})"
        for column, parent in table.parents.items()
    ]
    conditions += [
        f"""NOT EXISTS (FROM (FROM stage_{table.name} UNION ALL FROM shop_{table.name}) other
                        WHERE other.{column} = t.{column} AND other.{table.key} <> t.{table.key})"""
        for column in table.unique
    ]
    return f"""
accepted_{table.name} AS (FROM {_valid_rows_sql(table)} t WHERE {" AND ".join(conditions) or "true"}),
merged_{table.name} AS {_upsert_sql(table, f"accepted_{table.name}")}"""


# Defines the CTEs ``accepted_<table>`` and ``merged_<table>`` for each table.
MERGED_TABLE_CTES = ",".join(map(_merge_ctes, TABLES.values()))

LATEST_CHANGES = """(
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

WAREHOUSE_INCREMENTAL_MERGE = f"WITH {MERGED_TABLE_CTES} " + union(
    f"""SELECT '{name}' AS table_name, added AS inserted, accepted - added - same AS updated,
               same AS unchanged, offered - accepted AS rejected, rows_after
        FROM (SELECT
            (SELECT count(*) FROM accepted_{name} ANTI JOIN shop_{name} USING ({table.key}))
                AS added,
            (SELECT count(*) FROM (FROM accepted_{name} INTERSECT FROM shop_{name})) AS same,
            (SELECT count(*) FROM accepted_{name}) AS accepted,
            (SELECT count(*) FROM (SELECT DISTINCT * FROM stage_{name})) AS offered,
            (SELECT count(*) FROM merged_{name}) AS rows_after)"""
    for name, table in TABLES.items()
)

WAREHOUSE_VERSION_CHANGES = f"WITH {MERGED_TABLE_CTES} " + union(
    f"""SELECT '{name}' AS table_name, if(s.{table.key} IS NULL, 'inserted', 'updated') AS change,
               {label} AS column_name, count(*) AS row_count
        FROM merged_{name} m LEFT JOIN shop_{name} s ON s.{table.key} = m.{table.key}
        WHERE {change_condition} GROUP BY 2"""
    for name, table in TABLES.items()
    for label, change_condition in [
        ("NULL", "m IS DISTINCT FROM s"),
        *(
            (
                f"'{column}'",
                f"s.{table.key} NOTNULL AND m.{column} IS DISTINCT FROM s.{column}",
            )
            for column in table.columns
        ),
    ]
)

_DIFFERING_COLUMNS = ", ".join(
    f"if(f.{c} IS DISTINCT FROM e.{c}, '{c}', NULL)" for c in ORDERS.columns
)

FEED_EXPORT_MISMATCHES = f"""
WITH fed AS {LATEST_CHANGES}, living AS (
    FROM shop_orders ANTI JOIN fed USING (order_id)
    UNION ALL SELECT {", ".join(ORDERS.columns)} FROM fed WHERE op <> 'delete'),
offered AS (SELECT order_id FROM stage_orders WHERE order_id IS NOT NULL),
too_old AS (
    SELECT order_id FROM shop_orders
    WHERE order_date <= (SELECT max(order_date) FROM shop_orders) - 14)
SELECT id AS order_id, changed_at,
       CASE WHEN id NOT IN (FROM offered) THEN if(id IN (FROM too_old), NULL, 'not_exported')
            WHEN f.order_id IS NULL THEN if(op = 'delete', 'deleted', 'unknown')
            WHEN e.order_id IS NULL THEN 'unusable'
            WHEN concat({_DIFFERING_COLUMNS}) <> '' THEN 'differs' END AS mismatch,
       if(e.order_id = f.order_id, nullif(concat_ws(',', {_DIFFERING_COLUMNS}), ''), NULL)
           AS differing_columns
FROM (SELECT order_id AS id FROM living UNION FROM offered)
LEFT JOIN fed ON fed.order_id = id LEFT JOIN living f ON f.order_id = id
LEFT JOIN {_valid_rows_sql(ORDERS)} e ON e.order_id = id
WHERE mismatch IS NOT NULL
"""

CUSTOMER_ERASURE = """
SELECT *, customer_id IN (SELECT customer_id FROM shop_customers) AS account_removed,
       (SELECT count(*) FROM shop_orders WHERE customer_id = r.customer_id) AS orders_removed,
       (SELECT count(*) FROM shop_orders JOIN shop_order_items USING (order_id)
        WHERE customer_id = r.customer_id) AS lines_removed,
       (SELECT count(*) FROM shop_reviews WHERE customer_id = r.customer_id) AS reviews_removed,
       (SELECT coalesce(sum(subtotal), 0)::DOUBLE
        FROM shop_orders JOIN shop_order_items USING (order_id)
        WHERE customer_id = r.customer_id) AS revenue_removed
FROM (SELECT customer_id, min(requested_on) AS requested_on FROM erasure_requests
      WHERE customer_id IS NOT NULL GROUP BY ALL) r
"""

CUSTOMER_ACCOUNT_MERGE = f"""
WITH people AS ({DUPLICATE_CUSTOMER_ACCOUNTS})
SELECT customer_id, email,
       (SELECT min(registration_date) FROM shop_customers JOIN people USING (customer_id)
        WHERE person_id = c.customer_id) AS registration_date,
       account_count,
       (SELECT count(*) FROM shop_orders JOIN people USING (customer_id)
        WHERE person_id = c.customer_id) AS order_count,
       (SELECT count(*) FROM shop_reviews JOIN people USING (customer_id)
        WHERE person_id = c.customer_id) AS review_count,
       (SELECT coalesce(sum(subtotal), 0)::DOUBLE
        FROM shop_order_items JOIN shop_orders USING (order_id) JOIN people USING (customer_id)
        WHERE person_id = c.customer_id) AS total_spent
FROM shop_customers c JOIN people USING (customer_id) WHERE customer_id = person_id
"""

PRODUCT_CATALOG_UPSERT = f"""
WITH usable AS {_valid_rows_sql(PRODUCTS)}
SELECT m.* REPLACE (m.price::DOUBLE AS price),
       CASE WHEN s.product_id IS NULL THEN 'inserted'
            WHEN m.product_id NOT IN (SELECT product_id FROM usable) THEN 'kept'
            WHEN m IS NOT DISTINCT FROM s THEN 'unchanged' ELSE 'updated' END AS action,
       s.price::DOUBLE AS previous_price
FROM {_upsert_sql(PRODUCTS, "usable")} m LEFT JOIN shop_products s ON s.product_id = m.product_id
"""

CUSTOMER_HISTORY_MERGE = f"""
WITH changed AS (FROM {_valid_rows_sql(CUSTOMERS)} EXCEPT FROM shop_customers)
SELECT *, 1 AS version, NULL::DATE AS valid_from,
       CASE WHEN customer_id IN (SELECT customer_id FROM changed) THEN DATE '2025-01-15' END
           AS valid_to
FROM shop_customers
UNION ALL
SELECT *, 1 + (customer_id IN (SELECT customer_id FROM shop_customers))::INT,
       DATE '2025-01-15', NULL
FROM changed
"""

PRODUCT_PERFORMANCE_INCREMENTAL = product_report(
    "shop_products",
    _upsert_sql(ORDER_ITEMS, _valid_rows_sql(ORDER_ITEMS)),
    _upsert_sql(REVIEWS, _valid_rows_sql(REVIEWS)),
)

ORDER_CHANGE_APPLY = f"""
SELECT * REPLACE (total_amount::DOUBLE AS total_amount)
FROM (FROM shop_orders ANTI JOIN order_changes USING (order_id)
      UNION ALL SELECT {", ".join(ORDERS.columns)} FROM {LATEST_CHANGES} WHERE op <> 'delete')
"""

ORDER_DELETE_CASCADE = f"""
SELECT order_id, customer_id, order_date, count(order_item_id) AS lines_removed,
       coalesce(sum(subtotal), 0)::DOUBLE AS revenue_removed
FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
WHERE order_id IN (SELECT order_id FROM {LATEST_CHANGES} WHERE op = 'delete') GROUP BY ALL
"""

ORDER_TOTAL_ROLLUP = """
SELECT order_id, count(order_item_id) AS line_count, o.total_amount::DOUBLE AS stated_total,
       coalesce(sum(subtotal), 0)::DOUBLE AS total_amount,
       o.total_amount IS DISTINCT FROM coalesce(sum(subtotal), 0) AS corrected
FROM shop_orders o LEFT JOIN shop_order_items USING (order_id) GROUP BY order_id, o.total_amount
"""

ORDER_LINE_FACT = """
SELECT order_item_id, order_id, order_date, date_trunc('month', order_date)::DATE AS order_month,
       status, customer_id, first_name || ' ' || last_name AS customer_name, country, product_id,
       product_name, category, quantity, subtotal::DOUBLE AS subtotal
FROM shop_order_items JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id) JOIN shop_products USING (product_id)
"""

BUCKETED_ORDER_TOTALS = """
SELECT order_id, customer_id, order_date, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(subtotal)::DOUBLE AS revenue
FROM shop_orders JOIN shop_order_items USING (order_id) GROUP BY ALL
"""
