"""Reference DuckDB SQL for each load and export job, run against a data folder's tables.

The queries are written for clarity rather than scale. Tests compare the Spark output against them.
"""

from tillworks.analytics import duckdb_sql as analytics
from tillworks.maintenance.duckdb_sql import LATEST_CHANGES, MERGED_TABLE_CTES
from tillworks.quality.duckdb_sql import (
    PARSED_RECORD_CTES,
    TABLE_ROW_COUNTS,
    rule_summary_sql,
    union,
)
from tillworks.schema import TABLES, Table


def _typed_cte(table: Table) -> str:
    columns = ", ".join(
        f"try_cast(max(value) FILTER (column_name = '{name}') AS {dtype.simpleString()}) AS {name}"
        for name, dtype in table.columns.items()
    )
    return f"""
typed_{table.name} AS (
    SELECT record_id, delivered_on, {columns}
    FROM cells ANTI JOIN mistyped USING (record_id)
    WHERE table_name = '{table.name}' GROUP BY 1, 2)"""


def _screened_cte(table: Table) -> str:
    def is_duplicate(column: str) -> str:
        return f"count(*) OVER (PARTITION BY {column}) > 1"

    checks = [(f"{table.key} IS NULL OR {is_duplicate(table.key)}", "primary_key")]
    checks += [(f"{column} IS NULL", "not_null") for column in table.required]
    checks += [(is_duplicate(column), "unique") for column in table.unique]
    checks += [(f"{column} NOT BETWEEN 1 AND 5", "range") for column in table.ranges]
    checks += [
        (
            f"{c} NOT IN (SELECT {c} FROM screened_{parent} WHERE outcome = 'loaded')",
            "foreign_key",
        )
        for c, parent in table.parents.items()
    ]
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for condition, reason in checks
    )
    return f"""
screened_{table.name} AS (
    SELECT *, CASE {cases} ELSE 'loaded' END AS outcome
    FROM (SELECT DISTINCT * FROM stage_{table.name})
    UNION ALL
    SELECT *, 'repeat'
    FROM (FROM stage_{table.name} EXCEPT ALL SELECT DISTINCT * FROM stage_{table.name}))"""


_DELIVERY_CTES = f"""{PARSED_RECORD_CTES}, {",".join(map(_typed_cte, TABLES.values()))},
files AS (SELECT DISTINCT table_name, table_name || '.csv' AS file_name FROM declared),
outcomes AS (
    SELECT delivered_on,
           CASE WHEN count(DISTINCT table_name) FILTER (record_text <> '') < 5 THEN 'missing_file'
                WHEN delivered_on IN (SELECT delivered_on FROM judged WHERE reason IS NOT NULL)
                    THEN 'malformed'
                WHEN delivered_on IN (
                    SELECT scope FROM ({rule_summary_sql("typed_", "delivered_on")}) WHERE NOT passed)
                    THEN 'rule_violation'
                ELSE 'published' END AS outcome
    FROM csv_records LEFT JOIN files USING (file_name) GROUP BY delivered_on)
"""

DELIVERED_CUSTOMERS = (
    f"WITH {PARSED_RECORD_CTES}, {_typed_cte(TABLES['customers'])} FROM typed_customers"
)

PRODUCTS_WITHOUT_SCHEMA = f"""
WITH {PARSED_RECORD_CTES}, {_typed_cte(TABLES["products"])}
SELECT * EXCLUDE (record_id, delivered_on) REPLACE (price::DOUBLE AS price) FROM typed_products
"""

DELIVERED_ROW_COUNTS = f"""
WITH {PARSED_RECORD_CTES}
SELECT delivered_on, table_name, count(record_id) - count(reason) AS row_count,
       count(reason) AS malformed_records, count(record_id) = 0 AS file_missing
FROM (SELECT DISTINCT delivered_on, unnest({list(TABLES)}) AS table_name FROM csv_records)
LEFT JOIN judged USING (delivered_on, table_name) GROUP BY ALL
"""

WAREHOUSE_INGEST = f"""
WITH {_DELIVERY_CTES}
SELECT delivered_on, table_name, outcome, count(record_id) AS records_read,
       coalesce(last_value(CASE WHEN outcome = 'published' THEN count(record_id) END IGNORE NULLS)
                OVER (PARTITION BY table_name ORDER BY delivered_on), 0) AS warehouse_rows
FROM (SELECT *, unnest({list(TABLES)}) AS table_name FROM outcomes)
LEFT JOIN judged USING (delivered_on, table_name) GROUP BY 1, 2, 3
"""

_LATEST_DELIVERY_DATE = (
    "(SELECT max(delivered_on) FROM outcomes WHERE outcome = 'published')"
)
_LATEST_DELIVERY_TABLES = [
    f"(FROM typed_{name} WHERE delivered_on = {_LATEST_DELIVERY_DATE})"
    for name in ("products", "order_items", "reviews")
]

CSV_TO_REPORTS = f"""
WITH {_DELIVERY_CTES}
SELECT {_LATEST_DELIVERY_DATE} AS delivered_on, * FROM ({analytics.product_report(*_LATEST_DELIVERY_TABLES)})
"""

DATASET_PUBLISH = f"""
WITH attempts AS (
    SELECT attempt, table_name, max(checked_rows) AS offered_rows,
           count(*) FILTER (NOT passed)::INT AS broken_rules,
           bool_and(bool_and(passed)) OVER (PARTITION BY attempt) AS published
    FROM (SELECT 1 AS attempt, * FROM ({rule_summary_sql("shop_")})
          UNION ALL SELECT 2, * FROM ({rule_summary_sql("stage_")}))
    GROUP BY 1, 2)
SELECT *, coalesce(last_value(CASE WHEN published THEN offered_rows END IGNORE NULLS)
                   OVER (PARTITION BY table_name ORDER BY attempt), 0) AS visible_rows
FROM attempts
"""

_SCREENED_CTES = ",".join(map(_screened_cte, TABLES.values()))

LOAD_WITH_QUARANTINE = f"WITH {_SCREENED_CTES} " + union(
    f"SELECT '{name}' AS table_name, outcome, count(*) AS row_count FROM screened_{name} GROUP BY 2"
    for name in TABLES
)

LOADED_ROW_COUNTS = TABLE_ROW_COUNTS

REFRESHED_ROW_COUNTS = f"WITH {_SCREENED_CTES} " + union(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM shop_{name}) AS rows_before,
               (SELECT count(*) FROM screened_{name} WHERE outcome = 'loaded') AS rows_after"""
    for name in TABLES
)

ROWS_BY_FOREIGN_KEY = union(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, {column} AS key_value,
               count(*) AS row_count, min({table.key}) AS first_row_id,
               max({table.key}) AS last_row_id
        FROM shop_{name} GROUP BY {column}"""
    for name, table in TABLES.items()
    for column in table.parents
)

STORED_COLUMNS = union(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name,
               '{dtype.simpleString()}' AS data_type, count({column}) AS filled_rows
        FROM shop_{name}"""
    for name, table in TABLES.items()
    for column, dtype in table.columns.items()
)

STORED_ORDER_LINES = """
SELECT * REPLACE (unit_price::DOUBLE AS unit_price, subtotal::DOUBLE AS subtotal)
FROM shop_order_items
"""

EXPORTED_REVIEWS = (
    "SELECT * REPLACE (nullif(review_text, '') AS review_text) FROM shop_reviews"
)

EXPORTED_PRODUCT_REPORT = f"""
SELECT * REPLACE (nullif(product_name, '') AS product_name, nullif(category, '') AS category)
FROM ({analytics.PRODUCT_PERFORMANCE_WITH_REVIEWS})
"""

_CONTROL_TOTALS = {
    "top_customers_by_revenue": "total_revenue",
    "product_performance_with_reviews": "total_revenue",
    "complete_order_details": "subtotal",
    "category_sales_summary": "total_revenue",
    "customer_engagement_metrics": "total_spent",
}

REPORT_BATCH = union(
    f"""SELECT '{name}' AS report_name, {run_order} AS run_order, count(*) AS row_count,
               coalesce(sum({amount_col}::DECIMAL(28, 2)), 0)::DOUBLE AS money_total
        FROM ({getattr(analytics, name.upper())})"""
    for run_order, (name, amount_col) in enumerate(_CONTROL_TOTALS.items(), start=1)
)

DELIVERED_SALES_BY_COUNTRY = """
SELECT country, count(DISTINCT customer_id) AS buyers, count(DISTINCT order_id) AS total_orders,
       sum(subtotal)::DOUBLE AS total_revenue
FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
WHERE status = 'Delivered' AND order_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
GROUP BY country
"""

SQL_RUN_RECORD = union(
    f"""SELECT '{name}' AS query_name, {run_order} AS run_order, count(*) AS row_count,
               count(*) AS exported_records,
               count(*) FILTER (coalesce(value::TEXT, '') = '') AS empty_values
        FROM ({statement}) result(value)"""
    for run_order, name, statement in [
        (1, "phones", "SELECT phone FROM shop_customers"),
        (2, "statuses", "SELECT DISTINCT status FROM shop_orders"),
        (3, "complaints", "SELECT review_text FROM shop_reviews WHERE rating <= 2"),
        (
            4,
            "undated_orders",
            "SELECT order_id FROM shop_orders WHERE order_date IS NULL",
        ),
    ]
)

_STAGE_TOTALS = union(
    f"""SELECT '{stage}' AS stage, '{name}' AS output_name, count(*) AS row_count,
               {"coalesce(sum(subtotal), 0)" if name == "order_items" else "NULL"}::DOUBLE
                   AS money_total
        FROM {prefix}{name}"""
    for stage, prefix in {
        "merge": "merged_",
        "delete": "living_",
        "erase": "final_",
    }.items()
    for name in TABLES
)

WAREHOUSE_NIGHTLY_REFRESH = f"""
WITH {MERGED_TABLE_CTES},
deleted AS (FROM {LATEST_CHANGES} WHERE op = 'delete'),
living_customers AS (FROM merged_customers),
living_products AS (FROM merged_products),
living_orders AS (FROM merged_orders ANTI JOIN deleted USING (order_id)),
living_order_items AS (
    FROM merged_order_items
    ANTI JOIN (FROM merged_orders SEMI JOIN deleted USING (order_id)) USING (order_id)),
living_reviews AS (FROM merged_reviews),
final_customers AS (FROM living_customers ANTI JOIN erasure_requests USING (customer_id)),
final_products AS (FROM living_products),
final_orders AS (FROM living_orders ANTI JOIN erasure_requests USING (customer_id)),
final_order_items AS (
    FROM living_order_items
    ANTI JOIN (FROM living_orders SEMI JOIN erasure_requests USING (customer_id)) USING (order_id)),
final_reviews AS (FROM living_reviews ANTI JOIN erasure_requests USING (customer_id))
{_STAGE_TOTALS}
UNION ALL
SELECT 'report', report_name, row_count, money_total
FROM ({REPORT_BATCH.replace("shop_", "final_")})
"""
