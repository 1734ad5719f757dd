"""Reference DuckDB SQL for each quality check, run against a data folder's tables.

The queries favour clarity over scalability. Tests compare the Spark jobs against their results.
"""

from collections.abc import Iterable

from tillworks.schema import TABLES, TEXT, Table


def union(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def rule_summary_sql(prefix: str, scope: str = "true") -> str:
    """Build SQL that checks the 27 rules on the tables with ``prefix``, per value of ``scope``."""

    def build_subquery(name: str) -> str:
        return f"(SELECT *, {scope} AS scope FROM {prefix}{name})"

    def iter_violation_conditions(table: Table) -> Iterable[tuple[str, str, str]]:
        is_duplicate_sql = "count(*) OVER (PARTITION BY scope, {0}) > 1".format
        yield table.key, "primary_key", f"{table.key} IS NULL OR {is_duplicate_sql(table.key)}"
        for column in table.required:
            yield column, "not_null", f"{column} IS NULL"
        for column in table.unique:
            yield column, "unique", f"{column} IS NOT NULL AND {is_duplicate_sql(column)}"
        for column, (low, high) in table.ranges.items():
            yield column, "range", f"{column} NOT BETWEEN {low} AND {high}"
        for column, parent in table.parents.items():
            parent_lookup = f"FROM {build_subquery(parent)} p WHERE p.{column} = t.{column} AND p.scope = t.scope"
            yield column, "foreign_key", f"{column} IS NOT NULL AND NOT EXISTS ({parent_lookup})"

    return union(
        f"""SELECT any_value(scope) AS scope, '{name}' AS table_name, '{column}' AS column_name,
                   '{rule_kind}' AS rule_kind, count(*) AS checked_rows,
                   count(*) FILTER (broken) AS violating_rows, violating_rows = 0 AS passed
            FROM (SELECT scope, {condition} AS broken FROM {build_subquery(name)} t)
            {"" if scope == "true" else "GROUP BY scope"}"""
        for name, table in TABLES.items()
        for column, rule_kind, condition in iter_violation_conditions(table)
    )


def _type_check_sql(data_type: str) -> str:
    """Build a SQL predicate that checks if the CSV text in ``value`` is a valid ``data_type``."""
    pattern = {
        "bigint": r"-?[0-9]+",
        "int": r"-?[0-9]+",
        "decimal(18,2)": r"-?[0-9]{1,16}(\.[0-9][0-9]?)?",
        "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    }[data_type]
    return f"""(regexp_full_match(value, '{pattern}') AND try_cast(value AS {data_type}) IS NOT NULL
                AND value NOT LIKE '0000-%')"""


_DECLARED_COLUMNS = ", ".join(
    f"('{table.name}', {len(table.columns)}, {position}, '{name}', '{data_type.simpleString()}')"
    for table in TABLES.values()
    for position, (name, data_type) in enumerate(table.columns.items(), start=1)
)
_CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^",\r\n]*),'

# Common table expressions: ``cells`` has one row per field of each record with the expected
# field count, and ``judged`` has one row per non-empty record of the five tables.
PARSED_RECORD_CTES = f"""
declared(table_name, width, place, column_name, kind) AS (VALUES {_DECLARED_COLUMNS}),
split AS (
    SELECT *, CASE WHEN regexp_full_match(record_text || ',', '({_CSV_FIELD_PATTERN})*')
                   THEN regexp_extract_all(record_text || ',', '{_CSV_FIELD_PATTERN}', 1) END AS fields
    FROM csv_records JOIN (SELECT DISTINCT table_name, width FROM declared)
         ON file_name = table_name || '.csv'
    WHERE record_text <> ''),
cells AS (
    SELECT record_id, delivered_on, table_name, place, column_name, kind,
           nullif(CASE WHEN fields[place] LIKE '"%'
                       THEN replace(fields[place][2:-2], '""', '"') ELSE fields[place] END, '')
               AS value
    FROM split JOIN declared USING (table_name, width) WHERE len(fields) = width),
mistyped AS (
    SELECT record_id, arg_min(column_name, place) AS column_name FROM cells
    WHERE value IS NOT NULL AND NOT CASE kind
        WHEN 'bigint' THEN {_type_check_sql("bigint")} WHEN 'int' THEN {_type_check_sql("int")}
        WHEN 'date' THEN {_type_check_sql("date")} WHEN 'string' THEN true ELSE {_type_check_sql("decimal(18,2)")} END
    GROUP BY ALL),
judged AS (
    SELECT record_id, delivered_on, table_name,
           CASE WHEN fields IS NULL THEN 'quoting' WHEN len(fields) <> width THEN 'field_count'
                WHEN column_name IS NOT NULL THEN 'type' END AS reason,
           column_name, record_text
    FROM split LEFT JOIN mistyped USING (record_id))
"""

CSV_MALFORMED_RECORDS = (
    f"WITH {PARSED_RECORD_CTES} FROM judged WHERE reason IS NOT NULL"
)

CSV_SCHEMA_INFERENCE = f"""
WITH {PARSED_RECORD_CTES}
SELECT delivered_on, table_name, column_name, count(value) AS filled_fields,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN count(*) FILTER ({_type_check_sql("bigint")}) = count(value) THEN 'integer'
            WHEN count(*) FILTER ({_type_check_sql("decimal(18,2)")}) = count(value) THEN 'money'
            WHEN count(*) FILTER ({_type_check_sql("date")}) = count(value) THEN 'date'
            ELSE 'text' END AS inferred_type,
       CASE kind WHEN 'string' THEN 'text' WHEN 'date' THEN 'date'
                 WHEN 'decimal(18,2)' THEN 'money' ELSE 'integer' END AS declared_type
FROM cells GROUP BY delivered_on, table_name, column_name, kind
"""

INTEGRITY_RULE_SUMMARY = f"SELECT * EXCLUDE (scope) FROM ({rule_summary_sql('stage_')})"

CHECK_NOT_NULL = union(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, {table.key} AS row_id
        FROM stage_{name} WHERE {column} IS NULL"""
    for name, table in TABLES.items()
    for column in table.required
)

CHECK_PRIMARY_KEY = union(
    f"""SELECT '{name}' AS table_name, {table.key} AS row_id, count(*) AS row_count,
               count(DISTINCT t) AS distinct_rows
        FROM stage_{name} t GROUP BY {table.key} HAVING count(*) > 1 OR {table.key} IS NULL"""
    for name, table in TABLES.items()
)

CHECK_UNIQUE = """
SELECT email, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
       min(customer_id) AS first_customer_id
FROM stage_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""

CHECK_FOREIGN_KEY = union(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, {column} AS missing_id,
               count(*) AS row_count
        FROM stage_{name} ANTI JOIN stage_{parent} USING ({column})
        WHERE {column} IS NOT NULL GROUP BY {column}"""
    for name, table in TABLES.items()
    for column, parent in table.parents.items()
)

CHECK_RANGE = """
SELECT review_id, product_id, customer_id, rating FROM stage_reviews WHERE rating < 1 OR rating > 5
"""

TABLE_PROFILE = union(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               coalesce(max(uses), 0) AS top_value_rows,
               {f"max(length({column}))" if data_type == TEXT else "NULL"}::INT AS max_length
        FROM (SELECT *, count({column}) OVER (PARTITION BY {column}) AS uses FROM stage_{name})"""
    for name, table in TABLES.items()
    for column, data_type in table.columns.items()
)

TABLE_ROW_COUNTS = union(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM shop_{name}"
    for name in TABLES
)

BUSINESS_INVARIANT_AUDIT = """
WITH totalled AS (
    FROM shop_orders
    LEFT JOIN (SELECT order_id, sum(subtotal) AS amount FROM shop_order_items GROUP BY ALL)
    USING (order_id))
SELECT 'order_has_lines' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (amount IS NULL) AS violating_rows
FROM totalled
UNION ALL
SELECT 'total_is_line_sum', count(*),
       count(*) FILTER (total_amount IS DISTINCT FROM coalesce(amount, 0))
FROM totalled
UNION ALL
SELECT 'price_is_catalog', count(*), count(*) FILTER (unit_price <> price)
FROM shop_order_items JOIN shop_products USING (product_id)
UNION ALL
SELECT 'subtotal_is_quantity_times_price', count(*),
       count(*) FILTER (subtotal <> quantity * unit_price::DECIMAL(28, 2))
FROM shop_order_items
UNION ALL
SELECT 'order_after_registration', count(registration_date),
       count(*) FILTER (order_date < registration_date)
FROM shop_orders JOIN shop_customers USING (customer_id)
UNION ALL
SELECT 'review_follows_purchase', count(*), count(*) FILTER (NOT EXISTS (
           FROM shop_order_items i JOIN shop_orders o USING (order_id)
           WHERE o.customer_id = r.customer_id AND i.product_id = r.product_id
             AND order_date <= review_date))
FROM shop_reviews r WHERE review_date IS NOT NULL
"""

_KNOWN_PRODUCT = "product_id IN (SELECT product_id FROM shop_products)"
_KNOWN_BUYER = """order_id IN (
    SELECT order_id FROM shop_orders JOIN shop_customers USING (customer_id))"""

REPORT_RECONCILIATION = union(
    f"""SELECT '{view}' AS view, '{measure}' AS measure,
               coalesce(sum({value}) FILTER ({has_parent}), 0)::DOUBLE AS reported,
               coalesce(sum({value}), 0)::DOUBLE AS expected,
               coalesce(sum({value}) FILTER (NOT {has_parent}), 0)::DOUBLE AS missing
        FROM shop_{table}"""
    for view, measure, table, value, has_parent in (
        ("by_product", "revenue", "order_items", "subtotal", _KNOWN_PRODUCT),
        ("by_product", "units", "order_items", "quantity", _KNOWN_PRODUCT),
        ("by_product", "reviews", "reviews", "1", _KNOWN_PRODUCT),
        ("by_category", "revenue", "order_items", "subtotal", _KNOWN_PRODUCT),
        ("by_category", "units", "order_items", "quantity", _KNOWN_PRODUCT),
        ("by_customer", "revenue", "order_items", "subtotal", _KNOWN_BUYER),
    )
)
