"""Streaming jobs that incrementally update sales tables from order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillworks.analytics.reports import category_report
from tillworks.operators.joins import lookup
from tillworks.sources import updates
from tillworks.sources.warehouse import Transaction, Warehouse
from tillworks.streaming.runner import SinkTable, StreamJob

CATEGORY_SALES = "category_sales"
MATCHED_LINES = "matched_lines"
UNMATCHED_LINES = "unmatched_lines"
_CATEGORY_ORDERS = "category_orders"
_SEEN_HEADERS = "seen_headers"
_SEEN_LINES = "seen_lines"

_CATEGORY_SALES_SCHEMA = (
    "category string, total_orders long, total_units_sold long,"
    " total_revenue decimal(24,2), average_order_value decimal(24,2)"
)
_HEADER_COLUMNS = ["order_id", "customer_id", "order_date"]
_LINE_COLUMNS = ["order_item_id", "order_id", "product_id", "subtotal"]


def category_sales(lines: DataFrame, products: DataFrame) -> StreamJob:
    """Build a job that maintains the ``category_sales`` report using a static product catalog.

    An order's lines may arrive many batches apart, so a state table tracks the orders already
    counted in each category. Each batch reads only the ranges that cover its own order IDs.
    """
    key_columns = ["category", "order_id"]

    def aggregate_by_category_and_order(batch: DataFrame) -> DataFrame:
        """Sum units sold and revenue by category and order.

        Uses a batch join instead of a streaming join so that skewed product keys can be split.
        """
        categorized_lines = lookup(
            batch, products.select("product_id", "category"), ["product_id"]
        )
        sales = categorized_lines.selectExpr(
            *key_columns, "quantity total_units_sold", "subtotal total_revenue"
        )
        return updates.sum_by(sales, key_columns)

    def apply_batch(batch: DataFrame, txn: Transaction) -> None:
        new_orders = updates.insert_if_absent(
            txn, _CATEGORY_ORDERS, batch.select(*key_columns), "order_id"
        )
        increments = new_orders.withColumn("total_orders", lit(1)).unionByName(
            batch, allowMissingColumns=True
        )
        updates.add_to_counters(
            txn,
            CATEGORY_SALES,
            increments.drop("order_id"),
            ["category"],
            category_report,
        )

    tables = {
        _CATEGORY_ORDERS: SinkTable(
            aggregate_by_category_and_order(lines).select(*key_columns).schema,
            "order_id",
        ),
        CATEGORY_SALES: SinkTable(
            StructType.fromDDL(_CATEGORY_SALES_SCHEMA), "category"
        ),
    }
    stream = lines.select("order_id", "product_id", "quantity", "subtotal")
    return StreamJob(stream, tables, apply_batch, aggregate_by_category_and_order)


def order_line_match(orders: DataFrame, lines: DataFrame) -> StreamJob:
    """Build a job that joins distinct lines to distinct order headers into ``matched_lines``.

    Either side may arrive arbitrarily late, so both are buffered in tables. A stream-stream join
    would keep them in state indefinitely and send all lines of a hot order to a single task.
    """
    headers = orders.filter(col("order_id").isNotNull()).select(*_HEADER_COLUMNS)
    lines = lines.select(*_LINE_COLUMNS)
    combined_stream = lines.withColumn("is_line", lit(True)).unionByName(
        headers.withColumn("is_line", lit(False)), allowMissingColumns=True
    )

    def apply_batch(batch: DataFrame, txn: Transaction) -> None:
        # Join new headers to existing lines, then new lines to all headers, to emit each pair once.
        for target_table, other_table, incoming_rows in (
            (
                _SEEN_HEADERS,
                _SEEN_LINES,
                batch.filter("NOT is_line").select(*_HEADER_COLUMNS),
            ),
            (
                _SEEN_LINES,
                _SEEN_HEADERS,
                batch.filter("is_line").select(*_LINE_COLUMNS),
            ),
        ):
            new_rows = updates.insert_if_absent(
                txn, target_table, incoming_rows, "order_id"
            )
            join_candidates = updates.read_id_ranges(
                txn, other_table, new_rows.select("order_id")
            )
            txn.append(MATCHED_LINES, lookup(new_rows, join_candidates, ["order_id"]))

    tables = {
        _SEEN_HEADERS: SinkTable(headers.schema, "order_id"),
        _SEEN_LINES: SinkTable(lines.schema, "order_id"),
        MATCHED_LINES: SinkTable(combined_stream.drop("is_line").schema, "order_id"),
    }
    return StreamJob(combined_stream, tables, apply_batch, condense=DataFrame.distinct)


def finalize_order_line_match(warehouse: Warehouse) -> DataFrame:
    """Write lines with no order header to ``unmatched_lines``. Call after the input has ended.

    Returns both matched and unmatched lines, distinguished by the ``matched`` flag.
    """
    txn = warehouse.draft()
    header_order_ids = txn.read(_SEEN_HEADERS).select("order_id").distinct()
    orphan_lines = lookup(
        txn.read(_SEEN_LINES), header_order_ids, ["order_id"], "left_anti"
    )
    txn.replace(UNMATCHED_LINES, orphan_lines)
    snapshot = txn.publish(txn.notes)
    matched_lines = snapshot.read(MATCHED_LINES).withColumn("matched", lit(True))
    unmatched_lines = snapshot.read(UNMATCHED_LINES).withColumn("matched", lit(False))
    return matched_lines.unionByName(unmatched_lines, allowMissingColumns=True)
