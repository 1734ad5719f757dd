"""Order maintenance: apply the change feed, cascade deletes and correct totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.analytics.order_flow import (
    CHANGE_ORDER_COLUMNS,
    is_delete,
    get_latest_changes,
)
from tillworks.analytics.totals import get_orders_with_totals
from tillworks.functions.money import zero_if_null
from tillworks.schema import ORDERS, Dataset
from tillworks.session import limit_task_size, run_concurrently
from tillworks.sources import updates
from tillworks.sources.scratch import (
    materialize,
    materialized,
    release,
    materialize_and_release,
)
from tillworks.sources.warehouse import Transaction, Snapshot, Warehouse

REMOVED_ORDERS = "removed_orders"


def store_orders_by_month(warehouse: Warehouse, orders: DataFrame) -> Snapshot:
    """Publish ``orders`` partitioned by month, since the change feed mostly touches recent months."""
    txn = warehouse.draft()
    txn.replace("orders", ORDERS.conform(orders), month_of="order_date")
    return txn.publish()


def apply_order_changes(warehouse: Warehouse, changes: DataFrame) -> Snapshot:
    """Apply the latest change for each order in the feed, without validation.

    Only the month partitions that an order is written to or removed from get new files.
    """
    txn = warehouse.revise()
    with materialized(
        warehouse.spark, get_latest_changes(changes, "order_id")
    ) as latest:
        updates.replace_rows(
            txn, "orders", latest.select("order_id"), latest.filter(~is_delete())
        )
    return txn.publish()


def cascade_order_deletes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Delete the orders whose latest change is a delete, cascading to their order lines.

    Returns one audit row per deleted order. The same rows are appended to ``removed_orders``.
    """
    txn = warehouse.revise()
    with limit_task_size(txn.read("order_items")):
        audit_rows = remove_orders(txn, get_deleted_order_ids(changes))
    txn.publish()
    return audit_rows


def get_deleted_order_ids(changes: DataFrame) -> DataFrame:
    """Return the ids of the orders whose latest change is a delete."""
    latest = get_latest_changes(
        changes.select("order_id", "op", *CHANGE_ORDER_COLUMNS), "order_id"
    )
    return latest.filter(is_delete()).select("order_id")


def remove_orders(txn: Transaction, order_ids: DataFrame) -> DataFrame:
    """Cascade-delete ``order_ids``, which must be distinct, in ``txn`` and return the audit rows."""
    requested_ids = materialize(order_ids)
    orders = updates.lookup_rows(
        txn, "orders", requested_ids, ["order_id", "customer_id", "order_date"]
    )
    key_lookup = updates.KeyLookup(
        materialize_and_release(orders.rows.select("order_id"), requested_ids)
    )
    lines = updates.lookup_rows(
        txn, "order_items", key_lookup, ["order_id", "quantity", "subtotal"]
    )
    matches = {"orders": orders, "order_items": lines}
    run_concurrently(
        txn.spark,
        lambda name: updates.delete(txn, name, key_lookup, matches[name].files),
        matches,
    )

    removed = get_orders_with_totals(
        Dataset(lambda name: matches[name].rows), keep_empty=True
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        zero_if_null("line_count").alias("lines_removed"),
        zero_if_null("revenue").alias("revenue_removed"),
    )
    if REMOVED_ORDERS not in txn.tables:
        txn.define(REMOVED_ORDERS, removed.schema)
    audit_rows = txn.append(REMOVED_ORDERS, removed)
    release(orders.rows, key_lookup.keys, lines.rows)
    return audit_rows


def correct_order_totals(warehouse: Warehouse, shop: Dataset) -> DataFrame:
    """Publish ``shop``'s orders with each total recomputed from its lines (0 if it has none).

    Returns each order's stated and recomputed totals, with a ``corrected`` flag.
    """
    orders = materialize(
        get_orders_with_totals(shop, keep_empty=True)
        .withColumns(
            {
                "stated_total": col("total_amount"),
                "total_amount": zero_if_null("revenue"),
            }
        )
        .select(
            *ORDERS.columns,
            zero_if_null("line_count").alias("line_count"),
            "stated_total",
        )
    )
    warehouse.copy_in(Dataset.of(orders=orders), ["orders"])
    is_corrected = ~col("stated_total").eqNullSafe(col("total_amount"))
    return orders.select(
        "order_id",
        "line_count",
        "stated_total",
        "total_amount",
        is_corrected.alias("corrected"),
    )
