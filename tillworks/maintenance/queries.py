"""Dry runs of the maintenance jobs, which leave the data folder unchanged.

Each job starts from the folder's validated tables and writes its changes to a temporary warehouse.
Monetary columns are returned as doubles.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics.totals import get_orders_with_totals
from tillworks.functions.money import cast_decimals_to_double
from tillworks.maintenance import (
    accounts,
    erasure,
    layouts,
    merges,
    orders,
    product_totals,
)
from tillworks.quality import reconciliation
from tillworks.schema import Dataset
from tillworks.session import run_concurrently
from tillworks.sources.folder import (
    read_changes,
    read_requests,
    read_shop,
    read_stage,
    create_temp_warehouse,
)
from tillworks.sources.scratch import create_scratch_folder
from tillworks.sources.warehouse import Warehouse


def warehouse_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the incremental export, upsert it into all five tables and count the outcomes."""
    return merges.merge_export(
        create_temp_warehouse(spark, data_dir), read_stage(spark, data_dir)
    )


def warehouse_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incremental export and diff the old and new snapshots by table and column."""
    warehouse = create_temp_warehouse(spark, data_dir)
    before = warehouse.current()
    merges.merge_export(warehouse, read_stage(spark, data_dir))
    return reconciliation.version_changes(before, warehouse.current())


def feed_export_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders and columns that differ between the change feed and the incremental export."""
    stored = read_shop(spark, data_dir).orders
    exported = read_stage(spark, data_dir).orders
    return reconciliation.feed_export_mismatches(
        stored, read_changes(spark, data_dir), exported
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the customers who requested erasure, with all their rows, and summarize the deletions."""
    requests = read_requests(spark, data_dir)
    return cast_decimals_to_double(
        erasure.erase_customers(create_temp_warehouse(spark, data_dir), requests)
    )


def customer_account_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate accounts and return the totals for each surviving customer."""
    merged = accounts.merge_accounts(create_temp_warehouse(spark, data_dir))
    return cast_decimals_to_double(accounts.summarize_merged_accounts(merged))


def product_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new products and price and stock changes, and return each product's merge action."""
    warehouse = create_temp_warehouse(spark, data_dir, "products")
    return cast_decimals_to_double(
        merges.upsert_products(warehouse, read_stage(spark, data_dir).products)
    )


def customer_history_merge(
    spark: SparkSession, data_dir: str, load_date: date = date(2025, 1, 15)
) -> DataFrame:
    """Merge changed customer records, retaining their previous versions (SCD Type 2)."""
    warehouse = Warehouse.temporary(spark)
    merges.init_customer_history(warehouse, read_shop(spark, data_dir).customers)
    staged = read_stage(spark, data_dir).customers
    return merges.merge_customer_history(warehouse, staged, load_date)


def product_performance_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the product report incrementally from new and updated rows."""
    warehouse = create_temp_warehouse(
        spark, data_dir, "products", "order_items", "reviews"
    )
    product_totals.store_product_totals(warehouse)
    refreshed = product_totals.refresh_product_totals(
        warehouse, read_stage(spark, data_dir)
    )
    return cast_decimals_to_double(
        product_totals.build_product_report_from_totals(refreshed)
    )


def order_change_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the month-partitioned orders table."""
    warehouse = Warehouse.temporary(spark)
    orders.store_orders_by_month(warehouse, read_shop(spark, data_dir).orders)
    snapshot = orders.apply_order_changes(warehouse, read_changes(spark, data_dir))
    return cast_decimals_to_double(snapshot.read("orders"))


def order_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed's deletes to orders and their lines, and return the deleted orders."""
    warehouse = create_temp_warehouse(spark, data_dir, "orders", "order_items")
    return cast_decimals_to_double(
        orders.cascade_order_deletes(warehouse, read_changes(spark, data_dir))
    )


def order_total_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each order's total from its lines and flag the corrected orders."""
    shop = read_shop(spark, data_dir)
    return cast_decimals_to_double(
        orders.correct_order_totals(Warehouse.temporary(spark), shop)
    )


def order_line_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the denormalized order line fact table, partitioned by month, and return it as written."""
    fact = layouts.order_line_fact(read_shop(spark, data_dir))
    path = f"{create_scratch_folder(spark, 'marts')}/order_line_fact"
    return cast_decimals_to_double(layouts.write_partitioned(fact, path, "order_month"))


def bucketed_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket orders and lines by order id, and compute order totals from the bucketed tables."""
    shop = read_shop(spark, data_dir)
    folder = create_scratch_folder(spark, "buckets")
    run_concurrently(
        spark,
        lambda name: layouts.write_bucketed(shop[name], f"bucketed_{name}", folder),
        ("orders", "order_items"),
    )
    bucketed = Dataset(lambda name: layouts.read_bucketed(spark, f"bucketed_{name}"))
    columns = (
        "order_id",
        "customer_id",
        "order_date",
        "line_count",
        "units",
        "revenue",
    )
    return cast_decimals_to_double(get_orders_with_totals(bucketed).select(*columns))
