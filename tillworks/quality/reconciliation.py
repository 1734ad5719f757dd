"""Reconcile reports with base tables and exports with the change feed, and diff snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    col,
    count,
    equal_null,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillworks.analytics import reports
from tillworks.analytics.order_flow import is_delete, get_latest_changes
from tillworks.analytics.totals import buyer_totals, join_customers
from tillworks.functions.dates import days_before_latest
from tillworks.functions.money import zero_if_null
from tillworks.operators.frames import union_all
from tillworks.quality.screening import get_valid_rows
from tillworks.schema import ORDERS, TABLES, TEXT, Dataset, Table
from tillworks.sources.warehouse import Snapshot


def report_reconciliation(shop: Dataset) -> DataFrame:
    """Reconcile the totals by product, category and customer against the base tables.

    ``missing`` is the amount a view omits because of orphan rows, so it is 0 for valid data.
    """
    sales_measures = {
        "revenue": F.sum("total_revenue"),
        "units": F.sum("total_units_sold"),
    }
    view_totals = {
        "by_product": _compute_totals(
            reports.product_performance_with_reviews(shop),
            **sales_measures,
            reviews=F.sum("review_count"),
        ),
        "by_category": _compute_totals(
            reports.category_sales_summary(shop), **sales_measures
        ),
        "by_customer": _compute_totals(
            join_customers(buyer_totals(shop), shop), revenue=F.sum("total_spent")
        ),
    }
    base_totals = _compute_totals(
        shop.order_items, revenue=F.sum("subtotal"), units=F.sum("quantity")
    ).union(_compute_totals(shop.reviews, reviews=count("*")))
    missing = col("expected") - col("total")
    return (
        union_all(
            totals.withColumn("view", lit(name)) for name, totals in view_totals.items()
        )
        .join(base_totals.toDF("measure", "expected"), "measure")
        .select("view", "measure", col("total").alias("reported"), "expected", missing)
        .toDF("view", "measure", "reported", "expected", "missing")
    )


def _compute_totals(rows: DataFrame, **measures: Column) -> DataFrame:
    agg_exprs = [
        zero_if_null(total).cast("decimal(38,2)").alias(name)
        for name, total in measures.items()
    ]
    return rows.agg(*agg_exprs).unpivot([], list(measures), "measure", "total")


def feed_export_mismatches(
    stored_orders: DataFrame,
    changes: DataFrame,
    exported_orders: DataFrame,
    lookback_days: int = 14,
) -> DataFrame:
    """Find mismatches between an export and ``stored_orders`` with the change feed applied.

    The export should contain the last ``lookback_days`` of stored orders and all newer orders.
    ``mismatch`` is one of:

    - 'differs': both sides have the order, with different values in ``differing_columns``;
    - 'not_exported': an order within the export window is missing from the export;
    - 'unusable': every exported row for the order fails validation;
    - 'deleted' or 'unknown': the exported order was deleted by the feed, or is in neither source.

    ``changed_at`` is null if the feed has no changes for the order.
    """
    order_struct = struct(*ORDERS.columns)
    latest_changes = get_latest_changes(changes, "order_id").select(
        "order_id", "changed_at", when(~is_delete(), order_struct).alias("fed")
    )
    window_start = days_before_latest(stored_orders, "order_date", lookback_days - 1)
    # Check the export window against the stored order date, since the feed may have corrected it.
    expected_df = (
        _as_struct(stored_orders, ORDERS, "stored")
        .join(latest_changes, "order_id", "full")
        .select(
            "order_id",
            "changed_at",
            when(isnull("changed_at"), col("stored"))
            .otherwise(col("fed"))
            .alias("new"),
            (isnull("stored") | (col("stored.order_date") >= window_start)).alias(
                "due"
            ),
        )
    )
    exported_ids = (
        exported_orders.select("order_id", lit(True).alias("offered"))
        .dropna()
        .distinct()
    )
    valid_df = _as_struct(get_valid_rows(exported_orders, ORDERS), ORDERS, "old")
    unmatched_reason = when(isnull("changed_at"), "unknown").otherwise("deleted")
    mismatch = (
        when(isnull("offered"), when(col("due") & isnotnull("new"), "not_exported"))
        .when(isnull("new"), unmatched_reason)
        .when(isnull("old"), "unusable")
        .when(col("old") != col("new"), "differs")
    )
    return (
        expected_df.join(
            exported_ids.join(valid_df, "order_id", "left"), "order_id", "full"
        )
        .select(
            "order_id",
            "changed_at",
            mismatch.alias("mismatch"),
            array_join(_differing_columns(ORDERS), ",").alias("differing_columns"),
        )
        .dropna(subset="mismatch")
    )


def version_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Count inserted, deleted and updated rows per table, and updates per ``column_name``.

    Rows with a null ``column_name`` are the table totals. Files shared by both snapshots cannot
    contain changes and are skipped.
    """

    def diff_table(table: Table) -> DataFrame:
        old_files, new_files = (
            set(snapshot.read(table.name).inputFiles()) for snapshot in (before, after)
        )
        old_df = _as_struct(
            before.read_files(table.name, old_files - new_files), table, "old"
        )
        new_df = _as_struct(
            after.read_files(table.name, new_files - old_files), table, "new"
        )
        columns_with_total = array_append(
            _differing_columns(table), lit(None).cast(TEXT)
        )
        return old_df.join(new_df, table.key, "full").select(
            lit(table.name).alias("table_name"),
            _change_type().alias("change"),
            explode_outer(columns_with_total).alias("column_name"),
        )

    return (
        union_all(map(diff_table, TABLES.values()))
        .dropna(subset="change")
        .groupBy("table_name", "change", "column_name")
        .agg(count("*").alias("row_count"))
    )


def _as_struct(rows: DataFrame, table: Table, alias: str) -> DataFrame:
    return rows.select(table.key, struct(*table.columns).alias(alias))


def _change_type() -> Column:
    """Return the change type between the ``old`` and ``new`` rows, or null if they are equal."""
    return when(
        ~equal_null("old", "new"),
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .otherwise("updated"),
    )


def _differing_columns(table: Table) -> Column:
    """Return the column names where ``old`` and ``new`` differ, or null if either row is missing."""
    changed_names = [
        when(~equal_null(f"old.{name}", f"new.{name}"), name) for name in table.columns
    ]
    return when(
        isnotnull("old") & isnotnull("new"), array_compact(array(changed_names))
    )
