"""Maintain the product report incrementally from new and updated rows, avoiding a full recompute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.analytics.reports import product_report
from tillworks.analytics.totals import aggregate_lines, aggregate_reviews
from tillworks.functions.money import TOTAL_TYPE, zero_if_null
from tillworks.maintenance.merges import is_change, upsert_valid_rows
from tillworks.schema import ORDER_ITEMS, REVIEWS, Dataset, Table
from tillworks.session import run_concurrently
from tillworks.sources import updates
from tillworks.sources.scratch import materialized
from tillworks.sources.warehouse import Snapshot, Warehouse

PRODUCT_TOTALS = "product_totals"
_MEASURES = ("units", "revenue", "review_count", "rating_count", "rating_sum")


def store_product_totals(warehouse: Warehouse) -> Snapshot:
    """Aggregate all order lines and reviews by product and store the totals.

    This is the only full scan. It needs to be rerun only after another job changes those tables.
    """
    txn = warehouse.revise()
    contributions = _signed_contributions(txn.read("order_items"), txn.read("reviews"))
    totals = updates.sum_by(contributions, ["product_id"])
    txn.replace(
        PRODUCT_TOTALS, totals.withColumn("revenue", col("revenue").cast(TOTAL_TYPE))
    )
    return txn.publish({PRODUCT_TOTALS: "current"})


def refresh_product_totals(warehouse: Warehouse, staged: Dataset) -> Snapshot:
    """Upsert the valid staged order lines and reviews, and apply the deltas to the totals.

    Each changed row adds its own values and subtracts those of the row it replaces, which may
    belong to another product. Rows and totals are published atomically, so the job is
    idempotent. Totals that are missing, or stale after another job's changes, are fully
    recomputed first.
    """
    if PRODUCT_TOTALS not in warehouse.current().notes:
        store_product_totals(warehouse)
    txn = warehouse.revise()

    def merge(table: Table) -> DataFrame:
        return upsert_valid_rows(txn, table, staged[table.name]).filter(is_change())

    new_rows = run_concurrently(warehouse.spark, merge, (ORDER_ITEMS, REVIEWS))
    old_rows = [
        df.filter(col("stored").isNotNull()).select("stored.*") for df in new_rows
    ]
    deltas = _signed_contributions(*new_rows).unionByName(
        _signed_contributions(*old_rows, sign=-1)
    )
    with materialized(warehouse.spark, deltas) as materialized_deltas:
        updates.add_to_counters(
            txn, PRODUCT_TOTALS, materialized_deltas, ["product_id"]
        )
    return txn.publish(txn.notes)


def build_product_report_from_totals(snapshot: Snapshot) -> DataFrame:
    """Build the product report from the stored totals, without scanning order lines or reviews."""
    totals = snapshot.read(PRODUCT_TOTALS)
    return product_report(snapshot.read("products").join(totals, "product_id", "left"))


def _signed_contributions(
    lines: DataFrame, reviews: DataFrame, sign: int = 1
) -> DataFrame:
    aggregates = aggregate_lines(lines, "product_id").unionByName(
        aggregate_reviews(reviews, "product_id"), allowMissingColumns=True
    )
    return aggregates.select(
        "product_id", *((zero_if_null(name) * sign).alias(name) for name in _MEASURES)
    )
