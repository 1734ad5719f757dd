"""Run streaming jobs over all available data in a folder. Amounts are returned as doubles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.money import cast_decimals_to_double
from tillworks.schema import (
    CSV_RECORDS,
    ORDER_CHANGES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
)
from tillworks.sources.folder import SHOP_PREFIX, STAGE_PREFIX, table_path
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming import csv_intake, journal, order_feed, ratings, sales
from tillworks.streaming.jobs import create_stream_job


def _run_to_completion(spark: SparkSession, job: str, *paths: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    create_stream_job(spark, job, paths).catch_up(warehouse)
    return warehouse


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV records into typed tables, quarantine malformed ones and return file counts."""
    warehouse = _run_to_completion(
        spark, "csv_intake", table_path(data_dir, CSV_RECORDS)
    )
    return csv_intake.intake_summary(warehouse.current())


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders from the change feed and return each order's current state."""
    warehouse = _run_to_completion(
        spark, "current_orders", table_path(data_dir, ORDER_CHANGES)
    )
    return cast_decimals_to_double(
        journal.read(warehouse.current(), order_feed.CURRENT_ORDERS)
    )


def stream_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current order counts and amounts per order date and status."""
    warehouse = _run_to_completion(
        spark, "status_totals", table_path(data_dir, ORDER_CHANGES)
    )
    return cast_decimals_to_double(warehouse.current().read(order_feed.STATUS_TOTALS))


def stream_hourly_order_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated order changes per hour, including late arrivals."""
    warehouse = _run_to_completion(
        spark, "hourly_activity", table_path(data_dir, ORDER_CHANGES)
    )
    return warehouse.current().read(order_feed.HOURLY_ACTIVITY)


def stream_stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for open orders with no activity for more than three days."""
    warehouse = _run_to_completion(
        spark, "stalled_orders", table_path(data_dir, ORDER_CHANGES)
    )
    return journal.read(warehouse.current(), order_feed.STALLED_ORDERS)


def stream_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category sales report, updated incrementally as order lines arrive."""
    paths = [
        table_path(data_dir, table, SHOP_PREFIX) for table in (ORDER_ITEMS, PRODUCTS)
    ]
    warehouse = _run_to_completion(spark, "category_sales", *paths)
    return cast_decimals_to_double(warehouse.current().read(sales.CATEGORY_SALES))


def stream_order_line_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order line stream to the order stream, keeping unmatched lines."""
    paths = [
        table_path(data_dir, table, STAGE_PREFIX) for table in (ORDERS, ORDER_ITEMS)
    ]
    return cast_decimals_to_double(
        sales.finalize_order_line_match(
            _run_to_completion(spark, "order_line_match", *paths)
        )
    )


def stream_rating_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each product's ratings over sliding four-week windows and flag low averages."""
    warehouse = _run_to_completion(
        spark, "rating_alerts", table_path(data_dir, REVIEWS, SHOP_PREFIX)
    )
    return journal.read(warehouse.current(), ratings.RATING_WINDOWS)
