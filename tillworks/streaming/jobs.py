"""Registry of streaming jobs, used to start a job by name on folders of Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks import schema
from tillworks.sources.folder import read_parquet
from tillworks.streaming import csv_intake, order_feed, ratings, sales
from tillworks.streaming.runner import StreamJob, read_stream

# Each job's builder and input tables, in argument order. Products is static; the rest are streams.
STREAM_JOBS = {
    "csv_intake": (csv_intake.csv_intake, [schema.CSV_RECORDS]),
    "current_orders": (order_feed.current_orders, [schema.ORDER_CHANGES]),
    "status_totals": (order_feed.status_totals, [schema.ORDER_CHANGES]),
    "hourly_activity": (order_feed.hourly_activity, [schema.ORDER_CHANGES]),
    "stalled_orders": (order_feed.stalled_orders, [schema.ORDER_CHANGES]),
    "category_sales": (sales.category_sales, [schema.ORDER_ITEMS, schema.PRODUCTS]),
    "order_line_match": (sales.order_line_match, [schema.ORDERS, schema.ORDER_ITEMS]),
    "rating_alerts": (ratings.rating_alerts, [schema.REVIEWS]),
}


def create_stream_job(
    spark: SparkSession, name: str, paths: Sequence[str]
) -> StreamJob:
    """Create job ``name`` with default parameters. ``paths`` has one path per input table."""
    build_job, tables = STREAM_JOBS[name]
    if len(paths) != len(tables):
        raise ValueError(f"{name} reads {' and '.join(table.name for table in tables)}")

    def read_source(table: schema.Table, path: str) -> DataFrame:
        return (read_parquet if table is schema.PRODUCTS else read_stream)(
            spark, path, table
        )

    return build_job(*map(read_source, tables, paths))
