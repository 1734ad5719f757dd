"""Shared aggregations and joins used by most analytics queries.

Order lines and reviews are aggregated before joining. This prevents join fan-out and reduces a hot
order, product or customer key to one row before the join. Where individual lines must be joined to
their parent table, adaptive query execution splits the skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff

from tillworks.functions.dates import max_value_subquery, month_start
from tillworks.schema import Dataset


def aggregate_lines(lines: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate order lines by ``keys`` into ``line_count``, ``units`` and ``revenue``."""
    return lines.groupBy(*keys).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("subtotal").alias("revenue"),
    )


def aggregate_reviews(reviews: DataFrame, *keys: str | Column) -> DataFrame:
    """Count reviews by ``keys``, along with the count and sum of their non-null ratings."""
    return reviews.groupBy(*keys).agg(
        count("*").alias("review_count"),
        count("rating").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
    )


def get_orders_with_totals(shop: Dataset, keep_empty: bool = False) -> DataFrame:
    """Return orders with their line totals and ``order_month``.

    Orders without lines are included only if ``keep_empty`` is true.
    """
    totals = aggregate_lines(shop.order_items, "order_id")
    orders = shop.orders.withColumn("order_month", month_start("order_date"))
    return orders.join(totals, "order_id", "left" if keep_empty else "inner")


def buyer_totals(shop: Dataset) -> DataFrame:
    """Aggregate orders by customer ID, excluding orders without lines."""
    return (
        get_orders_with_totals(shop)
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            F.sum("revenue").alias("total_spent"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def aggregate_buyer_activity(shop: Dataset) -> DataFrame:
    """Return recency, frequency and spend per buyer, as of the dataset's latest order date."""
    recency = datediff(max_value_subquery(shop.orders, "order_date"), "last_order_date")
    return buyer_totals(shop).select(
        "customer_id", recency.alias("recency_days"), "total_orders", "total_spent"
    )


def _join_parent(
    df: DataFrame, parent_df: DataFrame, join_key: str, *columns: str | Column
) -> DataFrame:
    attributes = parent_df.select(join_key, *columns)
    return df.join(attributes, join_key).select(*df.columns, *attributes.columns[1:])


def join_orders(df: DataFrame, shop: Dataset, *columns: str | Column) -> DataFrame:
    """Inner join ``df`` to orders on ``order_id``, adding the given order columns."""
    return _join_parent(df, shop.orders, "order_id", *columns)


def join_products(df: DataFrame, shop: Dataset, *columns: str | Column) -> DataFrame:
    """Inner join ``df`` to products on ``product_id``, adding the given product columns."""
    return _join_parent(df, shop.products, "product_id", *columns)


def join_customers(df: DataFrame, shop: Dataset, *columns: str | Column) -> DataFrame:
    """Inner join ``df`` to customers on ``customer_id``, adding the given customer columns."""
    return _join_parent(df, shop.customers, "customer_id", *columns)
