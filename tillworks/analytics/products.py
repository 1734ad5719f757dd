"""Product analytics: ABC classification, stock cover and allocation, and supplier metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from tillworks.analytics.reports import join_order_lines, recent_orders
from tillworks.analytics.totals import aggregate_lines, aggregate_reviews, join_products
from tillworks.functions.money import (
    line_amount,
    zero_if_null,
    safe_divide,
    rounded_average,
)
from tillworks.operators.joins import lookup
from tillworks.operators.ordered import ordered_scan
from tillworks.schema import UNSHIPPED_STATUSES, Dataset


def product_abc_classes(
    shop: Dataset, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes (80%, 15% and 5% of revenue by default).

    A product's class depends on the cumulative revenue share of the products ranked above it.
    Negative net revenue is treated as 0 when computing shares.
    """
    revenues = shop.products.join(
        aggregate_lines(shop.order_items, "product_id"), "product_id", "left"
    ).select("product_id", zero_if_null("revenue").alias("revenue"))
    clamped_revenue = greatest("revenue", lit(0))
    ranked = ordered_scan(
        revenues.withColumn("descending", -col("revenue")),
        [],
        ["descending", "product_id"],
        totals={"revenue_rank": lit(1), "cumulative": clamped_revenue},
    )
    total = col("total")
    scaled_preceding_revenue = (col("cumulative") - clamped_revenue) * 100
    return ranked.withColumn("total", ranked.agg(F.max("cumulative")).scalar()).select(
        "product_id",
        "revenue",
        "revenue_rank",
        safe_divide(col("cumulative"), total).alias("cumulative_share"),
        when(scaled_preceding_revenue < total * a_percent, "A")
        .when(scaled_preceding_revenue < total * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def stock_cover(shop: Dataset, period_days: int = 31) -> DataFrame:
    """Compute days of stock cover per product from sales in the last ``period_days`` days."""
    recent_sales = aggregate_lines(
        join_order_lines(recent_orders(shop, period_days - 1), shop), "product_id"
    )
    stock = col("stock_quantity").cast("long")
    units_sold = zero_if_null("units")
    return shop.products.join(recent_sales, "product_id", "left").select(
        "product_id",
        "stock_quantity",
        units_sold.alias("recent_units"),
        when(stock.isNull(), "unknown")
        .when(stock <= 0, "out")
        .when(units_sold <= 0, "idle")
        .when(stock < units_sold, "low")
        .otherwise("ok")
        .alias("stock_state"),
        when(
            (stock > 0) & (units_sold > 0), safe_divide(stock * period_days, units_sold)
        ).alias("days_of_cover"),
    )


def supplier_scorecard(shop: Dataset) -> DataFrame:
    """Aggregate product count, stock value, sales and ratings per supplier, including null."""
    stock_value = line_amount(col("stock_quantity"), col("price"))
    supplier_metrics = (
        shop.products.join(
            aggregate_lines(shop.order_items, "product_id"), "product_id", "left"
        )
        .join(aggregate_reviews(shop.reviews, "product_id"), "product_id", "left")
        .groupBy("supplier")
        .agg(
            count("*").alias("product_count"),
            count_if(col("line_count").isNull()).alias("unsold_products"),
            zero_if_null(F.sum(stock_value)).alias("stock_value"),
            zero_if_null(F.sum("revenue")).alias("revenue"),
            zero_if_null(F.sum("review_count")).alias("review_count"),
            rounded_average(F.sum("rating_sum"), F.sum("rating_count")).alias(
                "average_rating"
            ),
        )
    )
    order_counts = (
        join_products(shop.order_items, shop, "supplier")
        .groupBy("supplier")
        .agg(count_distinct("order_id").alias("total_orders"))
    )
    return lookup(
        supplier_metrics, order_counts, ["supplier"], "left", nulls_match=True
    ).select(
        "supplier",
        "product_count",
        "unsold_products",
        "stock_value",
        zero_if_null("total_orders").alias("total_orders"),
        "revenue",
        "review_count",
        "average_rating",
    )


def open_order_allocation(shop: Dataset) -> DataFrame:
    """Allocate each product's stock to unshipped order lines, oldest order first (FIFO).

    Lines may be partially allocated, and incomplete orders retain their allocations.
    Null or negative stock is treated as 0. Lines for a hot product key are split across tasks.
    """
    unshipped_orders = shop.orders.filter(col("status").isin(*UNSHIPPED_STATUSES))
    lines = shop.order_items.select(
        "order_item_id", "order_id", "product_id", "quantity"
    )
    cumulative_demand = ordered_scan(
        lookup(
            lines.filter("quantity > 0"),
            unshipped_orders.select("order_id", "order_date"),
            ["order_id"],
        ),
        ["product_id"],
        ["order_date", "order_id", "order_item_id"],
        totals={"wanted_so_far": col("quantity")},
    )
    stock = shop.products.select("product_id", "stock_quantity")
    quantity = col("quantity")
    cumulative_shortfall = greatest(
        col("wanted_so_far") - greatest("stock_quantity", lit(0)), lit(0)
    )
    shortfall = least(cumulative_shortfall, quantity).cast("int")
    allocations = lookup(cumulative_demand, stock, ["product_id"], "left").select(
        *lines.columns,
        (quantity - shortfall).alias("allocated_units"),
        shortfall.alias("short_units"),
    )
    order_completeness = allocations.groupBy("order_id").agg(
        (F.max("short_units") == 0).alias("order_complete")
    )
    return lookup(allocations, order_completeness, ["order_id"])
