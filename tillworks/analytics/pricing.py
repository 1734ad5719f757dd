"""Catalog pricing, discount and return rate analytics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from tillworks.analytics.totals import join_products
from tillworks.functions.money import line_amount, safe_divide, sum_where
from tillworks.operators.joins import lookup
from tillworks.schema import Dataset


def line_catalog_pricing(shop: Dataset) -> DataFrame:
    """Compute each line's subtotal at catalog price and the discount from that subtotal."""
    prices = shop.products.select("product_id", col("price").alias("catalog_price"))
    list_subtotal = line_amount(col("quantity"), col("catalog_price"))
    return shop.order_items.join(prices, "product_id", "left").select(
        "order_item_id",
        "product_id",
        "quantity",
        "subtotal",
        "catalog_price",
        list_subtotal.alias("list_subtotal"),
        (list_subtotal - col("subtotal")).alias("discount_amount"),
    )


def sales_by_discount_depth(
    shop: Dataset, bands: Sequence[int] = (1, 10, 20, 30, 50)
) -> DataFrame:
    """Aggregate sales and revenue forgone against list prices by category and discount band.

    Each line is assigned the highest percentage threshold in ``bands`` that its discount meets,
    or band 0 if it meets none. Lines without a positive quantity and list price are excluded.
    """
    list_subtotal = line_amount(col("quantity"), col("price"))
    discount = list_subtotal - col("subtotal")
    matching_bands = [
        when(discount * 100 >= list_subtotal * band, band) for band in bands
    ]
    return (
        join_products(shop.order_items, shop, "category", "price")
        .filter("quantity > 0 AND price > 0")
        .groupBy(
            "category", greatest(lit(0), *matching_bands).alias("discount_from_percent")
        )
        .agg(
            count("*").alias("line_count"),
            safe_divide(F.sum("quantity"), count("*")).alias("units_per_line"),
            F.sum("subtotal").alias("revenue"),
            F.sum(discount).alias("revenue_forgone"),
        )
    )


def product_return_rates(shop: Dataset, prior_units: int = 50) -> DataFrame:
    """Compute each product's smoothed return rate and its category's return rate.

    A line with a negative quantity is a return. ``damped_rate`` applies Bayesian smoothing with
    ``prior_units`` pseudo-sales at the category rate, so one return cannot dominate a small sample.
    Products with only returns are included. Both rates are null for a category with no sales.
    """
    quantity = col("quantity")
    totals = shop.order_items.groupBy("product_id").agg(
        sum_where(quantity > 0, quantity).alias("units_sold"),
        (-sum_where(quantity < 0, quantity)).alias("units_returned"),
        (-sum_where(quantity < 0, col("subtotal"))).alias("refunds"),
    )
    products = join_products(
        totals.filter("units_sold > 0 OR units_returned > 0"), shop, "category"
    )
    category_rate = safe_divide(F.sum("units_returned"), F.sum("units_sold")).alias(
        "category_rate"
    )
    smoothed_returns = col("units_returned") + col("category_rate") * prior_units
    return lookup(
        products, products.groupBy("category").agg(category_rate), ["category"]
    ).withColumn(
        "damped_rate", safe_divide(smoothed_returns, col("units_sold") + prior_units)
    )
