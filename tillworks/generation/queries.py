"""Generation and sampling queries that take their sizes and inputs from a data directory.

Monetary columns are returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics.totals import join_orders
from tillworks.functions.money import cast_decimals_to_double
from tillworks.generation import subset, tables
from tillworks.operators.sampling import Population, sample_with_replacement
from tillworks.sources.folder import read_shop
from tillworks.sources.warehouse import Warehouse


def invented_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic customers, matching the source table's row count."""
    return tables.generate_customers(
        spark, read_shop(spark, data_dir).customers.count()
    )


def masked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask customer names and contact details with synthetic values for use in development."""
    return tables.mask_customers(read_shop(spark, data_dir).customers)


def invented_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic products, matching the source table's row count."""
    return cast_decimals_to_double(
        tables.generate_products(spark, read_shop(spark, data_dir).products.count())
    )


def invented_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic orders for existing customers, averaging two per customer."""
    customers_df = read_shop(spark, data_dir).customers.select(
        "customer_id", "registration_date"
    )
    customers = Population.stored(customers_df, "customer_id")
    return cast_decimals_to_double(
        tables.generate_orders(spark, customers, 2 * customers.size)
    )


def invented_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic order lines for existing orders and products, averaging 2.5 per order."""
    shop = read_shop(spark, data_dir)
    orders = Population.stored(shop.orders.select("order_id"), "order_id")
    products = Population.stored(
        shop.products.select("product_id", "price"), "product_id"
    )
    return cast_decimals_to_double(
        tables.generate_order_items(spark, orders, products, 5 * orders.size // 2)
    )


def invented_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic reviews for existing purchases, three per ten order lines."""
    shop = read_shop(spark, data_dir)
    lines = shop.order_items.select("order_item_id", "order_id", "product_id")
    purchases = Population.stored(
        join_orders(lines, shop, "customer_id", "order_date"), "order_item_id"
    )
    return tables.generate_reviews(spark, purchases, 3 * purchases.size // 10)


def sampled_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample order lines with replacement, using a sampling fraction of 0.3."""
    lines = Population.stored(read_shop(spark, data_dir).order_items, "order_item_id")
    sample_size = 3 * lines.size // 10
    return cast_decimals_to_double(
        sample_with_replacement(spark, lines, sample_size, tables.DEFAULT_SEED)
    )


def customer_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a one-in-ten sample of customers and count the copied rows per customer."""
    subset_version = subset.copy_customer_subset(
        read_shop(spark, data_dir), Warehouse.temporary(spark)
    )
    return subset.customer_row_counts(subset_version.dataset())
