"""Entry points that run the mining jobs on a data folder with their default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.mining import accounts, baskets, themes
from tillworks.sources.folder import read_shop


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that co-occur in at least three orders, with confidence and lift."""
    return baskets.basket_product_pairs(read_shop(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bundle candidates: itemsets of any size that appear in at least ten orders."""
    return baskets.frequent_itemsets(read_shop(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs with similar buyer sets, measured by Jaccard similarity."""
    return baskets.similar_products(read_shop(spark, data_dir))


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return baskets.product_pagerank(read_shop(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products that are frequently ordered together."""
    return baskets.product_communities(read_shop(spark, data_dir))


def duplicate_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify duplicate customer accounts by shared emails or phone numbers."""
    return accounts.duplicate_customer_accounts(read_shop(spark, data_dir))


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract review topics and measure which ones drive complaints in each category."""
    return themes.review_topics(read_shop(spark, data_dir))
