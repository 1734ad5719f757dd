"""Backtest the models on a data folder with default parameters. Monetary columns are doubles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.money import cast_decimals_to_double
from tillworks.models import customers, orders, products, reviews
from tillworks.sources.folder import read_shop


def customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each customer places no order for 90 days."""
    return customers.customer_churn(read_shop(spark, data_dir))


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each buyer's 90-day spend to identify future high-value customers."""
    return cast_decimals_to_double(
        customers.customer_spend_forecast(read_shop(spark, data_dir))
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(
        customers.customer_segments(read_shop(spark, data_dir))
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units per category over four weeks for inventory planning."""
    return orders.category_demand_forecast(read_shop(spark, data_dir))


def order_cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of each new order."""
    return orders.order_cancellation_risk(read_shop(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each buyer that they have not yet purchased."""
    return products.product_recommendations(read_shop(spark, data_dir))


def product_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new product's category from its name and description."""
    return products.product_category_classifier(read_shop(spark, data_dir))


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a customer's rating of a product from historical ratings."""
    return reviews.rating_prediction(read_shop(spark, data_dir))


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the star rating of each new or unrated review from its text."""
    return reviews.review_sentiment(read_shop(spark, data_dir))
