"""Sketch-based approximations for queries whose exact result requires a large shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_format,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
)

from tillworks.analytics.totals import join_orders, join_products
from tillworks.functions.dates import month_start
from tillworks.schema import Dataset
from tillworks.session import get_shuffle_partitions

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, since a single task merges all per-partition sketches."""
    spark = df.sparkSession
    return df.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def monthly_buyer_sketches(shop: Dataset) -> DataFrame:
    """Return the line count and a mergeable HLL sketch of buyers per category and month."""
    month = month_start("order_date").alias("order_month")
    lines = join_products(
        join_orders(shop.order_items, shop, "customer_id", month), shop, "category"
    )
    return lines.groupBy("category", "order_month").agg(
        count("*").alias("line_count"),
        hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("buyers"),
    )


def approx_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct buyers per category by month, year and 'all'."""
    month = date_format("order_month", "yyyy-MM")
    periods = array(month, date_format("order_month", "yyyy"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def approx_line_value_quantiles(
    shop: Dataset, percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate quantiles of the order line subtotal per category."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        col("subtotal").cast("double"), probabilities, QUANTILE_ACCURACY
    )
    return (
        _limit_partitions(join_products(shop.order_items, shop, "category"))
        .groupBy("category")
        .agg(count("*").alias("line_count"), quantiles.alias("quantiles"))
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percentile"))
        .select(
            "category",
            "percentile",
            "line_count",
            get("quantiles", "place").alias("approx_subtotal"),
        )
    )


def approx_best_sellers(shop: Dataset, min_share: float = 0.002) -> DataFrame:
    """Find the products on at least ``min_share`` of all lines without counting every product.

    A frequent-items sketch yields at most 2 / ``min_share`` candidates with no false negatives.
    A second pass counts only those candidates to remove false positives.
    """
    lines = shop.order_items.select("product_id")
    frequent_items = _limit_partitions(lines).stat.freqItems(
        ["product_id"], min_share / 2
    )
    candidates = frequent_items.select(
        explode("product_id_freqItems").alias("product_id")
    )
    return (
        lines.join(broadcast(candidates), "product_id", "left_semi")
        .groupBy("product_id")
        .agg(count("*").alias("approx_lines"))
        .withColumn("total_lines", lines.agg(count("*")).scalar())
        .filter(col("approx_lines") >= col("total_lines") * Decimal(str(min_share)))
    )
