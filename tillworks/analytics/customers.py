"""Customer analytics: purchase profiles, RFM scores and retention.

Orders without order lines are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    count_if,
    datediff,
    lit,
    map_from_entries,
    size,
    struct,
    when,
)

from tillworks.analytics.totals import (
    aggregate_buyer_activity,
    buyer_totals,
    aggregate_lines,
    aggregate_reviews,
    get_orders_with_totals,
    join_orders,
)
from tillworks.functions.dates import month_number, month_start
from tillworks.functions.money import TOTAL_TYPE, zero_if_null, safe_divide
from tillworks.operators.joins import lookup
from tillworks.operators.ordered import exact_percentiles, ordered_scan
from tillworks.schema import Dataset
from tillworks.sources.scratch import materialize


def customer_profiles(shop: Dataset) -> DataFrame:
    """Return one summary row per customer, including customers with no purchases."""
    lines = join_orders(shop.order_items, shop, "customer_id")
    by_product = aggregate_lines(lines, "customer_id", "product_id")
    by_category = (
        lookup(
            by_product,
            shop.products.select("product_id", "category"),
            ["product_id"],
            "left",
        )
        .groupBy("customer_id", "category")
        .agg(count("*").alias("products"), F.sum("revenue").alias("revenue"))
    )
    sort_key = when(
        F.col("category").isNotNull(), struct(-F.col("revenue"), "category")
    )
    purchase_stats = by_category.groupBy("customer_id").agg(
        F.sum("products").alias("distinct_products"),
        F.min(sort_key)["category"].alias("top_category"),
    )
    return (
        shop.customers.join(buyer_totals(shop), "customer_id", "left")
        .join(purchase_stats, "customer_id", "left")
        .join(aggregate_reviews(shop.reviews, "customer_id"), "customer_id", "left")
        .select(
            "customer_id",
            zero_if_null("total_orders").alias("total_orders"),
            zero_if_null("total_spent").alias("total_spent"),
            "first_order_date",
            "last_order_date",
            zero_if_null("distinct_products").alias("distinct_products"),
            "top_category",
            zero_if_null("review_count").alias("total_reviews"),
        )
    )


def customer_rfm_scores(shop: Dataset) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is 1 plus the number of full quintiles of buyers who rank strictly lower, so ties get
    equal scores. This is equivalent to counting the quintile boundaries that the value exceeds,
    so twelve exact percentiles replace three global rankings of the buyers.
    """
    buyers = materialize(aggregate_buyer_activity(shop))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("total_orders"),
        "m_score": F.col("total_spent"),
    }
    metrics_df = buyers.select(
        *(col.cast(TOTAL_TYPE).alias(name) for name, col in metrics.items())
    )
    quintiles = {f"p{percent}": percent for percent in (20, 40, 60, 80)}
    bounds = exact_percentiles(
        metrics_df.unpivot([], list(metrics), "score", "merit"),
        ["score"],
        "merit",
        quintiles,
    ).agg(map_from_entries(collect_list(struct("score", array(*quintiles)))))

    def score_metric(name: str) -> Column:
        return 1 + size(
            F.filter(F.col("bounds")[name], lambda bound: metrics[name] > bound)
        )

    return (
        buyers.withColumn("bounds", bounds.scalar())
        .withColumns({name: score_metric(name) for name in metrics})
        .drop("bounds")
    )


def _aggregate_monthly_spend(shop: Dataset) -> DataFrame:
    """Aggregate order count, revenue and earliest order value by customer and month."""
    earliest_order = F.min(struct("order_date", "order_id", "revenue"))
    return (
        get_orders_with_totals(shop)
        .groupBy("customer_id", "order_month")
        .agg(
            count("*").alias("orders"),
            F.sum("revenue").alias("revenue"),
            earliest_order["revenue"].alias("earliest_value"),
        )
    )


def cohort_retention(shop: Dataset) -> DataFrame:
    """Compute retention and revenue by registration cohort and months since registration."""
    customer_cohorts = shop.customers.filter(
        F.col("registration_date").isNotNull()
    ).select("customer_id", month_start("registration_date").alias("cohort_month"))
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    cohort_activity = (
        _aggregate_monthly_spend(shop)
        .join(customer_cohorts, "customer_id")
        .withColumn(
            "month_offset", month_number("order_month") - month_number("cohort_month")
        )
        .filter(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    return cohort_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        safe_divide(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def new_vs_returning_revenue(shop: Dataset) -> DataFrame:
    """Split monthly order counts and revenue between customers' first and repeat orders."""
    # Window partitions stay small: one row per customer and month, regardless of order count.
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    monthly_spend = _aggregate_monthly_spend(shop).withColumn(
        "firsts", (F.col("order_month") == first_month).cast("int")
    )
    first_order_value = when(F.col("firsts") == 1, F.col("earliest_value")).otherwise(0)
    repeat_orders = F.col("orders") - F.col("firsts")
    return monthly_spend.groupBy("order_month").agg(
        F.sum("firsts").alias("first_orders"),
        F.sum(repeat_orders).alias("repeat_orders"),
        count_if(repeat_orders > 0).alias("returning_customers"),
        F.sum(first_order_value).alias("first_revenue"),
        F.sum(F.col("revenue") - first_order_value).alias("repeat_revenue"),
    )


def customer_order_sequence(shop: Dataset) -> DataFrame:
    """Number each customer's orders and add days since the previous order and cumulative spend."""
    orders = get_orders_with_totals(shop).select(
        "order_id", "customer_id", "order_date", F.col("revenue").alias("order_value")
    )
    return ordered_scan(
        orders,
        ["customer_id"],
        ["order_date", "order_id"],
        totals={"order_no": lit(1), "running_spent": F.col("order_value")},
        previous={"previous_date": "order_date"},
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        "order_no",
        "order_value",
        datediff("order_date", "previous_date").alias("days_since_previous"),
        "running_spent",
    )
