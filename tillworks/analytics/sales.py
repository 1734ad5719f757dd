"""Sales analytics by time period, geography and order status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    first,
    grouping,
    lead,
    row_number,
    sequence,
    size,
    sort_array,
    weekday,
    when,
)

from tillworks.analytics.totals import (
    buyer_totals,
    aggregate_lines,
    get_orders_with_totals,
    join_orders,
    join_products,
)
from tillworks.functions.dates import max_value_subquery, month_number, month_start
from tillworks.functions.money import zero_if_null, safe_divide, sum_where
from tillworks.operators.joins import lookup
from tillworks.operators.ordered import exact_percentiles
from tillworks.schema import STATUSES, Dataset
from tillworks.sources.scratch import materialize


def daily_revenue_trend(shop: Dataset) -> DataFrame:
    """Return gap-filled daily revenue with a 7-day moving average and a running total."""
    daily_sales = (
        get_orders_with_totals(shop, keep_empty=True)
        .groupBy(col("order_date").alias("day"))
        .agg(
            count("line_count").alias("total_orders"), F.sum("revenue").alias("revenue")
        )
    )
    # The unpartitioned windows below are safe because there is only one row per day.
    gap_end = coalesce(date_sub(lead("day").over(Window.orderBy("day")), 1), "day")
    date_spine = daily_sales.withColumn("gap_end", gap_end).withColumn(
        "order_date", explode(sequence("day", "gap_end"))
    )
    is_observed_day = col("order_date") == col("day")
    filled_sales = date_spine.select(
        "order_date",
        zero_if_null(when(is_observed_day, col("total_orders"))).alias("total_orders"),
        zero_if_null(when(is_observed_day, col("revenue"))).alias("revenue"),
    )
    date_window = Window.orderBy("order_date")
    rolling_window = date_window.rowsBetween(-6, Window.currentRow)
    return filled_sales.withColumns(
        {
            "revenue_7d_avg": safe_divide(
                F.sum("revenue").over(rolling_window), count("*").over(rolling_window)
            ),
            "running_revenue": F.sum("revenue").over(date_window),
        }
    )


def daily_category_sales(shop: Dataset) -> DataFrame:
    """Aggregate order lines by category and day, excluding lines with no order or product match."""
    lines = join_products(
        join_orders(shop.order_items, shop, "order_date"), shop, "category"
    )
    return aggregate_lines(lines, "category", "order_date")


def unusual_sales_days(
    shop: Dataset, lookback_weeks: int = 7, factor: int = 2
) -> DataFrame:
    """Find days when category revenue is above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the median for the same weekday over the previous ``lookback_weeks``, so it is
    robust to earlier outliers. Days without sales count as 0, so outages are flagged as a 'slump'.
    """
    daily_sales = materialize(daily_category_sales(shop))
    date_range = sequence("first_day", max_value_subquery(shop.orders, "order_date"))
    date_spine = (
        daily_sales.groupBy("category")
        .agg(F.min("order_date").alias("first_day"))
        .select("category", date_range.alias("days"))
        .select("category", explode("days").alias("order_date"))
    )
    weekday_window = Window.partitionBy("category", weekday("order_date")).orderBy(
        "order_date"
    )
    prior_revenues = sort_array(
        collect_list("revenue").over(weekday_window.rowsBetween(-lookback_weeks, -1))
    )
    revenue = col("revenue")
    baseline = col("usual_revenue")
    anomaly_type = when(revenue > baseline * factor, "spike").when(
        revenue * factor < baseline, "slump"
    )
    return (
        date_spine.join(daily_sales, ["category", "order_date"], "left")
        .select("category", "order_date", zero_if_null("revenue").alias("revenue"))
        .withColumn(
            "usual_revenue",
            when(
                size(prior_revenues) == lookback_weeks,
                prior_revenues[(lookback_weeks - 1) // 2],
            ),
        )
        .withColumn("kind", when(baseline > 0, anomaly_type))
        .dropna(subset="kind")
    )


def monthly_product_sales(shop: Dataset) -> DataFrame:
    """Aggregate order lines by product and month, then inner join the product name and category."""
    lines = join_orders(
        shop.order_items, shop, month_start("order_date").alias("order_month")
    )
    totals = aggregate_lines(lines, "product_id", "order_month")
    return join_products(totals, shop, "product_name", "category")


def category_monthly_growth(shop: Dataset) -> DataFrame:
    """Return monthly category revenue, its share, and month-over-month and year-over-year growth."""
    category_revenue = (
        monthly_product_sales(shop)
        .groupBy("category", "order_month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    monthly_totals = category_revenue.groupBy("order_month").agg(
        F.sum("revenue").alias("month_revenue")
    )
    month_window = Window.partitionBy("category").orderBy(month_number("order_month"))

    def growth_rate(lag_months: int) -> Column:
        prior_revenue = first("revenue").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return when(
            prior_revenue > 0,
            safe_divide(col("revenue") - prior_revenue, prior_revenue),
        )

    return lookup(category_revenue, monthly_totals, ["order_month"]).select(
        "category",
        "order_month",
        "revenue",
        safe_divide(col("revenue"), col("month_revenue")).alias("revenue_share"),
        growth_rate(1).alias("month_growth"),
        growth_rate(12).alias("year_growth"),
    )


def top_products_per_category(shop: Dataset, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` products by revenue for each category and month."""
    # Spark also applies the rank limit before the shuffle, so large categories shuffle few rows.
    revenue_window = Window.partitionBy("category", "order_month").orderBy(
        desc("revenue"), "product_id"
    )
    rank = row_number().over(revenue_window).alias("sales_rank")
    return (
        monthly_product_sales(shop)
        .select(
            "category",
            "order_month",
            rank,
            "product_id",
            "product_name",
            "units",
            "revenue",
        )
        .filter(col("sales_rank") <= limit)
    )


def sales_geography_rollup(shop: Dataset) -> DataFrame:
    """Roll up sales by city, state and country, with a grand total.

    ``geo_level`` distinguishes subtotal rows from rows with a null location.
    """
    geo_level = (
        when(grouping("city") == 0, "city")
        .when(grouping("state") == 0, "state")
        .when(grouping("country") == 0, "country")
        .otherwise("all")
    )
    # Each buyer has one location, so distinct buyer and order counts are additive across levels.
    return (
        shop.customers.join(buyer_totals(shop), "customer_id")
        .rollup("country", "state", "city")
        .agg(
            geo_level.alias("geo_level"),
            count("*").alias("buyers"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_spent").alias("revenue"),
        )
        .select(
            "geo_level", "country", "state", "city", "buyers", "total_orders", "revenue"
        )
    )


def status_by_payment_matrix(shop: Dataset) -> DataFrame:
    """Count orders by month, payment method and status, with total and cancelled revenue."""
    status = col("status")
    revenue = col("revenue")
    return (
        get_orders_with_totals(shop, keep_empty=True)
        .groupBy("order_month", "payment_method")
        .agg(
            *(
                count_if(status == status_name).alias(status_name.lower())
                for status_name in STATUSES
            ),
            count_if(status.isNull() | ~status.isin(*STATUSES)).alias("other_status"),
            zero_if_null(F.sum(revenue)).alias("revenue"),
            sum_where(status == "Cancelled", revenue).alias("cancelled_revenue"),
        )
    )


def order_value_percentiles(shop: Dataset) -> DataFrame:
    """Compute exact order value percentiles per month, without interpolation."""
    percentiles = {"min_value": 0, "p50": 50, "p90": 90, "p99": 99, "max_value": 100}
    monthly_percentiles = exact_percentiles(
        get_orders_with_totals(shop), ["order_month"], "revenue", percentiles
    )
    return monthly_percentiles.withColumnRenamed("row_count", "total_orders")
