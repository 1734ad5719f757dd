"""The five standard reports. Each is sorted, with a unique key breaking ties."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count_distinct,
    desc,
)

from tillworks.analytics.totals import (
    buyer_totals,
    aggregate_lines,
    aggregate_reviews,
    join_customers,
    join_products,
)
from tillworks.functions.dates import days_before_latest
from tillworks.functions.money import zero_if_null, rounded_average
from tillworks.functions.text import customer_name
from tillworks.schema import Dataset
from tillworks.sources.scratch import materialize

Report = Callable[[Dataset], DataFrame]

_ORDER_DETAIL_COLUMNS = (
    "order_id order_date customer_name product_name quantity subtotal status".split()
)


def _known_buyers(shop: Dataset) -> DataFrame:
    """The totals of the buyers that are among the shop's customers."""
    return buyer_totals(shop).join(shop.customers, "customer_id", "left_semi")


def _get_top_buyers(buyers: DataFrame, limit: int) -> DataFrame:
    """The ``buyers`` with the highest spend. Only these few meet names and reviews."""
    return buyers.orderBy(desc("total_spent"), "customer_id").limit(limit)


def top_customers_by_revenue(
    shop: Dataset, limit: int = 20, buyers: Report = _known_buyers
) -> DataFrame:
    """The customers who spent the most, to aim loyalty efforts. ``buyers`` gives known ones."""
    return (
        join_customers(
            _get_top_buyers(buyers(shop), limit), shop, customer_name(), "email"
        )
        .withColumnRenamed("total_spent", "total_revenue")
        .select(
            "customer_id", "customer_name", "email", "total_orders", "total_revenue"
        )
        .orderBy(desc("total_revenue"), "customer_id")
        .limit(limit)
    )


def product_performance_with_reviews(shop: Dataset) -> DataFrame:
    """Sales and ratings side by side for every product. An average rating of 0 means unrated."""
    sales = aggregate_lines(shop.order_items, "product_id")
    ratings = aggregate_reviews(shop.reviews, "product_id")
    return product_report(
        shop.products.join(sales, "product_id", "left").join(
            ratings, "product_id", "left"
        )
    )


def product_report(products_with_totals: DataFrame) -> DataFrame:
    """Lay out the product report, from fresh totals or from incrementally kept ones."""
    return products_with_totals.select(
        "product_id",
        "product_name",
        "category",
        zero_if_null("units").alias("total_units_sold"),
        zero_if_null("revenue").alias("total_revenue"),
        rounded_average("rating_sum", "rating_count").alias("average_rating"),
        zero_if_null("review_count").alias("review_count"),
    ).orderBy(desc("total_revenue"), "product_name", "product_id")


def recent_orders(shop: Dataset, days: int = 30) -> DataFrame:
    """The orders from ``days`` before the shop's latest order up to that order, inclusive."""
    cutoff = days_before_latest(shop.orders, "order_date", days)
    return shop.orders.filter(col("order_date") >= cutoff)


def join_order_lines(orders: DataFrame, shop: Dataset) -> DataFrame:
    """The lines of a selection of orders, with all the selection's columns.

    Ids roughly follow time, so for recent orders the lowest id lets the scan skip most lines.
    """
    lowest_id = orders.agg(F.min("order_id")).scalar()
    return shop.order_items.filter(col("order_id") >= lowest_id).join(
        orders, "order_id"
    )


def complete_order_details(
    shop: Dataset, days: int = 30, limit: int = 100
) -> DataFrame:
    """The latest order lines with their customer and product. The limit may split an order.

    Both large scans are bounded, the orders by their date and the lines by their order's id.
    """
    recent = recent_orders(shop, days).select(
        "order_id", "customer_id", "order_date", "status"
    )
    lines = join_customers(join_order_lines(recent, shop), shop, customer_name())
    return (
        join_products(lines, shop, "product_name")
        .orderBy(desc("order_date"), desc("order_id"), "order_item_id")
        .limit(limit)
        .select(*_ORDER_DETAIL_COLUMNS)
    )


def category_sales_summary(shop: Dataset) -> DataFrame:
    """Categories ranked by revenue. An order counts once in each category that it touches."""
    return category_report(
        join_products(shop.order_items, shop, "category")
        .groupBy("category")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            F.sum("quantity").alias("total_units_sold"),
            F.sum("subtotal").alias("total_revenue"),
        )
    )


def category_report(category_totals: DataFrame) -> DataFrame:
    """Lay out the category report, from fresh totals or from streamed ones."""
    return category_totals.withColumn(
        "average_order_value", rounded_average("total_revenue", "total_orders")
    ).orderBy(desc("total_revenue"), "category")


def repeat_buyers(
    shop: Dataset, min_orders: int = 2, buyers: Report = buyer_totals
) -> DataFrame:
    """The totals of the buyers with at least ``min_orders`` orders that have lines."""
    return buyers(shop).filter(col("total_orders") >= min_orders)


def customer_engagement_metrics(
    shop: Dataset, min_orders: int = 2, limit: int = 50, buyers: Report = _known_buyers
) -> DataFrame:
    """The highest-spending repeat ``buyers``, who must be known, with their review activity."""
    best = _get_top_buyers(repeat_buyers(shop, min_orders, buyers), limit)
    their_ids = best.agg(collect_list("customer_id")).scalar()
    their_reviews = shop.reviews.filter(array_contains(their_ids, col("customer_id")))
    return (
        join_customers(best, shop, customer_name())
        .join(aggregate_reviews(their_reviews, "customer_id"), "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            "total_orders",
            "total_spent",
            rounded_average("total_spent", "total_orders").alias("average_order_value"),
            zero_if_null("review_count").alias("total_reviews"),
            rounded_average("rating_sum", "rating_count").alias("average_rating_given"),
        )
        .orderBy(desc("total_spent"), "customer_id")
        .limit(limit)
    )


STANDARD_REPORTS: dict[str, Report] = {
    "top_customers_by_revenue": top_customers_by_revenue,
    "product_performance_with_reviews": product_performance_with_reviews,
    "complete_order_details": complete_order_details,
    "category_sales_summary": category_sales_summary,
    "customer_engagement_metrics": customer_engagement_metrics,
}


def standard_report_batch() -> dict[str, Report]:
    """The five reports for one run, in which the two on customers share the known buyers."""

    @cache
    def stored_buyers(shop: Dataset) -> DataFrame:
        return materialize(
            _known_buyers(shop).select("customer_id", "total_orders", "total_spent")
        )

    sharing = (top_customers_by_revenue, customer_engagement_metrics)
    return STANDARD_REPORTS | {
        report.__name__: partial(report, buyers=stored_buyers) for report in sharing
    }
