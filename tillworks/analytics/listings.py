"""Full-table listings and aggregates for spreadsheet exports and ad-hoc analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, date_add, desc, when

from tillworks.analytics.totals import (
    buyer_totals,
    aggregate_lines,
    aggregate_reviews,
    get_orders_with_totals,
    join_customers,
    join_orders,
    join_products,
)
from tillworks.functions.dates import month_start
from tillworks.functions.money import (
    line_amount,
    zero_if_null,
    safe_divide,
    rounded_average,
)
from tillworks.functions.text import customer_name
from tillworks.schema import Dataset


def price_list(shop: Dataset) -> DataFrame:
    """Return the catalog with columns renamed for a printed price list."""
    return shop.products.select(
        "product_id",
        col("product_name").alias("item"),
        col("category").alias("department"),
        col("price").alias("list_price"),
    )


def mailing_list(shop: Dataset) -> DataFrame:
    """Return each customer's full name and email."""
    return shop.customers.select("customer_id", customer_name(), "email")


def stock_on_hand(shop: Dataset) -> DataFrame:
    """Return the units on hand per product, treating null stock as 0."""
    return shop.products.select(
        "product_id", zero_if_null("stock_quantity").alias("units_on_hand")
    )


def orders_since(shop: Dataset, first_day: date) -> DataFrame:
    """Return the orders placed on or after ``first_day``."""
    return shop.orders.filter(col("order_date") >= first_day)


def return_deadlines(shop: Dataset, days: int = 30) -> DataFrame:
    """Compute the last day on which each order can be returned."""
    deadline = date_add("order_date", days).alias("return_by")
    return shop.orders.select("order_id", "order_date", deadline)


def line_kinds(shop: Dataset) -> DataFrame:
    """Classify each order line as 'sale', 'return' or 'void' by the sign of its quantity."""
    quantity = col("quantity")
    kind = when(quantity > 0, "sale").when(quantity < 0, "return").otherwise("void")
    return shop.order_items.select("order_item_id", "quantity", kind.alias("line_kind"))


def line_amounts(shop: Dataset) -> DataFrame:
    """Return each line's amount due (quantity times unit price) and charged subtotal."""
    amount_due = line_amount(col("quantity"), col("unit_price")).alias("amount_due")
    return shop.order_items.select("order_item_id", amount_due, "subtotal")


def line_cents(shop: Dataset) -> DataFrame:
    """Convert each line's amounts to integer cents for payment and accounting systems."""
    amount_columns = ("unit_price", "subtotal")
    cents_columns = [
        (col(name) * 100).cast("long").alias(f"{name}_cents") for name in amount_columns
    ]
    return shop.order_items.select("order_item_id", *cents_columns)


def lines_with_products(shop: Dataset) -> DataFrame:
    """Join order lines to their product name and category, dropping unmatched lines."""
    lines = shop.order_items.select(
        "order_item_id", "product_id", "quantity", "subtotal"
    )
    return join_products(lines, shop, "product_name", "category")


def lines_with_list_prices(shop: Dataset) -> DataFrame:
    """Return the unit price paid and the list price for each line with a matching product."""
    lines = shop.order_items.select("order_item_id", "product_id", "unit_price")
    return join_products(lines, shop, col("price").alias("list_price"))


def orders_by_status(shop: Dataset) -> DataFrame:
    """Count orders by status."""
    return shop.orders.groupBy("status").agg(count("*").alias("order_count"))


def signups_by_country_and_month(shop: Dataset) -> DataFrame:
    """Count new accounts by country and month."""
    month = month_start("registration_date").alias("signup_month")
    return shop.customers.groupBy("country", month).agg(count("*").alias("signups"))


def order_totals(shop: Dataset) -> DataFrame:
    """Aggregate line count, units and revenue per order."""
    return aggregate_lines(shop.order_items, "order_id")


def latest_order_date(shop: Dataset) -> DataFrame:
    """Return the latest order date as a measure of data freshness."""
    return shop.orders.agg(F.max("order_date").alias("latest_order_date"))


def reviews_per_customer(shop: Dataset) -> DataFrame:
    """Count reviews and non-null ratings per customer."""
    return aggregate_reviews(shop.reviews, "customer_id").drop("rating_sum")


def orders_per_product(shop: Dataset) -> DataFrame:
    """Count distinct orders for each sold product."""
    order_count = count_distinct("order_id").alias("total_orders")
    return shop.order_items.groupBy("product_id").agg(order_count)


def mean_product_ratings(shop: Dataset) -> DataFrame:
    """Compute the unrounded mean rating per reviewed product; null if no review has a rating."""
    return shop.reviews.groupBy("product_id").agg(avg("rating").alias("mean_rating"))


def average_order_values(shop: Dataset) -> DataFrame:
    """Compute each buyer's average order value, rounded to the cent."""
    average = rounded_average("total_spent", "total_orders").alias(
        "average_order_value"
    )
    return buyer_totals(shop).select("customer_id", average)


def realised_unit_prices(shop: Dataset) -> DataFrame:
    """Compute revenue per unit for each sold product; null if units net of returns are 0."""
    revenue_per_unit = safe_divide(col("revenue"), col("units")).alias(
        "revenue_per_unit"
    )
    return aggregate_lines(shop.order_items, "product_id").select(
        "product_id", revenue_per_unit
    )


def revenue_by_country_and_category(shop: Dataset) -> DataFrame:
    """Aggregate sales by customer country and product category."""
    orders = Dataset.of(orders=join_customers(shop.orders, shop, "country"))
    lines = join_products(
        join_orders(shop.order_items, orders, "country"), shop, "category"
    )
    return aggregate_lines(lines, "country", "category")


def stock_and_sales(shop: Dataset) -> DataFrame:
    """Return each product's stock quantity and units sold (0 if unsold)."""
    sales = aggregate_lines(shop.order_items, "product_id")
    return shop.products.join(sales, "product_id", "left").select(
        "product_id", "stock_quantity", zero_if_null("units").alias("units_sold")
    )


def buyer_review_activity(shop: Dataset) -> DataFrame:
    """Return the order count and review count (0 if none) per buyer in the customers table."""
    return (
        shop.customers.join(buyer_totals(shop), "customer_id")
        .join(aggregate_reviews(shop.reviews, "customer_id"), "customer_id", "left")
        .withColumn("total_reviews", zero_if_null("review_count"))
        .select("customer_id", "email", "total_orders", "total_reviews")
    )


def review_rates(shop: Dataset) -> DataFrame:
    """Compute reviews per order line for each product with both sales and reviews."""
    sales = aggregate_lines(shop.order_items, "product_id")
    reviews = aggregate_reviews(shop.reviews, "product_id")
    rate = safe_divide(col("review_count"), col("line_count")).alias("reviews_per_line")
    joined = sales.join(reviews, "product_id")
    return joined.select("product_id", "line_count", "review_count", rate)


def buyers_by_spend(shop: Dataset) -> DataFrame:
    """Return all buyers sorted by total spend, descending."""
    spend = buyer_totals(shop).select("customer_id", "total_spent")
    return spend.orderBy(desc("total_spent"), "customer_id")


def catalog_by_price(shop: Dataset) -> DataFrame:
    """Return the price list sorted by department, then by descending price."""
    return price_list(shop).orderBy("department", desc("list_price"), "product_id")


def largest_orders(shop: Dataset, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` orders by revenue."""
    orders = get_orders_with_totals(shop).select(
        "order_id", "customer_id", "order_date", "revenue"
    )
    return orders.orderBy(desc("revenue"), "order_id").limit(limit)
