"""Run each analysis on a data directory with default parameters. Money is returned as doubles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import (
    customers,
    estimates,
    listings,
    order_flow,
    pricing,
    products,
    reports,
    reviews,
    sales,
)
from tillworks.functions.money import cast_decimals_to_double
from tillworks.sources.folder import read_changes, read_shop
from tillworks.sources.warehouse import Warehouse


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by revenue, for loyalty targeting."""
    return cast_decimals_to_double(
        reports.top_customers_by_revenue(read_shop(spark, data_dir))
    )


def product_performance_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and ratings for every product, including unsold products."""
    return cast_decimals_to_double(
        reports.product_performance_with_reviews(read_shop(spark, data_dir))
    )


def complete_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest order lines of the last 30 days, with customer and product names."""
    return cast_decimals_to_double(
        reports.complete_order_details(read_shop(spark, data_dir))
    )


def category_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue, with order count, units and average order value."""
    return cast_decimals_to_double(
        reports.category_sales_summary(read_shop(spark, data_dir))
    )


def customer_engagement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 repeat buyers by spend, with their review activity."""
    return cast_decimals_to_double(
        reports.customer_engagement_metrics(read_shop(spark, data_dir))
    )


def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders placed within 30 days of the latest order date."""
    return cast_decimals_to_double(reports.recent_orders(read_shop(spark, data_dir)))


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for customers with at least two orders."""
    return cast_decimals_to_double(reports.repeat_buyers(read_shop(spark, data_dir)))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue for every calendar day, with a 7-day moving average and a running total."""
    return cast_decimals_to_double(
        sales.daily_revenue_trend(read_shop(spark, data_dir))
    )


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when category revenue doubled or halved, e.g. campaigns, outages or bad loads."""
    return cast_decimals_to_double(sales.unusual_sales_days(read_shop(spark, data_dir)))


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and share per category, with MoM and YoY comparisons."""
    return cast_decimals_to_double(
        sales.category_monthly_growth(read_shop(spark, data_dir))
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per category and month."""
    return cast_decimals_to_double(
        sales.top_products_per_category(read_shop(spark, data_dir))
    )


def sales_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by city, state and country with subtotals, for drill-down dashboards."""
    return cast_decimals_to_double(
        sales.sales_geography_rollup(read_shop(spark, data_dir))
    )


def status_by_payment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by month, payment method and status, and report cancelled revenue."""
    return cast_decimals_to_double(
        sales.status_by_payment_matrix(read_shop(spark, data_dir))
    )


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 90th and 99th percentiles of order value per month."""
    return cast_decimals_to_double(
        sales.order_value_percentiles(read_shop(spark, data_dir))
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes: the first 80% of revenue, the next 15% and the rest."""
    return cast_decimals_to_double(
        products.product_abc_classes(read_shop(spark, data_dir))
    )


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of stock cover per product, flagging out-of-stock and idle products."""
    return products.stock_cover(read_shop(spark, data_dir))


def open_order_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock to unshipped orders (FIFO), reporting allocated units and shortfalls."""
    return products.open_order_allocation(read_shop(spark, data_dir))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product count, stock value, sales and ratings per supplier."""
    return cast_decimals_to_double(
        products.supplier_scorecard(read_shop(spark, data_dir))
    )


def line_catalog_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's subtotal at catalog price and its effective discount."""
    return cast_decimals_to_double(
        pricing.line_catalog_pricing(read_shop(spark, data_dir))
    )


def sales_by_discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units per line and revenue forgone by category and discount band."""
    return cast_decimals_to_double(
        pricing.sales_by_discount_depth(read_shop(spark, data_dir))
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's smoothed return rate and its category's return rate."""
    return cast_decimals_to_double(
        pricing.product_return_rates(read_shop(spark, data_dir))
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per customer, including customers with no purchases."""
    return cast_decimals_to_double(
        customers.customer_profiles(read_shop(spark, data_dir))
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(
        customers.customer_rfm_scores(read_shop(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by month for each monthly acquisition cohort."""
    return cast_decimals_to_double(
        customers.cohort_retention(read_shop(spark, data_dir))
    )


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly revenue between first orders and repeat orders."""
    return cast_decimals_to_double(
        customers.new_vs_returning_revenue(read_shop(spark, data_dir))
    )


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each customer's orders, with the time between orders and cumulative spend."""
    return cast_decimals_to_double(
        customers.customer_order_sequence(read_shop(spark, data_dir))
    )


def review_purchase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reviews to purchases to identify verified reviews."""
    return reviews.review_purchase_match(read_shop(spark, data_dir))


def unreviewed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered products that the buyer has not reviewed, for review requests."""
    return reviews.unreviewed_purchases(read_shop(spark, data_dir))


def repeated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews superseded by a later review for the same customer and product."""
    return reviews.repeated_reviews(read_shop(spark, data_dir))


def product_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's star counts and a rating adjusted for low review counts."""
    return reviews.product_rating_distribution(read_shop(spark, data_dir))


def rating_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's product rating as of the order date."""
    return reviews.rating_at_purchase(read_shop(spark, data_dir))


def review_terms_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the review terms associated with high and low ratings in each category."""
    return reviews.review_terms_by_category(read_shop(spark, data_dir))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 status history for each order in the change feed."""
    return order_flow.order_status_history(read_changes(spark, data_dir))


def order_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcome counts and delivery times for each week's new orders."""
    return order_flow.order_fulfilment_times(read_changes(spark, data_dir))


def order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day backlog of open orders for each day of the change feed."""
    orders = read_shop(spark, data_dir).orders
    changes = read_changes(spark, data_dir)
    return cast_decimals_to_double(order_flow.order_backlog_daily(orders, changes))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category by month, year and all time from stored sketches."""
    draft = Warehouse.temporary(spark).draft()
    draft.replace(
        "buyer_sketches", estimates.monthly_buyer_sketches(read_shop(spark, data_dir))
    )
    return estimates.approx_distinct_buyers(draft.publish().read("buyer_sketches"))


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the order line subtotal per category."""
    return estimates.approx_line_value_quantiles(read_shop(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products on at least 0.2% of all lines without counting every product."""
    return estimates.approx_best_sellers(read_shop(spark, data_dir))


def orders_since_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders placed on or after 2024-01-01."""
    return cast_decimals_to_double(
        listings.orders_since(read_shop(spark, data_dir), date(2024, 1, 1))
    )


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with columns renamed for a printed price list."""
    return cast_decimals_to_double(listings.price_list(read_shop(spark, data_dir)))


def mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's full name and email."""
    return listings.mailing_list(read_shop(spark, data_dir))


def return_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's return deadline, 30 days after the order date."""
    return listings.return_deadlines(read_shop(spark, data_dir))


def line_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order line as a sale, a return or void."""
    return listings.line_kinds(read_shop(spark, data_dir))


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's amount due (quantity times unit price) and charged subtotal."""
    return cast_decimals_to_double(listings.line_amounts(read_shop(spark, data_dir)))


def line_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each line's amounts to integer cents for payment and accounting systems."""
    return listings.line_cents(read_shop(spark, data_dir))


def lines_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to their product name and category."""
    return cast_decimals_to_double(
        listings.lines_with_products(read_shop(spark, data_dir))
    )


def lines_with_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit price paid and the list price for each line."""
    return cast_decimals_to_double(
        listings.lines_with_list_prices(read_shop(spark, data_dir))
    )


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status."""
    return listings.orders_by_status(read_shop(spark, data_dir))


def signups_by_country_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new accounts by country and month."""
    return listings.signups_by_country_and_month(read_shop(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, units and revenue per order."""
    return cast_decimals_to_double(listings.order_totals(read_shop(spark, data_dir)))


def latest_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order date as a measure of data freshness."""
    return listings.latest_order_date(read_shop(spark, data_dir))


def reviews_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and non-null ratings per customer."""
    return listings.reviews_per_customer(read_shop(spark, data_dir))


def orders_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders for each sold product."""
    return listings.orders_per_product(read_shop(spark, data_dir))


def mean_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded mean rating per reviewed product."""
    return listings.mean_product_ratings(read_shop(spark, data_dir))


def average_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's average order value, rounded to the cent."""
    return cast_decimals_to_double(
        listings.average_order_values(read_shop(spark, data_dir))
    )


def realised_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per unit for each sold product, net of discounts and returns."""
    return listings.realised_unit_prices(read_shop(spark, data_dir))


def revenue_by_country_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer country and product category."""
    return cast_decimals_to_double(
        listings.revenue_by_country_and_category(read_shop(spark, data_dir))
    )


def stock_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stock quantity and units sold."""
    return listings.stock_and_sales(read_shop(spark, data_dir))


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units on hand per product, treating null stock as 0."""
    return listings.stock_on_hand(read_shop(spark, data_dir))


def buyer_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and review count per buyer."""
    return listings.buyer_review_activity(read_shop(spark, data_dir))


def review_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reviews per order line for each product, to show which purchases drive reviews."""
    return listings.review_rates(read_shop(spark, data_dir))


def buyers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all buyers sorted by total spend, descending."""
    return cast_decimals_to_double(listings.buyers_by_spend(read_shop(spark, data_dir)))


def catalog_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price list sorted by department, then by descending price."""
    return cast_decimals_to_double(
        listings.catalog_by_price(read_shop(spark, data_dir))
    )


def largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 orders by revenue."""
    return cast_decimals_to_double(listings.largest_orders(read_shop(spark, data_dir)))
