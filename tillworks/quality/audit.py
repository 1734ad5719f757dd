"""Audit business invariants that valid shop data satisfies but no load rule enforces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from tillworks.analytics.totals import (
    get_orders_with_totals,
    join_customers,
    join_orders,
)
from tillworks.functions.money import line_amount, zero_if_null
from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup
from tillworks.schema import Dataset


def business_invariant_audit(shop: Dataset) -> DataFrame:
    """Count the checked and violating rows for each of six business invariants."""
    join_keys = ["customer_id", "product_id"]
    first_purchases = (
        join_orders(shop.order_items, shop, "customer_id", "order_date")
        .groupBy(*join_keys)
        .agg(F.min("order_date").alias("first_bought"))
    )
    dated_reviews = shop.reviews.filter(col("review_date").isNotNull())
    prices = shop.products.select("product_id", "price")
    expected_subtotal = line_amount(col("quantity"), col("unit_price"))
    first_purchase_date = col("first_bought")
    return union_all(
        [
            _count_violations(
                get_orders_with_totals(shop, keep_empty=True),
                order_has_lines=col("line_count").isNull(),
                total_is_line_sum=~col("total_amount").eqNullSafe(
                    zero_if_null("revenue")
                ),
            ),
            _count_violations(
                lookup(shop.order_items, prices, ["product_id"], "left"),
                price_is_catalog=col("unit_price") != col("price"),
                subtotal_is_quantity_times_price=col("subtotal") != expected_subtotal,
            ),
            _count_violations(
                join_customers(shop.orders, shop, "registration_date"),
                order_after_registration=col("order_date") < col("registration_date"),
            ),
            _count_violations(
                lookup(dated_reviews, first_purchases, join_keys, "left"),
                review_follows_purchase=first_purchase_date.isNull()
                | (first_purchase_date > col("review_date")),
            ),
        ]
    )


def _count_violations(df: DataFrame, **conditions: Column) -> DataFrame:
    """Count violations per named condition in one pass, skipping rows where it evaluates to null."""
    check_results = [
        struct(
            lit(name).alias("check_name"),
            count(is_violation).alias("checked_rows"),
            count_if(is_violation).alias("violating_rows"),
        )
        for name, is_violation in conditions.items()
    ]
    return df.agg(array(check_results).alias("lines")).select(inline("lines"))
