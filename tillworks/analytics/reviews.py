"""Review analytics: purchase verification, rating aggregates and term frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    equal_null,
    explode,
    expr,
    lit,
    struct,
    when,
)

from tillworks.analytics.totals import aggregate_reviews, join_orders, join_products
from tillworks.functions.money import zero_if_null, safe_divide
from tillworks.functions.text import words
from tillworks.operators.joins import as_of_join, lookup
from tillworks.schema import MAX_POOR_RATING, HIGHEST_RATING, LOWEST_RATING, Dataset
from tillworks.sources.scratch import materialize

CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]


def review_purchase_match(shop: Dataset) -> DataFrame:
    """Match each review to the customer's latest purchase of the product as of the review date.

    ``verdict`` is 'verified' if a purchase matches. Otherwise it gives the reason: 'no_purchase',
    'undated' or 'before_purchase'.
    """
    purchases = (
        join_orders(shop.order_items, shop, "customer_id", "order_date")
        .groupBy(*CUSTOMER_PRODUCT_KEYS, "order_date")
        .agg(F.max("order_id").alias("order_id"))
    )
    reviewed_purchases = lookup(
        purchases,
        shop.reviews.select(*CUSTOMER_PRODUCT_KEYS).distinct(),
        CUSTOMER_PRODUCT_KEYS,
        "left_semi",
    )
    # Each purchase also gets a sentinel row with a null date, which sorts before all reviews, even
    # undated ones. Matching only the sentinel means a purchase exists, but none by the review date.
    date_or_sentinel = explode(array("order_date", lit(None)))
    purchase_history = (
        reviewed_purchases.select(
            *CUSTOMER_PRODUCT_KEYS, "order_id", date_or_sentinel.alias("review_date")
        )
        .groupBy(*CUSTOMER_PRODUCT_KEYS, "review_date")
        .agg(F.max("order_id").alias("order_id"))
        .withColumn("order_date", col("review_date"))
    )
    reviews = shop.reviews.select("review_id", *CUSTOMER_PRODUCT_KEYS, "review_date")
    is_verified = col("order_date").isNotNull()
    return as_of_join(
        reviews, purchase_history, CUSTOMER_PRODUCT_KEYS, "review_date"
    ).select(
        "review_id",
        when(is_verified, "verified")
        .when(col("order_id").isNull(), "no_purchase")
        .when(col("review_date").isNull(), "undated")
        .otherwise("before_purchase")
        .alias("verdict"),
        when(is_verified, col("order_id")).alias("order_id"),
        datediff("review_date", "order_date").alias("days_after"),
    )


def unreviewed_purchases(shop: Dataset) -> DataFrame:
    """Return delivered, unreturned purchases that have no review, for sending review requests."""
    net_purchases = (
        join_orders(shop.order_items, shop, "customer_id", "order_date", "status")
        .filter(col("status") == "Delivered")
        .groupBy(*CUSTOMER_PRODUCT_KEYS)
        .agg(
            F.sum("quantity").alias("units"),
            F.max("order_date").alias("last_order_date"),
        )
        .filter(col("units") > 0)
    )
    return net_purchases.join(
        shop.reviews.select(*CUSTOMER_PRODUCT_KEYS).distinct(),
        CUSTOMER_PRODUCT_KEYS,
        "left_anti",
    )


def repeated_reviews(shop: Dataset) -> DataFrame:
    """Return reviews superseded by a later review of the same product by the same customer."""
    latest_review_id = F.max(struct("review_date", "review_id"))["review_id"].alias(
        "current_review_id"
    )
    # Find the few customer-product pairs with multiple reviews before joining in the review text.
    duplicate_keys = materialize(
        shop.reviews.groupBy(*CUSTOMER_PRODUCT_KEYS)
        .agg(latest_review_id, count("*").alias("reviews"))
        .filter("reviews > 1")
    )
    duplicate_reviews = shop.reviews.join(duplicate_keys, CUSTOMER_PRODUCT_KEYS)
    content = struct("rating", "review_text")
    is_current = expr("review_id = current_review_id")
    current_reviews = duplicate_reviews.filter(is_current).select(
        "current_review_id", content.alias("current")
    )
    same_content = equal_null(content, "current").alias("same_content")
    return (
        duplicate_reviews.filter(~is_current)
        .join(current_reviews, "current_review_id")
        .select("review_id", *CUSTOMER_PRODUCT_KEYS, "current_review_id", same_content)
    )


def product_rating_distribution(shop: Dataset, prior_weight: float = 5) -> DataFrame:
    """Return each product's review count per star rating and its Bayesian average rating.

    ``damped_rating`` smooths the ratings of products with few reviews by adding ``prior_weight``
    pseudo-reviews at the global mean rating.
    """
    star_columns = {
        f"stars_{rating}": rating for rating in range(LOWEST_RATING, HIGHEST_RATING + 1)
    }
    rated_reviews = shop.reviews.filter(
        col("rating").between(LOWEST_RATING, HIGHEST_RATING)
    )
    rating_counts = rated_reviews.groupBy("product_id").agg(
        *(
            count_if(col("rating") == rating).alias(name)
            for name, rating in star_columns.items()
        ),
        count("*").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
    )
    prior_sum = rated_reviews.agg(avg("rating")).scalar() * prior_weight
    damped_rating = safe_divide(
        zero_if_null("rating_sum") + prior_sum,
        zero_if_null("rating_count") + prior_weight,
    )
    return shop.products.join(rating_counts, "product_id", "left").select(
        "product_id",
        *(zero_if_null(name).alias(name) for name in (*star_columns, "rating_count")),
        damped_rating.alias("damped_rating"),
    )


def rating_at_purchase(shop: Dataset) -> DataFrame:
    """Return each order line's average product rating as of the start of the order date."""
    dated_reviews = shop.reviews.dropna(subset=["rating", "review_date"])
    daily_ratings = aggregate_reviews(
        dated_reviews, "product_id", date_add("review_date", 1).alias("order_date")
    )
    # Each window partition has at most one row per day, regardless of the product's review count.
    cumulative_window = Window.partitionBy("product_id").orderBy("order_date")
    cumulative_count = F.sum("rating_count").over(cumulative_window)
    rating_history = daily_ratings.select(
        "product_id",
        "order_date",
        cumulative_count.alias("ratings_seen"),
        safe_divide(
            F.sum("rating_sum").over(cumulative_window), cumulative_count
        ).alias("rating_seen"),
    )
    lines = join_orders(shop.order_items, shop, "order_date")
    return as_of_join(lines, rating_history, ["product_id"], "order_date").select(
        "order_item_id",
        "product_id",
        "order_date",
        zero_if_null("ratings_seen").alias("ratings_seen"),
        "rating_seen",
    )


def review_terms_by_category(shop: Dataset, min_reviews: int = 5) -> DataFrame:
    """Aggregate ratings by category and review term, counting each review once per term."""
    reviews = join_products(
        shop.reviews.dropna(subset=["rating", "review_text"]), shop, "category"
    )
    term = explode(array_distinct(words("review_text")))
    return (
        reviews.select("category", "rating", term.alias("term"))
        .groupBy("category", "term")
        .agg(
            count("*").alias("review_count"),
            count_if(col("rating") <= MAX_POOR_RATING).alias("low_reviews"),
            avg("rating").alias("mean_rating"),
        )
        .filter(col("review_count") >= min_reviews)
    )
