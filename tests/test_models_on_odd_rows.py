"""Edge-case model tests: row coverage, prediction bounds and parity with reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb
from tillworks.models import products, queries
from tillworks.sources.folder import read_shop


def cutoff(table: str, column: str, days: int) -> str:
    return f"(SELECT max({column}) - {days} AS cutoff FROM shop_{table})"


ORDERS_WITH_CUTOFF = f"shop_orders, {cutoff('orders', 'order_date', 90)}"
LINES_WITH_CUTOFF = f"shop_order_items JOIN shop_orders USING (order_id), {cutoff('orders', 'order_date', 90)}"
REVIEWS_WITH_CUTOFF = f"shop_reviews, {cutoff('reviews', 'review_date', 90)}"

# Maps each model to (reference SQL for its non-prediction columns, prediction bounds).
EXPECTED_PARTIAL_RESULTS = {
    queries.customer_churn: (
        f"""SELECT customer_id, max(order_date) <= cutoff AS churned FROM {ORDERS_WITH_CUTOFF}
            GROUP BY customer_id, cutoff HAVING min(order_date) <= cutoff""",
        (0, 1),
    ),
    queries.customer_spend_forecast: (
        f"""SELECT customer_id, sum(if(order_date > cutoff, subtotal, 0))::DOUBLE AS actual_spend
            FROM {LINES_WITH_CUTOFF} GROUP BY customer_id, cutoff HAVING min(order_date) <= cutoff""",
        (0, 1e300),
    ),
    queries.order_cancellation_risk: (
        f"""SELECT order_id, status = 'Cancelled' AS cancelled FROM {ORDERS_WITH_CUTOFF}
            WHERE order_date > cutoff AND status IS NOT NULL""",
        (0, 1),
    ),
    queries.review_sentiment: (
        f"""SELECT review_id, rating FROM {REVIEWS_WITH_CUTOFF}
            WHERE review_date > cutoff OR review_date IS NULL OR rating IS NULL""",
        (1, 5),
    ),
    queries.customer_segments: (
        f"""SELECT customer_id, (max(cutoff) + 90 - max(order_date))::INT AS recency_days,
                   count(DISTINCT order_id) AS total_orders, sum(subtotal)::DOUBLE AS total_spent
            FROM {LINES_WITH_CUTOFF} GROUP BY customer_id""",
        (1, 5),
    ),
}


@pytest.mark.parametrize("model", EXPECTED_PARTIAL_RESULTS)
def test_expected_rows_have_predictions_within_bounds(spark, awkward_dir, model):
    reference_sql, (lower_bound, upper_bound) = EXPECTED_PARTIAL_RESULTS[model]
    result_df = model(spark, awkward_dir)
    assert_matches_sql(
        result_df.drop(result_df.columns[-1]), reference_sql, awkward_dir
    )
    assert all(lower_bound <= row[-1] <= upper_bound for row in result_df.collect())


def test_new_products_are_assigned_categories_seen_in_training(spark, awkward_dir):
    catalog = connect_duckdb(awkward_dir).sql(f"""
        SELECT product_id, category, coalesce(created_date <= cutoff, false)
        FROM shop_products, {cutoff("products", "created_date", 180)}""").fetchall()
    result = queries.product_category_classifier(spark, awkward_dir).collect()
    assert_same_rows(
        [row[:2] for row in result], [row[:2] for row in catalog if not row[2]]
    )
    assert {row.predicted_category for row in result} <= {
        row[1] for row in catalog if row[2]
    }


def test_predicted_ratings_equal_global_mean_plus_regularized_biases(
    spark, awkward_dir
):
    reference_sql = f"""
        WITH training AS (FROM {REVIEWS_WITH_CUTOFF} WHERE review_date <= cutoff AND rating IS NOT NULL),
        overall AS (SELECT avg(rating) AS mean FROM training),
        by_product AS (
            SELECT product_id, sum(rating - mean) / (count(*) + 2) AS liked
            FROM training, overall GROUP BY ALL),
        by_customer AS (
            SELECT customer_id, sum(rating - mean - liked) / (count(*) + 4) AS kind
            FROM training JOIN by_product USING (product_id), overall GROUP BY ALL)
        SELECT review_id, customer_id, product_id, rating,
               least(greatest(mean + coalesce(liked, 0) + coalesce(kind, 0), 1), 5)
                   AS predicted_rating
        FROM (FROM {REVIEWS_WITH_CUTOFF}, overall WHERE review_date > cutoff)
        LEFT JOIN by_product USING (product_id) LEFT JOIN by_customer USING (customer_id)"""
    assert_matches_sql(
        queries.rating_prediction(spark, awkward_dir), reference_sql, awkward_dir
    )


def test_demand_forecast_covers_every_known_category_and_day(spark, awkward_dir):
    reference_sql = f"""
        WITH sold AS (
            FROM shop_order_items JOIN shop_orders USING (order_id)
            JOIN shop_products USING (product_id), {cutoff("orders", "order_date", 28)})
        SELECT category, cutoff + ahead::INT AS forecast_date,
               sum(if(order_date = cutoff + ahead::INT, quantity, 0))::BIGINT AS actual_units
        FROM sold, range(1, 29) AS days(ahead) GROUP BY 1, 2 HAVING bool_or(order_date <= cutoff)"""
    result_df = queries.category_demand_forecast(spark, awkward_dir)
    assert_matches_sql(result_df.drop("predicted_units"), reference_sql, awkward_dir)
    assert all(0 <= row.predicted_units < math.inf for row in result_df.collect())


@pytest.mark.parametrize("min_confidence", [0.03, 0.3])
def test_recommendations_match_brute_force_ranking(spark, awkward_dir, min_confidence):
    baskets = defaultdict(set)
    customer_products = defaultdict(set)
    train_sql = f"SELECT order_id, customer_id, product_id FROM {LINES_WITH_CUTOFF} WHERE order_date <= cutoff"
    for order, customer, product in (
        connect_duckdb(awkward_dir).sql(train_sql).fetchall()
    ):
        baskets[order].add(product)
        customer_products[customer].add(product)
    order_counts = Counter(product for basket in baskets.values() for product in basket)
    buyer_counts = Counter(
        product for purchased in customer_products.values() for product in purchased
    )
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )

    def score_rule(antecedent: int, consequent: int) -> int:
        support = pair_counts[antecedent, consequent]
        score = math.ceil(
            support / (order_counts[antecedent] + products.CONFIDENCE_PRIOR) * 1e6
        )
        return score if support >= 3 and score >= min_confidence * 1e6 else 0

    def recommend_products(purchased: set[int]) -> list[int]:
        scores = {
            product: sum(score_rule(source, product) for source in purchased)
            for product in buyer_counts
        }
        candidates = sorted(buyer_counts.keys() - purchased)
        scored = sorted((p for p in candidates if scores[p]), key=lambda p: -scores[p])
        fallbacks = sorted(
            (p for p in candidates if not scores[p]), key=lambda p: -buyer_counts[p]
        )
        return (scored + fallbacks)[:10]

    expected = [
        (customer, rank, product)
        for customer, purchased in customer_products.items()
        for rank, product in enumerate(recommend_products(purchased), start=1)
    ]
    shop = read_shop(spark, awkward_dir)
    result_df = products.product_recommendations(shop, min_confidence=min_confidence)
    assert_same_rows(result_df, expected)
