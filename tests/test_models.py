"""Evaluate models against naive baselines on holdout data and check for temporal leakage."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.building import dataset, records
from tests.comparing import connect_duckdb, collect_rows, collect_as_pandas
from tillworks.functions.dates import days_before_latest
from tillworks.models import customers, orders, products, queries, reviews
from tillworks.schema import Dataset
from tillworks.sources.folder import read_shop
from tillworks.sources.scratch import materialize


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    assert scores.between(0, 1).all()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    result = collect_as_pandas(queries.customer_churn(spark, data_dir))
    assert compute_roc_auc(result.churned, result.churn_probability) >= 0.78
    assert abs(result.churn_probability.mean() - result.churned.mean()) <= 0.1
    expected = connect_duckdb(data_dir).sql("""
        SELECT customer_id, max(order_date) <= cutoff
        FROM shop_orders, (SELECT max(order_date) - 90 AS cutoff FROM shop_orders)
        GROUP BY customer_id, cutoff HAVING min(order_date) <= cutoff""").fetchall()
    assert sorted(zip(result.customer_id, result.churned)) == sorted(expected)


def test_spend_forecast_identifies_top_customers(spark, data_dir):
    result = collect_as_pandas(queries.customer_spend_forecast(spark, data_dir))
    top_decile = result.nlargest(math.ceil(len(result) / 10), "predicted_spend")
    assert (
        np.isfinite(result.predicted_spend).all() and result.predicted_spend.min() >= 0
    )
    assert top_decile.actual_spend.sum() >= 0.28 * result.actual_spend.sum()
    assert result.predicted_spend.sum() == pytest.approx(
        result.actual_spend.sum(), rel=0.4
    )
    expected = connect_duckdb(data_dir).sql("""
        SELECT customer_id, coalesce(sum(subtotal) FILTER (order_date > cutoff), 0)::DOUBLE
        FROM shop_orders JOIN shop_order_items USING (order_id),
             (SELECT max(order_date) - 90 AS cutoff FROM shop_orders)
        GROUP BY customer_id, cutoff HAVING min(order_date) <= cutoff""").fetchall()
    assert sorted(zip(result.customer_id, result.actual_spend)) == sorted(expected)


@pytest.mark.parametrize(
    ("days", "attainable"), [(175, 0.69), (200, 0.71), (270, 0.75)]
)
def test_churn_and_spend_stay_calibrated_on_a_short_history(
    spark, large_dir, days, attainable
):
    """``attainable`` is the ROC AUC achieved by boosted trees trained on the true labels."""
    shop = read_shop(spark, large_dir)
    is_recent = col("order_date") > days_before_latest(shop.orders, "order_date", days)
    shop = shop.replacing(orders=materialize(shop.orders.where(is_recent)))
    churn = collect_as_pandas(customers.customer_churn(shop))
    assert compute_roc_auc(churn.churned, churn.churn_probability) >= attainable - 0.05
    assert abs(churn.churn_probability.mean() - churn.churned.mean()) <= 0.1
    spend = collect_as_pandas(customers.customer_spend_forecast(shop)).astype(float)
    top_decile = spend.nlargest(math.ceil(len(spend) / 10), "predicted_spend")
    assert top_decile.actual_spend.sum() >= 0.25 * spend.actual_spend.sum()
    assert spend.predicted_spend.sum() == pytest.approx(
        spend.actual_spend.sum(), rel=0.4
    )


def test_cancellation_model_meets_auc_threshold(spark, data_dir):
    result = collect_as_pandas(queries.order_cancellation_risk(spark, data_dir))
    assert result.order_id.is_unique
    assert compute_roc_auc(result.cancelled, result.cancel_probability) >= 0.62


def test_demand_forecast_beats_trailing_mean_baseline(spark, large_dir):
    result = collect_as_pandas(queries.category_demand_forecast(spark, large_dir))
    category_means = connect_duckdb(large_dir).sql("""
        SELECT category,
               coalesce(sum(quantity) FILTER (order_date BETWEEN cutoff - 27 AND cutoff), 0) / 28
        FROM shop_order_items JOIN shop_orders USING (order_id)
             JOIN shop_products USING (product_id),
             (SELECT max(order_date) - 28 AS cutoff FROM shop_orders)
        WHERE order_date <= cutoff GROUP BY ALL""").fetchall()
    assert len(result) == 28 * len(category_means) and result.predicted_units.min() >= 0
    baseline_error = (
        (result.category.map(dict(category_means)) - result.actual_units).abs().sum()
    )
    assert (
        result.predicted_units - result.actual_units
    ).abs().sum() <= 0.85 * baseline_error


@pytest.mark.parametrize(
    ("model", "allowed"),
    [(queries.rating_prediction, 0.95), (queries.review_sentiment, 0.8)],
)
def test_predicted_ratings_beat_mean_baseline(spark, data_dir, model, allowed):
    result = collect_as_pandas(model(spark, data_dir))
    assert result.review_id.is_unique and result.predicted_rating.between(1, 5).all()
    rated = result.dropna(subset="rating")
    rmse = math.sqrt(((rated.predicted_rating - rated.rating) ** 2).mean())
    assert rmse <= allowed * rated.rating.std(ddof=0)


def test_category_classifier_meets_accuracy_threshold(spark, data_dir):
    result = collect_as_pandas(queries.product_category_classifier(spark, data_dir))
    assert (result.predicted_category == result.category).mean() >= 0.75


def test_sentiment_depends_only_on_tokens_from_full_text(spark):
    # Synthetic review texts for this test.
    train_examples = [(5, "the great thing"), (1, "the awful thing")] * 20
    test_texts = [
        "great",
        "GREAT!",
        "the " * 5000 + "awful",
        "awful",
        "unheard of",
        "",
        None,
    ]
    rows = [(*example, "2020-01-01") for example in train_examples]
    rows += [(None, text, "2024-01-01") for text in test_texts]
    rows_with_ids = [(review_id, *row) for review_id, row in enumerate(rows)]
    shop = dataset(
        spark,
        reviews=records("review_id rating review_text review_date", *rows_with_ids),
    )
    predictions = [
        row[-1] for row in sorted(collect_rows(reviews.review_sentiment(shop)))
    ]
    positive, uppercase, long_text, negative, *fallbacks = predictions
    assert (
        positive == uppercase > 4.5
        and long_text == negative < 1.5
        and len(set(fallbacks)) == 1
    )


def test_segments_have_low_variance_and_are_numbered_by_min_customer_id(
    spark, data_dir
):
    result = collect_as_pandas(queries.customer_segments(spark, data_dir)).sort_values(
        "customer_id"
    )
    assert list(result.segment.unique()) == [1, 2, 3, 4, 5]
    log_features = np.log1p(
        result[["recency_days", "total_orders", "total_spent"]].clip(lower=0)
    )
    z_scores = (log_features - log_features.mean()) / log_features.std(ddof=0)
    squared_errors = (
        z_scores - z_scores.groupby(result.segment).transform("mean")
    ) ** 2
    assert squared_errors.to_numpy().sum() <= 0.34 * (z_scores**2).to_numpy().sum()


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_train in connect_duckdb(data_dir).sql("""
        SELECT customer_id, product_id, order_date <= (SELECT max(order_date) - 90 FROM shop_orders)
        FROM shop_order_items JOIN shop_orders USING (order_id)""").fetchall():
        (train if is_train else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(dict)
    for customer, rank, product in queries.product_recommendations(
        spark, data_dir
    ).collect():
        recommendations[customer][rank] = product
    assert recommendations.keys() == train.keys()
    hits = baseline_hits = 0
    for customer, purchased in train.items():
        recommended = set(recommendations[customer].values())
        assert sorted(recommendations[customer]) == list(range(1, 11))
        assert len(recommended - purchased) == 10 and recommended <= buyer_counts.keys()
        hits += bool(recommended & holdout[customer])
        best_sellers = set(islice((p for p in popular if p not in purchased), 10))
        baseline_hits += bool(best_sellers & holdout[customer])
    assert hits >= 1.1 * baseline_hits


def test_recommends_all_candidates_when_fewer_than_limit(shop):
    recommendations = sorted(
        collect_rows(products.product_recommendations(shop, holdout_days=0))
    )
    assert recommendations == [
        (1, 1, 12),
        (2, 1, 11),
        (3, 1, 10),
        (3, 2, 11),
        (5, 1, 10),
        (5, 2, 11),
    ]


@pytest.mark.parametrize(
    ("model", "table", "day", "days", "column", "scrambled"),
    [
        (customers.customer_churn, "orders", "order_date", 90, "customer_id", 1),
        (
            customers.customer_spend_forecast,
            "orders",
            "order_date",
            90,
            "customer_id",
            1,
        ),
        (
            orders.order_cancellation_risk,
            "orders",
            "order_date",
            90,
            "status",
            "Cancelled",
        ),
        (orders.category_demand_forecast, "orders", "order_date", 28, "order_id", -1),
        (
            products.product_recommendations,
            "orders",
            "order_date",
            90,
            "customer_id",
            1,
        ),
        (
            products.product_category_classifier,
            "products",
            "created_date",
            180,
            "category",
            "New",
        ),
        (reviews.rating_prediction, "reviews", "review_date", 90, "rating", 1),
        (reviews.review_sentiment, "reviews", "review_date", 90, "rating", 1),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, sample_dir, model, table, day, days, column, scrambled
):
    shop = read_shop(spark, sample_dir)
    cutoff = days_before_latest(shop[table], day, days)
    is_future = (col(day) > cutoff) & col(column).isNotNull()
    modified_df = shop[table].withColumn(
        column, when(is_future, scrambled).otherwise(col(column))
    )
    modified_shop = Dataset(lambda name: modified_df if name == table else shop[name])
    before, after = (
        sorted(row[-1] for row in model(data).collect())
        for data in (shop, modified_shop)
    )
    assert before == [
        pytest.approx(x, rel=1e-6) if isinstance(x, float) else x for x in after
    ]


@pytest.mark.parametrize(
    ("model", "days"),
    [
        (customers.customer_churn, 90),
        (customers.customer_spend_forecast, 90),
        (orders.category_demand_forecast, 28),
    ],
)
def test_backtest_matches_forecast_made_at_cutoff(spark, sample_dir, model, days):
    shop = read_shop(spark, sample_dir)
    is_train = col("order_date") <= days_before_latest(shop.orders, "order_date", days)
    forecast_df = model(
        shop.replacing(orders=shop.orders.where(is_train)), backtest=False
    )
    forecast_rows = sorted(collect_rows(forecast_df))
    backtest_rows = sorted(collect_rows(model(shop).select(*forecast_df.columns)))
    assert forecast_rows == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-6)) for row in backtest_rows
    ]


def test_predictions_fall_back_to_defaults_without_training_data(spark):
    shop = dataset(
        spark,
        products=records("product_id product_name category", (1, "Lamp", "Home")),
        reviews=records(
            "review_id product_id customer_id rating review_date",
            (1, 1, 1, 5, "2024-01-01"),
        ),
    )
    assert reviews.rating_prediction(shop).first().predicted_rating == 3
    assert reviews.review_sentiment(shop).first().predicted_rating == 3
    assert products.product_category_classifier(shop).first().predicted_category is None
