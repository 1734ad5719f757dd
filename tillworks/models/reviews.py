"""Rating prediction from customer and product biases, or from review text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, exp, greatest, least, lit

from tillworks.functions.dates import days_before_latest
from tillworks.functions.money import zero_if_null
from tillworks.models import naive_bayes
from tillworks.operators.joins import lookup
from tillworks.schema import HIGHEST_RATING, LOWEST_RATING, Dataset

NEUTRAL_RATING = 3.0
# Pseudo-counts that shrink the bias toward zero for products and customers with few ratings.
BIAS_PRIORS = {"product_id": 2, "customer_id": 4}


def _clamp_rating(rating: Column) -> Column:
    clamped = least(greatest(rating, lit(LOWEST_RATING)), lit(HIGHEST_RATING))
    return clamped.cast("double").alias("predicted_rating")


def rating_prediction(shop: Dataset, holdout_days: int = 90) -> DataFrame:
    """Predict ratings in the last ``holdout_days`` using only the customer and product ids.

    The prediction is the global mean plus a product bias and a customer bias, each fitted to the
    residuals of the preceding terms (Koren, 2010). Ratings per customer are too sparse for matrix
    factorisation to improve on this baseline.
    """
    cutoff = days_before_latest(shop.reviews, "review_date", holdout_days)
    train_df = shop.reviews.filter(
        (col("review_date") <= cutoff) & col("rating").isNotNull()
    )
    global_mean = train_df.agg(coalesce(avg("rating"), lit(NEUTRAL_RATING))).first()[0]
    holdout_df, prediction = shop.reviews.filter(col("review_date") > cutoff), lit(
        global_mean
    )
    for key, prior in BIAS_PRIORS.items():
        bias = F.sum(col("rating") - prediction) / (count("*") + prior)
        biases = train_df.groupBy(key).agg(bias.alias(f"{key}_bias"))
        train_df, holdout_df = (
            lookup(df, biases, [key], "left") for df in (train_df, holdout_df)
        )
        prediction += zero_if_null(f"{key}_bias")
    return holdout_df.select(
        "review_id", "customer_id", "product_id", "rating", _clamp_rating(prediction)
    )


def review_sentiment(shop: Dataset, holdout_days: int = 90) -> DataFrame:
    """Predict ratings for recent, undated and unrated reviews from their text."""
    cutoff = days_before_latest(shop.reviews, "review_date", holdout_days)
    is_train = (
        coalesce(col("review_date") <= cutoff, lit(False)) & col("rating").isNotNull()
    )
    text = col("review_text")
    key_cols = ["review_id", "rating"]
    model = naive_bayes.fit(shop.reviews.filter(is_train), text, "rating")
    # Each review has one row per candidate rating. Integer odds keep the sums order-independent.
    relative_score = col("score") - F.max("score").over(Window.partitionBy(*key_cols))
    odds = (exp(relative_score * naive_bayes.SCORE_UNIT) * 1e6).cast("long")
    expected_rating = F.sum(col("odds") * col("label")) / F.sum("odds")
    return (
        naive_bayes.score(model, shop.reviews.filter(~is_train), text, *key_cols)
        .withColumn("odds", odds)
        .groupBy(*key_cols)
        .agg(_clamp_rating(coalesce(expected_rating, lit(NEUTRAL_RATING))))
    )
