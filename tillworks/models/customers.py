"""Customer churn prediction, spend forecasting and RFM segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    stddev_pop,
    try_divide,
    when,
)

from tillworks.analytics.totals import aggregate_buyer_activity, get_orders_with_totals
from tillworks.functions.dates import days_before_latest
from tillworks.functions.money import zero_if_null, safe_divide, sum_where
from tillworks.models.linear import fit_glm
from tillworks.schema import MONEY, Dataset
from tillworks.sources.scratch import materialize

# Order count at which a customer's average order value and the global average get equal weight.
ORDER_VALUE_PRIOR = 8


def customer_churn(
    shop: Dataset, horizon_days: int = 90, backtest: bool = True
) -> DataFrame:
    """Predict the probability that each customer places no order in the next ``horizon_days``.

    The baseline comes from their order rate and is adjusted by a GLM fitted one horizon earlier.
    """
    orders = shop.orders.withColumn("revenue", lit(None).cast(MONEY))
    train_df, scoring_df = _build_snapshots(orders, shop, horizon_days, backtest)
    churned = col("next_orders") == 0
    shape, mean_rate = _estimate_order_rate(scoring_df, horizon_days)
    # Gamma-Poisson probability of zero orders, rescaled to stay strictly between 0 and 1.
    baseline = 0.001 + 0.998 * (1 + mean_rate / shape) ** -shape
    prior_weight = _compute_prior_weight(train_df, horizon_days)
    probability = fit_glm(
        train_df, _order_history_features(), churned, "binomial", baseline, prior_weight
    )
    result = scoring_df.select(
        "customer_id", churned.alias("churned"), probability.alias("churn_probability")
    )
    return result if backtest else result.drop("churned")


def customer_spend_forecast(
    shop: Dataset, horizon_days: int = 90, backtest: bool = True
) -> DataFrame:
    """Forecast each buyer's spend over ``horizon_days``: expected orders times smoothed order value."""
    orders = get_orders_with_totals(shop, keep_empty=True)
    train_df, scoring_df = _build_snapshots(orders, shop, horizon_days, backtest)
    baseline = _estimate_order_rate(scoring_df, horizon_days)[1]
    prior_weight = _compute_prior_weight(train_df, horizon_days)
    expected_orders = fit_glm(
        train_df,
        _order_history_features(),
        col("next_orders"),
        "poisson",
        baseline,
        prior_weight,
    )
    global_average = scoring_df.agg(
        safe_divide(F.sum("spent"), F.sum("paid_orders"))
    ).scalar()
    smoothed_order_value = safe_divide(
        col("spent") + global_average * ORDER_VALUE_PRIOR,
        col("paid_orders") + ORDER_VALUE_PRIOR,
    )
    result = scoring_df.filter(col("paid_orders") > 0).select(
        "customer_id",
        col("next_spend").alias("actual_spend"),
        (expected_orders * greatest(smoothed_order_value, lit(0.0))).alias(
            "predicted_spend"
        ),
    )
    return result if backtest else result.drop("actual_spend")


def _build_snapshots(
    orders: DataFrame, shop: Dataset, horizon_days: int, backtest: bool
) -> tuple[DataFrame, DataFrame]:
    """Build training and scoring snapshots of per-customer features and labels in one pass.

    Labels cover the ``horizon_days`` after each cutoff. The training label window ends at the
    scoring cutoff, so no data leaks from the period being predicted.
    """
    cutoff = days_before_latest(
        shop.orders, "order_date", horizon_days if backtest else 0
    )
    age_days = col("days_ago") - col("horizons_back") * horizon_days
    revenue = col("revenue")
    in_history = age_days >= 0
    in_label_window = age_days.between(-horizon_days, -1)
    snapshots = materialize(
        orders.withColumn("days_ago", datediff(cutoff, "order_date"))
        .withColumn("horizons_back", explode(lit([0, 1])))
        .groupBy("horizons_back", "customer_id")
        .agg(
            count_if(in_history).alias("orders"),
            count_if(age_days.between(0, horizon_days - 1)).alias("recent_orders"),
            F.min(when(in_history, age_days)).alias("recency"),
            F.max(age_days).alias("tenure"),
            count(when(in_history, revenue)).alias("paid_orders"),
            sum_where(in_history, revenue).alias("spent"),
            count_if(in_label_window).alias("next_orders"),
            sum_where(in_label_window, revenue).alias("next_spend"),
        )
        .filter(col("orders") > 0)
    )
    return snapshots.filter("horizons_back = 1"), snapshots.filter("horizons_back = 0")


def _estimate_order_rate(
    snapshot: DataFrame, horizon_days: int
) -> tuple[Column, Column]:
    """Return the shape and mean of the gamma posterior for a customer's orders per horizon.

    The rate is repeat orders over days since the first order, smoothed with one pseudo-order at
    the global average interval between orders. It needs no labels, so it works with any history.
    """
    total_days, repeat_orders = snapshot.agg(
        F.sum("tenure"), F.sum(col("orders") - 1)
    ).first()
    mean_interval = ((total_days or 0) + horizon_days) / ((repeat_orders or 0) + 1)
    return col("orders"), col("orders") * horizon_days / (col("tenure") + mean_interval)


def _compute_prior_weight(train_df: DataFrame, horizon_days: int) -> float:
    """Return the prior weight, which is higher for a short training history. Regardless of their
    number, examples from a much shorter history do not cover the feature range seen at scoring.
    """
    num_examples, history_days = train_df.agg(
        count("*"), zero_if_null(F.max("tenure"))
    ).first()
    return 5 + num_examples * (horizon_days / (history_days + 1)) ** 4 / 10


def _order_history_features() -> list[Column]:
    """Return log-scaled features: recency, tenure, total and recent order counts, and overdue ratio."""
    daily_order_rate = col("orders") / (col("tenure") - col("recency") + 60)
    overdue_ratio = col("recency") * daily_order_rate
    return [
        log1p(feature)
        for feature in ("recency", "tenure", "orders", "recent_orders", overdue_ratio)
    ]


def customer_segments(
    shop: Dataset, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster buyers with k-means on their standardized log recency, frequency and spend.

    Segments are numbered from 1 in order of their smallest customer id.
    """
    buyers = materialize(aggregate_buyer_activity(shop))
    log_features = [log1p(greatest(name, lit(0))) for name in buyers.columns[1:]]
    num_buyers, means, stddevs = buyers.agg(
        count("*"),
        array([avg(x) for x in log_features]),
        array([stddev_pop(x) for x in log_features]),
    ).first()
    if num_buyers < 2 or num_segments < 2:
        return buyers.withColumn("segment", lit(1))

    feature_stats = zip(log_features, means, stddevs, strict=True)
    z_scores = array(
        [
            zero_if_null(try_divide(x - mean, lit(stddev)))
            for x, mean, stddev in feature_stats
        ]
    )
    features_df = buyers.withColumn("features", array_to_vector(z_scores))
    clustered = (
        KMeans(k=num_segments, seed=seed, tol=1e-2)
        .fit(features_df)
        .transform(features_df)
    )
    min_customer_ids = clustered.groupBy("prediction").agg(
        F.min("customer_id").alias("founder")
    )
    cluster_order = [
        row.prediction for row in min_customer_ids.orderBy("founder").take(num_segments)
    ]
    segment = array_position(lit(cluster_order), col("prediction")).cast("int")
    return clustered.select(*buyers.columns, segment.alias("segment"))
