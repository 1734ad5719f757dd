"""Demand forecasting and order cancellation risk models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    log,
    sequence,
    struct,
)

from tillworks.analytics.sales import daily_category_sales
from tillworks.functions.dates import days_before_latest
from tillworks.functions.money import zero_if_null, sum_where
from tillworks.models.linear import fit_glm
from tillworks.operators.joins import lookup
from tillworks.schema import Dataset
from tillworks.sources.scratch import materialize

LEVEL_WEEKS = 4
SEASONALITY_WEEKS = 52
# Pseudo-count of orders that smooths customer and payment method rates toward the overall rate.
CANCEL_RATE_PRIOR = 15


def category_demand_forecast(
    shop: Dataset, horizon_days: int = 28, backtest: bool = True
) -> DataFrame:
    """Forecast daily units per category over ``horizon_days``.

    The forecast is the category's weekly average over the previous four weeks, multiplied by the
    weekday's share of weekly sales. This seasonality is estimated from a year of sales across all
    categories, which reduces variance for small ones.
    """
    cutoff = days_before_latest(
        shop.orders, "order_date", horizon_days if backtest else 0
    )
    daily_sales = materialize(
        daily_category_sales(shop).select(
            "category",
            col("order_date").alias("forecast_date"),
            "units",
            cutoff.alias("cutoff"),
        )
    )
    age_days = datediff("cutoff", "forecast_date")
    weekday = F.weekday("forecast_date")
    history = daily_sales.filter(age_days >= 0)

    # Add-one smoothing gives uniform weekday shares when there is no history.
    units_sold = greatest("units", lit(0))
    weekday_units = [1 + sum_where(weekday == day, units_sold) for day in range(7)]
    seasonality = history.filter(age_days < 7 * SEASONALITY_WEEKS).agg(
        array([units / sum(weekday_units) for units in weekday_units])
    )
    weekly_level = sum_where(age_days < 7 * LEVEL_WEEKS, col("units")) / LEVEL_WEEKS
    forecast_dates = sequence(date_add("cutoff", 1), date_add("cutoff", horizon_days))
    forecast = (
        history.groupBy("category", "cutoff")
        .agg(greatest(weekly_level, lit(0.0)).alias("level"))
        .withColumn("forecast_date", explode(forecast_dates))
        .join(daily_sales, ["category", "forecast_date"], "left")
        .select(
            "category",
            "forecast_date",
            zero_if_null("units").alias("actual_units"),
            (col("level") * get(seasonality.scalar(), weekday)).alias(
                "predicted_units"
            ),
        )
    )
    return forecast if backtest else forecast.drop("actual_units")


def order_cancellation_risk(shop: Dataset, horizon_days: int = 90) -> DataFrame:
    """Predict the cancellation probability of each order in the last ``horizon_days``.

    Fits a logistic regression on the historical cancellation rates of the customer and the
    payment method. Orders with a null status are excluded.
    """
    cutoff = days_before_latest(shop.orders, "order_date", horizon_days)
    orders = shop.orders.filter(col("status").isNotNull()).withColumns(
        {
            "cancelled": col("status") == "Cancelled",
            "known": col("order_date") <= cutoff,
        }
    )
    history = orders.filter("known")
    base_rate = history.agg((count_if("cancelled") + 1) / (count("*") + 2)).first()[0]

    feature_keys = ("customer_id", "payment_method")
    for key in feature_keys:
        stats = struct(
            count("*").alias("orders"), count_if("cancelled").alias("cancelled")
        )
        stats_df = materialize(history.groupBy(key).agg(stats.alias(f"{key}_record")))
        orders = lookup(orders, stats_df, [key], "left", nulls_match=True)

    def encode_log_odds(key: str) -> Column:
        # Leave-one-out encoding: exclude a training row from its own stats to avoid target leakage.
        stats = col(f"{key}_record")
        is_train = col("known")
        order_count = zero_if_null(stats["orders"]) - is_train.cast("int")
        cancel_count = zero_if_null(stats["cancelled"]) - (
            is_train & col("cancelled")
        ).cast("int")
        rate = (cancel_count + base_rate * CANCEL_RATE_PRIOR) / (
            order_count + CANCEL_RATE_PRIOR
        )
        return log(rate / (1 - rate) * (1 - base_rate) / base_rate)

    features = [encode_log_odds(key) for key in feature_keys]
    train_df = orders.filter("known")
    probability = fit_glm(
        train_df, features, col("cancelled"), "binomial", lit(base_rate)
    )
    return orders.filter(~col("known")).select(
        "order_id", "cancelled", probability.alias("cancel_probability")
    )
