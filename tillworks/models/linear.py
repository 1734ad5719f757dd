"""A generalized linear model (GLM) regularized toward a baseline prediction."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, least, lit, log

from tillworks.operators.frames import create_literal_df
from tillworks.sources.scratch import materialized

# Caps the linear predictor, only to prevent overflow in exp().
MAX_LOG_PREDICTION = 30.0


def fit_glm(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: Literal["binomial", "poisson"],
    baseline: Column,
    prior_weight: float = 5.0,
) -> Column:
    """Fit a binomial or Poisson GLM and return the prediction as an expression over ``features``.

    ``baseline`` is a label-free estimate used as the offset, so the model scales its odds or count.
    Pseudo-observations with a total weight of ``prior_weight`` per coefficient shrink it to zero.
    This works for any sample size: with no training rows the prediction equals the baseline, and
    large samples outweigh the prior. Iteratively reweighted least squares needs only a few passes.
    """
    spark = train_df.sparkSession
    terms = [lit(1.0), *features]
    offset = log(baseline / (1 - baseline) if family == "binomial" else baseline)
    neutral_label = 0.5 if family == "binomial" else 1.0
    pseudo_observations = [
        (
            [sign * (term_index == coef_index) for term_index in range(len(terms))],
            neutral_label,
            0.0,
            prior_weight / 2,
        )
        for coef_index in range(len(terms))
        for sign in (-1.0, 1.0)
    ]
    schema = "features array<double>, label double, offset double, weight double"
    observations = train_df.select(array(terms), label.cast("double"), offset, lit(1.0))
    estimator = GeneralizedLinearRegression(
        family=family,
        fitIntercept=False,
        offsetCol="offset",
        weightCol="weight",
        tol=1e-3,
    )
    with materialized(
        spark, create_literal_df(spark, pseudo_observations, schema).union(observations)
    ) as augmented_df:
        model = estimator.fit(
            augmented_df.withColumn("features", array_to_vector("features"))
        )

    term_coefs = zip(terms, model.coefficients.toArray().tolist(), strict=True)
    linear_predictor = sum((term * coef for term, coef in term_coefs), offset)
    odds_or_count = exp(least(linear_predictor, lit(MAX_LOG_PREDICTION)))
    return (
        odds_or_count / (1 + odds_or_count) if family == "binomial" else odds_or_count
    )
