"""Naive Bayes text classification using bag-of-words features.

The model is a DataFrame, trained in one pass and applied with a join. Unlike Spark ML's dense
matrix, it does not limit the vocabulary size or the number of labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    when,
)

from tillworks.functions.text import words
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import materialize

MIN_SURPRISE = 8
# Weight of per-label word frequencies relative to the corpus frequencies used for smoothing.
LABEL_WEIGHT = 10
# Scores are natural logs stored as integer multiples of this unit, so sums are order-independent.
SCORE_UNIT = 1e-6

# Sentinel token added to every text, to count examples and give every text a fallback label.
_ANY_TEXT = ""


def fit(
    train_df: DataFrame,
    text: Column,
    label_col: str,
    min_significance: float = MIN_SURPRISE,
) -> DataFrame:
    """Train a model with a ``weight`` and label ``prior`` per selected ``word`` and ``label``.

    A word is selected if its likelihood-ratio statistic against the labels is at least
    ``min_significance`` above the value expected by chance, about 1 per label. Without this
    feature selection, noise from the many uninformative words would dominate the scores.
    """
    word, observed = col("word"), col("count")
    counts = materialize(
        train_df.select(col(label_col).alias("label"), _explode_words(text))
        .groupBy("label", "word")
        .count()
    )
    label_stats = counts.groupBy("label").agg(
        _to_fixed_point(log(F.sum(when(word == _ANY_TEXT, observed)))).alias("prior"),
        F.sum(observed).alias("label_total"),
    )
    word_totals = counts.groupBy("word").agg(F.sum(observed).alias("word_total"))
    expected = (
        col("label_total") / counts.agg(F.sum(observed)).scalar() * col("word_total")
    )
    contingency = lookup(lookup(counts, label_stats, ["label"]), word_totals, ["word"])
    contingency = contingency.filter(word != _ANY_TEXT).withColumn("chance", expected)
    selected_words = (
        contingency.groupBy("word")
        .agg(
            (2 * F.sum(observed * log(observed / col("chance"))) - count("*")).alias(
                "surprise"
            )
        )
        .filter(col("surprise") >= min_significance)
    )
    weight = _to_fixed_point(
        log1p(LABEL_WEIGHT * observed / (col("chance") + 1))
    ).alias("weight")
    weights = lookup(contingency, selected_words, ["word"]).select(
        "word", "label", "prior", weight
    )
    majority_label = label_stats.orderBy(desc("prior"), "label").limit(1)
    fallback = majority_label.select(lit(_ANY_TEXT), "label", "prior", lit(0))
    return materialize(weights.union(fallback))


def score(model: DataFrame, df: DataFrame, text: Column, *key_cols: str) -> DataFrame:
    """Compute a log-likelihood ``score`` for each row and candidate ``label``.

    Candidates are the most frequent label and any labels associated with the row's words.
    ``key_cols`` must uniquely identify a row. With no training data, label and score are null.
    """
    tokens = df.select(*key_cols, _explode_words(text))
    return (
        lookup(tokens, model, ["word"], "left")
        .filter(isnotnull("label") | (col("word") == _ANY_TEXT))
        .groupBy(*key_cols, "label")
        .agg((F.max("prior") + F.sum("weight")).alias("score"))
    )


def _explode_words(text: Column) -> Column:
    return explode(array_append(array_distinct(words(text)), _ANY_TEXT)).alias("word")


def _to_fixed_point(log_value: Column) -> Column:
    return (log_value / SCORE_UNIT).cast("long")
