"""Extract review topics by community detection on a word co-occurrence graph.

The number of topics is inferred from the data, and words with no edges get no topic. Unlike a
topic model, this needs no fixed vocabulary and does not hold a model on a single machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    log,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from tillworks.analytics.totals import join_products
from tillworks.functions.money import safe_divide
from tillworks.functions.text import words
from tillworks.operators import graph
from tillworks.operators.joins import lookup
from tillworks.schema import MAX_POOR_RATING, Dataset
from tillworks.sources.scratch import materialize


@dataclass(frozen=True)
class WordLinkConfig:
    """Thresholds for adding an edge between two words.

    Two words co-occur if they are at most ``reach`` content words apart. An edge requires at least
    ``min_lift`` times the co-occurrences expected by chance, and a count significant enough that
    fewer than ``false_links`` false positives are expected across all observed word pairs.
    """

    reach: int = 3
    min_lift: float = 1.3
    false_links: float = 1.0


def review_topics(
    shop: Dataset, top_terms: int = 8, config: WordLinkConfig = WordLinkConfig()
) -> DataFrame:
    """Return review and complaint metrics for each category and topic.

    Each review counts once, under the topic that matches the most of its words; ``topic`` is null
    if none match. A complaint is a rating of 2 or less. ``complaint_share`` is the topic's share
    of the category's complaints, and ``complaint_lift`` is its complaint rate divided by the
    category's, so a lift above 1 indicates a topic that drives complaints.
    """
    reviews = materialize(
        _with_content_words(join_products(shop.reviews, shop, "category"))
    )
    word_topics = materialize(assign_word_topics(reviews.select("words"), config))
    complaints = col("complaints")
    rated = col("rated")
    topic_stats = materialize(
        _assign_dominant_topics(reviews, word_topics)
        .groupBy("category", "topic")
        .agg(
            count("*").alias("review_count"),
            count("rating").alias("rated"),
            avg("rating").alias("mean_rating"),
            count_if(col("rating") <= MAX_POOR_RATING).alias("complaints"),
        )
    )
    category_stats = topic_stats.groupBy("category").agg(
        F.sum(complaints).alias("all_complaints"),
        safe_divide(F.sum(complaints), F.sum(rated)).alias("usual_rate"),
    )
    stats_with_terms = lookup(
        topic_stats, _top_terms(word_topics, top_terms), ["topic"], "left"
    )
    return lookup(stats_with_terms, category_stats, ["category"]).select(
        "category",
        "topic",
        "top_terms",
        "review_count",
        "mean_rating",
        "complaints",
        safe_divide(complaints, col("all_complaints")).alias("complaint_share"),
        safe_divide(safe_divide(complaints, rated), col("usual_rate")).alias(
            "complaint_lift"
        ),
    )


def assign_word_topics(
    documents: DataFrame, config: WordLinkConfig = WordLinkConfig()
) -> DataFrame:
    """Return the ``topic`` and ``strength`` of each ``word`` in the ``words`` arrays that has a topic.

    Each topic is named after its word with the highest strength (weighted degree).
    """
    edges = materialize(_build_word_links(documents, config))
    nodes = graph.compute_node_strengths(graph.symmetrize_edges(edges)).join(
        graph.detect_communities(edges), "node"
    )
    top_word = F.max(struct("strength", "node"))["node"].alias("topic")
    node_topics = lookup(nodes, nodes.groupBy("label").agg(top_word), ["label"])
    return node_topics.select(col("node").alias("word"), "strength", "topic")


def _with_content_words(reviews: DataFrame) -> DataFrame:
    """Tokenize the review text into ``words`` and remove English stop words."""
    remover = StopWordsRemover(
        inputCol="all_words", outputCol="words", caseSensitive=True
    )
    tokenized = remover.transform(reviews.withColumn("all_words", words("review_text")))
    return tokenized.select("review_id", "category", "rating", "words")


def _build_word_links(documents: DataFrame, config: WordLinkConfig) -> DataFrame:
    """Build edges between words ``a`` and ``b``; ``weight`` is observed minus expected co-occurrences."""
    # Deduplicate the documents, since copies provide no additional evidence.
    tokens = documents.distinct().select(
        "words", posexplode("words").alias("place", "word")
    )
    context_word = explode(F.slice("words", col("place") + 2, config.reach)).alias(
        "other"
    )
    pairs = materialize(
        tokens.select("word", context_word)
        .groupBy(
            least("word", "other").alias("a"), greatest("word", "other").alias("b")
        )
        .agg(count("*").alias("weight"))
    )
    marginal_counts = graph.compute_node_strengths(graph.symmetrize_edges(pairs))
    edges = pairs.filter("a <> b")
    for endpoint in ("a", "b"):
        edges = lookup(
            edges, marginal_counts.toDF(endpoint, f"uses_{endpoint}"), [endpoint]
        )

    observed = col("weight")
    expected = col("uses_a") / pairs.agg(2 * F.sum("weight")).scalar() * col("uses_b")
    # By the Chernoff bound, a log-likelihood ratio of s occurs by chance with probability < exp(-s).
    # Discount the first co-occurrence: it only makes the pair a candidate and is not evidence.
    adjusted_count = greatest(observed - 1, expected)
    llr = adjusted_count * log(adjusted_count / expected) - adjusted_count + expected
    min_llr = pairs.agg(log(count("*") / config.false_links)).scalar()
    return edges.filter(
        (observed >= expected * config.min_lift) & (llr >= min_llr)
    ).select("a", "b", ceil(observed - expected).alias("weight"))


def _assign_dominant_topics(reviews: DataFrame, word_topics: DataFrame) -> DataFrame:
    review_columns = ["review_id", "category", "rating"]
    review_words = reviews.select(
        *review_columns, explode_outer(array_distinct("words")).alias("word")
    )
    return (
        lookup(review_words, word_topics, ["word"], "left")
        .groupBy(*review_columns, "topic")
        .agg(count("topic").alias("words"), F.sum("strength").alias("strength"))
        .groupBy(*review_columns)
        .agg(F.max(struct("words", "strength", "topic"))["topic"].alias("topic"))
    )


def _top_terms(word_topics: DataFrame, num_terms: int) -> DataFrame:
    rank_window = Window.partitionBy("topic").orderBy(desc("strength"), desc("word"))
    ranked_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return (
        word_topics.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= num_terms)
        .groupBy("topic")
        .agg(array_join(ranked_words, " ").alias("top_terms"))
    )
