"""Tests for community detection and topic modeling, which have no reference SQL query."""

from __future__ import annotations

import numpy as np
import pytest

from tests.building import dataset, records
from tests.comparing import connect_duckdb, collect_as_pandas
from tillworks.mining import themes
from tillworks.mining.queries import product_communities, review_topics

# Synthetic review vocabulary for these tests.
TOPIC_WORDS_BY_RATING = {
    1: "battery died charger faulty".split(),
    5: "fabric soft cosy warm".split(),
}


def validate_and_compute_modularity(spark, data_dir: str) -> float:
    """Validate product node strengths, community IDs and sizes, then return the modularity."""
    result = (
        collect_as_pandas(product_communities(spark, data_dir))
        .set_index("product_id")
        .sort_index()
    )
    edges = connect_duckdb(data_dir).sql("""
        SELECT x.product_id AS a, y.product_id AS b, count(DISTINCT order_id) AS weight
        FROM shop_order_items x JOIN shop_order_items y USING (order_id)
        WHERE a <> b GROUP BY ALL HAVING weight >= 3""").df()
    assert result.strength.to_dict() == edges.groupby("a").weight.sum().to_dict()
    for community_id, members in result.groupby("community_id"):
        assert (
            community_id == members.index.min()
            and (members.community_size == len(members)).all()
        )
    same_community = edges.a.map(result.community_id) == edges.b.map(
        result.community_id
    )
    strength_shares = result.groupby("community_id").strength.sum() / edges.weight.sum()
    return (
        edges.weight[same_community].sum() / edges.weight.sum()
        - (strength_shares**2).sum()
    )


def test_product_communities_meet_modularity_threshold(spark, data_dir):
    assert validate_and_compute_modularity(spark, data_dir) >= 0.25


def test_product_communities_have_nonnegative_modularity_on_random_baskets(
    spark, awkward_dir
):
    assert validate_and_compute_modularity(spark, awkward_dir) >= 0


def make_shop_with_topics(spark, *extra_reviews: tuple):
    """Build a dataset of 600 reviews with rating-specific vocabulary, plus ``extra_reviews``."""
    rng = np.random.default_rng(1)
    rows = [
        (
            review_id,
            1,
            rating,
            "The " + " and ".join(rng.choice(TOPIC_WORDS_BY_RATING[rating], 6)),
        )
        for review_id, rating in enumerate([1, 5, 5] * 200)
    ]
    return dataset(
        spark,
        products=records("product_id category", (1, "Gear")),
        reviews=records(
            "review_id product_id rating review_text", *rows, *extra_reviews
        ),
    )


def test_recovers_known_topics_and_flags_complaint_topic(spark):
    shop = make_shop_with_topics(spark, (-1, 1, 1, None))
    no_topic, negative, positive = (
        themes.review_topics(shop).orderBy("review_count").collect()
    )
    assert (no_topic.topic, no_topic.review_count, no_topic.complaint_share) == (
        None,
        1,
        1 / 201,
    )
    assert sorted(negative.top_terms.split()) == sorted(TOPIC_WORDS_BY_RATING[1])
    assert (negative.review_count, negative.complaint_share) == (200, 200 / 201)
    assert negative.complaint_lift == pytest.approx(601 / 201)
    assert (
        sorted(positive.top_terms.split()) == sorted(TOPIC_WORDS_BY_RATING[5])
        and positive.complaints == 0
    )


def test_duplicate_texts_are_counted_without_forming_a_topic(spark):
    spam = [(-n, 1, 3, "visit cheap offers online today") for n in range(1, 301)]
    result = themes.review_topics(make_shop_with_topics(spark, *spam)).collect()
    assert sorted((row.topic is None, row.review_count) for row in result) == [
        (False, 200),
        (False, 400),
        (True, 300),
    ]


def test_every_large_category_has_topic_with_high_complaint_lift(spark, large_dir):
    result = collect_as_pandas(review_topics(spark, large_dir))
    review_counts = connect_duckdb(large_dir).sql("""
        SELECT category, count(*) FROM shop_reviews JOIN shop_products USING (product_id)
        GROUP BY ALL""").fetchall()
    assert result.groupby("category").review_count.sum().to_dict() == dict(
        review_counts
    )
    frequent_topics = result[result.review_count >= 100]
    assert (frequent_topics.groupby("category").complaint_lift.max() >= 3).all()
