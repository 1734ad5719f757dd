"""Product recommendation and category classification models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    inline,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
)

from tillworks.analytics.totals import join_orders
from tillworks.functions.dates import days_before_latest
from tillworks.mining.baskets import baskets
from tillworks.models import naive_bayes
from tillworks.operators.joins import lookup
from tillworks.operators.ordered import number_rows
from tillworks.operators.overlap import find_overlapping_pairs
from tillworks.schema import Dataset
from tillworks.sources.scratch import materialize

CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
# Pseudo-count of orders with A but not B, which down-weights rules from rarely sold products.
CONFIDENCE_PRIOR = 10


def product_recommendations(
    shop: Dataset,
    count: int = 10,
    holdout_days: int = 90,
    min_support: int = 3,
    min_confidence: float = 0.03,
) -> DataFrame:
    """Recommend the top ``count`` unpurchased products to each buyer, ranked by score.

    Association rules are mined from all baskets, and a product's score is summed over the rules
    matching the customer's purchases. Customers with too few candidates are backfilled with the
    products that have the most buyers. Ties go to the lower product id. The last ``holdout_days``
    are held out for evaluation; pass 0 to train on all data.

    A rule A -> B requires at least ``min_support`` orders containing both products, and these must
    make up at least ``min_confidence`` of the orders containing A.
    """
    cutoff = days_before_latest(shop.orders, "order_date", holdout_days)
    lines = join_orders(shop.order_items, shop, "customer_id", "order_date")
    lines = materialize(
        lines.filter(col("order_date") <= cutoff).select(
            "order_id", *CUSTOMER_PRODUCT_KEY
        )
    )
    purchases = materialize(lines.select(*CUSTOMER_PRODUCT_KEY).distinct())

    rules = materialize(_mine_association_rules(lines, min_support, min_confidence))
    rule_matches = lookup(
        purchases.withColumnRenamed("product_id", "source"), rules, ["source"]
    )
    # Purchases get a null score, so the same aggregation can flag them for exclusion.
    unpurchased = (
        rule_matches.unionByName(purchases, allowMissingColumns=True)
        .groupBy(*CUSTOMER_PRODUCT_KEY)
        .agg(F.sum("score").alias("score"), bool_or(isnull("score")).alias("vetoed"))
        .filter("NOT vetoed")
    )
    rule_recs = materialize(_top_n_per_customer(unpurchased.drop("vetoed"), count))
    covered_customers = rule_recs.filter(col("rank") == count).select("customer_id")
    uncovered_purchases = lookup(
        purchases, covered_customers, ["customer_id"], "left_anti"
    )
    candidates = (
        rule_recs.drop("rank")
        .unionByName(_get_popular_unpurchased(uncovered_purchases, purchases, count))
        .groupBy(*CUSTOMER_PRODUCT_KEY)
        .agg(F.max("score").alias("score"))
    )
    return _top_n_per_customer(candidates, count).select(
        "customer_id", col("rank").alias("rec_rank"), "product_id"
    )


def _top_n_per_customer(scored_df: DataFrame, count: int) -> DataFrame:
    """Return each customer's top ``count`` products. Spark also applies the limit pre-shuffle."""
    window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return scored_df.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= count
    )


def _mine_association_rules(
    lines: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Mine ``source`` -> ``product_id`` rules, with confidence scaled by 1e6 as ``score``.

    Integer sums are order-independent, so ties do not depend on the partitioning.
    """

    def build_rule(source: str, target: str) -> Column:
        confidence = col("shared") / (col(f"groups_{source}") + CONFIDENCE_PRIOR)
        score = ceil(confidence * 1e6).alias("score")
        return struct(
            col(source).alias("source"), col(target).alias("product_id"), score
        )

    pairs = find_overlapping_pairs(baskets(lines), min_shared=min_support)
    rules = pairs.select(inline(array(build_rule("a", "b"), build_rule("b", "a"))))
    return rules.filter(col("score") >= min_confidence * 1e6)


def _get_popular_unpurchased(
    purchases: DataFrame, all_purchases: DataFrame, count: int
) -> DataFrame:
    """Return at least the top ``count`` unpurchased products for each customer in ``purchases``.

    Products are ranked by popularity. Each required product is either in the overall top ``count``
    or at most ``count`` ranks below one the customer bought, which avoids a cross join with the
    full catalog.
    """
    buyer_counts = all_purchases.groupBy("product_id").agg(
        (-F.count("*")).alias("unpopularity")
    )
    ranking = number_rows(buyer_counts, ["unpopularity", "product_id"], "place").drop(
        "unpopularity"
    )
    next_ranks = sequence(col("place") + 1, col("place") + count)
    ranks = explode(array_union(sequence(lit(1), lit(count)), next_ranks))
    candidates = lookup(purchases, ranking, ["product_id"]).select(
        "customer_id", ranks.alias("place")
    )
    return (
        lookup(candidates.distinct(), ranking, ["place"])
        .join(purchases, CUSTOMER_PRODUCT_KEY, "left_anti")
        .select(*CUSTOMER_PRODUCT_KEY, (-col("place")).alias("score"))
    )


def product_category_classifier(
    shop: Dataset,
    holdout_days: int = 180,
    min_surprise: float = naive_bayes.MIN_SURPRISE,
) -> DataFrame:
    """Predict the category of recent and undated products from their name and description."""
    cutoff = days_before_latest(shop.products, "created_date", holdout_days)
    is_train = coalesce(col("created_date") <= cutoff, lit(False))
    text = concat_ws(" ", "product_name", "description")
    key_cols = ["product_id", "category"]
    model = naive_bayes.fit(
        shop.products.filter(is_train), text, "category", min_surprise
    )
    return (
        naive_bayes.score(model, shop.products.filter(~is_train), text, *key_cols)
        .groupBy(*key_cols)
        .agg(F.max(struct("score", "label"))["label"].alias("predicted_category"))
    )
