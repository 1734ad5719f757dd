"""Market basket analysis. A basket is the set of distinct products in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size, sort_array

from tillworks.analytics.totals import join_orders
from tillworks.operators import graph
from tillworks.operators.groups import Groups
from tillworks.operators.itemsets import find_frequent_itemsets
from tillworks.operators.overlap import find_overlapping_pairs, count_cooccurring_items
from tillworks.schema import Dataset
from tillworks.sources.scratch import materialize


def baskets(lines: DataFrame) -> Groups:
    return Groups.of(lines, item="product_id", group="order_id")


def basket_product_pairs(shop: Dataset, min_orders: int = 3) -> DataFrame:
    """Return the product pairs in at least ``min_orders`` baskets, with confidence and lift."""
    order_baskets = baskets(shop.order_items)
    basket_count = order_baskets.total().scalar()
    pair_orders = col("shared")
    orders_a = col("groups_a")
    orders_b = col("groups_b")
    return find_overlapping_pairs(order_baskets, min_shared=min_orders).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        pair_orders.alias("pair_orders"),
        orders_a.alias("orders_a"),
        orders_b.alias("orders_b"),
        (pair_orders / orders_a).alias("confidence_a_b"),
        (pair_orders / orders_b).alias("confidence_b_a"),
        (
            pair_orders.cast("double")
            * basket_count
            / (orders_a.cast("double") * orders_b)
        ).alias("lift"),
    )


def frequent_itemsets(shop: Dataset, min_orders: int = 10) -> DataFrame:
    """Return bundle candidates: all itemsets, of any size, in at least ``min_orders`` baskets."""
    return find_frequent_itemsets(baskets(shop.order_items), min_orders).select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("groups").alias("order_count"),
    )


def similar_products(
    shop: Dataset, min_similarity: float = 0.25, min_buyers: int = 5
) -> DataFrame:
    """Return product pairs whose buyer sets have a Jaccard similarity of at least ``min_similarity``.

    Prefix filtering finds every such pair. MinHash would miss some, and a single customer who
    buys everything would still skew its buckets.
    """
    lines = join_orders(shop.order_items, shop, "customer_id")
    purchases = materialize(lines.select("product_id", "customer_id"))
    buyers = Groups.of(purchases, item="product_id", group="customer_id")
    union_size = col("groups_a") + col("groups_b") - col("shared")
    return find_overlapping_pairs(
        buyers, min_jaccard=min_similarity, min_groups=min_buyers
    ).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("shared").alias("shared_buyers"),
        (col("shared") / union_size).alias("similarity"),
    )


def product_pagerank(shop: Dataset, iterations: int = 20) -> DataFrame:
    """Compute each product's PageRank and degree in the co-purchase graph."""
    order_baskets = baskets(shop.order_items)
    return (
        graph.shared_group_pagerank(order_baskets, iterations)
        .join(count_cooccurring_items(order_baskets), "item")
        .select(
            col("item").alias("product_id"),
            col("partners").alias("neighbours"),
            "score",
        )
    )


def product_communities(shop: Dataset, min_orders: int = 3) -> DataFrame:
    """Detect communities in the graph of products that share at least ``min_orders`` baskets."""
    pairs = find_overlapping_pairs(baskets(shop.order_items), min_shared=min_orders)
    edges = materialize(pairs.select("a", "b", col("shared").alias("weight")))
    strengths = graph.compute_node_strengths(graph.symmetrize_edges(edges))
    return strengths.join(
        graph.label_by_min_node(graph.detect_communities(edges)), "node"
    ).select(
        col("node").alias("product_id"),
        "strength",
        col("smallest").alias("community_id"),
        col("members").alias("community_size"),
    )
