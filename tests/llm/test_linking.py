from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tests.llm.texts import compute_reference_components
from tillworks.llm.linking import Similarity, find_linked_components
from tillworks.llm.sieve import bloom_filter_candidates, bloom_filter_non_matches
from tillworks.operators.frames import create_literal_df
from tillworks.operators.graph import label_by_min_node
from tillworks.sources.scratch import materialize


class StubSimilarity(Similarity):
    """Match sketches that differ by at most 3, then reject pairs whose ID sum is divisible by 3."""

    def __init__(self):
        self.checked = 0

    def close(self, first: Column, second: Column) -> Column:
        return F.abs(first - second) <= 3

    def confirm(self, pairs: DataFrame) -> DataFrame:
        self.checked += pairs.count()
        return materialize(pairs.filter("(a + b) % 3 != 0"))


def test_components_match_brute_force_for_multi_tile_buckets(spark):
    rng = random.Random(0)
    rows = [(node, rng.randrange(250), rng.sample(range(5), 2)) for node in range(200)]
    edges = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if abs(a[1] - b[1]) <= 3 and {*a[2]} & {*b[2]} and (a[0] + b[0]) % 3
    ]
    nodes_df = create_literal_df(
        spark, rows, "node long, sketch long, buckets array<long>"
    )
    result_df = label_by_min_node(
        find_linked_components(nodes_df, StubSimilarity(), tile=8)
    ).select("node", "smallest")
    linked_nodes = {node for edge in edges for node in edge}
    assert dict(result_df.collect()) == compute_reference_components(
        linked_nodes, edges
    )


def test_large_component_needs_linear_number_of_comparisons(spark):
    nodes_df = spark.range(20_000).selectExpr(
        "id node", "id % 4 sketch", "array(1L, 2L) buckets"
    )
    similarity = StubSimilarity()
    sizes_df = find_linked_components(nodes_df, similarity).groupBy("label").count()
    assert [row["count"] for row in sizes_df.collect()] == [20_000]
    assert similarity.checked < 20 * 20_000


def test_bloom_filter_splits_rows_without_false_negatives(spark):
    df = spark.range(50_000).selectExpr("nullif(id, 0) AS key", "id AS _word")
    lookup_df = df.filter("key IS NULL OR key % 100 = 0")
    candidates_df = bloom_filter_candidates(df, lookup_df, "key")
    unmatched_df = bloom_filter_non_matches(df, lookup_df, "key")
    assert lookup_df.exceptAll(candidates_df).isEmpty() and candidates_df.count() < 600
    assert df.exceptAll(candidates_df).exceptAll(unmatched_df).isEmpty()
    assert candidates_df.count() + unmatched_df.count() == 50_000
