"""Tests for the generic operators against brute-force results on skewed data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number, xxhash64

from tests.comparing import assert_same_rows, get_executed_plan
from tillworks.operators import copies, graph, overlap
from tillworks.operators.frames import create_literal_df
from tillworks.operators.groups import Groups
from tillworks.operators.itemsets import find_frequent_itemsets
from tillworks.operators.joins import as_of_join, lookup
from tillworks.operators.ordered import exact_percentiles, number_rows, ordered_scan


@pytest.fixture
def events(spark):
    """Return skewed events where key 0 (50% of rows) and null (25%) each span several blocks."""
    rng = Random(1)
    rows = []
    for time in rng.sample(range(5000), 1500):
        key = rng.choice([0, 0, None, rng.randrange(30)])
        rows.append((key, time, rng.randint(-5, 20), rng.choice([None, "x", "y"])))
    return create_literal_df(
        spark, rows, "key long, time long, amount long, note string"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scan_matches_window_functions(events, many_partitions, keys):
    actual_df = ordered_scan(
        events,
        keys,
        ["time"],
        totals={"number": lit(1), "running": col("amount")},
        previous={"before": "note"},
        following={"after": "note"},
    )
    window = Window.partitionBy(*keys).orderBy("time")
    window_exprs = [row_number(), F.sum("amount"), lag("note"), lead("note")]
    assert_same_rows(
        actual_df, events.select("*", *(expr.over(window) for expr in window_exprs))
    )


def test_rows_are_numbered_across_partitions(events, many_partitions):
    expected_df = events.withColumn(
        "number", row_number().over(Window.orderBy("key", "time"))
    )
    assert_same_rows(number_rows(events, ["key", "time"], "number"), expected_df)


@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_between_aggregations_uses_skew_join(spark, cluster_like, nulls_match):
    key = F.expr("CASE WHEN id % 3 = 0 THEN 1 WHEN id > 10 THEN id END")
    df = spark.range(0, 150_000, 1, 16).select(
        key.alias("key"), xxhash64("id").alias("load")
    )
    key_counts = df.groupBy("key").count()
    joined = lookup(df, key_counts, ["key"], nulls_match=nulls_match)
    duplicates = (
        joined.groupBy("key")
        .agg(F.max("count").alias("n"), F.max("load"))
        .filter("n > 1")
    )
    assert "skew=true" in get_executed_plan(duplicates)
    assert_same_rows(
        duplicates.select("key", "n"), [(1, 50_000), (None, 7)][: 1 + nulls_match]
    )


@pytest.mark.parametrize("hot_ids", [0, 1, 100])
def test_duplicate_counts_are_independent_of_hot_id_limit(spark, monkeypatch, hot_ids):
    monkeypatch.setattr(copies, "MAX_HOT_IDS", hot_ids)
    counts = Counter(
        {(1, "a"): 3000, (1, None): 2, (2, "a"): 1500, (3, "a"): 2, (None, "a"): 1}
    )
    df = create_literal_df(
        spark, [*counts.elements(), (4, "a")], "id long, note string"
    )
    unique_df, suspect_df = copies.split_by_key_uniqueness(
        df, "id", copies.find_duplicate_values(df, "id")
    )
    assert_same_rows(unique_df, [(4, "a")])
    assert_same_rows(suspect_df, [(*row, count) for row, count in counts.items()])


def test_exact_percentiles_use_nearest_rank(events, many_partitions):
    percentiles = {f"p{percent}": percent for percent in (0, 1, 50, 99, 100)}
    amounts_by_key = defaultdict(list)
    for row in events.orderBy("amount").collect():
        amounts_by_key[row.key].append(row.amount)

    def get_percentile(values: list[int], percent: int) -> int:
        return values[max(math.ceil(percent * len(values) / 100) - 1, 0)]

    expected = [
        (
            key,
            len(values),
            *(get_percentile(values, percent) for percent in percentiles.values()),
        )
        for key, values in amounts_by_key.items()
    ]
    assert_same_rows(
        exact_percentiles(events, ["key"], "amount", percentiles), expected
    )


def test_as_of_join_matches_latest_row_on_or_before_day(spark):
    history = [(1, 10, "ten"), (1, 20, None), (2, None, "always"), (2, 5, "five")]
    expected = [
        (1, 9, None),
        (1, 10, "ten"),
        (1, 19, "ten"),
        (1, 19, "ten"),
        (1, 21, None),
    ]
    expected += [(1, None, None), (2, None, "always"), (2, 4, "always"), (2, 6, "five")]
    expected += [(3, 9, None)]
    schema = "key int, day int, value string"
    left_df = create_literal_df(spark, expected, schema).drop("value")
    history_df = create_literal_df(spark, history, schema)
    assert_same_rows(as_of_join(left_df, history_df, ["key"], "day"), expected)


@pytest.fixture(scope="module")
def groups() -> list[set[int]]:
    """Return many small groups, several large overlapping ones, and one with all sampled items."""
    rng = Random(2)
    sizes = [rng.randint(1, 5) for _ in range(150)] + [26, 30, 30, 35, 40, 60]
    sampled = [
        set(rng.sample(range(60), size)) | ({0} if size % 2 else set())
        for size in sizes
    ]
    return [*sampled, {99}]


def make_groups(spark, groups):
    rows = [(item, group_id) for group_id, group in enumerate(groups) for item in group]
    return Groups.of(create_literal_df(spark, rows * 2, "i long, g long"), "i", "g")


@pytest.fixture(params=["default limits", "tiny limits"])
def limits(request, monkeypatch):
    if request.param == "tiny limits":
        overrides = {
            "groups.SMALL_GROUP": 6,
            "groups.TILE_SIDE": 4,
            "overlap.MAX_HELD_BACK": 2,
        }
        for name, value in overrides.items():
            monkeypatch.setattr(f"tillworks.operators.{name}", value)


@pytest.fixture
def members(spark, groups, limits):
    return make_groups(spark, groups)


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard", "min_groups"),
    [(1, 0, 1), (3, 0, 1), (6, 0, 1), (1, 0.3, 10)],
)
def test_overlapping_pairs_are_exact(
    groups, members, min_shared, min_jaccard, min_groups
):
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    expected = [
        (a, b, item_counts[a], item_counts[b], count)
        for (a, b), count in pair_counts.items()
        if count >= min_shared
        and min(item_counts[a], item_counts[b]) >= min_groups
        and Fraction(count, item_counts[a] + item_counts[b] - count)
        >= Fraction(str(min_jaccard))
    ]
    actual_df = overlap.find_overlapping_pairs(
        members, min_shared=min_shared, min_jaccard=min_jaccard, min_groups=min_groups
    )
    assert expected
    assert_same_rows(actual_df, expected)


def test_deferred_group_lists_are_joined_only_to_candidate_pairs(spark, monkeypatch):
    rng, candidate_counts = Random(5), []
    groups = [rng.sample(range(1000), size) for size in [8] * 400 + [30] * 200]

    def lookup_spy(df, lookup_df, *args):
        if {"held_a", "held_b"} & set(lookup_df.columns):
            candidate_counts.append(df.filter("a != b").count())
        return lookup(df, lookup_df, *args)

    monkeypatch.setattr(overlap, "lookup", lookup_spy)
    item_groups = make_groups(spark, groups + [{-2, -1}] * 5)
    actual_df = overlap.find_overlapping_pairs(
        item_groups, min_jaccard=0.6, min_groups=5
    )
    assert_same_rows(actual_df, [(-2, -1, 5, 5, 5)])
    assert 0 < max(candidate_counts) < 2000


def test_cooccurring_item_counts_are_exact(groups, members):
    items = set().union(*groups)
    expected = [
        (i, len(set().union(*(g for g in groups if i in g))) - 1) for i in items
    ]
    assert_same_rows(overlap.count_cooccurring_items(members), expected)


def test_single_large_group_avoids_pair_explosion(spark):
    """Enumerating all pairs in this group would produce 20 billion rows."""
    item_groups = make_groups(spark, [range(200_000), {1, 2}, {1, 2, -3}])
    assert_same_rows(
        overlap.find_overlapping_pairs(item_groups, min_shared=3), [(1, 2, 3, 3, 3)]
    )
    counts = overlap.count_cooccurring_items(item_groups).groupBy("partners").count()
    assert dict(counts.collect()) == {199_999: 199_998, 200_000: 2, 2: 1}


def test_multiple_large_groups_avoid_pair_explosion(spark):
    groups = [range(90_000), range(30_000, 120_000), range(60_000, 150_000)]
    counts = (
        overlap.count_cooccurring_items(make_groups(spark, groups))
        .groupBy("partners")
        .count()
    )
    assert dict(counts.collect()) == {89_999: 60_000, 119_999: 60_000, 149_999: 30_000}


def test_overlapping_large_groups_scale_with_equivalence_classes(spark):
    """Enumerating all pairs in these 12 groups would produce 600 million rows."""
    rng = Random(4)
    memberships = [frozenset(rng.sample(range(12), 6)) for _ in range(20_000)]
    memberships += [frozenset(range(7))] * 3
    groups = [
        [i for i, group_ids in enumerate(memberships) if g in group_ids]
        for g in range(12)
    ]
    item_groups = make_groups(
        spark, groups + [{item} for item in range(len(memberships))]
    )
    expected = [(a, b, 8, 8, 7) for a, b in combinations(range(20_000, 20_003), 2)]
    with patch.object(overlap, "MAX_HELD_BACK", 1):
        assert_same_rows(
            overlap.find_overlapping_pairs(item_groups, min_shared=7), expected
        )


def test_frequent_itemsets_are_exact(spark, limits):
    rng = Random(3)
    groups = [set(rng.sample(range(10), rng.randint(1, 9))) for _ in range(40)]
    counts = Counter(
        s for g in groups for n in range(1, 10) for s in combinations(sorted(g), n)
    )
    itemsets = find_frequent_itemsets(make_groups(spark, groups), 4).collect()
    assert max(len(row[0]) for row in itemsets) >= 5
    assert sorted((tuple(sorted(items)), n) for items, n in itemsets) == sorted(
        (items, n) for items, n in counts.items() if n >= 4
    )


def test_pagerank_matches_power_iteration_over_edges(groups, members):
    edge_weights = Counter(pair for group in groups for pair in permutations(group, 2))
    out_weights = Counter(a for a, _ in edge_weights.elements())
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(7):
        previous_scores = scores
        scores = dict.fromkeys(out_weights, 0.15 / len(out_weights))
        for (a, b), weight in edge_weights.items():
            scores[b] += 0.85 * previous_scores[a] * weight / out_weights[a]
    assert_same_rows(graph.shared_group_pagerank(members, 7), scores.items())


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [(n, n + 1) for n in range(2000)]
    star = [(5000, n) for n in range(5001, 8000)]
    edges = create_literal_df(
        spark, [*chain, *star, (-1, -2), (-2, -1), (-9, -9)], "a long, b long"
    )
    actual_df = graph.label_by_min_node(graph.connected_components(edges))
    components = [range(2001), range(5000, 8000), range(-2, 0)]
    expected = [(node, nodes[0], len(nodes)) for nodes in components for node in nodes]
    assert_same_rows(actual_df, expected)


def test_community_detection_finds_cliques_joined_by_weak_edges(spark):
    cliques = [range(start, start + 8) for start in range(0, 48, 8)]
    strong_edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    weak_edges = [(clique[-1], clique[-1] + 1, 1) for clique in cliques[:-1]]
    edges = create_literal_df(
        spark, strong_edges + weak_edges, "a long, b long, weight long"
    )
    actual_df = graph.label_by_min_node(graph.detect_communities(edges))
    assert_same_rows(
        actual_df, [(node, clique[0], 8) for clique in cliques for node in clique]
    )


def test_community_detection_merges_until_modularity_converges(spark):
    ring = [(n, (n + 1) % 900, 1) for n in range(900)]
    edges = create_literal_df(spark, ring, "a long, b long, weight long")
    labels = dict(graph.detect_communities(edges).collect())
    internal_edge_fraction = sum(labels[a] == labels[b] for a, b, _ in ring) / 900
    max_modularity = 1 - 2 / 30
    null_model_fraction = sum(
        (size / 900) ** 2 for size in Counter(labels.values()).values()
    )
    assert internal_edge_fraction - null_model_fraction > max_modularity - 0.01
