"""Exact co-occurrence of items in groups, such as products that share orders or buyers.

Generating every pair in every group is quadratic in the largest group. Prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006) avoids that: a pair that must share k groups also co-occurs
outside the k - 1 largest groups of either item. Those groups are deferred: they generate no
pairs and are only probed for candidate pairs found elsewhere.

Where many large groups overlap, items in exactly the same ones form an equivalence class. Pairs
are generated for one representative per class and later expanded to all of its members.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode_outer,
    get,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillworks.functions.money import zero_if_null
from tillworks.operators.frames import union_all
from tillworks.operators.groups import Groups, generate_item_pairs
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import materialize

# Maximum deferred groups per item. Any further large groups generate pairs, with the same result.
MAX_HELD_BACK = 32
MAX_HOMES = 3


def find_overlapping_pairs(
    groups: Groups,
    *,
    min_shared: int = 1,
    min_jaccard: float = 0.0,
    min_groups: int = 1,
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` that meet the ``min_shared`` and ``min_jaccard`` thresholds.

    Each pair includes the counts ``groups_a``, ``groups_b`` and ``shared``. Only items in at
    least ``min_groups`` groups are considered.
    """
    numerator, denominator = (
        Fraction(min_jaccard).limit_denominator().as_integer_ratio()
    )

    def get_min_overlap(count: Column, divisor: int) -> Column:
        return greatest(ceil(count * numerator / divisor), lit(max(min_shared, 1)))

    min_overlap = get_min_overlap(
        col("groups_a") + col("groups_b"), denominator + numerator
    )
    size_filter = min_overlap <= least("groups_a", "groups_b")
    # Both items defer groups by the same ranking, so one list covers all uncounted shared groups.
    min_prefix_overlap = min_overlap - least(
        greatest("holds_a", "holds_b"), "large_a", "large_b"
    )
    group_count = col("groups")
    min_support = max(min_shared, min_groups)
    overlap_lower_bound = greatest(
        get_min_overlap(group_count, denominator),
        get_min_overlap(group_count + min_support, denominator + numerator),
    )
    frequent_items = groups.item_counts().filter(group_count >= min_support)
    items = _defer_largest_groups(
        frequent_items, groups, overlap_lower_bound - 1
    ).withColumn("holds", size("held"))
    # With a Jaccard threshold, the required overlap also depends on the item's group count.
    items = materialize(
        _with_representatives(items, groups, ["groups"] if numerator else [])
    )

    def enrich_and_filter(pairs: DataFrame) -> DataFrame:
        return _with_item_columns(pairs, items.drop("held")).filter(size_filter)

    representatives = items.filter(col("item") == col("leader"))
    prefixes = groups.large.join(representatives, "item").filter(
        ~array_contains("held", col("group"))
    )
    sizes = prefixes.groupBy("group").agg(F.count("*").alias("size"))
    pair_count = F.count("*")
    count_columns = ["groups", "large", "holds"]
    class_pairs = materialize(
        generate_item_pairs(
            lookup(prefixes.drop("size"), sizes, ["group"]), carried=count_columns
        )
        .filter(size_filter)
        .groupBy(least("a", "b").alias("low"), greatest("a", "b").alias("high"))
        .agg(
            pair_count.alias("exposed"),
            (pair_count >= F.max(min_prefix_overlap)).alias("promising"),
        )
    )
    class_keys = {
        "low": least("leader_a", "leader_b"),
        "high": greatest("leader_a", "leader_b"),
    }
    small_group_pairs = enrich_and_filter(
        groups.pairs_in_small().groupBy("a", "b").count()
    ).withColumns(class_keys)
    small_group_pairs = small_group_pairs.filter(
        col("count") + least("large_a", "large_b") >= min_overlap
    )
    class_candidates = class_pairs.filter("promising")
    large_group_pairs = class_candidates.selectExpr(
        "low AS a", "high AS b", "exposed", "true AS whole_classes"
    )
    candidates = [
        lookup(small_group_pairs, class_pairs, list(class_keys), "left"),
        enrich_and_filter(large_group_pairs),
    ]
    prefix_overlap = zero_if_null("count") + zero_if_null("exposed")
    candidates = union_all(candidates, fill_missing=True).withColumn(
        "count", prefix_overlap
    )
    # The deferred-group arrays are much wider than a pair, so join them only after filtering.
    candidates = _with_item_columns(
        candidates.filter(col("count") >= min_prefix_overlap),
        items.select("item", "held"),
    )
    return _expand_class_pairs(
        _add_deferred_overlap(candidates, groups, min_overlap), items
    )


def _with_item_columns(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Join the item attributes to both sides of each pair, suffixed with ``_a`` and ``_b``."""
    for side in "ab":
        attributes = items.toDF(side, *(f"{name}_{side}" for name in items.columns[1:]))
        pairs = lookup(pairs, attributes, [side])
    return pairs


def _with_representatives(
    items: DataFrame, groups: Groups, extra_keys: list[str]
) -> DataFrame:
    """Add ``leader``: the lowest item with the same large groups and ``extra_keys`` values.

    Sets of groups are compared by a 128-bit hash.
    """
    hashes = [bit_xor(xxhash64(lit(salt), "group")) for salt in range(2)]
    fingerprints = groups.large.groupBy("item").agg(array(hashes).alias("mark"))
    hashed_items = fingerprints.join(items, "item")
    class_keys = ["mark", *extra_keys]
    representatives = lookup(
        hashed_items,
        hashed_items.groupBy(class_keys).agg(F.min("item").alias("leader")),
        class_keys,
    )
    joined = items.join(representatives.select("item", "leader"), "item", "left")
    return joined.withColumn("leader", coalesce("leader", "item"))


def _add_deferred_overlap(
    candidates: DataFrame, groups: Groups, min_overlap: Column
) -> DataFrame:
    """Compute ``shared`` as ``count`` plus shared deferred groups, and filter by ``min_overlap``."""
    probes = candidates.withColumn(
        "group", explode_outer(array_union("held_a", "held_b"))
    )
    probe_item = when(array_contains("held_a", col("group")), col("b")).otherwise(
        col("a")
    )
    return (
        lookup(
            probes.withColumn("item", probe_item),
            groups.large,
            ["item", "group"],
            "left",
        )
        .groupBy("a", "b", "groups_a", "groups_b", "whole_classes")
        .agg((F.max("count") + F.count("size")).alias("shared"))
        .filter(col("shared") >= min_overlap)
    )


def _expand_class_pairs(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Expand each class pair into the pairs of its members, which may also share small groups."""
    member_pairs = pairs.filter("whole_classes")
    for side in "ab":
        class_members = items.selectExpr(
            f"leader AS {side}", f"(item, groups) AS member_{side}"
        )
        member_pairs = lookup(member_pairs, class_members, [side])
    first = least("member_a", "member_b")
    second = greatest("member_a", "member_b")
    member_pairs = member_pairs.filter(first != second).select(
        first["item"], second["item"], first["groups"], second["groups"], "shared"
    )
    return (
        pairs.filter(isnull("whole_classes"))
        .drop("whole_classes")
        .union(member_pairs)
        .groupBy("a", "b", "groups_a", "groups_b")
        .agg(F.max("shared").alias("shared"))
    )


def _defer_largest_groups(
    items: DataFrame, groups: Groups, max_deferred: Column
) -> DataFrame:
    """Add ``held``: an array of up to ``max_deferred`` of the item's largest groups."""
    count = least(max_deferred, lit(MAX_HELD_BACK)).cast("int")
    deferred = F.slice(coalesce("largest", array()), 1, count).alias("held")
    return items.join(
        _get_largest_groups(groups, MAX_HELD_BACK), "item", "left"
    ).select(*items.columns, deferred)


def _get_largest_groups(groups: Groups, count: int) -> DataFrame:
    """Return each ``item`` in large groups with its top ``count``, ranked by size, as ``largest``."""
    rank_window = Window.partitionBy("item").orderBy(desc("size"), "group")
    # Spark also applies the rank limit before the shuffle, so a hot key shuffles few rows.
    return (
        groups.large.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= count)
        .groupBy("item")
        .agg(
            sort_array(collect_list(struct("rank", "group")))["group"].alias("largest")
        )
    )


def count_cooccurring_items(groups: Groups) -> DataFrame:
    """Count the other items that share a group with each ``item``, as ``partners``.

    An item's top groups by size (the ``homes`` column) generate no pairs: their members are
    counted once for all items with the same top groups. Its other groups supply the rest.
    """
    top_groups = materialize(
        _get_largest_groups(groups, MAX_HOMES).toDF("item", "homes")
    )
    other_groups = groups.large.join(top_groups, "item").filter(
        ~array_contains("homes", col("group"))
    )
    other_members = lookup(
        groups.large, other_groups.select("group").distinct(), ["group"], "left_semi"
    )
    small_group_pairs = groups.links_in_small.select("item", "partner")
    candidates = small_group_pairs.union(
        generate_item_pairs(other_groups, other_members).select("a", "b")
    ).join(top_groups, "item")
    remaining_pairs = (
        _exclude_group_members(candidates, groups, MAX_HOMES)
        .select("item", "partner")
        .distinct()
    )

    def assign_count(rows: DataFrame, increment: int) -> DataFrame:
        return rows.select("item", lit(increment).alias("count"))

    partial_counts = [
        assign_count(groups.memberships(), 0),
        assign_count(small_group_pairs.join(top_groups, "item", "left_anti"), 1),
        assign_count(remaining_pairs, 1),
        *(_count_new_members(top_groups, groups, index) for index in range(MAX_HOMES)),
        # Subtract the item itself, which was counted as a member of its own top groups.
        assign_count(top_groups, -1),
    ]
    return (
        union_all(partial_counts).groupBy("item").agg(F.sum("count").alias("partners"))
    )


def _count_new_members(top_groups: DataFrame, groups: Groups, index: int) -> DataFrame:
    """For each ``item``, count the members of ``homes[index]`` that are in no earlier top group."""
    prefix = F.slice("homes", 1, index + 1)
    item_prefixes = top_groups.filter(size("homes") > index).withColumn("homes", prefix)
    members = (
        item_prefixes.select("homes", get("homes", index).alias("group"))
        .distinct()
        .join(groups.large.withColumnRenamed("item", "partner"), "group")
    )
    counts = _exclude_group_members(members, groups, index).groupBy("homes").count()
    return lookup(item_prefixes, counts, ["homes"]).select("item", "count")


def _exclude_group_members(
    rows: DataFrame, groups: Groups, num_groups: int
) -> DataFrame:
    """Drop rows whose ``partner`` is in any of the first ``num_groups`` groups in ``homes``."""
    members = groups.large.withColumnRenamed("item", "partner")
    for index in range(num_groups):
        probes = rows.withColumn("group", get("homes", index))
        rows = probes.join(members, ["partner", "group"], "left_anti")
    return rows
