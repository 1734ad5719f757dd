"""Level-wise frequent itemset mining with Apriori (Agrawal and Srikant, 1994).

Spark's FP-growth needs each group as one array and all frequent items on one machine. Here, large
groups stay distributed as one row per item and are only probed for candidate itemsets.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, posexplode, sort_array, when

from tillworks.operators.frames import union_all
from tillworks.operators.groups import Groups
from tillworks.operators.joins import lookup
from tillworks.operators.overlap import find_overlapping_pairs
from tillworks.sources.scratch import materialize, release, materialize_and_release


def find_frequent_itemsets(groups: Groups, min_support: int) -> DataFrame:
    """Find all itemsets (``items``) with a support count (``groups``) of ``min_support`` or more."""
    is_frequent = col("groups") >= min_support
    singletons = groups.item_counts().select(array("item").alias("items"), "groups")
    # Order items by ascending frequency. The most frequent item then comes last and is never
    # extended, and support counting starts from the item with the fewest groups.
    ordered_pair = when(col("groups_a") <= col("groups_b"), array("a", "b")).otherwise(
        array("b", "a")
    )
    pairs = materialize(
        find_overlapping_pairs(groups, min_shared=min_support).select(
            ordered_pair.alias("items"), col("shared").alias("groups")
        )
    )
    levels = [singletons.filter(is_frequent), pairs]
    empty_prefixes = groups.small.select(F.slice("items", 1, 0), "items").toDF(
        "picked", "rest"
    )
    occurrences = _extend_occurrences(_extend_occurrences(empty_prefixes))
    frequent_prefixes = empty_prefixes
    for size in count(3):
        candidates = materialize(_generate_candidates(levels[-1], pairs, size))
        if candidates.isEmpty():
            release(candidates, frequent_prefixes)
            return union_all(levels)
        extensible = _filter_occurrences(
            occurrences.filter(F.size("rest") > 0), levels[-1]
        )
        frequent_prefixes = materialize_and_release(
            extensible.drop("items"), frequent_prefixes
        )
        occurrences = _extend_occurrences(frequent_prefixes)
        matches = _filter_occurrences(occurrences, candidates).select("items")
        matches = matches.union(_find_large_group_occurrences(candidates, groups, size))
        support_counts = matches.groupBy("items").agg(F.count("*").alias("groups"))
        levels.append(
            materialize_and_release(support_counts.filter(is_frequent), candidates)
        )


def _generate_candidates(
    prev_itemsets: DataFrame, pairs: DataFrame, size: int
) -> DataFrame:
    """Extend each itemset with an item that is frequent with its last item and with its prefix."""
    items = col("items")
    extensions = pairs.select(items[0].alias("last"), items[1].alias("next"))
    candidates = (
        prev_itemsets.select("items", items[size - 2].alias("last"))
        .join(extensions, "last")
        .select(
            array_append("items", col("next")).alias("candidate"),
            array_append(F.slice("items", 1, size - 2), col("next")).alias("items"),
        )
    )
    return (
        lookup(candidates, prev_itemsets, ["items"], "left_semi")
        .select("candidate")
        .toDF("items")
    )


def _extend_occurrences(occurrences: DataFrame) -> DataFrame:
    """Extend each small-group prefix (``picked``) with each remaining item in ``rest``."""
    return occurrences.select("*", posexplode("rest").alias("place", "item")).select(
        array_append("picked", col("item")).alias("picked"),
        F.slice("rest", col("place") + 2, F.size("rest")).alias("rest"),
    )


def _filter_occurrences(occurrences: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Keep the occurrences that match one of ``itemsets``, adding its ``items`` column."""
    return occurrences.join(
        itemsets.select("items", sort_array("items").alias("picked")), "picked"
    )


def _find_large_group_occurrences(
    candidates: DataFrame, groups: Groups, size: int
) -> DataFrame:
    """Return each candidate's ``items`` once per large group that contains all of them."""
    matches = candidates.withColumn("item", col("items")[0]).join(groups.large, "item")
    for index in range(1, size):
        probe_df = matches.withColumn("item", col("items")[index])
        matches = lookup(probe_df, groups.large, ["item", "group"], "left_semi")
    return matches.select("items")
