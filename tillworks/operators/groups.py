"""Item groups of arbitrary size, such as the products in each order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
)

from tillworks.operators.joins import lookup
from tillworks.session import run_concurrently, get_shuffle_partitions
from tillworks.sources.scratch import materialize

# Both thresholds only select between exact execution strategies; they do not affect results.
SMALL_GROUP = 24
TILE_SIDE = 256


@dataclass(frozen=True)
class Groups:
    """Item groups, split by size into two representations.

    ``small`` has one row with a sorted ``items`` array for each group of at most ``SMALL_GROUP``
    input rows. Work within these groups is bounded and needs no shuffle. ``large`` has one row
    per ``group`` and ``item``, with the group's ``size``, so no task has to hold an entire group.
    """

    small: DataFrame
    large: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, item: str, group: str) -> Groups:
        """Build groups of distinct ``item`` values per ``group``. Both columns must be non-null."""
        members = rows.select(col(item).alias("item"), col(group).alias("group"))
        counts = members.groupBy("group").count()
        large_ids = materialize(
            counts.filter(col("count") > SMALL_GROUP).select("group")
        )
        small = (
            lookup(members, large_ids, ["group"], "left_anti")
            .groupBy("group")
            .agg(sort_array(collect_set("item")).alias("items"))
            .select("items")
        )
        large = lookup(members, large_ids, ["group"], "left_semi").distinct()
        sizes = large.groupBy("group").agg(count("*").alias("size"))
        dfs = [small, lookup(large, sizes, ["group"])]
        return cls(*run_concurrently(rows.sparkSession, materialize, dfs))

    def memberships(self) -> DataFrame:
        """Return a row per group and ``item``, with group ``size``; ``group`` is null if small."""
        small = self.small.select(
            size("items").alias("size"), explode("items").alias("item")
        )
        return small.unionByName(self.large, allowMissingColumns=True)

    def item_counts(self) -> DataFrame:
        """Count the ``groups`` containing each ``item``, and how many of those are ``large``."""
        counts = count("*").alias("groups"), count("group").alias("large")
        return self.memberships().groupBy("item").agg(*counts)

    def total(self) -> DataFrame:
        """Return a single-row DataFrame with the number of groups."""
        large_ids = self.large.select("group").distinct()
        return self.small.select(lit(0)).union(large_ids).agg(count("*"))

    def pairs_in_small(self) -> DataFrame:
        """Return each item pair ``a`` < ``b`` once per small group that contains both."""
        exploded_df = self.small.select(
            "items", posexplode("items").alias("place", "a")
        )
        later_items = F.slice("items", col("place") + 2, SMALL_GROUP)
        return exploded_df.select("a", explode(later_items).alias("b"))

    @cached_property
    def links_in_small(self) -> DataFrame:
        """Symmetric (``item``, ``partner``) edges, where ``weight`` counts shared small groups."""
        pairs = materialize(self.pairs_in_small().groupBy("a", "b").count())
        return pairs.union(pairs.select("b", "a", "count")).toDF(
            "item", "partner", "weight"
        )


def generate_item_pairs(
    left: DataFrame, right: DataFrame | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Pair each item ``a`` in ``left`` with each ``b`` in ``right`` from the same large group.

    If ``right`` is omitted, self-join ``left`` and emit each unordered pair once, including
    self-pairs. Each group is split into tiles of bounded size, which are distributed across tasks.
    The ``carried`` columns from both sides are passed through with ``_a`` and ``_b`` suffixes.
    """
    max_bucket = ceil(col("size") / TILE_SIDE).cast("int") - 1
    bucket = pmod(F.hash("item"), max_bucket + 1)
    tile_keys = ["group", "row", "column"]
    all_buckets = sequence(lit(0), max_bucket)

    def replicate(
        members: DataFrame, alias: str, axis: str, other_buckets: Column
    ) -> DataFrame:
        tiled_df = members.select(
            "group",
            col("item").alias(alias),
            *(col(column).alias(f"{column}_{alias}") for column in carried),
            bucket.alias(axis),
            explode(other_buckets).alias("column" if axis == "row" else "row"),
        )
        # The join fans a small input out into many rows, so AQE must not coalesce these partitions.
        return tiled_df.repartition(
            get_shuffle_partitions(members.sparkSession), *tile_keys
        ).hint("merge")

    if right is not None:
        left_tiles = replicate(left, "a", "row", all_buckets)
        return left_tiles.join(replicate(right, "b", "column", all_buckets), tile_keys)
    left_tiles = replicate(left, "a", "row", sequence(bucket, max_bucket))
    right_tiles = replicate(left, "b", "column", sequence(lit(0), bucket))
    return left_tiles.join(right_tiles, tile_keys).filter("row < column OR a <= b")
