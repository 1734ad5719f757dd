"""Find connected components of similar items from candidate buckets of any size.

Two items are linked if they share a bucket, have similar sketches, and pass an exact check. The
components are defined by all such edges, but an edge within an existing component is redundant,
so most pairs are never compared:

1. Each bucket pairs every member with its most central member and one neighbour, and each item
   verifies its few most frequent candidates. This takes linear time and connects almost all of a
   duplicate cluster.
2. In buckets that still span several components, members outside the largest component are
   compared with the other components in tiles of bounded size. Tiles only emit pairs that pass a
   prefilter. This step finds every edge that step 1 missed. If that requires many comparisons, a
   few members are probed first, which merges the large parts of a cluster at linear cost.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tillworks.llm.sieve import bloom_filter_candidates
from tillworks.operators.graph import connected_components, relabel
from tillworks.operators.joins import lookup
from tillworks.session import get_shuffle_partitions
from tillworks.sources.scratch import (
    materialize,
    materialized,
    release,
    materialize_and_release,
)

# Performance tuning only: these divide work between tasks and steps and never affect results.
TILE_SIZE = 1024
COSTLY_TILE_SIZE = 64
FIRST_TRIES = 3
PROBED_MEMBERS = 8


class Similarity(Protocol):
    """Matching criteria that determine whether two items are linked."""

    # If set, step 2 uses smaller tiles and distributes them across all shuffle partitions.
    costly_screen: bool = False

    def close(self, left: Column, right: Column) -> Column:
        """Return whether two sketches are similar enough to run the exact check."""

    def shared_buckets(self, members: DataFrame) -> DataFrame:
        """Return each ``bucket`` with more than one member, along with its ``size``.

        Near-duplicates collide in many buckets, so buckets with identical members are deduplicated.
        """
        size = F.count("*").alias("size")
        members_hash = bit_xor(xxhash64("node")).alias("who")
        shared = (
            members.groupBy("bucket").agg(size, members_hash).filter(col("size") > 1)
        )
        return (
            shared.groupBy("size", "who")
            .agg(F.min("bucket").alias("bucket"))
            .drop("who")
        )

    def with_close_mates(self, members: DataFrame) -> DataFrame:
        """Optionally prune members that have no similar member in their bucket.

        The result replaces the materialized ``members``.
        """
        return members

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """Return the node pairs (``a``, ``b``) that pass the exact check, materialized."""

    def narrow(self, members: DataFrame) -> DataFrame:
        """Before step 2, prune members that provably have no edge to another ``label``,
        or enrich their sketches with the fields that ``screen`` needs."""
        return members

    def screen(self, left: Column, right: Column) -> Column:
        """Return whether two sketches from ``narrow`` qualify for the exact check in step 2."""
        return self.close(left, right)


def find_linked_components(
    items: DataFrame, similarity: Similarity, tile: int = TILE_SIZE
) -> DataFrame:
    """Return the component ``label`` of every ``node`` with at least one edge, materialized.

    ``items`` has one row per ``node`` and bucket type, with its ``sketch`` and an array of its
    ``buckets``. It is scanned twice, so it should be materialized.
    """
    members = similarity.with_close_mates(_get_shared_bucket_members(items, similarity))
    initial_pairs = materialize(_generate_candidate_pairs(members, similarity, tile))
    edges = similarity.confirm(initial_pairs)
    labels = connected_components(edges)
    release(edges)
    labelled = _refresh_unresolved_members(members, labels)
    members = similarity.narrow(labelled)
    if members is not labelled:
        members = materialize_and_release(
            _filter_mixed_buckets(members), members, labelled
        )

    large_buckets = members.filter(
        col("total") * col("outside") > PROBED_MEMBERS * tile
    )
    if not large_buckets.isEmpty():
        # The probes may lie outside the largest component, so compare them with its members too.
        large_buckets = large_buckets.withColumns(
            {"inside": lit(False), "outside": col("total")}
        )
        probe_members = large_buckets.filter(
            _assign_tile(col("total"), PROBED_MEMBERS) == 0
        )
        probe_pairs = _generate_cross_component_pairs(
            probe_members, large_buckets, similarity, tile
        )
        previous_labels = labels
        labels = _merge_components(labels, probe_pairs, similarity)
        if labels is not previous_labels:
            members = _refresh_unresolved_members(members, labels)
    remaining_pairs = _generate_cross_component_pairs(
        members, members, similarity, tile
    )
    labels = _merge_components(
        labels, remaining_pairs.join(initial_pairs, ["a", "b"], "left_anti"), similarity
    )
    release(members, initial_pairs)
    return labels


def _refresh_unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Update each member's ``label`` and keep only buckets that span several components.

    Materializes the result and releases ``members``.
    """
    nodes = members.select("bucket", "node", "sketch", col("node").alias("label"))
    labelled = materialize_and_release(relabel(nodes, labels, "label"), members)
    return materialize_and_release(_filter_mixed_buckets(labelled), labelled)


def _merge_components(
    labels: DataFrame, pairs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Merge components linked by verified ``pairs``. Return ``labels`` as is if there are none."""
    with materialized(pairs.sparkSession, pairs) as materialized_pairs:
        if materialized_pairs.isEmpty():
            return labels
        edges = similarity.confirm(materialized_pairs)
    if edges.isEmpty():
        release(edges)
        return labels
    label_mapping = connected_components(relabel(edges, labels, "a", "b"))
    newly_linked = label_mapping.join(labels, "node", "left_anti")
    merged = relabel(labels, label_mapping, "label").unionByName(newly_linked)
    return materialize_and_release(merged, labels, label_mapping, edges)


def get_pair_nodes(pairs: DataFrame) -> DataFrame:
    """Return one ``node`` row for each endpoint of each pair."""
    return pairs.select(explode(array("a", "b")).alias("node"))


def with_contents(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Add the ``content`` of both nodes of each pair as ``content_a`` and ``content_b``."""
    for side in "ab":
        side_contents = contents.select(
            col("node").alias(side), col("content").alias(f"content_{side}")
        )
        pairs = lookup(pairs, side_contents, [side])
    return pairs


def _get_shared_bucket_members(items: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``bucket``, ``size``, ``node`` and ``sketch`` rows, excluding singleton buckets."""
    members = items.select("node", "sketch", explode("buckets").alias("bucket"))
    shared = materialize(similarity.shared_buckets(members))
    return materialize_and_release(
        lookup(bloom_filter_candidates(members, shared, "bucket"), shared, ["bucket"]),
        shared,
    )


def _generate_candidate_pairs(
    members: DataFrame, similarity: Similarity, tile: int
) -> DataFrame:
    """Generate the initial candidate pairs (step 1).

    Tile assignment differs per bucket, so the tiles of a large cluster overlap and connect it.
    """
    item = struct("mates", "node", "sketch")
    tile_window = Window.partitionBy("bucket", "tile").orderBy("sketch", "node")
    full_tile_window = tile_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = array(F.max(item).over(full_tile_window), lag(item).over(tile_window))
    is_other_node = col("node") != col("other.node")
    rank_window = Window.partitionBy("node", "role").orderBy(
        desc("count"), desc("other")
    )
    return _deduplicate_pairs(
        members.withColumn(
            "mates", F.sum(col("size") - 1).over(Window.partitionBy("node"))
        )
        .withColumn("tile", _assign_tile(col("size"), tile))
        .select("node", "sketch", candidates.alias("others"))
        .select("node", "sketch", posexplode("others").alias("role", "other"))
        .filter(is_other_node & similarity.close(col("sketch"), col("other.sketch")))
        .select("node", "role", col("other").dropFields("sketch").alias("other"))
        .repartition("node")
        .groupBy("node", "role", "other")
        .count()
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= FIRST_TRIES)
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span several components.

    Adds ``total`` (bucket size), ``outside`` (number of members outside the bucket's largest
    component) and ``inside`` (whether the member belongs to that component).
    """
    members = members.select("bucket", "node", "sketch", "label")
    total = F.sum("count")
    largest_component = F.max(struct("count", "label"))
    bucket_stats = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(total.alias("total"), largest_component.alias("main"))
        .withColumn("outside", col("total") - col("main.count"))
        .filter(col("outside") > 0)
    )
    in_largest_component = col("label") == col("main.label")
    return (
        lookup(members, bucket_stats, ["bucket"])
        .withColumn("inside", in_largest_component)
        .drop("main")
    )


def _generate_cross_component_pairs(
    candidates: DataFrame, members: DataFrame, similarity: Similarity, tile: int
) -> DataFrame:
    """Pair ``candidates`` with the ``members`` outside each bucket's largest component (step 2)."""
    tile = min(tile, COSTLY_TILE_SIZE) if similarity.costly_screen else tile
    # When probing, the candidates are few enough to fit in one row of tiles.
    total = col("total") if candidates is members else lit(1)
    outside = col("outside")
    tiled_candidates = candidates.select(
        *("bucket", "node", "sketch", "label", "inside"),
        _assign_tile(total, tile).alias("row"),
        _explode_tiles(outside, tile).alias("column"),
    )
    tiled_members = members.filter(~col("inside")).select(
        *("bucket", struct("node", "sketch", "label").alias("other")),
        _explode_tiles(total, tile).alias("row"),
        _assign_tile(outside, tile).alias("column"),
    )
    pair_condition = col("label") != col("other.label")
    if candidates is members:
        # Pairs with both nodes outside the largest component appear twice; keep one ordering.
        pair_condition = col("inside") | (col("label") < col("other.label"))
    join_keys = ["bucket", "row", "column"]
    if similarity.costly_screen:
        # Spark sizes partitions by bytes and would put all tiles of a small table in one task.
        num_partitions = get_shuffle_partitions(members.sparkSession)
        tiled_candidates = tiled_candidates.repartition(
            num_partitions, *join_keys
        ).hint("merge")
        tiled_members = tiled_members.repartition(num_partitions, *join_keys)
    passes_prefilter = similarity.screen(col("sketch"), col("other.sketch"))
    return _deduplicate_pairs(
        tiled_candidates.join(tiled_members, join_keys).filter(
            pair_condition & passes_prefilter
        )
    )


def _assign_tile(count: Column, tile: int) -> Column:
    return pmod(xxhash64("bucket", "node"), ceil(count / tile))


def _explode_tiles(count: Column, tile: int) -> Column:
    return explode(sequence(lit(0), ceil(count / tile) - 1))


def _deduplicate_pairs(candidates: DataFrame) -> DataFrame:
    endpoints = col("node"), col("other.node")
    return candidates.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    ).distinct()
