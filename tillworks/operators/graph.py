"""Graph algorithms built on iterative joins and aggregations, without collecting adjacency lists."""

from __future__ import annotations

import math
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillworks.operators.frames import union_all
from tillworks.operators.groups import Groups
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    materialize_and_release,
)

# Graphs up to this size are coalesced to one partition to avoid shuffles. Does not affect results.
EDGES_PER_TASK = 20_000
# Percentage of nodes that may move per sweep. Moving all at once would make neighbours oscillate.
MOVING_PERCENT = 65
# Oscillation can still occur by chance, so allow this many consecutive sweeps without improvement.
MAX_STALLED_SWEEPS = 4
# Approximate maximum number of items per side of an adjacency matrix tile. Does not affect results.
ITEMS_PER_TILE = 1_000_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge (``a``, ``b``) into a (``node``, ``neighbour``) row for each direction."""
    directions = [
        struct(col(x).alias("node"), col(y).alias("neighbour")) for x, y in ("ab", "ba")
    ]
    return edges.select(inline(array(directions)), "*").drop("a", "b")


def compute_node_strengths(edges: DataFrame) -> DataFrame:
    """Compute each ``node``'s ``strength``, the total ``weight`` of its edges."""
    return edges.groupBy("node").agg(F.sum("weight").alias("strength"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node`` that has an edge to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the node
    with the lowest hash among itself and its neighbours. The graph shrinks by a constant factor
    per iteration, even for a path graph, so the number of iterations is logarithmic.
    """
    remaining_edges = edges.select("a", "b").filter(col("a") != col("b"))
    to_release = []
    label_maps: list[DataFrame] = []
    while True:
        edges, metrics = materialize_with_metrics(remaining_edges, links=F.count("*"))
        release(*to_release)
        to_release = [edges]
        if label_maps and not metrics["links"]:
            release(edges)
            return _compose_labels(label_maps)
        is_small = metrics["links"] <= EDGES_PER_TASK
        edges = edges.coalesce(1) if is_small else edges
        hashed_nodes = [
            struct(
                xxhash64(lit(len(label_maps)), node_col), col(node_col).alias("label")
            )
            for node_col in ("node", "neighbour")
        ]
        min_hash_label = F.min(least(*hashed_nodes))["label"].alias("label")
        label_maps.append(
            materialize(symmetrize_edges(edges).groupBy("node").agg(min_hash_label))
        )
        remaining_edges = (
            relabel(
                edges,
                label_maps[-1].coalesce(1) if is_small else label_maps[-1],
                "a",
                "b",
            )
            .filter(col("a") != col("b"))
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
        )


def detect_communities(
    weighted_edges: DataFrame, tolerance: float = 0.005, seed: int = 0
) -> DataFrame:
    """Assign a community ``label`` to each ``node``, given edges with a ``weight`` column.

    Uses the Louvain method (Blondel et al., 2008) with parallel moves. In each sweep, a random
    subset of nodes moves to the communities with the highest modularity gain. After each level,
    communities are contracted into nodes. Sweeps and levels continue while they can improve
    modularity by at least ``tolerance``.
    """
    edges = symmetrize_edges(weighted_edges)
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    label_maps = []
    for level in count():
        labels, gain = _optimize_modularity(
            edges, total_weight, tolerance, f"{seed}:{level}"
        )
        label_maps.append(labels)
        if gain < tolerance:
            break
        node_cols = "node", "neighbour"
        contracted = relabel(edges, _disable_broadcast(labels), *node_cols).groupBy(
            *node_cols
        )
        edges = materialize_and_release(
            contracted.agg(F.sum("weight").alias("weight")), edges
        )
    release(edges)
    return _compose_labels(label_maps).select("node", "label")


def _optimize_modularity(
    edges: DataFrame, total_weight: int, tolerance: float, seed: str
) -> tuple[DataFrame, float]:
    """Run sweeps from singleton communities and return the best labels and their modularity gain.

    Stops when the potential gain falls below ``tolerance`` or oscillation stalls progress.
    """
    nodes = compute_node_strengths(edges).withColumn("label", col("node"))
    out_edges = edges.filter(col("node") != col("neighbour"))
    out_edges = materialize(
        lookup(out_edges, _disable_broadcast(compute_node_strengths(edges)), ["node"])
    )
    to_release, scores = [], []
    for sweep in count():
        nodes = materialize(_with_best_moves(nodes, out_edges, total_weight))
        score, potential_gain = (
            total or 0 for total in nodes.agg(F.sum("fit"), F.sum("hope")).first()
        )
        if not scores or score > max(scores):
            release(*to_release)
            best_labels = nodes
        to_release.append(nodes)
        scores.append(score)
        is_stalled = (
            sweep >= MAX_STALLED_SWEEPS
            and max(scores) < max(scores[:-MAX_STALLED_SWEEPS]) + tolerance
        )
        if potential_gain < tolerance or is_stalled:
            release(out_edges, *(df for df in to_release if df is not best_labels))
            return best_labels, max(scores) - scores[0]
        may_move = pmod(xxhash64(lit(f"{seed}:{sweep}"), "node"), 100) < MOVING_PERCENT
        label = when(may_move, col("choice")).otherwise(col("label"))
        nodes = nodes.select("node", "strength", label.alias("label"))


def _with_best_moves(
    nodes: DataFrame, out_edges: DataFrame, total_weight: int
) -> DataFrame:
    """Add ``choice``, the best community for each node among its own and its neighbours'.

    ``fit`` is the node's modularity contribution, up to a constant, and ``hope`` is the gain from
    moving. ``out_edges`` excludes self-loops and includes each source node's ``strength``.
    """
    community_strengths = nodes.groupBy("label").agg(F.sum("strength").alias("mass"))
    assignments = lookup(
        nodes, _disable_broadcast(community_strengths), ["label"]
    ).withColumnRenamed("label", "option")
    neighbour_labels = assignments.select(
        col("node").alias("neighbour"), "option", "mass"
    )
    neighbour_candidates = lookup(
        out_edges, _disable_broadcast(neighbour_labels), ["neighbour"]
    )
    current_candidates = assignments.withColumns({"weight": lit(0), "own": lit(True)})
    candidates = (
        union_all([neighbour_candidates, current_candidates], fill_missing=True)
        .groupBy("node", "option")
        .agg(
            F.sum("weight").alias("pull"),
            *(F.max(name).alias(name) for name in ("strength", "mass", "own")),
        )
    )
    is_current = isnotnull("own")
    others_strength = col("mass") - when(is_current, col("strength")).otherwise(0)
    score = (
        col("pull") - col("strength") / total_weight * others_strength
    ) / total_weight
    current_score = F.max(when(is_current, score))
    return candidates.groupBy("node").agg(
        F.max(when(is_current, col("strength"))).alias("strength"),
        F.max(when(is_current, col("option"))).alias("label"),
        F.max(struct(score, is_current, "option"))["option"].alias("choice"),
        current_score.alias("fit"),
        (2 * (F.max(score) - current_score)).alias("hope"),
    )


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid collecting and broadcasting a new table every iteration."""
    return df.hint("merge")


def relabel(df: DataFrame, labels: DataFrame, *node_cols: str) -> DataFrame:
    """Replace the nodes in ``node_cols`` with their labels, leaving unlabelled nodes unchanged."""
    for node_col in node_cols:
        label_map = labels.select(
            col("node").alias(node_col), col("label").alias("_label")
        )
        df = lookup(df, label_map, [node_col], "left")
        df = df.withColumn(node_col, coalesce("_label", node_col)).drop("_label")
    return df


def _compose_labels(label_maps: list[DataFrame]) -> DataFrame:
    """Compose successive label mappings, starting from the last and smallest."""
    labels = label_maps[-1]
    for label_map in reversed(label_maps[:-1]):
        labels = materialize_and_release(
            relabel(label_map, labels, "label"), label_map, labels
        )
    return labels


def label_by_min_node(labels: DataFrame) -> DataFrame:
    """Replace each label with its group's minimum node (``smallest``) and size (``members``)."""
    group_stats = labels.groupBy("label").agg(
        F.min("node").alias("smallest"), F.count("*").alias("members")
    )
    return lookup(labels, group_stats, ["label"]).drop("label")


def shared_group_pagerank(
    groups: Groups, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute each ``item``'s PageRank ``score``, weighting edges by the number of shared groups.

    Edges within a large group are never generated. Each member contributes its score divided by
    its strength, and receives the group total minus its own contribution. An iteration is
    therefore linear in the number of memberships, regardless of group size.

    The remaining edges are partitioned once into a square grid of tiles, by item and partner, and
    persisted. Each iteration replicates a score to one row of tiles and sums the inflows by column.
    """
    memberships = groups.memberships().filter(col("size") > 1)
    items = materialize(
        memberships.groupBy("item").agg(F.sum(col("size") - 1).alias("strength"))
    )
    item_count = max(items.count(), 1)
    contribution = col("payment")
    new_score = (1 - damping) / item_count + damping * F.sum("inflow")

    parallelism = items.sparkSession.sparkContext.defaultParallelism
    grid_size = math.ceil(max(math.sqrt(parallelism), item_count / ITEMS_PER_TILE))
    row_start = pmod(F.hash("item"), lit(grid_size)) * grid_size
    row_tiles = explode(sequence(row_start, row_start + grid_size - 1)).alias("tile")
    transitions = materialize(
        lookup(groups.links_in_small, items, ["item"]).select(
            (row_start + pmod(F.hash("partner"), lit(grid_size))).alias("tile"),
            *("item", "partner"),
            (col("weight") / col("strength")).alias("share"),
        )
    )
    tiles = transitions.repartitionById(grid_size**2, "tile").persist(
        StorageLevel.DISK_ONLY
    )
    tiles.count()

    scores = items.withColumn("score", lit(1 / item_count))
    for _ in range(iterations):
        contributions = scores.selectExpr("item", "score / strength AS payment")
        member_contributions = lookup(
            groups.large, _disable_broadcast(contributions), ["item"]
        )
        group_totals = member_contributions.groupBy("group").agg(
            F.sum(contribution).alias("pot")
        )
        group_inflows = lookup(
            member_contributions, _disable_broadcast(group_totals), ["group"]
        ).selectExpr("item", "pot - payment AS inflow")
        tiled_scores = scores.select("item", "score", row_tiles).repartitionById(
            grid_size**2, "tile"
        )
        edge_inflows = tiles.join(
            tiled_scores.hint("shuffle_hash"), ["tile", "item"]
        ).selectExpr("partner AS item", "share * score AS inflow")
        inflows = union_all(
            [edge_inflows, group_inflows, items], fill_missing=True
        ).groupBy("item")
        updated_scores = inflows.agg(
            F.max("strength").alias("strength"), new_score.alias("score")
        )
        scores = materialize_and_release(updated_scores, scores)
    tiles.unpersist()
    release(transitions)
    return scores.select("item", "score")
