"""Tests for the join strategy used in community detection."""

from __future__ import annotations

from tests.comparing import get_all_executed_plans
from tillworks.operators import graph
from tillworks.operators.frames import create_literal_df


def test_modularity_optimization_does_not_broadcast_nodes(spark):
    edges = create_literal_df(
        spark, [(1, 2, 5), (3, 4, 5), (2, 3, 1)], "a long, b long, weight long"
    )
    plans = get_all_executed_plans(
        lambda: graph._optimize_modularity(
            graph.symmetrize_edges(edges), 22, 0.005, "0"
        )[0]
    )
    assert "SortMergeJoin" in plans and "BroadcastExchange" not in plans
