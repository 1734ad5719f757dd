"""Tests that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import connect_duckdb
from tillworks.analytics import queries


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_buyers_are_within_five_percent(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT category, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), year(order_date)::TEXT, 'all'])
                        AS period
              FROM shop_order_items JOIN shop_orders USING (order_id)
              JOIN shop_products USING (product_id))
        GROUP BY ALL""").fetchall()
    estimated = queries.approx_distinct_buyers(spark, folder).collect()
    for expected, estimate in zip(sorted(exact), sorted(estimated), strict=True):
        assert estimate[:3] == expected[:3]
        assert abs(estimate.approx_buyers - expected[3]) <= max(2, 0.05 * expected[3])


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    subtotals = dict(
        connect_duckdb(folder)
        .sql("""
        SELECT category, list(subtotal::DOUBLE ORDER BY subtotal)
        FROM shop_order_items JOIN shop_products USING (product_id) GROUP BY ALL""")
        .fetchall()
    )
    estimated = queries.approx_line_value_quantiles(spark, folder).collect()
    assert len({row[:2] for row in estimated}) == len(estimated) == 6 * len(subtotals)
    for category, percentile, count, value in estimated:
        values = subtotals[category]
        quantile = percentile / 100
        assert count == len(values) and values[0] <= value <= values[-1]
        assert bisect_left(values, value) <= math.ceil((quantile + 0.005) * count)
        assert bisect_right(values, value) >= math.floor((quantile - 0.005) * count)
