"""Tests comparing each catalog query with its DuckDB reference SQL, where one exists."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.comparing import assert_matches_sql
from tillworks.catalog import QUERIES

ORDERED_QUERIES = {
    "top_customers_by_revenue",
    "product_performance_with_reviews",
    "complete_order_details",
    "category_sales_summary",
    "customer_engagement_metrics",
    "buyers_by_spend",
    "catalog_by_price",
    "largest_orders",
}


def get_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__.replace(".queries", ".duckdb_sql")
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def check(spark, name: str, data_dir: str) -> None:
    actual_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(
        actual_df, get_reference_sql(name), data_dir, ordered=name in ORDERED_QUERIES
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    check(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, many_partitions, name):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_sql_handle_edge_cases_and_empty_data(
    spark, awkward_dir, empty_dir, name
):
    edge_case_df = QUERIES[name](spark, awkward_dir)
    empty_df = QUERIES[name](spark, empty_dir)
    assert edge_case_df.dtypes == empty_df.dtypes
    assert edge_case_df.collect()
    assert all(row.row_count == 0 for row in empty_df.collect())
