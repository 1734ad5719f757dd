"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import array_join, expr, lit

from tests.comparing import get_all_executed_plans, get_executed_plan, count_spark_jobs
from tillworks.analytics import customers, pricing, products, reports, reviews, sales
from tillworks.analytics import queries as analytics
from tillworks.catalog import QUERIES
from tillworks.generation.tables import Sizes, generate_dataset
from tillworks.maintenance.layouts import order_line_fact
from tillworks.mining import themes
from tillworks.models import naive_bayes
from tillworks.models.products import product_recommendations
from tillworks.operators.graph import shared_group_pagerank
from tillworks.operators.groups import Groups
from tillworks.quality.audit import business_invariant_audit
from tillworks.quality.rules import integrity_rule_summary
from tillworks.schema import TABLES, Dataset
from tillworks.sources.folder import read_shop
from tillworks.sources.scratch import materialize
from tillworks.streaming import sales as live_sales

ANALYTICS_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == analytics.__name__
]


@pytest.mark.parametrize("name", ANALYTICS_QUERIES)
def test_analytics_queries_avoid_python_udfs_and_cross_joins(spark, data_root, name):
    plan = get_all_executed_plans(lambda: QUERIES[name](spark, f"{data_root}/sf0.001"))
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    "report", [reports.top_customers_by_revenue, reports.customer_engagement_metrics]
)
def test_customer_reports_avoid_global_sort_and_broadcast(
    spark, sample_dir, cluster_like, report
):
    plan = get_executed_plan(report(read_shop(spark, sample_dir)))
    assert "TakeOrderedAndProject" in plan
    assert not re.search("rangepartitioning|Broadcast", plan)
    assert "ReadSchema: struct<order_id:bigint,subtotal:decimal(18,2)>" in plan


def test_recent_orders_pushes_down_date_filter(spark, sample_dir):
    plan = get_executed_plan(reports.recent_orders(read_shop(spark, sample_dir)))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(order_date", plan)


def test_order_details_is_lazy_and_pushes_filters_to_both_large_scans(
    spark, sample_dir
):
    shop = read_shop(spark, sample_dir)
    assert count_spark_jobs(spark, lambda: reports.complete_order_details(shop)) == 0
    plan = get_executed_plan(reports.complete_order_details(shop))
    assert "TakeOrderedAndProject" in plan
    for column in ("order_date", "order_id"):
        assert re.search(rf"PushedFilters: \[[^]]*GreaterThanOrEqual\({column}", plan)


def test_warehouse_ingest_job_count_is_bounded(spark, sample_dir):
    assert (
        count_spark_jobs(spark, lambda: QUERIES["warehouse_ingest"](spark, sample_dir))
        < 78
    )


def test_all_key_rules_share_one_shuffle(spark, sample_dir, cluster_like):
    plan = get_executed_plan(integrity_rule_summary(read_shop(spark, sample_dir)))
    final_plan = plan.partition("Initial Plan")[0]
    assert (
        final_plan.count("hashpartitioning(domain") == 1
        and "SortMergeJoin" not in final_plan
    )


@pytest.mark.parametrize("name", ["customers", "products", "order_items", "reviews"])
def test_generated_tables_need_no_shuffle(spark, name):
    assert "Exchange" not in get_executed_plan(
        generate_dataset(spark, Sizes.for_customers(10))[name]
    )


@pytest.fixture(scope="module")
def hot_shop(spark) -> Dataset:
    """Return a skewed dataset where one order and one product each have a third of the lines."""
    shop = generate_dataset(spark, Sizes.for_customers(8000))
    skewed_keys = {
        "order_id": expr("if(order_item_id % 3 = 0, 1, order_id)"),
        "product_id": expr("if(order_item_id % 3 = 1, 1, product_id)"),
    }
    shop = shop.replacing(
        order_items=shop.order_items.withColumns(skewed_keys).repartition(8)
    )
    return Dataset.of(**{name: materialize(shop[name]) for name in TABLES})


@pytest.mark.parametrize(
    ("job", "hot_joins"),
    [
        (reports.category_sales_summary, 1),
        (pricing.line_catalog_pricing, 1),
        (sales.top_products_per_category, 1),
        (customers.customer_profiles, 1),
        (reviews.rating_at_purchase, 2),
        (business_invariant_audit, 2),
        (order_line_fact, 2),
    ],
)
def test_order_line_jobs_use_skew_joins(hot_shop, cluster_like, job, hot_joins):
    assert get_executed_plan(job(hot_shop)).count("skew=true") >= hot_joins


def has_skew_join_on(join_key: str, job) -> bool:
    return bool(
        re.search(rf"skew=true\) \[[^]]*\b{join_key}#", get_all_executed_plans(job))
    )


def test_stock_allocation_uses_skew_join_for_hot_product(hot_shop, cluster_like):
    pending_shop = hot_shop.replacing(
        orders=hot_shop.orders.withColumn("status", lit("Pending"))
    )
    assert has_skew_join_on(
        "product_id", lambda: products.open_order_allocation(pending_shop)
    )


def test_text_models_use_skew_joins_for_frequent_words(spark, cluster_like):
    # The review texts are synthetic.
    reviews_df = spark.range(0, 60_000, 1, 16).selectExpr(
        "xxhash64(id) AS review_id",
        "'Gear' AS category",
        "id % 2 AS rating",
        "array(if(id % 2 = 0, 'good', 'bad'), translate(id, '0123456789', 'abcdefghij')) AS words",
    )
    text = array_join("words", " ")
    model = naive_bayes.fit(reviews_df.limit(100), text, "rating")
    assert has_skew_join_on(
        "word", lambda: naive_bayes.score(model, reviews_df, text, "review_id")
    )
    topics_df = model.selectExpr("word", "word AS topic", "weight AS strength")
    assert has_skew_join_on(
        "word", lambda: themes._assign_dominant_topics(reviews_df, topics_df)
    )


def test_recommendations_and_pagerank_use_skew_joins_for_hot_product(
    spark, cluster_like
):
    orders = spark.range(0, 40_000, 1, 16).selectExpr(
        "id AS order_id",
        "xxhash64(id) AS customer_id",
        "DATE '2024-01-01' AS order_date",
    )
    product_id_expr = "explode(array(1, xxhash64(order_id % 13000))) AS product_id"
    order_items = orders.selectExpr("order_id", product_id_expr)
    shop = Dataset.of(orders=orders, order_items=order_items)
    plans = get_all_executed_plans(
        lambda: product_recommendations(shop, count=1, holdout_days=0)
    )
    for join_key in ("source", "product_id", "place"):
        assert re.search(rf"skew=true\) \[[^]]*\b{join_key}#", plans)
    baskets = Groups.of(order_items, "product_id", "order_id")
    assert has_skew_join_on("item", lambda: shared_group_pagerank(baskets, 1))


def test_extra_pagerank_iterations_add_no_broadcasts(spark):
    basket_items = spark.range(200).selectExpr(
        "id % 37 AS item", "greatest(id div 4, 10) AS basket"
    )
    baskets = Groups.of(basket_items, "item", "basket")
    assert not baskets.large.isEmpty() and not baskets.links_in_small.isEmpty()

    def count_broadcasts(iterations: int) -> int:
        plans = get_all_executed_plans(
            lambda: shared_group_pagerank(baskets, iterations)
        )
        return plans.count("BroadcastExchange")

    assert count_broadcasts(2) == count_broadcasts(1)


def test_streams_use_skew_joins_for_hot_product_and_order(
    hot_shop, warehouse, cluster_like
):
    sales_job = live_sales.category_sales(hot_shop.order_items, hot_shop.products)
    assert has_skew_join_on("product_id", lambda: sales_job.condense(sales_job.stream))

    match_job = live_sales.order_line_match(hot_shop.orders, hot_shop.order_items)
    txn = warehouse.draft()

    def run_batch():
        for name, table in match_job.tables.items():
            txn.define(name, table.schema)
        match_job.apply(match_job.stream, txn)
        return txn.read(live_sales.MATCHED_LINES).limit(1)

    assert has_skew_join_on("order_id", run_batch)
