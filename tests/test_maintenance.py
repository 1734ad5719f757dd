"""Tests for warehouse state after maintenance jobs, including failed runs and reruns."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.building import dataset, make_dataframe, records
from tests.comparing import assert_same_rows, get_executed_plan, in_any_order
from tillworks.analytics.reports import product_performance_with_reviews
from tillworks.analytics.totals import get_orders_with_totals
from tillworks.maintenance import layouts, merges, orders, product_totals
from tillworks.quality.rules import integrity_rule_summary
from tillworks.schema import ORDER_CHANGES, TABLES, Dataset
from tillworks.sources.folder import read_shop, read_stage
from tillworks.sources.warehouse import Transaction


def feed(spark, *rows):
    columns = "change_id changed_at op order_id customer_id order_date"
    return make_dataframe(spark, ORDER_CHANGES, records(columns, *rows))


def read_table_rows(warehouse, table_names=TABLES) -> list:
    return [in_any_order(warehouse.current().read(name)) for name in table_names]


def test_merge_is_atomic_idempotent_and_preserves_integrity(
    spark, warehouse, sample_dir, monkeypatch
):
    warehouse.copy_in(read_shop(spark, sample_dir))
    staged = read_stage(spark, sample_dir)
    before = read_table_rows(warehouse)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Transaction, "publish", lambda *_: 1 / 0)
        merges.merge_export(warehouse, staged)
    assert read_table_rows(warehouse) == before

    merge_stats = merges.merge_export(warehouse, staged).collect()
    merged = read_table_rows(warehouse)
    version = warehouse.current()
    assert integrity_rule_summary(version.dataset()).filter("NOT passed").isEmpty()
    for row in merge_stats:
        quarantine_df = version.read(f"quarantined_{row.table_name}")
        assert quarantine_df.filter("reason <> 'repeat'").count() == row.rejected
    assert (
        merges.merge_export(warehouse, staged)
        .filter("inserted + updated > 0")
        .isEmpty()
    )
    assert read_table_rows(warehouse) == merged


def test_repeated_product_upsert_rewrites_no_files(spark, warehouse, awkward_dir):
    warehouse.copy_in(read_shop(spark, awkward_dir), ["products"])
    staged_df = read_stage(spark, awkward_dir).products
    merges.upsert_products(warehouse, staged_df)
    before = warehouse.current().tables
    rerun_df = merges.upsert_products(warehouse, staged_df)
    assert {row.action for row in rerun_df.collect()} == {"unchanged", "kept"}
    assert warehouse.current().tables == before


def test_customer_history_adds_scd2_version_only_on_change(shop, warehouse):
    updated_df = shop.customers.filter("customer_id = 2").withColumn(
        "city", lit("Northtown")
    )
    may, june, july = (date(2025, month, 1) for month in (5, 6, 7))
    merges.init_customer_history(warehouse, shop.customers)
    merges.merge_customer_history(warehouse, updated_df, may)
    merges.merge_customer_history(warehouse, updated_df, june)
    history_df = merges.merge_customer_history(warehouse, shop.customers, july)
    assert history_df.count() == 7
    assert_same_rows(
        history_df.filter("customer_id = 2").select(
            "version", "city", "valid_from", "valid_to"
        ),
        [(1, None, None, may), (2, "Northtown", may, july), (3, None, july, None)],
    )


def test_incremental_totals_refresh_matches_full_recomputation(
    spark, warehouse, awkward_dir
):
    warehouse.copy_in(read_shop(spark, awkward_dir))
    reports = [
        product_totals.build_product_report_from_totals(
            product_totals.store_product_totals(warehouse)
        )
    ]
    for _ in range(2):
        version = product_totals.refresh_product_totals(
            warehouse, read_stage(spark, awkward_dir)
        )
        reports.append(product_totals.build_product_report_from_totals(version))
        assert_same_rows(
            reports[-1], product_performance_with_reviews(version.dataset())
        )
    assert reports[0].collect() != reports[1].collect() == reports[2].collect()
    assert not any("/order_items/" in path for path in reports[2].inputFiles())


def test_refresh_recomputes_totals_invalidated_by_another_job(spark, shop, warehouse):
    warehouse.copy_in(shop)
    product_totals.store_product_totals(warehouse)
    deletes_df = feed(spark, (1, "2024-12-01T10:00", "delete", 102, None, None))
    orders.cascade_order_deletes(warehouse, deletes_df)
    version = product_totals.refresh_product_totals(warehouse, dataset(spark))
    expected_df = product_performance_with_reviews(version.dataset())
    assert_same_rows(
        product_totals.build_product_report_from_totals(version), expected_df
    )


def test_change_feed_moves_orders_and_rewrites_only_affected_partitions(
    spark, shop, warehouse
):
    def get_files_by_month(version) -> dict[str, str]:
        paths = version.read("orders").inputFiles()
        return {Path(path).parent.name.removeprefix("month="): path for path in paths}

    before = get_files_by_month(orders.store_orders_by_month(warehouse, shop.orders))
    changes_df = feed(
        spark,
        (1, "2024-12-01T10:00", "delete", 100, None, None),
        (3, "2024-12-01T10:00", "upsert", 101, 1, "2024-12-05"),
        (2, "2024-12-01T10:00", "delete", 101, None, None),
    )
    for _ in range(2):
        version = orders.apply_order_changes(warehouse, changes_df)
        after = get_files_by_month(version)
        assert (
            set(after) == {"2024-11", "2024-12"}
            and after["2024-11"] == before["2024-11"]
        )
        stored_rows = version.read("orders").collect()
        assert sorted(row.order_id for row in stored_rows) == [*range(101, 107)]


def test_order_delete_cascades_to_items_and_is_idempotent(spark, shop, warehouse):
    warehouse.copy_in(shop)
    changes_df = feed(spark, (1, "2024-12-01T10:00", "delete", 102, None, None))
    (removed,) = orders.cascade_order_deletes(warehouse, changes_df).collect()
    assert (removed.order_id, removed.lines_removed, removed.revenue_removed) == (
        102,
        2,
        10,
    )
    assert orders.cascade_order_deletes(warehouse, changes_df).isEmpty()
    version = warehouse.current()
    assert version.read(orders.REMOVED_ORDERS).collect() == [removed]
    for name in ("orders", "order_items"):
        assert_same_rows(version.read(name), shop[name].filter("order_id <> 102"))


def test_correct_order_totals_is_idempotent(shop, warehouse):
    warehouse.copy_in(shop)
    assert orders.correct_order_totals(warehouse, shop).filter("corrected").count() == 7
    stored = warehouse.current().dataset()
    assert_same_rows(
        stored.orders.drop("total_amount"), shop.orders.drop("total_amount")
    )
    assert orders.correct_order_totals(warehouse, stored).filter("corrected").isEmpty()


def test_month_filter_prunes_fact_table_partitions(shop, tmp_path):
    for _ in range(2):
        fact_df = layouts.write_partitioned(
            layouts.order_line_fact(shop), str(tmp_path / "fact"), "order_month"
        )
    assert fact_df.count() == 8
    october_df = fact_df.filter("order_month = DATE '2024-10-01'")
    assert october_df.count() == 3
    assert "PartitionFilters: [isnotnull(order_month" in get_executed_plan(october_df)


def test_bucketed_tables_join_and_aggregate_without_a_shuffle(
    spark, shop, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for name in ("orders", "order_items", "orders"):
        layouts.write_bucketed(shop[name], f"arranged_{name}", str(tmp_path), buckets=4)
    bucketed_shop = Dataset(
        lambda name: layouts.read_bucketed(spark, f"arranged_{name}")
    )
    assert_same_rows(
        get_orders_with_totals(bucketed_shop), get_orders_with_totals(shop)
    )
    assert "Exchange" not in get_executed_plan(get_orders_with_totals(bucketed_shop))


def test_bucketed_write_does_not_overwrite_managed_table(spark, shop, tmp_path):
    shop.orders.write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        layouts.write_bucketed(shop.order_items, "precious", str(tmp_path))
    assert_same_rows(spark.table("precious"), shop.orders)


def test_skewed_bucket_falls_back_to_shuffle(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    skewed_df = spark.range(0, 300_000, 1, 32).selectExpr(
        "id", "if(id % 3 = 0, 1, id) AS customer_id"
    )
    layouts.write_bucketed(
        skewed_df, "lopsided", str(tmp_path), key="customer_id", buckets=32
    )
    stored_df = layouts.read_bucketed(spark, "lopsided")
    assert stored_df.count() == 300_000
    assert "Exchange" in get_executed_plan(
        stored_df.groupBy("customer_id").count().filter("count > 1")
    )
