"""Tests for table scan counts and edge-case handling in warehouse jobs, using synthetic data."""

from __future__ import annotations

import re
from collections.abc import Callable
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.building import SMALL_SHOP, dataset, make_dataframe, records, make_small_shop
from tests.comparing import assert_same_rows, collect_rows
from tillworks.analytics.reports import STANDARD_REPORTS, standard_report_batch
from tillworks.generation.tables import Sizes
from tillworks.maintenance import erasure, merges, orders
from tillworks.plans import nightly
from tillworks.plans.end_to_end import run_stages
from tillworks.plans.reporting import export_reports
from tillworks.quality import screening
from tillworks.schema import ERASURE_REQUESTS, ORDER_CHANGES, ORDERS
from tillworks.sources import updates
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import Warehouse


@pytest.fixture
def scans_of(spark, configure, monkeypatch) -> Callable[[DataFrame], int]:
    """Return a function that counts scans of a table's directory in the test's actions so far."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []

    def capture_plans(cls: type, method_name: str, get_df: Callable) -> None:
        action = getattr(cls, method_name)

        def wrapper(self, *args):
            plans.append(
                get_df(self).select("*")._jdf.queryExecution().executedPlan().toString()
            )
            return action(self, *args)

        monkeypatch.setattr(cls, method_name, wrapper)

    for method_name in ("collect", "count"):
        capture_plans(type(spark.range(0)), method_name, lambda df: df)
    for method_name in ("parquet", "csv"):
        capture_plans(DataFrameWriter, method_name, lambda writer: writer._df)

    def count_scans(df: DataFrame) -> int:
        table_dir = Path(df.inputFiles()[0]).parent.name
        return len(re.findall(f"FileScan parquet .*{table_dir}", "\n".join(plans)))

    return count_scans


def requests(spark, *ids: int | None) -> DataFrame:
    return make_dataframe(
        spark, ERASURE_REQUESTS, [{"customer_id": id_} for id_ in ids]
    )


def make_delete_changes(spark, *ids: int | None) -> DataFrame:
    rows = [
        (index, "2024-12-01T10:00", "delete", order_id)
        for index, order_id in enumerate(ids)
    ]
    return make_dataframe(
        spark, ORDER_CHANGES, records("change_id changed_at op order_id", *rows)
    )


def test_erasure_scans_each_table_once_for_lookup_and_once_for_rewrite(
    spark, shop, warehouse, scans_of
):
    stored = warehouse.copy_in(shop).dataset()
    erasure.erase_from(warehouse.revise(), requests(spark, 1))
    for name in ("customers", "orders", "order_items", "reviews"):
        assert scans_of(stored[name]) == 2


def test_order_deletion_looks_up_orders_and_lines_once(
    spark, shop, warehouse, scans_of
):
    stored = warehouse.copy_in(shop).dataset()
    orders.remove_orders(
        warehouse.revise(),
        orders.get_deleted_order_ids(make_delete_changes(spark, 102)),
    )
    assert scans_of(stored.orders) == scans_of(stored.order_items) == 2


def test_key_lookup_returns_only_files_with_matching_rows(
    spark, tmp_path, cluster_like
):
    txn = Warehouse(spark, str(tmp_path / "50% of the shop")).draft()
    txn.replace("numbers", spark.range(400, numPartitions=40))
    for start, end, file_count in ((5, 15, 2), (395, 405, 1), (500, 501, 0), (0, 0, 0)):
        key_lookup = updates.KeyLookup(spark.range(start, end))
        matches = updates.lookup_rows(txn, "numbers", key_lookup, ["id"])
        assert_same_rows(matches.rows, key_lookup.keys.filter("id < 400"))
        assert len(matches.files) == file_count
        updates.delete(txn, "numbers", key_lookup, matches.files)
    assert_same_rows(txn.read("numbers"), spark.range(5).union(spark.range(15, 395)))


def test_nightly_refresh_aggregates_unchanged_table_once(
    spark, shop, warehouse, tmp_path, monkeypatch, scans_of
):
    stored = warehouse.copy_in(shop).dataset()
    monkeypatch.setattr(nightly, "merge_into", lambda *_: None)
    monkeypatch.setattr(
        nightly, "export_reports", lambda *args: export_reports(*args[:2], {})
    )
    inputs = dataset(spark), make_delete_changes(spark, 102), requests(spark)
    totals = nightly.run_nightly_refresh(warehouse, *inputs, str(tmp_path))
    assert (
        collect_rows(totals.filter("output_name = 'products'").select("row_count"))
        == [(5,)] * 3
    )
    assert scans_of(stored.products) == 1


def test_nightly_refresh_handles_null_keys_duplicates_and_empty_tables(
    spark, warehouse, tmp_path
):
    dirty_orders = [SMALL_SHOP["orders"][2], {"customer_id": 3}, {"order_id": 107}]
    dirty_lines = records(
        "order_item_id order_id subtotal",
        (9, None, "1.00"),
        (10, 999, "2.00"),
        (1, 100, None),
    )
    warehouse.copy_in(
        make_small_shop(spark, orders=dirty_orders, order_items=dirty_lines)
    )
    inputs = (
        dataset(spark),
        make_delete_changes(spark, 102, 102, None, 999),
        requests(spark, 1, 1, 4, None),
    )
    totals = nightly.run_nightly_refresh(warehouse, *inputs, str(tmp_path)).collect()[
        :15
    ]

    row_counts = [
        [row.row_count for row in totals[start : start + 5]] for start in (0, 5, 10)
    ]
    assert row_counts == [[5, 5, 10, 11, 5], [5, 5, 7, 8, 5], [3, 5, 5, 4, 0]]
    amounts = [
        (row.stage, row.money_total) for row in totals if row.money_total is not None
    ]
    assert amounts == [
        ("merge", Decimal("98.01")),
        ("delete", Decimal("87.01")),
        ("erase", 37),
    ]
    snapshot = warehouse.current()
    removed_df = snapshot.read(orders.REMOVED_ORDERS).select(
        "order_id", "lines_removed"
    )
    assert_same_rows(removed_df, [(102, 2), (102, 2), (None, 0)])
    erased_df = snapshot.read(erasure.ERASED_CUSTOMERS).drop(
        "requested_on", "revenue_removed"
    )
    assert_same_rows(erased_df, [(1, True, 2, 4, 4), (4, True, 0, 0, 1)])


def test_merge_source_scan_count_is_bounded(spark, shop, warehouse, scans_of):
    warehouse.copy_in(shop)
    order_items = materialize(shop.order_items)
    merges.merge_into(
        warehouse.revise(), dataset(spark).replacing(order_items=order_items)
    )
    # Scans: 2 for ID ranges, 3 for key rules, 3 for deduplication, 2 to match existing rows.
    assert scans_of(order_items) <= 10


def test_rejected_rows_and_duplicates_are_quarantined_in_one_scan(shop, scans_of):
    validated_df = materialize(screening.screen(shop.orders.union(shop.orders), ORDERS))
    assert screening.get_quarantined_rows(validated_df, ORDERS).count() == 7
    assert scans_of(validated_df) == 1


def test_id_ranges_are_computed_per_column(spark):
    df = spark.range(2).selectExpr(
        "id", "10000000000 * id - 7 AS far", "bigint(NULL) AS blank"
    )
    assert updates.id_ranges(df, df.columns) == {
        "id": [(0, 0), (1, 1)],
        "far": [(-7, -7), (9_999_999_993, 9_999_999_993)],
        "blank": [],
    }


def test_merge_handles_null_keys_and_duplicates_in_source_and_target(spark, warehouse):
    columns = "order_id customer_id order_date"
    day = "2024-12-01"
    duplicate_id_orders = records(columns, (107, 1, day), (107, 2, day))
    before = warehouse.copy_in(make_small_shop(spark, orders=duplicate_id_orders))
    rows = [(107, 1, day), *[(200, 1, day)] * 3, *[(201, 1, day)] * 2, (201, 2, day)]
    source = dataset(
        spark,
        customers=SMALL_SHOP["customers"],
        orders=records(columns, *rows, *[(None, 1, day)] * 2, (202, 99, day)),
        order_items=[{}, {"order_item_id": 1}],
        reviews=records("review_id product_id customer_id", (6, 10, 2)),
    )
    assert_same_rows(
        merges.merge_export(warehouse, source),
        [
            ("customers", 0, 0, 5, 0, 5),
            ("products", 0, 0, 0, 0, 5),
            ("orders", 1, 1, 1, 4, 9),
            ("order_items", 0, 0, 0, 2, 8),
            ("reviews", 1, 0, 0, 0, 6),
        ],
    )
    after = warehouse.current()
    assert_same_rows(
        after.read("quarantined_orders").select(
            "order_id", "customer_id", "reason", "copies"
        ),
        [
            (200, 1, "repeat", 2),
            (201, 1, "primary_key", 1),
            (201, 1, "repeat", 1),
            (201, 2, "primary_key", 1),
            (None, 1, "primary_key", 1),
            (None, 1, "repeat", 1),
            (202, 99, "foreign_key", 1),
        ],
    )
    for name in ("customers", "products", "order_items"):
        assert after.tables[name] == before.tables[name]


def test_report_stage_reuses_ingest_row_count_when_available(
    spark, shop, warehouse, tmp_path, monkeypatch, scans_of
):
    monkeypatch.setattr("tillworks.plans.reporting.standard_report_batch", dict)
    sizes = Sizes.for_customers(4)

    def count_task_sizing_scans() -> int:
        order_items = warehouse.current().read("order_items")
        scans_before = scans_of(order_items)
        run_stages(spark, str(tmp_path), sizes, stages=["report"])
        return scans_of(order_items) - scans_before

    run_stages(spark, str(tmp_path), sizes, stages=["generate", "ingest"])
    assert count_task_sizing_scans() == 0
    warehouse.copy_in(shop, ["order_items"])
    assert count_task_sizing_scans() == 1


def test_batched_customer_reports_share_buyer_lookup(shop, warehouse, scans_of):
    stored = warehouse.copy_in(shop).dataset()
    batch = standard_report_batch()
    for name in ("top_customers_by_revenue", "customer_engagement_metrics"):
        batch[name](stored).collect()
    # One shared scan to match buyers to customers, plus one per report to look up names.
    assert scans_of(stored.customers) == 3


def test_unknown_null_and_duplicate_customers_do_not_displace_top_buyers(spark):
    orphans = records(
        "order_id customer_id", (200, 99), (201, 99), (202, None), (203, None)
    )
    lines = [{"order_id": order["order_id"], "subtotal": "900.00"} for order in orphans]
    shop = make_small_shop(
        spark, customers=SMALL_SHOP["customers"], orders=orphans, order_items=lines
    )
    for reports in (STANDARD_REPORTS, standard_report_batch()):
        for name in ("top_customers_by_revenue", "customer_engagement_metrics"):
            top_customers = reports[name](shop, limit=3).select(
                "customer_id", "total_orders"
            )
            assert collect_rows(top_customers) == [(1, 2), (1, 2), (2, 2)]
