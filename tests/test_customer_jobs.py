"""Erasure, account merge and nightly refresh tests with synthetic data and hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.building import SMALL_SHOP, dataset, make_dataframe, records, make_small_shop
from tests.comparing import assert_same_rows, collect_rows
from tillworks.maintenance import accounts, erasure, merges
from tillworks.plans import nightly
from tillworks.quality.rules import integrity_rule_summary
from tillworks.schema import ERASURE_REQUESTS, ORDER_CHANGES, TABLES


def ids(warehouse, table_name: str) -> list[int]:
    return sorted(row[0] for row in warehouse.current().read(table_name).collect())


def requests(spark, *rows: tuple):
    return make_dataframe(
        spark, ERASURE_REQUESTS, records("customer_id requested_on", *rows)
    )


def feed(spark, *rows: tuple):
    return make_dataframe(
        spark, ORDER_CHANGES, records("change_id changed_at op order_id", *rows)
    )


def crash(*_):
    raise OSError("simulated crash")


def test_erasure_covers_all_tables_and_versions_and_is_idempotent(
    spark, shop, warehouse
):
    warehouse.copy_in(shop)
    merges.init_customer_history(warehouse, shop.customers)
    rejected = {
        "orders": records("order_id customer_id", (104, 1), (300, 2)),
        "order_items": records("order_item_id order_id", (50, 100), (51, 102)),
        "reviews": records("review_id review_text", (1, "names nobody")),
    }
    merges.merge_export(warehouse, dataset(spark, **rejected))
    dated_requests = (1, "2024-12-05"), (1, "2024-12-02")
    requests_df = requests(spark, *dated_requests, (1, None), (99, None), (None, None))
    expected = [
        (1, date(2024, 12, 2), True, 2, 3, 4, Decimal("50.01")),
        (99, None, False, 0, 0, 0, Decimal(0)),
    ]
    for _ in range(2):
        assert_same_rows(erasure.erase_customers(warehouse, requests_df), expected)
        assert warehouse.versions() == [warehouse.latest_number()]

    assert (
        ids(warehouse, "customers")
        == ids(warehouse, "customer_history")
        == [2, 3, 4, 5]
    )
    assert ids(warehouse, "order_items") == [4, 5, 6, 7, 8] and ids(
        warehouse, "reviews"
    ) == [5]
    assert [ids(warehouse, f"quarantined_{name}") for name in rejected] == [
        [300],
        [51],
        [],
    ]
    with pytest.raises(FileNotFoundError):
        warehouse.version(1)
    assert warehouse.unused_files(keep=10).count() > 0


def test_failed_erasure_leaves_warehouse_unchanged(spark, shop, warehouse, monkeypatch):
    warehouse.copy_in(shop)
    monkeypatch.setattr(erasure.updates, "delete", crash)
    with pytest.raises(OSError):
        erasure.erase_customers(warehouse, requests(spark, (1, None)))
    assert warehouse.versions() == [1] and ids(warehouse, "customers") == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_account_merge_is_transitive_and_idempotent(spark, warehouse):
    duplicate_accounts = records(
        "customer_id first_name last_name email phone registration_date",
        (6, "B", "Reed", "BEN@example.com", "999-555-0101", "2020-05-01"),
        (7, "B", "Reed", "reed@example.com", "(999) 555 0101", "2019-01-01"),
    )
    order = {"order_id": 107, "customer_id": 7, "order_date": "2024-01-01"}
    review = {"review_id": 6, "product_id": 10, "customer_id": 6}
    warehouse.copy_in(
        make_small_shop(
            spark, customers=duplicate_accounts, orders=[order], reviews=[review]
        )
    )
    first_version = accounts.merge_accounts(warehouse)
    second_version = accounts.merge_accounts(warehouse)

    merged_df = accounts.summarize_merged_accounts(second_version).filter(
        "account_count > 1"
    )
    assert collect_rows(merged_df) == [
        (2, "ben@example.com", date(2019, 1, 1), 3, 3, 1, 20)
    ]
    removed_df = second_version.read(accounts.MERGED_ACCOUNTS).select(
        "customer_id", "phone", "survivor_id"
    )
    assert_same_rows(removed_df, [(6, "999-555-0101", 2), (7, "(999) 555 0101", 2)])
    assert (
        integrity_rule_summary(second_version.dataset()).filter("NOT passed").isEmpty()
    )
    assert all(
        first_version.tables[name] == second_version.tables[name] for name in TABLES
    )


def test_nightly_refresh_recovers_from_failure_and_does_not_restore_deleted_rows(
    spark, shop, warehouse, tmp_path, monkeypatch
):
    warehouse.copy_in(shop)
    order_item = SMALL_SHOP["order_items"][0] | {"order_item_id": 9, "order_id": 104}
    export = make_small_shop(spark, order_items=[order_item])
    inputs = (
        export,
        feed(spark, (1, "2024-12-01T10:00", "delete", 104)),
        requests(spark, (2, None)),
    )
    for stage, expected_versions in (("erase_from", [1]), ("export_reports", [2])):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(nightly, stage, crash)
            nightly.run_nightly_refresh(warehouse, *inputs, str(tmp_path))
        assert warehouse.versions() == expected_versions

    totals = nightly.run_nightly_refresh(warehouse, *inputs, str(tmp_path))
    assert collect_rows(
        totals.filter("output_name IN ('order_items', 'category_sales_summary')")
    ) == [
        ("merge", "order_items", 9, Decimal("115.01")),
        ("delete", "order_items", 7, Decimal("75.01")),
        ("erase", "order_items", 4, Decimal("55.01")),
        ("report", "category_sales_summary", 3, Decimal("55.01")),
    ]
    assert warehouse.versions() == [2] and totals.count() == 20

    nightly.run_nightly_refresh(
        warehouse, export, feed(spark), requests(spark), str(tmp_path)
    )
    assert ids(warehouse, "customers") == [1, 3, 4, 5]
    assert ids(warehouse, "orders") == [100, 101, 105, 106]
