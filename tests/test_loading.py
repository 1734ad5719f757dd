"""Tests that full loads publish atomically. The invalid rows are synthetic test data."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.building import (
    SMALL_SHOP,
    SMALL_SHOP_ROW_COUNTS,
    make_small_shop,
    write_csv_folder,
)
from tests.comparing import assert_same_rows, collect_rows
from tillworks.plans import deliveries, loading
from tillworks.quality.profile import table_row_counts
from tillworks.quality.rules import RULES, Rule, integrity_rule_summary
from tillworks.schema import TABLES, Dataset
from tillworks.sources.folder import read_records, read_stage


def get_stored_row_counts(warehouse) -> dict[str, int]:
    return dict(table_row_counts(warehouse.current().dataset()).collect())


def make_valid_row(table_name: str) -> dict:
    unique_values = {TABLES[table_name].key: 500} | dict.fromkeys(
        TABLES[table_name].unique, "new@example.com"
    )
    return SMALL_SHOP[table_name][0] | unique_values


def test_defines_27_distinct_rules():
    assert len(set(RULES)) == 27


@pytest.mark.parametrize("rule", RULES, ids=".".join)
def test_invalid_row_fails_only_the_expected_rule(spark, rule):
    duplicate = SMALL_SHOP[rule.table_name][0].get(rule.column_name)
    invalid_values = {
        "not_null": None,
        "primary_key": duplicate,
        "unique": duplicate,
        "foreign_key": 999,
        "range": 6,
    }
    row = make_valid_row(rule.table_name) | {
        rule.column_name: invalid_values[rule.rule_kind]
    }
    summary_df = integrity_rule_summary(
        make_small_shop(spark, **{rule.table_name: [row]})
    )
    assert collect_rows(summary_df.filter("NOT passed").select(*Rule._fields)) == [rule]


def test_accepts_values_not_covered_by_rules(spark, warehouse):
    edge_case_shop = make_small_shop(
        spark,
        customers=[
            make_valid_row("customers") | {"email": "ADA@example.com", "first_name": ""}
        ],
        orders=[make_valid_row("orders") | {"status": "lost"}],
        order_items=[make_valid_row("order_items") | {"quantity": -1}],
        reviews=[make_valid_row("reviews") | {"rating": 1}],
    )
    assert loading.publish_dataset(warehouse, edge_case_shop).published


def test_csv_load_applies_schema_and_is_idempotent(shop, warehouse, tmp_path):
    folder = write_csv_folder(tmp_path / "csv", SMALL_SHOP, "\r\n")
    for _ in range(2):
        assert (
            loading.load_csv_folder(warehouse, folder).offered_rows
            == SMALL_SHOP_ROW_COUNTS
        )
    for name, table in TABLES.items():
        stored_df = warehouse.current().read(name)
        assert (
            warehouse.spark.read.parquet(*stored_df.inputFiles()).schema == table.schema
        )
        assert_same_rows(stored_df, shop[name])


def test_header_only_files_load_as_empty_tables(warehouse, tmp_path):
    folder = write_csv_folder(tmp_path / "csv", dict.fromkeys(TABLES, []))
    assert loading.load_csv_folder(warehouse, folder).published
    assert set(get_stored_row_counts(warehouse).values()) == {0}


@pytest.mark.parametrize(
    ("old", "new", "outcome"),
    [
        ("review_id,product_id", "product_id,review_id", loading.MALFORMED),
        ("1,10,1,5", "1,10,1,five", loading.MALFORMED),
        ("1,10,1,5,", '1,10,1,5,"', loading.MALFORMED),
        ("1,10,1,5", "1,10,1,0", loading.RULE_VIOLATION),
    ],
)
def test_rejected_load_preserves_previous_version(
    shop, warehouse, tmp_path, old, new, outcome
):
    warehouse.copy_in(shop)
    folder = write_csv_folder(tmp_path / "csv", SMALL_SHOP | {"order_items": []})
    reviews_path = Path(folder, "reviews.csv")
    reviews_path.write_text(reviews_path.read_text().replace(old, new, 1))
    assert loading.load_csv_folder(warehouse, folder).outcome == outcome
    assert get_stored_row_counts(warehouse) == SMALL_SHOP_ROW_COUNTS


def test_missing_file_is_detected_before_any_write(warehouse, tmp_path):
    folder = write_csv_folder(tmp_path / "csv", {"orders": []})
    with pytest.raises(loading.LoadRefused, match="missing_file: customers.*reviews"):
        loading.load_csv_folder(warehouse, folder).require_published()
    assert not Path(warehouse.root).exists()


def test_reports_all_rule_violations(spark, warehouse):
    result = loading.publish_dataset(
        warehouse, make_small_shop(spark, reviews=[{"rating": 9}])
    )
    assert result.problems == [
        "reviews: 1 rows break not_null(customer_id)",
        "reviews: 1 rows break not_null(product_id)",
        "reviews: 1 rows break primary_key(review_id)",
        "reviews: 1 rows break range(rating)",
    ]
    assert warehouse.versions() == []


def test_mid_load_failure_preserves_previous_version(shop, warehouse):
    warehouse.copy_in(shop)
    failing_df = shop.reviews.withColumn(
        "rating", raise_error(lit("disk full")).cast("int")
    )
    failing_shop = Dataset(
        lambda name: failing_df if name == "reviews" else shop[name].limit(0)
    )
    with pytest.raises(Exception, match="disk full"):
        loading.publish_dataset(warehouse, failing_shop)
    assert get_stored_row_counts(warehouse) == SMALL_SHOP_ROW_COUNTS


def test_quarantined_and_loaded_rows_reconcile_with_export(
    spark, warehouse, awkward_dir
):
    staged = read_stage(spark, awkward_dir)
    loading.load_with_quarantine(warehouse, staged)
    version = loading.load_with_quarantine(warehouse, staged)
    assert integrity_rule_summary(version.dataset()).filter("NOT passed").isEmpty()
    for name in TABLES:
        quarantined = version.read(f"quarantined_{name}").collect()
        restored = [row[:-2] for row in quarantined for _ in range(row.copies)]
        assert_same_rows(restored + collect_rows(version.read(name)), staged[name])


def test_large_delivery_is_split_into_part_files(
    spark, warehouse, sample_dir, monkeypatch
):
    monkeypatch.setattr(deliveries, "PART_BYTES", 3000)
    delivery = deliveries.unpack_deliveries(read_records(spark, sample_dir))[0]
    part_files = spark.read.text(
        f"{delivery.folder}/file_name=order_items.csv"
    ).inputFiles()
    assert len(part_files) > 3
    assert delivery.load(warehouse).published
    assert get_stored_row_counts(warehouse) == {
        name: delivery.records(name) for name in TABLES
    }


def test_blank_file_is_treated_as_missing(spark, warehouse, awkward_dir):
    records_df = read_records(spark, awkward_dir).filter("delivered_on = '2024-12-04'")
    (delivery,) = deliveries.unpack_deliveries(records_df)
    assert delivery.load(warehouse).problems == ["reviews: the file is missing"]


def test_restart_after_load_writes_reports_without_reloading(
    spark, warehouse, awkward_dir, tmp_path
):
    records_df = read_records(spark, awkward_dir).filter("delivered_on <= '2024-12-03'")
    for output_dir in (tmp_path / "first", tmp_path / "second"):
        delivery_date = deliveries.report_on_latest_delivery(
            records_df, warehouse, str(output_dir)
        )
        assert delivery_date == date(2024, 12, 2)
        assert warehouse.versions() == [1]
        assert (output_dir / "customer_engagement_metrics").is_dir()
        (part_file,) = (output_dir / "refused_deliveries").glob("*.csv")
        rejections = csv.DictReader(part_file.read_text().splitlines())
        assert [(row["delivered_on"], row["outcome"]) for row in rejections] == [
            ("2024-12-03", "rule_violation")
        ]
