"""End-to-end CLI tests, from an empty directory to exported results."""

from __future__ import annotations

import pytest

from tests.building import SMALL_SHOP, records, write_csv_folder, write_parquet
from tillworks.cli import main
from tillworks.schema import ERASURE_REQUESTS, ORDER_CHANGES


@pytest.fixture
def command(spark, capsys):
    def run(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr()).replace(" ", "")

    return run


def test_generate_check_ingest_and_report(command, tmp_path):
    data_dir = tmp_path / "data"
    warehouse_dir = tmp_path / "warehouse"
    results_dir = tmp_path / "results"
    assert "|order_items|500|" in command(
        "generate", data_dir, "--customers", 100, "--seed", 7
    )
    assert "false" not in command("check", data_dir)
    assert "|reviews|150|" in command("ingest", data_dir, warehouse_dir)
    assert "|category_sales_summary|4|5|" in command(
        "report", warehouse_dir, results_dir
    )
    statement = "SELECT count(*) FROM orders WHERE order_id <= ? AND order_date >= ?"
    assert "|12|" in command(
        "sql", warehouse_dir, results_dir, "first", statement, 12, "2020-01-01"
    )
    assert "|customers|25|" in command(
        "subset", warehouse_dir, tmp_path / "small", "--one-in", 4
    )


def test_invalid_export_is_rejected_quarantined_or_merged(command, tmp_path):
    orphan = {"review_id": 6, "product_id": 99, "customer_id": 1}
    data_dir = write_csv_folder(tmp_path / "data", SMALL_SHOP | {"reviews": [orphan]})
    warehouse_dir = tmp_path / "warehouse"
    assert "foreign_key(product_id)" in command(
        "ingest", data_dir, warehouse_dir, status=1
    )
    assert "nowarehouse" in command(
        "report", warehouse_dir, tmp_path / "results", status=1
    )
    assert "|reviews|foreign_key|1|" in command(
        "ingest", data_dir, warehouse_dir, "--quarantine"
    )
    assert "|orders|0|0|7|0|7|" in command("merge", data_dir, warehouse_dir)


def test_runs_individual_stages_and_queries_warehouse(command, tmp_path):
    output = command("run", tmp_path, "--stage", "generate", "--customers", 10)
    assert "|generate|orders|20|" in output
    assert "|ingest|orders|20|" in command("run", tmp_path, "--stage", "ingest")
    assert "top_category" in command(
        "query", "customer_profiles", tmp_path / "warehouse"
    )


def test_invalid_arguments_print_error_messages(command, shop, warehouse, tmp_path):
    warehouse.copy_in(shop)
    assert "negative" in command(
        "generate", tmp_path / "data", "--customers", -1, status=1
    )
    assert "cannotkeep" in command(
        "subset", warehouse.root, tmp_path, "--one-in", 0, status=1
    )
    assert "PATH_NOT_FOUND" in command(
        "query", "price_list", tmp_path / "nowhere", status=1
    )


def test_runs_builtin_queries_on_data_directory(command, tmp_path, sample_dir):
    assert "customer_name" in command("query", "top_customers_by_revenue", sample_dir)
    output = command("query", "largest_orders", sample_dir, "--csv", tmp_path / "out")
    assert "|largest_orders|100|" in output


def test_deliveries_command_loads_data_and_exports_reports(
    command, tmp_path, data_root, empty_dir
):
    records_path = f"{data_root}/sf0.001/csv_records.parquet"
    results_dir = tmp_path / "results"
    assert "|2024-12-22|reviews|missing_file|0|" in command(
        "deliveries", records_path, tmp_path / "all"
    )
    report_output = command(
        "deliveries", records_path, tmp_path / "newest", "--report-to", results_dir
    )
    assert "|2024-12-15|" in report_output and (results_dir / "manifest").is_dir()
    empty_records_path = f"{empty_dir}/csv_records.parquet"
    error_output = command(
        "deliveries",
        empty_records_path,
        tmp_path / "none",
        "--report-to",
        results_dir,
        status=1,
    )
    assert "nodeliveryisfit" in error_output


def test_change_feed_is_applied_streamed_and_audited(
    command, shop, warehouse, tmp_path
):
    changes = records(
        "change_id changed_at op order_id customer_id order_date status",
        (1, "2024-12-01T10:00", "delete", 102, None, None, None),
        (2, "2024-12-01T10:00", "upsert", 104, 3, "2024-11-20", "Shipped"),
    )
    write_parquet(tmp_path / "feed" / "first.parquet", ORDER_CHANGES, changes)
    warehouse.copy_in(shop)
    assert "|orders|6|" in command("feed", tmp_path / "feed", warehouse.root)
    assert command("diff", warehouse.root, "--since", 1).splitlines()[3:7] == [
        "|order_items|deleted|NULL|2|",
        "|orders|deleted|NULL|1|",
        "|orders|updated|NULL|1|",
        "|orders|updated|status|1|",
    ]
    assert "|unused_files|" in command("unused", warehouse.root, tmp_path / "unused")
    follow_args = ["current_orders", tmp_path / "live", tmp_path / "feed"]
    assert "|current_orders|2|" in command("follow", *follow_args)
    assert "readsorder_changes" in command(
        "follow", *follow_args, tmp_path / "feed", status=1
    )


def test_masked_subset_contains_no_original_emails(command, shop, warehouse, tmp_path):
    warehouse.copy_in(shop)
    command("subset", warehouse.root, tmp_path / "small", "--one-in", 1, "--mask")
    masked = command("query", "mailing_list", tmp_path / "small")
    assert masked.count("@") == 5
    assert not [row for row in SMALL_SHOP["customers"] if row["email"] in masked]


def test_nightly_refresh_erasure_and_account_merge(command, shop, warehouse, tmp_path):
    export_dir = write_csv_folder(
        tmp_path / "export", SMALL_SHOP | {"reviews": [{"rating": "junk"}]}
    )
    feed_path = tmp_path / "feed.parquet"
    requests_path = tmp_path / "requests.parquet"
    write_parquet(feed_path, ORDER_CHANGES, [])
    write_parquet(
        requests_path, ERASURE_REQUESTS, [{"request_id": 1, "customer_id": 2}]
    )
    warehouse.copy_in(shop)
    totals = command(
        "nightly",
        export_dir,
        feed_path,
        requests_path,
        warehouse.root,
        tmp_path / "results",
    )
    assert "|erase|order_items|5|75.01|" in totals
    assert "|2|NULL|true|2|3|0|20.00|" in command(
        "erase", requests_path, warehouse.root
    )
    assert "|customers|4|" in command("unite", warehouse.root)
    assert "|price|decimal(18,2)|" in command(
        "read", f"{export_dir}/products.csv", tmp_path / "typed"
    )
