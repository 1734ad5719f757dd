"""Tests for report exports, user-supplied SQL, and the three-stage end-to-end pipeline."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from tests.building import SMALL_SHOP, dataset, write_csv_folder
from tests.comparing import collect_rows
from tillworks.analytics.reports import STANDARD_REPORTS
from tillworks.generation.tables import Sizes
from tillworks.plans.end_to_end import run_stages
from tillworks.plans.loading import LoadRefused
from tillworks.plans.reporting import (
    ReportError,
    Statement,
    export_reports,
    export_sql,
    run_sql,
)
from tillworks.sources.folder import read_shop


def read_export(export_dir: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header and the rows of all CSV part files, read in filename order."""
    records = []
    for part_file in sorted(export_dir.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        records += rows
    return header, records


def test_exports_preserve_report_rows_and_order(
    spark, sample_dir, tmp_path, many_partitions
):
    shop = read_shop(spark, sample_dir)
    manifest = export_reports(shop, str(tmp_path)).collect()
    assert len(list((tmp_path / "product_performance_with_reviews").glob("*.csv"))) > 1
    for run, (name, build_report) in zip(
        manifest, STANDARD_REPORTS.items(), strict=True
    ):
        df = build_report(shop)
        expected = [
            ["" if value is None else str(value) for value in row]
            for row in df.collect()
        ]
        assert read_export(tmp_path / name) == (df.columns, expected)
        assert (run.report_name, run.row_count) == (name, len(expected))
    header, runs = read_export(tmp_path / "manifest")
    assert "seconds" in header and len(runs) == 5


def test_empty_reports_export_their_headers(spark, tmp_path):
    empty_shop = dataset(spark)
    export_reports(empty_shop, str(tmp_path))
    for name, build_report in STANDARD_REPORTS.items():
        assert read_export(tmp_path / name) == (build_report(empty_shop).columns, [])


def test_report_batch_fails_fast_without_partial_export(spark, shop, tmp_path):
    def failing(_):
        return spark.range(0, 100, 1, 4).filter(assert_true(col("id") < 90).isNull())

    with pytest.raises(ReportError, match="report complete_order_details failed"):
        export_reports(
            shop, str(tmp_path), STANDARD_REPORTS | {"complete_order_details": failing}
        )
    exported = {
        path.name for path in tmp_path.iterdir() if not path.name.startswith("_")
    }
    assert exported == set(list(STANDARD_REPORTS)[:2])

    export_reports(shop, str(tmp_path))
    assert len(read_export(tmp_path / "top_customers_by_revenue")[1]) == 4


def test_bound_parameters_prevent_sql_injection(shop):
    statement = "SELECT order_id FROM orders WHERE status = ? ORDER BY order_id DESC; "
    assert collect_rows(run_sql(shop, statement, ["Pending"])) == [(106,), (104,)]
    assert collect_rows(run_sql(shop, statement, ["Pending' OR '1' = '1"])) == []


def test_run_sql_allows_braces_and_comments_and_leaves_no_temp_views(spark, shop):
    assert collect_rows(
        run_sql(shop, "SELECT '{orders}', count(*) FROM reviews -- all")
    ) == [("{orders}", 5)]
    assert not [table for table in spark.catalog.listTables() if table.isTemporary]


@pytest.mark.parametrize(
    "statement", ["SELECT missing FROM orders", "DROP TABLE IF EXISTS orders"]
)
def test_sql_error_includes_query_name(shop, tmp_path, statement):
    with pytest.raises(ReportError, match="query weekly failed"):
        export_sql(shop, [Statement("weekly", statement)], str(tmp_path))


def test_empty_sql_result_exports_header(shop, tmp_path):
    statement = "SELECT email FROM customers WHERE ?"
    statements = [Statement("none", statement, [False])]
    (run,) = export_sql(shop, statements, str(tmp_path), keep_rows=True)
    assert run.row_count == run.rows.count() == 0
    assert read_export(tmp_path / "none") == (["email"], [])


@pytest.mark.parametrize(
    "ending", [";", "; -- done", " ;\n/* a; b */ -- c;\n", " -- it's done;"]
)
def test_run_sql_allows_trailing_semicolon_and_comments(shop, ending):
    assert collect_rows(run_sql(shop, f"SELECT '; -- kept'{ending}")) == [
        ("; -- kept",)
    ]


def test_single_column_exports_keep_blank_rows_and_record_completed_runs(
    shop, tmp_path
):
    statements = [
        Statement(
            "texts", "SELECT explode(array(NULL, '', ' ', 'a', '\"\"')) AS value"
        ),
        Statement("dates", "SELECT review_date FROM reviews WHERE rating > ?", [3]),
        Statement("broken", "SELECT missing FROM orders"),
        Statement("never", "SELECT 1"),
    ]
    with pytest.raises(ReportError, match="query broken failed"):
        export_sql(shop, statements, str(tmp_path))
    assert read_export(tmp_path / "texts")[1] == [[""], [""], [" "], ["a"], ['""']]
    assert read_export(tmp_path / "dates")[1] == [[""]] * 3
    header, runs = read_export(tmp_path / "run_record")
    assert header[-1] == "seconds" and all(float(run[-1]) > 0 for run in runs)
    assert [run[:-1] for run in runs] == [["texts", "1", "5"], ["dates", "2", "3"]]
    assert not (tmp_path / "never").exists()


@pytest.mark.parametrize(
    "names", [["../outside"], ["twice", "twice"], ["run_record"], [""]]
)
def test_rejects_query_names_that_would_overwrite_other_directories(
    shop, tmp_path, names
):
    with pytest.raises(ValueError, match="query names"):
        export_sql(shop, [Statement(name, "SELECT 1") for name in names], str(tmp_path))


def test_running_stages_separately_matches_full_run(spark, tmp_path):
    sizes = Sizes.for_customers(1001)
    summary = run_stages(spark, str(tmp_path / "whole"), sizes)
    counts = [1001, 501, 2002, 5005, 1501]
    assert [row.row_count for row in summary.collect()] == [
        *counts,
        *counts,
        20,
        501,
        100,
        5,
        50,
    ]
    for stages in (["generate"], ["generate", "ingest"], ["report"]):
        run_stages(spark, str(tmp_path / "steps"), sizes, stages=stages)
    for name in STANDARD_REPORTS:
        subdir = Path("results", name)
        assert read_export(tmp_path / "whole" / subdir) == read_export(
            tmp_path / "steps" / subdir
        )


def test_failed_stage_skips_downstream_stages(spark, tmp_path):
    write_csv_folder(tmp_path / "data", SMALL_SHOP | {"customers": []})
    with pytest.raises(LoadRefused, match="foreign_key"):
        run_stages(
            spark, str(tmp_path), Sizes.for_customers(1), stages=["ingest", "report"]
        )
    assert not (tmp_path / "results").exists()
