"""Dry runs of the load and export jobs. Each reads a data folder and writes to scratch space.

Monetary values are returned as doubles.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from tillworks.analytics.reports import product_performance_with_reviews
from tillworks.functions.money import cast_decimals_to_double
from tillworks.generation.tables import Sizes, generate_dataset
from tillworks.operators.frames import create_literal_df, union_all
from tillworks.plans import deliveries, end_to_end, loading, nightly, reporting
from tillworks.quality.profile import foreign_key_usage, table_row_counts
from tillworks.schema import CUSTOMERS, DATE, PRODUCTS, REVIEWS, TABLES, TEXT, Table
from tillworks.sources import csv_files
from tillworks.sources.csv_records import (
    parse_records,
    filter_table_records,
    filter_well_formed,
)
from tillworks.sources.folder import (
    read_changes,
    read_records,
    read_requests,
    read_shop,
    read_stage,
    create_temp_warehouse,
)
from tillworks.sources.scratch import create_scratch_folder
from tillworks.sources.warehouse import Warehouse

SALES_BY_COUNTRY = """
WITH order_values AS (
    SELECT order_id, sum(subtotal) AS revenue FROM order_items GROUP BY order_id
), buyers AS (
    SELECT customer_id, count(*) AS orders, sum(revenue) AS revenue
    FROM orders JOIN order_values USING (order_id)
    WHERE status = ? AND order_date BETWEEN ? AND ?
    GROUP BY customer_id
)
SELECT country, count(*) AS buyers, sum(orders) AS total_orders, sum(revenue) AS total_revenue
FROM buyers JOIN customers USING (customer_id)
GROUP BY country
"""
ONE_COLUMN_STATEMENTS = [
    reporting.Statement("phones", "SELECT phone FROM customers"),
    reporting.Statement("statuses", "SELECT DISTINCT status FROM orders;"),
    reporting.Statement(
        "complaints", "SELECT review_text FROM reviews WHERE rating <= ?", [2]
    ),
    reporting.Statement(
        "undated_orders", "SELECT order_id FROM orders WHERE order_date IS NULL"
    ),
]


def delivered_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed customer records from all deliveries as typed rows."""
    records = filter_table_records(read_records(spark, data_dir), CUSTOMERS)
    return filter_well_formed(parse_records(records, CUSTOMERS)).drop("file_name")


def delivered_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, malformed records and missing files for each delivery's five tables."""
    return deliveries.count_delivered_rows(read_records(spark, data_dir))


def products_without_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivered products as one CSV table and read it back with no declared schema."""
    parsed_df = parse_records(
        filter_table_records(read_records(spark, data_dir), PRODUCTS), PRODUCTS
    )
    string_table = Table(PRODUCTS.name, dict.fromkeys(PRODUCTS.columns, TEXT))
    string_df = parse_records(
        parsed_df.filter(isnull("reason")).select("record_text"), string_table
    )
    path = f"{create_scratch_folder(spark, 'data')}/products.csv"
    csv_files.write_csv(string_table.conform(string_df), path)
    return cast_decimals_to_double(
        PRODUCTS.conform(csv_files.read_csv_without_schema(spark, path))
    )


def warehouse_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each CSV delivery atomically, in order, and report the row counts."""
    return deliveries.ingest_deliveries(
        read_records(spark, data_dir), Warehouse.temporary(spark)
    )


def csv_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product report for the latest valid delivery, or no rows if none is valid."""
    warehouse = Warehouse.temporary(spark)
    results_dir = create_scratch_folder(spark, "results")
    delivery_date = deliveries.report_on_latest_delivery(
        read_records(spark, data_dir), warehouse, results_dir
    )
    report = product_performance_with_reviews(warehouse.visible_tables())
    return cast_decimals_to_double(
        report.select(lit(delivery_date).cast(DATE).alias("delivered_on"), "*")
    )


def dataset_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish the validated tables, then the staged export, and report each outcome.

    The result includes the row counts visible to readers after each attempt.
    """
    warehouse, rows = Warehouse.temporary(spark), []
    for attempt, reader in enumerate((read_shop, read_stage), start=1):
        result = loading.publish_dataset(warehouse, reader(spark, data_dir))
        input_counts, failed_rule_counts = result.offered_rows, result.broken_rules
        rows += [
            (
                attempt,
                name,
                input_counts[name],
                failed_rule_counts[name],
                result.published,
                visible_count,
            )
            for name, visible_count in loading.get_published_row_counts(
                warehouse
            ).items()
        ]
    return create_literal_df(
        spark,
        rows,
        "attempt int, table_name string, offered_rows long, broken_rules int,"
        " published boolean, visible_rows long",
    )


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the staged export, quarantine the rest, and count both."""
    snapshot = loading.load_with_quarantine(
        Warehouse.temporary(spark), read_stage(spark, data_dir)
    )
    return loading.quarantine_summary(snapshot)


def loaded_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the validated tables and count the stored rows."""
    snapshot = Warehouse.temporary(spark).copy_in(read_shop(spark, data_dir))
    return table_row_counts(snapshot.dataset())


def refreshed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a warehouse with the later export's valid rows; count rows before and after."""
    warehouse = create_temp_warehouse(spark, data_dir)
    counts_before = table_row_counts(warehouse.current().dataset())
    snapshot = loading.load_with_quarantine(warehouse, read_stage(spark, data_dir))
    counts_after = table_row_counts(snapshot.dataset())
    return counts_before.join(counts_after, "table_name").toDF(
        "table_name", "rows_before", "rows_after"
    )


def rows_by_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables clustered by foreign key and summarise the rows for each key value."""
    snapshot = Warehouse.temporary(spark).copy_in(read_shop(spark, data_dir))
    return foreign_key_usage(snapshot.dataset())


def warehouse_nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly merge, delete, erase and report stages, and return their control totals."""
    inputs = (
        reader(spark, data_dir) for reader in (read_stage, read_changes, read_requests)
    )
    results_dir = create_scratch_folder(spark, "results")
    return cast_decimals_to_double(
        nightly.run_nightly_refresh(
            create_temp_warehouse(spark, data_dir), *inputs, results_dir
        )
    )


def stored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five tables and list each column's stored data type and non-null count."""
    snapshot = Warehouse.temporary(spark).copy_in(read_shop(spark, data_dir))

    def describe_table(name: str) -> DataFrame:
        df = spark.read.parquet(
            *(f"{snapshot.root}/{path}" for path in snapshot.tables[name].paths)
        )
        column_stats = [
            struct(
                lit(name).alias("table_name"),
                lit(column).alias("column_name"),
                lit(data_type).alias("data_type"),
                count(column).alias("filled_rows"),
            )
            for column, data_type in df.dtypes
        ]
        return df.agg(array(column_stats).alias("columns")).select(inline("columns"))

    return union_all(map(describe_table, TABLES))


def stored_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all of ``order_items``, the largest table, using its declared schema."""
    return cast_decimals_to_double(read_shop(spark, data_dir).order_items)


def exported_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five tables as CSV, and read the reviews back."""
    export_dir = create_scratch_folder(spark, "export")
    csv_files.write_dataset(spark, read_shop(spark, data_dir), export_dir)
    return csv_files.read_csv(
        spark, csv_files.dataset_paths(export_dir)["reviews"], REVIEWS
    )


def exported_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the product report, the only one with no row limit, and read it back."""
    report = product_performance_with_reviews(read_shop(spark, data_dir))
    report_table = Table(
        "product_report", {field.name: field.dataType for field in report.schema}
    )
    path = f"{create_scratch_folder(spark, 'results')}/{report_table.name}"
    csv_files.write_csv(report, path)
    return cast_decimals_to_double(csv_files.read_csv(spark, path, report_table))


def report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five reports, and return the manifest without its timings."""
    shop = read_shop(spark, data_dir)
    results_dir = create_scratch_folder(spark, "results")
    return cast_decimals_to_double(
        reporting.export_reports(shop, results_dir).drop("seconds")
    )


def delivered_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterised sales-by-country query on delivered orders from the first half of 2024."""
    shop = read_shop(spark, data_dir)
    results_dir = create_scratch_folder(spark, "results")
    params = ["Delivered", date(2024, 1, 1), date(2024, 6, 30)]
    statement = reporting.Statement("sales_by_country", SALES_BY_COUNTRY, params)
    (run,) = reporting.export_sql(shop, [statement], results_dir, keep_rows=True)
    return cast_decimals_to_double(run.rows)


def sql_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export four single-column queries and compare their recorded row counts with the files."""
    results_dir = create_scratch_folder(spark, "results")
    runs = reporting.export_sql(
        read_shop(spark, data_dir), ONE_COLUMN_STATEMENTS, results_dir
    )
    headers = {f"{results_dir}/{run.name}": run.rows.columns for run in runs}
    exports = csv_files.scan_csv_files(spark, headers)

    def summarise_export(index: int) -> DataFrame:
        exported_df = exports[index].rows(Table(runs[index].name, {"value": TEXT}))
        return exported_df.agg(
            lit(runs[index].name).alias("query_name"),
            lit(index + 1).alias("run_order"),
            lit(runs[index].row_count).cast("long").alias("row_count"),
            count("*").alias("exported_records"),
            count_if(isnull("value")).alias("empty_values"),
        )

    return union_all(map(summarise_export, range(len(runs))))


def invented_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic CSV dataset with the shop's customer count, and inspect the files."""
    output_dir = create_scratch_folder(spark, "data")
    sizes = Sizes.for_customers(read_shop(spark, data_dir).customers.count())
    csv_files.write_dataset(spark, generate_dataset(spark, sizes), output_dir)
    return end_to_end.inspect_csv_dataset(spark, output_dir)


def generate_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the generate, ingest and report stages, sized to the shop's customer count."""
    sizes = Sizes.for_customers(read_shop(spark, data_dir).customers.count())
    return end_to_end.run_stages(spark, create_scratch_folder(spark, "work"), sizes)
