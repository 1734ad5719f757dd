"""Ingestion of raw CSV deliveries. Each delivery is a full dataset, identified by its date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillworks.functions.csv_fields import has_valid_quoting
from tillworks.operators.frames import create_literal_df, union_all
from tillworks.plans import loading
from tillworks.plans.reporting import export_reports
from tillworks.schema import TABLES
from tillworks.session import run_concurrently
from tillworks.sources.csv_files import write_csv
from tillworks.sources.csv_records import file_name, parse_records, filter_table_records
from tillworks.sources.scratch import create_scratch_folder
from tillworks.sources.warehouse import Warehouse

PART_BYTES = 32 << 20
_FILE = ["delivered_on", "file_name"]
_ORIGIN = "delivery"


@dataclass(frozen=True)
class Delivery:
    """A delivery written as CSV files. ``files`` maps each delivered table to its file statistics."""

    day: date
    folder: str
    files: dict[str, Row]

    def records(self, table_name: str) -> int:
        """Return the number of non-empty records in a table's file, including malformed ones."""
        return self.files[table_name].records if table_name in self.files else 0

    @property
    def notes(self) -> dict[str, str]:
        """Lineage metadata to store with the warehouse version."""
        return {_ORIGIN: str(self.day)}

    def load(self, warehouse: Warehouse) -> loading.LoadResult:
        """Replace the warehouse tables with this delivery if it passes validation."""
        return self.offer(warehouse).settle(warehouse, self.notes)

    def offer(self, warehouse: Warehouse) -> loading.PendingLoad:
        # Once written to a file, unbalanced quotes in two records could pair up and mask both errors.
        quoting_errors = [
            f"{table_name}: {stats.torn} records with broken quoting"
            for table_name, stats in self.files.items()
            if stats.torn
        ]
        paths = {
            name: f"{self.folder}/file_name={file_name(table)}"
            for name, table in TABLES.items()
        }
        return loading.prepare_csv_load(warehouse, paths, quoting_errors)


def count_delivered_rows(records: DataFrame) -> DataFrame:
    """Count well-formed and malformed records per delivery and table, and flag ``file_missing``.

    As in a load, a file containing only blank lines counts as missing.
    """
    parse_results = [
        parse_records(filter_table_records(records, table), table).select(
            "delivered_on",
            lit(name).alias("table_name"),
            isnull("reason").alias("sound"),
        )
        for name, table in TABLES.items()
    ]
    delivery_dates = records.select("delivered_on").distinct()
    expected_tables = delivery_dates.withColumn(
        "table_name", explode(lit(list(TABLES)))
    )
    return (
        union_all([*parse_results, expected_tables], fill_missing=True)
        .groupBy("delivered_on", "table_name")
        .agg(
            count_if("sound").alias("row_count"),
            count_if(~col("sound")).alias("malformed_records"),
            (count("sound") == 0).alias("file_missing"),
        )
    )


def unpack_deliveries(records: DataFrame) -> list[Delivery]:
    """Write all deliveries as CSV files with headers in one pass, and return them oldest first.

    Large files are split into evenly sized parts. Unrecognized files are skipped. Files containing
    only blank lines are also skipped and count as missing, so they cannot truncate a table.
    """
    spark = records.sparkSession
    text = col("record_text")
    tables = {file_name(table): table for table in TABLES.values()}
    # Unrecognized file names map to null, so at most six rows are collected per delivery.
    known_name = when(col("file_name").isin(*tables), col("file_name")).alias(
        "file_name"
    )
    file_stats = (
        records.groupBy("delivered_on", known_name)
        .agg(
            count_if(text != "").alias("records"),
            count_if(~has_valid_quoting(text)).alias("torn"),
            (floor(F.sum(octet_length(text)) / PART_BYTES) + 1).alias("parts"),
        )
        .collect()
    )
    table_files = [file for file in file_stats if file.file_name and file.records]
    layout = create_literal_df(
        spark,
        [
            (*file[:2], file.parts, ",".join(tables[file.file_name].columns))
            for file in table_files
        ],
        "delivered_on date, file_name string, parts long, header string",
    )
    root = f"{create_scratch_folder(spark, 'deliveries')}/csv"
    _write_parts(records, layout, root)

    files: dict[date, dict[str, Row]] = {file.delivered_on: {} for file in file_stats}
    for file in table_files:
        files[file.delivered_on][tables[file.file_name].name] = file
    return [
        Delivery(day, f"{root}/delivered_on={day}", files[day]) for day in sorted(files)
    ]


def _write_parts(records: DataFrame, layout: DataFrame, root: str) -> None:
    """Hash-partition the records into CSV part files, each with a header.

    ``layout`` has one row per delivered file, which bounds the broadcast size.
    """
    body = records.join(broadcast(layout), _FILE).select(
        *_FILE,
        pmod(xxhash64("record_id"), "parts").alias("part"),
        "record_id",
        "record_text",
    )
    # A header has a null record id, so it sorts first in its part.
    headers = layout.select(
        *_FILE,
        explode(sequence(lit(0), col("parts") - 1)).alias("part"),
        col("header").alias("record_text"),
    )
    (
        body.unionByName(headers, allowMissingColumns=True)
        .repartition(*_FILE, "part")
        .sortWithinPartitions(*_FILE, "part", "record_id")
        .drop("record_id")
        .write.partitionBy(*_FILE, "part")
        .text(root, lineSep="\n")
    )


def ingest_deliveries(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load every valid delivery, oldest first, and report the outcome for each table.

    Deliveries are independent, so they are validated concurrently and published sequentially.
    """
    deliveries = unpack_deliveries(records)
    pending_loads = run_concurrently(
        warehouse.spark, lambda delivery: delivery.offer(warehouse), deliveries
    )
    report, published_counts = [], loading.get_published_row_counts(warehouse)
    for delivery, pending_load in zip(deliveries, pending_loads, strict=True):
        result = pending_load.settle(warehouse, delivery.notes)
        if result.published:
            published_counts = result.offered_rows
        report += [
            (
                delivery.day,
                name,
                result.outcome,
                delivery.records(name),
                published_counts[name],
            )
            for name in TABLES
        ]
    return create_literal_df(
        warehouse.spark,
        report,
        "delivered_on date, table_name string, outcome string,"
        " records_read long, warehouse_rows long",
    )


def report_on_latest_delivery(
    records: DataFrame, warehouse: Warehouse, results_dir: str
) -> date | None:
    """Load the latest valid delivery, export the reports, and return the delivery date.

    Rejection reasons for newer deliveries are exported as ``refused_deliveries``. A delivery that
    is already in the warehouse, e.g. after a failure between load and export, is not reloaded.
    """
    loaded_date = warehouse.draft().notes.get(_ORIGIN)
    selected_date = None
    rejections = []
    for (day,) in sorted(
        records.select("delivered_on").distinct().collect(), reverse=True
    ):
        if str(day) != loaded_date:
            (delivery,) = unpack_deliveries(records.filter(col("delivered_on") == day))
            result = delivery.load(warehouse)
            rejections += [(day, result.outcome, error) for error in result.problems]
            if not result.published:
                continue
        selected_date = day
        break

    schema = "delivered_on date, outcome string, problem string"
    rejections_df = create_literal_df(warehouse.spark, rejections, schema)
    write_csv(rejections_df.coalesce(1), f"{results_dir}/refused_deliveries")
    if selected_date:
        export_reports(warehouse.current().dataset(), results_dir)
    return selected_date
