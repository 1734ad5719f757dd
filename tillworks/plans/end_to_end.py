"""Run the generate, ingest and report stages in one working directory.

Stages exchange data only through its ``data``, ``warehouse`` and ``results`` subdirectories.
Each stage overwrites its own output, so it can be run independently or rerun.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillworks.generation.tables import DEFAULT_SEED, Sizes, generate_dataset
from tillworks.operators.frames import create_literal_df
from tillworks.plans.loading import ROW_COUNTS, load_csv_folder
from tillworks.plans.reporting import export_reports
from tillworks.quality.rules import integrity_rule_summary, iter_table_rules
from tillworks.schema import TABLES, Dataset, Table
from tillworks.session import run_concurrently
from tillworks.sources.csv_files import read_dataset, write_dataset
from tillworks.sources.scratch import materialize_with_metrics, release
from tillworks.sources.warehouse import Warehouse

STAGES = ("generate", "ingest", "report")


def run_stages(
    spark: SparkSession,
    work_dir: str,
    sizes: Sizes,
    seed: int = DEFAULT_SEED,
    stages: Collection[str] = STAGES,
) -> DataFrame:
    """Run the given stages in order and return their output row counts. A failure aborts the run."""
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"unknown stages: {sorted(unknown)}")
    data_dir = f"{work_dir}/data"
    warehouse = Warehouse(spark, f"{work_dir}/warehouse")
    row_counts: dict[str, dict[str, int]] = {}
    if "generate" in stages:
        row_counts["generate"] = write_dataset(
            spark, generate_dataset(spark, sizes, seed), data_dir
        )
    if "ingest" in stages:
        row_counts["ingest"] = (
            load_csv_folder(warehouse, data_dir).require_published().offered_rows
        )
    if "report" in stages:
        snapshot = warehouse.current()
        line_count = snapshot.notes.get(ROW_COUNTS, {}).get("order_items")
        manifest = export_reports(
            snapshot.dataset(), f"{work_dir}/results", line_count=line_count
        )
        row_counts["report"] = {
            run.report_name: run.row_count for run in manifest.collect()
        }
    rows = [
        (stage, *output)
        for stage, counts in row_counts.items()
        for output in counts.items()
    ]
    return create_literal_df(
        spark, rows, "stage string, output_name string, row_count long"
    )


def inspect_csv_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, id range and number of failed rules for each table of a CSV dataset."""
    dataset = read_dataset(spark, folder)

    def materialize_rule_columns(table: Table) -> tuple[DataFrame, dict]:
        """Write the columns that have rules to Parquet, collecting metrics in the same pass."""
        rule_columns = dict.fromkeys(
            rule.column_name for rule in iter_table_rules(table)
        )
        return materialize_with_metrics(
            dataset[table.name].select(*rule_columns),
            row_count=count("*"),
            min_id=F.min(table.key),
            max_id=F.max(table.key),
        )

    table_dfs, table_metrics = zip(
        *run_concurrently(spark, materialize_rule_columns, TABLES.values())
    )
    rules = integrity_rule_summary(Dataset.of(**dict(zip(TABLES, table_dfs)))).collect()
    release(*table_dfs)
    failure_counts = Counter(rule.table_name for rule in rules if not rule.passed)
    return create_literal_df(
        spark,
        [
            (
                name,
                metrics["row_count"],
                metrics["min_id"],
                metrics["max_id"],
                failure_counts[name],
            )
            for name, metrics in zip(TABLES, table_metrics, strict=True)
        ],
        "table_name string, row_count long, min_id long, max_id long, broken_rules int",
    )
