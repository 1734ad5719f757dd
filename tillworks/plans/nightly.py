"""Nightly refresh: merge the export, apply order deletes and erasure requests, export reports."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from tillworks.analytics.reports import standard_report_batch
from tillworks.functions.money import TOTAL_TYPE, zero_if_null
from tillworks.maintenance.erasure import erase_from
from tillworks.maintenance.merges import merge_into
from tillworks.maintenance.orders import get_deleted_order_ids, remove_orders
from tillworks.operators.frames import create_literal_df, union_all
from tillworks.plans.reporting import export_reports
from tillworks.schema import TABLES, Dataset
from tillworks.session import limit_task_size
from tillworks.sources.warehouse import Transaction, Warehouse

DELETED_ORDER_IDS = "deleted_order_ids"


def run_nightly_refresh(
    warehouse: Warehouse,
    export: Dataset,
    changes: DataFrame,
    erasure_requests: DataFrame,
    results_dir: str,
) -> DataFrame:
    """Refresh the tables and the five reports, and return each stage's control totals.

    The merge, delete and erase stages share one transaction, so a failure in any of them leaves
    the warehouse unchanged. The committed snapshot records a checksum of the inputs. If it is
    still the latest (e.g. after a failure during reporting), a rerun with the same inputs only
    exports the reports.
    """
    txn = warehouse.revise()
    input_checksum = _compute_checksum(
        [*(export[name] for name in TABLES), changes, erasure_requests]
    )
    if txn.notes.get("inputs") != input_checksum:
        with limit_task_size(txn.read("order_items"), export.order_items):
            merge_into(txn, export)
            files_by_stage = {"merge": _list_table_files(txn)}
            remove_orders(txn, _get_all_deleted_order_ids(txn, changes))
            files_by_stage["delete"] = _list_table_files(txn)
            erase_from(txn, erasure_requests)
            files_by_stage["erase"] = _list_table_files(txn)
        txn.publish(
            {
                "inputs": input_checksum,
                "totals": _compute_control_totals(txn, files_by_stage),
            }
        )

    snapshot = warehouse.current()
    stage_totals = create_literal_df(
        warehouse.spark,
        [
            (*fields, amount and Decimal(amount))
            for *fields, amount in snapshot.notes["totals"]
        ],
        "stage string, output_name string, row_count long, money_total decimal(38,2)",
    )
    row_counts = {
        (stage, name): count for stage, name, count, _ in snapshot.notes["totals"]
    }
    line_count = row_counts["erase", "order_items"]
    manifest = export_reports(
        snapshot.dataset(), results_dir, standard_report_batch(), line_count
    )
    return stage_totals.union(
        manifest.select(lit("report"), "report_name", "row_count", "money_total")
    )


def _get_all_deleted_order_ids(txn: Transaction, changes: DataFrame) -> DataFrame:
    """Update and return the order IDs deleted by this or an earlier change feed.

    Only the change feed can restore a deleted order.
    """
    deleted_ids = get_deleted_order_ids(changes)
    if DELETED_ORDER_IDS in txn.tables:
        changed_ids = changes.select("order_id").distinct()
        still_deleted_ids = txn.read(DELETED_ORDER_IDS).join(
            changed_ids, "order_id", "left_anti"
        )
        deleted_ids = deleted_ids.union(still_deleted_ids)
    return txn.replace(DELETED_ORDER_IDS, deleted_ids)


def _list_table_files(txn: Transaction) -> set[tuple[str, str]]:
    """Return (table name, file URI) pairs for the current data files of the five tables."""
    return {(name, uri) for name in TABLES for uri in txn.read(name).inputFiles()}


def _compute_control_totals(
    txn: Transaction, files_by_stage: dict[str, set[tuple[str, str]]]
) -> list[tuple]:
    """Return row counts per stage and table, with order item revenue as an exact decimal string.

    Data files are immutable and never deleted, so a file shared by several stages is read once.
    """
    file_groups = defaultdict(list)
    for name, uri in sorted(set().union(*files_by_stage.values())):
        stages = tuple(
            stage for stage, files in files_by_stage.items() if (name, uri) in files
        )
        file_groups[name, stages].append(uri)

    def aggregate_group(name: str, stages: tuple[str, ...]) -> DataFrame:
        revenue = F.sum("subtotal") if name == "order_items" else lit(None)
        return txn.read_files(name, file_groups[name, stages]).agg(
            lit(name).alias("name"),
            lit(list(stages)).alias("stages"),
            F.count("*").alias("rows"),
            zero_if_null(revenue).cast(TOTAL_TYPE).alias("money"),
        )

    group_totals = (
        union_all(aggregate_group(*key) for key in file_groups).collect()
        if file_groups
        else []
    )

    def sum_stage_totals(stage: str, name: str) -> tuple:
        stage_rows = [
            row for row in group_totals if row.name == name and stage in row.stages
        ]
        revenue = (
            f"{sum(row.money for row in stage_rows):.2f}"
            if name == "order_items"
            else None
        )
        return stage, name, sum(row.rows for row in stage_rows), revenue

    return [
        sum_stage_totals(stage, name) for stage in files_by_stage for name in TABLES
    ]


def _compute_checksum(tables: list[DataFrame]) -> str:
    """Return the sum of all row hashes, which is independent of row order and file layout."""
    hashes = union_all(
        df.select(xxhash64(lit(table_index), to_json(struct("*"))).alias("hash"))
        for table_index, df in enumerate(tables)
    )
    return str(hashes.agg(F.sum(col("hash").cast("decimal(38,0)"))).first()[0])
