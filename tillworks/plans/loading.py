"""Atomic full loads. Each load replaces all five tables or changes nothing."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, when

from tillworks.operators.frames import union_all, write_with_metrics
from tillworks.quality import screening
from tillworks.quality.profile import table_row_counts
from tillworks.quality.rules import integrity_rule_summary
from tillworks.schema import LOAD_TIERS, TABLES, Dataset, Table
from tillworks.session import run_concurrently
from tillworks.sources import files
from tillworks.sources.csv_files import CsvFile, dataset_paths, scan_table_files
from tillworks.sources.csv_records import parse_records
from tillworks.sources.scratch import materialized
from tillworks.sources.warehouse import Transaction, StoredTable, Snapshot, Warehouse

log = logging.getLogger(__name__)

PUBLISHED = "published"
MISSING_FILE = "missing_file"
MALFORMED = "malformed"
RULE_VIOLATION = "rule_violation"

ROW_COUNTS = "row_counts"


class LoadRefused(RuntimeError):
    """Raised when a load that downstream steps depend on is rejected."""


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a load. ``rules`` holds the rule summary if the integrity checks ran."""

    outcome: str
    problems: list[str] = field(default_factory=list)
    rules: list[Row] = field(default_factory=list)

    @property
    def published(self) -> bool:
        return self.outcome == PUBLISHED

    @property
    def offered_rows(self) -> dict[str, int]:
        return {rule.table_name: rule.checked_rows for rule in self.rules}

    @property
    def broken_rules(self) -> Counter[str]:
        return Counter(rule.table_name for rule in self.rules if not rule.passed)

    def require_published(self) -> LoadResult:
        if not self.published:
            raise LoadRefused(str(self))
        return self

    def __str__(self) -> str:
        return f"{self.outcome}: {'; '.join(self.problems) or 'no problems'}"


@dataclass(frozen=True)
class PendingLoad:
    """A staged and checked load that is not visible to readers until ``settle`` publishes it."""

    result: LoadResult
    tables: Mapping[str, StoredTable] = field(default_factory=dict)

    def settle(
        self, warehouse: Warehouse, metadata: Mapping[str, object] | None = None
    ) -> LoadResult:
        """Publish the tables if they passed validation; otherwise log the errors."""
        if self.result.published:
            txn = warehouse.draft()
            txn.tables.update(self.tables)
            txn.publish(metadata)
        else:
            log.warning("load refused, %s", self.result)
        return self.result


def publish_dataset(warehouse: Warehouse, dataset: Dataset) -> LoadResult:
    """Replace the five tables with ``dataset`` if it passes all integrity rules."""
    txn = warehouse.draft()
    txn.replace_tables(dataset)
    return _check_rules(txn).settle(warehouse)


def load_csv_folder(warehouse: Warehouse, folder: str) -> LoadResult:
    """Replace the five tables from ``customers.csv``, ``products.csv`` and so on in ``folder``.

    Row counts collected during validation are stored in the snapshot metadata as ``ROW_COUNTS``.
    """
    pending_load = prepare_csv_load(warehouse, dataset_paths(folder))
    return pending_load.settle(
        warehouse, {ROW_COUNTS: pending_load.result.offered_rows}
    )


def prepare_csv_load(
    warehouse: Warehouse, paths: Mapping[str, str], known_errors: Sequence[str] = ()
) -> PendingLoad:
    """Stage and validate the five tables, each from a CSV file or a directory of part files.

    The load is rejected if a file is missing, a header or record does not match the schema, or
    an integrity rule fails. The result lists every error from the first of these checks to fail.
    ``known_errors`` describes malformed records that the caller has already found in the files.
    """
    spark = warehouse.spark
    if missing := [name for name in TABLES if not files.exists(spark, paths[name])]:
        return PendingLoad(
            LoadResult(
                MISSING_FILE, [f"{name}: the file is missing" for name in missing]
            )
        )
    if known_errors:
        return PendingLoad(LoadResult(MALFORMED, list(known_errors)))

    txn = warehouse.draft()
    csv_files = scan_table_files(spark, paths)
    results = run_concurrently(
        spark, lambda t: _stage_csv(txn, csv_files[t.name], t), TABLES.values()
    )
    if errors := [error for error in results if error]:
        return PendingLoad(LoadResult(MALFORMED, errors))
    return _check_rules(txn)


def _stage_csv(txn: Transaction, file: CsvFile, table: Table) -> str | None:
    """Parse a CSV file into the transaction and return an error message if it is malformed.

    Parse errors are counted during the write.
    """
    if file.header_problem:
        return f"{table.name}: {file.header_problem}"
    parse_error = when(
        col("reason").isNotNull(), concat_ws(" of ", "reason", "column_name")
    )
    metrics = write_with_metrics(
        parse_records(file.records(), table),
        lambda parsed: txn.replace_table(table, parsed),
        count=count(parse_error),
        example=F.min(parse_error),
    )
    if metrics["count"]:
        return f"{table.name}: {metrics['count']} malformed records, such as in {metrics['example']}"
    return None


def _check_rules(txn: Transaction) -> PendingLoad:
    """Run the integrity rules on the written files, validating exactly what readers will see."""
    rules = integrity_rule_summary(txn.dataset()).collect()
    violations = sorted(
        f"{rule.table_name}: {rule.violating_rows} rows break {rule.rule_kind}({rule.column_name})"
        for rule in rules
        if not rule.passed
    )
    result = LoadResult(RULE_VIOLATION if violations else PUBLISHED, violations, rules)
    return PendingLoad(result, {name: txn.tables[name] for name in TABLES})


def get_published_row_counts(warehouse: Warehouse) -> dict[str, int]:
    """Return each table's row count in the current snapshot, or 0 if nothing is published yet."""
    if not warehouse.latest_number():
        return dict.fromkeys(TABLES, 0)
    return dict(table_row_counts(warehouse.current().dataset()).collect())


def load_with_quarantine(
    warehouse: Warehouse, staged: Dataset, malformed_records: DataFrame | None = None
) -> Snapshot:
    """Replace the tables with the valid rows of ``staged`` and write the rest to quarantine tables.

    Parent tables load first, so rejections cascade from customers to orders to order items.
    Any ``malformed_records`` from the CSV export are stored as well.
    """
    txn = warehouse.draft()
    if malformed_records is not None:
        txn.replace(screening.MALFORMED_RECORDS, malformed_records)

    def load_table(table: Table) -> None:
        df = table.conform(staged[table.name])
        validated = screening.screen(df, table, parents=txn.dataset(), rivals=df)
        with materialized(txn.spark, validated) as screened:
            txn.replace_table(table, screened.filter(screening.is_valid()))
            txn.replace(
                screening.quarantine_table_name(table),
                screening.get_quarantined_rows(screened, table),
            )

    for tier in LOAD_TIERS:
        run_concurrently(warehouse.spark, load_table, tier)
    return txn.publish()


def quarantine_summary(snapshot: Snapshot) -> DataFrame:
    """Count each table's staged rows by outcome: ``loaded`` or the quarantine reason."""

    def get_outcomes(table: Table) -> DataFrame:
        loaded = snapshot.read(table.name).select(lit("loaded"), lit(1))
        quarantined = snapshot.read(screening.quarantine_table_name(table)).select(
            "reason", "copies"
        )
        return quarantined.union(loaded).withColumn("table_name", lit(table.name))

    return (
        union_all(map(get_outcomes, TABLES.values()))
        .groupBy("table_name", col("reason").alias("outcome"))
        .agg(F.sum("copies").alias("row_count"))
    )
