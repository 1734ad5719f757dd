"""Streaming ingestion of raw CSV records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from tillworks.functions.money import sum_where
from tillworks.operators.frames import union_all
from tillworks.schema import CSV_RECORDS, TABLES, Table
from tillworks.session import run_concurrently
from tillworks.sources.csv_records import file_name, parse_records, filter_table_records
from tillworks.sources.warehouse import Transaction, Snapshot
from tillworks.streaming.runner import SinkTable, StreamJob

QUARANTINED_RECORDS = "quarantined_records"
IGNORED_RECORDS = "ignored_records"
_FILE_KEY_COLUMNS = ["delivered_on", "file_name"]
_OUTCOMES = ("appended", "quarantined", "ignored")


def csv_intake(records: DataFrame) -> StreamJob:
    """Append well-formed records, with their delivery date, to five typed tables.

    No data quality rules are applied. Malformed records go unchanged to ``quarantined_records``.
    Empty records and records from unrecognized files are only counted, in ``ignored_records``.
    """
    classified_df = _classify_records(records)

    def process_batch(batch: DataFrame, draft: Transaction) -> None:
        run_concurrently(
            draft.spark,
            lambda output: draft.append(*output),
            _route_records(batch).items(),
        )

    tables = {
        name: SinkTable(df.schema, "delivered_on")
        for name, df in _route_records(classified_df).items()
    }
    return StreamJob(classified_df, tables, process_batch)


def _classify_records(records: DataFrame) -> DataFrame:
    """Parse each record once into an outcome (``fate``) and a struct named after its table."""
    is_valid = isnull("reason")

    def parse(table: Table) -> DataFrame:
        outcome_columns = {
            "fate": when(is_valid, "appended").otherwise("quarantined"),
            "record_text": when(~is_valid, col("record_text")),
            table.name: when(is_valid, struct(*table.columns)),
        }
        parsed_df = parse_records(filter_table_records(records, table), table)
        return parsed_df.withColumns(outcome_columns).drop(*table.columns)

    is_unknown_file = ~col("file_name").isin(
        [file_name(table) for table in TABLES.values()]
    )
    is_empty = col("record_text") == ""
    ignored_df = records.filter(is_unknown_file | is_empty).select(
        *_FILE_KEY_COLUMNS, lit("ignored").alias("fate")
    )
    return union_all([*map(parse, TABLES.values()), ignored_df], fill_missing=True)


def _route_records(classified_df: DataFrame) -> dict[str, DataFrame]:
    appended_df, quarantined_df, ignored_df = (
        classified_df.filter(col("fate") == outcome) for outcome in _OUTCOMES
    )
    typed_dfs = {
        name: filter_table_records(appended_df, table).select(
            "record_id", "delivered_on", f"{name}.*"
        )
        for name, table in TABLES.items()
    }
    return typed_dfs | {
        QUARANTINED_RECORDS: quarantined_df.select(
            *CSV_RECORDS.columns, "reason", "column_name"
        ),
        IGNORED_RECORDS: ignored_df.groupBy(*_FILE_KEY_COLUMNS).agg(
            count("*").alias("records")
        ),
    }


def intake_summary(version: Snapshot) -> DataFrame:
    """Count a snapshot's appended, quarantined and ignored records per delivered file."""

    def read_outcomes(
        name: str, file: Column | str, outcome: str, records: Column | str
    ) -> DataFrame:
        df = version.read(name).select("delivered_on", file, lit(outcome), records)
        return df.toDF(*_FILE_KEY_COLUMNS, "fate", "records")

    one = lit(1)
    outputs = [
        *(
            read_outcomes(name, lit(file_name(table)), "appended", one)
            for name, table in TABLES.items()
        ),
        read_outcomes(QUARANTINED_RECORDS, "file_name", "quarantined", one),
        read_outcomes(IGNORED_RECORDS, "file_name", "ignored", "records"),
    ]
    counts = [
        sum_where(col("fate") == outcome, col("records")).alias(outcome)
        for outcome in _OUTCOMES
    ]
    return union_all(outputs).groupBy(*_FILE_KEY_COLUMNS).agg(*counts)
