"""Parse raw CSV records, one per row, into typed rows."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from tillworks.functions.csv_fields import try_parse_as, split_record, unquote
from tillworks.schema import TEXT, Table


def file_name(table: Table) -> str:
    return f"{table.name}.csv"


def filter_table_records(records_df: DataFrame, table: Table) -> DataFrame:
    """Return the raw records that belong to ``table``."""
    return records_df.filter(col("file_name") == file_name(table))


def parse_records(records_df: DataFrame, table: Table) -> DataFrame:
    """Parse ``record_text``, adding the table's typed columns, ``reason`` and ``column_name``.

    ``reason`` is null for a well-formed record. Otherwise it is the first of 'quoting',
    'field_count' and 'type' that applies. For 'type', ``column_name`` is the first column that
    failed to parse. Records are validated independently. Empty records (blank lines) are dropped.
    """
    df = records_df.filter(col("record_text") != "")
    for step in _parsing_steps(table):
        df = df.select("*", *step)
    # Use a generator to block predicate pushdown. A filter would be pushed below a plain
    # projection, and would then split the record again for every field it references.
    return df.select(*records_df.columns, inline(array("_parsed")))


@lru_cache
def _parsing_steps(table: Table) -> list[list[Column]]:
    """Build the projections that parse a record, each depending on the previous ones.

    The result is cached to avoid rebuilding the expressions for every file and batch.
    """
    column_types = table.columns
    raw_columns = {name: col(f"_text_{name}") for name in column_types}
    field_count_matches = size("_fields") == len(column_types)
    first_invalid_column = coalesce(
        *(
            when(isnotnull(raw_column) & isnull(name), name)
            for name, raw_column in raw_columns.items()
            if column_types[name] != TEXT
        ),
        lit(None).cast(TEXT),
    )
    reason = (
        when(isnull("_fields"), "quoting")
        .when(~field_count_matches, "field_count")
        .when(first_invalid_column.isNotNull(), "type")
    )
    error_columns = reason.alias("reason"), when(
        field_count_matches, first_invalid_column
    ).alias("column_name")
    return [
        [split_record(col("record_text")).alias("_fields")],
        [
            unquote(get("_fields", i)).alias(f"_text_{name}")
            for i, name in enumerate(column_types)
        ],
        [
            try_parse_as(raw_columns[name], data_type).alias(name)
            for name, data_type in column_types.items()
        ],
        [struct(*column_types, *error_columns).alias("_parsed")],
    ]


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reason").isNull()).drop(
        "record_text", "reason", "column_name"
    )


def malformed(parsed_df: DataFrame, table: Table) -> DataFrame:
    malformed_df = parsed_df.filter(col("reason").isNotNull()).drop(*table.columns)
    return malformed_df.withColumn("table_name", lit(table.name))
