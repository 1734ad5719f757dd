"""A first look at unchecked data: column statistics, and the types that CSV text fits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    explode,
    get,
    length,
    lit,
    posexplode,
    size,
    when,
)

from tillworks.functions.csv_fields import try_parse_as, split_record, unquote
from tillworks.functions.money import zero_if_null, sum_where
from tillworks.operators.frames import create_literal_df, union_all
from tillworks.schema import DATE, ID, INT, MONEY, TABLES, TEXT, Dataset, Table
from tillworks.sources.csv_records import (
    file_name,
    malformed,
    parse_records,
    filter_table_records,
)

_TYPE_NAMES = {
    ID: "integer",
    INT: "integer",
    MONEY: "money",
    DATE: "date",
    TEXT: "text",
}
_INFERENCE_ORDER = (ID, MONEY, DATE)


def _declared_columns(like: DataFrame) -> DataFrame:
    """One row for each of the 37 declared columns."""
    rows = [
        (table_no, place, table.name, name, _TYPE_NAMES[kind])
        for table_no, table in enumerate(TABLES.values())
        for place, (name, kind) in enumerate(table.columns.items())
    ]
    schema = "table_no int, place int, table_name string, column_name string, declared_type string"
    return create_literal_df(like.sparkSession, rows, schema)


def table_profile(dataset: Dataset) -> DataFrame:
    """Per column: its nulls, its distinct values, its most frequent and its longest value.

    Every table is scanned once, and all columns share one shuffle of pre-counted values.
    """

    def cells(table_no: int, table: Table) -> DataFrame:
        values = array([col(name).cast(TEXT) for name in table.columns])
        return dataset[table.name].select(
            lit(table_no).alias("table_no"), posexplode(values).alias("place", "value")
        )

    filled = col("value").isNotNull()
    rows = col("rows")
    statistics = (
        union_all(
            cells(table_no, table) for table_no, table in enumerate(TABLES.values())
        )
        .groupBy("table_no", "place", "value")
        .agg(count("*").alias("rows"))
        .groupBy("table_no", "place")
        .agg(
            F.sum(rows).alias("row_count"),
            sum_where(~filled, rows).alias("null_count"),
            count("value").alias("distinct_count"),
            F.max(when(filled, rows)).alias("top_value_rows"),
            F.max(length("value")).alias("max_length"),
        )
    )
    counts = ("row_count", "null_count", "distinct_count", "top_value_rows")
    return (
        _declared_columns(statistics)
        .join(statistics, ["table_no", "place"], "left")
        .select(
            "table_name",
            "column_name",
            *(zero_if_null(name).alias(name) for name in counts),
            when(col("declared_type") == "text", col("max_length")).alias("max_length"),
        )
    )


def csv_schema_inference(records: DataFrame) -> DataFrame:
    """Per delivery and column, the narrowest type that all values fit, beside the declared one.

    Records with broken quotes or the wrong number of fields say nothing about a column.
    """
    names = [file_name(table) for table in TABLES.values()]
    widths = [len(table.columns) for table in TABLES.values()]
    table_no = array_position(lit(names), col("file_name")).cast("int") - 1
    values = (
        records.filter(col("file_name").isin(names) & (col("record_text") != ""))
        .select(
            "delivered_on",
            table_no.alias("table_no"),
            explode(array(split_record(col("record_text")))).alias("fields"),
        )
        .filter(size("fields") == get(lit(widths), "table_no"))
        .select(
            "delivered_on", "table_no", posexplode("fields").alias("place", "field")
        )
        .withColumn("text", unquote(col("field")))
    )
    filled = count("text")
    inferred = when(filled == 0, "empty")
    for kind in _INFERENCE_ORDER:
        inferred = inferred.when(
            count(try_parse_as(col("text"), kind)) == filled, _TYPE_NAMES[kind]
        )
    return (
        values.groupBy("delivered_on", "table_no", "place")
        .agg(
            filled.alias("filled_fields"),
            inferred.otherwise("text").alias("inferred_type"),
        )
        .join(broadcast(_declared_columns(records)), ["table_no", "place"])
        .select(
            "delivered_on",
            "table_name",
            "column_name",
            "filled_fields",
            "inferred_type",
            "declared_type",
        )
    )


def malformed_records(records: DataFrame) -> DataFrame:
    """The delivered records that their table's schema cannot read, each with the reason."""
    return union_all(
        malformed(parse_records(filter_table_records(records, table), table), table)
        for table in TABLES.values()
    ).select(
        "record_id",
        "delivered_on",
        "table_name",
        "reason",
        "column_name",
        "record_text",
    )


def table_row_counts(dataset: Dataset) -> DataFrame:
    """The number of rows in each of the five tables."""
    return union_all(
        dataset[name].agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name in TABLES
    )


def foreign_key_usage(dataset: Dataset) -> DataFrame:
    """For each value of each foreign key, the number of its rows and their range of ids."""

    def uses(name: str) -> DataFrame:
        table = TABLES[name]
        ids = [lit(name).alias("table_name"), col(table.key).alias("row_id")]
        return dataset[name].unpivot(
            ids, list(table.parents), "column_name", "key_value"
        )

    return (
        union_all(uses(name) for name, table in TABLES.items() if table.parents)
        .groupBy("table_name", "column_name", "key_value")
        .agg(
            count("*").alias("row_count"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )
