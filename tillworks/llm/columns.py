"""Helpers for adding columns to a caller's DataFrame without name collisions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct, transform, xxhash64


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not already exist in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing any with the same name."""
    temp_col = unique_column_name(df, "result")
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct_col).withColumns(fields).drop(temp_col)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), lambda x: func(x))[0]


def document_key() -> Column:
    """Return a key that sorts by id and distinguishes documents with null or duplicate ids."""
    return struct(col("doc_id"), xxhash64("text").alias("content"))
