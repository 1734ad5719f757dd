"""Append-only, merge-on-read keyed tables, so each micro-batch writes only its changed rows.

Each row records the version that added it, and the latest row per key is the current one. The
stream's periodic compaction drops superseded rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructField, StructType

from tillworks.sources.warehouse import Transaction, Snapshot

ADDED_IN, WITHDRAWN = "added_in", "withdrawn"


def build_journal_schema(df: DataFrame, *keys: str) -> StructType:
    """Build a journal schema for ``df``, marking ``keys`` in the field metadata for readers."""
    fields = [
        StructField(field.name, field.dataType, metadata={"key": field.name in keys})
        for field in df.schema
    ]
    return StructType(fields).add(WITHDRAWN, "boolean").add(ADDED_IN, "long")


def upsert(
    draft: Transaction, name: str, df: DataFrame, deletes_df: DataFrame | None = None
) -> None:
    """Upsert ``df`` and tombstone ``deletes_df``. A key may appear at most once per version."""
    df = df.withColumn(WITHDRAWN, lit(False))
    if deletes_df is not None:
        df = df.union(deletes_df.withColumn(WITHDRAWN, lit(True)).select(*df.columns))
    draft.append(name, df.withColumn(ADDED_IN, lit(draft.number + 1)))


def fold(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each key. Non-journal tables are returned unchanged."""
    keys = [field.name for field in entries.schema if field.metadata.get("key")]
    if not keys:
        return entries
    value_columns = [name for name in entries.columns if name not in keys]
    latest_df = entries.groupBy(*keys).agg(
        max_by(struct(*value_columns), ADDED_IN).alias("newest")
    )
    return latest_df.select(*keys, "newest.*").select(*entries.columns)


def read(version: Snapshot, name: str) -> DataFrame:
    """Read the current rows of any streaming sink table."""
    df = fold(version.read(name))
    if ADDED_IN not in df.columns:
        return df
    return df.filter(~col(WITHDRAWN)).drop(ADDED_IN, WITHDRAWN)
