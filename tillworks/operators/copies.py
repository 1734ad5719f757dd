"""Duplicate row detection that avoids shuffling the majority of rows, whose ids are unique."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, isnotnull, isnull

from tillworks.operators.joins import lookup

# Maximum number of hot keys, and minimum row count to qualify. All other keys go through the join.
MAX_HOT_IDS = 100
MIN_HOT_ROWS = 1000


def find_duplicate_values(rows: DataFrame, *columns: str) -> DataFrame:
    """Return duplicate values of ``columns`` with their ``row_count``, ignoring any with a null."""
    counts = (
        rows.dropna(subset=columns).groupBy(*columns).agg(count("*").alias("row_count"))
    )
    return counts.filter("row_count > 1")


def split_by_key_uniqueness(
    rows: DataFrame, key: str, duplicate_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a unique ``key``, and the rest deduplicated with a ``copies`` count.

    ``duplicate_keys`` is the materialized result of ``find_duplicate_values`` for the key. Rows
    with a hot or null key bypass the join with it, so they are partially aggregated before any
    shuffle. Adaptive query execution (AQE) would not split their partitions: it detects skew by
    size in bytes, and duplicate rows compress to almost nothing.
    """
    hot_keys = duplicate_keys.filter(col("row_count") >= MIN_HOT_ROWS).orderBy(
        desc("row_count")
    )
    skips_join = isnull(key) | col(key).isin(
        [row[key] for row in hot_keys.take(MAX_HOT_IDS)]
    )
    joined_df = lookup(
        rows.filter(~skips_join), duplicate_keys.select(key, "row_count"), [key], "left"
    )
    unique_key_df = joined_df.filter(isnull("row_count")).drop("row_count")
    duplicate_key_df = joined_df.filter(isnotnull("row_count")).drop("row_count")
    candidates = rows.filter(skips_join).unionByName(duplicate_key_df)
    return unique_key_df, candidates.groupBy(*rows.columns).agg(
        count("*").alias("copies")
    )
