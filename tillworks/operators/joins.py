"""Joins that tolerate key skew on the left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, isnotnull, last, struct, when


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table that has few rows per join key, usually one.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise, adaptive query execution (AQE)
    splits each skewed partition of ``df`` and replicates the matching lookup rows. AQE skips this
    optimization when the join shares a shuffle with an upstream or downstream aggregation on the
    same keys, which is the usual case here. Joining on expressions instead of the bare key columns
    gives the join its own shuffles, so skewed partitions can still be split.
    """

    def keys_equal(left: Column, right: Column) -> Column:
        if nulls_match:
            return left.eqNullSafe(right)
        return when(isnotnull(left), left) == when(isnotnull(right), right)

    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [keys_equal(col(key), col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def as_of_join(
    events: DataFrame, history: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Join each event to the latest ``history`` row for its key on or before the event date.

    The joined columns are null if there is no match. ``history`` must have one row per key and
    date, and null dates sort first. The window sorts only the distinct dates per key, so its
    partition size is bounded by the date range regardless of the number of events.
    """
    value_cols = [name for name in history.columns if name not in (*keys, date_col)]
    versions = history.select(*keys, date_col, struct(*value_cols).alias("_value"))
    timeline = versions.unionByName(
        events.select(*keys, date_col).distinct(), allowMissingColumns=True
    )
    is_event = col("_value").isNull()
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_values = (
        timeline.withColumn("_answer", last("_value", ignorenulls=True).over(window))
        .filter(is_event)
        .select(*keys, date_col, "_answer.*")
    )
    return lookup(events, as_of_values, [*keys, date_col], "left", nulls_match=True)
