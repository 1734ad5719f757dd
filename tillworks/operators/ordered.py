"""Running totals, lag/lead values and percentiles over groups of any size.

A window function sorts a whole group in one task. To avoid that skew, these operators
range-partition the data into blocks of similar size and exchange only their boundary rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from tillworks.operators.joins import lookup
from tillworks.sources.scratch import materialize


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns, partitioned by ``keys`` and sorted ascending by the unique ``order_by``.

    Each mapping is keyed by output column name. ``totals`` are running sums of non-null values,
    including the current row; summing ones gives row numbers. ``previous`` and ``following``
    give the lag and lead of a column. With no keys, the whole DataFrame is one group.
    """
    totals, previous, following = totals or {}, previous or {}, following or {}
    block_window = Window.partitionBy("_block", *keys).orderBy(*order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Range bounds are sampled, so materialize the blocks before reading them twice.
    blocks = materialize(
        df.repartitionByRange(*keys, *order_by)
        .withColumn("_block", spark_partition_id())
        .withColumns(
            {name: F.sum(value).over(running_window) for name, value in totals.items()}
            | {
                name: lag(source).over(block_window)
                for name, source in previous.items()
            }
            | {
                name: lead(source).over(block_window)
                for name, source in following.items()
            }
        )
    )

    group_key = struct(lit(0), *keys)
    sort_key = struct(*keys, *order_by)
    value_columns = dict.fromkeys([*totals, *previous.values(), *following.values()])
    boundary_row = struct(
        sort_key.alias("_place"), group_key.alias("_group"), *value_columns
    )
    # There is one boundary row per shuffle partition, which bounds the broadcast size.
    joined = blocks.join(
        broadcast(_get_block_boundaries(blocks, boundary_row, list(totals))), "_block"
    )

    def get_adjacent_value(adjacent: str, name: str) -> Column:
        return when(col(f"{adjacent}._group") == group_key, col(adjacent)[name])

    columns = {
        name: coalesce(col(name) + get_adjacent_value("_before", name), name).cast(
            blocks.schema[name].dataType
        )
        for name in totals
    }
    for offset_columns, boundary, adjacent in (
        (previous, "_head", "_before"),
        (following, "_tail", "_after"),
    ):
        is_boundary = col(f"{boundary}._place") == sort_key
        for name, source in offset_columns.items():
            columns[name] = when(
                is_boundary, get_adjacent_value(adjacent, source)
            ).otherwise(col(name))
    return joined.withColumns(columns).drop(
        "_block", "_head", "_tail", "_before", "_after"
    )


def _get_block_boundaries(
    blocks: DataFrame, boundary_row: Column, totals: Sequence[str]
) -> DataFrame:
    """Return one row per block with its first and last rows and the rows adjacent to it."""
    boundaries = blocks.groupBy("_block").agg(
        F.min(boundary_row).alias("_head"), F.max(boundary_row).alias("_tail")
    )
    group_window = Window.partitionBy("_tail._group").orderBy("_block")
    tail = col("_tail")
    for name in totals:
        tail = tail.withField(name, F.sum(col("_tail")[name]).over(group_window))
    global_window = Window.orderBy("_block")
    return boundaries.withColumn("_tail", tail).withColumns(
        {
            "_before": lag("_tail").over(global_window),
            "_after": lead("_head").over(global_window),
        }
    )


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a global row number starting at 1, sorted ascending by the unique ``order_by``."""
    # This id holds the partition id in its upper bits and the row index in the lower 33.
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    blocks = with_ids.withColumn("_block", shiftright(output_col, 33))
    sizes = blocks.groupBy("_block").agg(
        count("*").alias("rows"), F.max(output_col).alias("last_id")
    )
    offset = F.sum("rows").over(Window.orderBy("_block")) - col("last_id")
    # There is one offset per shuffle partition, which bounds the window and broadcast sizes.
    with_offsets = blocks.join(
        broadcast(sizes.select("_block", offset.alias("_shift"))), "_block"
    )
    return with_offsets.select(
        *df.columns, (col(output_col) + col("_shift")).alias(output_col)
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's ``row_count`` and named percentiles, using the nearest-rank method.

    Percentile p is the value at position ceil(p n / 100), and percentile 0 is the minimum.
    Duplicate values are aggregated into counts before sorting.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
    cumulative = ordered_scan(
        counts, keys, [value_col], totals={"_through": col("_rows")}
    )
    sizes = cumulative.groupBy(*keys).agg(F.sum("_rows").alias("row_count"))

    def get_percentile(percent: int) -> Column:
        return F.min(
            when(col("_through") * 100 >= col("row_count") * percent, col(value_col))
        )

    return (
        lookup(cumulative, sizes, keys, nulls_match=True)
        .groupBy(*keys, "row_count")
        .agg(
            *(
                get_percentile(percent).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )
