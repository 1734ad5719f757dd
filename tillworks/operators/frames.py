"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. ``fill_missing`` fills missing columns with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as job metadata.

    Using Arrow embeds the rows in the query plan, so no Python worker is started.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_with_metrics(
    rows: DataFrame, write_fn: Callable[[DataFrame], object], **metrics: Column
) -> dict:
    """Write ``rows`` with ``write_fn`` and return the named metrics, computed in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    write_fn(rows.observe(observation, *metric_exprs))
    try:
        return observation.get
    except Py4JJavaError:
        # Spark reports no observed metrics when it prunes an empty input from the plan.
        return rows.agg(*metric_exprs).first().asDict()
