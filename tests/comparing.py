"""Helpers for comparing Spark and DuckDB results and inspecting query execution."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in df.collect()]


def collect_as_pandas(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def in_any_order(rows) -> list[tuple]:
    """Sort rows into a canonical order that is insensitive to floating-point noise."""

    def sort_key(row: tuple) -> list:
        exact_values = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return [
            repr(exact_values),
            [float(f"{value:.8g}") for value in row if isinstance(value, float)],
        ]

    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
        key=sort_key,
    )


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    normalize = list if ordered else in_any_order
    actual, expected = (
        normalize(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )
    assert len(actual) == len(expected), (len(actual), len(expected))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-13)
    return type(got) is type(wanted) and got == wanted


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        assert_same_rows(df, result.fetchall(), ordered)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_all_executed_plans(job: Callable[[], DataFrame]) -> str:
    """Like ``get_executed_plan``, but include the plans of the job's intermediate Parquet writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, *args) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args)

    with patch.object(DataFrameWriter, "parquet", explain_and_write):
        result_df = job()
    return "".join([*plans, get_executed_plan(result_df)])


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and return its file scan's output row count. The query must not shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
