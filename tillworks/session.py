"""SparkSession configuration and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings affect only performance, never results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 10
ROWS_PER_TASK = 1_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("tillworks")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``settings`` that the user has not already configured."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_task_size(
    *largest_dfs: DataFrame, rows: int | None = None
) -> AbstractContextManager[None]:
    """Temporarily raise the scan and shuffle partition counts to suit ``largest_dfs``.

    Spark sizes partitions by compressed bytes, so a task can get many millions of narrow rows to
    sort or aggregate. This targets about ``ROWS_PER_TASK`` rows per task. Unless the row count is
    passed as ``rows``, the DataFrames are counted, so they should already be materialized.
    """
    spark = largest_dfs[0].sparkSession
    if rows is None:
        rows = sum(df.count() for df in largest_dfs)
    num_partitions = rows // ROWS_PER_TASK + 1
    default_parallelism = spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.files.minPartitionNum": default_parallelism,
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": default_parallelism,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": get_shuffle_partitions(
            spark
        ),
    }
    return unless_set(
        spark,
        {
            key: str(num_partitions)
            for key in defaults
            if num_partitions > defaults[key]
        },
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on the items concurrently, so a small table does not leave the cluster idle.

    Results keep the order of ``items``. The threads inherit the caller's job group, so
    cancelling the group also cancels their jobs.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
