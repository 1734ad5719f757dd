"""Working files in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from tillworks.operators.frames import write_with_metrics
from tillworks.session import unless_set
from tillworks.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors. It is deleted on application exit."""
    folder = f"{_shared_root(spark)}/tillworks-{label}-{uuid4().hex}"
    fs, path = files.get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a shared Parquet table and return a DataFrame that reads from it.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    the actual data size, so later broadcast decisions do not rely on estimates.
    The table is read with ``spark``, which defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    # Intermediate tables are mostly ids, which do not benefit from dictionary encoding.
    rows.write.mode("append").option("parquet.enable.dictionary", False).parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _folders[materialized_df] = folder
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return the named aggregates, computed in the same pass."""
    results = []
    metric_values = write_with_metrics(
        rows, lambda df: results.append(materialize(df)), **metrics
    )
    return results[0], metric_values


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that are no longer needed.

    Other DataFrames are ignored, including those derived from a materialized result.
    """
    for df in dfs:
        if folder := _folders.pop(df, None):
            fs, path = files.get_fs_and_path(df.sparkSession, folder)
            fs.cancelDeleteOnExit(path)
            fs.delete(path, True)


def materialize_and_release(rows: DataFrame, *upstream_dfs: DataFrame) -> DataFrame:
    """Materialize ``rows``, then release the ``upstream_dfs`` they were derived from."""
    materialized_df = materialize(rows)
    release(*upstream_dfs)
    return materialized_df


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and release the result on exit. Intended for long-running jobs."""
    materialized_df = materialize(rows, spark)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each query's shuffle files are deleted as soon as it finishes."""
    return unless_set(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Take a reliable checkpoint of ``rows``. Unlike ``materialize``, this preserves row order."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(create_scratch_folder(rows.sparkSession, "checkpoints"))
    return rows.checkpoint()


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )
