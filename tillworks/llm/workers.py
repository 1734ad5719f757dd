"""Python worker utilities: ship this package to the workers and release their unused memory."""

from __future__ import annotations

from contextlib import closing
from io import BytesIO
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillworks.sources import files
from tillworks.sources.scratch import create_scratch_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source once per SparkContext, unless it was imported from an archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    fs, zip_path = files.get_fs_and_path(
        spark, f"{create_scratch_folder(spark, 'code')}/{package_dir.name}.zip"
    )
    with closing(fs.create(zip_path, False)) as stream:
        stream.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.toUri().toString())
    _shipped_contexts.add(spark.sparkContext)


def release_memory() -> None:
    """Return unused memory to the OS. Reused workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
