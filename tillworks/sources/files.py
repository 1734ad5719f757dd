"""File utilities for any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as ``scheme://host/path``, without percent-encoding."""
    return from_uri(get_fs_and_path(spark, path)[1].toUri().toString())


def from_uri(uri: str) -> str:
    """Decode a percent-encoded URI, as reported by Spark, into the ``qualify_path`` format."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers match ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the ``path`` (as a URI) and ``length`` of every data file at or under ``paths``."""
    files_df = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    return files_df.select(col("_metadata.file_path").alias("path"), "length")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` already exists."""
    fs, source_path = get_fs_and_path(spark, source)
    _, target_path = get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def replacing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``target`` if the block succeeds.

    An interrupted job therefore leaves no partially written ``target``. Any previous content is
    moved to the ``_replaced`` folder next to ``target`` rather than deleted.
    """
    staging_path = _unique_sibling_path(spark, target, "_staging")
    yield staging_path
    if exists(spark, target):
        move(spark, target, _unique_sibling_path(spark, target, "_replaced"))
    move(spark, staging_path, target)


def _unique_sibling_path(spark: SparkSession, path: str, folder_name: str) -> str:
    _, hadoop_path = get_fs_and_path(spark, path)
    return f"{hadoop_path.getParent().toString()}/{folder_name}/{hadoop_path.getName()}-{uuid4().hex}"
