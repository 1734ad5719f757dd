"""Versioned Parquet tables with atomic multi-table commits.

A job writes new Parquet files and then publishes a small JSON manifest that lists the paths of
every table. Readers load the manifest once, so they see all of a job's changes or none, and a
failed job leaves the previous version intact. Unchanged files are shared between versions.
Only one job writes at a time, and files are never modified or deleted.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillworks.operators.frames import create_literal_df, union_all
from tillworks.schema import TABLES, Dataset, Table, cast_to_schema
from tillworks.session import run_concurrently
from tillworks.sources import files
from tillworks.sources.clustering import clustered_writer
from tillworks.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)


@dataclass
class StoredTable:
    """A table's manifest entry.

    ``paths`` are folders or files: relative to the warehouse root, or URLs for external data.
    If ``month_of`` is set, the table is partitioned by the month of that date column.
    """

    schema: dict
    paths: list[str] = field(default_factory=list)
    month_of: str | None = None


class Snapshot:
    """A published version of the tables, with the job's commit metadata in ``notes``."""

    def __init__(self, spark: SparkSession, root: str, number: int):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.number = number
        manifest = (
            json.loads(files.read_text(spark, _manifest_path(root, number)))
            if number
            else {}
        )
        self.notes: dict = manifest.get("notes", {})
        self.oldest_kept: int = manifest.get("oldest_kept", 1)
        self.tables = {
            name: StoredTable(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def dataset(self) -> Dataset:
        return Dataset(self.read)

    def read(self, name: str) -> DataFrame:
        return self._scan(name, self.tables[name].paths)

    def read_files(self, name: str, uris: Collection[str]) -> DataFrame:
        """Read a subset of a table's files, given their URIs as reported by Spark."""
        return self._scan(name, [self._shorten(uri) for uri in uris])

    def has_files(self, name: str) -> bool:
        return bool(self.tables[name].paths)

    def files(self, *names: str) -> DataFrame:
        """Return the ``path`` and ``length`` of each file in the named tables."""
        paths = [
            self._resolve(path) for name in names for path in self.tables[name].paths
        ]
        return files.list_data_files(self.spark, paths)

    def _scan(self, name: str, paths: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(self.tables[name].schema)
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self._resolve, paths))

    def _resolve(self, path: str) -> str:
        return path if "://" in path else f"{self.root}/{path}"

    def _shorten(self, uri: str) -> str:
        return files.from_uri(uri).removeprefix(f"{self.root}/")


class Transaction(Snapshot):
    """An uncommitted version. It reads its own writes, which others see only after ``publish``."""

    def define(
        self, name: str, schema: StructType, month_of: str | None = None
    ) -> None:
        """Create an empty table ``name``, replacing any existing one."""
        self.tables[name] = StoredTable(schema.jsonValue(), month_of=month_of)

    def replace(
        self, name: str, df: DataFrame, month_of: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as written."""
        self.define(name, df.schema, month_of)
        return self.append(name, df)

    def replace_table(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a shop table with ``df``, conformed to the table's declared schema."""
        return self.replace(table.name, table.conform(df))

    def replace_tables(
        self, dataset: Dataset, names: Collection[str] = tuple(TABLES)
    ) -> None:
        run_concurrently(
            self.spark, lambda n: self.replace_table(TABLES[n], dataset[n]), names
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the new rows as written."""
        table = self.tables[name]
        folder = f"{name}/{uuid4().hex}"
        typed_df = cast_to_schema(df, StructType.fromJson(table.schema))
        if table.month_of:
            partitions = _write_by_month(
                typed_df, table.month_of, self._resolve(folder)
            )
            new_paths = [f"{folder}/{partition}" for partition in partitions]
        else:
            clustered_writer(name, typed_df).parquet(self._resolve(folder))
            new_paths = [folder]
        table.paths += new_paths
        return self._scan(name, new_paths)

    def take_out(self, name: str, uris: Collection[str]) -> DataFrame:
        """Remove the given files from a table's manifest entry and return their rows."""
        if uris:
            current_paths = set(map(self._shorten, self.read(name).inputFiles()))
            self.tables[name].paths = sorted(
                current_paths.difference(map(self._shorten, uris))
            )
        return self.read_files(name, uris)

    def retire_earlier_versions(self) -> None:
        """Expire all earlier versions on publish, so that they can no longer be opened."""
        self.oldest_kept = self.number + 1

    def publish(self, notes: Mapping[str, object] | None = None) -> Snapshot:
        """Commit all changes atomically. Fails if another job has published in the meantime."""
        manifest = {
            "notes": dict(notes or {}),
            "oldest_kept": self.oldest_kept,
            "tables": {name: asdict(table) for name, table in self.tables.items()},
        }
        number = self.number + 1
        staging_path = f"{self.root}/_staging/{uuid4().hex}.json"
        files.write_text(self.spark, staging_path, json.dumps(manifest))
        files.move(self.spark, staging_path, _manifest_path(self.root, number))
        log.info("published version %d of %s", number, self.root)
        return Snapshot(self.spark, self.root, number)


class Warehouse:
    """A collection of versioned tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space, deleted on application exit."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def versions(self) -> list[int]:
        """Return the retained version numbers."""
        latest = self.draft()
        return list(range(latest.oldest_kept, latest.number + 1))

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if nothing has been published.

        Version numbers are contiguous, so an exponential search avoids listing all manifests.
        """

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, _manifest_path(self.root, number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def version(self, number: int) -> Snapshot:
        """Return the snapshot at version ``number``."""
        if number not in self.versions():
            raise FileNotFoundError(
                f"the warehouse at {self.root} keeps no version {number}"
            )
        return Snapshot(self.spark, self.root, number)

    def current(self) -> Snapshot:
        """Return the latest snapshot. Raises if nothing has been published."""
        number = self.latest_number()
        if not number:
            raise FileNotFoundError(f"no warehouse has been published at {self.root}")
        return Snapshot(self.spark, self.root, number)

    def visible_tables(self) -> Dataset:
        """Return the five tables at the latest version, or empty tables if none is published."""
        if self.latest_number():
            return self.current().dataset()
        return Dataset(
            lambda name: create_literal_df(self.spark, [], TABLES[name].schema)
        )

    def draft(self) -> Transaction:
        """Begin a transaction on the latest version, or on an empty warehouse if there is none."""
        return Transaction(self.spark, self.root, self.latest_number())

    def revise(self) -> Transaction:
        """Begin a transaction on the latest version. Raises if nothing has been published."""
        return Transaction(self.spark, self.root, self.current().number)

    def copy_in(
        self, dataset: Dataset, names: Collection[str] = tuple(TABLES)
    ) -> Snapshot:
        """Copy and publish already validated tables without revalidating them."""
        draft = self.draft()
        draft.replace_tables(dataset, names)
        return draft.publish()

    def adopt(self, paths: Mapping[str, str]) -> Snapshot:
        """Publish validated Parquet tables in place. Their files are treated as read-only."""
        draft = self.draft()
        for name, path in paths.items():
            draft.define(name, TABLES[name].schema)
            draft.tables[name].paths.append(files.qualify_path(self.spark, path))
        return draft.publish()

    def unused_files(self, keep: int = 1) -> DataFrame:
        """Return the data files not referenced by any of the last ``keep`` versions.

        They are safe to delete as long as no job is writing or reading an older version.
        """
        snapshots = [self.version(number) for number in self.versions()[-keep:]] or [
            self.current()
        ]
        used_files = union_all(version.files(*version.tables) for version in snapshots)
        return files.list_data_files(self.spark, [self.root]).join(
            used_files, "path", "left_anti"
        )


def _manifest_path(root: str, number: int) -> str:
    return f"{root}/_versions/{number:010d}.json"


def _write_by_month(df: DataFrame, date_column: str, folder: str) -> list[str]:
    """Write ``df`` partitioned by month and return the partition folder names.

    Rebalancing keeps the file count per partition low while still splitting large months.
    """
    with_month_df = df.withColumn(
        "month", expr(f"left(cast(`{date_column}` as string), 7)")
    )
    with_month_df.hint("rebalance", "month").write.partitionBy("month").parquet(folder)
    names = files.list_names(df.sparkSession, folder)
    return [name for name in names if name.startswith("month=")]
