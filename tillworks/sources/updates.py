"""Key-based reads, upserts and deletes for warehouse tables.

Parquet files are immutable, so updates are copy-on-write: the changes are joined with the files
that contain their keys, and the result replaces those files. Ids increase over time, so for
recent keys Parquet statistics prune most of the table and few files are rewritten.

``keys`` is always a DataFrame of distinct keys that uses the table's column names. Matching is
null-safe. Calls that look up the same keys can share one ``KeyLookup`` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, struct, xxhash64

from tillworks.functions.logic import any_of
from tillworks.operators.frames import write_with_metrics
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import materialize, materialized
from tillworks.sources.warehouse import Transaction, Snapshot

SMALL_FILE_BYTES = 16 << 20
MERGED_FILE_BYTES = 64 << 20
GRID_CELLS, MAX_RANGES = 4096, 16

Transform = Callable[[DataFrame], DataFrame]
Ranges = list[tuple]


class KeyLookup:
    """A lookup of ``keys`` that can be reused across tables.

    For non-null ids, pass precomputed ``ranges`` from ``id_ranges`` to skip scanning the keys.
    """

    def __init__(self, keys: DataFrame, ranges: Ranges | None = None):
        self.keys, (name, dtype) = keys, keys.dtypes[0]
        ranges, self._has_nulls = (
            _key_ranges(keys) if ranges is None else (ranges, False)
        )
        self.is_empty = not (ranges or self._has_nulls)
        # Pushdown filter covering all keys. With several ranges, an outlier id adds only one page.
        bounds = (
            [lit(bound).cast(dtype) for bound in key_range] for key_range in ranges
        )
        self.span = any_of(
            [isnull(name), *(col(name).between(*pair) for pair in bounds)]
        )

    def among(self, df: DataFrame) -> DataFrame:
        return self._join(df.filter(self.span), "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_anti")

    def files(self, df: DataFrame) -> list[str]:
        matched_df = self.among(df.select("*", "_metadata.file_path")).select(
            "file_path"
        )
        return [row.file_path for row in matched_df.distinct().collect()]

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return lookup(
            df, self.keys, self.keys.columns, how, nulls_match=self._has_nulls
        )


Keys = DataFrame | KeyLookup


class LookupResult(NamedTuple):
    """Selected columns of the ``rows`` matched by a lookup, and the ``files`` containing them."""

    rows: DataFrame
    files: list[str]


def _as_key_lookup(keys: Keys) -> KeyLookup:
    return keys if isinstance(keys, KeyLookup) else KeyLookup(keys)


def _key_ranges(keys: DataFrame) -> tuple[Ranges, bool]:
    """Return ranges covering the first key column, and whether any key contains a null."""
    name, dtype = keys.dtypes[0]
    # Collect the bounds as strings to avoid time zone conversion in Python.
    has_nulls, min_key, max_key = keys.selectExpr(
        f"count({', '.join(keys.columns)}) < count(*)",
        f"string(min({name}))",
        f"string(max({name}))",
    ).first()
    if min_key is None:
        return [], has_nulls
    if dtype != "bigint":
        return [(min_key, max_key)], has_nulls
    return _id_ranges(keys, {name: (int(min_key), int(max_key))})[name], has_nulls


def id_ranges(rows: DataFrame, columns: Sequence[str]) -> dict[str, Ranges]:
    """Compute a few ranges covering the ids in each of ``columns``, using two passes in total."""
    bounds = rows.agg(*(struct(F.min(name), F.max(name)) for name in columns)).first()
    valid_bounds = {
        name: pair for name, pair in zip(columns, bounds) if pair[0] is not None
    }
    return {name: [] for name in columns} | (
        _id_ranges(rows, valid_bounds) if valid_bounds else {}
    )


def _id_ranges(
    rows: DataFrame, bounds: Mapping[str, tuple[int, int]]
) -> dict[str, Ranges]:
    """Cover each column's ids with at most ``MAX_RANGES`` ranges, split at the widest gaps."""
    stack_args = ", ".join(
        f"'{name}', {name} div {(max_id - min_id) // GRID_CELLS + 1}, {name}"
        for name, (min_id, max_id) in bounds.items()
    )
    ids = rows.selectExpr(
        f"stack({len(bounds)}, {stack_args}) AS (name, cell, id)"
    ).dropna()
    buckets = sorted(
        ids.groupBy("name", "cell").agg(F.min("id"), F.max("id")).collect()
    )

    def merge_buckets(name: str) -> Ranges:
        _, _, starts, ends = zip(*(bucket for bucket in buckets if bucket.name == name))
        indices_by_gap = sorted(
            range(1, len(starts)), key=lambda i: ends[i - 1] - starts[i]
        )
        splits = [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(starts)]
        return [(starts[start], ends[stop - 1]) for start, stop in pairwise(splits)]

    return {name: merge_buckets(name) for name in bounds}


def read_id_ranges(version: Snapshot, name: str, ids: Keys) -> DataFrame:
    """Read the rows whose id is null or falls within the ranges covering ``ids``."""
    table_df = version.read(name)
    return (
        table_df.filter(_as_key_lookup(ids).span)
        if version.has_files(name)
        else table_df
    )


def read_matching(
    version: Snapshot, name: str, keys: Keys, columns: Sequence[str | Column] = ()
) -> DataFrame:
    """Read the rows matching ``keys``. Only the key columns are read from files with no match.

    If ``columns`` is given, those columns are read along with the keys in a single pass.
    """
    table_df = version.read(name)
    key_lookup = _as_key_lookup(keys)
    if columns:
        table_df = table_df.select(*columns)
    elif len(table_df.inputFiles()) > 1:
        table_df = version.read_files(name, key_lookup.files(table_df))
    return key_lookup.among(table_df)


def lookup_rows(
    version: Snapshot, name: str, keys: Keys, columns: Sequence[str]
) -> LookupResult:
    """Materialize ``columns`` of the rows matching ``keys`` and collect their file paths."""
    if not version.has_files(name):
        return LookupResult(version.read(name).select(*columns), [])
    # Hash the path, which would otherwise dominate the size of each row the join sorts. A hash
    # collision can include an extra file but never omits one.
    results = []
    file_hash = xxhash64("_metadata.file_path").alias("_file")
    hashes = write_with_metrics(
        read_matching(version, name, keys, [*columns, file_hash]),
        lambda matched_df: results.append(materialize(matched_df.select(*columns))),
        files=collect_set("_file"),
    )["files"]
    files = version.files(name).filter(xxhash64("path").isin(*hashes))
    return LookupResult(results[0], [row.path for row in files.collect()])


def rewrite_matching_files(
    draft: Transaction, name: str, keys: DataFrame, transform: Transform
) -> None:
    """Rewrite the files containing any of ``keys``, applying ``transform`` to all their rows."""
    if draft.has_files(name):
        _rewrite_files(draft, name, KeyLookup(keys), transform)
    else:
        draft.append(name, transform(draft.read(name)))


def _rewrite_files(
    draft: Transaction,
    name: str,
    key_lookup: KeyLookup,
    transform: Transform,
    affected_files: list[str] | None = None,
) -> None:
    if key_lookup.is_empty:
        return
    if affected_files is None:
        affected_files = (
            key_lookup.files(draft.read(name)) if draft.has_files(name) else []
        )
    rows = transform(draft.take_out(name, affected_files))
    if len(affected_files) > 1:
        # Recluster by key so that the next update does not have to rewrite all the new files.
        rows = rows.repartitionByRange(*key_lookup.keys.columns, _salt_column(rows))
    draft.append(name, rows)


def replace_rows(draft: Transaction, name: str, keys: Keys, rows: DataFrame) -> None:
    """Delete the existing rows matching ``keys`` and insert ``rows``."""
    key_lookup = _as_key_lookup(keys)

    def replace_matches(existing_df: DataFrame) -> DataFrame:
        return key_lookup.others(existing_df).unionByName(
            rows.select(*existing_df.columns)
        )

    _rewrite_files(draft, name, key_lookup, replace_matches)


def upsert(
    draft: Transaction,
    name: str,
    rows: DataFrame,
    key_columns: Sequence[str],
    held: Column | None = None,
) -> None:
    """Insert ``rows``, replacing any existing rows with the same keys.

    ``held`` is an optional predicate for the rows whose key already exists in the table.
    If it is given, only those keys are looked up.
    """
    if held is None:
        replace_rows(draft, name, rows.select(*key_columns), rows)
        return
    with materialized(draft.spark, rows.filter(held).select(*key_columns)) as keys:
        key_lookup = KeyLookup(keys)
        if not key_lookup.is_empty:
            replace_rows(draft, name, key_lookup, rows)
        elif not rows.isEmpty():
            draft.append(name, rows)


def delete(
    draft: Transaction, name: str, keys: Keys, files: list[str] | None = None
) -> None:
    """Delete the rows matching ``keys``. Pass ``files`` from ``lookup_rows`` to skip a scan."""
    key_lookup = _as_key_lookup(keys)
    _rewrite_files(draft, name, key_lookup, key_lookup.others, files)


def insert_if_absent(
    draft: Transaction, name: str, rows: DataFrame, id_column: str
) -> DataFrame:
    """Insert and return the ``rows`` not already in the table. ``rows`` must be distinct."""
    existing_df = read_id_ranges(draft, name, rows.select(id_column))
    return draft.append(
        name, lookup(rows, existing_df, rows.columns, "left_anti", nulls_match=True)
    )


def sum_by(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Group by ``key_columns`` and sum all other columns, preserving their names."""
    measures = [name for name in df.columns if name not in key_columns]
    return df.groupBy(*key_columns).agg(*(F.sum(name).alias(name) for name in measures))


def add_to_counters(
    draft: Transaction,
    name: str,
    deltas: DataFrame,
    key_columns: Sequence[str],
    finalize: Transform = lambda totals: totals,
) -> None:
    """Add the non-key columns of ``deltas`` to the existing rows with the same keys.

    Missing rows start at zero. ``finalize`` may filter the new totals or derive columns from them.
    """

    def apply_deltas(existing_df: DataFrame) -> DataFrame:
        return finalize(
            sum_by(existing_df.select(*deltas.columns).unionByName(deltas), key_columns)
        )

    rewrite_matching_files(
        draft, name, deltas.select(*key_columns).distinct(), apply_deltas
    )


def compact(
    draft: Transaction, name: str, column: str, transform: Transform = lambda rows: rows
) -> None:
    """Compact small files, applying ``transform`` and range-partitioning by ``column``."""
    small_files = draft.files(name).filter(col("length") < SMALL_FILE_BYTES).collect()
    if len(small_files) > 1:
        rows = transform(draft.take_out(name, [file.path for file in small_files]))
        file_count = sum(file.length for file in small_files) // MERGED_FILE_BYTES + 1
        draft.append(
            name, rows.repartitionByRange(file_count, column, _salt_column(rows))
        )


def _salt_column(rows: DataFrame) -> Column:
    """Return a salt that lets range partitioning spread a hot key across several files."""
    return xxhash64(*rows.columns)
