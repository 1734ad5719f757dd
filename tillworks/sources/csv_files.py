"""Read and write CSV files with headers in the strict ``tillworks.functions.csv_fields`` format.

Spark's CSV reader needs ``multiLine`` for line breaks inside quotes, and then reads each file
in a single task. This module reads files as splittable text instead. A line continues a record
if and only if an odd number of quotes precede it in its file, which can be counted per split.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    assert_true,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    format_string,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from tillworks.functions.csv_fields import INFERRED_TYPES, try_parse_as
from tillworks.operators.frames import union_all, write_with_metrics
from tillworks.schema import TABLES, TEXT, Dataset, Table
from tillworks.session import run_concurrently
from tillworks.sources import files
from tillworks.sources.csv_records import (
    file_name,
    malformed,
    parse_records,
    filter_well_formed,
)
from tillworks.sources.scratch import materialize, materialize_with_metrics

_WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class HeaderError(ValueError):
    """Raised when a CSV file does not begin with the expected column names, in order."""


def write_csv(rows: DataFrame, path: str, **metrics: Column) -> dict:
    """Export ``rows`` as a folder of CSV part files, replacing any earlier export at ``path``.

    Every part file has a header, and an empty export still has one part file. Sort order is
    preserved across part files, in file name order. Returns ``row_count`` and the aggregates in
    ``metrics``, observed during the write.
    """
    # Quote empty values in single-column output, or they become blank lines that readers skip.
    single_column_options = (
        {"emptyValue": '""', "nullValue": '""'} if len(rows.columns) == 1 else {}
    )
    options = _WRITE_OPTIONS | single_column_options
    with files.replacing(rows.sparkSession, path) as staging_path:
        return write_with_metrics(
            rows,
            lambda observed_df: observed_df.write.options(**options).csv(staging_path),
            row_count=count("*"),
            **metrics,
        )


def dataset_paths(folder: str) -> dict[str, str]:
    """Map each table name to its CSV path in ``folder``, such as ``customers.csv``."""
    return {name: f"{folder}/{file_name(table)}" for name, table in TABLES.items()}


def write_dataset(spark: SparkSession, dataset: Dataset, folder: str) -> dict[str, int]:
    """Export the five tables with their declared schemas and return their row counts."""
    paths = dataset_paths(folder)

    def export_table(table: Table) -> tuple[str, int]:
        metrics = write_csv(table.conform(dataset[table.name]), paths[table.name])
        return table.name, metrics["row_count"]

    return dict(run_concurrently(spark, export_table, TABLES.values()))


@dataclass(frozen=True)
class CsvFile:
    """A CSV file, or folder of part files, with the split metadata from an initial scan.

    For each row of ``splits``, ``carried`` counts the earlier lines that toggle the quote state,
    and ``total`` counts such lines in the whole file. In a ``plain`` split, every line except the
    header is a complete record. The file is ``irregular`` unless all splits are plain.
    """

    lines: DataFrame
    splits: DataFrame
    header_problem: str | None
    irregular: bool
    partly_plain: bool

    def records(self) -> DataFrame:
        """Return the ``record_text`` of every non-header record, without its LF or CRLF."""
        if self.header_problem:
            raise HeaderError(self.header_problem)
        return self._whole_records().select(
            _strip_trailing_cr(col("line")).alias("record_text")
        )

    def _whole_records(self) -> DataFrame:
        """Return one row per record, reassembling multiline records.

        Plain splits need no shuffle, unless the split metadata is too large to broadcast.
        """
        if not self.irregular:
            return self.lines.filter("NOT is_header")
        joined_df = self.lines.join(self.splits, ["file", "split"], "left")
        if not self.partly_plain:
            return _join_lines(joined_df)
        plain_df = joined_df.filter("plain AND NOT is_header").select("line")
        return plain_df.unionByName(_join_lines(joined_df.filter("plain IS NOT TRUE")))

    def rows(self, table: Table) -> DataFrame:
        """Parse the records into typed rows. A malformed record fails the job."""
        error_template = f"malformed {table.name} record (%s): %s"
        message = format_string(error_template, "reason", "record_text")
        assertion = assert_true(isnull("reason"), message)
        return (
            parse_records(self.records(), table)
            .filter(assertion.isNull())
            .select(*table.columns)
        )


def scan_csv_files(
    spark: SparkSession, headers: Mapping[str, Iterable[str]]
) -> list[CsvFile]:
    """Scan all paths in one pass. Each must exist and is checked against its expected header."""
    if missing_paths := [path for path in headers if not files.exists(spark, path)]:
        raise FileNotFoundError(f"there is no CSV file at {', '.join(missing_paths)}")
    line_dfs = run_concurrently(
        spark, lambda path: _read_lines(spark, path, headers[path]), headers
    )
    is_first_split = col("split") == 0
    is_header = col("is_header")
    file_window = Window.partitionBy("source", "file")
    toggle_count = col("own")
    splits_df = (
        union_all(
            lines_df.withColumn("source", lit(source_id))
            for source_id, lines_df in enumerate(line_dfs)
        )
        .groupBy("source", "file", "split")
        .agg(
            count_if("toggles").alias("own"),
            when(is_first_split & ~min_by(is_header, "position"), col("file")).alias(
                "headless"
            ),
            (count_if(is_header) == is_first_split.cast("int")).alias(
                "header_in_place"
            ),
        )
        .withColumn(
            "carried",
            F.sum(toggle_count).over(file_window.orderBy("split")) - toggle_count,
        )
        .withColumn("total", F.sum(toggle_count).over(file_window))
        .withColumn("plain", expr("own = 0 AND carried % 2 = 0 AND header_in_place"))
    )
    source_filters = [col("source") == source_id for source_id in range(len(line_dfs))]
    issues = struct("headless", ~col("plain"))
    worst_issues = array(
        [F.max(when(source_filter, issues)) for source_filter in source_filters]
    )
    partly_plain_sources = expr("collect_set(if(plain, source, NULL))")
    splits_df, metrics = materialize_with_metrics(
        splits_df, worst=worst_issues, partly_plain=partly_plain_sources
    )

    csv_files = []
    for source_id, (path, lines_df, source_filter) in enumerate(
        zip(headers, line_dfs, source_filters)
    ):
        bad_header_path, is_irregular = metrics["worst"][source_id] or (path, False)
        header_error = (
            bad_header_path
            and f"{bad_header_path} does not begin with {','.join(headers[path])}"
        )
        has_plain_splits = source_id in metrics["partly_plain"]
        csv_files.append(
            CsvFile(
                lines_df,
                splits_df.filter(source_filter),
                header_error,
                is_irregular,
                has_plain_splits,
            )
        )
    return csv_files


def scan_table_files(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, CsvFile]:
    """Scan the five tables' CSV files and return them keyed by table name."""
    headers = {paths[name]: table.columns for name, table in TABLES.items()}
    return dict(zip(TABLES, scan_csv_files(spark, headers), strict=True))


def read_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Read all five tables, failing fast on a missing file or an invalid header."""
    csv_files = scan_table_files(spark, dataset_paths(folder))
    return Dataset.of(
        **{name: csv_file.rows(TABLES[name]) for name, csv_file in csv_files.items()}
    )


def parse_dataset(spark: SparkSession, folder: str) -> tuple[Dataset, DataFrame]:
    """Parse the five files once into scratch tables; return well-formed and malformed records."""
    csv_files = scan_table_files(spark, dataset_paths(folder))

    def parse_table(name: str) -> DataFrame:
        malformed_text = when(isnotnull("reason"), col("record_text"))
        parsed_df = parse_records(csv_files[name].records(), TABLES[name])
        return materialize(parsed_df.withColumn("record_text", malformed_text))

    parsed_dfs = dict(
        zip(TABLES, run_concurrently(spark, parse_table, TABLES), strict=True)
    )
    malformed_df = union_all(
        malformed(parsed_dfs[name], table) for name, table in TABLES.items()
    )
    return Dataset(lambda name: filter_well_formed(parsed_dfs[name])), malformed_df


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV file or folder of part files as typed rows. A malformed record fails the job."""
    return scan_csv_files(spark, {path: table.columns})[0].rows(table)


def read_csv_without_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read like ``read_csv``, taking column names from a single-line header and inferring types.

    A column is read as integers, other numbers or dates if every value parses as that type, and
    otherwise as unchanged text. Spark's own inference would also treat " 1", "1f" or "NaN" as
    numbers.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no CSV file at {path}")
    header_row = spark.read.text(path, recursiveFileLookup=True).first()
    if not (header_row and header_row.value):
        raise HeaderError(f"{path} does not begin with a header")
    (names,) = csv.reader([header_row.value])
    raw_table = Table("CSV", {f"field_{i}": TEXT for i in range(len(names))})
    raw_df = materialize(scan_csv_files(spark, {path: names})[0].rows(raw_table))

    def build_type_checks(column: Column) -> Column:
        checks = [
            when(isnotnull(column), isnotnull(try_parse_as(column, t)))
            for t in INFERRED_TYPES
        ]
        return array([bool_and(check) for check in checks])

    columns = [raw_df[name] for name in raw_table.columns]
    data_types = [
        INFERRED_TYPES[type_matches.index(True)] if any(type_matches) else TEXT
        for type_matches in raw_df.agg(*map(build_type_checks, columns)).first()
    ]
    return raw_df.select(
        [column.cast(data_type) for column, data_type in zip(columns, data_types)]
    ).toDF(*names)


def _read_lines(spark: SparkSession, path: str, names: Iterable[str]) -> DataFrame:
    """Read each line with its location, a header flag and whether it ``toggles`` quote state."""
    name_patterns = (map(re.escape, (name, name.replace('"', '""'))) for name in names)
    header_pattern = ",".join(
        f'(?:{unquoted}|"{quoted}")' for unquoted, quoted in name_patterns
    )
    quote_count_sql = """octet_length(value) - octet_length(replace(value, '"'))"""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        expr("_metadata.file_path AS file"),
        expr("_metadata.file_block_start AS split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
        col("value").rlike(rf"\A{header_pattern}\r?\z").alias("is_header"),
        expr(f"({quote_count_sql}) % 2 = 1 AS toggles"),
    )


def _join_lines(placed: DataFrame) -> DataFrame:
    """Drop each file's first line and reassemble multiline records of any size."""
    toggles = col("toggles").cast("int")
    split_window = Window.partitionBy("file", "split").orderBy("position")
    running_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # The split metadata comes from an earlier scan, so fail if the split boundaries have changed.
    toggles_before_split = coalesce(
        "carried", raise_error("the CSV files changed while being read")
    )
    numbered_df = (
        placed.withColumn("line_no", row_number().over(split_window))
        .withColumn(
            "before",
            toggles_before_split + F.sum(toggles).over(running_window) - toggles,
        )
        .filter("split > 0 OR line_no > 1")
    )

    # An odd total means the file's last quote is unclosed. The lines after it are left unmerged to
    # avoid collecting them in one task, and the line with the quote is then treated as malformed.
    record_no = shiftright("before", 1)
    is_multiline = expr("toggles OR before % 2 = 1") & (
        record_no < shiftright("total", 1)
    )
    merged_df = (
        numbered_df.filter(is_multiline)
        .groupBy("file", record_no)
        .agg(
            sort_array(collect_list(struct("split", "line_no", "line"))).alias("pieces")
        )
        .select(array_join("pieces.line", "\n").alias("line"))
    )
    return numbered_df.filter(~is_multiline).select("line").unionByName(merged_df)


def _strip_trailing_cr(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
