"""Export the standard reports and the results of user-supplied SQL as CSV."""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillworks.analytics.reports import Report, standard_report_batch
from tillworks.operators.frames import create_literal_df
from tillworks.schema import TABLES, Dataset
from tillworks.session import limit_task_size
from tillworks.sources.csv_files import write_csv
from tillworks.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# A report's control total is the sum of the first of these columns that it contains.
_MONEY_COLUMNS = ("total_revenue", "subtotal", "total_spent")
_COMMENT_PATTERN = r"--[^\n]*(?:\n|\Z)|/\*(?:[^*]|\*(?!/))*\*/"
_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
# Group 1 captures quoted text and comments so that semicolons inside them are preserved.
_TRAILING_SEMICOLON_PATTERN = re.compile(
    rf"({_QUOTED_PATTERN}|{_COMMENT_PATTERN})|;(?=(?:[\s;]|{_COMMENT_PATTERN})*\Z)",
    re.DOTALL,
)
RUN_RECORD = "run_record"


class Statement(NamedTuple):
    """A SQL query with its export name and a bind value for each ``?`` placeholder."""

    name: str
    text: str
    values: Sequence[object] = ()


class SqlRun(NamedTuple):
    """Run metrics and result ``rows`` for one exported query."""

    name: str
    row_count: int
    seconds: float
    rows: DataFrame


class ReportError(RuntimeError):
    """Raised when a named report or query fails."""


@contextmanager
def _wrap_report_errors(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise ReportError(f"{name} failed: {error}") from error


def export_reports(
    shop: Dataset,
    results_dir: str,
    reports: Mapping[str, Report] | None = None,
    line_count: int | None = None,
) -> DataFrame:
    """Export each report as sorted CSV under its name, then write and return a ``manifest``.

    Fails fast with an error naming the failed report. Earlier exports are kept, and no export is
    left partially written. Pass ``line_count`` to avoid counting order items for task sizing.
    """
    reports = standard_report_batch() if reports is None else reports
    runs = []
    with limit_task_size(shop.order_items, rows=line_count):
        for run_order, (name, build_report) in enumerate(reports.items(), start=1):
            start_time = time.monotonic()
            with _wrap_report_errors(f"report {name}"):
                row_count, money_total = _export(
                    build_report(shop), f"{results_dir}/{name}"
                )
            seconds = round(time.monotonic() - start_time, 3)
            log.info("exported %s: %d rows in %.1f s", name, row_count, seconds)
            runs.append((name, run_order, row_count, money_total, seconds))

    manifest = create_literal_df(
        shop.orders.sparkSession,
        runs,
        "report_name string, run_order int, row_count long,"
        " money_total decimal(38,2), seconds double",
    )
    write_csv(manifest.coalesce(1), f"{results_dir}/manifest")
    return manifest


def _export(report: DataFrame, path: str) -> tuple[int, Decimal]:
    """Write a report and return its row count and control total."""
    money_column = next(
        (name for name in _MONEY_COLUMNS if name in report.columns), lit(0)
    )
    metrics = write_csv(report, path, money=F.sum(money_column))
    return metrics["row_count"], Decimal(metrics["money"] or 0)


def run_sql(shop: Dataset, statement: str, params: Sequence[object] = ()) -> DataFrame:
    """Run a Spark SQL query on the five tables, binding ``params`` to its ``?`` placeholders.

    Spark binds the parameters, so they cannot inject SQL. The tables are exposed by name as CTEs
    scoped to the statement, and anything other than a query is rejected.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in TABLES)
    query = (
        _TRAILING_SEMICOLON_PATTERN.sub(r"\1", statement)
        .replace("{", "{{")
        .replace("}", "}}")
    )
    tables = {name: shop[name] for name in TABLES}
    return shop.orders.sparkSession.sql(
        f"WITH {ctes} ({query}\n)", list(params), **tables
    )


def export_sql(
    shop: Dataset,
    statements: Sequence[Statement],
    results_dir: str,
    keep_rows: bool = False,
) -> list[SqlRun]:
    """Run the queries in order, export each as CSV under its name, then write a ``run_record``.

    Fails fast with an error naming the failed query. Earlier exports are kept and recorded.
    With ``keep_rows``, results are also checkpointed so reading them does not rerun the query.
    """
    names = [RUN_RECORD, *(statement.name for statement in statements)]
    if len(set(names)) < len(names) or not all(
        re.fullmatch(r"[^\W_][\w .-]*", n) for n in names
    ):
        raise ValueError(
            f"query names must be plain, different and not {RUN_RECORD}: {names[1:]}"
        )
    runs: list[SqlRun] = []
    try:
        for name, query, params in statements:
            start_time = time.monotonic()
            with _wrap_report_errors(f"query {name}"):
                result_df = run_sql(shop, query, params)
                result_df = checkpoint(result_df) if keep_rows else result_df
                row_count = write_csv(result_df, f"{results_dir}/{name}")["row_count"]
            runs.append(
                SqlRun(
                    name, row_count, round(time.monotonic() - start_time, 3), result_df
                )
            )
            log.info("exported %s: %d rows in %.1f s", *runs[-1][:3])
    finally:
        run_record = create_literal_df(
            shop.orders.sparkSession,
            [
                (run.name, run_order, run.row_count, run.seconds)
                for run_order, run in enumerate(runs, 1)
            ],
            "query_name string, run_order int, row_count long, seconds double",
        )
        write_csv(run_record.coalesce(1), f"{results_dir}/{RUN_RECORD}")
    return runs
