"""The command line: ``python -m tillworks <command>``. Every command prints a small summary."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillworks.catalog import QUERIES, describe_queries
from tillworks.generation.subset import copy_customer_subset
from tillworks.generation.tables import (
    DEFAULT_SEED,
    Sizes,
    generate_dataset,
    mask_customers,
)
from tillworks.maintenance.accounts import merge_accounts
from tillworks.maintenance.erasure import erase_customers
from tillworks.maintenance.merges import merge_export
from tillworks.maintenance.orders import apply_order_changes, cascade_order_deletes
from tillworks.operators.frames import create_literal_df
from tillworks.plans import loading
from tillworks.plans.deliveries import ingest_deliveries, report_on_latest_delivery
from tillworks.plans.end_to_end import STAGES, run_stages
from tillworks.plans.nightly import run_nightly_refresh
from tillworks.plans.reporting import ReportError, Statement, export_reports, export_sql
from tillworks.quality.profile import table_row_counts
from tillworks.quality.reconciliation import version_changes
from tillworks.quality.rules import integrity_rule_summary
from tillworks.schema import CSV_RECORDS, ERASURE_REQUESTS, ORDER_CHANGES, Dataset
from tillworks.session import build_session
from tillworks.sources.csv_files import (
    parse_dataset,
    read_csv_without_schema,
    write_csv,
    write_dataset,
)
from tillworks.sources.folder import read_parquet
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming import journal
from tillworks.streaming.jobs import STREAM_JOBS, create_stream_job

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50
# These errors are about the input, so they are reported without a stack trace.
_INPUT_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    ValueError,
    loading.LoadRefused,
    ReportError,
)


def generate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write an invented five-table data set as CSV."""
    dataset = generate_dataset(spark, Sizes.for_customers(args.customers), args.seed)
    return _build_row_counts_df(spark, write_dataset(spark, dataset, args.csv_dir))


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a CSV data set against the 27 integrity rules, without loading it."""
    summary = integrity_rule_summary(_parse_export(spark, args.csv_dir)[0])
    return summary.orderBy("passed", "table_name", "column_name", "rule_kind")


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the warehouse's tables by a CSV data set, all or nothing."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.quarantine:
        loaded = loading.load_with_quarantine(
            warehouse, *_parse_export(spark, args.csv_dir)
        )
        return loading.quarantine_summary(loaded).orderBy("table_name", "outcome")
    result = loading.load_csv_folder(warehouse, args.csv_dir).require_published()
    return _build_row_counts_df(spark, result.offered_rows)


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the five standard reports as CSV."""
    return export_reports(
        Warehouse(spark, args.warehouse).current().dataset(), args.results_dir
    )


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Generate, ingest and report in one working folder."""
    sizes = Sizes.for_customers(args.customers)
    return run_stages(spark, args.work_dir, sizes, args.seed, args.stage or STAGES)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query over the warehouse's tables, export its result and show the first rows."""
    shop = Warehouse(spark, args.warehouse).current().dataset()
    statement = Statement(args.name, args.statement, args.values)
    return export_sql(shop, [statement], args.results_dir, keep_rows=True)[0].rows


def read(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read any CSV file with a header, with types that fit its values, and store it as Parquet."""
    rows = read_csv_without_schema(spark, args.csv_file)
    rows.write.parquet(args.parquet_dir)
    return create_literal_df(spark, rows.dtypes, "column_name string, data_type string")


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a warehouse or on a folder of Parquet tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.csv:
        return _build_row_counts_df(
            spark, {args.name: write_csv(result, args.csv)["row_count"]}
        )
    return result


def deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the deliveries in a Parquet table of raw CSV records, each all or nothing."""
    records = read_parquet(spark, args.records, CSV_RECORDS)
    warehouse = Warehouse(spark, args.warehouse)
    if not args.report_to:
        return ingest_deliveries(records, warehouse)
    day = report_on_latest_delivery(records, warehouse, args.report_to)
    if day is None:
        raise loading.LoadRefused(
            f"no delivery is fit; see {args.report_to}/refused_deliveries"
        )
    return create_literal_df(spark, [(day,)], "reported_delivery date")


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a later CSV export into the warehouse, and quarantine what would break a rule."""
    return merge_export(
        Warehouse(spark, args.warehouse), *_parse_export(spark, args.csv_dir)
    )


def feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a Parquet table of order changes. Deleted orders take their lines along."""
    changes = read_parquet(spark, args.changes, ORDER_CHANGES)
    warehouse = Warehouse(spark, args.warehouse)
    cascade_order_deletes(warehouse, changes)
    return table_row_counts(apply_order_changes(warehouse, changes).dataset())


def erase(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove the customers in a Parquet table of erasure requests, and retire older versions."""
    requests = read_parquet(spark, args.requests, ERASURE_REQUESTS)
    return erase_customers(Warehouse(spark, args.warehouse), requests)


def unite(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fold each person's duplicate accounts into one, with their orders and reviews."""
    return table_row_counts(merge_accounts(Warehouse(spark, args.warehouse)).dataset())


def nightly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a CSV export, drop deleted orders, honour erasure requests and export the reports."""
    export, _ = _parse_export(spark, args.csv_dir)
    changes = read_parquet(spark, args.changes, ORDER_CHANGES)
    requests = read_parquet(spark, args.requests, ERASURE_REQUESTS)
    warehouse = Warehouse(spark, args.warehouse)
    return run_nightly_refresh(warehouse, export, changes, requests, args.results_dir)


def diff(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count what has changed in the warehouse since an earlier version."""
    warehouse = Warehouse(spark, args.warehouse)
    current = warehouse.current()
    changes = version_changes(
        warehouse.version(args.since or current.number - 1), current
    )
    return changes.orderBy("table_name", "change", "column_name")


def unused(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a list of the files that only older versions or refused loads use."""
    listing = Warehouse(spark, args.warehouse).unused_files(args.keep)
    return _build_row_counts_df(
        spark, {"unused_files": write_csv(listing, args.csv_dir)["row_count"]}
    )


def subset(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy a random share of the customers, with all their rows, to another warehouse."""
    shop = Warehouse(spark, args.warehouse).current().dataset()
    if args.mask:
        shop = shop.replacing(customers=mask_customers(shop.customers, args.seed))
    copy = copy_customer_subset(
        shop, Warehouse(spark, args.target), args.one_in, args.seed
    )
    return table_row_counts(copy.dataset())


def follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume a streaming job, which keeps its tables in a warehouse of its own."""
    warehouse = Warehouse(spark, args.warehouse)
    job = create_stream_job(spark, args.name, args.inputs)
    job.start(warehouse, args.every).awaitTermination()
    version = warehouse.current()
    return _build_row_counts_df(
        spark, {name: journal.read(version, name).count() for name in job.tables}
    )


def _parse_export(spark: SparkSession, folder: str) -> tuple[Dataset, DataFrame]:
    """A CSV export's readable rows and its other records, with a warning about those."""
    dataset, unreadable = parse_dataset(spark, folder)
    for table, reason, count in (
        unreadable.groupBy("table_name", "reason").count().collect()
    ):
        log.warning("%s: %d malformed records (%s) are left out", table, count, reason)
    return dataset, unreadable


def _build_row_counts_df(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return create_literal_df(spark, counts.items(), "name string, row_count long")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("tillworks", description="Shop data jobs on Spark.")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        job: Callable[[SparkSession, Namespace], DataFrame], *operands: str
    ) -> ArgumentParser:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for operand in operands:
            command.add_argument(operand)
        return command

    generating = add(generate, "csv_dir")
    add(check, "csv_dir")
    add(ingest, "csv_dir", "warehouse").add_argument(
        "--quarantine",
        action="store_true",
        help="set rows that break a rule aside, load the rest",
    )
    add(report, "warehouse", "results_dir")
    running = add(run, "work_dir")
    running.add_argument(
        "--stage", action="append", choices=STAGES, help="run only this stage"
    )
    add(sql, "warehouse", "results_dir", "name", "statement").add_argument(
        "values", nargs="*", help="one value for each ? in the statement"
    )

    querying = add(query)
    querying.epilog, querying.formatter_class = (
        describe_queries(),
        RawDescriptionHelpFormatter,
    )
    querying.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those below"
    )
    querying.add_argument("data_dir")
    querying.add_argument("--csv", help="export all rows to this folder")

    add(deliveries, "records", "warehouse").add_argument(
        "--report-to",
        help="load only the newest fit delivery, and export its reports here",
    )
    add(merge, "csv_dir", "warehouse")
    add(feed, "changes", "warehouse")
    add(erase, "requests", "warehouse")
    add(unite, "warehouse")
    add(nightly, "csv_dir", "changes", "requests", "warehouse", "results_dir")
    add(read, "csv_file", "parquet_dir")
    add(diff, "warehouse").add_argument(
        "--since", type=int, help="default: the version before"
    )
    add(unused, "warehouse", "csv_dir").add_argument(
        "--keep",
        type=int,
        default=1,
        help="the number of latest versions that must stay readable",
    )
    sampling = add(subset, "warehouse", "target")
    sampling.add_argument(
        "--one-in", type=int, default=10, help="keep one customer in this many"
    )
    sampling.add_argument(
        "--mask", action="store_true", help="invent names and contact details"
    )

    following = add(follow)
    following.add_argument("name", choices=STREAM_JOBS)
    following.add_argument("warehouse")
    following.add_argument(
        "inputs", nargs="+", help="a Parquet folder for each table it reads"
    )
    following.add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )

    for command in (generating, running):
        command.add_argument(
            "--customers", type=int, default=1000, help="sizes all five tables"
        )
    for command in (generating, running, sampling):
        command.add_argument("--seed", type=int, default=DEFAULT_SEED)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    try:
        args.job(build_session(), args).show(MAX_DISPLAY_ROWS, truncate=False)
    except _INPUT_ERRORS as error:
        print(f"tillworks: {error}", file=sys.stderr)
        return 1
    return 0
