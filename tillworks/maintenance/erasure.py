"""Process customer erasure (right to be forgotten) requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tillworks.analytics.totals import get_orders_with_totals
from tillworks.functions.money import TOTAL_TYPE, zero_if_null
from tillworks.operators.frames import union_all
from tillworks.quality.screening import MALFORMED_RECORDS
from tillworks.schema import TABLES, Dataset
from tillworks.session import limit_task_size, run_concurrently
from tillworks.sources import updates
from tillworks.sources.scratch import materialize, release
from tillworks.sources.warehouse import Transaction, Warehouse

ERASED_CUSTOMERS = "erased_customers"
_COUNT_COLUMNS = ("orders_removed", "lines_removed", "reviews_removed")
# The only columns of an erased row needed for the audit log and the auxiliary table lookups.
_AUDIT_COLUMNS = (
    "customer_id",
    "order_id",
    "review_id",
    "order_date",
    "quantity",
    "subtotal",
)


def erase_customers(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete each requested account along with its orders, order lines and reviews.

    Returns the audit log of all erasures so far: one row per customer id, with the earliest
    request date and deletion totals but no personal data. Repeated requests are idempotent.

    The same publish expires all earlier versions. Their files are not deleted here;
    ``Warehouse.unused_files`` lists them for a separate storage purge.
    """
    txn = warehouse.revise()
    with limit_task_size(txn.read("order_items")):
        erase_from(txn, requests)
    return txn.publish().read(ERASED_CUSTOMERS)


def erase_from(txn: Transaction, requests: DataFrame) -> None:
    """Apply erasure requests within an open transaction. See ``erase_customers``.

    Customers already in the audit log are erased again, in case an export has reintroduced them.
    Matching rows are also deleted from quarantine, history and other auxiliary tables.
    """
    audit_entries = requests.select("customer_id", "requested_on").dropna(
        subset="customer_id"
    )
    if ERASED_CUSTOMERS in txn.tables:
        audit_entries = union_all(
            [audit_entries, txn.read(ERASED_CUSTOMERS)], fill_missing=True
        )
    customer_ids = updates.KeyLookup(
        materialize(audit_entries.select("customer_id").distinct())
    )

    def get_tables_with_column(column: str) -> list[str]:
        table_names = txn.tables.keys() - {ERASED_CUSTOMERS}
        return sorted(name for name in table_names if column in txn.read(name).columns)

    def find_rows(table_name: str) -> updates.LookupResult:
        columns = [
            column
            for column in txn.read(table_name).columns
            if column in _AUDIT_COLUMNS
        ]
        return updates.lookup_rows(txn, table_name, delete_keys[table_name], columns)

    delete_keys = dict.fromkeys(get_tables_with_column("customer_id"), customer_ids)
    matches = dict(
        zip(
            delete_keys,
            run_concurrently(txn.spark, find_rows, delete_keys),
            strict=True,
        )
    )
    order_ids = materialize(matches["orders"].rows.select("order_id"))
    delete_keys["order_items"] = updates.KeyLookup(order_ids)
    matches["order_items"] = find_rows("order_items")
    rows_to_delete = {name: result.rows for name, result in matches.items()}
    txn.replace(ERASED_CUSTOMERS, _record(audit_entries, Dataset.of(**rows_to_delete)))

    run_concurrently(
        txn.spark,
        lambda name: updates.delete(txn, name, delete_keys[name], matches[name].files),
        delete_keys,
    )
    # An auxiliary table row may reference an erased order or review without referencing the customer.
    for key in ("order_id", "review_id"):
        if auxiliary_tables := [
            name for name in get_tables_with_column(key) if name not in TABLES
        ]:
            erased_ids = union_all(
                df.select(key) for df in rows_to_delete.values() if key in df.columns
            )
            key_lookup = updates.KeyLookup(materialize(erased_ids.dropna().distinct()))
            run_concurrently(
                txn.spark,
                partial(updates.delete, txn, keys=key_lookup),
                auxiliary_tables,
            )
            release(key_lookup.keys)
    # Malformed records cannot be attributed to a customer, so drop them all.
    txn.tables.pop(MALFORMED_RECORDS, None)
    txn.retire_earlier_versions()
    release(customer_ids.keys, order_ids, *rows_to_delete.values())


def _record(audit_entries: DataFrame, removed: Dataset) -> DataFrame:
    """Build the per-customer audit log from requests, earlier entries and the ``removed`` rows."""
    audit_dfs = [
        audit_entries,
        removed.customers.selectExpr("customer_id", "true AS account_removed"),
        get_orders_with_totals(removed, keep_empty=True).selectExpr(
            "customer_id",
            "1 AS orders_removed",
            "line_count AS lines_removed",
            "revenue AS revenue_removed",
        ),
        removed.reviews.selectExpr("customer_id", "1 AS reviews_removed"),
    ]
    return (
        union_all(audit_dfs, fill_missing=True)
        .groupBy("customer_id")
        .agg(
            F.min("requested_on").alias("requested_on"),
            (count_if("account_removed") > 0).alias("account_removed"),
            *(zero_if_null(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
            zero_if_null(F.sum("revenue_removed"))
            .cast(TOTAL_TYPE)
            .alias("revenue_removed"),
        )
    )
