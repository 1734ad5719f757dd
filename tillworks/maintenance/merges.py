"""Upsert an incremental export into stored tables by primary key, rewriting only affected files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tillworks.operators.frames import create_literal_df, union_all
from tillworks.operators.joins import lookup
from tillworks.quality import screening
from tillworks.quality.profile import table_row_counts
from tillworks.schema import (
    CUSTOMERS,
    DATE,
    LOAD_TIERS,
    PRODUCTS,
    TABLES,
    Dataset,
    Table,
)
from tillworks.session import limit_task_size, run_concurrently
from tillworks.sources import updates
from tillworks.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialized,
    release,
)
from tillworks.sources.warehouse import Transaction, Warehouse

CUSTOMER_HISTORY = "customer_history"
_MERGE_OUTCOMES = ("inserted", "updated", "unchanged", "rejected")


def compare_with_stored(
    incoming: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    """Add the ``stored`` row with the same key and an ``action``: inserted, updated or unchanged."""
    previous = stored.select(table.key, struct(*stored.columns).alias("stored"))
    is_unchanged = struct(*table.columns) == struct(
        *(f"stored.{name}" for name in table.columns)
    )
    return lookup(incoming, previous, [table.key], "left").withColumn(
        "action",
        when(col("stored").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated"),
    )


def is_change() -> Column:
    return col("action").isin("inserted", "updated")


def _ids(staged: DataFrame, table: Table) -> DataFrame:
    return staged.select(table.key).dropna().distinct()


def merge_export(
    warehouse: Warehouse, staged: Dataset, malformed_records: DataFrame | None = None
) -> DataFrame:
    """Validate a raw export and upsert it into all five tables.

    Rows that fail validation are quarantined and leave the stored row unchanged. The export's
    ``malformed_records`` (unparseable CSV), if given, are stored alongside the quarantine tables.
    Returns, per table, the number of distinct staged rows per merge outcome, and ``rows_after``.
    """
    txn = warehouse.revise()
    with limit_task_size(txn.read("order_items"), staged.order_items):
        outcome_counts = merge_into(txn, staged)
    if malformed_records is not None:
        txn.replace(screening.MALFORMED_RECORDS, malformed_records)
    row_counts = table_row_counts(txn.publish().dataset()).withColumnRenamed(
        "row_count", "rows_after"
    )
    return outcome_counts.join(row_counts, "table_name")


def merge_into(txn: Transaction, staged: Dataset) -> DataFrame:
    """Run the merge step of ``merge_export`` in a transaction that the caller publishes."""

    def merge(table: Table) -> DataFrame:
        return _merge_table(txn, table, table.conform(staged[table.name]))

    outcome_counts = []
    for tier in LOAD_TIERS:
        outcome_counts += run_concurrently(txn.spark, merge, tier)
    return union_all(outcome_counts)


def _merge_table(txn: Transaction, table: Table, staged: DataFrame) -> DataFrame:
    """Merge one table and count the outcomes. Its parent tables must already be merged in ``txn``."""
    key_ranges = updates.id_ranges(staged, [table.key, *table.parents])

    def build_key_lookup(target: Table) -> updates.KeyLookup:
        return updates.KeyLookup(_ids(staged, target), key_ranges[target.key])

    parents = Dataset(
        lambda name: updates.read_id_ranges(txn, name, build_key_lookup(TABLES[name]))
    )
    conflict_candidates = staged.dropna(subset=table.key).unionByName(
        txn.read(table.name)
    )
    validated = screening.screen(staged, table, parents, conflict_candidates)
    stored = updates.read_matching(txn, table.name, build_key_lookup(table))
    classified, outcome_counts = materialize_with_metrics(
        compare_with_stored(validated, stored, table)
        .withColumn(
            "action", when(screening.is_valid(), col("action")).otherwise("rejected")
        )
        .drop("stored"),
        **{outcome: count_if(col("action") == outcome) for outcome in _MERGE_OUTCOMES},
    )
    changed = classified.filter(is_change())
    is_update = col("action") == "updated"
    updates.upsert(txn, table.name, changed, [table.key], held=is_update)
    txn.replace(
        screening.quarantine_table_name(table),
        screening.get_quarantined_rows(classified, table),
    )
    release(classified)
    return create_literal_df(
        txn.spark,
        [(table.name, *(outcome_counts[outcome] for outcome in _MERGE_OUTCOMES))],
        ", ".join(
            ["table_name string", *(f"{outcome} long" for outcome in _MERGE_OUTCOMES)]
        ),
    )


def upsert_valid_rows(txn: Transaction, table: Table, staged: DataFrame) -> DataFrame:
    """Upsert the valid staged rows and return them with their previously stored values."""
    stored = updates.read_matching(txn, table.name, _ids(staged, table))
    compared = materialize(
        compare_with_stored(screening.get_valid_rows(staged, table), stored, table)
    )
    updates.upsert(txn, table.name, compared.filter(is_change()), [table.key])
    return compared


def upsert_products(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Upsert new products and price and stock changes into the catalog.

    Returns the merged catalog with each product's ``action`` and ``previous_price``. Products
    without a valid staged row get the action 'kept'.
    """
    txn = warehouse.revise()
    compared = upsert_valid_rows(txn, PRODUCTS, staged)
    is_unmatched = col("action").isNull()
    return (
        txn.publish()
        .read("products")
        .join(compared.select("product_id", "action", "stored"), "product_id", "left")
        .select(
            *PRODUCTS.columns,
            when(is_unmatched, "kept").otherwise(col("action")).alias("action"),
            when(is_unmatched, col("price"))
            .otherwise(col("stored.price"))
            .alias("previous_price"),
        )
    )


def init_customer_history(warehouse: Warehouse, customers: DataFrame) -> None:
    """Initialize the SCD Type 2 history with each customer at version 1 and a null ``valid_from``."""
    null_date = lit(None).cast(DATE)
    history = CUSTOMERS.conform(customers).withColumns(
        {"version": lit(1), "valid_from": null_date, "valid_to": null_date}
    )
    txn = warehouse.draft()
    txn.replace(CUSTOMER_HISTORY, history)
    txn.publish()


def merge_customer_history(
    warehouse: Warehouse, staged: DataFrame, load_date: date
) -> DataFrame:
    """Apply an SCD Type 2 merge of new and changed customers and return the full history."""
    txn = warehouse.revise()
    stored_versions = updates.read_matching(
        txn, CUSTOMER_HISTORY, _ids(staged, CUSTOMERS)
    )
    compared = compare_with_stored(
        screening.get_valid_rows(staged, CUSTOMERS),
        stored_versions.filter(isnull("valid_to")),
        CUSTOMERS,
    )
    expired_version = col("stored").withField("valid_to", lit(load_date))
    new_version = struct(
        *CUSTOMERS.columns,
        coalesce(col("stored.version") + 1, lit(1)).alias("version"),
        lit(load_date).alias("valid_from"),
        lit(None).cast(DATE).alias("valid_to"),
    )
    versions = inline(array_compact(array(expired_version, new_version)))
    with materialized(
        warehouse.spark, compared.filter(is_change()).select(versions)
    ) as changed:
        updates.upsert(txn, CUSTOMER_HISTORY, changed, ["customer_id", "version"])
    return txn.publish().read(CUSTOMER_HISTORY)
