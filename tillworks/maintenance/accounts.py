"""Merge duplicate customer accounts so that reports count each person once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least

from tillworks.analytics.totals import get_orders_with_totals
from tillworks.functions.money import zero_if_null
from tillworks.mining.accounts import duplicate_customer_accounts
from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup
from tillworks.session import run_concurrently
from tillworks.sources import updates
from tillworks.sources.scratch import materialized
from tillworks.sources.warehouse import Snapshot, Warehouse

MERGED_ACCOUNTS = "merged_accounts"


def merge_accounts(warehouse: Warehouse) -> Snapshot:
    """Keep each person's account with the lowest id, and reassign their orders and reviews to it.

    The surviving account gets the person's earliest registration date. The other accounts move to
    ``merged_accounts`` with all their columns and a ``survivor_id``. The merge is idempotent.
    """
    txn = warehouse.revise()
    duplicates = duplicate_customer_accounts(txn.dataset()).filter(
        "customer_id != person_id"
    )
    survivors = duplicates.selectExpr("customer_id", "person_id AS survivor_id")
    with materialized(txn.spark, survivors) as id_mapping:
        duplicate_ids = id_mapping.select("customer_id")

        def update_foreign_key(table_name: str, column: str) -> None:
            def remap_ids(df: DataFrame) -> DataFrame:
                joined = lookup(df, id_mapping.toDF(column, "target"), [column], "left")
                return joined.withColumn(column, coalesce("target", column)).drop(
                    "target"
                )

            updates.rewrite_matching_files(
                txn, table_name, duplicate_ids.toDF(column), remap_ids
            )

        removed_accounts = updates.read_matching(txn, "customers", duplicate_ids).join(
            id_mapping, "customer_id"
        )
        if MERGED_ACCOUNTS not in txn.tables:
            txn.define(MERGED_ACCOUNTS, removed_accounts.schema)
        foreign_keys = {
            "orders": "customer_id",
            "reviews": "customer_id",
            MERGED_ACCOUNTS: "survivor_id",
        }
        run_concurrently(
            txn.spark,
            lambda foreign_key: update_foreign_key(*foreign_key),
            foreign_keys.items(),
        )
        earliest_dates = (
            txn.append(MERGED_ACCOUNTS, removed_accounts)
            .groupBy(col("survivor_id").alias("customer_id"))
            .agg(F.min("registration_date").alias("earliest"))
        )

        def merge(customers: DataFrame) -> DataFrame:
            return (
                customers.join(duplicate_ids, "customer_id", "left_anti")
                .join(earliest_dates, "customer_id", "left")
                .withColumn("registration_date", least("registration_date", "earliest"))
                .drop("earliest")
            )

        updates.rewrite_matching_files(
            txn,
            "customers",
            duplicate_ids.union(earliest_dates.select("customer_id")),
            merge,
        )
    return txn.publish()


def summarize_merged_accounts(snapshot: Snapshot) -> DataFrame:
    """Return each customer's account, order and review counts and total spend after merging."""
    shop = snapshot.dataset()
    metric_dfs = [
        snapshot.read(MERGED_ACCOUNTS).selectExpr(
            "survivor_id AS customer_id", "1 AS merged"
        ),
        get_orders_with_totals(shop, keep_empty=True).selectExpr(
            "customer_id", "1 AS ordered", "revenue"
        ),
        shop.reviews.selectExpr("customer_id", "1 AS reviewed"),
    ]
    totals = updates.sum_by(union_all(metric_dfs, fill_missing=True), ["customer_id"])
    return shop.customers.join(totals, "customer_id", "left").select(
        "customer_id",
        "email",
        "registration_date",
        (zero_if_null("merged") + 1).alias("account_count"),
        zero_if_null("ordered").alias("order_count"),
        zero_if_null("reviewed").alias("review_count"),
        zero_if_null("revenue").alias("total_spent"),
    )
