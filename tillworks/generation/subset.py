"""Build a smaller copy of a warehouse for development."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillworks.analytics.totals import aggregate_reviews, get_orders_with_totals
from tillworks.functions.money import zero_if_null
from tillworks.generation.tables import DEFAULT_SEED
from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup
from tillworks.operators.ordered import number_rows
from tillworks.operators.sampling import sample_without_replacement
from tillworks.schema import Dataset
from tillworks.sources.warehouse import Snapshot, Warehouse


def copy_customer_subset(
    dataset: Dataset, target: Warehouse, one_in: int = 10, seed: int = DEFAULT_SEED
) -> Snapshot:
    """Publish a random sample of one in ``one_in`` customers, rounded up, and their related rows.

    The copy includes their orders, order items and reviews, plus the products those reference,
    so every foreign key that is valid in ``dataset`` is also valid in the copy.
    """
    if one_in < 1:
        raise ValueError(f"cannot keep one customer in {one_in}")
    sample_size = (dataset.customers.count() + one_in - 1) // one_in
    customer_ids = sample_without_replacement(
        dataset.customers, "customer_id", sample_size, seed
    )
    draft = target.draft()

    def copy_matching_rows(table_names: list[str], ids: DataFrame) -> None:
        subset = Dataset(
            lambda name: lookup(dataset[name], ids, ids.columns, "left_semi")
        )
        draft.replace_tables(subset, table_names)

    copy_matching_rows(["customers", "orders", "reviews"], customer_ids)
    copy_matching_rows(["order_items"], draft.read("orders").select("order_id"))
    product_ids = union_all(
        draft.read(name).select("product_id") for name in ("order_items", "reviews")
    )
    copy_matching_rows(["products"], product_ids.distinct())
    return draft.publish({"one_in": one_in, "seed": seed})


def customer_row_counts(dataset: Dataset) -> DataFrame:
    """Return order, order item and review counts per customer, with rows numbered in id order."""
    order_counts = (
        get_orders_with_totals(dataset, keep_empty=True)
        .groupBy("customer_id")
        .agg(count("*").alias("order_count"), F.sum("line_count").alias("line_count"))
    )
    count_cols = ("order_count", "line_count", "review_count")
    return (
        number_rows(
            dataset.customers.select("customer_id"), ["customer_id"], "sample_no"
        )
        .join(order_counts, "customer_id", "left")
        .join(aggregate_reviews(dataset.reviews, "customer_id"), "customer_id", "left")
        .select(
            "sample_no",
            "customer_id",
            *(zero_if_null(name).alias(name) for name in count_cols),
        )
    )
