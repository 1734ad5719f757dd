"""Read-optimized copies of warehouse tables: denormalized, partitioned and bucketed."""

from __future__ import annotations

import logging
import re
from collections import Counter
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tillworks.analytics.totals import join_customers, join_products
from tillworks.functions.dates import month_start
from tillworks.functions.text import customer_name
from tillworks.schema import Dataset
from tillworks.session import get_shuffle_partitions
from tillworks.sources import files

log = logging.getLogger(__name__)

# A bucket is hot (skewed) if its file count exceeds this multiple of the average.
HOT_BUCKET_FACTOR = 2
_BUCKET_ID_PATTERN = re.compile(r"_(\d+)\.c\d+\.[^/]*$")


def order_line_fact(shop: Dataset) -> DataFrame:
    """Denormalize order lines with their order, customer and product attributes for dashboards."""
    # Join customers to orders first, which saves one shuffle of the much larger order lines table.
    orders = join_customers(shop.orders, shop, customer_name(), "country")
    order_lines = shop.order_items.join(orders, "order_id")
    return join_products(order_lines, shop, "product_name", "category").select(
        "order_item_id",
        "order_id",
        "order_date",
        month_start("order_date").alias("order_month"),
        "status",
        "customer_id",
        "customer_name",
        "country",
        "product_id",
        "product_name",
        "category",
        "quantity",
        "subtotal",
    )


def write_partitioned(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Overwrite ``path`` with plain Parquet partitioned by ``partition_column``, and read it back.

    Rebalancing keeps the file count per partition low while spreading large ones over many tasks.
    """
    spark = df.sparkSession
    with files.replacing(spark, path) as staging_path:
        df.hint("rebalance", partition_column).write.partitionBy(
            partition_column
        ).parquet(staging_path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_bucketed(
    df: DataFrame,
    table_name: str,
    folder: str,
    key: str = "order_id",
    buckets: int | None = None,
) -> None:
    """Save ``df`` as the catalog table ``table_name``, bucketed and sorted by ``key``.

    Tables with the same bucket count join and aggregate on ``key`` without a shuffle, and a
    point lookup reads one bucket. A rerun points the table at new files under ``folder``.
    """
    catalog = df.sparkSession.catalog
    if (
        catalog.tableExists(table_name)
        and catalog.getTable(table_name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{table_name} is not an external table; replacing it would delete its data"
        )
    buckets = buckets or get_shuffle_partitions(df.sparkSession)
    # Rebalancing on the bucket id writes one file per bucket, or several for a hot bucket.
    (
        df.withColumn("_bucket", pmod(F.hash(key), lit(buckets)))
        .hint("rebalance", "_bucket")
        .drop("_bucket")
        .write.bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(
            table_name,
            "parquet",
            "overwrite",
            path=f"{folder}/{table_name}-{uuid4().hex}",
        )
    )


def read_bucketed(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a bucketed table, ignoring its bucketing if any bucket is hot.

    A bucketed scan assigns each bucket to a single task. For a hot bucket that costs more than
    the shuffle it avoids, so the files are instead read as plain Parquet, split by size.
    """
    df = spark.table(table_name)
    paths = df.inputFiles()
    files_per_bucket = Counter(
        _BUCKET_ID_PATTERN.search(path).group(1) for path in paths
    )
    if paths and max(files_per_bucket.values()) > HOT_BUCKET_FACTOR * len(paths) / len(
        files_per_bucket
    ):
        log.warning(
            "%s has a hot bucket, so it is read without its bucketing", table_name
        )
        return spark.read.schema(df.schema).parquet(*paths)
    return df
