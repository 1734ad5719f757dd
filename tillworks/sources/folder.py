"""Readers for a data folder, which has one ``<table>.parquet`` file or folder per table.

``shop_*`` are the five validated tables and ``stage_*`` are a later, unvalidated export.
``order_changes`` is the order CDC feed, ``csv_records`` holds the raw CSV deliveries, and
``erasure_requests`` lists the customers who requested data erasure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.schema import (
    CSV_RECORDS,
    ERASURE_REQUESTS,
    ORDER_CHANGES,
    TABLES,
    Dataset,
    Table,
)
from tillworks.sources.warehouse import Warehouse

SHOP_PREFIX = "shop_"
STAGE_PREFIX = "stage_"


def table_path(data_dir: str, table: Table, prefix: str = "") -> str:
    return f"{data_dir}/{prefix}{table.name}.parquet"


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet with the declared schema, which avoids a schema inference job."""
    return spark.read.schema(table.schema).parquet(path)


def read_table(
    spark: SparkSession, data_dir: str, table: Table, prefix: str = ""
) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, table, prefix), table)


def read_shop(spark: SparkSession, data_dir: str) -> Dataset:
    """Read a data folder's validated tables, or the current tables if it is a warehouse."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.latest_number():
        return warehouse.current().dataset()
    return Dataset(lambda name: read_table(spark, data_dir, TABLES[name], SHOP_PREFIX))


def read_stage(spark: SparkSession, data_dir: str) -> Dataset:
    return Dataset(lambda name: read_table(spark, data_dir, TABLES[name], STAGE_PREFIX))


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_CHANGES)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CSV_RECORDS)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ERASURE_REQUESTS)


def create_temp_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a temporary, zero-copy warehouse from the named validated tables (default: all)."""
    warehouse = Warehouse.temporary(spark)
    warehouse.adopt(
        {
            name: table_path(data_dir, TABLES[name], SHOP_PREFIX)
            for name in table_names or TABLES
        }
    )
    return warehouse
