"""Tests that warehouse jobs scale by increasing task count rather than task size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from tillworks.plans.reporting import export_reports
from tillworks.schema import Dataset


def test_reports_limit_rows_per_task(spark, configure, monkeypatch, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    monkeypatch.setattr("tillworks.session.ROWS_PER_TASK", 1000, raising=False)
    df = spark.range(60_000).select(xxhash64("id").alias("order_id"))
    max_partition_sizes = []

    def record_max_partition_size(shop: Dataset) -> DataFrame:
        partition_sizes = (
            shop.order_items.distinct().groupBy(spark_partition_id()).count()
        )
        max_partition_sizes.append(partition_sizes.agg(F.max("count")).first()[0])
        return spark.range(1)

    shop = Dataset.of(orders=df, order_items=df)
    export_reports(shop, str(tmp_path), {"sizes": record_max_partition_size})
    assert max_partition_sizes[0] < 2500
    assert (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )
