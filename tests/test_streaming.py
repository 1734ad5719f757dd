"""Tests that streaming output is independent of input order, batch boundaries and restarts."""

from __future__ import annotations

import shutil
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import records, write_parquet
from tests.comparing import assert_matches_sql
from tillworks import Warehouse
from tillworks.schema import ORDER_CHANGES
from tillworks.sources.warehouse import Transaction
from tillworks.streaming import duckdb_sql, journal, order_feed, queries, runner
from tillworks.streaming.jobs import create_stream_job

STREAMED_TABLES = {
    "stream_csv_ingest": ["csv_records"],
    "stream_order_upsert": ["order_changes"],
    "stream_status_totals": ["order_changes"],
    "stream_hourly_order_activity": ["order_changes"],
    "stream_stalled_orders": ["order_changes"],
    "stream_category_sales": ["shop_order_items"],
    "stream_order_line_match": ["stage_orders", "stage_order_items"],
    "stream_rating_alerts": ["shop_reviews"],
}
NUM_BATCHES = 4


def write_input_batch(source_file: Path, target_dir: Path, batch_id: int) -> None:
    table = pq.read_table(source_file)
    shuffled = Random(5).sample(range(len(table)), len(table))
    target_dir.mkdir(exist_ok=True)
    pq.write_table(
        table.take(shuffled[batch_id::NUM_BATCHES]), target_dir / f"{batch_id}.parquet"
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_handles_out_of_order_input_and_crashes_before_and_after_commit(
    spark, awkward_dir, warehouse, tmp_path, monkeypatch, name
):
    data_dir = tmp_path / "data"
    query = getattr(queries, name)
    publish = Transaction.publish
    data_dir.mkdir()
    shutil.copy(f"{awkward_dir}/shop_products.parquet", data_dir)
    monkeypatch.setattr(Warehouse, "temporary", lambda _: warehouse)
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 3)

    def crash_before_commit(txn, notes):
        raise OSError("simulated crash")

    def crash_after_commit(txn, notes):
        publish(txn, notes)
        raise OSError("simulated crash")

    for batch_id, crash in enumerate(
        [None, crash_before_commit, crash_after_commit, None]
    ):
        for table in STREAMED_TABLES[name]:
            filename = f"{table}.parquet"
            write_input_batch(
                Path(awkward_dir, filename), data_dir / filename, batch_id
            )
        if crash:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Transaction, "publish", crash)
                query(spark, str(data_dir))
        actual_df = query(spark, str(data_dir))
        assert_matches_sql(actual_df, getattr(duckdb_sql, name.upper()), str(data_dir))
    assert warehouse.current().notes["batch"] == NUM_BATCHES - 1


def test_running_stream_emits_and_retracts_alerts(spark, warehouse, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    changes = runner.read_stream(spark, str(feed_dir), ORDER_CHANGES, files_per_batch=1)
    query = order_feed.stalled_orders(changes, timedelta(hours=48)).start(
        warehouse, "0 seconds"
    )

    def get_alerts_after(*change) -> dict:
        rows = records("change_id changed_at op order_id status", change)
        write_parquet(tmp_path / "next.parquet", ORDER_CHANGES, rows)
        (tmp_path / "next.parquet").rename(feed_dir / f"{change[0]}.parquet")
        query.processAllAvailable()
        alerts = journal.read(warehouse.current(), order_feed.STALLED_ORDERS).collect()
        return {
            row.change_id: row.resolved_at and row.resolved_at.day for row in alerts
        }

    try:
        assert get_alerts_after(1, "2025-01-01T00:00", "upsert", 7, "Pending") == {}
        assert get_alerts_after(2, "2025-01-03T00:00", "delete", 1 << 30, None) == {}
        assert get_alerts_after(3, "2025-01-03T00:01", "delete", 1 << 30, None) == {
            1: None
        }
        assert get_alerts_after(4, "2025-01-04T00:00", "upsert", 7, "Delivered") == {
            1: 4
        }
        assert get_alerts_after(5, "2025-01-02T12:00", "upsert", 7, "Shipped") == {}
    finally:
        query.stop()


@pytest.mark.parametrize("job", ["current_orders", "status_totals", "stalled_orders"])
def test_batch_with_one_old_id_writes_only_changed_rows(
    spark, warehouse, tmp_path, job
):
    def count_rows_written(batch_id: int, order_ids) -> int:
        changed_at = f"2025-01-01T0{batch_id}:00"
        changes = [
            (10_000 * batch_id + id_, changed_at, "upsert", id_) for id_ in order_ids
        ]
        rows = records("change_id changed_at op order_id", *changes)
        write_parquet(tmp_path / f"feed/{batch_id}.parquet", ORDER_CHANGES, rows)
        existing_files = set(Path(warehouse.root).rglob("*.parquet"))
        create_stream_job(spark, job, [str(tmp_path / "feed")]).catch_up(warehouse)
        new_files = set(Path(warehouse.root).rglob("*.parquet")) - existing_files
        return sum(pq.read_metadata(path).num_rows for path in new_files)

    assert count_rows_written(0, range(5000)) >= 5000
    assert count_rows_written(1, [0, *range(4990, 5010)]) <= 22
