"""Tests for warehouse versioning, file-level updates and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.building import SMALL_SHOP, write_parquet
from tests.comparing import assert_same_rows, collect_rows, count_scanned_rows
from tillworks.schema import ORDERS, TABLES
from tillworks.session import run_concurrently
from tillworks.sources import files, updates
from tillworks.sources.folder import read_shop
from tillworks.sources.scratch import (
    checkpoint,
    materialize,
    materialized,
    release,
    create_scratch_folder,
    materialize_and_release,
)
from tillworks.sources.warehouse import Warehouse


def numbers(spark, start: int, end: int, label: str):
    """Build a labelled id range with up to ten ids per partition, and hence per output file."""
    ids = spark.range(start, end, numPartitions=(end - start + 9) // 10)
    return ids.withColumn("label", lit(label))


def publish(warehouse, df):
    draft = warehouse.draft()
    draft.replace("numbers", df)
    return draft.publish()


def read_shared_files(left_df, right_df):
    shared_uris = set(left_df.inputFiles()) & set(right_df.inputFiles())
    return left_df.sparkSession.read.parquet(*map(files.from_uri, shared_uris))


def test_missing_warehouse_raises(warehouse):
    for operation in (
        warehouse.current,
        warehouse.revise,
        lambda: warehouse.version(1),
    ):
        with pytest.raises(FileNotFoundError):
            operation()


def test_readers_have_snapshot_isolation(spark, warehouse):
    v1 = publish(warehouse, numbers(spark, 0, 3, "old"))
    draft = warehouse.draft()
    draft.replace("numbers", numbers(spark, 0, 5, "new"))
    assert warehouse.current().read("numbers").count() == 3
    draft.publish()
    assert warehouse.current().read("numbers").count() == 5
    assert (
        v1.read("numbers").count() == warehouse.version(1).read("numbers").count() == 3
    )


def test_conflicting_publish_is_rejected(warehouse):
    first_draft = warehouse.draft()
    second_draft = warehouse.draft()
    first_draft.publish({"by": "quick"})
    with pytest.raises(FileExistsError):
        second_draft.publish({"by": "slow"})
    assert warehouse.current().notes == {"by": "quick"}


@pytest.mark.parametrize("folder", ["plain", "50% off é"])
def test_upsert_and_delete_rewrite_only_affected_files(spark, tmp_path, folder):
    warehouse = Warehouse(spark, tmp_path / folder)
    before = publish(warehouse, numbers(spark, 0, 40, "old")).read("numbers")
    draft = warehouse.revise()
    updates.upsert(draft, "numbers", numbers(spark, 38, 42, "new"), ["id"])
    updates.delete(draft, "numbers", spark.range(10))
    after = draft.publish().read("numbers")
    assert_same_rows(
        after, numbers(spark, 10, 38, "old").union(numbers(spark, 38, 42, "new"))
    )
    assert_same_rows(read_shared_files(before, after), numbers(spark, 10, 30, "old"))


def test_rewritten_files_are_range_partitioned(spark, warehouse, many_partitions):
    publish(warehouse, numbers(spark, 0, 80, "old").repartition(4))
    draft = warehouse.revise()
    updates.upsert(draft, "numbers", numbers(spark, 0, 80, "new"), ["id"])
    matched_df = updates.read_matching(draft, "numbers", spark.range(76, 80))
    assert len(matched_df.inputFiles()) == 1 < len(draft.read("numbers").inputFiles())
    assert_same_rows(matched_df, numbers(spark, 76, 80, "new"))


def test_warehouse_is_readable_after_move(spark, warehouse, tmp_path):
    publish(warehouse, numbers(spark, 0, 20, "row"))
    draft = warehouse.revise()
    updates.delete(draft, "numbers", spark.range(1))
    draft.publish()
    moved = Warehouse(spark, Path(warehouse.root).rename(tmp_path / "moved"))
    assert_same_rows(moved.current().read("numbers"), numbers(spark, 1, 20, "row"))


def test_unused_files_come_from_expired_versions_and_abandoned_drafts(spark, warehouse):
    def read_unused_files(keep: int):
        return spark.read.parquet(
            *(file.path for file in warehouse.unused_files(keep).collect())
        )

    publish(warehouse, numbers(spark, 0, 20, "old"))
    abandoned_df = warehouse.draft().replace(
        "numbers", numbers(spark, 0, 3, "abandoned")
    )
    draft = warehouse.revise()
    updates.upsert(draft, "numbers", numbers(spark, 0, 1, "new"), ["id"])
    draft.define("empty", abandoned_df.schema)
    updates.compact(draft, "empty", "id")
    draft.publish()
    assert_same_rows(read_unused_files(keep=2), abandoned_df)
    assert_same_rows(
        read_unused_files(keep=1), abandoned_df.union(numbers(spark, 0, 10, "old"))
    )


def test_adopted_files_are_not_modified(spark, shop, warehouse, tmp_path):
    source = tmp_path / "outside" / "orders.parquet"
    write_parquet(source, ORDERS, SMALL_SHOP["orders"])
    original_bytes = source.read_bytes()
    warehouse.adopt({"orders": str(source)})
    draft = warehouse.revise()
    updates.delete(draft, "orders", spark.range(100, 102).toDF("order_id"))
    assert_same_rows(
        draft.publish().read("orders"), shop.orders.filter("order_id >= 102")
    )
    assert (
        list(source.parent.iterdir()) == [source]
        and source.read_bytes() == original_bytes
    )


def test_inserts_skip_existing_rows_and_can_be_compacted(spark, warehouse):
    publish(warehouse, numbers(spark, 0, 1, "row"))
    draft = warehouse.revise()
    for end in range(2, 6):
        new_df = updates.insert_if_absent(
            draft, "numbers", numbers(spark, 0, end, "row"), "id"
        )
        assert new_df.count() == 1
    updates.compact(draft, "numbers", "id")
    assert len(draft.read("numbers").inputFiles()) == 1
    assert_same_rows(draft.read("numbers"), numbers(spark, 0, 5, "row"))


def test_compacted_files_are_range_partitioned(spark, warehouse, monkeypatch):
    publish(warehouse, numbers(spark, 0, 80, "row").repartition(8))
    draft = warehouse.revise()
    monkeypatch.setattr(
        updates, "MERGED_FILE_BYTES", 3 * draft.files("numbers").first().length
    )
    updates.compact(draft, "numbers", "id")
    matched_df = updates.read_matching(draft, "numbers", spark.range(70, 80))
    assert (len(matched_df.inputFiles()), len(draft.read("numbers").inputFiles())) == (
        1,
        3,
    )
    assert_same_rows(draft.read("numbers"), numbers(spark, 0, 80, "row"))


def test_add_to_counters_matches_null_keys(spark, warehouse):
    def make_totals(*rows):
        return spark.createDataFrame(rows, "day long, kind string, total long")

    publish(
        warehouse, make_totals((None, "a", 1), (1, None, 2), (1, "a", 3)).repartition(3)
    )
    draft = warehouse.revise()
    for row in ((None, "a", 10), (1, None, 20), (2, "b", 30)):
        updates.add_to_counters(draft, "numbers", make_totals(row), ["day", "kind"])
    expected = [(None, "a", 11), (1, None, 22), (1, "a", 3), (2, "b", 30)]
    assert_same_rows(draft.read("numbers"), expected)


def test_checkpoint_preserves_row_order(spark, many_partitions):
    df = spark.range(100).orderBy(xxhash64("id"))
    assert collect_rows(checkpoint(df)) == collect_rows(df)


def test_materialized_context_removes_only_its_own_files(spark):
    retained_df = materialize(spark.range(5))
    with materialized(spark, spark.range(5)) as temp_df:
        path = temp_df.inputFiles()[0]
        assert files.exists(spark, path)
    assert not files.exists(spark, path)
    assert retained_df.count() == 5


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = files.qualify_path(spark, spark.conf.get("spark.checkpoint.dir"))
    uris = materialize(spark.range(5)).inputFiles()
    assert uris and all(
        files.from_uri(uri).startswith(f"{checkpoint_dir}/") for uri in uris
    )


def test_cluster_without_checkpoint_dir_raises():
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(fake_session, "rows")


def test_run_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    results = run_concurrently(
        spark, lambda n: (n, sc.getLocalProperty("owner")), range(3)
    )
    assert results == [(0, "nightly"), (1, "nightly"), (2, "nightly")]


def test_read_id_ranges_skips_gap_after_outlier_id(spark, warehouse):
    version = publish(warehouse, spark.range(100_000))
    ids = spark.range(99_900, 100_000).union(spark.range(5, 6))
    assert_same_rows(updates.read_id_ranges(version, "numbers", ids), ids)


def test_latest_version_number_tracks_each_publish(warehouse):
    for number in range(1, 11):
        assert warehouse.draft().publish().number == warehouse.latest_number() == number


def test_release_ignores_derived_and_unmaterialized_dataframes(spark):
    df = materialize(spark.range(5))
    release(df.filter("id > 0"), spark.range(5))
    assert files.exists(spark, df.inputFiles()[0])
    assert materialize_and_release(df.filter("id > 0"), df).count() == 4
    assert not files.exists(spark, df.inputFiles()[0])


def test_loaded_tables_support_data_skipping_on_every_foreign_key(
    spark, warehouse, large_dir
):
    version = warehouse.copy_in(read_shop(spark, large_dir))
    for name, table in TABLES.items():
        for column in table.parents:
            matched_df = version.read(name).filter(col(column) == 777)
            assert count_scanned_rows(matched_df) < version.read(name).count() / 2
