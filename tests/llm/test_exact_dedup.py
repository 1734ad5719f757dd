from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql, in_any_order
from tests.llm.texts import write_documents
from tillworks.llm import duckdb_sql, queries
from tillworks.llm.exact_dedup import ExactDeduplicator, find_exact_duplicates


def test_handles_edge_case_rows(spark, tmp_path):
    long_text = "word " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, "\x0b\r\n"),
        (5, "a b"),
        (4, "a\tb"),
        (6, "A b"),
        (7, "a\u00a0b"),
        (8, "twice"),
        (8, "twice"),
        (None, "no id"),
        (10, f"{long_text}x"),
        (11, f"{long_text}y"),
    ]
    source_dir = tmp_path / "odd %20 name"
    conflicting_columns = {
        name: ["mine"] * len(rows) for name in ("digest", "n_chars", "_metadata", "key")
    }
    write_documents(source_dir / "part [1].parquet", rows, **conflicting_columns)
    result = find_exact_duplicates(spark, str(source_dir)).collect()
    assert in_any_order(row[:4] for row in result) == in_any_order(
        [
            (1, 3, 3, False),
            (2, 3, 3, False),
            (3, 3, 3, True),
            (5, 4, 2, False),
            (4, 4, 2, True),
            (6, 6, 1, True),
            (7, 7, 1, True),
            (8, 8, 2, True),
            (8, 8, 2, False),
            (None, None, 1, True),
            (10, 10, 1, True),
            (11, 11, 1, True),
        ]
    )
    assert {row.text_sha256 for row in result if row.keep_id == 4} == {
        sha256(b"ab").hexdigest()
    }


def test_empty_file_or_directory_returns_no_rows(spark, tmp_path):
    assert find_exact_duplicates(spark, str(tmp_path)).collect() == []
    write_documents(tmp_path / "documents.parquet", [])
    assert queries.exact_duplicates(spark, str(tmp_path)).collect() == []


def test_recovers_state_after_crash_and_restart(spark, tmp_path):
    class FailingDeduplicator(ExactDeduplicator):
        def _record(self, batch_df, batch_id):
            super()._record(batch_df, batch_id)
            raise RuntimeError("stopped before the batch was committed")

    dedup_args = spark, str(tmp_path / "in"), str(tmp_path / "work")
    write_documents(tmp_path / "in/1.parquet", [(7, "a b"), (9, "ab"), (8, "c")])
    with pytest.raises(StreamingQueryException):
        FailingDeduplicator(*dedup_args).start().awaitTermination()
    write_documents(tmp_path / "in/2.parquet", [(1, "a  b"), (2, "d")])
    deduplicator = ExactDeduplicator(*dedup_args)
    query = deduplicator.start()
    query.awaitTermination()

    assert sorted(
        deduplicator.ledger().select("doc_id", "first_id", "is_new").collect()
    ) == [
        (1, 7, False),
        (2, 2, True),
        (7, 7, True),
        (8, 8, True),
        (9, 7, False),
    ]
    keep_ids = dict(deduplicator.groups().select("doc_id", "keep_id").collect())
    assert keep_ids == {1: 1, 7: 1, 9: 1, 2: 2, 8: 8}
    (state,) = query.lastProgress.stateOperators
    assert (
        "rocksdbSstFileSize" in state.customMetrics
        and query.lastProgress.numInputRows == 2
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    write_documents(
        tmp_path / "in/1.parquet", [(n, f"text {n % 400}") for n in range(800)]
    )
    deduplicator = ExactDeduplicator(
        spark, f"{tmp_path}/in", f"{tmp_path}/work", digest_bytes=1
    )
    deduplicator.start().awaitTermination()
    for row in deduplicator.ledger().collect():
        assert (row.colliding_text is None) == (row.first_id == row.doc_id % 400)
    groups_df = deduplicator.groups().select("doc_id", "keep_id", "group_size")
    assert sorted(groups_df.collect()) == [(n, n % 400, 2) for n in range(800)]


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(result_df, duckdb_sql.EXACT_DUPLICATES, sample_dir)
