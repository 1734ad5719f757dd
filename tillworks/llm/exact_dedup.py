"""Exact deduplication of a growing directory of Parquet documents, as a stateful stream.

Texts are duplicates if they are identical after removing ASCII whitespace. For every digest
seen, the stream stores the id and row locator of the first document in RocksDB, with no TTL.
The state holds no text: when a digest recurs, both texts are re-read from the source files and
compared in full, so even a hash collision cannot merge different texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from tillworks.llm.linking import get_pair_nodes, with_contents
from tillworks.llm.sieve import bloom_filter_candidates
from tillworks.operators.joins import lookup
from tillworks.session import unless_set
from tillworks.sources import files
from tillworks.sources.scratch import (
    materialize,
    release,
    create_scratch_folder,
    materialize_and_release,
)
from tillworks.streaming.runner import STATE_SETTINGS, read_parquet_stream

SOURCE_SCHEMA = "doc_id long, text string"
LEDGER_SCHEMA = (
    "doc_id long, n_chars long, digest binary, locator struct<file: string, row: long>, "
    "first_id long, is_new boolean, colliding_text string"
)


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates a stream from ``source``, a Parquet file or directory of immutable files.

    State and results are stored in the shared directory ``work_dir``. Restarting with the same
    directory processes only new files, and each document is recorded exactly once no matter when
    the query stops. ``digest_bytes`` truncates the SHA-256 state key without affecting results.
    """

    spark: SparkSession
    source: str
    work_dir: str
    files_per_batch: int | None = None
    digest_bytes: int = 32

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query.

        With a ``trigger_interval`` such as '1 minute' it keeps running; otherwise it stops once
        all available data is processed.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self._arrivals_and_state()
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.work_dir}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._record)
        )
        with unless_set(self.spark, STATE_SETTINGS):
            return writer.start()

    def ledger(self) -> DataFrame:
        """Return the append-only ledger, with one row per document processed so far.

        ``first_id`` is the stable id under which the digest was first seen, and ``is_new`` flags
        that first document. ``colliding_text`` is set when a text differs from the first one.
        """
        ledger_dir = f"{self.work_dir}/ledger"
        reader = self.spark.read.schema(LEDGER_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            *([ledger_dir] if files.exists(self.spark, ledger_dir) else [])
        )

    def groups(self) -> DataFrame:
        """Return each document's current ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

        Each duplicate group keeps the longest original text, breaking ties by lowest id (nulls
        first). Exactly one row is kept even if rows are identical. Null text is treated as empty.
        Texts may be any length, other columns are ignored, and an empty source returns no rows.
        """
        rank = struct((-col("n_chars")).alias("shortness"), "doc_id", "locator")
        group_keys = ["digest", "colliding_text"]
        ranked = self.ledger().select("doc_id", rank.alias("rank"), *group_keys)
        group_stats = ranked.groupBy(group_keys).agg(
            F.min("rank").alias("best"), count("*").alias("n")
        )
        return lookup(ranked, group_stats, group_keys, nulls_match=True).select(
            "doc_id",
            col("best.doc_id").alias("keep_id"),
            col("n").alias("group_size"),
            (col("rank") == col("best")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def _arrivals_and_state(self) -> DataFrame:
        """Union each micro-batch's documents, without text, with the state rows for their keys."""
        docs = read_parquet_stream(
            self.spark, self.source, SOURCE_SCHEMA, self.files_per_batch
        )
        document = struct(
            "doc_id",
            _build_row_locator().alias("locator"),
            coalesce(length("text"), lit(0)).cast("long").alias("n_chars"),
        )
        digest = unhex(sha2(_normalise_text(), 256))
        # Both branches reuse this balanced shuffle, so each text is scanned and hashed only once.
        incoming = (
            docs.select(document.alias("document"), digest.alias("digest"))
            .repartition("document")
            .withColumn("key", substring("digest", 1, self.digest_bytes))
        )
        # The timestamp is fixed per batch, even on replay, so a state entry is never overwritten.
        state = (
            incoming.withColumn("seen_at", current_timestamp())
            .groupBy("key")
            .agg(F.min(struct("seen_at", "document"))["document"].alias("first"))
        )
        return incoming.unionByName(state, allowMissingColumns=True)

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the ledger idempotently. A replay only updates the state."""
        df = materialize(batch_df, self.spark)
        output_path = f"{self.work_dir}/ledger/{batch_id}"
        if not files.exists(self.spark, output_path):
            incoming = df.filter(isnull("first")).select("key", "digest", "document.*")
            state = df.filter(isnotnull("first")).select("key", "first")
            is_new = col("locator") == col("first.locator")
            df = materialize_and_release(
                lookup(incoming, state, ["key"]).withColumn("is_new", is_new), df
            )
            collisions = self._collisions(df.filter(~col("is_new")))
            entries = df.join(collisions, "locator", "left").select(
                *("doc_id", "n_chars", "digest", "locator", "is_new", "colliding_text"),
                col("first.doc_id").alias("first_id"),
            )
            with files.replacing(self.spark, output_path) as staging_path:
                entries.write.parquet(staging_path)
            release(collisions)
        release(df)

    def _collisions(self, digest_matches: DataFrame) -> DataFrame:
        """Return hash collisions: digest matches whose text differs from the first document's.

        Only the files referenced by the matches are read. Collecting their paths is safe because
        Spark's file source already holds them on the driver, in its list of seen files.
        """
        pairs = digest_matches.select(
            col("locator").alias("a"), col("first.locator").alias("b")
        )
        file_rows = get_pair_nodes(pairs).select("node.file").distinct().collect()
        paths = [files.escape_glob(files.from_uri(row.file)) for row in file_rows]
        docs = self.spark.read.schema(SOURCE_SCHEMA).parquet(*paths)
        candidates = bloom_filter_candidates(
            docs.select(_build_row_locator().alias("node"), "text"),
            get_pair_nodes(pairs),
            "node",
        )
        contents = materialize(
            candidates.select("node", _normalise_text().alias("content"))
        )
        mismatches = with_contents(pairs, contents).filter(
            col("content_a") != col("content_b")
        )
        collisions = mismatches.selectExpr(
            "a AS locator", "content_a AS colliding_text"
        )
        return materialize_and_release(collisions, contents)


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Process all of ``source`` once with fresh state and return the duplicate groups."""
    deduplicator = ExactDeduplicator(
        spark, source, create_scratch_folder(spark, "exact-dedup")
    )
    deduplicator.start().awaitTermination()
    return deduplicator.groups()


def _normalise_text() -> Column:
    # Nearly all of the whitespace is spaces, and a literal replace is much faster than a regex.
    without_spaces = replace(coalesce("text", lit("")), lit(" "), lit(""))
    return regexp_replace(without_spaces, r"[\x09-\x0D]+", "")


def _build_row_locator() -> Column:
    # Streaming reads report a path with no host as file:///a, while batch reads may use file:/a.
    file_path = regexp_replace("_metadata.file_path", r"^(\w+):///", "$1:/")
    return struct(file_path.alias("file"), col("_metadata.row_index").alias("row"))
