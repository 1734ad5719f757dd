"""Run each corpus operator with production settings on a data directory's ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillworks.llm import (
    bpe,
    exact_dedup,
    language,
    near_dedup,
    ngram_model,
    packing,
    pii,
    token_counts,
)
from tillworks.llm.vocabularies import resolve_tokenizer_path

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_COLUMNS).parquet(f"{data_dir}/documents.parquet")


def held_out(num_folds: int, fold: int = 2) -> Column:
    """Check whether a document belongs to the fold held out from training."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack sequences of 2,048 byte-level tokens and return each piece with its ids and checksum."""
    pieces_df = packing.pack(docs, resolve_tokenizer_path("byte_bpe_50k.json"))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_with_checksums(read_documents(spark, data_dir)).drop("ids")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, subword tokens and unknown words in each document."""
    automaton = token_counts.PieceAutomaton.from_file(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    counts_df = token_counts.count_tokens(read_documents(spark, data_dir), automaton)
    return counts_df.select("doc_id", *token_counts.COUNT_COLUMNS)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out(4))
    model = language.train(docs.filter(~col("held_out")))
    return language.identify(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the rule-based matches."""

    def count_rule_spans(kind: str) -> Column:
        kind_spans = F.filter("rule_spans", lambda span: span["kind"] == kind)
        return size(kind_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans_col: str) -> Column:
        entries = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return pii.find(read_documents(spark, data_dir), pii.default_model(spark)).select(
        "doc_id",
        *(count_rule_spans(rule.kind) for rule in pii.RULES),
        sha2(format_spans("rule_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and identify the one to keep per group."""
    return exact_dedup.find_exact_duplicates(spark, f"{data_dir}/documents.parquet")


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram log probability, holding out a seventh from training."""
    return ngram_model.train_and_score(read_documents(spark, data_dir), held_out(7))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a 0.75 similarity threshold on five-word shingles."""
    return near_dedup.find_near_duplicates(read_documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's BPE token ids and decoded text."""
    path = resolve_tokenizer_path("word_bpe_49k.json")
    return bpe.decode(bpe.encode(read_documents(spark, data_dir), path), path).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
