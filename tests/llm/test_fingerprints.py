from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from tests.comparing import collect_rows
from tests.llm import texts
from tillworks.llm import fingerprints
from tillworks.operators.frames import create_literal_df


def estimate_pair_metrics(spark, pairs) -> list[tuple]:
    df = create_literal_df(spark, pairs, "first string, second string").coalesce(1)
    first, second = col("first"), col("second")
    return collect_rows(
        df.withColumns(
            {name: fingerprints.fingerprint(name) for name in df.columns}
        ).select(
            fingerprints.estimate_jaccard(first, second),
            fingerprints.estimate_containment(first, second),
            fingerprints.estimate_distinct_shingles(first),
        )
    )


def compute_exact_metrics(text_a: str, text_b: str) -> tuple[float, float, int]:
    set_a = texts.plain_shingles(text_a)
    set_b = texts.plain_shingles(text_b)
    return (
        len(set_a & set_b) / len(set_a | set_b),
        len(set_a & set_b) / len(set_a),
        len(set_a),
    )


def make_edited_pairs(num_words: int, edit_counts: list[int]) -> list[tuple[str, str]]:
    originals = [
        (texts.generate_text(count, num_words), count) for count in edit_counts
    ]
    return [
        (text, texts.replace_random_words(random.Random(-1), text, n))
        for text, n in originals
    ]


def test_metrics_are_exact_for_short_texts(spark):
    pairs = [
        *make_edited_pairs(50, [0, 1, 5, 50]),
        ("A b", "a  B"),
        ("a b c d e", "a b c d e f"),
    ]
    assert estimate_pair_metrics(spark, pairs) == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_metrics_are_within_sampling_error_for_long_texts(spark):
    full_text = texts.generate_text(7, 6000)
    pairs = [
        *make_edited_pairs(3000, [0, 30, 200, 1000]),
        (full_text[: len(full_text) // 2], full_text),
    ]
    for (*similarities, num_shingles), pair in zip(
        estimate_pair_metrics(spark, pairs), pairs
    ):
        assert similarities == pytest.approx(compute_exact_metrics(*pair)[:2], abs=0.13)
        assert num_shingles == pytest.approx(compute_exact_metrics(*pair)[2], rel=0.27)


def test_empty_texts_match_and_containment_is_null_for_extreme_size_ratio(spark):
    pairs = [
        (None, ""),
        (" \n", "word"),
        ("word", None),
        ("word", texts.generate_text(0, 400_000)),
    ]
    assert estimate_pair_metrics(spark, pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (0, None, 1),
    ]
    assert estimate_pair_metrics(spark, []) == []


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = texts.generate_text(1, 2000).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 2000, 100)
    ]
    chunks += [chunks[0], (None, "no id"), (2, None)]
    full_docs = [(1, " ".join(words)), (None, "no id"), (2, "")]

    def build_sketches(rows):
        docs = texts.with_conflicting_columns(texts.documents(spark, rows))
        return docs.withColumn("fingerprint", fingerprints.fingerprint("text"))

    merged_df = fingerprints.merge_sketches(build_sketches(chunks), ["doc_id"])
    assert dict(merged_df.collect()) == dict(
        build_sketches(full_docs).select(merged_df.columns).collect()
    )
