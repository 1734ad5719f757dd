from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_matches_sql, in_any_order
from tests.llm import texts
from tillworks.llm import duckdb_sql, near_dedup, queries
from tillworks.llm.near_dedup import MinHash, drop_near_duplicates, find_near_duplicates
from tillworks.operators.frames import create_literal_df

LONG_TEXT = texts.generate_text(0, 100_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, None),
    (3, " \n"),
    (5, "Few  words"),
    (4, "few WORDS"),
    (6, "few words more"),
    (7, "a repeated row"),
    (7, "a repeated row"),
    (None, "no id"),
    (9, LONG_TEXT),
    (8, f"{LONG_TEXT} and so on"),
]


def brute_force_near_duplicates(corpus: list[str]) -> list[tuple]:
    shingle_sets = list(map(texts.plain_shingles, corpus))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    keep_ids = texts.compute_reference_components(range(len(shingle_sets)), edges)
    return [
        (n, len(shingles), keep_ids[n], keep_ids[n] == n)
        for n, shingles in enumerate(shingle_sets)
    ]


def test_odd_sketches_estimate_high_similarities():
    minhash = MinHash()
    rng = random.Random(0)
    original = texts.generate_text(0, 1000)
    for num_edits in (2, 10, 30):
        corpus = [original] + [
            texts.replace_random_words(rng, original, num_edits) for _ in range(40)
        ]
        bitmaps = np.array(
            minhash.signatures(pa.array(corpus)).field("bitmap").to_pylist()
        )
        odd_bits = np.bitwise_count((bitmaps[1:] ^ bitmaps[0]).view(np.uint64)).sum(
            axis=1
        )
        base_set, *edited_sets = map(texts.plain_shingles, corpus)
        similarity = np.mean(
            [len(base_set & edited) / len(base_set | edited) for edited in edited_sets]
        )
        assert odd_bits.mean() == pytest.approx(
            minhash.expected_odd_bits(similarity), rel=0.15
        )


def test_transitive_and_borderline_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    corpus = [texts.generate_text(seed, 120) for seed in range(3)]
    for _ in range(300):
        corpus.append(
            texts.replace_random_words(rng, rng.choice(corpus), rng.randrange(7))
        )
    for seed in range(10, 70):
        words = texts.generate_text(seed, 44).split()
        corpus += [" ".join(words), " ".join(words[: 33 + seed % 2])]
    rng.shuffle(corpus)
    result_df = find_near_duplicates(
        texts.make_numbered_documents(spark, corpus), MinHash(crowded_bucket=4)
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_near_duplicates(
        corpus
    )


@pytest.fixture
def checked(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each verification against the full shingle sets."""
    pair_counts = []
    original_with_contents = near_dedup.with_contents

    def with_contents_spy(pairs, contents):
        pair_counts.append(pairs.count())
        return original_with_contents(pairs, contents)

    monkeypatch.setattr(near_dedup, "with_contents", with_contents_spy)
    return pair_counts


def test_variants_just_below_threshold_avoid_all_pairs_verification(spark, checked):
    rng = random.Random(3)
    original = texts.generate_text(0, 150)
    corpus = [original] + [
        texts.replace_random_words(rng, original, 5) for _ in range(500)
    ]
    result_df = find_near_duplicates(texts.make_numbered_documents(spark, corpus))
    assert sorted(map(tuple, result_df.collect())) == brute_force_near_duplicates(
        corpus
    )
    assert sum(checked) < 3 * len(corpus)


def test_templated_pages_avoid_all_pairs_verification(spark, checked):
    pages = [
        f"{texts.generate_text(0, 104)} {texts.generate_text(seed, 21)}"
        for seed in range(1, 1001)
    ]
    result_df = find_near_duplicates(
        texts.make_numbered_documents(spark, [*pages, f"{pages[500]} more"])
    )
    assert [tuple(row) for row in result_df.filter("NOT kept").collect()] == [
        (1000, 122, 500, False)
    ]
    assert sum(checked) < 10 * len(pages)


def test_handles_edge_case_rows(spark):
    docs = texts.with_conflicting_columns(texts.documents(spark, EDGE_CASE_ROWS))
    assert in_any_order(find_near_duplicates(docs)) == in_any_order(
        [
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
            (5, 1, 4, False),
            (4, 1, 4, True),
            (6, 1, 6, True),
            (7, 1, 7, True),
            (7, 1, 7, True),
            (None, 1, None, True),
            (9, 99_996, 8, False),
            (8, 99_999, 8, True),
        ]
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs = texts.with_conflicting_columns(texts.documents(spark, EDGE_CASE_ROWS))
    deduped_df = drop_near_duplicates(docs)
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in (5, 9)}
    assert in_any_order(deduped_df.select("doc_id", "text")) == in_any_order(expected)
    assert deduped_df.columns == docs.columns and texts.preserves_conflicting_columns(
        deduped_df.collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(texts.documents(spark, [])).collect() == []


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.near_duplicates(spark, sample_dir)
    assert_matches_sql(result_df, duckdb_sql.NEAR_DUPLICATES, sample_dir)


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    rows = [(1, "one", "b"), (1, "one", "a"), (2, "two", "a"), (2, "two", "b")]
    docs = create_literal_df(
        spark, rows, "doc_id long, text string, source string"
    ).coalesce(1)
    assert sorted(drop_near_duplicates(docs).collect()) == [
        (1, "one", "a"),
        (2, "two", "a"),
    ]
