from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import plain_shingles, plain_words
from tillworks.llm.shingles import compute_shingle_sets
from tillworks.llm.words import (
    ROW_BYTES,
    WordCache,
    DictionaryEncodedWords,
    iter_slices,
)

TEXTS = st.lists(st.text("ab., \n\t\u00a0é😀", max_size=30), max_size=6)


def group_words_by_text(words: DictionaryEncodedWords) -> list[list[str]]:
    decoded_words = words.distinct.take(words.index).to_pylist()
    return [decoded_words[start:end] for start, end in pairwise(words.bounds)]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_and_shingles_match_reference(texts):
    batch = pa.array(["outside the slice", *texts], pa.string())[1:]
    assert group_words_by_text(DictionaryEncodedWords.between_spaces(batch)) == list(
        map(plain_words, texts)
    )
    assert (
        list(
            map(
                "".join,
                group_words_by_text(
                    DictionaryEncodedWords.with_leading_spaces(batch, ".,")
                ),
            )
        )
        == texts
    )
    assert list(map(len, compute_shingle_sets(batch))) == [
        len(plain_shingles(text)) for text in texts
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_deduplicates_words_within_each_text(texts):
    unique_words = group_words_by_text(
        DictionaryEncodedWords.between_spaces(
            pa.array(texts, pa.string())
        ).once_per_text()
    )
    assert list(map(sorted, unique_words)) == [
        sorted(set(plain_words(text))) for text in texts
    ]


def test_slices_cover_each_row_once_without_splitting_texts():
    texts = pa.array(["x" * 10_000, None, "", "y" * 300, "z"] * 3)
    slices = list(iter_slices(texts, 4 * ROW_BYTES))
    assert len(slices) > 1 and pa.concat_arrays(
        [texts[row_slice] for row_slice in slices]
    ).equals(texts)


def test_word_cache_handles_hash_collisions_and_overflow():
    class TinyCache(WordCache):
        SLOTS, ENTRIES, BYTES = 8, 32, 200

    cache_misses = []
    cache = TinyCache(
        lambda words: cache_misses.extend(words)
        or [word.encode() * 2 for word in words]
    )
    for start in range(60):
        words = DictionaryEncodedWords.between_spaces(
            pa.array([" ".join(map(str, range(start, start + 4)))])
        )
        assert cache(words).to_pylist() == [
            word.encode() * 2 for word in words.distinct.to_pylist()
        ]
    assert 63 <= len(cache_misses) < 200
