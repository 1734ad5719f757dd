from __future__ import annotations

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import texts
from tillworks.llm.packing import pack, place
from tillworks.llm.queries import packed_sequences, read_documents
from tillworks.llm.vocabularies import TOKEN_ID_DTYPE, resolve_tokenizer_path

LENGTHS = st.lists(st.integers(1, 10), max_size=60)
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenize_documents(rows) -> dict[int | None, list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }


def check_sequence_lengths(segments) -> Counter:
    sequence_lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            segment.offset == sequence_lengths[segment.sequence_id]
            and segment.length > 0
        )
        sequence_lengths[segment.sequence_id] += segment.length
    return sequence_lengths


@given(LENGTHS)
@settings(deadline=None, database=None)
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(bin_loads: Counter) -> int:
        return sum(
            count**2 for load, count in Counter(bin_loads.values()).items() if load < 10
        )

    bin_loads = Counter()
    for item, start, length, bin_id, offset in place(lengths, 10, fill_gaps=False):
        assert (start, length, offset) == (0, lengths[item], bin_loads[bin_id])
        candidates = [
            candidate
            for candidate in [*bin_loads, "new"]
            if bin_loads[candidate] + length <= 10
        ]
        min_cost = min(
            sum_of_squares(bin_loads + Counter({candidate: length}))
            for candidate in candidates
        )
        bin_loads[bin_id] += length
        assert bin_loads[bin_id] <= 10 and sum_of_squares(bin_loads) == min_cost


@given(LENGTHS)
@settings(deadline=None, database=None)
def test_gap_filling_leaves_less_than_one_sequence_of_padding(lengths):
    segments = list(place(lengths, 10))
    assert sum(segment[2] for segment in segments) == sum(lengths)
    assert len({segment[3] for segment in segments}) == -(-sum(lengths) // 10)


def test_packing_is_lossless_and_order_independent_on_edge_cases(spark):
    rows = [
        *enumerate(texts.EDGE_CASE_TEXTS),
        (None, "no id"),
        (-5, texts.generate_text(0, 20_000)),
    ]
    settings = {
        "tokenizer_path": resolve_tokenizer_path(TOKENIZER_FILE),
        "size": 64,
        "lane_bytes": 30_000,
    }
    segments = pack(
        texts.with_conflicting_columns(texts.documents(spark, rows)), **settings
    ).collect()
    expected = tokenize_documents(rows)
    reconstructed = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert segment.start == len(
            reconstructed[segment.doc_id]
        ) and 4 * segment.length == len(segment.ids)
        assert segment.doc_tokens == len(expected[segment.doc_id])
        reconstructed[segment.doc_id] += np.frombuffer(
            segment.ids, TOKEN_ID_DTYPE
        ).tolist()
    assert (
        reconstructed == expected
        and max(check_sequence_lengths(segments).values()) == 64
    )
    repacked = pack(
        texts.documents(spark, rows[::-1]).repartition(3), **settings
    ).collect()
    assert set(repacked) == set(segments)


def test_packing_preserves_duplicates_and_handles_empty_input(spark):
    path = resolve_tokenizer_path(TOKENIZER_FILE)
    segments = pack(texts.documents(spark, [(1, "one")] * 3), path).collect()
    assert list(check_sequence_lengths(segments).values()) == [6]
    assert pack(texts.documents(spark, []), path).collect() == []


def test_query_packs_all_tokens_with_negligible_padding(spark, sample_dir):
    expected = tokenize_documents(
        read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    segments = packed_sequences(spark, sample_dir).collect()
    for segment in segments:
        token_ids = expected[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == crc32(np.array(token_ids, TOKEN_ID_DTYPE).tobytes())
    sequence_lengths = check_sequence_lengths(segments)
    assert (
        sequence_lengths.total()
        == sum(map(len, expected.values()))
        > 0.995 * 2048 * len(sequence_lengths)
    )
    assert max(sequence_lengths.values()) == 2048
