from __future__ import annotations

import json
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import texts
from tillworks.llm import bpe
from tillworks.llm.queries import bpe_round_trip, read_documents
from tillworks.llm.vocabularies import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tillworks.operators.frames import create_literal_df

FRAGMENTS = [*"aAzé.,'!1 \n\t\u00a0\u0301\u2028Σ😀漢", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def codecs(path) -> tuple[bpe.Encoder, bpe.Decoder, Tokenizer]:
    return bpe.Encoder(path), bpe.Decoder(path), Tokenizer.from_file(path)


@given(st.lists(st.integers(0, 2), max_size=25), st.randoms(use_true_random=False))
@settings(deadline=None, database=None)
def test_merge_symbols_matches_brute_force(symbols, rng):
    merges = {}
    for rank in range(12):
        merges.setdefault(
            (rng.randrange(3 + rank), rng.randrange(3 + rank)), (rank, 3 + rank)
        )
    expected = list(symbols)
    while candidates := [
        (merges[p], pos) for pos, p in enumerate(pairwise(expected)) if p in merges
    ]:
        (_, merged), pos = min(candidates)
        expected[pos : pos + 2] = [merged]
    assert bpe.merge_symbols(symbols, merges) == expected


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text())
)
@settings(deadline=None, database=None)
def test_encode_and_decode_match_tokenizers_library(codecs, batch):
    encoder, decoder, reference = codecs
    packed = encoder.encode(pa.array(batch, pa.string()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in batch]
    assert [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in packed.to_pylist()
    ] == expected
    assert decoder.decode(packed).to_pylist() == [
        reference.decode(ids, False) for ids in expected
    ]


def test_byte_level_round_trip_handles_edge_case_rows(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = [
        *enumerate(texts.EDGE_CASE_TEXTS),
        (None, "ab" * 50_000),
        (3, "one"),
        (9, "word " * 500_000),
    ]
    docs = texts.with_conflicting_columns(texts.documents(spark, rows))
    result = bpe.decode(bpe.encode(docs, path), path).collect()
    assert [(row.doc_id, row.decoded) for row in result] == [
        (n, text or "") for n, text in rows
    ]
    assert [row.n_tokens for row in result[:2]] == [
        0,
        0,
    ] and texts.preserves_conflicting_columns(result)
    assert (
        bpe.decode(bpe.encode(texts.documents(spark, []), path), path).collect() == []
    )


def test_null_and_unknown_ids_decode_to_empty_string(spark, path):
    rows = [(None,), (np.array([2**31 + 5], TOKEN_ID_DTYPE).tobytes(),)]
    decoded_df = bpe.decode(create_literal_df(spark, rows, "ids binary"), path)
    assert [row.decoded for row in decoded_df.collect()] == ["", ""]


def test_rejects_unsupported_tokenizer_option(tmp_path, path):
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    config["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.Encoder(str(tmp_path / "other.json"))


def test_query_matches_tokenizers_library(spark, sample_dir):
    reference = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = set()
    for doc in read_documents(spark, sample_dir).collect():
        ids = reference.encode(doc.text, add_special_tokens=False).ids
        packed = np.array(ids, TOKEN_ID_DTYPE).tobytes()
        decoded = reference.decode(ids, False).encode()
        digests = sha256(packed).hexdigest(), sha256(decoded).hexdigest()
        expected.add((doc.doc_id, len(ids), *digests))
    assert set(map(tuple, bpe_round_trip(spark, sample_dir).collect())) == expected
