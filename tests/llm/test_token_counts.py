from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.comparing import get_executed_plan, collect_rows
from tests.llm import texts
from tillworks.llm.queries import read_documents, word_piece_counts
from tillworks.llm.token_counts import (
    COUNT_COLUMNS,
    PieceAutomaton,
    count_tokens,
    load_sentencepiece_vocab,
)
from tillworks.llm.vocabularies import resolve_tokenizer_path

WORDPIECE_SETS = st.sets(st.text("abc", min_size=1, max_size=5), max_size=14)


def count_greedy_tokens(
    word: str, initial_pieces: set[str], suffix_pieces: set[str]
) -> int | None:
    count = 0
    while word:
        match_lengths = [
            len(piece)
            for piece in (suffix_pieces if count else initial_pieces)
            if word.startswith(piece)
        ]
        if not match_lengths:
            return None
        word, count = word[max(match_lengths) :], count + 1
    return count


@given(
    WORDPIECE_SETS,
    WORDPIECE_SETS,
    st.lists(st.text("abc", min_size=1, max_size=12), max_size=20),
)
@settings(deadline=None, database=None, max_examples=300)
def test_automaton_counts_match_greedy_tokenization(
    initial_pieces, suffix_pieces, words
):
    for suffix_pieces in (suffix_pieces, suffix_pieces | set("ab")):
        automaton = PieceAutomaton(initial_pieces, suffix_pieces)
        for word in words:
            assert automaton.pieces_in(word) == count_greedy_tokens(
                word, initial_pieces, suffix_pieces
            )


@pytest.fixture
def small_automaton(tmp_path) -> PieceAutomaton:
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n,\n##a\n##b\n##c\n##cdy\n##dz\n")
    return PieceAutomaton.from_file(str(tmp_path / "vocab.txt"))


def test_handles_edge_cases(spark, small_automaton):
    rows = [
        (1, "abcdz, abcd"),
        (1, "abcdz, abcd"),
        (None, "a" * 300_000),
        (2, None),
        (3, ""),
    ]
    docs = texts.with_conflicting_columns(texts.documents(spark, rows))
    counts_df = count_tokens(docs, small_automaton)
    assert collect_rows(counts_df.select("doc_id", *COUNT_COLUMNS)) == [
        (1, 3, 6, 1),
        (1, 3, 6, 1),
        (None, 1, 300_000, 0),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
    ]
    assert texts.preserves_conflicting_columns(counts_df.collect())
    assert count_tokens(texts.documents(spark, []), small_automaton).count() == 0


def test_query_matches_wordpiece_tokenizer(spark, sample_dir):
    initial_pieces, suffix_pieces = load_sentencepiece_vocab(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    pieces = dict.fromkeys(
        ["[UNK]", *initial_pieces, *(f"##{piece}" for piece in suffix_pieces)]
    )
    vocabulary = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    docs = read_documents(spark, sample_dir).collect()
    counts_df = word_piece_counts(spark, sample_dir)
    assert {row.doc_id: row.n_tokens for row in counts_df.collect()} == {
        doc.doc_id: len(tokenizer.encode(doc.text)) for doc in docs
    }
    assert "Exchange" not in get_executed_plan(counts_df)
