"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

This is the LinMaxMatch automaton (Song et al., 2021, "Fast WordPiece Tokenization"), with each
node's list of popped tokens reduced to its length.
"""

from __future__ import annotations

import struct
from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.llm.columns import with_struct_fields
from tillworks.llm.words import (
    WordCache,
    DictionaryEncodedWords,
    apply_batched,
    binary_to_numpy,
)

WORD_START, INSIDE_WORD, NO_LINK = 0, 1, -1
COUNT_COLUMNS = ["n_words", "n_tokens", "n_unknown"]
# By WordPiece convention, every punctuation mark and ASCII symbol is a separate word.
PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
WORD_PATTERN = regex.compile(rf"[{PUNCTUATION}]|[^\p{{White_Space}}{PUNCTUATION}]+")


class PieceAutomaton:
    """A trie of word-initial and continuation pieces, with failure links.

    When a node has no edge for the next character, greedy matching emits ``popped[node]`` tokens
    and resumes from ``failure[node]``, so it never backtracks over the input.
    """

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(INSIDE_WORD, piece) for piece in continuation_pieces
        }
        self.failure = [NO_LINK] * len(self.edges)
        self.popped = [0] * len(self.edges)
        self._link(terminal_nodes)
        self._memo = WordCache(self._count_runs)

    @classmethod
    def from_file(cls, path: str) -> PieceAutomaton:
        """Load a SentencePiece ``.model``, or a file with one piece per line and ``##`` prefixes."""
        if path.endswith(".model"):
            return cls(*load_sentencepiece_vocab(path))
        with open(path, encoding="utf-8") as file:
            pieces = file.read().split("\n")
        return cls(
            [piece for piece in pieces if not piece.startswith("##")],
            [piece[2:] for piece in pieces if piece.startswith("##")],
        )

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self.edges[node]:
                self.edges[node][character] = len(self.edges)
                self.edges.append({})
            node = self.edges[node][character]
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        queue = deque([WORD_START, INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = INSIDE_WORD, 1
                    continue
                link = self.failure[parent]
                popped = self.popped[parent]
                while link != NO_LINK and character not in self.edges[link]:
                    link, popped = self.failure[link], popped + self.popped[link]
                if link != NO_LINK:
                    self.failure[node], self.popped[node] = (
                        self.edges[link][character],
                        popped,
                    )

    def pieces_in(self, word: str) -> int | None:
        """Count the longest-match-first pieces in ``word``, or return None if tokenization fails."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        node, count = WORD_START, 0
        for character in word:
            while character not in edges[node]:
                node, count = failure[node], count + popped[node]
                if node == NO_LINK:
                    return None
            node = edges[node][character]
        while node not in (INSIDE_WORD, NO_LINK):
            node, count = failure[node], count + popped[node]
        return count if node == INSIDE_WORD else None

    def count(self, texts: pa.Array) -> pa.Array:
        words = DictionaryEncodedWords.between_spaces(texts)
        counts = binary_to_numpy(self._memo(words), np.int32)
        totals = words.totals(counts.reshape(-1, len(COUNT_COLUMNS))).astype(np.int64)
        return pa.StructArray.from_arrays(list(totals.T), COUNT_COLUMNS)

    def _count_runs(self, runs: list[str]) -> list[bytes]:
        packed_counts = []
        for run in runs:
            piece_counts = [self.pieces_in(word) for word in WORD_PATTERN.findall(run)]
            n_unknown = piece_counts.count(None)
            n_tokens = sum(filter(None, piece_counts)) + n_unknown
            packed_counts.append(
                struct.pack("3i", len(piece_counts), n_tokens, n_unknown)
            )
        return packed_counts


def load_sentencepiece_vocab(path: str) -> tuple[list[str], list[str]]:
    """Return the word-initial and continuation text pieces of a SentencePiece model.

    Single-character pieces also count as word-initial, since they can follow a standalone word
    boundary marker.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    continuation_pieces = [piece for piece in pieces if "▁" not in piece]
    initial_pieces = [
        piece[1:] for piece in pieces if piece[0] == "▁" and piece.strip("▁")
    ]
    return (
        initial_pieces + [piece for piece in continuation_pieces if len(piece) == 1],
        continuation_pieces,
    )


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Add each text's ``n_words``, ``n_tokens`` and ``n_unknown``, without a shuffle.

    A word that cannot be tokenized counts as one unknown token. Words and texts may have any
    length; null and empty texts count 0. Rows are counted independently, including duplicates.
    Other columns pass through, except those that the new ones replace.
    """
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(automaton)
    return_type = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts = apply_batched(
        lambda texts: broadcast_automaton.value.count(texts), col("text"), return_type
    )
    return with_struct_fields(docs, counts, COUNT_COLUMNS)
