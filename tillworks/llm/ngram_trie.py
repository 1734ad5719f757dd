"""A single n-gram model shard, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

Level m stores the m-grams in sorted order. ``pointers`` holds the offset of each parent node's
children. ``words`` holds each node's last word, offset by the last value before its context's
range so that the whole level is increasing. Both are Elias-Fano sequences.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa

from tillworks.llm.array_codec import serialize_arrays, deserialize_arrays
from tillworks.llm.elias_fano import EliasFano
from tillworks.llm.words import lengths_to_offsets

ABSENT = -1
# Dequantisation table for 8-bit codes: 1 down to 1e-12, with the finest steps near 1, then 0.
PROBABILITIES = np.append(10 ** (-12 * np.linspace(0, 1, 255) ** 2), 0)
CERTAIN, IMPOSSIBLE = 0, 255


def quantise_probabilities(probabilities: np.ndarray) -> np.ndarray:
    scaled_neg_log = np.clip(-np.log10(probabilities) / 12, 0, 1)
    return np.rint(254 * np.sqrt(scaled_neg_log)).astype(np.uint8)


@dataclass(frozen=True)
class Prefixes:
    """The distinct prefixes of a batch of n-grams, sorted within each level.

    Each level stores every prefix's parent index and the index of its last word in the sorted
    ``word_ids``. ``leaves`` maps each input n-gram to its index in the last level.
    """

    word_ids: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    @classmethod
    def of(cls, columns: Sequence[np.ndarray]) -> Prefixes:
        encoded = (
            pa.chunked_array(columns, pa.int64()).dictionary_encode().combine_chunks()
        )
        word_ids, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        levels, leaves = [], 0
        for column in encoded.indices.to_numpy().reshape(len(columns), -1):
            keys, leaves = np.unique(
                leaves * len(word_ids) + ranks[column], return_inverse=True
            )
            levels.append(
                tuple(part.astype(np.int32) for part in np.divmod(keys, len(word_ids)))
            )
        return cls(word_ids, levels, leaves)

    def first_ids(self) -> np.ndarray:
        """Return the id of each n-gram's first word."""
        ids = self.word_ids[self.levels[0][1]]
        for parents, _ in self.levels[1:]:
            ids = ids[parents]
        return ids[self.leaves]

    def totals(self, counts: np.ndarray) -> list[np.ndarray]:
        """Sum the n-gram ``counts`` by prefix at each level."""
        totals = [np.bincount(self.leaves, counts)]
        for parents, _ in reversed(self.levels[1:]):
            totals.insert(0, np.bincount(parents, totals[0]))
        return totals


@dataclass(frozen=True)
class TrieLevel:
    """One trie level. Each ``values`` array has an entry per node, then one for absent nodes."""

    pointers: EliasFano
    words: EliasFano
    values: list[np.ndarray]

    @classmethod
    def of(
        cls,
        num_contexts: int,
        parents: np.ndarray,
        words: np.ndarray,
        values: list[np.ndarray],
    ) -> TrieLevel:
        is_first_child = np.diff(parents, prepend=ABSENT) > 0
        deltas = np.where(is_first_child, words + 1, np.diff(words, prepend=0))
        pointers = lengths_to_offsets(
            np.bincount(parents, minlength=max(num_contexts, 1))
        )
        return cls(
            EliasFano.of(pointers), EliasFano.of(lengths_to_offsets(deltas)), values
        )

    def successors(
        self, contexts: np.ndarray, parents: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return the child node of ``contexts[parents]`` for each of ``words``, or ``ABSENT``."""
        clamped = np.maximum(contexts, 0)
        base = self.words.at(self.pointers.at(clamped))
        end = self.pointers.at(clamped + 1)
        index, is_match = self.words.successor(base[parents] + words + 1)
        found = (
            is_match
            & (index <= end[parents])
            & (contexts[parents] != ABSENT)
            & (words != ABSENT)
        )
        return np.where(found, index - 1, ABSENT)


@dataclass(frozen=True)
class NgramTrie:
    """An n-gram trie. Level 1 stores each word's count class. Higher levels store quantised,
    smoothed conditional probabilities and, except for the last level, backoff weights.
    """

    word_ids: np.ndarray
    levels: list[TrieLevel]

    @classmethod
    def build(
        cls,
        prefixes: Prefixes,
        counts: np.ndarray,
        unigrams: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
        backoff: Callable[[np.ndarray], np.ndarray],
    ) -> NgramTrie:
        """Build a trie from the n-grams with non-zero counts.

        ``unigrams`` maps word ids and their counts in this shard to corpus counts and count
        classes. ``backoff`` maps a context's count to the probability mass reserved for backoff.
        """
        levels = []
        node_indices = np.zeros(1, np.int64)
        context_counts = np.ones(1)
        for (parents, words), totals in zip(prefixes.levels, prefixes.totals(counts)):
            seen = totals > 0
            parents = node_indices[parents[seen]]
            words = words[seen]
            totals = totals[seen]
            if not levels:
                totals, classes = unigrams(prefixes.word_ids[words], totals)
                values = [np.append(classes, 0).astype(np.uint32)]
            else:
                scale = (1 - backoff(context_counts)) / context_counts
                values = [
                    np.append(
                        quantise_probabilities(totals * scale[parents]),
                        np.uint8(IMPOSSIBLE),
                    )
                ]
                if len(levels) + 1 < len(prefixes.levels):
                    values.append(
                        np.append(
                            quantise_probabilities(backoff(totals)), np.uint8(CERTAIN)
                        )
                    )
            levels.append(TrieLevel.of(len(context_counts), parents, words, values))
            node_indices = np.cumsum(seen) - 1
            context_counts = totals
        return cls(prefixes.word_ids, levels)

    def to_bytes(self) -> bytes:
        arrays = [self.word_ids, np.array([len(level.values) for level in self.levels])]
        for level in self.levels:
            arrays += [*level.pointers, *level.words, *level.values]
        return serialize_arrays(arrays)

    @classmethod
    def mapped(cls, data: bytes, temp_dir: str | None = None) -> NgramTrie:
        """Memory-map ``to_bytes`` output for in-place lookups, using an unnamed file in
        ``temp_dir`` if given, or else an anonymous mapping. Either is released with the trie.
        """
        if temp_dir:
            with tempfile.TemporaryFile(dir=temp_dir) as file:
                file.write(data)
                file.flush()
                buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        else:
            buffer = mmap.mmap(-1, len(data))
            buffer.write(data)
        arrays = iter(deserialize_arrays(buffer))
        word_ids, value_counts = islice(arrays, 2)

        def read_sequence() -> EliasFano:
            return EliasFano(*islice(arrays, len(EliasFano._fields)))

        levels = [
            TrieLevel(read_sequence(), read_sequence(), list(islice(arrays, n)))
            for n in value_counts
        ]
        return cls(word_ids, levels)

    def look_up(self, prefixes: Prefixes) -> list[np.ndarray]:
        """Return all values along each n-gram's path, from the first level to the last."""
        indices = np.searchsorted(self.word_ids, prefixes.word_ids)
        is_known = np.append(self.word_ids, ABSENT)[indices] == prefixes.word_ids
        local_word_indices = np.where(is_known, indices, ABSENT)
        nodes, results = np.zeros(1, np.int64), []
        for level, (parents, words) in zip(self.levels, prefixes.levels):
            nodes = level.successors(nodes, parents, local_word_indices[words])
            results = [values[parents] for values in results] + [
                arr[nodes] for arr in level.values
            ]
        return [values[prefixes.leaves] for values in results]
