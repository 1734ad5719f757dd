"""Word-level operations on Arrow batches of texts.

Words repeat in natural text, so a task processes each distinct word of a batch once in Python
and maps the results back to the texts with vectorized operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillworks.llm.workers import release_memory, ship_package

# Intermediate arrays take about 30 bytes per byte of text, so batches are processed in slices.
SLICE_BYTES = 2 << 20
# Per-row overhead added to the text size, since results such as sketches also take memory.
ROW_BYTES = 512
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_BYTES = [
    chr(code).encode()[-2] for code in range(128, 0x3001) if chr(code).isspace()
]


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` each, never splitting an individual value.

    Unused memory is released after each slice is processed.
    """
    sizes = pc.binary_length(values).fill_null(0).to_numpy() + ROW_BYTES
    starts = np.cumsum(sizes) - sizes
    split_points = np.flatnonzero(np.diff(starts // max_bytes)) + 1
    for bounds in pairwise([0, *split_points.tolist(), len(values)]):
        yield slice(*bounds)
        release_memory()


def apply_batched(
    func: Callable[[pa.Array], pa.Array], column: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to a string or binary column in slices, passing nulls as empty values."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[row_slice].fill_null("")) for row_slice in iter_slices(batch)]
        )

    return _apply_arrow_udf(process_batch, column, return_type)


def apply_streamed(
    func: Callable[[pa.Array], pa.Array], column: Column | str, return_type: str
) -> Column:
    """Like ``apply_batched``, but for large results: emit each slice before computing the next.

    Unlike with ``apply_batched``, multiple calls cannot share one Python worker.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                func(batch[row_slice].fill_null("")) for row_slice in iter_slices(batch)
            )

    return _apply_arrow_udf(process_batches, column, return_type)


def _apply_arrow_udf(func: Callable, column: Column | str, return_type: str) -> Column:
    ship_package(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer doesn't inline it into every expression using it.
    return arrow_udf(func, return_type).asNondeterministic()(column)


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return each string or binary value's offset in the data buffer, plus the final end offset."""
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    offsets = np.frombuffer(
        values.buffers()[1], np.int64 if is_large_type else np.int32
    )
    return offsets[values.offset : values.offset + len(values) + 1]


def binary_to_numpy(values: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    """View the concatenated bytes of all binary values as a NumPy array of ``dtype``."""
    offsets = get_offsets(values)
    return np.frombuffer((values.buffers()[2] or b"")[offsets[0] : offsets[-1]], dtype)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """Dictionary-encoded words of a batch: text i is ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> DictionaryEncodedWords:
        """Split texts on ASCII whitespace, dropping empty words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        flat_words = word_lists.flatten()
        bounds = word_lists.offsets.to_numpy().astype(np.int64)
        is_nonempty = pc.not_equal(pc.binary_length(flat_words), 0)
        empty_indices = np.flatnonzero(~is_nonempty.to_numpy(zero_copy_only=False))
        return cls._of(
            flat_words.filter(is_nonempty),
            bounds - np.searchsorted(empty_indices, bounds),
        )

    @classmethod
    def with_leading_spaces(
        cls, texts: pa.Array, punctuation: str = ""
    ) -> DictionaryEncodedWords:
        """Split texts into words, keeping leading whitespace so they concatenate to the original.

        Any ASCII character in ``punctuation`` also starts a new word when it follows a-z.
        """
        offsets = get_offsets(texts)
        data = texts.buffers()[2] or pa.py_buffer(b"")
        raw = binary_to_numpy(texts, np.uint8)
        splits = (
            np.flatnonzero(((raw[1:] == 32) | (raw[1:] == 10)) & (raw[:-1] > 32)) + 1
        )
        non_ascii = np.flatnonzero(raw[splits - 1] > 127)
        splits = np.delete(
            splits, non_ascii[np.isin(raw[splits[non_ascii] - 2], UNICODE_SPACE_BYTES)]
        )
        is_word_start = np.zeros(len(raw) + 1, bool)
        is_word_start[splits] = is_word_start[offsets - offsets[0]] = True
        for byte in punctuation.encode():
            positions = np.flatnonzero(raw[1:] == byte)
            is_word_start[
                positions[(raw[positions] >= ord("a")) & (raw[positions] <= ord("z"))]
                + 1
            ] = True
        starts = np.flatnonzero(is_word_start) + offsets[0]
        buffers = [None, pa.py_buffer(starts), data]
        flat_words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers)
        return cls._of(flat_words, np.searchsorted(starts, offsets))

    @classmethod
    def _of(cls, flat_words: pa.Array, bounds: np.ndarray) -> DictionaryEncodedWords:
        encoded = flat_words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def once_per_text(self) -> DictionaryEncodedWords:
        """Deduplicate the words within each text. Word order is not preserved."""
        text_keys = np.arange(len(self.bounds), dtype=np.int64) << 32
        pairs = np.sort(np.repeat(text_keys[:-1], np.diff(self.bounds)) | self.index)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return DictionaryEncodedWords(
            self.distinct, pairs.astype(np.int32), np.searchsorted(pairs, text_keys)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one row per distinct word, over the words of each text."""
        nonempty_indices = np.flatnonzero(np.diff(self.bounds))
        sums = np.zeros((len(self.bounds) - 1, values.shape[1]))
        for i, column_values in enumerate(values.T.astype(float)):
            sums[nonempty_indices, i] = np.add.reduceat(
                column_values[self.index], self.bounds[nonempty_indices]
            )
        return sums


def concat_segments(
    values: pa.Array, indices: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Concatenate the binary ``values`` for each segment of ``indices`` delimited by ``bounds``."""
    selected = values.take(indices)
    offsets = pa.py_buffer(get_offsets(selected)[bounds])
    return pa.Array.from_buffers(
        selected.type, len(bounds) - 1, [None, offsets, selected.buffers()[2]]
    )


class WordCache:
    """A per-worker cache of binary results keyed by word, using about 70 MB.

    A word's hash maps to a slot, which points to the entry last written to it. Entries are stored
    contiguously in one buffer, and the cache is reset when that is full.
    """

    SLOTS, ENTRIES, BYTES = 1 << 22, 1 << 21, 32 << 20

    def __init__(self, compute: Callable[[list[str]], list[bytes]]):
        self._compute = compute
        self._count = 0

    def __call__(self, words: DictionaryEncodedWords) -> pa.Array:
        """Return the result for each distinct word, computing any cache misses."""
        if not self._count:
            self._clear()
        hashes = words.hashes()
        entries = self._entry_in_slot[hashes % self.SLOTS]
        misses = np.flatnonzero((self._hashes[entries] != hashes) | (entries == 0))
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        cached = pa.Array.from_buffers(pa.binary(), self._count, buffers).take(entries)
        if not len(misses):
            return cached
        uncached_words = (
            words.distinct.take(misses).to_numpy(zero_copy_only=False).tolist()
        )
        computed = pa.array(self._compute(uncached_words), pa.binary())
        self._remember(hashes[misses], computed)
        indices = np.arange(len(cached))
        indices[misses] = len(cached) + np.arange(len(misses))
        return pa.concat_arrays([cached, computed]).take(indices)

    def _clear(self) -> None:
        self._entry_in_slot = np.zeros(self.SLOTS, np.int32)
        self._hashes = np.zeros(self.ENTRIES, np.uint64)
        self._offsets = np.zeros(self.ENTRIES + 1, np.int32)
        self._data = np.zeros(self.BYTES, np.uint8)
        self._count = 1

    def _remember(self, hashes: np.ndarray, results: pa.Array) -> None:
        start = self._count
        end = self._count + len(hashes)
        offsets = get_offsets(results).astype(np.int64) + self._offsets[start]
        if end > self.ENTRIES or offsets[-1] > self.BYTES:
            self._count = 0
            return
        self._data[offsets[0] : offsets[-1]] = binary_to_numpy(results, np.uint8)
        self._offsets[start : end + 1] = offsets
        self._hashes[start:end], self._count = hashes, end
        self._entry_in_slot[hashes % self.SLOTS] = np.arange(start, end)
