"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.words import DictionaryEncodedWords, lengths_to_offsets

SHINGLE_WORDS = 5
# The multipliers of the SplitMix64 finaliser.
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    for multiplier in MIX_MULTIPLIERS:
        values = (values ^ (values >> 31)) * multiplier
    return values ^ (values >> 31)


def compute_shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = DictionaryEncodedWords.between_spaces(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles don't cross text boundaries.
    padded = np.insert(
        words.hashes()[words.index], np.repeat(words.bounds[1:], width), 0
    )
    hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for offset in range(width):
        hashes ^= hashes >> 29
        hashes *= MIX_MULTIPLIERS[0]
        hashes += padded[offset : offset + len(hashes)]
    hashes = mix64(hashes).view(np.int64)
    lengths = np.diff(words.bounds)
    starts = words.bounds[:-1] + width * np.arange(len(lengths))
    ends = starts + np.maximum(lengths - width + 1, lengths > 0)
    return [_sorted_distinct(hashes[start:end]) for start, end in zip(starts, ends)]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def to_list_array(shingle_sets: list[np.ndarray]) -> pa.Array:
    """Convert shingle sets to an Arrow ``list<int64>`` array."""
    offsets = lengths_to_offsets([len(values) for values in shingle_sets]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int64), *shingle_sets])
    )
