"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

See Csirik et al. (2006), "On the Sum-of-Squares Algorithm for Bin Packing". The algorithm is
sequential, so the corpus is hashed into buckets of bounded size (the ``lane`` column), which are
packed in parallel.
"""

from __future__ import annotations

import os
import struct
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from tokenizers import Tokenizer

from tillworks.llm.vocabularies import TOKEN_ID_DTYPE, find_splittable_punctuation
from tillworks.llm.words import (
    WordCache,
    DictionaryEncodedWords,
    lengths_to_offsets,
    concat_segments,
    get_offsets,
    iter_slices,
)
from tillworks.llm.workers import release_memory, ship_package

CHUNK_SCHEMA = "doc_id long, doc_tokens long, start long, ids binary"
PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
# Number of low bits in a sequence id for its index within the bucket. High bits hold the bucket.
SEQUENCE_BITS = 32


class Windows:
    """Context windows of one bucket. ``counts[level]`` counts open windows at that fill level."""

    def __init__(self, size: int):
        self.size, self.opened, self.free = size, 0, 0
        self.counts = np.zeros(size + 1, np.int64)
        self._at_level: dict[int, list[int]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level where adding ``length`` tokens minimises the sum of squared counts.

        Level 0 opens a new window. Empty and full windows are excluded from the sum. Ties go to
        the higher level.
        """
        source_counts = self.counts[: self.size - length + 1]
        cost_delta = 2 * (self.counts[length:] - source_counts) + 2
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def emptiest_level(self) -> int:
        """Return the lowest fill level of any open window, or 0 if none is open."""
        return int((self.counts > 0).argmax())

    def add(self, level: int, length: int) -> int:
        """Add ``length`` tokens to a window at the given fill level and return its index."""
        if level:
            window = self._at_level[level].pop()
            self.counts[level] -= 1
        else:
            window = self.opened
            self.opened += 1
            self.free += self.size
        self.free -= length
        if level + length < self.size:
            self._at_level[level + length].append(window)
            self.counts[level + length] += 1
        return window


def place(
    lengths: Sequence[int], size: int, fill_gaps: bool = True
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (item index, offset in item, length, window, offset in window) for each piece.

    Items are placed in order without splitting. With ``fill_gaps``, once all remaining items fit
    in the free capacity, they are split to fill it, largest gap first.
    """
    windows = Windows(size)
    remaining_tokens = sum(lengths)
    for item_index, length in enumerate(lengths):
        can_split = fill_gaps and remaining_tokens <= windows.free
        item_offset = 0
        while item_offset < length:
            level = (
                windows.emptiest_level() if can_split else windows.best_level(length)
            )
            piece_length = min(length - item_offset, size - level)
            yield item_index, item_offset, piece_length, windows.add(
                level, piece_length
            ), level
            item_offset += piece_length
        remaining_tokens -= length


class _DocumentChunker:
    """Tokenizes documents and splits them into chunks at each multiple of the window size."""

    def __init__(self, tokenizer_path: str, size: int, eos_id: int):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._size = size
        self._end = struct.pack("<I", eos_id)
        self._marks, self._memo = find_splittable_punctuation(
            self._tokenizer
        ), WordCache(self._encode_runs)

    def _encode_runs(self, segments: list[str]) -> list[bytes]:
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(
            segments, add_special_tokens=False
        )
        return [
            struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
        ]

    def cut(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        words = DictionaryEncodedWords.with_leading_spaces(
            docs["text"].fill_null(""), self._marks
        )
        encoded_words = pa.concat_arrays([self._memo(words), pa.array([self._end])])
        index = np.insert(words.index, words.bounds[1:], len(encoded_words) - 1)
        ids = concat_segments(
            encoded_words, index, words.bounds + np.arange(len(words.bounds))
        )
        doc_tokens = _count_tokens(ids)
        num_chunks = -(-doc_tokens // self._size)
        doc_index = np.repeat(np.arange(len(doc_tokens)), num_chunks)
        start = (
            np.arange(len(doc_index)) - lengths_to_offsets(num_chunks)[doc_index]
        ) * self._size
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_index),
                "doc_tokens": doc_tokens[doc_index],
                "start": start,
                "ids": _rechunk_ids(
                    ids, np.minimum(doc_tokens[doc_index] - start, self._size)
                ),
            }
        )


def _count_tokens(ids: pa.Array) -> np.ndarray:
    return pc.binary_length(ids).to_numpy().astype(np.int64) // TOKEN_ID_DTYPE.itemsize


def _rechunk_ids(ids: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Regroup token ids into chunks of the given lengths, preserving their order."""
    old_offsets = get_offsets(ids)
    offsets = (
        old_offsets[0] + lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
    ).astype(old_offsets.dtype)
    buffers = [None, pa.py_buffer(offsets), ids.buffers()[2]]
    return pa.Array.from_buffers(ids.type, len(lengths), buffers)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    size: int = 2048,
    eos_id: int = 1,
    lane_bytes: int = 16 << 20,
    fill_gaps: bool = True,
) -> DataFrame:
    """Pack documents into sequences of at most ``size`` tokens, returning one row per piece.

    Each document is encoded as its token ids followed by ``eos_id``, ``doc_tokens`` in total. A
    piece's ``ids`` holds ``length`` tokens beginning at ``start``, placed at ``offset`` in
    ``sequence_id``. Long documents are split into full windows and a remainder. With
    ``fill_gaps``, the last few documents of each bucket are also split, leaving less than one
    window of padding per ``lane_bytes`` of text.

    Null or empty text encodes to just ``eos_id``, and empty input produces no pieces. All rows are
    packed, including duplicates and rows with a null id. Other columns are ignored. The result is
    independent of row order, so task retries are deterministic.
    """
    ship_package(docs.sparkSession)
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    # Add a fixed per-row overhead so that empty texts also count towards the bucket size.
    total_bytes = (
        texts_df.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 64)).first()[0] or 0
    )
    chunker = docs.sparkSession.sparkContext.broadcast(
        _DocumentChunker(tokenizer_path, size, eos_id)
    )

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                chunker.value.cut(batch[row_slice])
                for row_slice in iter_slices(batch["text"])
            )

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        release_memory()
        sort_keys = [
            (name, "ascending")
            for name in ("ticket", "doc_id", "start", "doc_tokens", "ids")
        ]
        chunks = bucket.sort_by(sort_keys).combine_chunks().to_batches()[0]
        placements = list(place(_count_tokens(chunks["ids"]).tolist(), size, fill_gaps))
        chunk_index, chunk_offset, length, window, offset = np.array(
            placements, np.int64
        ).T
        return pa.table(
            {
                "doc_id": chunks["doc_id"].take(chunk_index),
                "start": chunks["start"].to_numpy()[chunk_index] + chunk_offset,
                "length": length,
                "doc_tokens": chunks["doc_tokens"].take(chunk_index),
                "sequence_id": (chunks["lane"][0].as_py() << SEQUENCE_BITS) + window,
                "offset": offset,
                "ids": _rechunk_ids(chunks["ids"], length),
            }
        )

    return (
        texts_df.mapInArrow(chunk_documents, CHUNK_SCHEMA)
        .withColumn("ticket", xxhash64("doc_id", "start", "ids"))
        .withColumn("lane", pmod("ticket", lit(total_bytes // lane_bytes + 1)))
        .groupBy("lane")
        .applyInArrow(pack_bucket, PIECE_SCHEMA)
    )
