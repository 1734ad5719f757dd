"""Find and replace text spans within a row, using only built-in Spark functions.

Positions are zero-based code point offsets, and a span's ``end`` is exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillworks.llm.columns import bind_once

SCAN_BLOCK_SIZE = 128
CONTEXT_CHARS = 32
UTF32_BOM = (0xFEFF).to_bytes(4, "big")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the cumulative results of ``combine`` over an array of longs.

    Appending copies the array, so results are built in small blocks and flattened at the end.
    """

    def last(array: Column) -> Column:
        return element_at(array, -1)

    def append_result(acc: Column, value: Column) -> Column:
        return array_append(acc, combine(last(acc), value))

    def scan_in_blocks(array: Column) -> Column:
        def append_block(blocks: Column, offset: Column) -> Column:
            block = F.slice(array, offset + 1, SCAN_BLOCK_SIZE)
            results = aggregate(block, F.array(last(last(blocks))), append_result)
            return array_append(blocks, F.slice(results, 2, SCAN_BLOCK_SIZE))

        offsets = sequence(lit(0), size(array), lit(SCAN_BLOCK_SIZE))
        return aggregate(
            offsets, lit([[0]]).cast("array<array<long>>"), append_block, flatten
        )

    return bind_once(values, scan_in_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches. ``pattern`` must not match the empty string.

    Each match has a ``start``, ``end`` and ``value``, plus short ``before`` and ``after`` context.
    Spark does not report match offsets, so they are accumulated from the match and gap lengths.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return bind_once(
            prefix_scan(lengths, operator.add),
            lambda ends: transform(
                values,
                lambda value, i: struct(
                    (ends[i + 1] - length(value)).alias("start"),
                    ends[i + 1].alias("end"),
                    value.alias("value"),
                    right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                    left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
                ),
            ),
        )

    def locate_matches(values: Column) -> Column:
        spans = bind_once(split(text, pattern), lambda gaps: build_spans(values, gaps))
        return when(size(values) > 0, spans).otherwise(F.array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Replace ``spans`` in ``text``, merging those that overlap.

    A merged group uses the replacement for its earliest span, with ties going to the longest.
    """

    def rebuild_text(
        sorted_spans: Column, max_ends: Column, utf32_text: Column
    ) -> Column:
        # UTF-32 allows constant-time indexing, whereas UTF-8 needs a scan up to the position.
        def slice_text(start: Column, end: Column) -> Column:
            part = utf32_text.substr(
                (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return decode(concat(lit(UTF32_BOM), part), "UTF-32")

        def build_segment(entry: Column, i: Column) -> Column:
            start = entry["start"]
            replacement = replacement_fn(entry["span"])
            return when(
                start >= max_ends[i],
                concat(slice_text(max_ends[i], start), replacement),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def add_sort_key(span: Column) -> Column:
        return struct(span["start"].alias("start"), -span["end"], span.alias("span"))

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        return bind_once(
            prefix_scan(sorted_spans["span"]["end"], greatest),
            lambda ends: bind_once(
                encode(text, "UTF-32"),
                lambda utf32: rebuild_text(sorted_spans, ends, utf32),
            ),
        )

    replaced = bind_once(
        sort_array(transform(spans, add_sort_key)), replace_sorted_spans
    )
    return when(size(spans) > 0, replaced).otherwise(text)
