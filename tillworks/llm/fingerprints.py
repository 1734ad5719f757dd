"""Document fingerprints: the k smallest hashes of a text's word shingles.

This bottom-k sketch is a uniform sample of the shingle set, and sketches can be merged to get
the sketch of a union (Broder, 1997; Beyer et al., 2007). A sketch is a sorted array of longs.
If it has fewer than k entries, it contains the whole set and all estimates from it are exact.

Sketches must be built with the same ``k`` and ``width`` to be compared or merged.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    row_number,
    size,
    sort_array,
    try_divide,
    when,
)

from tillworks.llm.columns import unique_column_name, bind_once
from tillworks.llm.shingles import SHINGLE_WORDS, to_list_array, compute_shingle_sets
from tillworks.llm.words import apply_batched

SKETCH_SIZE = 128


def fingerprint(
    text: Column | str, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a full text of any length, independent of other columns and rows.

    Identical texts have identical sketches. Null text or text with no words gives an empty sketch.
    """

    def compute_bottom_k(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [hashes[:k] for hashes in compute_shingle_sets(texts, width)]
        )

    return apply_batched(compute_bottom_k, text, "array<long>")


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches(
    df: DataFrame,
    keys: Sequence[str],
    sketch_col: str = "fingerprint",
    k: int = SKETCH_SIZE,
) -> DataFrame:
    """Group by ``keys`` and merge ``sketch_col``, e.g. chapter sketches into one per book.

    Chunks that overlap by ``width - 1`` words merge to exactly the sketch of the full text.
    Null keys form their own group, and a null sketch is treated as empty. Spark applies the rank
    limit within each task first, so a task emits at most k distinct hashes for a hot key.
    """
    hash_col = unique_column_name(df, "hash")
    rank_col = unique_column_name(df, "rank")
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last(hash_col))
    return (
        df.select(*keys, explode_outer(sketch_col).alias(hash_col))
        .distinct()
        .withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) <= k)
        .groupBy(*keys)
        .agg(sort_array(collect_list(hash_col)).alias(sketch_col))
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, or return 1 if both are empty."""
    intersection = array_intersect(left, right)
    return bind_once(
        merge(left, right, k), lambda sample: _overlap_fraction(sample, intersection)
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query``'s shingles in ``reference``; 1 if ``query`` is empty.

    Only hashes within the range covered by the ``reference`` sketch can be compared. If there are
    none, because the reference set is much larger, the result is null.
    """
    hashes_in_range = F.filter(
        query, lambda x: (size(reference) < k) | (x <= get(reference, k - 1))
    )
    return bind_once(
        hashes_in_range,
        lambda sample: when(
            (size(sample) > 0) | (size(query) == 0),
            _overlap_fraction(sample, reference),
        ),
    )


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash (KMV estimator)."""
    range_fraction = get(sketch, k - 1) / 2.0**64 + 0.5
    return when(size(sketch) < k, size(sketch)).otherwise(
        try_divide(lit(k - 1), range_fraction)
    )


def format_sketch(sketch: Column) -> Column:
    """Format the sketch as a comma-separated string of decimal integers."""
    return array_join(sketch.cast("array<string>"), ",")


def _overlap_fraction(sample: Column, reference: Column) -> Column:
    overlap_count = size(array_intersect(sample, reference))
    return when(size(sample) == 0, 1.0).otherwise(overlap_count / size(sample))
