"""Near-duplicate document detection using banded MinHash LSH and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap for each MinHash
sample. Samples shared by two documents cancel in the XOR of their bitmaps, so its population
count estimates the number of differing samples. The estimate is most precise when few differ.

A second bitmap sketches the full shingle set. Its count is a lower bound on the number of
differing shingles, so it prunes pairs just below the threshold with no false negatives. The bound
is only tight when few shingles differ.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    coalesce,
    col,
    explode,
    least,
    min_by,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from tillworks.llm.columns import document_key, unique_column_name
from tillworks.llm.linking import (
    Similarity,
    get_pair_nodes,
    find_linked_components,
    with_contents,
)
from tillworks.llm.shingles import (
    SHINGLE_WORDS,
    to_list_array,
    mix64,
    compute_shingle_sets,
)
from tillworks.llm.sieve import bloom_filter_candidates, bloom_filter_non_matches
from tillworks.llm.words import apply_batched, lengths_to_offsets
from tillworks.operators.graph import label_by_min_node
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import (
    materialize,
    eager_shuffle_cleanup,
    materialize_and_release,
)

SIGNATURE = (
    "n_shingles long, digest binary, buckets array<long>,"
    " bitmap array<long>, set_bitmap array<long>"
)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings and signature computation.

    Documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``min_percent``. The other settings only tune the candidate search. With the defaults,
    banding misses 4 in a million pairs at exactly 75% similarity, and a ``margin`` of five standard
    errors on the sketch estimate misses even fewer. Every edge is verified on the full sets.
    """

    width: int = SHINGLE_WORDS
    min_percent: int = 75
    bands: int = 64
    rows: int = 6
    bitmap_words: int = 16
    margin: float = 0.13
    crowded_bucket: int = 32

    @property
    def samples(self) -> int:
        return self.bands * self.rows

    def expected_odd_bits(self, similarity: float) -> float:
        """Return the expected Hamming distance between two bitmaps at the given similarity."""
        num_bits = 64 * self.bitmap_words
        num_differing = 2 * self.samples * (1 - similarity)
        return num_bits / 2 * (1 - math.exp(-2 * num_differing / num_bits))

    def shingles(self, text: str) -> Column:
        return apply_batched(
            lambda texts: to_list_array(compute_shingle_sets(texts, self.width)),
            text,
            "array<long>",
        )

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle count, set digest, per-band buckets and two odd sketches."""
        shingle_sets = compute_shingle_sets(texts, self.width)
        samples = self._draw(shingle_sets)
        buckets = samples.reshape(len(shingle_sets), self.bands, self.rows).sum(axis=2)
        fields = {
            "n_shingles": pa.array(list(map(len, shingle_sets)), pa.int64()),
            "digest": pa.array(
                list(map(xxhash.xxh3_128_digest, shingle_sets)), pa.binary()
            ),
            "buckets": to_list_array(list(buckets.view(np.int64))),
            "bitmap": self._odd_sketches(list(samples.view(np.int64))),
            "set_bitmap": self._odd_sketches(shingle_sets),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _odd_sketches(self, hash_sets: list[np.ndarray]) -> pa.Array:
        """Build one bitmap per set, setting each bit that an odd number of hashes map to."""
        num_bits = 64 * self.bitmap_words
        parities = (
            np.bincount(hashes % num_bits, minlength=num_bits) & 1
            for hashes in hash_sets
        )
        return to_list_array(
            [np.packbits(parity).view(np.int64) for parity in parities]
        )

    def _draw(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash samples by hashing each permutation's id and minimum value."""
        offsets = lengths_to_offsets(list(map(len, shingle_sets)))
        non_empty = np.flatnonzero(np.diff(offsets))
        values = (
            np.concatenate([np.empty(0, np.int64), *shingle_sets]).astype(np.uint32) | 1
        )
        permutation_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        minima = np.zeros((len(shingle_sets), self.samples), np.uint64)
        permuted = np.empty_like(values)
        for sample, multiplier in enumerate(
            mix64(permutation_ids).astype(np.uint32) | 1
        ):
            np.multiply(values, multiplier, out=permuted)
            minima[non_empty, sample] = np.minimum.reduceat(
                permuted, offsets[non_empty]
            )
        return mix64(minima | (permutation_ids << 32))


def find_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the lowest id in the connected component, and that document is kept.
    Null texts and texts without words have no shingles and no edges. Texts may be of any length.
    Null ids sort first. Rows with the same id and text are treated as one document and get the
    same result. Other columns are ignored, and empty input produces an empty result.
    """
    return _assign_components(docs, settings).select(
        "node.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        (col("node") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Keep one unchanged row of ``docs`` per component found by ``find_near_duplicates``.

    Most documents have no duplicates and pass through without a shuffle. Among rows with the same
    id and text, the one that sorts first as JSON is kept, regardless of input order.
    """
    key = unique_column_name(docs, "document")
    components = _assign_components(docs, settings)
    counts = components.groupBy("node", "keeper").count()
    is_canonical = col("node") == col("keeper")
    duplicate_keys = counts.filter(~is_canonical | (col("count") > 1))
    duplicate_keys = materialize_and_release(
        duplicate_keys.select(col("node").alias(key), is_canonical.alias("stays")),
        components,
    )
    keyed_docs = docs.withColumn(key, document_key())
    keys_to_drop = duplicate_keys.filter(~col("stays")).select(key)
    retained = lookup(
        bloom_filter_candidates(keyed_docs, duplicate_keys, key),
        keys_to_drop,
        [key],
        "left_anti",
    )
    deduplicated = (
        retained.select(key, struct("*").alias("row"))
        .groupBy(key)
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
    return (
        bloom_filter_non_matches(keyed_docs, duplicate_keys, key)
        .union(deduplicated)
        .drop(key)
    )


def _assign_components(docs: DataFrame, settings: MinHash) -> DataFrame:
    """Return each row's ``node``, ``n_shingles`` and canonical document (``keeper``).

    Identical shingle sets are deduplicated before the search.
    """
    texts = docs.select(document_key().alias("node"), "text")
    signature = apply_batched(settings.signatures, "text", SIGNATURE).alias("signature")
    with eager_shuffle_cleanup(docs.sparkSession):
        signatures = materialize(
            texts.select("node", signature).select("node", "signature.*")
        )
        size = col("n_shingles")
        sketch = struct(
            size.alias("size"), size.alias("shared"), "bitmap", "set_bitmap"
        )
        representative = F.min(struct("node", sketch.alias("sketch"), "buckets")).alias(
            "first"
        )
        distinct = (
            signatures.filter(size > 0)
            .groupBy("digest")
            .agg(representative)
            .select("digest", "first.*")
        )
        distinct = materialize(distinct)
        signatures = materialize_and_release(
            signatures.select("node", "n_shingles", "digest"), signatures
        )
        labels = find_linked_components(distinct, _JaccardSimilarity(texts, settings))
        canonical_nodes = distinct.join(
            label_by_min_node(labels), "node", "left"
        ).select("digest", coalesce("smallest", "node").alias("keeper"))
        assignments = lookup(signatures, canonical_nodes, ["digest"], "left").select(
            "node", "n_shingles", coalesce("keeper", "node").alias("keeper")
        )
        return materialize_and_release(assignments, signatures, distinct, labels)


@dataclass(frozen=True)
class _JaccardSimilarity(Similarity):
    """Jaccard similarity of shingle sets.

    A sketch holds the set's ``size``, an upper bound on its overlap (``shared``) and both bitmaps.
    """

    texts: DataFrame
    settings: MinHash

    def close(self, left: Column, right: Column) -> Column:
        settings = self.settings
        sizes = (left["size"], right["size"])

        def hamming_distance(bitmap: str) -> Column:
            word_indices = range(settings.bitmap_words)
            return sum(
                bit_count(left[bitmap][i].bitwiseXOR(right[bitmap][i]))
                for i in word_indices
            )

        max_distance = settings.expected_odd_bits(
            settings.min_percent / 100 - settings.margin
        )
        return (
            self._suffices(least(left["shared"], right["shared"]), *sizes)
            & (hamming_distance("bitmap") <= max_distance)
            & self._suffices(
                shiftright(sum(sizes) - hamming_distance("set_bitmap"), 1), *sizes
            )
        )

    def confirm(self, pairs: DataFrame) -> DataFrame:
        contents = materialize(
            self._sets(get_pair_nodes(pairs)).dropDuplicates(["node"])
        )
        overlap = F.size(array_intersect("content_a", "content_b"))
        is_match = self._suffices(overlap, F.size("content_a"), F.size("content_b"))
        return materialize_and_release(
            with_contents(pairs, contents).filter(is_match).select("a", "b"), contents
        )

    def narrow(self, members: DataFrame) -> DataFrame:
        """Prune documents that only share boilerplate, to avoid comparing them pairwise.

        Only shingles that occur in several components can contribute to a cross-component overlap.
        Counting them for members of large buckets gives a guaranteed upper bound on that overlap.
        """
        is_large_bucket = col("total") > self.settings.crowded_bucket
        if members.filter(is_large_bucket).isEmpty():
            return members
        nodes = materialize(
            members.filter(is_large_bucket).select("node", "label").distinct()
        )
        shingle_sets = materialize_and_release(
            self._sets(nodes).dropDuplicates(["node"]).join(nodes, "node"), nodes
        )
        shingles = shingle_sets.select(
            "node", "label", explode("content").alias("shingle")
        )
        label_hash = xxhash64("label")
        shingle_flags = shingles.groupBy("shingle").agg(
            (F.min(label_hash) < F.max(label_hash)).alias("spread")
        )
        shared_counts = (
            lookup(shingles, shingle_flags.filter("spread"), ["shingle"])
            .groupBy("node")
            .count()
        )
        pruned_members = (
            members.filter(is_large_bucket)
            .join(shared_counts, "node")
            .filter(self._suffices(col("count"), col("sketch.size"), col("count")))
            .withColumn("sketch", col("sketch").withField("shared", col("count")))
        )
        return materialize_and_release(
            members.filter(~is_large_bucket).unionByName(pruned_members.drop("count")),
            shingle_sets,
        )

    def _sets(self, nodes: DataFrame) -> DataFrame:
        candidates = bloom_filter_candidates(self.texts, nodes, "node")
        return candidates.select(
            "node", self.settings.shingles("text").alias("content")
        )

    def _suffices(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        min_percent = self.settings.min_percent
        total_size = left_size.cast("long") + right_size
        return overlap.cast("long") * (100 + min_percent) >= total_size * min_percent
