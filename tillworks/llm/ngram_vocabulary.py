"""Training corpus vocabulary, shared by all tasks of an n-gram job."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from tillworks.llm.words import DictionaryEncodedWords, iter_slices
from tillworks.llm.workers import ship_package
from tillworks.sources.scratch import materialized, eager_shuffle_cleanup

BLOCK_BYTES = 8 << 20
# End-of-text token id. When used as context, it marks the start of a text.
END = 0
# Frequent words have ids below this limit. Other ids are 62 hash bits with RARE_WORD_FLAG set.
SHORT_ID_LIMIT = 1 << 24
RARE_WORD_FLAG = 1 << 62


def tokenize_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return DictionaryEncodedWords.between_spaces(pc.ascii_lower(texts))


class Vocabulary(NamedTuple):
    """Short ids for the most frequent words, plus the distinct word count values.

    Other words are counted and modelled in the same way, but use longer ids. A count's class is
    its index in ``counts``, and N tokens yield fewer than sqrt(2 N) + 2 classes. Together with
    ``max_frequent``, this bounds the data sent to the executors.
    """

    hashes: np.ndarray
    ids: np.ndarray
    class_of_id: np.ndarray
    counts: np.ndarray
    words_in_class: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame, max_frequent: int) -> Vocabulary:
        """Build the vocabulary by counting all words in the ``text`` column."""
        ship_package(docs.sparkSession)
        partial_df = docs.select("text").mapInArrow(_count_words, "hash long, n long")
        spark = docs.sparkSession
        totals_df = partial_df.groupBy("hash").agg(F.sum("n").alias("n"))
        with eager_shuffle_cleanup(spark), materialized(
            spark, totals_df
        ) as word_counts_df:
            classes = word_counts_df.groupBy("n").count().toArrow().sort_by("n")
            counts, words_in_class = (
                np.append(0, column) for column in classes.columns
            )
            words_at_or_above = np.cumsum(words_in_class[::-1])[::-1]
            cutoff = counts[
                words_at_or_above > min(max_frequent, SHORT_ID_LIMIT - 1)
            ].max(initial=0)
            frequent = word_counts_df.filter(
                (col("n") > int(cutoff)) | isnull("hash")
            ).toArrow()

        end_token_count = (
            pc.sum(frequent.filter(pc.is_null(frequent["hash"]))["n"]).as_py() or 0
        )
        ranked = frequent.drop_null().sort_by(
            [("n", "descending"), ("hash", "ascending")]
        )
        hashes = ranked["hash"].to_numpy()
        hash_order = np.argsort(hashes)
        class_of_id = np.searchsorted(counts, np.append(end_token_count, ranked["n"]))
        return cls(
            hashes[hash_order], hash_order + 1, class_of_id, counts, words_in_class
        )

    @property
    def tokens(self) -> int:
        return int(self.counts @ self.words_in_class)

    def probabilities(self) -> np.ndarray:
        """Return each class's add-one smoothed word probability. Unknown words share one type."""
        return (self.counts + 1) / (self.tokens + int(self.words_in_class.sum()) + 1)

    def ids_of(self, hashes: np.ndarray) -> np.ndarray:
        ids = (hashes >> 2).view(np.int64) | RARE_WORD_FLAG
        if len(self.hashes):
            signed_hashes = hashes.view(np.int64)
            indices = np.searchsorted(self.hashes, signed_hashes) % len(self.hashes)
            ids = np.where(
                self.hashes[indices] == signed_hashes, self.ids[indices], ids
            )
        return ids

    def classes(self, ids: np.ndarray, shard_classes: np.ndarray) -> np.ndarray:
        """Map shard count classes to corpus classes. A shard has a rare word's full count."""
        classes = shard_classes.copy()
        classes[ids < RARE_WORD_FLAG] = self.class_of_id[ids[ids < RARE_WORD_FLAG]]
        return classes

    def unigrams(
        self, ids: np.ndarray, shard_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's corpus count and count class, given its count in a shard."""
        classes = self.classes(ids, np.searchsorted(self.counts, shard_counts))
        return self.counts[classes], classes


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts for each block of texts, with the end token count under a null hash."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], BLOCK_BYTES):
            words = tokenize_words(batch["text"][row_slice])
            hashes = pa.array(words.hashes().view(np.int64))
            yield pa.record_batch(
                {
                    "hash": pa.concat_arrays([hashes, pa.nulls(1, pa.int64())]),
                    "n": np.append(
                        np.bincount(words.index), row_slice.stop - row_slice.start
                    ),
                }
            )
