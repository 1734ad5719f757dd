"""Language identification using word frequencies, with backoff to shorter character n-grams.

Implements the HeLI method (Jauhiainen, Lindén and Jauhiainen, 2016).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    desc,
    explode,
    lit,
    log10,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from tillworks.llm.columns import unique_column_name, with_struct_fields
from tillworks.llm.words import (
    WordCache,
    DictionaryEncodedWords,
    apply_batched,
    lengths_to_offsets,
    binary_to_numpy,
)

UNDETERMINED = "und"
WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")
# Whole-word features are stored as order 0, alongside the n-grams of order 1 and above.
WHOLE_WORD = 0
MAX_LANGUAGES = 256
SAMPLING_BUCKETS = 1 << 40


class LanguageModel:
    """Log10 relative frequencies of words and character n-grams in each language.

    ``frequencies`` contains (language, order, feature, log frequency) rows. A feature seen only
    in other languages scores ``penalty``. Ties are broken by position in ``languages``.
    """

    def __init__(
        self,
        languages: Sequence[str],
        frequencies: Iterable[tuple[str, int, str, float]],
        max_order: int,
        penalty: float,
    ):
        self.languages = list(languages)
        self._rows: list[dict[str, int]] = [{} for _ in range(max_order + 1)]
        language_to_column = {
            language: column for column, language in enumerate(languages)
        }
        cells, num_features = [], 0
        for language, order, feature, log_freq in frequencies:
            if feature not in self._rows[order]:
                num_features += 1
                self._rows[order][feature] = num_features
            cells.append(
                (self._rows[order][feature], language_to_column[language], log_freq)
            )
        # Row 0 is for words with no known feature. The last two columns count known and all words.
        self._table = np.full(
            (num_features + 1, len(languages) + 2), penalty, np.float32
        )
        self._table[:, -2:] = 1
        self._table[0, :-1] = 0
        for row, column, log_freq in cells:
            self._table[row, column] = max(log_freq, penalty)
        self._memo = WordCache(self._score_runs)

    def _evidence(self, word: str) -> list[int]:
        """Return the word's row index, backing off to those of its highest-order known n-grams."""
        if row := self._rows[WHOLE_WORD].get(word):
            return [row]
        padded = f" {word} "
        for order in range(len(self._rows) - 1, 0, -1):
            ngrams = [
                padded[start : start + order]
                for start in range(len(padded) - order + 1)
            ]
            if rows := list(filter(None, map(self._rows[order].get, ngrams))):
                return rows
        return [0]

    def _score_runs(self, tokens: list[str]) -> list[bytes]:
        words = [WORD_PATTERN.findall(token.lower()) for token in tokens]
        rows_per_word = [self._evidence(word) for word in chain.from_iterable(words)]
        sizes = np.fromiter(map(len, rows_per_word), np.int64)
        rows = np.fromiter(chain.from_iterable(rows_per_word), np.int64)
        word_to_token = np.repeat(np.arange(len(tokens)), list(map(len, words)))
        offsets = lengths_to_offsets(sizes)[:-1]
        sums = [
            np.bincount(
                word_to_token,
                np.add.reduceat(column[rows], offsets) / sizes,
                len(tokens),
            )
            for column in self._table.T
        ]
        return [row.tobytes() for row in np.stack(sums, axis=1).astype(np.float32)]

    def predict(self, texts: pa.Array) -> pa.Array:
        words = DictionaryEncodedWords.between_spaces(texts).once_per_text()
        scores = binary_to_numpy(self._memo(words), np.float32)
        totals = words.totals(scores.reshape(-1, self._table.shape[1]))
        n_known, n_words = totals[:, -2], totals[:, -1]
        best_index = np.full(len(texts), len(self.languages))
        confidence = np.zeros(len(texts))
        if self.languages:
            means = totals[:, :-2] / np.maximum(n_known, 1)[:, None]
            odds = 10 ** (means - means.max(axis=1, keepdims=True))
            best_index = np.where(n_words > 0, means.argmax(axis=1), best_index)
            confidence = n_known / np.maximum(n_words, 1) / odds.sum(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_index)
        return pa.StructArray.from_arrays(
            [predictions, confidence], ["lang_pred", "score"]
        )


def train(
    labelled: DataFrame,
    sample_per_language: int = 5_000,
    max_features: int = 200_000,
    max_order: int = 4,
    penalty: float = -7.0,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows where either is null.

    Languages with more than ``sample_per_language`` rows are downsampled to about that many, using
    a hash of id and text. ``max_features`` is split evenly across languages and orders, and each
    keeps its most frequent features. This bounds the size of the model broadcast to executors.
    """
    labelled = labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    counts_df = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    lang_counts = dict(counts_df.take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not lang_counts:
        return LanguageModel([], [], max_order, penalty)

    count_map = create_map(*map(lit, chain.from_iterable(lang_counts.items())))
    hash_fraction = (
        pmod(xxhash64("doc_id", "text"), lit(SAMPLING_BUCKETS)) / SAMPLING_BUCKETS
    )
    sample = labelled.filter(
        hash_fraction * count_map[col("lang")] < sample_per_language
    )
    window = Window.partitionBy("lang", "order")
    frequencies = (
        _count_features(sample, max_order)
        .withColumn("value", log10(col("count") / F.sum("count").over(window)))
        .withColumn("rank", row_number().over(window.orderBy(desc("count"), "feature")))
        .filter(
            col("rank") <= max(1, max_features // (len(lang_counts) * (max_order + 1)))
        )
        .select("lang", "order", "feature", "value")
    )
    # Stream the rows: collecting them would use several times the memory of the model itself.
    return LanguageModel(
        list(lang_counts), frequencies.toLocalIterator(), max_order, penalty
    )


def _count_features(sample: DataFrame, max_order: int) -> DataFrame:
    """Count features per language and order.

    Words are aggregated first, so n-grams are extracted only once per language and distinct word.
    """
    words = regexp_extract_all(lower("text"), lit(WORD_PATTERN.pattern), 0)
    padded = concat(lit(" "), "word", lit(" "))
    ngrams = [
        regexp_extract_all(padded, lit(rf"(?=([\p{{L}}\p{{M}} ]{{{order}}}))"), 1)
        for order in range(1, max_order + 1)
    ]
    features_by_order = posexplode(array(array("word"), *ngrams)).alias(
        "order", "features"
    )
    return (
        sample.select("lang", explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
        .select("lang", "count", features_by_order)
        .select("lang", "count", "order", explode("features").alias("feature"))
        .filter(col("feature") != " ")
        .groupBy("lang", "order", "feature")
        .agg(F.sum("count").alias("count"))
    )


def _prediction(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return_type = "lang_pred string, score double"
    return apply_batched(
        lambda texts: broadcast_model.value.predict(texts), "text", return_type
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed per row from the full text without a shuffle.

    Words are deduplicated within each text so that repeated phrases cannot dominate the result.
    The score, from 0 to 1, is the language's normalized likelihood for an average word, multiplied
    by the fraction of words with at least one known feature. Null texts, texts without letters,
    and all texts scored by an empty model get ``und`` and 0. Ties go to the language with more
    training rows. Duplicate rows get the same prediction. Existing ``lang_pred`` and ``score``
    columns are overwritten; other columns pass through.
    """
    return with_struct_fields(docs, _prediction(docs, model), ["lang_pred", "score"])


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows that ``identify`` assigns to one of ``languages`` with at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all languages in the model.
    """
    allowed_languages = list(model.languages if languages is None else languages)
    temp_col = unique_column_name(docs, "prediction")
    is_match = col(temp_col)["lang_pred"].isin(allowed_languages) & (
        col(temp_col)["score"] >= min_score
    )
    return (
        docs.withColumn(temp_col, _prediction(docs, model))
        .filter(is_match)
        .drop(temp_col)
    )
