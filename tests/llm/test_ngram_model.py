from __future__ import annotations

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm import texts
from tillworks.llm.array_codec import (
    compress,
    expand,
    serialize_arrays,
    deserialize_arrays,
)
from tillworks.llm.elias_fano import EliasFano
from tillworks.llm.ngram_model import NgramModel, NgramSettings, train, train_and_score
from tillworks.llm.ngram_trie import (
    PROBABILITIES,
    NgramTrie,
    Prefixes,
    quantise_probabilities,
)
from tillworks.llm.queries import ngram_scores, read_documents

INTEGER_LISTS = st.lists(st.integers(0, 300) | st.integers(0, 2**50), max_size=200)


class ReferenceNgramModel:
    """Dictionary-based reference n-gram model. None is both the start and the end token."""

    def __init__(self, corpus, settings: NgramSettings, rounded: bool = True):
        self.settings, self.counts = settings, Counter()
        self.stored = (
            (lambda p: p and PROBABILITIES[quantise_probabilities(p)])
            if rounded
            else (lambda p: p)
        )
        for text in corpus:
            for ngram in self._grams(text):
                self.counts.update(ngram[start:] for start in range(len(ngram)))
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.total = sum(unigram_counts) + len(unigram_counts) + 1

    def _grams(self, text) -> list[tuple]:
        tokens = (None, *texts.plain_words(text), None)
        order = self.settings.order
        return [tokens[max(end - order, 0) : end] for end in range(2, len(tokens) + 1)]

    def chance(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / self.total
        context_count = self.counts[ngram[:-1]]
        prior = self.settings.prior_strength * math.sqrt(context_count) or 1
        weight = (
            prior / (context_count + prior)
            if len(ngram) == 2
            else self.stored(prior / (context_count + prior))
        )
        return self.stored(
            self.counts[ngram] / (context_count + prior)
        ) + weight * self.chance(ngram[1:])

    def figures(self, text) -> list:
        ngrams = self._grams(text)
        return [
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            self.tokens,
            sum(math.log10(self.chance(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(min(self.chance(ngram), 1)) for ngram in ngrams),
        ]


def make_skewed_corpus(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    lengths = [rng.randrange(40) for _ in range(count)]
    return [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(n)) for n in lengths
    ]


@given(INTEGER_LISTS, INTEGER_LISTS)
@settings(deadline=None, database=None)
def test_elias_fano_access_and_search_match_sorted_array(values, extra_targets):
    values, targets = np.sort(np.array(values, np.int64)), np.array(
        values + extra_targets, np.int64
    )
    encoded = EliasFano(
        *deserialize_arrays(serialize_arrays(expand(compress(EliasFano.of(values)))))
    )
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    indices, is_match = encoded.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_trie_is_compact_and_supports_zero_copy_lookup(tmp_path):
    prefixes = Prefixes.of(
        list(np.random.default_rng(0).zipf(1.3, (3, 200_000)) % 5000)
    )
    trie = NgramTrie.build(
        prefixes,
        np.ones(200_000),
        lambda ids, counts: (counts, counts),
        NgramSettings().backoff,
    )
    assert len(trie.to_bytes()) < 4.5 * sum(len(words) for _, words in prefixes.levels)
    for directory in (None, str(tmp_path)):
        mapped = NgramTrie.mapped(trie.to_bytes(), directory)
        assert not mapped.levels[-1].words.low.flags.owndata
        assert np.array_equal(mapped.look_up(prefixes), trie.look_up(prefixes))


def test_smoothed_probabilities_sum_to_one_per_context():
    model = ReferenceNgramModel(
        make_skewed_corpus(50, 0), NgramSettings(prior_strength=2), rounded=False
    )
    unigrams = [ngram for ngram in model.counts if len(ngram) == 1] + [("unknown",)]
    for context in [(None,), (None, "w1"), ("w1", "w2"), ("unknown", "w1")]:
        assert sum(
            model.chance(context + unigram) for unigram in unigrams
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "frequent"), [(2, 0), (3, 5), (4, 1000)])
def test_sharded_model_matches_reference_on_edge_cases(spark, order, frequent):
    settings = NgramSettings(
        order, 3.0, tokens_per_shard=900, max_frequent_words=frequent
    )
    corpus = [*texts.EDGE_CASE_TEXTS, *make_skewed_corpus(150, 1), "w1 w2 " * 3000]
    rows = [*enumerate(corpus), (3, corpus[3]), (None, "no id")]
    docs = texts.with_conflicting_columns(texts.documents(spark, rows))
    reference = ReferenceNgramModel(
        [text for doc_id, text in rows if doc_id is None or doc_id % 4], settings
    )
    scores = train_and_score(docs, col("doc_id") % 4 == 0, settings).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scores:
        assert row.held_out == (row.doc_id is not None and row.doc_id % 4 == 0)
        assert list(row[2:]) == pytest.approx(reference.figures(dict(rows)[row.doc_id]))


def test_saved_model_scores_larger_corpus(spark, tmp_path):
    settings = NgramSettings(tokens_per_shard=100, max_frequent_words=5)
    train_texts = make_skewed_corpus(20, 2)
    test_texts = [*make_skewed_corpus(200, 3), None]
    train(texts.make_numbered_documents(spark, train_texts), settings).save(
        str(tmp_path / "model")
    )
    scores_df = NgramModel.load(spark, str(tmp_path / "model")).score(
        texts.make_numbered_documents(spark, test_texts)
    )
    reference = ReferenceNgramModel(train_texts, settings)
    for row, text in zip(sorted(scores_df.collect()), test_texts, strict=True):
        assert list(row[2:]) == pytest.approx(reference.figures(text))


def test_handles_empty_training_set_and_empty_input(spark):
    scores_df = train_and_score(
        texts.make_numbered_documents(spark, ["two words"]), lit(True)
    )
    assert scores_df.collect() == [(0, True, 3, 0, 0, 0, 0)]
    assert train_and_score(texts.documents(spark, []), lit(False)).collect() == []


def test_query_matches_reference_and_outperforms_unigram_baseline(spark, sample_dir):
    docs = dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())
    held_out = {doc_id for doc_id in docs if crc32(b"%d" % doc_id) % 7 == 2}
    reference = ReferenceNgramModel(
        [docs[doc_id] for doc_id in docs.keys() - held_out], NgramSettings()
    )
    scores = ngram_scores(spark, sample_dir).collect()
    assert (
        len(scores) == len(docs)
        and {row.doc_id for row in scores if row.held_out} == held_out
    )
    for row in scores[::10]:
        assert list(row[2:]) == pytest.approx(reference.figures(docs[row.doc_id]))
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
