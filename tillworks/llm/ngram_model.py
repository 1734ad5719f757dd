"""Score documents with a distributed n-gram language model that is as large as its corpus.

No single machine holds the model. It is partitioned into shards of bounded size, each an
Elias-Fano trie, and queries are shuffled to the shards:

1. Each block of documents deduplicates its n-grams and routes each one to its shard.
2. Each shard looks up the n-gram in its trie and returns all values along the path.
3. The responses are grouped by block and combined into probabilities.

N-grams are sharded by their first word, or by their first two if the first is frequent, to avoid
hot shards. Smoothing uses a hierarchical Dirichlet prior (MacKay and Peto, 1995):
P(w | h) = (c(h w) + m P(w | h without its first word)) / (c(h) + m). The prior weight m grows with
the square root of c(h), as does a context's number of distinct successors.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
)

from tillworks.llm.array_codec import compress, expand
from tillworks.llm.ngram_trie import PROBABILITIES, NgramTrie, Prefixes
from tillworks.llm.ngram_vocabulary import (
    BLOCK_BYTES,
    END,
    RARE_WORD_FLAG,
    SHORT_ID_LIMIT,
    Vocabulary,
    tokenize_words,
)
from tillworks.llm.shingles import mix64
from tillworks.llm.words import lengths_to_offsets, iter_slices
from tillworks.llm.workers import release_memory
from tillworks.operators.frames import create_literal_df
from tillworks.sources import files
from tillworks.sources.scratch import materialize, create_scratch_folder

LAYOUT, NGRAMS, TRIE, ANSWERS = range(4)
MESSAGE_SCHEMA = "shard long, block long, kind long, data binary"
SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class NgramSettings:
    """``order`` and ``prior_strength`` define the model. Other settings only affect performance."""

    order: int = 3
    prior_strength: float = 40.0
    tokens_per_shard: int = 1_000_000
    max_frequent_words: int = 1 << 19

    def __post_init__(self) -> None:
        if self.order < 2:
            raise ValueError(
                "order must be at least 2; base_score is the model of order 1"
            )

    def backoff(self, counts: np.ndarray) -> np.ndarray:
        """Return the backoff weight m / (c + m), the probability mass of the shorter context."""
        return self.prior_strength / (np.sqrt(counts) + self.prior_strength)


@dataclass(frozen=True)
class NgramModel:
    """A trained model: ``tries`` has one row per shard."""

    settings: NgramSettings
    vocabulary: Vocabulary
    tries: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Score ``docs`` as in ``train_and_score``, treating every document as held out.

        If ``docs`` is larger than the training corpus, each trie is replicated across several
        tasks and its queries are split between them.
        """
        job = _ShardedNgramJob.start(docs.sparkSession, self.settings, self.vocabulary)
        max_tokens_expr = F.sum(coalesce(octet_length("text"), lit(0)) / 2 + 2)
        max_tokens = int(docs.agg(max_tokens_expr).first()[0] or 0)
        num_replicas = (
            max_tokens // (3 * job.shards * self.settings.tokens_per_shard) + 1
        )
        queries = job.questions(docs, lit(False)).withColumn(
            "copy", pmod("block", num_replicas)
        )
        tries = self.tries.withColumn(
            "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return job.scores(queries.unionByName(tries), ["shard", "copy"])

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        self.tries.write.parquet(f"{folder}/tries")
        summary = [(json.dumps(asdict(self.settings)), compress(self.vocabulary))]
        summary_df = create_literal_df(
            self.tries.sparkSession, summary, "settings string, vocabulary binary"
        )
        summary_df.write.parquet(f"{folder}/summary")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        settings, vocabulary = spark.read.parquet(f"{folder}/summary").first()
        return cls(
            NgramSettings(**json.loads(settings)),
            Vocabulary(*expand(vocabulary)),
            spark.read.schema(MESSAGE_SCHEMA).parquet(f"{folder}/tries"),
        )


def train(docs: DataFrame, settings: NgramSettings = NgramSettings()) -> NgramModel:
    """Train an unpruned model on all n-grams in ``docs``, for scoring other documents."""
    vocabulary = Vocabulary.learn(docs, settings.max_frequent_words)
    job = _ShardedNgramJob.start(docs.sparkSession, settings, vocabulary)
    ngrams = job.questions(docs, lit(True)).filter(col("kind") == NGRAMS)
    tries = ngrams.groupBy("shard").applyInArrow(
        lambda shard: job.store(shard), MESSAGE_SCHEMA
    )
    return NgramModel(settings, vocabulary, materialize(tries))


def train_and_score(
    docs: DataFrame, held_out: Column, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Train on the rows that are not ``held_out`` (the majority) and score all in one shuffle.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended.
    ``n_known`` is how many of a text's ``n_tokens`` occur among the ``train_tokens``. ``score`` is
    the text's log10 probability, and ``base_score`` is the same under an add-one unigram model.

    A null or empty text has only the end token, and texts may be of any length. Every row is
    counted and scored, including duplicates and rows with a null id. A null ``held_out`` is treated
    as false. Without training data, all scores are 0. Other columns are ignored. ``docs`` should be
    read from files so that a retried task sees its rows in the same order.
    """
    is_training = ~held_out.eqNullSafe(True)
    vocabulary = Vocabulary.learn(docs.filter(is_training), settings.max_frequent_words)
    job = _ShardedNgramJob.start(docs.sparkSession, settings, vocabulary)
    return job.scores(job.questions(docs, is_training), ["shard"])


@dataclass(frozen=True)
class _ShardedNgramJob:
    """Run the query, lookup and combine steps.

    Intermediate rows are messages exchanged between a ``block`` and a ``shard``.
    """

    settings: NgramSettings
    vocabulary: Broadcast
    shards: int
    mounted_folder: str | None

    @classmethod
    def start(
        cls, spark: SparkSession, settings: NgramSettings, vocabulary: Vocabulary
    ) -> _ShardedNgramJob:
        scheme, _, path = files.qualify_path(
            spark, create_scratch_folder(spark, "tries")
        ).partition("://")
        num_shards = vocabulary.tokens // settings.tokens_per_shard + 1
        broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)
        return cls(
            settings,
            broadcast_vocabulary,
            num_shards,
            path if scheme == "file" else None,
        )

    def questions(self, docs: DataFrame, is_training: Column) -> DataFrame:
        def generate_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                batch[rows]
                for batch in batches
                for rows in iter_slices(batch["text"], BLOCK_BYTES)
            )
            for block_index, block in enumerate(blocks):
                seed = TaskContext.get().partitionId() << 32 | block_index
                yield from self.ask(block, seed).to_batches()

        texts = docs.select(
            col("doc_id").cast("long"), "text", is_training.alias("learn")
        )
        return texts.mapInArrow(generate_queries, MESSAGE_SCHEMA)

    def scores(self, queries: DataFrame, keys: Sequence[str]) -> DataFrame:
        responses = queries.groupBy(*keys).applyInArrow(
            lambda shard: self.answer(shard), MESSAGE_SCHEMA
        )
        return responses.groupBy("block").applyInArrow(
            lambda block: self.combine(block), SCORES_SCHEMA
        )

    def ask(self, docs: pa.RecordBatch, seed: int) -> pa.Table:
        """Build the per-shard queries for a block of documents (step 1).

        One n-gram starts before each token. The layout message records where each was routed.
        """
        words = tokenize_words(docs["text"])
        lengths = np.diff(words.bounds) + 1
        is_training = docs["learn"].to_numpy(zero_copy_only=False)
        word_ids = self.vocabulary.value.ids_of(words.hashes())
        columns = [np.insert(word_ids[words.index], words.bounds[:-1], END)]
        columns.append(np.roll(columns[0], -1))
        while len(columns) < self.settings.order:
            columns.append(np.where(columns[-1] == END, END, np.roll(columns[-1], -1)))

        ngram_ids = _factorize_rows(columns)
        is_first = np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) > 0
        counts = np.bincount(ngram_ids, np.repeat(is_training, lengths)).astype(
            np.uint32
        )
        columns = [column[is_first] for column in columns]
        first, second = (column.view(np.uint64) for column in columns[:2])
        shard_ids = (
            mix64(mix64(first) + second * (first < RARE_WORD_FLAG)) % self.shards
        ).astype(np.uint32)

        doc_ids = docs["doc_id"]
        is_null_id = doc_ids.is_null().to_numpy(zero_copy_only=False)
        duplicate_refs = np.where(is_first, 0, ngram_ids + 1).astype(np.uint32)
        layout = [
            doc_ids.fill_null(0).to_numpy(),
            is_null_id,
            is_training,
            lengths,
            duplicate_refs,
            shard_ids,
        ]
        layout = compress(layout)
        block_id = xxhash.xxh3_64_intdigest(layout, seed) >> 1
        messages = [(block_id % self.shards, block_id, LAYOUT, layout)]
        shard_order = np.argsort(shard_ids, kind="stable")
        for rows in np.split(
            shard_order, np.flatnonzero(np.diff(shard_ids[shard_order])) + 1
        ):
            data = _serialize_ngrams([column[rows] for column in columns], counts[rows])
            messages.append((int(shard_ids[rows[0]]), block_id, NGRAMS, data))
        return _table(messages)

    def store(self, shard: pa.Table) -> pa.Table:
        prefixes, counts, _ = self._unpacked(shard)
        return _table(
            [(shard["shard"][0].as_py(), 0, TRIE, self._trie_bytes(prefixes, counts))]
        )

    def answer(self, shard: pa.Table) -> pa.Table:
        """Look up the queried n-grams in the shard's trie (step 2).

        If the shard received no trie, build one from the counts in the queries.
        """
        queries = _filter_by_kind(shard, NGRAMS)
        prefixes, counts, offsets = self._unpacked(queries)
        release_memory()
        serialized_tries = _filter_by_kind(shard, TRIE)["data"].to_pylist() or [
            self._trie_bytes(prefixes, counts)
        ]
        results = NgramTrie.mapped(serialized_tries.pop(), self.mounted_folder).look_up(
            prefixes
        )
        results[0] = self.vocabulary.value.classes(prefixes.first_ids(), results[0])
        shard_id = shard["shard"][0].as_py()
        responses = [
            (
                shard_id,
                block_id,
                ANSWERS,
                compress([values[start:end] for values in results]),
            )
            for block_id, (start, end) in zip(
                queries["block"].to_pylist(), pairwise(offsets)
            )
        ]
        layouts = _filter_by_kind(shard, LAYOUT).to_pylist()
        return _table(
            responses
            + [(shard_id, row["block"], LAYOUT, row["data"]) for row in layouts]
        )

    def combine(self, block: pa.Table) -> pa.Table:
        """Combine a block's responses into document scores (step 3).

        A token's m-gram is on the trie path that starts m - 1 tokens before it.
        """
        release_memory()
        (layout,) = _filter_by_kind(block, LAYOUT)["data"].to_pylist()
        doc_ids, is_null_id, is_training, lengths, duplicate_refs, shard_ids = expand(
            layout
        )
        responses = map(
            expand, _filter_by_kind(block, ANSWERS).sort_by("shard")["data"].to_pylist()
        )
        response_index = np.empty(len(shard_ids), np.int64)
        response_index[np.argsort(shard_ids, kind="stable")] = np.arange(len(shard_ids))
        ngram_ids = (
            np.where(duplicate_refs > 0, duplicate_refs, np.cumsum(duplicate_refs == 0))
            - 1
        )
        classes, *codes = (
            np.concatenate(parts)[response_index[ngram_ids]]
            for parts in zip(*responses)
        )

        vocabulary = self.vocabulary.value
        offsets = lengths_to_offsets(lengths)[:-1]
        token_classes = np.roll(classes, -1)
        unigram_probs = vocabulary.probabilities()[token_classes]
        probs = (
            PROBABILITIES[codes[0]]
            + self.settings.backoff(vocabulary.counts)[classes] * unigram_probs
        )
        positions = np.arange(len(probs)) - np.repeat(offsets, lengths)
        for lag, (backoff, discounted_probs) in enumerate(
            zip(codes[1::2], codes[2::2]), 1
        ):
            backoff, discounted_probs = (
                PROBABILITIES[np.roll(code, lag)]
                for code in (backoff, discounted_probs)
            )
            probs = np.where(
                positions >= lag, discounted_probs + backoff * probs, probs
            )
        return pa.table(
            {
                "doc_id": pa.array(doc_ids, mask=is_null_id),
                "held_out": ~is_training,
                "n_tokens": lengths,
                "n_known": np.add.reduceat(token_classes > 0, offsets, dtype=np.int64),
                "train_tokens": np.full(len(lengths), vocabulary.tokens),
                "base_score": np.add.reduceat(np.log10(unigram_probs), offsets),
                # Rounding can push a probability slightly above 1.
                "score": np.add.reduceat(np.log10(np.minimum(probs, 1)), offsets),
            }
        )

    def _trie_bytes(self, prefixes: Prefixes, counts: np.ndarray) -> bytes:
        unigrams = self.vocabulary.value.unigrams
        return NgramTrie.build(
            prefixes, counts, unigrams, self.settings.backoff
        ).to_bytes()

    def _unpacked(self, messages: pa.Table) -> tuple[Prefixes, np.ndarray, np.ndarray]:
        """Deserialize messages into n-gram prefixes, counts and per-message offsets."""
        empty_payload = _serialize_ngrams(
            [np.empty(0, np.int64)] * self.settings.order, np.empty(0, np.uint32)
        )
        parts = [
            expand(data) for data in [*messages["data"].to_pylist(), empty_payload]
        ]
        offsets = lengths_to_offsets([len(part[0]) for part in parts])
        counts, *fields = map(np.concatenate, zip(*parts))
        columns = [short_ids.astype(np.int64) for short_ids in fields[::2]]
        for column, long_ids in zip(columns, fields[1::2]):
            column[column == SHORT_ID_LIMIT] = long_ids
        return Prefixes.of(columns), counts, offsets


def _factorize_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Assign each distinct row an integer code, starting at 0, in order of first appearance."""

    def factorize(values: np.ndarray) -> np.ndarray:
        return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)

    codes = factorize(columns[0])
    for column in columns[1:]:
        codes = factorize(codes << 32 | factorize(column))
    return codes


def _serialize_ngrams(columns: Sequence[np.ndarray], counts: np.ndarray) -> bytes:
    """Serialize n-grams and counts, storing long ids separately so short ids compress well."""
    fields = [counts]
    for column in columns:
        fields += [
            np.minimum(column, SHORT_ID_LIMIT).astype(np.uint32),
            column[column >= RARE_WORD_FLAG],
        ]
    return compress(fields)


def _filter_by_kind(messages: pa.Table, kind: int) -> pa.Table:
    return messages.filter(pc.field("kind") == kind)


def _table(messages: Sequence[tuple[int, int, int, bytes]]) -> pa.Table:
    fields = [
        *((name, pa.int64()) for name in ("shard", "block", "kind")),
        ("data", pa.binary()),
    ]
    return pa.Table.from_struct_array(pa.array(messages, pa.struct(fields)))
