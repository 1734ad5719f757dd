"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillworks.operators.frames import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words ",
    "it's we'll THEY'RE, e.g. 3.14... ok?! no;yes",
    "ΟΔΟΣ İstanbul Straße cafe\u0301 ﬁn",
    "emoji 😀😀 and 漢字 と かな。 नमस्ते दुनिया",
    "no\u00a0 break\u3000 space\u2003\n\n\u0085 and\x1c separators\x00 nul \u180e x",
    "a <|endoftext|> b<|endoftext|><|startoftext|>. <|ENDOFTEXT|>",
    "\n\n  indented\n\tline \n ",
    "a" * 3000,
    "\ufeffmarked",
]
CONFLICTING_COLUMN_NAMES = [
    *(
        "_result",
        "_document",
        "_gone",
        "_word",
        "_bits",
        "_prediction",
        "_found",
        "_proposed",
    ),
    *(
        "node",
        "label",
        "count",
        "size",
        "stays",
        "sketch",
        "bucket",
        "a",
        "kind",
        "start",
        "lane",
    ),
    *("candidate", "learn", "_lookup__document", "with.dot"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string").coalesce(2)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def preserves_conflicting_columns(rows: Sequence) -> bool:
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def write_documents(
    path: Path, rows: Sequence[tuple[int | None, str | None]], **extra_columns
) -> None:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **extra_columns,
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(random_words(random.Random(seed), num_words, alphabet))


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    words = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(words)), count), random_words(rng, count)
    ):
        words[index] = word
    return " ".join(words)


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )


def plain_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = plain_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compute_reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
