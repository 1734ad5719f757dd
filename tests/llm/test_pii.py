"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tests.comparing import get_executed_plan
from tests.llm import texts
from tillworks.llm import pii
from tillworks.llm.boosting import BoostedTrees
from tillworks.llm.pii_examples import generate_synthetic_examples
from tillworks.llm.queries import personal_data, read_documents
from tillworks.operators.frames import create_literal_df


def digits(value: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", value)))


def is_card(value: str) -> bool:
    reversed_digits = digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
]


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark) -> pii.PiiModel:
    return pii.default_model(spark)


def test_boosted_trees_learn_interaction_and_match_sql_probabilities(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (6000, 2)).astype(float)
    true_probs = np.where((features[:, 0] > 3) ^ (features[:, 1] > 6), 0.9, 0.2)
    labels = rng.random(6000) < true_probs
    trees = BoostedTrees.fit(features[:4000], labels[:4000]).calibrated(
        features[4000:], labels[4000:]
    )
    assert np.abs(trees.chances(features) - true_probs).mean() < 0.05
    predictions_df = create_literal_df(
        spark, features[:50].tolist(), "x double, y double"
    ).selectExpr(trees.as_sql(["x", "y"]))
    assert [row[0] for row in predictions_df.collect()] == pytest.approx(
        trees.chances(features[:50])
    )


def test_rules_match_reference_on_fuzzed_text(spark, model):
    rng = random.Random(0)
    fragments = [
        *"a_.@+- ()\n😀é٣",
        "a@b.c",
        "1.2",
        "255.",
        "256",
        "007.",
        "+49 30",
        "4111111111111111",
    ]
    corpus = [
        "".join(rng.choices(fragments, k=30)) for _ in range(600)
    ] + texts.EDGE_CASE_TEXTS
    corpus += ["a@b.c_d@e.f", "é 1.2.3.4 " * 700]
    for row in pii.find(texts.make_numbered_documents(spark, corpus), model).collect():
        assert list(map(tuple, row.rule_spans)) == find_reference_spans(row.text)
        assert set(row.rule_spans) <= set(row.spans) and len(set(row.spans)) == len(
            row.spans
        )
        assert row.spans == sorted(
            row.spans, key=lambda span: (pii.KINDS.index(span.kind), span)
        )


def test_model_distinguishes_pii_from_hard_negatives(spark, model):
    expected_redactions = {
        "Write to jo [at] example [dot] org today": "Write to [EMAIL] today",
        "Please call (202) 555-0147 after six": "Please call [PHONE] after six",
        "My phone: 2025550147.": "My phone: [PHONE].",
        "The form lists 123-45-6789 for them": "The form lists [SSN] for them",
        "Pay to DE89 3704 0044 0532 0130 00 soon": "Pay to [IBAN] soon",
        "Seen at 2001:db8::8a2e:370 twice": "Seen at [IP] twice",
        'Set token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9" now': 'Set token = "[SECRET]" now',
        "Both 4111111111111111 5500005555555559 work": "Both [CARD] [CARD] work",
    }
    hard_negatives = [
        "See commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 for more",
        "Your order 2025550147 left on 2024-03-15 at 14:30:05",
        "About 12 500 000 people lived there in 1990-2005",
        "The book has ISBN 978-3-16-148410-0 on its back",
    ]
    redacted_df = pii.redact(
        texts.make_numbered_documents(spark, [*expected_redactions, *hard_negatives]),
        model,
    )
    assert [row.text for row in redacted_df.collect()] == [
        *expected_redactions.values(),
        *hard_negatives,
    ]


def test_recall_and_false_positive_rate_on_unseen_examples(spark, model):
    examples = generate_synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = pii.find(examples, model).collect()
    true_positives = [row.truth[0] in row.spans for row in rows if row.truth]
    false_positives = [row.spans != row.rule_spans for row in rows if not row.truth]
    assert np.mean(true_positives) > 0.95 and np.mean(false_positives) < 0.02


def test_handles_edge_cases(spark, model):
    repetitive_texts = [
        "a" * 200_000 + " @",
        "1 " * 100_000,
        "7" * 200_000,
        "+1" + " " * 200_000,
    ]
    rows = [
        (None, "\ufeff😀 a@b.co, +1 202 555 0147@b.co\ufeff"),
        (1, None),
        (2, ""),
        (2, ""),
    ]
    rows += [
        (3, "x@" + "a." * 50_000 + "z"),
        (4, "é 1.2.3.4\n" * 3000),
        *enumerate(repetitive_texts),
    ]
    docs = texts.with_conflicting_columns(texts.documents(spark, rows))
    redacted_df = pii.redact(docs, model)
    redacted_rows = redacted_df.collect()
    assert redacted_df.columns == docs.columns and texts.preserves_conflicting_columns(
        redacted_rows
    )
    assert [row.text for row in redacted_rows] == [
        *(
            "\ufeff😀 [EMAIL], [PHONE]\ufeff",
            None,
            "",
            "",
            "[EMAIL]",
            "é [IP]\n" * 3000,
        ),
        *repetitive_texts,
    ]
    assert pii.find(texts.documents(spark, []), model).collect() == []


def test_untrained_model_falls_back_to_rules(spark):
    untrained = pii.train(generate_synthetic_examples(spark, 0))
    assert all(threshold > 1 for threshold in untrained.thresholds.values())


def test_query_matches_reference_without_python_udfs_or_shuffle(spark, sample_dir):
    docs = dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())
    pii_df = personal_data(spark, sample_dir)
    for row in pii_df.collect():
        spans = find_reference_spans(text := docs.pop(row.doc_id))
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            serialized_spans.count(kind) for kind, *_ in REFERENCE_RULES
        ]
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.count("secret") == text.lower().count('token = "')
        assert re.search("[0-9]", text) or not row.spans
    assert not docs and not re.search(
        "Python|Arrow|Pandas|Exchange", get_executed_plan(pii_df)
    )
