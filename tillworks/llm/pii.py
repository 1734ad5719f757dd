"""PII detection and redaction using only built-in Spark functions, without a shuffle.

Strict rules match the unambiguous cases. High-recall generators produce many more candidate spans,
which may overlap. Boosted trees score each candidate on its format and context, and a calibrated
threshold per kind decides which to keep.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    exists,
    expr,
    format_string,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.llm.boosting import BoostedTrees
from tillworks.llm.columns import unique_column_name, bind_once
from tillworks.llm.pii_candidates import (
    FEATURES,
    KINDS,
    CANDIDATE_GENERATORS,
    RULES,
    CandidateGenerator,
    features,
)
from tillworks.llm.pii_examples import generate_synthetic_examples
from tillworks.llm.spans import find_matches, replace_spans

# Prefilters: every span contains one of these characters, so texts without them are skipped.
EMAIL_HINT, OTHER_HINT = r"[@\[({]", "[0-9]"
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class PiiModel:
    """Classifies a candidate as PII if its probability is at least the threshold for its kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def train(
    labelled_df: DataFrame, max_examples: int = 20_000, min_precision: float = 0.97
) -> PiiModel:
    """Train on rows of ``text`` and ground-truth ``spans``, each with kind, start and end.

    At most ``max_examples`` candidates are sampled by hash. The trees are fitted on two thirds of
    the texts. The rest are used to calibrate probabilities and to select, for each kind, the
    threshold with the fewest errors among those that meet ``min_precision``. Kinds with no such
    threshold, or no examples, are detected by the rules only.
    """
    candidates_df = labelled_df.select(
        "spans", xxhash64("text").alias("ticket"), inline(_extract_candidates())
    )

    def matches_candidate(span: Column) -> Column:
        start, end = col("start"), col("end")
        intersection = least(end, span["end"]) - greatest(start, span["start"])
        union = greatest(end, span["end"]) - least(start, span["start"])
        return (span["kind"] == col("kind")) & (intersection >= 0.8 * union)

    label = exists("spans", matches_candidate).eqNullSafe(True)
    is_holdout = pmod("ticket", lit(CALIBRATION_FOLDS)) == 0
    sample_df = candidates_df.orderBy("ticket", "kind", "start").limit(max_examples)
    data = np.array(sample_df.select(label, is_holdout, "features.*").collect(), float)
    data = data.reshape(-1, len(FEATURES) + 2)
    y = data[:, 0]
    holdout = data[:, 1] > 0
    X = data[:, 2:]

    trees = BoostedTrees.fit(X[~holdout], y[~holdout]).calibrated(
        X[holdout], y[holdout]
    )
    probs = trees.chances(X)
    kinds = X[:, list(FEATURES).index("kind")]
    thresholds = {}
    for kind_index, kind in enumerate(KINDS):
        mask = holdout & (kinds == kind_index)
        thresholds[kind] = _select_threshold(probs[mask], y[mask] > 0, min_precision)
    return PiiModel(trees, thresholds)


def default_model(spark: SparkSession) -> PiiModel:
    """Train a model on synthetic examples, for corpora without labelled spans."""
    return train(generate_synthetic_examples(spark))


def _select_threshold(
    probs: np.ndarray, is_pii: np.ndarray, min_precision: float
) -> float:
    options = [
        (np.sum((probs >= threshold) != is_pii), abs(threshold - 0.5), threshold)
        for threshold in (percent / 100 for percent in range(1, 100))
        if np.any(probs >= threshold)
        and is_pii[probs >= threshold].mean() >= min_precision
    ]
    return min(options)[-1] if options else 2.0


def find(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``rule_spans`` (rule matches) and ``spans`` (rule matches plus model detections).

    Both are arrays of ``kind``, ``start`` and ``end`` structs, sorted in ``KINDS`` order and then
    by position. Spans are deduplicated but may overlap. Null or empty text has no spans, and there
    is no limit on text length. Rows are processed independently, including duplicates. Existing
    columns with these two names are overwritten; all others pass through.
    """
    return _with_spans(docs, model, "rule_spans", "spans")


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace spans detected by ``find`` with a tag such as [EMAIL], keeping all rows and columns.

    Overlapping spans are merged into one tag. Null text stays null.
    """
    rule_spans_col = unique_column_name(docs, "ruled")
    spans_col = unique_column_name(docs, "found")
    redacted = replace_spans(
        col("text"), col(spans_col), lambda span: format_string("[%S]", span["kind"])
    )
    return (
        _with_spans(docs, model, rule_spans_col, spans_col)
        .withColumn("text", redacted)
        .drop(rule_spans_col, spans_col)
    )


def _with_spans(
    docs: DataFrame, model: PiiModel, rule_spans_col: str, spans_col: str
) -> DataFrame:
    candidates_col = unique_column_name(docs, "proposed")
    prob_sql = model.trees.as_sql([f"candidate.features.{name}" for name in FEATURES])
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {threshold}D"
        for kind, threshold in model.thresholds.items()
    )
    threshold_sql = f"CASE candidate.kind {when_clauses} END"
    selected = expr(
        f"filter({candidates_col}, candidate -> {prob_sql} >= {threshold_sql})"
    )
    model_spans = transform(
        selected, lambda candidate: candidate.dropFields("features")
    )

    def with_sort_key(span: Column) -> Column:
        return struct(array_position(lit(KINDS), span["kind"]), span.alias("span"))

    def deduplicate_sorted(spans: Column) -> Column:
        return F.filter(spans, lambda span, i: ~span.eqNullSafe(get(spans, i - 1)))

    sorted_spans = sort_array(
        transform(concat(rule_spans_col, model_spans), with_sort_key)
    )["span"]
    return (
        docs.withColumns(
            {
                rule_spans_col: _extract_matches(RULES, _build_span),
                candidates_col: _extract_candidates(),
            }
        )
        .withColumn(spans_col, bind_once(sorted_spans, deduplicate_sorted))
        .drop(candidates_col)
    )


def _build_span(kind: str, match: Column) -> Column:
    start = match["start"].alias("start")
    end = match["end"].alias("end")
    return struct(lit(kind).alias("kind"), start, end)


def _extract_candidates() -> Column:
    def build_candidate(kind: str, match: Column) -> Column:
        return _build_span(kind, match).withField("features", features(kind, match))

    return _extract_matches(CANDIDATE_GENERATORS, build_candidate)


def _extract_matches(
    generators: Sequence[CandidateGenerator],
    build_struct: Callable[[str, Column], Column],
) -> Column:
    """Return the generators' matches in ``text``: emails first, then in generator order."""
    text = col("text")

    def apply_generator(generator: CandidateGenerator) -> Column:
        matches = F.filter(
            find_matches(text, generator.pattern),
            lambda m: generator.accepts(m["value"]),
        )
        return transform(matches, lambda match: build_struct(generator.kind, match))

    def extract_with_prefilter(
        prefilter: str, group: list[CandidateGenerator]
    ) -> Column:
        return when(
            text.rlike(prefilter), concat(*map(apply_generator, group))
        ).otherwise(array())

    return concat(
        extract_with_prefilter(
            EMAIL_HINT, [gen for gen in generators if gen.kind == "email"]
        ),
        extract_with_prefilter(
            OTHER_HINT, [gen for gen in generators if gen.kind != "email"]
        ),
    )
