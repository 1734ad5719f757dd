from __future__ import annotations

from zlib import crc32

import pyarrow as pa
import pytest

from tests.llm import texts
from tillworks.llm import language
from tillworks.llm.queries import predicted_languages, read_documents
from tillworks.operators.frames import create_literal_df

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Two synthetic languages that share only the letter e.
ALPHABETS = {"ab": "abcde", "xy": "ewxyz"}


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    labels = ["ab"] * 20 + ["xy"] * 30
    rows = [
        (n, texts.generate_text(n, 40, ALPHABETS[lang]), lang)
        for n, lang in enumerate(labels)
    ]
    edge_cases = [
        (None, "abc", "ab"),
        (90, None, "zz"),
        (91, "abc", None),
        (92, "", "ab"),
        rows[0],
    ]
    return language.train(
        create_literal_df(spark, rows + edge_cases, LABELLED_SCHEMA),
        sample_per_language=25,
    )


def test_prediction_backs_off_from_words_to_shorter_ngrams():
    frequencies = [
        ("word", 0, "abc", -1.0),
        ("long", 3, "abc", -1.0),
        ("short", 2, "ab", -1.0),
        ("single", 1, "a", -1.0),
    ]
    model = language.LanguageModel(
        ["none", "word", "long", "short", "single"], frequencies, 3, -3
    )
    predictions = model.predict(
        pa.array(["Abc!", "abcd", "abd", "ad", "q", "abc q"])
    ).to_pylist()
    assert [
        row["lang_pred"] for row in predictions
    ] == "word long short single none word".split()
    assert [row["score"] for row in predictions] == pytest.approx(
        [100 / 104] * 4 + [0, 50 / 104]
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 34 !? \u0301"),
        (4, "漢字"),
        (None, "Dabba cabbad"),
        (6, "abc " * 50_000 + texts.generate_text(0, 500_000, ALPHABETS["xy"])),
        (7, "zzyzx"),
        (7, "zzyzx"),
    ]
    docs = texts.with_conflicting_columns(texts.documents(spark, rows))
    predictions = language.identify(docs, model).collect()
    assert [row.lang_pred for row in predictions] == ["und"] * 3 + [
        "xy",
        "ab",
        "xy",
        "xy",
        "xy",
    ]
    assert [row.score for row in predictions[:4]] == [0] * 4
    assert all(
        0.9 < row.score <= 1 for row in predictions[4:]
    ) and texts.preserves_conflicting_columns(predictions)

    filtered_df = language.filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    assert [row.doc_id for row in filtered_df.collect()] == [None, 6, 7, 7]
    assert language.filter_by_language(docs, model, languages=["ab"]).count() == 1


def test_repeated_foreign_phrase_does_not_dominate_prediction(spark, model):
    text = texts.generate_text(100, 60, ALPHABETS["ab"]) + " Wyx zzyzx." * 2_000
    docs = texts.make_numbered_documents(spark, [text])
    assert language.filter_by_language(docs, model, languages=["ab"]).count() == 1


def test_untrained_model_predicts_undetermined(spark):
    empty_df = create_literal_df(spark, [], LABELLED_SCHEMA)
    untrained = language.train(empty_df)
    assert language.identify(empty_df, untrained).collect() == []
    assert language.identify(
        texts.make_numbered_documents(spark, ["word"]), untrained
    ).first()[2:] == ("und", 0)


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(read_documents(spark, sample_dir).select("doc_id", "lang").collect())
    predictions = predicted_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and sum(is_correct) >= 0.97 * len(is_correct)


def test_training_streams_frequencies_through_an_iterator(spark, monkeypatch):
    captured_args = []
    monkeypatch.setattr(
        "tillworks.llm.language.LanguageModel", lambda *args: captured_args.extend(args)
    )
    language.train(
        spark.sql("SELECT 1L AS doc_id, 'ab' AS text, 'en' AS lang"), max_order=1
    )
    frequencies = captured_args[1]
    assert iter(frequencies) is frequencies
    assert sorted(row.feature for row in frequencies) == ["a", "ab", "b"]
