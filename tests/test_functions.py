"""Edge-case tests for column expressions. All contact details are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tillworks.functions import dates, text
from tillworks.operators.frames import create_literal_df


def evaluate(spark, function, value, dtype: str):
    return (
        create_literal_df(spark, [(value,)], f"x {dtype}")
        .select(function(col("x")))
        .first()[0]
    )


@pytest.mark.parametrize(
    ("function", "value", "expected"),
    [
        (
            text.words,
            "Don't x2y, GRÖßE 🙂包装",
            ["don", "t", "x", "y", "größe", "包装"],
        ),
        (text.words, "e\u0301a", ["e", "a"]),
        (text.words, "\u0130z", ["i\u0307z"]),
        (text.words, " 12 ", []),
        (text.words, None, []),
        (text.email_identity, " Ada.É@Example.com ", "ada.É@example.com"),
        (text.email_identity, "\tada@example.com", "\tada@example.com"),
        (text.email_identity, "  ", None),
        (text.phone_identity, "+999 (555) 01-01", "9995550101"),
        (text.phone_identity, "999-555", None),
        (text.phone_identity, "000-000-0000", None),
        (text.phone_identity, "١٢٣٤٥٦٧٨", None),
    ],
)
def test_text_functions(spark, function, value, expected):
    assert evaluate(spark, function, value, "string") == expected


@pytest.mark.parametrize(
    ("day", "monday"),
    [
        (date(2024, 12, 30), date(2024, 12, 30)),
        (date(2025, 1, 5), date(2024, 12, 30)),
        (date(1969, 12, 31), date(1969, 12, 29)),
    ],
)
def test_weeks_start_on_monday(spark, day, monday):
    assert evaluate(spark, dates.week_start, day, "date") == monday


def test_hour_start_handles_dst_gap_in_session_timezone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 59, 59, 999_999)
    assert evaluate(
        spark, dates.hour_start, dst_gap_timestamp, "timestamp_ntz"
    ) == datetime(2024, 3, 10, 2)
