"""String expressions for formatting names, tokenizing text and normalizing contact details."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
    when,
)

MIN_PHONE_DIGITS = 7


def customer_name() -> Column:
    """Join first and last name with a space, without trimming. Return null if either is null."""
    return concat("first_name", lit(" "), "last_name").alias("customer_name")


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters. Return an empty array for null."""
    tokens = regexp_extract_all(coalesce(text, lit("")), lit(r"\p{L}+"), 0)
    # Tokenize first, because lowercasing can expand a letter into a letter and a combining mark.
    return array_remove(split(lower(array_join(tokens, " ")), " "), "")


def email_identity(email: Column | str) -> Column:
    """Normalize an email by trimming spaces and lowercasing A-Z. Return null if it is blank."""
    return nullif(translate(trim(email), ascii_uppercase, ascii_lowercase), lit(""))


def phone_identity(phone: Column | str) -> Column:
    """Normalize a phone number to its digits.

    Return null for placeholders: numbers that are too short or consist of one repeated digit.
    """
    digits = regexp_replace(phone, "[^0-9]+", "")
    has_different_digits = replace(digits, left(digits, lit(1))) != ""
    return when((length(digits) >= MIN_PHONE_DIGITS) & has_different_digits, digits)
