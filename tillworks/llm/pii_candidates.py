"""Strict PII rules, high-recall candidate generators, and features for scoring candidates."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)

KINDS = ["email", "ip", "card", "phone", "ssn", "iban", "secret"]
OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum mod 10, which is 0 if a card number's check digit is valid."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, digit).otherwise(doubled).try_cast("int")

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: (acc + term) % 10)


def iban_remainder(value: Column) -> Column:
    """Return the IBAN mod-97 remainder, which is 1 if the check digits are valid."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    compact = regexp_replace(value, "[^0-9A-Za-z]+", "")
    rotated = regexp_replace(compact, "^(....)(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder)


def _is_card_number(value: Column) -> Column:
    digits = extract_digits(value)
    return length(digits).between(13, 19) & (luhn_remainder(digits) == 0)


class CandidateGenerator(NamedTuple):
    """Generates candidates from matches of ``pattern`` that satisfy the ``accepts`` predicate."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: lit(True)


# Rule matches are always treated as PII. Possessive quantifiers and lookbehinds don't change what
# matches, but keep matching linear in time and avoid recursion on very long character runs.
RULES = [
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^(?>{OCTET_PATTERN}\.){{3}}{OCTET_PATTERN}$"),
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(extract_digits(value)).between(9, 15),
    ),
]

AT_PATTERN = r"(?: ?@ ?| ?[\[({](?i:at)[\])}] ?)"
DOT_PATTERN = r"(?:\.| ?[\[({](?i:dot)[\])}] ?| (?i:dot) )"
# These overmatch and can match the same text as several kinds. The model filters the candidates.
CANDIDATE_GENERATORS = [
    CandidateGenerator(
        "email",
        rf"(?<![\p{{L}}\d._%+-])[\p{{L}}\d._%+-]++{AT_PATTERN}[\p{{L}}\d-]++(?:{DOT_PATTERN}[\p{{L}}\d-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        r"(?<!\d)\d{4}(?:\d{9,15}|[ .-]\d{4,6}[ .-]\d{4,5}(?:[ .-]\d{4})?)(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)|\d{2,5})(?:[ ./-]?\d{2,4}){2,4}(?!\w|\.\d)",
    ),
    CandidateGenerator("ssn", r"(?<!\w)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\w)"),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)"
    ),
    CandidateGenerator("secret", r"(?<![\w+-])(?=[A-Za-z_+-]*+\d)[\w+-]{16,}+"),
]

# Keywords that typically precede each kind of PII, and those that precede non-PII numbers or codes.
CONTEXT_KEYWORDS = {
    "email": ["email", "e-mail", "mail", "contact", "write to", "courriel", "correo"],
    "ip": ["ip", "ipv6", "host", "client", "login from"],
    "card": ["card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"],
    "phone": [
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ],
    "ssn": ["ssn", "social security", "taxpayer"],
    "iban": ["iban", "account", "konto", "compte", "cuenta"],
    "secret": ["token", "secret", "password", "api_key", "key", "bearer", "passwort"],
}
NON_PII_KEYWORDS = [
    *(
        "order",
        "invoice",
        "isbn",
        "ean",
        "sku",
        "serial",
        "tracking",
        "version",
        "build",
        "commit",
    ),
    *(
        "sha",
        "md5",
        "checksum",
        "uuid",
        "timestamp",
        "total",
        "price",
        "page",
        "date",
        "file",
    ),
]
UNITS = ["usd", "eur", "kg", "km", "ms", "bytes", "people", "%"]


def _has_preceding_keyword(match: Column, keywords: list[str]) -> Column:
    """Check whether a keyword precedes the match, with at most one other word in between."""
    return match["before"].rlike(
        rf"(?iuU)(?<!\p{{L}})(?:{'|'.join(keywords)})(?:\W+\w+)?\W*$"
    )


def _count(pattern: str) -> Callable[[str, Column], Column]:
    return lambda kind, match: regexp_count(match["value"], lit(pattern))


def _make_regex_feature(field: str, pattern: str) -> Callable[[str, Column], Column]:
    return lambda kind, match: match[field].rlike(pattern)


def _has_valid_checksum(kind: str, match: Column) -> Column:
    validators = {
        "card": _is_card_number,
        "iban": lambda value: iban_remainder(value) == 1,
    }
    return validators[kind](match["value"]) if kind in validators else lit(False)


FEATURES: dict[str, Callable[[str, Column], Column]] = {
    "kind": lambda kind, match: lit(KINDS.index(kind)),
    "length": lambda kind, match: length(match["value"]),
    "digits": _count(r"\d"),
    "capitals": _count(r"\p{Lu}"),
    "small_letters": _count(r"\p{Ll}"),
    "digit_groups": _count(r"\d+"),
    "spaces": _count(" "),
    "hyphens": _count("-"),
    "dots": _count(r"\."),
    "colons": _count(":"),
    "check_digits_hold": _has_valid_checksum,
    "dialling_prefix": _make_regex_feature("value", r"^[+(0]"),
    "ends_in_four_digits": _make_regex_feature("value", r"\D\d{4}$"),
    "hexadecimal": _make_regex_feature("value", r"^\p{XDigit}++$"),
    "shortened_address": _make_regex_feature("value", "::"),
    "has_year": _make_regex_feature("value", r"(?<!\d)(?:19|20)\d\d(?!\d)"),
    "in_thousands": _make_regex_feature("value", r"^\d{1,3}(?:[ .]\d{3})++$"),
    "file_or_release": _make_regex_feature(
        "value", r"(?i)\.(?:png|jpe?g|gif|svg|\d+)$"
    ),
    "announced": lambda kind, match: _has_preceding_keyword(
        match, CONTEXT_KEYWORDS[kind]
    ),
    "announced_otherwise": lambda kind, match: _has_preceding_keyword(
        match, NON_PII_KEYWORDS
    ),
    "assigned": _make_regex_feature("before", r"""[=:] ?["']?$"""),
    "continues_before": _make_regex_feature("before", r"(?:\d[.,-]|[\w/#$€])$"),
    "continues_after": _make_regex_feature("after", r"^(?:[.,:-]\d|[\w/])"),
    "unit_after": _make_regex_feature(
        "after", rf"(?i)^ ?(?:{'|'.join(UNITS)})(?!\p{{L}})"
    ),
}


def features(kind: str, match: Column) -> Column:
    """Return a struct of a candidate's format and context features, all cast to double."""
    return struct(
        *(fn(kind, match).cast("double").alias(name) for name, fn in FEATURES.items())
    )
