"""Strict CSV record parsing.

Fields are separated by commas. A field either has no comma, double quote, CR or LF, or is
enclosed in double quotes with embedded quotes escaped by doubling. An empty field is null.
Whitespace is preserved, and backslashes and tokens such as NA are treated as literal text.

``from_csv`` is too permissive for load validation: it silently repairs malformed quotes, drops
thousands separators and discards extra decimal places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)
from pyspark.sql.types import DataType, DecimalType, DoubleType

from tillworks.schema import DATE, ID, INT, MONEY, TEXT

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

WIDE_INTEGER = DecimalType(38, 0)
ANY_NUMBER = DoubleType()
# The required text format for each data type.
_TYPE_PATTERNS = {
    ID: r"-?[0-9]+",
    INT: r"-?[0-9]+",
    WIDE_INTEGER: r"-?[0-9]+",
    MONEY: r"-?[0-9]{1,16}(\.[0-9]{1,2})?",
    ANY_NUMBER: r"-?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][-+]?[0-9]++)?",
    DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = (ID, WIDE_INTEGER, MONEY, ANY_NUMBER, DATE)


def _is_simple_record(record: Column) -> Column:
    """Check that a record has no quotes or line breaks, the common case that can skip the regex."""
    return ~(record.contains('"') | record.contains("\r") | record.contains("\n"))


def has_valid_quoting(record: Column) -> Column:
    return _is_simple_record(record) | record.rlike(_RECORD_PATTERN)


def split_record(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    plain_fields = split(record, ",")
    return when(_is_simple_record(record), plain_fields).when(
        record.rlike(_RECORD_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape embedded ones. Return null for an empty field."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), lit(None))
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def try_parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``. Return null if it is malformed or out of range."""
    if data_type == TEXT:
        return text
    has_money_scale = (
        isinstance(data_type, DecimalType) and data_type.scale == MONEY.scale
    )
    pattern = _TYPE_PATTERNS[MONEY if has_money_scale else data_type]
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
