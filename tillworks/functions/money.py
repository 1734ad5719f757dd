"""Exact monetary arithmetic. Amounts use decimals, so sums do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

# Wide enough for any total, and narrow enough that Spark keeps 16 decimal places in division.
TOTAL_TYPE = DecimalType(24, 2)


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``. Return 0 if none match."""
    return zero_if_null(F.sum(when(condition, value)))


def rounded_average(total: Column | str, count: Column | str) -> Column:
    """Round ``total / count`` to two decimals, ties away from zero. Return 0 if ``count`` is 0."""
    quotient = try_divide(zero_if_null(total).cast(TOTAL_TYPE), count)
    return zero_if_null(F.round(quotient, 2)).cast(TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def line_amount(quantity: Column, price: Column) -> Column:
    """Return quantity times price, exact to the cent."""
    return quantity.cast("int") * price


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast a final result's decimal columns to double for use in charts and pandas."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
