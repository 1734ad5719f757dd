"""Row-by-row screening of an unchecked export, for loads that keep the sound rows.

Screened rows carry ``copies``, the number of identical rows that they stand for, and
``reason``, which is null for a sound row and otherwise the first kind of rule that it breaks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnull,
    lit,
    when,
)

from tillworks.functions.logic import any_of
from tillworks.operators.copies import find_duplicate_values, split_by_key_uniqueness
from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup
from tillworks.quality.rules import (
    has_missing_required,
    find_orphaned_keys,
    is_out_of_range,
)
from tillworks.schema import Dataset, Table
from tillworks.sources.scratch import materialize

MALFORMED_RECORDS = "malformed_records"


def screen(
    staged: DataFrame,
    table: Table,
    parents: Dataset | None = None,
    rivals: DataFrame | None = None,
) -> DataFrame:
    """The distinct staged rows with ``copies`` and ``reason``.

    The reasons are, in this order, 'primary_key', 'not_null', 'unique', 'range' and
    'foreign_key'. Nothing tells which of two rows with one id is the newer, so both fail.
    Unique columns are checked only if ``rivals`` is given: all rows that lay claim to a value,
    the staged ones included. Foreign keys are checked only if ``parents`` is given.
    """
    unique = table.unique if rivals is not None else ()
    foreign = tuple(table.parents) if parents is not None else ()
    # The key columns alone reveal the offending values. Once stored, these are seen to be few
    # and are broadcast, so whole rows are shuffled only if the export is very dirty.
    searches = [
        find_duplicate_values(staged, table.key),
        *(_conflicting_values(rivals, column, table.key) for column in unique),
        *(
            find_orphaned_keys(staged, table, column, parents).select(column)
            for column in foreign
        ),
    ]
    offending = materialize(union_all(searches, fill_missing=True))

    rows = _deduplicate_and_flag_conflicts(staged, table.key, offending)
    for column in (*unique, *foreign):
        rows = _flag_violations(rows, column, offending)

    def offends(columns: Iterable[str]) -> Column:
        return any_of(col(_flag_name(column)) for column in columns)

    reason = (
        when(isnull(table.key) | offends([table.key]), "primary_key")
        .when(has_missing_required(table), "not_null")
        .when(offends(unique), "unique")
        .when(
            any_of(is_out_of_range(table, column) for column in table.ranges), "range"
        )
        .when(offends(foreign), "foreign_key")
    )
    return rows.select(*staged.columns, "copies", reason.alias("reason"))


def _deduplicate_and_flag_conflicts(
    staged: DataFrame, key: str, offending: DataFrame
) -> DataFrame:
    """Merge identical rows, and flag those that still share an id."""
    repeated = offending.select(key, "row_count").dropna(subset=key)
    alone, doubtful = split_by_key_uniqueness(staged, key, repeated)
    # If an id is on more rows than a row has copies, the other rows differ from it.
    shares_id = col("copies") < col("row_count")
    flagged = lookup(doubtful, repeated, [key], "left").withColumn(
        _flag_name(key), shares_id
    )
    return union_all([alone.withColumn("copies", lit(1)), flagged], fill_missing=True)


def _conflicting_values(rows: DataFrame, column: str, key: str) -> DataFrame:
    """The values of ``column`` that come with more than one id. A missing id counts as one."""
    several = (F.min(key) != F.max(key)) | count(key).between(1, count("*") - 1)
    return (
        rows.groupBy(column)
        .agg(several.alias("several"))
        .filter("several")
        .select(column)
    )


def _flag_violations(rows: DataFrame, column: str, offending: DataFrame) -> DataFrame:
    """Add a flag that is true where ``column`` holds an offending value, and otherwise null."""
    values = offending.select(column).dropna().withColumn(_flag_name(column), lit(True))
    return lookup(rows, values, [column], "left")


def _flag_name(column: str) -> str:
    return f"_offending_{column}"


def is_valid() -> Column:
    return col("reason").isNull()


def get_valid_rows(staged: DataFrame, table: Table) -> DataFrame:
    """The staged rows that have an id of their own, all required values and none out of range."""
    return (
        screen(table.conform(staged), table).filter(is_valid()).select(*table.columns)
    )


def get_quarantined_rows(screened: DataFrame, table: Table) -> DataFrame:
    """Everything that is not loaded: the rejected rows, and surplus copies as 'repeat'."""
    surplus = col("copies") - 1
    reasons = array_compact(array("reason", when(surplus > 0, "repeat")))
    copies = when(col("reason") == "repeat", surplus).otherwise(1)
    return (
        screened.filter(~is_valid() | (surplus > 0))
        .withColumn("reason", explode(reasons))
        .select(*table.columns, "reason", copies.alias("copies"))
    )


def quarantine_table_name(table: Table) -> str:
    """The warehouse table that holds the rows set aside from ``table``."""
    return f"quarantined_{table.name}"
