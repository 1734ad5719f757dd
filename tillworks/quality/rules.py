"""The 27 integrity rules, implemented as queries because Parquet enforces no constraints.

``integrity_rule_summary`` counts violations per rule and validates every load. The ``check_*``
functions list the violations of one rule type.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    when,
)

from tillworks.functions.logic import any_of
from tillworks.operators.copies import find_duplicate_values, split_by_key_uniqueness
from tillworks.operators.frames import union_all
from tillworks.schema import HIGHEST_RATING, LOWEST_RATING, TABLES, TEXT, Dataset, Table
from tillworks.sources.scratch import materialize


class Rule(NamedTuple):
    table_name: str
    column_name: str
    rule_kind: str


def iter_table_rules(table: Table) -> Iterator[Rule]:
    columns_by_kind = {
        "primary_key": [table.key],
        "not_null": table.required,
        "unique": table.unique,
        "foreign_key": table.parents,
        "range": table.ranges,
    }
    for kind, columns in columns_by_kind.items():
        yield from (Rule(table.name, column, kind) for column in columns)


RULES = [rule for table in TABLES.values() for rule in iter_table_rules(table)]
_VIOLATION_STATUSES = {
    "primary_key": ("blank", "duplicate"),
    "unique": ("duplicate",),
    "foreign_key": ("orphan",),
    "not_null": ("blank",),
    "range": ("blank",),
}
_DOMAIN_ENTRY_SCHEMA = "struct<domain: int, role: int, id: bigint, text: string>"


def has_missing_required(table: Table) -> Column:
    return any_of(col(name).isNull() for name in table.required)


def is_out_of_range(table: Table, column: str) -> Column:
    return ~col(column).between(*table.ranges[column])


def integrity_rule_summary(dataset: Dataset) -> DataFrame:
    """Return one row per rule with its violation count. A row can violate several rules.

    Each table is scanned once, and all rules share a single shuffle of the keys, with no joins.
    A key and the foreign keys that reference it form a domain, in which each value is counted
    per column. A value is a duplicate if it repeats in the key column, and an orphan if it never
    appears there.
    """
    role_counts = [
        count_if(col("role") == role) for role in range(max(map(len, _key_domains())))
    ]
    return (
        union_all(
            dataset[name].select(_explode_domain_entries(table))
            for name, table in TABLES.items()
        )
        .filter(isnotnull("domain"))
        .groupBy("domain", "id", "text")
        .agg(array(role_counts).alias("uses"))
        .groupBy(concat("domain", _key_status()).alias("entry"))
        .agg(
            array([F.sum(col("uses")[role]) for role in range(len(role_counts))]).alias(
                "uses"
            )
        )
        .agg(map_from_entries(collect_list(struct("entry", "uses"))).alias("tally"))
        .select(_explode_rule_results())
        .withColumn("passed", col("violating_rows") == 0)
    )


def _key_status() -> Column:
    key_count = col("uses")[0]
    return (
        when(isnull("id") & isnull("text"), "blank")
        .when(key_count == 0, "orphan")
        .when(key_count == 1, "sound")
        .otherwise("duplicate")
    )


def _rule_domains() -> list[list[Rule]]:
    """Return the key domains, plus one domain per row-level rule that holds only its violations."""
    return [
        *_key_domains(),
        *([rule] for rule in RULES if rule.rule_kind in ("not_null", "range")),
    ]


@cache
def _explode_domain_entries(table: Table) -> Column:
    """Build a generator column that explodes a row into one domain entry per rule of its table."""

    def build_entry(domain_id: int, role: int, rule: Rule) -> Column:
        column, null = rule.column_name, lit(None)
        if rule.rule_kind == "not_null":
            return struct(when(isnull(column), domain_id), lit(0), null, null)
        if rule.rule_kind == "range":
            return struct(
                when(is_out_of_range(table, column), domain_id), lit(0), null, null
            )
        return struct(lit(domain_id), lit(role), *_as_id_or_text(table, column))

    entries = [
        build_entry(domain_id, role, rule).cast(_DOMAIN_ENTRY_SCHEMA)
        for domain_id, domain in enumerate(_rule_domains())
        for role, rule in enumerate(domain)
        if rule.table_name == table.name
    ]
    return inline(array(entries))


def _explode_rule_results() -> Column:
    """Explode the ``tally`` map, which has a few entries per domain, into the summary rows."""
    rule_positions = {
        rule: (i, role)
        for i, domain in enumerate(_rule_domains())
        for role, rule in enumerate(domain)
    }

    def build_count_sql(rule: Rule, statuses: Iterable[str]) -> str:
        domain_id, role = rule_positions[rule]
        return " + ".join(
            f"nvl(tally['{domain_id}{status}'][{role}], 0)" for status in statuses
        )

    def build_result_sql(rule: Rule) -> str:
        primary_key_rule = next(iter_table_rules(TABLES[rule.table_name]))
        fields_sql = ", ".join(
            f"'{value}' AS {field}" for field, value in rule._asdict().items()
        )
        checked_sql = build_count_sql(primary_key_rule, ("blank", "sound", "duplicate"))
        violating_sql = build_count_sql(rule, _VIOLATION_STATUSES[rule.rule_kind])
        return f"struct({fields_sql}, {checked_sql} AS checked_rows, {violating_sql} AS violating_rows)"

    return expr(f"inline(array({', '.join(map(build_result_sql, RULES))}))")


def _key_domains() -> Iterator[list[Rule]]:
    """Yield the rules of each key domain: the key first, then the foreign keys referencing it."""
    for table in TABLES.values():
        foreign_key_rules = [
            Rule(child.name, column, "foreign_key")
            for child in TABLES.values()
            for column, parent in child.parents.items()
            if parent == table.name
        ]
        yield [Rule(table.name, table.key, "primary_key"), *foreign_key_rules]
        yield from ([Rule(table.name, column, "unique")] for column in table.unique)


def _as_id_or_text(table: Table, column: str) -> tuple[Column, Column]:
    value, null = col(column), lit(None)
    return (null, value) if table.columns[column] == TEXT else (value, null)


def check_not_null(dataset: Dataset) -> DataFrame:
    """Return one row for each null in a required column. Empty strings do not count as null."""

    def find_null_violations(table: Table) -> DataFrame:
        null_columns = array(
            [when(col(name).isNull(), name) for name in table.required]
        )
        return (
            dataset[table.name]
            .filter(has_missing_required(table))
            .select(
                lit(table.name).alias("table_name"),
                explode(array_compact(null_columns)).alias("column_name"),
                col(table.key).alias("row_id"),
            )
        )

    return union_all(map(find_null_violations, TABLES.values()))


def check_primary_key(dataset: Dataset) -> DataFrame:
    """Return null or duplicate primary keys. ``distinct_rows`` above 1 means conflicting rows."""
    keys_df = union_all(
        dataset[name].select(
            lit(name).alias("table_name"), col(table.key).alias("row_id")
        )
        for name, table in TABLES.items()
    )
    # Find duplicates from the keys alone, so only violating rows are shuffled and compared in full.
    duplicate_keys_df = materialize(
        find_duplicate_values(keys_df, "table_name", "row_id")
    )

    def find_key_violations(table: Table) -> DataFrame:
        df = dataset[table.name].withColumnRenamed(table.key, "row_id")
        table_duplicates_df = duplicate_keys_df.filter(col("table_name") == table.name)
        _, violations_df = split_by_key_uniqueness(df, "row_id", table_duplicates_df)
        return violations_df.select(
            lit(table.name).alias("table_name"), "row_id", "copies"
        )

    return (
        union_all(map(find_key_violations, TABLES.values()))
        .groupBy("table_name", "row_id")
        .agg(F.sum("copies").alias("row_count"), count("*").alias("distinct_rows"))
    )


def check_unique(dataset: Dataset) -> DataFrame:
    """Return emails found on multiple customer rows. Matching is case- and whitespace-sensitive."""
    return (
        dataset.customers.filter(col("email").isNotNull())
        .groupBy("email")
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.min("customer_id").alias("first_customer_id"),
        )
        .filter(col("row_count") > 1)
    )


def find_orphaned_keys(
    df: DataFrame, table: Table, column: str, parents: Dataset
) -> DataFrame:
    """Return the non-null foreign key values with no parent row, each with its ``row_count``."""
    parent = TABLES[table.parents[column]]
    parent_keys_df = (
        parents[parent.name].select(col(parent.key).alias(column)).distinct()
    )
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("row_count"))
        .join(parent_keys_df, column, "left_anti")
    )


def check_foreign_key(dataset: Dataset) -> DataFrame:
    """Return the orphaned values of all five foreign keys."""
    return union_all(
        find_orphaned_keys(dataset[name], table, column, dataset).select(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("missing_id"),
            "row_count",
        )
        for name, table in TABLES.items()
        for column in table.parents
    )


def check_range(
    dataset: Dataset, lowest: int = LOWEST_RATING, highest: int = HIGHEST_RATING
) -> DataFrame:
    """Return the reviews whose rating is out of range. Null ratings pass."""
    return dataset.reviews.filter(~col("rating").between(lowest, highest)).select(
        "review_id", "product_id", "customer_id", "rating"
    )
