"""Builders for small test tables. All names, emails and products are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks.schema import DATE, MONEY, TABLES, TIMESTAMP, Dataset, Table

_STRING_PARSERS = {
    MONEY: Decimal,
    DATE: date.fromisoformat,
    TIMESTAMP: datetime.fromisoformat,
}


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table, parsing money, date and timestamp strings. Missing columns are null."""

    def parse_value(name: str, value):
        return (
            _STRING_PARSERS.get(table.columns[name], str)(value)
            if isinstance(value, str)
            else value
        )

    parsed_rows = [
        {name: parse_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(parsed_rows, to_arrow_schema(table.schema))


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_parquet(path: Path, table: Table, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def dataset(spark: SparkSession, **tables: list[dict]) -> Dataset:
    """Build a dataset from the given rows. Omitted tables are empty."""
    return Dataset(
        lambda name: make_dataframe(spark, TABLES[name], tables.get(name, []))
    )


def format_csv_record(table: Table, row: Mapping) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    return ",".join(format_field(row.get(name)) for name in table.columns)


def write_csv_folder(
    output_dir: Path, tables: Mapping[str, list[dict]], line_sep: str = "\n"
) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        lines = [
            ",".join(TABLES[name].columns),
            *(format_csv_record(TABLES[name], row) for row in rows),
        ]
        (output_dir / f"{name}.csv").write_bytes(
            "".join(line + line_sep for line in lines).encode()
        )
    return str(output_dir)


SMALL_SHOP = {
    "customers": records(
        "customer_id first_name last_name email",
        (1, "Ada", "Stone", "ada@example.com"),
        (2, "Ben", "Reed", "ben@example.com"),  # a repeat buyer without reviews
        (
            3,
            "Ada",
            "Stone",
            "ada2@example.com",
        ),  # duplicate name; ties with Ben on revenue
        (4, "Cy", "Park", "cy@example.com"),  # has a review but no orders
        (5, "Di", "Wolf", "di@example.com"),  # has two orders, only one with line items
    ),
    "products": records(
        "product_id product_name category price",
        (10, "Lamp", "Home & Garden", "10.00"),
        (11, "Atlas", "Books", "20.01"),  # its only review has a null rating
        (12, "Ball", "Sports", "5.00"),  # sold, never reviewed
        (13, "adapter", "Electronics", "7.00"),  # no activity; lowercase sorts after Z
        (14, "Zither", "Electronics", "99.00"),  # reviewed, never sold
    ),
    "orders": records(
        "order_id customer_id order_date status",
        (
            100,
            1,
            "2024-10-30",
            "Delivered",
        ),  # one day before the trailing 30-day window
        (
            101,
            1,
            "2024-10-31",
            "Cancelled",
        ),  # first day of the window; still counts as revenue
        (102, 2, "2024-11-10", "Shipped"),
        (103, 2, "2024-11-10", None),
        (104, 3, "2024-11-20", "Pending"),
        (105, 5, "2024-11-01", "Delivered"),
        (
            106,
            5,
            "2024-11-30",
            "Pending",
        ),  # no line items, but sets the latest order date
    ),
    "order_items": records(
        "order_item_id order_id product_id quantity unit_price subtotal",
        (1, 100, 10, 2, "10.00", "20.00"),
        (2, 100, 11, 1, "20.01", "20.01"),
        (3, 101, 10, 1, "10.00", "10.00"),
        (4, 102, 12, 1, "5.00", "5.00"),
        (5, 102, 12, 1, "5.00", "5.00"),  # duplicates the previous line item
        (6, 103, 10, 1, "10.00", "10.00"),
        (7, 104, 12, 4, "5.00", "20.00"),
        (8, 105, 12, 1, "5.00", "5.00"),
    ),
    "reviews": records(
        "review_id product_id customer_id rating",
        (1, 10, 1, 5),
        (2, 10, 1, 4),
        (3, 10, 1, 4),
        (4, 11, 1, None),
        (5, 14, 4, 2),
    ),
}
SMALL_SHOP_ROW_COUNTS = {name: len(rows) for name, rows in SMALL_SHOP.items()}


def make_small_shop(spark: SparkSession, **extra_rows: list[dict]) -> Dataset:
    return dataset(
        spark,
        **{name: rows + extra_rows.get(name, []) for name, rows in SMALL_SHOP.items()},
    )
