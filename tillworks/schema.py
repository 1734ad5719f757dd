"""Schemas, integrity rules and domain constants for the shop's five tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)

# Order statuses, in lifecycle order.
STATUSES = ("Pending", "Processing", "Shipped", "Delivered", "Cancelled")
UNSHIPPED_STATUSES = STATUSES[:2]
OPEN_STATUSES = STATUSES[:3]
LOWEST_RATING, HIGHEST_RATING = 1, 5
MAX_POOR_RATING = 2


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its columns in file order and the constraints enforced on load.

    The first column is the primary key. ``parents`` maps each foreign key column to the
    table it references, and ``ranges`` maps a column to its inclusive bounds.
    """

    name: str
    columns: Mapping[str, DataType]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns by name, in order, and cast them to their declared types."""
        return cast_to_schema(df, self.schema)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.selectExpr(
        *(f"cast(`{c.name}` as {c.dataType.simpleString()})" for c in schema)
    )


CUSTOMERS = Table(
    "customers",
    {
        "customer_id": ID,
        "first_name": TEXT,
        "last_name": TEXT,
        "email": TEXT,
        "phone": TEXT,
        "address": TEXT,
        "city": TEXT,
        "state": TEXT,
        "zip_code": TEXT,
        "country": TEXT,
        "registration_date": DATE,
    },
    required=("first_name", "last_name", "email"),
    unique=("email",),
)
PRODUCTS = Table(
    "products",
    {
        "product_id": ID,
        "product_name": TEXT,
        "category": TEXT,
        "description": TEXT,
        "price": MONEY,
        "stock_quantity": INT,
        "supplier": TEXT,
        "created_date": DATE,
    },
    required=("product_name", "category", "price"),
)
ORDERS = Table(
    "orders",
    {
        "order_id": ID,
        "customer_id": ID,
        "order_date": DATE,
        "total_amount": MONEY,
        "status": TEXT,
        "payment_method": TEXT,
    },
    required=("customer_id", "order_date"),
    parents={"customer_id": "customers"},
)
ORDER_ITEMS = Table(
    "order_items",
    {
        "order_item_id": ID,
        "order_id": ID,
        "product_id": ID,
        "quantity": INT,
        "unit_price": MONEY,
        "subtotal": MONEY,
    },
    required=("order_id", "product_id", "quantity", "unit_price", "subtotal"),
    parents={"order_id": "orders", "product_id": "products"},
)
REVIEWS = Table(
    "reviews",
    {
        "review_id": ID,
        "product_id": ID,
        "customer_id": ID,
        "rating": INT,
        "review_text": TEXT,
        "review_date": DATE,
    },
    required=("product_id", "customer_id"),
    parents={"product_id": "products", "customer_id": "customers"},
    ranges={"rating": (LOWEST_RATING, HIGHEST_RATING)},
)

TABLES = {
    table.name: table for table in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, REVIEWS)
}

# Each tier references only earlier tiers, so the tables within a tier can load concurrently.
LOAD_TIERS = ((CUSTOMERS, PRODUCTS), (ORDERS, REVIEWS), (ORDER_ITEMS,))

# The order system's CDC feed: an upsert carries the full order, a delete only its id.
ORDER_CHANGES = Table(
    "order_changes",
    {"change_id": ID, "changed_at": TIMESTAMP, "logged_at": TIMESTAMP, "op": TEXT}
    | dict(ORDERS.columns),
)

# Raw CSV deliveries, one record per row, excluding headers.
CSV_RECORDS = Table(
    "csv_records",
    {"record_id": ID, "delivered_on": DATE, "file_name": TEXT, "record_text": TEXT},
)

# Customer data erasure (right to be forgotten) requests.
ERASURE_REQUESTS = Table(
    "erasure_requests", {"request_id": ID, "customer_id": ID, "requested_on": DATE}
)


class Dataset:
    """The five tables as DataFrames. ``read`` lazily loads a table by name on first access."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self._read = cache(read)

    @classmethod
    def of(cls, **tables: DataFrame) -> Dataset:
        return cls(tables.__getitem__)

    def replacing(self, **tables: DataFrame) -> Dataset:
        """Return a copy of this dataset with the given tables replaced."""
        return Dataset(lambda name: tables[name] if name in tables else self[name])

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def orders(self) -> DataFrame:
        return self["orders"]

    @property
    def order_items(self) -> DataFrame:
        return self["order_items"]

    @property
    def reviews(self) -> DataFrame:
        return self["reviews"]
