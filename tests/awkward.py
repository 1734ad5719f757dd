"""Small edge-case datasets with orphaned foreign keys, ties, skewed keys and malformed values.

The data is much dirtier than real data. All of it, including the contact details and the
malformed CSV records, is synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.building import SMALL_SHOP, format_csv_record, write_parquet
from tillworks.schema import (
    CSV_RECORDS,
    ERASURE_REQUESTS,
    ORDER_CHANGES,
    STATUSES,
    TABLES,
)

EDGE_CASE_STRINGS = ["", " ", "NA", " padded ", 'say "hi"', "a,b", "back\\slash"]
EDGE_CASE_STRINGS += ["two\nlines", "cr\r\nlf", "é😀"]
WORDS = "good GOOD bad Größe don't x2y хорошо 包装 naïve 🙂 fine, poor.".split()
PHONES = [
    "999-555-0101",
    "(999) 555 0101",
    "9995550102",
    "000-000-0000",
    "12345",
    "n/a",
]
MALFORMED_NUMBERS = ["1,000", "1.234", " 1", "+1", "1e3", "-", ".5", "1."]
MALFORMED_NUMBERS += ["2023-02-30", "0000-01-01", "2024-1-1"]
MALFORMED_NUMBERS += [
    "2147483648",
    "9223372036854775808",
    "-0",
    "007",
    "0001-01-01",
    "1\n",
    "١",
]
TABLE_ROW_COUNTS = {
    "customers": 40,
    "products": 45,
    "orders": 160,
    "order_items": 1100,
    "reviews": 260,
}
# The change feed spans the start of daylight saving time in New York.
FEED_START = datetime(2024, 3, 4, 2, 30)


def write_empty_dataset(data_dir: Path) -> str:
    for table in TABLES.values():
        for prefix in ("shop_", "stage_"):
            write_parquet(data_dir / f"{prefix}{table.name}.parquet", table, [])
    for table in (ORDER_CHANGES, CSV_RECORDS, ERASURE_REQUESTS):
        write_parquet(data_dir / f"{table.name}.parquet", table, [])
    return str(data_dir)


def write_edge_case_dataset(data_dir: Path, seed: int = 1) -> str:
    generator = RowGenerator(seed)
    for name, table in TABLES.items():
        existing_rows = [generator.row(name, key) for key in generator.ids[name]]
        write_parquet(data_dir / f"shop_{name}.parquet", table, existing_rows)
        write_parquet(
            data_dir / f"stage_{name}.parquet",
            table,
            generator.staged(name, existing_rows),
        )
    write_parquet(
        data_dir / "order_changes.parquet", ORDER_CHANGES, generator.changes(400)
    )
    write_parquet(data_dir / "csv_records.parquet", CSV_RECORDS, generator.deliveries())
    write_parquet(
        data_dir / "erasure_requests.parquet", ERASURE_REQUESTS, generator.requests(14)
    )
    return str(data_dir)


class RowGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        # Include negative, zero and widely spaced IDs, and some that overflow 32 bits.
        mid_start, high_start = 1 << 24, 1 << 40
        id_pool = [
            *range(-20, 1500),
            *range(mid_start, mid_start + 400),
            *range(high_start, high_start + 99),
        ]
        self.ids = {
            name: self.sample(id_pool, size) for name, size in TABLE_ROW_COUNTS.items()
        }

    def maybe(self, value, probability: float = 0.85):
        return value if self.random() < probability else None

    def parent(self, table_name: str) -> int:
        """Return a skewed foreign key: the hot key about 25% of the time, rarely an orphan."""
        draw = self.random()
        if draw < 0.04:
            return self.randrange(5000, 5003)
        return (
            self.ids[table_name][0] if draw < 0.3 else self.choice(self.ids[table_name])
        )

    def day(self) -> date:
        days = self.choice([0, 31, 200, 366, 400]) + self.randrange(5)
        return date(2023, 1, 29) + timedelta(days)

    def money(self) -> Decimal:
        return (
            Decimal(self.choice([0, 1, -1, 5, 1000, 1000, -1500, 1999, 123456789]))
            / 100
        )

    def row(self, table_name: str, key: int) -> dict:
        table = TABLES[table_name]
        values = [key, *getattr(self, f"_{table_name}")()]
        return {
            column: (
                value if column in (table.key, *table.required) else self.maybe(value)
            )
            for column, value in zip(table.columns, values, strict=True)
        }

    def _customers(self) -> list:
        email = (
            f"{self.choice(['a', 'A', ' a', 'É', 'é'])}{self.randrange(25)}@example.com"
        )
        phone = self.maybe(self.choice(PHONES), 0.4)
        names = self.choices(EDGE_CASE_STRINGS, k=2)
        location_fields = [self.choice(["North", "north", ""]) for _ in range(4)]
        return [
            *names,
            self.maybe(email) or " ",
            phone,
            self.choice(EDGE_CASE_STRINGS),
            *location_fields,
            self.day(),
        ]

    def _products(self) -> list:
        category = self.choice(["Books", "books", "Books ", "Toys", "É", ""])
        stock = self.choice([-3, 0, 1, 7, 50, 2_000_000_000])
        name, description = self.choices(EDGE_CASE_STRINGS, k=2)
        price = self.money()
        supplier = self.choice(EDGE_CASE_STRINGS[:4])
        return [name, category, description, price, stock, supplier, self.day()]

    def _orders(self) -> list:
        status = self.choice([*STATUSES, *STATUSES, "pending", "Delivered "])
        payment = self.choice(["Card", "card", ""])
        return [self.parent("customers"), self.day(), self.money(), status, payment]

    def _order_items(self) -> list:
        order_id = self.maybe(self.parent("orders"), 0.75) or self.choice(
            self.ids["orders"][1:5]
        )
        quantity = self.choice([-2, 0, 1, 1, 1, 3, 2_000_000_000])
        return [order_id, self.parent("products"), quantity, self.money(), self.money()]

    def _reviews(self) -> list:
        text = self.maybe(" ".join(self.choices(WORDS, k=5)), 0.6) or self.choice(
            EDGE_CASE_STRINGS
        )
        foreign_keys = [self.parent("products"), self.parent("customers")]
        return [*foreign_keys, self.randint(1, 5), text, self.day()]

    def staged(self, table_name: str, existing_rows: list[dict]) -> list[dict]:
        """Generate unchanged, updated and new rows with nulls, key conflicts and exact duplicates."""
        key_col = TABLES[table_name].key
        rows = [
            self.maybe(dict(row), 0.6) or self.row(table_name, row[key_col])
            for row in existing_rows[:150]
        ]
        rows += [self.row(table_name, new_id) for new_id in (5000, 6000, 6001, 1 << 30)]
        rows += [self.row(table_name, row[key_col]) for row in self.sample(rows[1:], 3)]
        for row in self.sample(rows[1:], len(rows) // 5):
            row[self.choice(list(row))] = None
            if "rating" in row:
                row["rating"] = self.choice([-1, 0, 1, 5, 6])
        return rows + self.choices(rows, k=12) + [{}, {}]

    def changes(self, count: int) -> list[dict]:
        rows = []
        for change_id in self.sample(range(1 << 25), count):
            changed_at = FEED_START + timedelta(
                days=self.randrange(16),
                microseconds=self.choice([0, 0, 1, 5_000_000_000]),
            )
            op = self.choice(["upsert"] * 6 + ["delete", "Delete"])
            order = self.row(
                "orders", self.maybe(self.parent("orders"), 0.7) or self.randrange(20)
            )
            delay = timedelta(
                minutes=self.choice([0, 10, 9000]), microseconds=self.randrange(2)
            )
            rows.append(
                {name: self.maybe(value, 0.95) for name, value in order.items()}
                | {"order_id": order["order_id"], "change_id": change_id, "op": op}
                | {"changed_at": changed_at, "logged_at": changed_at + delay}
            )
        return self.sample(rows + self.choices(rows, k=count // 5), count + count // 5)

    def requests(self, count: int) -> list[dict]:
        customer_ids = [None, 5001, *(self.parent("customers") for _ in range(count))]
        return [
            dict(
                zip(
                    ERASURE_REQUESTS.columns,
                    (request_id, customer_id, self.maybe(self.day(), 0.7)),
                )
            )
            for request_id, customer_id in enumerate(customer_ids)
        ]

    def deliveries(self) -> list[dict]:
        def make_csv_records(**overrides: list[dict]) -> list[tuple[str, str]]:
            tables = (SMALL_SHOP | overrides).items()
            return [
                (f"{name}.csv", format_csv_record(TABLES[name], row))
                for name, rows in tables
                for row in rows
            ]

        edge_case_reviews = [
            {
                "review_id": review_id,
                "product_id": 10,
                "customer_id": 1,
                "review_text": text,
            }
            for review_id, text in enumerate(EDGE_CASE_STRINGS)
        ]
        # If written consecutively, these two malformed records would parse as one valid record.
        partial_records = [
            ("reviews.csv", '8,10,1,5,"begun'),
            ("reviews.csv", 'ended",2024-01-01'),
        ]
        deliveries = [
            [("notes.txt", "only a stray file")],
            make_csv_records(reviews=edge_case_reviews)
            + [("orders.csv", ""), ("Orders.csv", '"')],
            make_csv_records(orders=SMALL_SHOP["orders"] * 2),
            make_csv_records(reviews=[]) + [("reviews.csv", "")],
            make_csv_records(reviews=[]) + [("orders.csv", '"')],
            make_csv_records() + partial_records,
            make_csv_records() + [("orders.csv", ",".join(TABLES["orders"].columns))],
            make_csv_records(reviews=[]) + [("reviews.csv", "x,,,,,")],
            [
                (f"{name}.csv", self._damaged(name))
                for name in TABLES
                for _ in range(80)
            ],
        ]
        dated_records = [
            (date(2024, 12, 1) + timedelta(days), *record)
            for days, delivery in enumerate(deliveries)
            for record in delivery
        ]
        return [
            dict(zip(CSV_RECORDS.columns, (n, *record)))
            for n, record in enumerate(dated_records)
        ]

    def _damaged(self, table_name: str) -> str:
        row = self.row(table_name, self.randrange(100))
        row[self.choice(list(row))] = self.choice(MALFORMED_NUMBERS)
        text = format_csv_record(TABLES[table_name], row)
        offset = self.randrange(len(text) + 1)
        return (
            text[:offset]
            + self.choice([""] * 8 + ['"', '""', ",", "\r", "\n"])
            + text[offset:]
        )
