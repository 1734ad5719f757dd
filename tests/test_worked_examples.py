"""Tests for listings, reconciliation and pricing against hand-calculated results on sample data."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

import pytest

from tests.building import (
    SMALL_SHOP,
    dataset,
    make_dataframe,
    records,
    make_small_shop,
    write_parquet,
)
from tillworks.analytics import listings, pricing, sales
from tillworks.plans import deliveries, queries
from tillworks.quality import reconciliation
from tillworks.schema import CSV_RECORDS, ORDER_CHANGES, ORDERS, TABLES


def format_rows(df, *columns: str) -> list[str]:
    return [" ".join(map(str, row)) for row in df.select(*columns or "*").collect()]


# Each case: the listing function, its expected row count and its first two rows in sorted order.
LISTING_CASES = [
    (listings.price_list, 5, "10 Lamp Home & Garden 10.00; 11 Atlas Books 20.01"),
    (
        listings.mailing_list,
        5,
        "1 Ada Stone ada@example.com; 2 Ben Reed ben@example.com",
    ),
    (listings.stock_on_hand, 5, "10 0; 11 0"),
    (
        listings.return_deadlines,
        7,
        "100 2024-10-30 2024-11-29; 101 2024-10-31 2024-11-30",
    ),
    (listings.line_kinds, 8, "1 2 sale; 2 1 sale"),
    (listings.line_amounts, 8, "1 20.00 20.00; 2 20.01 20.01"),
    (listings.line_cents, 8, "1 1000 2000; 2 2001 2001"),
    (
        listings.lines_with_products,
        8,
        "1 10 2 20.00 Lamp Home & Garden; 2 11 1 20.01 Atlas Books",
    ),
    (listings.lines_with_list_prices, 8, "1 10 10.00 10.00; 2 11 20.01 20.01"),
    (listings.orders_by_status, 5, "Cancelled 1; Delivered 2"),
    (listings.signups_by_country_and_month, 1, "None None 5"),
    (listings.order_totals, 6, "100 2 3 40.01; 101 1 1 10.00"),
    (listings.latest_order_date, 1, "2024-11-30"),
    (listings.reviews_per_customer, 2, "1 4 3; 4 1 1"),
    (listings.orders_per_product, 3, "10 3; 11 1"),
    (listings.mean_product_ratings, 3, f"10 {13 / 3}; 11 None"),
    (listings.average_order_values, 4, "1 25.01; 2 10.00"),
    (listings.realised_unit_prices, 3, "10 10.0; 11 20.01"),
    (
        listings.revenue_by_country_and_category,
        3,
        "None Books 1 1 20.01; None Home & Garden 3 4 40.00",
    ),
    (listings.stock_and_sales, 5, "10 None 4; 11 None 1"),
    (listings.buyer_review_activity, 4, "1 ada@example.com 2 4; 2 ben@example.com 2 0"),
    (listings.review_rates, 2, "10 3 3 1.0; 11 1 1 1.0"),
    (
        partial(listings.orders_since, first_day=date(2024, 11, 20)),
        2,
        "104 3 2024-11-20 None Pending None; 106 5 2024-11-30 None Pending None",
    ),
]


@pytest.mark.parametrize(("listing", "row_count", "first_rows"), LISTING_CASES)
def test_listing_returns_expected_rows(shop, listing, row_count, first_rows):
    rows = sorted(format_rows(listing(shop)))
    assert (len(rows), "; ".join(rows[:2])) == (row_count, first_rows)


def test_sorted_listings_break_ties_by_id(shop):
    assert format_rows(listings.buyers_by_spend(shop)) == [
        "1 50.01",
        "2 20.00",
        "3 20.00",
        "5 5.00",
    ]
    assert format_rows(listings.catalog_by_price(shop), "product_id") == [
        "11",
        "14",
        "13",
        "10",
        "12",
    ]
    assert format_rows(listings.largest_orders(shop, 3), "order_id") == [
        "100",
        "104",
        "101",
    ]


def test_feed_export_mismatches_are_detected_in_both_directions(spark):
    def make_orders(*rows: tuple) -> list[dict]:
        return [
            row | {"customer_id": 1}
            for row in records("order_id order_date status", *rows)
        ]

    old, recent = "2024-11-15", "2024-11-29"
    stored = make_orders(
        (1, old, "Pending"), *((n, recent, "Pending") for n in range(2, 8))
    )
    upserts = make_orders(
        (1, old, "Shipped"), (2, recent, "Shipped"), (8, recent, "Pending")
    )
    changes = [row | {"op": "upsert"} for row in upserts] + [
        {"op": "delete", "order_id": 6}
    ]
    changes = [
        row | {"change_id": n, "changed_at": "2024-12-01"}
        for n, row in enumerate(changes)
    ]
    exported = make_orders(
        (2, recent, "Shipped"),
        (3, recent, "Delivered"),
        (4, None, "Pending"),
        (6, recent, "Pending"),
        (7, recent, "Pending"),
        (9, recent, "Pending"),
    )
    mismatches = reconciliation.feed_export_mismatches(
        make_dataframe(spark, ORDERS, stored),
        make_dataframe(spark, ORDER_CHANGES, changes),
        make_dataframe(spark, ORDERS, exported),
    )
    assert sorted(
        format_rows(mismatches, "order_id", "mismatch", "differing_columns")
    ) == [
        "3 differs status",
        "4 unusable None",
        "5 not_exported None",
        "6 deleted None",
        "8 not_exported None",
        "9 unknown None",
    ]


def lines(*rows: tuple) -> list[dict]:
    return records("order_item_id order_id product_id quantity subtotal", *rows)


def test_reconciliation_reports_orphaned_line_totals_per_view(spark):
    shop = make_small_shop(
        spark, order_items=lines((9, 100, 99, 2, "3.00"), (10, 999, 10, 1, "7.00"))
    )
    result = reconciliation.report_reconciliation(shop).filter("missing != 0")
    assert sorted(format_rows(result, "view", "measure", "missing")) == [
        "by_category revenue 3.00",
        "by_category units 2.00",
        "by_customer revenue 7.00",
        "by_product revenue 3.00",
        "by_product units 2.00",
    ]


def test_discount_is_assigned_to_highest_qualifying_band(spark):
    amounts = [(2, "20.00"), (1, "9.01"), (3, "27.00"), (-1, "0")]
    items = lines(
        *((item_id, 1, 10, *amount) for item_id, amount in enumerate(amounts))
    )
    shop = dataset(spark, products=SMALL_SHOP["products"], order_items=items)
    result = pricing.sales_by_discount_depth(shop)
    assert sorted(format_rows(result.drop("category"))) == [
        "0 1 2.0 20.00 0.00",
        "1 1 1.0 9.01 0.99",
        "10 1 3.0 27.00 3.00",
    ]


def test_category_return_rate_includes_products_with_only_returns(spark):
    items = lines(
        (1, 1, 13, 10, "70.00"), (2, 1, 14, -2, "-198.00"), (3, 1, 10, -1, "-10.00")
    )
    shop = dataset(spark, products=SMALL_SHOP["products"], order_items=items)
    assert sorted(
        format_rows(pricing.product_return_rates(shop, prior_units=10).drop("category"))
    ) == [
        "10 0 1 10.00 None None",
        "13 10 0 0.00 0.2 0.1",
        "14 0 2 198.00 0.2 0.4",
    ]


def test_unusual_sales_days_flags_only_outliers_from_weekday_baseline(spark):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(70)]
    amounts = {66: "30000.00", 67: "11000.00", 68: "1000.00"}
    shop = dataset(
        spark,
        products=SMALL_SHOP["products"],
        orders=records("order_id order_date", *enumerate(days)),
        order_items=lines(
            *((n, n, 10, 1, amounts.get(n, "10000.00")) for n in range(70))
        ),
    )
    outliers = format_rows(sales.unusual_sales_days(shop), "order_date", "revenue")
    assert sorted(outliers) == [f"{days[66]} 30000.00", f"{days[68]} 1000.00"]


def test_delivered_row_counts_include_tables_with_missing_files(spark):
    inputs = [
        ("orders.csv", "1,1,,,,"),
        ("orders.csv", "x"),
        ("reviews.csv", ""),
        ("a.txt", "x"),
    ]
    rows = records(
        "delivered_on file_name record_text", *(("2024-12-01", *row) for row in inputs)
    )
    counts = deliveries.count_delivered_rows(
        make_dataframe(spark, CSV_RECORDS, rows)
    ).drop("delivered_on")
    missing = {f"{name} 0 0 True" for name in TABLES if name != "orders"}
    assert set(format_rows(counts)) == missing | {"orders 1 1 False"}


def test_refresh_excludes_invalid_rows_and_stored_columns_match_schema(spark, tmp_path):
    for name, rows in SMALL_SHOP.items():
        write_parquet(tmp_path / f"shop_{name}.parquet", TABLES[name], rows)
        staged = rows[1:] if name == "customers" else rows * 2
        write_parquet(tmp_path / f"stage_{name}.parquet", TABLES[name], staged)
    assert sorted(format_rows(queries.refreshed_row_counts(spark, str(tmp_path)))) == [
        "customers 5 4",
        "order_items 8 5",
        "orders 7 5",
        "products 5 5",
        "reviews 5 1",
    ]
    columns = format_rows(queries.stored_columns(spark, str(tmp_path)))
    assert len(columns) == 37
    assert {"products price decimal(18,2) 5", "reviews rating int 4"} <= set(columns)
