"""Tests for the five standard reports on a dataset small enough to verify by hand."""

from __future__ import annotations

import pytest

from tests.building import dataset, records, make_small_shop
from tillworks.analytics import reports


def format_report_rows(report_df) -> list[str]:
    return [" | ".join(map(str, row)) for row in report_df.collect()]


def test_top_customers_includes_cancelled_orders_and_groups_by_id_not_name(shop):
    assert format_report_rows(reports.top_customers_by_revenue(shop)) == [
        "1 | Ada Stone | ada@example.com | 2 | 50.01",
        "2 | Ben Reed | ben@example.com | 2 | 20.00",
        "3 | Ada Stone | ada2@example.com | 1 | 20.00",
        "5 | Di Wolf | di@example.com | 1 | 5.00",
    ]


def test_top_customers_breaks_ties_by_lowest_id(shop):
    top_customers = reports.top_customers_by_revenue(shop, limit=2).collect()
    assert [row.customer_id for row in top_customers] == [1, 2]


def test_product_report_keeps_products_without_activity(shop):
    assert format_report_rows(reports.product_performance_with_reviews(shop)) == [
        "10 | Lamp | Home & Garden | 4 | 40.00 | 4.33 | 3",
        "12 | Ball | Sports | 7 | 35.00 | 0.00 | 0",
        "11 | Atlas | Books | 1 | 20.01 | 0.00 | 1",
        "14 | Zither | Electronics | 0 | 0.00 | 2.00 | 1",
        "13 | adapter | Electronics | 0 | 0.00 | 0.00 | 0",
    ]


def test_order_details_anchors_lookback_on_latest_order_even_without_lines(shop):
    assert format_report_rows(reports.complete_order_details(shop)) == [
        "104 | 2024-11-20 | Ada Stone | Ball | 4 | 20.00 | Pending",
        "103 | 2024-11-10 | Ben Reed | Lamp | 1 | 10.00 | None",
        "102 | 2024-11-10 | Ben Reed | Ball | 1 | 5.00 | Shipped",
        "102 | 2024-11-10 | Ben Reed | Ball | 1 | 5.00 | Shipped",
        "105 | 2024-11-01 | Di Wolf | Ball | 1 | 5.00 | Delivered",
        "101 | 2024-10-31 | Ada Stone | Lamp | 1 | 10.00 | Cancelled",
    ]


def test_order_details_respects_days_and_limit(shop):
    assert reports.complete_order_details(shop, days=10).count() == 1
    latest_rows = reports.complete_order_details(shop, limit=3).collect()
    assert [row.order_id for row in latest_rows] == [104, 103, 102]


def test_order_details_skips_many_newer_orders_without_lines(spark, shop):
    empty_orders = [(200 + i, 1, "2024-11-30") for i in range(600)]
    extended_shop = make_small_shop(
        spark, orders=records("order_id customer_id order_date", *empty_orders)
    )
    expected = format_report_rows(reports.complete_order_details(shop, limit=3))
    assert (
        format_report_rows(reports.complete_order_details(extended_shop, limit=3))
        == expected
    )


def test_category_summary_counts_each_order_once_per_category(shop):
    assert format_report_rows(reports.category_sales_summary(shop)) == [
        "Home & Garden | 3 | 4 | 40.00 | 13.33",
        "Sports | 3 | 7 | 35.00 | 11.67",
        "Books | 1 | 1 | 20.01 | 20.01",
    ]


def test_engagement_lists_repeat_buyers_with_or_without_reviews(shop):
    assert format_report_rows(reports.customer_engagement_metrics(shop)) == [
        "1 | Ada Stone | 2 | 50.01 | 25.01 | 4 | 4.33",
        "2 | Ben Reed | 2 | 20.00 | 10.00 | 0 | 0.00",
    ]
    assert reports.customer_engagement_metrics(shop, min_orders=1, limit=3).count() == 3


def test_customer_spend_includes_all_order_statuses(spark):
    # One customer's orders as (status, space-separated line subtotals).
    history = [
        ("Delivered", "963.00"),
        ("Delivered", "336.51 939.84 940.12"),
        ("Delivered", "1987.50"),
        ("Processing", "1234.10 1697.60 1987.50"),
        ("Shipped", "478.86 484.92"),
        ("Cancelled", "341.84"),
        ("Pending", "363.69 262.36"),
    ]
    orders = [(order_id, 1, status) for order_id, (status, _) in enumerate(history)]
    lines = [
        (order_id, x)
        for order_id, (_, amounts) in enumerate(history)
        for x in amounts.split()
    ]
    shop = dataset(
        spark,
        customers=records("customer_id first_name last_name", (1, "Ada", "Stone")),
        orders=records("order_id customer_id status", *orders),
        order_items=records("order_id subtotal", *lines),
    )
    assert format_report_rows(reports.customer_engagement_metrics(shop)) == [
        "1 | Ada Stone | 7 | 12017.84 | 1716.83 | 0 | 0.00"
    ]


@pytest.mark.parametrize(
    ("spent", "average"),
    [
        ("4.02", "1.01"),
        ("4.10", "1.03"),
        ("-4.02", "-1.01"),
        ("4.01", "1.00"),
        ("0.00", "0.00"),
    ]
    + [("11407.46", "2851.87"), ("10410.02", "2602.51")],
)
def test_average_order_value_rounds_half_away_from_zero(spark, spent, average):
    amounts = [spent, "0", "0", "0"]
    lines = [
        {"order_id": n, "product_id": 1, "subtotal": x} for n, x in enumerate(amounts)
    ]
    shop = dataset(
        spark,
        products=records("product_id category", (1, "Books")),
        order_items=lines,
    )
    assert (
        str(reports.category_sales_summary(shop).first().average_order_value) == average
    )


def test_new_review_does_not_change_sales_columns(spark, shop):
    extended_shop = make_small_shop(
        spark, reviews=records("review_id product_id customer_id", (6, 10, 2))
    )
    before, after = (
        reports.product_performance_with_reviews(data).drop(
            "average_rating", "review_count"
        )
        for data in (shop, extended_shop)
    )
    assert before.collect() == after.collect()
