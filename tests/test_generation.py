"""Tests for synthetic data and sampling: row counts, uniformity, integrity and determinism."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import pytest

from tests.building import make_dataframe, records
from tests.comparing import assert_same_rows, connect_duckdb, in_any_order, collect_rows
from tillworks.generation import queries, tables
from tillworks.generation.subset import copy_customer_subset
from tillworks.generation.tables import FIRST_DAY, LAST_DAY, Sizes, generate_dataset
from tillworks.operators.sampling import Population, sample_with_replacement
from tillworks.plans.queries import invented_dataset
from tillworks.quality.audit import business_invariant_audit
from tillworks.quality.rules import integrity_rule_summary
from tillworks.schema import CUSTOMERS, STATUSES, TABLES
from tillworks.sources.folder import read_shop


def assert_binomial_count(count: int, trials: int, probability: float) -> None:
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def assert_uniform(values, domain, num_bins: int | None = None) -> None:
    """Assert that values lie in ``domain`` and are roughly uniform across ``num_bins`` bins."""
    domain, values = list(domain), list(values)
    num_bins = num_bins or len(domain)
    bin_by_value = {
        value: index * num_bins // len(domain) for index, value in enumerate(domain)
    }
    counts = Counter(bin_by_value[value] for value in values)
    for bin_index, bin_size in Counter(bin_by_value.values()).items():
        assert_binomial_count(counts[bin_index], len(values), bin_size / len(domain))


def collect_columns(df) -> dict[str, list]:
    """Collect values by column, asserting consecutive IDs from 1 and no null or empty values."""
    rows = sorted(collect_rows(df))
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    assert not any(value in (None, "") for row in rows for value in row)
    return dict(zip(df.columns, map(list, zip(*rows))))


def days(start: date = FIRST_DAY) -> list[date]:
    return [
        date.fromordinal(day)
        for day in range(start.toordinal(), LAST_DAY.toordinal() + 1)
    ]


def test_generate_customers(spark):
    customers = collect_columns(tables.generate_customers(spark, 20_000))
    assert len(set(customers["email"])) == 20_000
    assert all(
        email.split("@")[1].startswith("example.") for email in customers["email"]
    )
    assert all(code.isdigit() for code in customers["zip_code"])
    assert all(len(set(values)) > 50 for values in customers.values())
    assert set(customers["registration_date"]) == set(days())
    assert_uniform(customers["registration_date"], days(), 8)


def test_masking_replaces_pii_and_preserves_other_columns(spark, sample_dir):
    source_df = read_shop(spark, sample_dir).customers.orderBy("customer_id")
    before, after = (
        df.toArrow().to_pydict() for df in (source_df, tables.mask_customers(source_df))
    )
    for name in ("customer_id", "city", "state", "country", "registration_date"):
        assert after[name] == before[name]
    for name in before:
        assert [value is None for value in after[name]] == [
            value is None for value in before[name]
        ]
    for name in ("email", "phone", "address"):
        assert set(after[name]) & set(before[name]) <= {None}
    assert len(set(after["email"])) == len(after["email"])


def test_generate_products(spark):
    products = collect_columns(tables.generate_products(spark, 20_000))
    assert_uniform(products["category"], tables.CATEGORIES)
    assert_uniform([price * 100 for price in products["price"]], range(500, 50_001), 5)
    assert_uniform(products["stock_quantity"], range(1001), 5)
    assert_uniform(products["created_date"], days(), 5)
    assert max(map(len, products["description"])) <= 120
    pairs = zip(products["category"], products["stock_quantity"])
    assert_uniform(
        [stock for category, stock in pairs if category == "Books"], range(1001), 5
    )


def test_orders_respect_registration_dates_with_sparse_customer_ids(spark):
    registrations = {-7: date(2024, 11, 20), 3: None, 10**12: date(2030, 1, 1)}
    customers_df = make_dataframe(
        spark,
        CUSTOMERS,
        records("customer_id registration_date", *registrations.items()),
    )
    customers = Population.stored(customers_df, "customer_id")
    orders = collect_columns(tables.generate_orders(spark, customers, 9000))
    assert_uniform(orders["customer_id"], registrations)
    assert_uniform(orders["status"], STATUSES)
    assert_uniform(orders["payment_method"], tables.PAYMENT_METHODS)
    assert set(orders["total_amount"]) == {0}
    customer_dates = list(zip(orders["customer_id"], orders["order_date"]))
    dates = {
        key: [day for customer, day in customer_dates if customer == key]
        for key in registrations
    }
    assert_uniform(dates[-7], days(registrations[-7]))
    assert_uniform(dates[3], days(), 5)
    assert set(dates[10**12]) == {date(2030, 1, 1)}


def test_order_items_cover_every_order_at_catalog_prices(
    spark, awkward_dir, many_partitions
):
    shop = read_shop(spark, awkward_dir)
    order_ids = sorted(row.order_id for row in shop.orders.collect())
    prices = {row.product_id: row.price for row in shop.products.collect()}
    orders = Population.stored(shop.orders, "order_id")
    products = Population.stored(shop.products, "product_id")
    minimal_items = collect_columns(
        tables.generate_order_items(spark, orders, products, 1)
    )
    assert minimal_items["order_id"] == order_ids

    items = collect_columns(
        tables.generate_order_items(spark, orders, products, 20_000)
    )
    assert items["order_id"][: len(order_ids)] == order_ids
    assert_uniform(items["order_id"][len(order_ids) :], order_ids)
    assert_uniform(items["product_id"], prices)
    assert_uniform(items["quantity"], range(1, 6))
    assert items["unit_price"] == [prices[product] for product in items["product_id"]]
    subtotals = [
        quantity * price
        for quantity, price in zip(items["quantity"], items["unit_price"])
    ]
    assert items["subtotal"] == subtotals


def test_reviews_are_sampled_from_existing_purchases(spark, sample_dir):
    reviews = collect_columns(queries.invented_reviews(spark, sample_dir))
    purchases = (
        connect_duckdb(sample_dir)
        .sql(
            "SELECT customer_id, product_id, order_date FROM shop_order_items"
            " JOIN shop_orders USING (order_id) ORDER BY order_date DESC"
        )
        .fetchall()
    )
    first_purchase_dates = {
        (customer, product): day for customer, product, day in purchases
    }
    assert len(reviews["rating"]) == 3 * len(purchases) // 10
    review_rows = zip(
        reviews["customer_id"], reviews["product_id"], reviews["review_date"]
    )
    for customer, product, day in review_rows:
        assert first_purchase_dates[customer, product] <= day <= LAST_DAY
    assert_uniform(reviews["rating"], range(1, 6))
    best_seller, item_count = Counter(
        product for _, product, _ in purchases
    ).most_common(1)[0]
    reviewed_ids = reviews["product_id"]
    assert_binomial_count(
        reviewed_ids.count(best_seller), len(reviewed_ids), item_count / len(purchases)
    )


@pytest.mark.parametrize(
    "sizes", [Sizes.for_customers(1), Sizes.for_customers(333), Sizes(5, 3, 40, 7, 90)]
)
def test_generated_dataset_satisfies_all_rules_and_invariants(spark, sizes):
    data = generate_dataset(spark, sizes)
    assert integrity_rule_summary(data).filter("NOT passed").collect() == []
    audit_df = business_invariant_audit(data)
    assert audit_df.filter("violating_rows > 0 OR checked_rows = 0").collect() == []
    expected = vars(sizes) | {"order_items": max(sizes.order_items, sizes.orders)}
    assert {
        name: len(collect_columns(data[name])[TABLES[name].key]) for name in TABLES
    } == expected


def test_written_dataset_is_complete(spark, data_root):
    sizes = vars(
        Sizes.for_customers(read_shop(spark, f"{data_root}/sf0.001").customers.count())
    )
    expected = [(name, size, 1, size, 0) for name, size in sizes.items()]
    assert_same_rows(invented_dataset(spark, f"{data_root}/sf0.001"), expected)


def test_generated_rows_depend_on_seed_but_not_partitioning(spark, monkeypatch):
    def generate_rows(seed: int) -> list:
        data = generate_dataset(spark, Sizes.for_customers(200), seed)
        return [in_any_order(data[name]) for name in TABLES]

    baseline = generate_rows(1)
    monkeypatch.setattr("tillworks.operators.sampling.ROWS_PER_TASK", 7)
    assert generate_rows(1) == baseline
    assert all(
        original != reseeded for original, reseeded in zip(baseline, generate_rows(2))
    )


def test_sampling_with_replacement_is_uniform_independent_and_deterministic(
    spark, many_partitions
):
    source_df = spark.range(2000).selectExpr("id * id AS key", "id AS payload")
    sample = collect_columns(
        sample_with_replacement(spark, Population.stored(source_df, "key"), 3000, 5)
    )
    assert sample["key"] == [payload**2 for payload in sample["payload"]]
    assert_uniform(sample["payload"], range(2000), 10)
    assert_binomial_count(len(set(sample["key"])), 2000, 1 - math.exp(-1.5))
    repartitioned = Population.stored(source_df.repartition(3), "key")
    assert (
        collect_columns(sample_with_replacement(spark, repartitioned, 3000, 5))
        == sample
    )


def test_sampling_empty_population_raises(spark):
    with pytest.raises(ValueError, match="no rows"):
        sample_with_replacement(
            spark, Population.stored(spark.range(0), "id"), 1, seed=1
        )


def test_subset_passes_integrity_rules_and_contains_only_source_rows(
    spark, sample_dir, warehouse
):
    shop = read_shop(spark, sample_dir)
    subset = copy_customer_subset(shop, warehouse).dataset()
    assert integrity_rule_summary(subset).filter("NOT passed").collect() == []
    assert all(subset[name].exceptAll(shop[name]).isEmpty() for name in TABLES)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_subset_is_uniform_ten_percent_of_customers_with_all_related_rows(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    subset = collect_columns(queries.customer_subset(spark, data_dir))
    all_customers = connect_duckdb(data_dir).sql("""
        SELECT customer_id, count(DISTINCT order_id), count(order_item_id),
               (SELECT count(*) FROM shop_reviews r WHERE r.customer_id = c.customer_id)
        FROM shop_customers c LEFT JOIN shop_orders USING (customer_id)
        LEFT JOIN shop_order_items USING (order_id) GROUP BY 1 ORDER BY 1""").fetchall()
    ids = set(subset["customer_id"])
    assert len(ids) == math.ceil(len(all_customers) / 10)
    assert list(zip(*list(subset.values())[1:])) == [
        row for row in all_customers if row[0] in ids
    ]
    assert_uniform(ids, [row[0] for row in all_customers], 5)
