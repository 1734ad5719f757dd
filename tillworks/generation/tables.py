"""Synthetic data for the five tables. Ids are consecutive from 1 and all sampling is uniform.

Every value is a function of the seed and the row's id. Child tables sample their parent rows from
a ``Population``: a stored table is joined, while a synthetic parent is recomputed from its id.
Generating a full dataset therefore needs only one shuffle, for the order totals.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from datetime import date
from decimal import Decimal
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    struct,
    when,
)

from tillworks.analytics.totals import aggregate_lines
from tillworks.functions.draws import RandomSampler
from tillworks.functions.money import line_amount
from tillworks.generation import invented_text as invented
from tillworks.operators.sampling import Population, id_range
from tillworks.schema import (
    CUSTOMERS,
    HIGHEST_RATING,
    LOWEST_RATING,
    MONEY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    STATUSES,
    Dataset,
)

DEFAULT_SEED = 42

# Value domains for synthetic rows; bounds are inclusive.
FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2024, 11, 29)
CATEGORIES = ("Electronics", "Clothing", "Home & Garden", "Sports", "Books")
PAYMENT_METHODS = ("Credit Card", "Debit Card", "PayPal", "Cash on Delivery")
PRICE_CENTS_RANGE = (500, 50_000)
STOCK_RANGE = (0, 1_000)
QUANTITY_RANGE = (1, 5)


@dataclass(frozen=True)
class Sizes:
    """The number of rows to generate for each table."""

    customers: int
    products: int
    orders: int
    order_items: int
    reviews: int

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0:
            raise ValueError(f"a table cannot have a negative number of rows: {self}")

    @classmethod
    def for_customers(cls, count: int) -> Sizes:
        """Return default sizes: 0.5 products, 2 orders, 5 items and 1.5 reviews per customer."""
        return cls(count, (count + 1) // 2, 2 * count, 5 * count, 3 * count // 2)


def generate_customers(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate customers with unique emails."""
    return CUSTOMERS.conform(
        _populate_customers(id_range(spark, count, "customer_id"), seed)
    )


def mask_customers(customers: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Replace names and contact details with synthetic values derived only from the id and seed.

    Ids, cities, dates and nulls are preserved, so joins and regional reports are unaffected.
    """
    pii_cols = ("first_name", "last_name", "email", "phone", "address", "zip_code")
    combined = _populate_customers(
        customers.select("customer_id", struct("*").alias("real")), seed
    )

    def mask_if_pii(name: str) -> Column:
        original = col("real")[name]
        return (
            when(original.isNotNull(), col(name)) if name in pii_cols else original
        ).alias(name)

    return combined.select(*map(mask_if_pii, CUSTOMERS.columns))


def generate_products(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate products with independently sampled categories, prices, stock and dates."""
    return PRODUCTS.conform(
        _populate_products(id_range(spark, count, "product_id"), seed)
    )


def generate_orders(
    spark: SparkSession, customers: Population, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate orders dated on or after customer registration. Totals are 0 until items exist."""
    customers.require_members(count, "customers")
    return ORDERS.conform(
        _populate_orders(id_range(spark, count, "order_id"), customers, seed)
    )


def generate_order_items(
    spark: SparkSession,
    orders: Population,
    products: Population,
    count: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate items at catalog prices: one per order, then up to ``count`` on random orders."""
    count = max(count, orders.size)
    orders.require_members(count, "orders")
    products.require_members(count, "products")
    ids = id_range(spark, count, "order_item_id")
    return ORDER_ITEMS.conform(_populate_order_items(ids, orders, products, seed))


def generate_reviews(
    spark: SparkSession, purchases: Population, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate reviews of ``purchases``, which must have a product, customer and order date."""
    purchases.require_members(count, "purchases")
    sampler = RandomSampler(seed, "review_id")
    reviews = purchases.draw(
        id_range(spark, count, "review_id"), sampler, "purchase"
    ).withColumns(
        {
            "rating": sampler.integer("rating", LOWEST_RATING, HIGHEST_RATING),
            "review_text": invented.review_text(sampler),
            "review_date": sampler.day("date", col("order_date"), LAST_DAY),
        }
    )
    return REVIEWS.conform(reviews)


def generate_dataset(
    spark: SparkSession, sizes: Sizes, seed: int = DEFAULT_SEED
) -> Dataset:
    """Generate all five tables, satisfying every integrity constraint and business invariant."""
    item_count = max(sizes.order_items, sizes.orders)
    registration_date = _build_customer_columns(seed)["registration_date"]
    price = _build_product_columns(seed)["price"]
    customers = Population.computed(
        sizes.customers,
        "customer_id",
        lambda df: df.withColumn("registration_date", registration_date),
    )
    products = Population.computed(
        sizes.products, "product_id", lambda df: df.withColumn("price", price)
    )
    orders = Population.computed(
        sizes.orders, "order_id", lambda df: _populate_orders(df, customers, seed)
    )
    purchases = Population.computed(
        item_count,
        "order_item_id",
        lambda df: _populate_order_items(df, orders, products, seed),
    )
    customers.require_members(sizes.orders, "customers")
    order_items = generate_order_items(spark, orders, products, item_count, seed)
    # Every order has at least one item, so the aggregate contains every order id.
    orders_with_totals = _populate_orders(
        aggregate_lines(order_items, "order_id"), customers, seed
    )
    return Dataset.of(
        customers=generate_customers(spark, sizes.customers, seed),
        products=generate_products(spark, sizes.products, seed),
        orders=ORDERS.conform(
            orders_with_totals.withColumn("total_amount", col("revenue"))
        ),
        order_items=order_items,
        reviews=generate_reviews(spark, purchases, sizes.reviews, seed),
    )


def _populate_customers(df: DataFrame, seed: int) -> DataFrame:
    return df.withColumns(_build_customer_columns(seed))


def _populate_products(df: DataFrame, seed: int) -> DataFrame:
    return df.withColumns(_build_product_columns(seed))


def _populate_orders(df: DataFrame, customers: Population, seed: int) -> DataFrame:
    with_customer = customers.draw(df, RandomSampler(seed, "order_id"), "customer")
    return with_customer.withColumns(_build_order_columns(seed))


def _populate_order_items(
    df: DataFrame, orders: Population, products: Population, seed: int
) -> DataFrame:
    sampler = RandomSampler(seed, "order_item_id")
    item_id = col("order_item_id")
    random_order = sampler.integer("order", 1, orders.size)
    with_order = orders.attach(
        df, when(item_id <= orders.size, item_id).otherwise(random_order)
    )
    quantity = sampler.integer("quantity", *QUANTITY_RANGE)
    return products.draw(with_order, sampler, "product").withColumns(
        {
            "quantity": quantity,
            "unit_price": col("price"),
            "subtotal": line_amount(quantity, col("price")),
        }
    )


# Every child table recomputes its parent rows, so cache the column expressions per seed.
@lru_cache
def _build_customer_columns(seed: int) -> dict[str, Column]:
    sampler = RandomSampler(seed, "customer_id")
    first_name = invented.proper_name(sampler, "first name", 2)
    last_name = invented.proper_name(sampler, "last name", 3)
    local_part = lower(
        concat_ws(".", first_name, last_name, col("customer_id").cast("string"))
    )
    return {
        "first_name": first_name,
        "last_name": last_name,
        "email": concat_ws(
            "@", local_part, sampler.choice("host", invented.EMAIL_DOMAINS)
        ),
        "phone": invented.phone_number(sampler),
        "address": invented.street_address(sampler),
        "city": invented.proper_name(sampler, "city", 3),
        "state": invented.proper_name(sampler, "state", 2),
        "zip_code": invented.digits(sampler, "zip code", 5),
        "country": concat(invented.proper_name(sampler, "country", 1), lit("land")),
        "registration_date": sampler.day("registration", FIRST_DAY, LAST_DAY),
    }


@lru_cache
def _build_product_columns(seed: int) -> dict[str, Column]:
    sampler = RandomSampler(seed, "product_id")
    return {
        "product_name": invented.product_name(sampler),
        "category": sampler.choice("category", CATEGORIES),
        "description": invented.product_description(sampler),
        "price": (sampler.integer("price", *PRICE_CENTS_RANGE) * Decimal("0.01")).cast(
            MONEY
        ),
        "stock_quantity": sampler.integer("stock", *STOCK_RANGE),
        "supplier": invented.company_name(sampler),
        "created_date": sampler.day("created", FIRST_DAY, LAST_DAY),
    }


@lru_cache
def _build_order_columns(seed: int) -> dict[str, Column]:
    sampler = RandomSampler(seed, "order_id")
    registration_date = coalesce("registration_date", lit(FIRST_DAY))
    return {
        "order_date": sampler.day("date", registration_date, LAST_DAY),
        "total_amount": lit(0),
        "status": sampler.choice("status", STATUSES),
        "payment_method": sampler.choice("payment", PAYMENT_METHODS),
    }
