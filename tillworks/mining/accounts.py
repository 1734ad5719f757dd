"""Entity resolution: find customer accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode

from tillworks.functions.text import email_identity, phone_identity
from tillworks.operators.graph import connected_components, label_by_min_node
from tillworks.operators.joins import lookup
from tillworks.schema import Dataset


def duplicate_customer_accounts(shop: Dataset) -> DataFrame:
    """Group accounts that are transitively connected by shared emails or phone numbers.

    ``person_id`` is the connected component's smallest customer id and ``account_count`` its size.
    """
    match_keys = array(email_identity("email"), phone_identity("phone"))
    contacts = shop.customers.select(
        col("customer_id").alias("a"), posexplode(match_keys).alias("kind", "contact")
    ).filter(col("contact").isNotNull())
    # Linking each account to its contact's smallest customer id avoids generating all pairs.
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("a").alias("b"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    components = label_by_min_node(
        connected_components(lookup(contacts, shared_contacts, ["kind", "contact"]))
    )
    return shop.customers.join(
        components, col("customer_id") == col("node"), "left"
    ).select(
        "customer_id",
        coalesce("smallest", "customer_id").alias("person_id"),
        coalesce("members", lit(1)).alias("account_count"),
    )
