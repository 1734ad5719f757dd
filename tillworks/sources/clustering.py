"""Row clustering within warehouse files, which enables data skipping in place of indexes.

Parquet stores min/max statistics for every page, and Spark reads only the pages that a filter
can match. Rows with similar keys are therefore written to the same small pages. Sorting happens
within partitions, so it needs no shuffle, and there is no separate index to maintain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import expr

PAGE_ROWS = 1000


def z_order(first_column: str, second_column: str) -> str:
    """Return a SQL expression for the Z-order value of two id columns.

    Bits 4 to 35 of the ids are interleaved, two at a time. Larger ids work but cluster less well.
    """
    bit_pairs = [
        f"(({column} >> {bit + 4} & 3) << {2 * bit + offset})"
        for bit in range(0, 32, 2)
        for column, offset in ((first_column, 2), (second_column, 0))
    ]
    return " | ".join(bit_pairs)


# These sort keys cover all five foreign keys, plus the order date for date-range reports. Orders
# far outnumber products, so the order id is scaled down to give both similar weight in the Z-order.
SORT_KEYS = {
    "orders": ["trunc(order_date, 'month')", "customer_id"],
    "order_items": [z_order("(order_id >> 4)", "product_id")],
    "reviews": [z_order("product_id", "customer_id")],
}


def clustered_writer(table_name: str, df: DataFrame) -> DataFrameWriter:
    """Return a writer for ``df``, sorted within partitions if the table has sort keys."""
    if table_name not in SORT_KEYS:
        return df.write
    sorted_df = df.sortWithinPartitions(*map(expr, SORT_KEYS[table_name]))
    return sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS)
