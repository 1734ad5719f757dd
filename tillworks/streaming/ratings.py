"""Streaming aggregation of product ratings over sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tillworks.schema import TIMESTAMP
from tillworks.sources.warehouse import Transaction
from tillworks.streaming import journal
from tillworks.streaming.runner import SinkTable, StreamJob

RATING_WINDOWS = "rating_windows"


def rating_alerts(
    reviews: DataFrame, min_ratings: int = 3, poor_below: float = 3
) -> StreamJob:
    """Maintain ``rating_windows``: ratings per product in four-week windows starting each Monday.

    ``alert`` flags windows with at least ``min_ratings`` ratings and a mean below ``poor_below``.
    """
    # Windows are aligned to 1970-01-01, a Thursday, so a four-day offset starts them on Mondays.
    window = F.window(col("review_date").cast(TIMESTAMP), "28 days", "7 days", "4 days")
    is_low_rated = (col("rating_count") >= min_ratings) & (
        col("mean_rating") < poor_below
    )
    windowed_df = (
        reviews.dropna(subset=["rating", "review_date"])
        .groupBy("product_id", window)
        .agg(count("*").alias("rating_count"), avg("rating").alias("mean_rating"))
        .select(
            "product_id",
            col("window.start").cast("date").alias("window_start"),
            "rating_count",
            "mean_rating",
            is_low_rated.alias("alert"),
        )
    )

    def process_batch(batch: DataFrame, draft: Transaction) -> None:
        journal.upsert(draft, RATING_WINDOWS, batch)

    schema = journal.build_journal_schema(windowed_df, "product_id", "window_start")
    tables = {RATING_WINDOWS: SinkTable(schema, "window_start")}
    return StreamJob(windowed_df, tables, process_batch, output_mode="update")
