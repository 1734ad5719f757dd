"""Streaming jobs over the order change feed, which contains late and duplicate events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from tillworks.analytics.order_flow import (
    CHANGE_ORDER_COLUMNS,
    is_delete,
    get_latest_changes,
)
from tillworks.functions.dates import hour_start
from tillworks.functions.money import TOTAL_TYPE, zero_if_null
from tillworks.schema import OPEN_STATUSES, ORDERS, TIMESTAMP
from tillworks.sources import updates
from tillworks.sources.scratch import materialized
from tillworks.sources.warehouse import Transaction
from tillworks.streaming import journal
from tillworks.streaming.runner import SinkTable, StreamJob

CURRENT_ORDERS = "current_orders"
STATUS_TOTALS = "status_totals"
HOURLY_ACTIVITY = "hourly_activity"
STALLED_ORDERS = "stalled_orders"
_SEEN_CHANGES = "seen_changes"
_ORDER_ACTIVITY = "order_activity"


def _latest_order_states(changes: DataFrame) -> DataFrame:
    """Track each order's latest state in Spark's state store. Deleted orders become tombstones."""
    value_columns = [
        when(~is_delete(), col(name)).alias(name) for name in list(ORDERS.columns)[1:]
    ]
    states = changes.select(
        "order_id",
        *value_columns,
        "change_id",
        "changed_at",
        is_delete().alias("deleted"),
    )
    return get_latest_changes(states, "order_id")


def _upsert_order_states(batch: DataFrame, draft: Transaction) -> None:
    journal.upsert(draft, CURRENT_ORDERS, batch)


def _read_current_rows_for_orders(
    draft: Transaction, name: str, orders: DataFrame
) -> DataFrame:
    return journal.fold(updates.read_matching(draft, name, orders.select("order_id")))


def current_orders(changes: DataFrame) -> StreamJob:
    """Maintain ``current_orders``: the latest state of each order.

    Deleted orders are kept as tombstones, so a late-arriving older change cannot restore them.
    """
    states = _latest_order_states(changes)
    tables = {
        CURRENT_ORDERS: SinkTable(
            journal.build_journal_schema(states, "order_id"), "order_id"
        )
    }
    return StreamJob(states, tables, _upsert_order_states, output_mode="update")


def status_totals(changes: DataFrame) -> StreamJob:
    """Maintain ``status_totals``: the order count and stated amount per order date and status.

    A changed order is retracted from its old group and added to its new one.
    """
    states = _latest_order_states(changes)
    group_columns = ["order_date", "status"]

    def compute_deltas(orders: DataFrame, sign: int) -> DataFrame:
        return orders.filter(~col("deleted")).select(
            *group_columns,
            lit(sign).cast("long").alias("order_count"),
            (zero_if_null("total_amount") * sign)
            .cast(TOTAL_TYPE)
            .alias("stated_amount"),
        )

    def drop_empty_groups(totals: DataFrame) -> DataFrame:
        return totals.filter(col("order_count") > 0)

    def process_batch(batch: DataFrame, draft: Transaction) -> None:
        previous_states = _read_current_rows_for_orders(draft, CURRENT_ORDERS, batch)
        deltas = compute_deltas(batch, 1).unionByName(
            compute_deltas(previous_states, -1)
        )
        with materialized(
            draft.spark, updates.sum_by(deltas, group_columns)
        ) as net_deltas:
            updates.add_to_counters(
                draft, STATUS_TOTALS, net_deltas, group_columns, drop_empty_groups
            )
        _upsert_order_states(batch, draft)

    tables = {
        CURRENT_ORDERS: SinkTable(
            journal.build_journal_schema(states, "order_id"), "order_id"
        ),
        STATUS_TOTALS: SinkTable(compute_deltas(states, 1).schema, "order_date"),
    }
    return StreamJob(states, tables, process_batch, output_mode="update")


def hourly_activity(
    changes: DataFrame, late_after: timedelta = timedelta(minutes=10)
) -> StreamJob:
    """Maintain ``hourly_activity``: changes, deletes, cancellations and late arrivals per event hour.

    Duplicates can arrive arbitrarily late, so processed changes are stored in a table, from which
    each batch reads only its own id ranges. Spark's built-in deduplication would send all copies
    of a change to one task.
    """
    metric_conditions = {
        "changes": lit(True),
        "deletes": is_delete(),
        "cancellations": ~is_delete() & col("status").eqNullSafe("Cancelled"),
        "late_changes": col("logged_at") - col("changed_at") > lit(late_after),
    }
    metrics_df = changes.select(
        "change_id",
        hour_start(col("changed_at")).alias("hour_start"),
        *(
            condition.cast("long").alias(name)
            for name, condition in metric_conditions.items()
        ),
    )

    def process_batch(batch: DataFrame, draft: Transaction) -> None:
        new_changes = updates.insert_if_absent(draft, _SEEN_CHANGES, batch, "change_id")
        updates.add_to_counters(
            draft, HOURLY_ACTIVITY, new_changes.drop("change_id"), ["hour_start"]
        )

    tables = {
        _SEEN_CHANGES: SinkTable(metrics_df.schema, "change_id"),
        HOURLY_ACTIVITY: SinkTable(metrics_df.drop("change_id").schema, "hour_start"),
    }
    return StreamJob(metrics_df, tables, process_batch, condense=DataFrame.distinct)


def stalled_orders(
    changes: DataFrame, patience: timedelta = timedelta(hours=72)
) -> StreamJob:
    """Maintain ``stalled_orders``: the changes that left an order open longer than ``patience``.

    Idle time is measured to the order's next change or, if there is none, to the feed's latest
    event time. A late change can resolve or retract an alert. A stall cannot fit within a tumbling
    window of length ``patience``, so only the first and last change per order and window are kept
    in state.
    """
    is_open = ~is_delete() & col("status").isin(*OPEN_STATUSES)
    change = struct(*CHANGE_ORDER_COLUMNS, when(is_open, col("status")).alias("status"))
    window = F.window(
        "changed_at", f"{patience // timedelta(microseconds=1)} microseconds"
    )
    activity = (
        changes.groupBy("order_id", window)
        .agg(F.min("changed_at").alias("first_at"), F.max(change).alias("last"))
        .select(
            "order_id", col("window.start").alias("window_start"), "first_at", "last.*"
        )
        .withColumn("changed_on", to_date("changed_at"))
    )

    def process_batch(batch: DataFrame, draft: Transaction) -> None:
        prev_feed_time = lit(draft.notes.get("feed_time")).cast(TIMESTAMP)
        max_event_time = batch.agg(
            greatest(F.max("changed_at"), prev_feed_time).cast("string")
        ).first()[0]
        draft.notes["feed_time"], feed_time = max_event_time, lit(max_event_time).cast(
            TIMESTAMP
        )
        journal.upsert(draft, _ORDER_ACTIVITY, batch)
        # Orders outside the batch also stall when the feed time passes their deadline. Filter by
        # date, because Parquet predicate pushdown supports dates but not local timestamps.
        is_due = col("changed_on").between(
            *(to_date(t - patience) for t in (prev_feed_time, feed_time))
        )
        affected_df = (
            draft.read(_ORDER_ACTIVITY)
            .filter(is_due)
            .select(*batch.columns)
            .union(batch)
        )
        with materialized(
            draft.spark, affected_df.select("order_id").distinct()
        ) as order_ids:
            alerts = _detect_stalled_orders(
                _read_current_rows_for_orders(draft, _ORDER_ACTIVITY, order_ids),
                feed_time,
                patience,
            )
            previous_alerts = _read_current_rows_for_orders(
                draft, STALLED_ORDERS, order_ids
            )
            retracted_alerts = previous_alerts.join(alerts, "change_id", "left_anti")
            journal.upsert(draft, STALLED_ORDERS, alerts, retracted_alerts)

    activity_schema = journal.build_journal_schema(activity, "order_id", "window_start")
    alert_template = _detect_stalled_orders(activity, col("changed_at"), patience)
    tables = {
        _ORDER_ACTIVITY: SinkTable(activity_schema, "order_id"),
        STALLED_ORDERS: SinkTable(
            journal.build_journal_schema(alert_template, "change_id"), "order_id"
        ),
    }
    return StreamJob(activity, tables, process_batch, output_mode="update")


def _detect_stalled_orders(
    activity: DataFrame, feed_time: Column, patience: timedelta
) -> DataFrame:
    next_change_at = lead("first_at").over(
        Window.partitionBy("order_id").orderBy("window_start")
    )
    idle_time = coalesce("resolved_at", feed_time) - col("changed_at")
    return (
        activity.withColumn("resolved_at", next_change_at)
        .filter(col("status").isNotNull() & (idle_time > lit(patience)))
        .select("change_id", "order_id", "status", "changed_at", "resolved_at")
    )
