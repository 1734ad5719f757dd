"""Order lifecycle analytics based on the order change feed.

An order's changes are sorted by event time (``changed_at``), then ``change_id``. Results are
unaffected by arrival time or duplicate delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from tillworks.functions.dates import seconds_between, week_start
from tillworks.functions.money import zero_if_null, safe_divide
from tillworks.operators.joins import lookup
from tillworks.operators.ordered import ordered_scan
from tillworks.schema import OPEN_STATUSES

CHANGE_ORDER_COLUMNS = ["changed_at", "change_id"]
SECONDS_PER_HOUR = 3600
_BACKLOG_COLUMNS = ("op", "status", "total_amount")


def is_delete() -> Column:
    return col("op") == "delete"


def get_latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest full row per key. Partial aggregation reduces hot keys pre-shuffle."""
    value_columns = [
        name for name in changes.columns if name not in (*keys, *CHANGE_ORDER_COLUMNS)
    ]
    return (
        changes.groupBy(*keys)
        .agg(F.max(struct(*CHANGE_ORDER_COLUMNS, *value_columns)).alias("last"))
        .select(*keys, "last.*")
        .select(*changes.columns)
    )


def order_status_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history per order, including periods when it was deleted."""
    state = struct(
        when(~is_delete(), col("status")).alias("status"), is_delete().alias("deleted")
    )
    states = changes.select(
        "order_id", *CHANGE_ORDER_COLUMNS, state.alias("state")
    ).distinct()
    transitions = (
        ordered_scan(
            states,
            ["order_id"],
            CHANGE_ORDER_COLUMNS,
            previous={"state_before": "state"},
        )
        .filter(~col("state").eqNullSafe(col("state_before")))
        .drop("state_before")
    )
    periods = ordered_scan(
        transitions,
        ["order_id"],
        CHANGE_ORDER_COLUMNS,
        totals={"period_no": lit(1)},
        following={"valid_to": "changed_at"},
    )
    return periods.select(
        "order_id",
        col("period_no").cast("int"),
        "state.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def order_backlog_daily(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the end-of-day order count and amount per open status for each day of the feed.

    An order emits a positive delta on the day it enters a status and a negative delta on the day
    it leaves, so the cost scales with the number of changes rather than orders times days.
    """
    dated_changes = changes.select(
        "order_id",
        to_date("changed_at").alias("as_of"),
        *CHANGE_ORDER_COLUMNS,
        *_BACKLOG_COLUMNS,
    )
    end_of_day_changes = get_latest_changes(dated_changes, "order_id", "as_of")
    status = when(~is_delete(), col("status")).alias("status")
    # Snapshot orders have a null as_of, which sorts first. An order has at most one row per day.
    states = end_of_day_changes.select(
        "order_id", "as_of", status, "total_amount"
    ).unionByName(
        orders.filter(col("status").isin(*OPEN_STATUSES)).select(
            "order_id", "status", "total_amount"
        ),
        allowMissingColumns=True,
    )
    open_periods = states.withColumn(
        "until", lead("as_of").over(Window.partitionBy("order_id").orderBy("as_of"))
    ).filter(col("status").isin(*OPEN_STATUSES))

    def build_delta(date_column: str, sign: int) -> Column:
        amount = (col("total_amount") * sign).alias("amount")
        return struct(
            col(date_column).alias("as_of"), lit(sign).alias("orders"), amount
        )

    exit_delta = when(col("until").isNotNull(), build_delta("until", -1))
    deltas = open_periods.select(
        "status", inline(array(build_delta("as_of", 1), exit_delta))
    )

    change_date = to_date("changed_at")
    date_spine = (
        changes.agg(sequence(F.min(change_date), F.max(change_date)).alias("days"))
        .select(explode("days").alias("as_of"))
        .withColumn("status", explode(lit(list(OPEN_STATUSES))))
    )
    daily_deltas = (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("as_of", "status")
        .agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    )
    cumulative_window = Window.partitionBy("status").orderBy("as_of")
    return daily_deltas.select(
        "as_of",
        "status",
        zero_if_null(F.sum("orders").over(cumulative_window)).alias("open_orders"),
        zero_if_null(F.sum("amount").over(cumulative_window)).alias("open_amount"),
    ).filter(col("as_of").isNotNull())


def order_fulfilment_times(changes: DataFrame) -> DataFrame:
    """Aggregate outcome counts and delivery times by the week orders first became Pending."""
    upserts = changes.filter(~is_delete())

    def get_first_timestamp(status: str) -> Column:
        return F.min(when(col("status") == status, col("changed_at")))

    start_times = (
        upserts.filter(col("status") == "Pending")
        .groupBy("order_id")
        .agg(F.min("changed_at").alias("started_at"))
    )
    outcomes = {
        status.lower(): status for status in ("Shipped", "Delivered", "Cancelled")
    }
    milestones = (
        lookup(upserts, start_times, ["order_id"])
        .filter(col("changed_at") >= col("started_at"))
        .groupBy("order_id", "started_at")
        .agg(
            *(
                get_first_timestamp(status).alias(name)
                for name, status in outcomes.items()
            )
        )
    )
    delivery_seconds = seconds_between(col("started_at"), col("delivered"))
    return milestones.groupBy(
        week_start(to_date("started_at")).alias("start_week")
    ).agg(
        count("*").alias("started"),
        *(count(name).alias(name) for name in outcomes),
        safe_divide(
            F.sum(delivery_seconds), count("delivered") * SECONDS_PER_HOUR
        ).alias("mean_delivery_hours"),
        safe_divide(F.max(delivery_seconds), lit(SECONDS_PER_HOUR)).alias(
            "max_delivery_hours"
        ),
    )
