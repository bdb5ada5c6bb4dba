"""Process full-row order updates that may be late, duplicated or out of order.

The update with the greatest ``changed_at`` takes precedence, with ``update_id`` as the tiebreaker.
Arrival time is ignored, so the result does not depend on how the updates are batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, isnull, lag, struct

from orderloom.functions.times import MICROS_PER_HOUR, micros_between
from orderloom.operators.dedupe import deduplicate_by_max
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordered import OrderedRows
from orderloom.operators.validation import drop_incomplete
from orderloom.plans.cleaning import (
    validate_and_deduplicate,
    clean_orders,
    cast_timestamps,
)
from orderloom.plans.order_lines import join_deduplicated_tables
from orderloom.schema import CUSTOMERS, ORDER_ITEMS, ORDERS
from orderloom.sinks.monthly import MonthlyLines
from orderloom.sinks.scratch import materialize
from orderloom.sinks.versioned import UpsertTable
from orderloom.sources.location import Location
from orderloom.sources.tables import Shop

RECENCY_COLUMNS = ("changed_at", "update_id")


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Drop updates that are missing the order ID, customer ID or change timestamp."""
    return drop_incomplete(updates, (*ORDERS.not_null, "changed_at"))


def get_latest_updates(updates: DataFrame, *columns: str) -> DataFrame:
    """Return the latest valid update per order, with the given order ``columns``. Supports streaming input."""
    return deduplicate_by_max(
        filter_valid_updates(updates).select(*columns, "update_id", "changed_at"),
        ORDERS.key,
        RECENCY_COLUMNS,
    )


class StoredOrders:
    """Table of cleaned orders, maintained by upserting batches of updates."""

    def __init__(self, root: Location):
        self._table = UpsertTable(root, ORDERS.key)

    def start_from(self, raw_orders: DataFrame) -> None:
        """Initialize the table from a full export, unless it is already initialized."""
        null_recency_columns = (
            "bigint(NULL) AS update_id",
            "timestamp(NULL) AS changed_at",
        )
        self._table.start_from(
            clean_orders(raw_orders).selectExpr(*ORDERS.columns, *null_recency_columns)
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert the updates that are newer than the stored row. Replaying a batch changes no rows."""
        stored_recency = (
            self.read()
            .where("update_id IS NOT NULL")
            .select("order_id", struct(*RECENCY_COLUMNS).alias("stored"))
        )
        candidates = get_latest_updates(updates, *ORDERS.columns).join(
            stored_recency, "order_id", "left"
        )
        newer_updates = candidates.where(
            isnull("stored") | (struct(*RECENCY_COLUMNS) > col("stored"))
        ).drop("stored")
        self._table.upsert(
            self._table.last_version() + 1, cast_timestamps(newer_updates, ORDERS)
        )

    def read(self) -> DataFrame:
        """Return one row per order; ``update_id`` and ``changed_at`` are null for orders never updated."""
        return self._table.read()


def refresh_lines(table: MonthlyLines, shop: Shop, updates: DataFrame) -> None:
    """Rebuild the published lines of updated orders, adding newly delivered orders and removing canceled ones.

    Only the items and customers of these orders are cleaned. The published table does not store update
    timestamps, so ``updates`` must include the latest update of every order it references.
    """
    orders = materialize(
        get_latest_updates(updates, *ORDERS.required).drop(*RECENCY_COLUMNS),
        "updated-orders",
    )
    shop = shop.narrowed()
    customers = lookup_join(
        shop.customers,
        orders.select("customer_id").distinct(),
        "customer_id",
        "left_semi",
    )
    items = lookup_join(
        shop.order_items, orders.select("order_id"), "order_id", "left_semi"
    )
    lines = join_deduplicated_tables(
        Shop(
            validate_and_deduplicate(customers, CUSTOMERS),
            orders,
            validate_and_deduplicate(items, ORDER_ITEMS),
        )
    )
    table.replace_orders(cast_timestamps(orders, ORDERS), lines)


def compute_status_transitions(updates: DataFrame) -> DataFrame:
    """Count each status transition and compute the mean and maximum hours spent in the previous status."""
    events = filter_valid_updates(updates).where("order_status IS NOT NULL")
    events = events.selectExpr(
        "order_id", *RECENCY_COLUMNS, "order_status AS to_status"
    ).distinct()
    transitions = (
        OrderedRows.of(events, ["order_id"], RECENCY_COLUMNS)
        .with_look_back(
            1, lambda window: {"from_status": lag("to_status").over(window)}
        )
        .where("NOT from_status <=> to_status")
        .with_look_back(1, lambda window: {"since": lag("changed_at").over(window)})
        .where("from_status IS NOT NULL")
        .rows
    )
    hours_in_status = micros_between("since", "changed_at") / MICROS_PER_HOUR
    return transitions.groupBy("from_status", "to_status").agg(
        count("*").alias("n_transitions"),
        count_distinct("order_id").alias("n_orders"),
        avg(hours_in_status).alias("mean_hours"),
        F.max(hours_in_status).alias("max_hours"),
    )
