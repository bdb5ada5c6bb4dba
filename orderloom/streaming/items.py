"""Streaming jobs for order items. As in batch, deduplication keeps the minimum row per key, in any arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from orderloom.functions.amounts import is_finite, sum_money
from orderloom.history.updates import filter_valid_updates
from orderloom.operators.dedupe import deduplicate_by_min
from orderloom.operators.joins import lookup_join, union_all
from orderloom.plans.cleaning import (
    validate_and_deduplicate,
    has_amounts,
    filter_by_status,
    validate,
    cast_amounts,
    with_total_value,
)
from orderloom.plans.order_lines import delivered_orders
from orderloom.schema import ORDER_ITEMS, PUBLISHED_COLUMNS
from orderloom.sinks.buckets import BucketSpec, LookupTable
from orderloom.sinks.versioned import AggregateTable, UpsertTable
from orderloom.sources.location import Location
from orderloom.sources.tables import Shop, narrowed
from orderloom.streaming.job import StreamJob


class LiveOrderLines(StreamJob):
    """Maintain the published order lines, including line numbers, for a static set of orders and customers.

    A late duplicate can update a stored line, delete it if the new amounts are invalid, or insert a key whose
    earlier rows were invalid. Orders and customers are cleaned and joined once, when the job is first set up.
    """

    def __init__(self, folder: Location, shop: Shop, n_buckets: int | None = None):
        super().__init__(folder)
        self._buckets = BucketSpec("order_id", self.bucket_count(n_buckets))
        self._orders = LookupTable(
            folder, "orders", delivered_orders(shop.narrowed()), self._buckets
        )
        self._lines = UpsertTable(folder / "lines", ORDER_ITEMS.key)

    def changes(self, items: DataFrame) -> DataFrame:
        return validate_and_deduplicate(narrowed(items, ORDER_ITEMS), ORDER_ITEMS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        columns = dict.fromkeys((*ORDER_ITEMS.key, *PUBLISHED_COLUMNS))
        items_with_totals, get_affected_buckets = self._buckets.observed(
            with_total_value(cast_amounts(batch))
        )
        with self.joinable(items_with_totals) as items:
            lines = lookup_join(
                items,
                self._orders.read(items, get_affected_buckets(), exact=False),
                "order_id",
            )
            self._lines.upsert(
                batch_id, lines.selectExpr(*columns), remove_if=~has_amounts()
            )

    def read(self) -> DataFrame:
        return self._lines.read()


class DeliveredOrderValues(StreamJob):
    """Compute each delivered order's total from delivery events and items, which may arrive in any order.

    A stream-stream join cannot retract an item superseded by a duplicate that sorts lower. Instead, both streams
    are written to one arrivals table, and the delivered orders affected by each micro-batch are recomputed.
    """

    def __init__(self, folder: Location, n_buckets: int | None = None):
        super().__init__(folder)
        buckets = BucketSpec("order_id", self.bucket_count(n_buckets))
        self._arrivals = AggregateTable(
            folder / "arrivals", self._winners, buckets=buckets
        )
        self._orders = UpsertTable(folder / "orders", ["order_id"])

    def changes(self, updates: DataFrame, items: DataFrame) -> DataFrame:
        delivery_events = filter_by_status(filter_valid_updates(updates)).selectExpr(
            "order_id", "true AS is_notice", "changed_at"
        )
        items = validate(narrowed(items, ORDER_ITEMS), ORDER_ITEMS).withColumn(
            "is_notice", lit(False)
        )
        return union_all([delivery_events, items])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        valid_item_value = when(
            is_finite(expr("price + freight_value")), col("total_value")
        )
        with self.joinable(batch) as new_records:
            self._arrivals.add(batch_id, new_records)
            current_records = with_total_value(
                cast_amounts(self._arrivals.read(keys=new_records.select("order_id")))
            )
            orders = current_records.groupBy("order_id").agg(
                F.min("changed_at").alias("delivered_at"),
                count(valid_item_value).alias("n_items"),
                sum_money(valid_item_value).alias("order_total"),
            )
            self._orders.upsert(batch_id, orders.where("delivered_at IS NOT NULL"))

    def read(self) -> DataFrame:
        return self._orders.read()

    @staticmethod
    def _winners(records: DataFrame) -> DataFrame:
        """Deduplicate to the earliest delivery event per order and the minimum row per item key."""
        return deduplicate_by_min(
            records,
            [*ORDER_ITEMS.key, "is_notice"],
            [*ORDER_ITEMS.amounts, "changed_at"],
        )
