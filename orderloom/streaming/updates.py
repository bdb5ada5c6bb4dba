"""Streaming jobs for order updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct, when

from orderloom.functions.amounts import sum_money
from orderloom.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, micros_between
from orderloom.history.updates import (
    RECENCY_COLUMNS,
    filter_valid_updates,
    get_latest_updates,
)
from orderloom.operators.dedupe import deduplicate_stream
from orderloom.operators.joins import lookup_join
from orderloom.plans.cleaning import validate_and_deduplicate, clean_order_items
from orderloom.plans.order_lines import sum_items_by_order
from orderloom.schema import CUSTOMERS, DELIVERED, ORDERS
from orderloom.sinks.buckets import BucketSpec, LookupTable
from orderloom.sinks.versioned import AggregateTable, UpsertTable
from orderloom.sources.location import Location
from orderloom.sources.tables import Shop
from orderloom.streaming.job import StreamJob

# Non-terminal statuses: the order is still in progress.
OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")
STALLED_AFTER_DAYS = 45

# Below this limit, a double represents an order's value with cent precision.
_MAX_EXACT_VALUE = 1e13


class LiveCityRevenue(StreamJob):
    """Maintain revenue per city from an initial export and subsequent updates.

    A ledger tracks each order's current contribution to a city. When an order's latest update changes,
    its previous entry is retracted from the totals and the new one is added.

    Retractions must be exact, so each entry is a decimal ``amount`` with a ``unit`` multiplier, and totals are grouped
    by unit. The unit is normally 1; a value too large for cent precision is stored as the unit, with an amount of 1.
    """

    def __init__(self, folder: Location, shop: Shop, n_buckets: int | None = None):
        super().__init__(folder)
        shop = shop.narrowed()
        n_buckets = self.bucket_count(n_buckets)
        order_buckets = BucketSpec("order_id", n_buckets)
        customer_buckets = BucketSpec("customer_id", n_buckets)
        order_totals = sum_items_by_order(clean_order_items(shop.order_items))
        self._values = LookupTable(
            folder,
            "values",
            order_totals.select("order_id", "n_items", "total_value"),
            order_buckets,
        )
        cities = validate_and_deduplicate(shop.customers, CUSTOMERS).selectExpr(
            "customer_id", "customer_city", "true AS known"
        )
        self._cities = LookupTable(folder, "cities", cities, customer_buckets)
        self._ledger = UpsertTable(
            folder / "ledger", ["order_id"], buckets=order_buckets
        )
        self._ledger.start_from(
            self._entries(validate_and_deduplicate(shop.orders, ORDERS)).where(
                "order_count > 0"
            )
        )
        self._totals = AggregateTable(
            folder / "totals", self._per_city, compact_after=1
        )
        self._totals.start_from(self._per_city(self._ledger.read()))

    def changes(self, updates: DataFrame) -> DataFrame:
        return get_latest_updates(updates, "order_id", "customer_id", "order_status")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with self.joinable(batch) as orders:
            entries = self._ledger.upsert(
                batch_id, self._entries(orders, keys=orders), col("order_count") == 0
            )
        previous_entries = self._ledger.read(
            batch_id - 1, keys=entries.select("order_id")
        )
        retractions = previous_entries.withColumns(
            {name: -col(name) for name in ("order_count", "amount")}
        )
        self._totals.add(batch_id, entries.unionByName(retractions))

    def read(self) -> DataFrame:
        revenue = sum_money(expr("double(amount) * unit")).alias("total_revenue")
        return (
            self._totals.read()
            .groupBy("customer_city")
            .agg(F.sum("order_count").alias("order_count"), revenue)
        )

    def _entries(self, orders: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Build a ledger entry per order with items. It is zero unless the order is delivered to a known customer."""
        is_eligible = (col("order_status") == DELIVERED) & col("known")
        is_exact = F.abs("total_value") < _MAX_EXACT_VALUE
        amount = (
            when(is_eligible & is_exact, col("total_value"))
            .when(is_eligible, 1)
            .otherwise(0)
        )
        orders_with_totals = orders.join(self._values.read(keys), "order_id")
        return lookup_join(
            orders_with_totals, self._cities.read(keys), "customer_id", "left"
        ).select(
            "order_id",
            "customer_city",
            when(is_exact, 1.0).otherwise(col("total_value")).alias("unit"),
            when(is_eligible, col("n_items")).otherwise(0).alias("order_count"),
            amount.cast("decimal(28, 2)").alias("amount"),
        )

    @staticmethod
    def _per_city(entries: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("order_count", "amount"))
        return (
            entries.groupBy("customer_city", "unit")
            .agg(*sums)
            .where("order_count <> 0")
        )


class OrderTracker(StreamJob):
    """Track each order's current status and flag stalled orders."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._orders = AggregateTable(folder / "orders", self._per_order)

    def changes(self, updates: DataFrame) -> DataFrame:
        new_updates = deduplicate_stream(
            filter_valid_updates(updates).select(
                "order_id", "order_status", *RECENCY_COLUMNS
            )
        )
        return new_updates.selectExpr(
            "order_id",
            "order_status",
            "changed_at AS first_changed_at",
            "changed_at AS last_changed_at",
            "update_id AS last_update_id",
            "1L AS n_updates",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._orders.add(batch_id, batch)

    def read(self) -> DataFrame:
        """Compute ``is_stalled`` on read, against the latest event time, since orders stall without being updated."""
        orders = self._orders.read().drop("last_update_id")
        idle_micros = micros_between(
            "last_changed_at", orders.agg(F.max("last_changed_at")).scalar()
        )
        is_stalled = col("order_status").isin(*OPEN_STATUSES) & (
            idle_micros > STALLED_AFTER_DAYS * MICROS_PER_DAY
        )
        return orders.withColumn("is_stalled", is_stalled.eqNullSafe(True))

    @staticmethod
    def _per_order(states: DataFrame) -> DataFrame:
        latest_update = F.max(
            struct("last_changed_at", "last_update_id", "order_status")
        )
        return states.groupBy("order_id").agg(
            latest_update["order_status"].alias("order_status"),
            F.min("first_changed_at").alias("first_changed_at"),
            F.max("last_changed_at").alias("last_changed_at"),
            latest_update["last_update_id"].alias("last_update_id"),
            F.sum("n_updates").alias("n_updates"),
        )


class HourlyStatusCounts(StreamJob):
    """Count distinct status changes per event-time hour, and how many arrived more than an hour late.

    Each change increments the late count when first seen. The increment is retracted exactly once, by the
    first on-time record of that change, regardless of which micro-batch contains it.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._hours = AggregateTable(folder / "hours", self._per_hour, compact_after=1)

    def changes(self, updates: DataFrame) -> DataFrame:
        is_on_time = micros_between("changed_at", "received_at") <= MICROS_PER_HOUR
        fact = explode(
            when(is_on_time, lit(["changed", "on_time"])).otherwise(lit(["changed"]))
        )
        facts = filter_valid_updates(updates).select(
            "order_id", "order_status", "changed_at", fact.alias("fact")
        )
        return deduplicate_stream(facts).selectExpr(
            "date_trunc('hour', changed_at) AS hour_start",
            "order_status",
            "IF(fact = 'changed', 1, 0) AS n_changes",
            "IF(fact = 'changed', 1, -1) AS n_late",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.add(batch_id, batch)

    def read(self) -> DataFrame:
        return self._hours.read()

    @staticmethod
    def _per_hour(counts: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_changes", "n_late"))
        return counts.groupBy("hour_start", "order_status").agg(*sums)
