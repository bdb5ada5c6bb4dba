"""Schemas and validation rules for the three input tables, and the published table's schema."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql.types import DoubleType, StringType, StructType, TimestampType


@dataclass(frozen=True)
class TableRules:
    """Schema, validation and deduplication rules for an input table.

    Attributes:
        name: table name used in messages, reports and file names.
        columns: all expected columns, in export order.
        required: columns that must be present, or the run fails.
        not_null: columns in which a null makes the row invalid.
        key: primary key columns.
        preference: deduplication sort order; for each key, the row that sorts first by these raw values is kept.
        times: string columns that hold timestamps.
        amounts: string columns that hold monetary amounts.
    """

    name: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    not_null: tuple[str, ...]
    key: tuple[str, ...]
    preference: tuple[str, ...]
    times: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ()

    def preference_among(self, available: Sequence[str]) -> list[str]:
        """Return the non-key columns of ``available`` in ``preference`` order, with unlisted columns last."""
        preferred = [name for name in self.preference if name in available]
        return preferred + [
            name for name in available if name not in preferred and name not in self.key
        ]

    def needed_for(self, requested: Collection[str]) -> list[str]:
        """Return the raw columns needed to deduplicate the required and ``requested`` columns correctly.

        Later ``preference`` columns only break ties and cannot change the values kept for earlier ones,
        so everything after the last needed column can be pruned. Spark cannot infer this itself.
        """
        last_index = max(
            i
            for i, name in enumerate(self.preference)
            if name in requested or name in self.required
        )
        return [*self.key, *self.preference[: last_index + 1]]


PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
ORDER_TIMESTAMP_COLUMNS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
)

CUSTOMERS = TableRules(
    name="customers",
    columns=(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    required=("customer_id", "customer_city", "customer_state"),
    not_null=(),
    key=("customer_id",),
    preference=(
        "customer_city",
        "customer_state",
        "customer_unique_id",
        "customer_zip_code_prefix",
    ),
)

ORDERS = TableRules(
    name="orders",
    columns=("order_id", "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS),
    required=("order_id", "customer_id", "order_status", PURCHASED_AT),
    not_null=("order_id", "customer_id"),
    key=("order_id",),
    preference=("customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS),
    times=ORDER_TIMESTAMP_COLUMNS,
)

ORDER_ITEMS = TableRules(
    name="order_items",
    columns=(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    required=("order_id", "order_item_id", "price", "freight_value"),
    not_null=("order_id", "price"),
    key=("order_id", "order_item_id"),
    preference=(
        "price",
        "freight_value",
        "product_id",
        "seller_id",
        "shipping_limit_date",
    ),
    times=("shipping_limit_date",),
    amounts=("price", "freight_value"),
)

INPUT_TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS)

DELIVERED = "delivered"

# Order statuses to publish (exact match), unless a job overrides them.
PUBLISHED_STATUSES = (DELIVERED,)

# The table that analysts query: one row per unit sold.
PUBLISHED_TABLE = "orders_transformed"
PUBLISHED_SCHEMA = (
    StructType()
    .add("order_id", StringType())
    .add("customer_id", StringType())
    .add("customer_city", StringType())
    .add("customer_state", StringType())
    .add("order_status", StringType())
    .add(PURCHASED_AT, TimestampType())
    .add("price", DoubleType())
    .add("freight_value", DoubleType())
    .add("total_value", DoubleType())
)
PUBLISHED_COLUMNS = tuple(PUBLISHED_SCHEMA.names)
