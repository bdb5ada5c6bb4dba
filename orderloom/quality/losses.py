"""Classify every raw item by outcome, so that each dropped row has a recorded reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from orderloom.functions.amounts import (
    sum_finite_money,
    is_finite,
    is_number,
    parse_amount,
)
from orderloom.functions.times import truncate_to_month
from orderloom.operators.dedupe import flag_min_per_key
from orderloom.operators.fence import add_pushdown_barrier
from orderloom.operators.joins import lookup_join
from orderloom.plans.cleaning import clean_orders
from orderloom.schema import DELIVERED, ORDER_ITEMS, ORDERS, PURCHASED_AT
from orderloom.sources.tables import Shop, narrowed

PUBLISHED = "published"


def classify_items(shop: Shop) -> DataFrame:
    """Add to each raw item its order's ``purchase_month`` and an ``outcome``: the first failed rule, or 'published'."""
    # Null prices sort last, so such a row is selected only if validation would drop every row for its key.
    order_by = ORDER_ITEMS.preference_among(shop.order_items.columns)
    items = flag_min_per_key(shop.order_items, ORDER_ITEMS.key, order_by, "_chosen")
    outcome = (
        when(isnull("order_id"), "null_order_id")
        .when(isnull("price"), "null_price")
        .when(~col("_chosen"), "duplicate")
        .when(_is_non_numeric("price"), "bad_price")
        .when(_is_non_numeric("freight_value"), "bad_freight")
        .otherwise(coalesce("_order_outcome", lit("unknown_order")))
    )
    classified_items = lookup_join(
        items, _classify_orders(shop), "order_id", "left"
    ).withColumn("outcome", outcome)
    return add_pushdown_barrier(
        classified_items.drop("_chosen", "_order_outcome"), "outcome"
    )


def find_dropped_items(shop: Shop) -> DataFrame:
    """Return the items that the job does not publish, with their raw values and a ``reason`` column."""
    dropped_items = classify_items(shop).where(col("outcome") != PUBLISHED)
    return dropped_items.select(
        *shop.order_items.columns, col("outcome").alias("reason")
    )


def reconcile_revenue(shop: Shop) -> DataFrame:
    """Count rows and sum prices by purchase month and outcome. The counts add up to the raw item count."""
    items = classify_items(shop.narrowed()).withColumn("price", parse_amount("price"))
    return items.groupBy("purchase_month", "outcome").agg(
        count("*").alias("n_rows"),
        count_if(is_finite("price")).alias("priced_rows"),
        sum_finite_money("price").alias("price_sum"),
    )


def _is_non_numeric(column_name: str) -> Column:
    return ~is_number(parse_amount(column_name)).eqNullSafe(True)


def _classify_orders(shop: Shop) -> DataFrame:
    """Return each order's purchase month and the outcome that applies to its valid items."""
    known_customers = shop.customers.selectExpr(
        "customer_id", "true AS _known"
    ).distinct()
    outcome = (
        when(~col("order_status").eqNullSafe(DELIVERED), "not_delivered")
        .when(isnull("_known"), "unknown_customer")
        .otherwise(PUBLISHED)
    )
    return lookup_join(
        clean_orders(narrowed(shop.orders, ORDERS)),
        known_customers,
        "customer_id",
        "left",
    ).select(
        "order_id",
        truncate_to_month(PURCHASED_AT).alias("purchase_month"),
        outcome.alias("_order_outcome"),
    )
