"""Joins of the three cleaned tables, at order-line or order grain.

Orders are joined to customers first, so that the items, by far the largest table, go through one join
instead of two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from orderloom.operators.joins import lookup_join
from orderloom.operators.skew import HotKeys
from orderloom.plans.cleaning import (
    validate_and_deduplicate,
    clean_order_items,
    deduplicate,
    finite_lines,
    filter_by_status,
    clean_item_amounts,
    validate_shop,
    normalize_state,
    cast_timestamps,
)
from orderloom.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PUBLISHED_COLUMNS,
    PUBLISHED_STATUSES,
)
from orderloom.sources.tables import Shop


def order_lines(
    shop: Shop, statuses: Sequence[str] = PUBLISHED_STATUSES, wide_items: bool = False
) -> DataFrame:
    """Return the cleaned items of delivered orders with a known customer, including all columns in ``shop``.

    Pass ``shop.narrowed(...)`` to read and shuffle only a subset of the columns.

    Items are shuffled twice: by key for deduplication, and by order for the join. With ``wide_items``,
    this applies only to hot orders; for the rest, a single shuffle by order serves both steps. Detecting
    hot orders costs an extra scan of the items' order IDs, which pays off if the items have many columns.
    """
    if wide_items:
        return _join_wide_items(validate_shop(shop), statuses)
    deduped_tables = (
        deduplicate(df, rules) for df, rules in validate_shop(shop).with_rules()
    )
    return join_deduplicated_tables(Shop(*deduped_tables), statuses)


def join_deduplicated_tables(
    deduped_shop: Shop, statuses: Sequence[str] = PUBLISHED_STATUSES
) -> DataFrame:
    """Apply the steps of ``order_lines`` that follow deduplication."""
    orders = join_customers(deduped_shop.orders, deduped_shop.customers, statuses)
    return lookup_join(clean_item_amounts(deduped_shop.order_items), orders, "order_id")


def published_lines(shop: Shop) -> DataFrame:
    """Select the nine published columns. Identical rows are separate units of one product, so all are kept."""
    return order_lines(shop.narrowed()).select(*PUBLISHED_COLUMNS)


def delivered_orders(shop: Shop) -> DataFrame:
    """Return one row per delivered order, inner-joined to its customer. Does not read the items."""
    orders = validate_and_deduplicate(shop.orders, ORDERS)
    customers = validate_and_deduplicate(shop.customers, CUSTOMERS)
    return join_customers(orders, customers, PUBLISHED_STATUSES)


def orders_with_totals(shop: Shop) -> DataFrame:
    """Sum the ``order_lines`` that have a finite total by order. Most revenue queries build on this.

    Items are aggregated before the join, so both sides have one row per order, and a downstream row
    count equals the distinct order count.
    """
    return _join_delivered_orders(
        sum_items_by_order(clean_order_items(shop.order_items)), shop
    )


def orders_with_item_counts(shop: Shop) -> DataFrame:
    """Return one row per order in ``order_lines``, with its line count as ``n_items``."""
    item_counts = (
        clean_order_items(shop.order_items)
        .groupBy("order_id")
        .agg(count("*").alias("n_items"))
    )
    return _join_delivered_orders(item_counts, shop)


def sum_items_by_order(items: DataFrame) -> DataFrame:
    """Compute ``n_items`` and the unrounded price, freight and total per order, over lines with a finite total."""
    sums = [
        expr(f"sum({name}) AS {name}")
        for name in ("price", "freight_value", "total_value")
    ]
    return (
        finite_lines(items).groupBy("order_id").agg(expr("count(*) AS n_items"), *sums)
    )


def join_customers(
    orders: DataFrame, customers: DataFrame, statuses: Sequence[str]
) -> DataFrame:
    """Filter deduplicated ``orders`` by status, cast their timestamps and inner-join the normalized customers."""
    return lookup_join(
        cast_timestamps(filter_by_status(orders, statuses), ORDERS),
        normalize_state(customers),
        "customer_id",
    )


def _join_wide_items(valid_shop: Shop, statuses: Sequence[str]) -> DataFrame:
    """Build order lines using the skew-tolerant join for hot orders and a single shuffle by order for the rest."""
    hot_keys = HotKeys(valid_shop.order_items, "order_id")
    customers = deduplicate(valid_shop.customers, CUSTOMERS)
    hot_orders = deduplicate(hot_keys.only(valid_shop.orders), ORDERS)
    hot_items = deduplicate(hot_keys.only(valid_shop.order_items), ORDER_ITEMS)
    hot_lines = join_deduplicated_tables(
        Shop(customers, hot_orders, hot_items), statuses
    )

    # These items reach the join as raw strings, which use more memory, so double the partition count.
    items = deduplicate(
        hot_keys.without(valid_shop.order_items).repartition(
            2 * hot_keys.width, "order_id"
        ),
        ORDER_ITEMS,
    )
    orders = join_customers(deduplicate(valid_shop.orders, ORDERS), customers, statuses)
    # A plain join reuses that shuffle and its sort. Parsing amounts before the join would add a second sort.
    return hot_lines.unionByName(clean_item_amounts(items.join(orders, "order_id")))


def _join_delivered_orders(order_metrics: DataFrame, shop: Shop) -> DataFrame:
    """Join the metrics to deduplicated orders before adding customers, as both are already partitioned by order."""
    orders = order_metrics.join(
        validate_and_deduplicate(shop.orders, ORDERS), "order_id"
    )
    return join_customers(
        orders, validate_and_deduplicate(shop.customers, CUSTOMERS), PUBLISHED_STATUSES
    )
