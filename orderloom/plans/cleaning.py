"""Individual cleaning steps and full cleaning pipelines for the three input tables.

Step order matters. Incomplete rows are dropped first, then rows are deduplicated on their raw string
values, and only the retained row is cast and filtered. A key whose retained row is malformed or not
delivered is therefore dropped even if one of its duplicates was valid.

Each function accepts any subset of a table's optional columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from orderloom.functions.amounts import is_finite, is_number, line_total, parse_amount
from orderloom.functions.times import parse_time
from orderloom.operators.dedupe import deduplicate_by_min
from orderloom.operators.fence import add_pushdown_barrier
from orderloom.operators.validation import drop_incomplete, require_columns
from orderloom.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PUBLISHED_STATUSES,
    TableRules,
)
from orderloom.sources.tables import Shop


def validate(raw_df: DataFrame, rules: TableRules) -> DataFrame:
    """Raise if required columns are missing, and drop rows with missing values in non-nullable columns."""
    require_columns(raw_df, rules.required, rules.name)
    return drop_incomplete(raw_df, rules.not_null)


def validate_shop(shop: Shop) -> Shop:
    """Apply ``validate`` to all three tables."""
    return Shop(*(validate(raw_df, rules) for raw_df, rules in shop.with_rules()))


def deduplicate(
    df: DataFrame, rules: TableRules, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the preferred row per key; ``within`` adds grouping columns, e.g. to deduplicate per snapshot."""
    order_by = rules.preference_among(
        [name for name in df.columns if name not in within]
    )
    return deduplicate_by_min(df, [*rules.key, *within], order_by)


def validate_and_deduplicate(raw_df: DataFrame, rules: TableRules) -> DataFrame:
    """Validate and deduplicate a table without casting its columns."""
    return deduplicate(validate(raw_df, rules), rules)


def filter_by_status(
    orders: DataFrame, statuses: Sequence[str] = PUBLISHED_STATUSES
) -> DataFrame:
    """Keep orders whose status is in ``statuses``. Matching is case- and whitespace-sensitive."""
    return orders.where(col("order_status").isin(*statuses))


def cast_timestamps(df: DataFrame, rules: TableRules) -> DataFrame:
    """Cast the table's time columns to timestamps. Unparseable values become null; no rows are dropped."""
    return df.withColumns(
        {name: parse_time(name) for name in rules.times if name in df.columns}
    )


def cast_amounts(items: DataFrame) -> DataFrame:
    """Cast price and freight to numbers. Unparseable values become null; no rows are dropped."""
    typed_items = items.withColumns(
        {name: parse_amount(name) for name in ORDER_ITEMS.amounts}
    )
    return add_pushdown_barrier(typed_items, *ORDER_ITEMS.amounts)


def has_amounts() -> Column:
    """Check that the parsed price and freight are neither null nor NaN. Negative and infinite values pass."""
    return (is_number("price") & is_number("freight_value")).eqNullSafe(True)


def drop_invalid_amounts(items: DataFrame) -> DataFrame:
    """Drop items whose price or freight is missing or malformed. Amounts must already be cast."""
    return items.where(has_amounts())


def with_total_value(items: DataFrame) -> DataFrame:
    """Add ``total_value``, the parsed price plus freight rounded to the cent."""
    return items.withColumn("total_value", line_total("price", "freight_value"))


def finite_lines(lines: DataFrame) -> DataFrame:
    """Keep cleaned order lines with a finite total. Checks the unrounded sum, which is much cheaper."""
    return lines.where(is_finite(expr("price + freight_value")))


def normalize_state(customers: DataFrame) -> DataFrame:
    """Uppercase ``customer_state`` and replace nulls with an empty string."""
    return customers.withColumn(
        "customer_state", expr("coalesce(upper(customer_state), '')")
    )


def clean_customers(raw_df: DataFrame) -> DataFrame:
    """Return one row per customer account, with the state normalized."""
    return normalize_state(validate_and_deduplicate(raw_df, CUSTOMERS))


def clean_orders(raw_df: DataFrame) -> DataFrame:
    """Return one row per order with parsed timestamps, regardless of status."""
    return cast_timestamps(validate_and_deduplicate(raw_df, ORDERS), ORDERS)


def clean_order_items(raw_df: DataFrame) -> DataFrame:
    """Return one typed row per order line with valid amounts, whether or not its order exists."""
    return clean_item_amounts(validate_and_deduplicate(raw_df, ORDER_ITEMS))


def clean_item_amounts(deduped_items: DataFrame) -> DataFrame:
    """Apply the steps of ``clean_order_items`` that follow deduplication."""
    return with_total_value(
        cast_timestamps(drop_invalid_amounts(cast_amounts(deduped_items)), ORDER_ITEMS)
    )
