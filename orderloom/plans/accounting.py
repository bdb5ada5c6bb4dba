"""Order lines and per-rule audit counts, computed in a single scan of each table.

Counting after each step would rescan the input for every count. Instead, the deduplication aggregate
also counts duplicates and retains incomplete rows as separate groups. Items that fail a rule are
flagged rather than dropped, so they can be counted while the valid ones are written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
)

from orderloom.operators.dedupe import deduplicate_by_min
from orderloom.operators.fence import add_pushdown_barrier
from orderloom.operators.joins import lookup_join, union_all
from orderloom.operators.validation import is_complete
from orderloom.plans.cleaning import has_amounts, cast_amounts, with_total_value
from orderloom.plans.order_lines import join_customers
from orderloom.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PUBLISHED_COLUMNS,
    PUBLISHED_STATUSES,
    PUBLISHED_TABLE,
    TableRules,
)
from orderloom.sources.tables import Shop, narrowed


class RuleCount(NamedTuple):
    """The row count for one rule on one table; ``column_name`` is empty for row-level rules."""

    table_name: str
    rule: str
    column_name: str
    n_rows: int


class AuditedOrderLines:
    """The published order lines of ``shop`` and their row counts by rule.

    The rules are: 'input' (raw rows), 'null' (per non-nullable column; a row can count twice), 'validated'
    (rows that pass the null checks), 'duplicate' (extra rows per key), 'malformed' (per amount column, after
    deduplication), 'delivered' (orders that pass the status filter) and 'joined' (output order lines).
    """

    def __init__(self, shop: Shop, statuses: Sequence[str] = PUBLISHED_STATUSES):
        customers = add_pushdown_barrier(
            _deduplicate_with_counts(shop.customers, CUSTOMERS)
        )
        orders = add_pushdown_barrier(_deduplicate_with_counts(shop.orders, ORDERS))
        items = cast_amounts(_deduplicate_with_counts(shop.order_items, ORDER_ITEMS))

        eligible_orders = join_customers(
            narrowed(orders.where("_complete"), ORDERS),
            narrowed(customers, CUSTOMERS),
            statuses,
        )
        is_published = col("_complete") & has_amounts() & isnotnull("customer_id")
        self._items = lookup_join(
            items, eligible_orders, "order_id", "left"
        ).withColumn("_is_line", is_published)

        delivered_count = count_if(
            col("_complete") & col("order_status").isin(*statuses)
        )
        self._item_counts = _rule_counts(
            ORDER_ITEMS,
            _rule_count_struct(PUBLISHED_TABLE, "joined", count_if("_is_line")),
        )
        self._other_counts = union_all(
            [
                customers.select(inline(_rule_counts(CUSTOMERS))),
                orders.select(
                    inline(
                        _rule_counts(
                            ORDERS,
                            _rule_count_struct(
                                ORDERS.name, "delivered", delivered_count
                            ),
                        )
                    )
                ),
            ]
        )

    def report(self) -> DataFrame:
        """Return the counts, including zeros, as a DataFrame with the ``RuleCount`` schema."""
        return self._other_counts.union(self._items.select(inline(self._item_counts)))

    def observed(self) -> tuple[DataFrame, Callable[[], list[RuleCount]]]:
        """Return the order lines to write and a function that fetches the counts after the write.

        Order and customer counts are passed to the final stage as a few extra rows. Spark applies
        observed metrics from a job's final stage exactly once; an earlier stage would double-count
        whenever it is recomputed after an executor loss.
        """
        observation = Observation()
        combined_df = union_all(
            [self._items, self._other_counts.selectExpr("struct(*) AS _count")]
        )
        observed_df = combined_df.observe(
            observation,
            concat(collect_list("_count"), self._item_counts).alias("counts"),
        )

        def get_counts() -> list[RuleCount]:
            return sorted(RuleCount(*count) for count in observation.get["counts"])

        return (
            with_total_value(observed_df.where("_is_line")).selectExpr(
                *PUBLISHED_COLUMNS
            ),
            get_counts,
        )


def _deduplicate_with_counts(raw_df: DataFrame, rules: TableRules) -> DataFrame:
    """Deduplicate by key and missing-value pattern, adding each group's row count as ``_copies``."""
    df = narrowed(raw_df, rules)
    flags = {"_complete": is_complete(df, rules.not_null)}
    flags |= {f"_no_{name}": isnull(name) for name in rules.not_null}
    order_by = rules.preference_among(df.columns)
    return deduplicate_by_min(
        df.withColumns(flags), [*rules.key, *flags], order_by, _copies=F.count("*")
    )


def _rule_counts(rules: TableRules, *extra_counts: Column) -> Column:
    """Aggregate ``_deduplicate_with_counts`` output into an array of ``RuleCount`` structs, ``extra_counts`` last.

    Amount columns must already be cast.
    """

    def build_count(rule: str, count_expr: str, column_name: str = "") -> Column:
        return _rule_count_struct(
            rules.name, rule, expr(f"coalesce(sum({count_expr}), 0)"), column_name
        )

    return array(
        build_count("input", "_copies"),
        *(
            build_count("null", f"IF(_no_{name}, _copies, 0)", name)
            for name in rules.not_null
        ),
        build_count("validated", "IF(_complete, _copies, 0)"),
        build_count("duplicate", "IF(_complete, _copies - 1, 0)"),
        *(
            build_count("malformed", f"IF(_complete AND {name} IS NULL, 1, 0)", name)
            for name in rules.amounts
        ),
        *extra_counts,
    )


def _rule_count_struct(
    table_name: str, rule: str, n_rows: Column, column_name: str = ""
) -> Column:
    labels = expr(
        f"struct('{table_name}' AS table_name, '{rule}' AS rule, '{column_name}' AS column_name)"
    )
    return labels.withField("n_rows", n_rows)
