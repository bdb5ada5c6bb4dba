"""Key integrity checks: conflicting duplicates and orphan keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, when

from orderloom.operators.joins import lookup_join
from orderloom.plans.cleaning import validate
from orderloom.schema import TableRules
from orderloom.sources.tables import Shop


def find_key_conflicts(raw_df: DataFrame, rules: TableRules) -> DataFrame:
    """Find keys whose duplicate rows differ, so that the result of deduplication depends on which row is kept.

    Duplicate keys are rare, so they are detected from the key columns alone and only their rows are compared.
    """
    valid_df = validate(raw_df, rules)
    duplicate_keys = (
        valid_df.groupBy(*rules.key)
        .agg(count("*").alias("n_copies"))
        .where("n_copies > 1")
    )
    versions = lookup_join(valid_df, duplicate_keys, rules.key).distinct()
    differing_cols = [
        when(_has_multiple_values(name), name)
        for name in raw_df.columns
        if name not in rules.key
    ]
    key_stats = versions.groupBy(*rules.key, "n_copies").agg(
        count("*").alias("n_versions"),
        concat_ws(",", *differing_cols).alias("differing_columns"),
    )
    line_number = (
        col("order_item_id")
        if "order_item_id" in rules.key
        else lit(None).cast("bigint")
    )
    return key_stats.where("n_versions > 1").select(
        lit(rules.name).alias("table_name"),
        col(rules.key[0]).alias("key_id"),
        line_number.alias("order_item_id"),
        "n_copies",
        "n_versions",
        "differing_columns",
    )


def find_orphan_keys(shop: Shop) -> DataFrame:
    """Find raw IDs present on only one side of a join, with the number of rows that the join would drop."""
    by_order = _find_unmatched_keys(
        "order_id", item_without_order=shop.order_items, order_without_items=shop.orders
    )
    by_customer = _find_unmatched_keys(
        "customer_id",
        order_without_customer=shop.orders,
        customer_without_orders=shop.customers,
    )
    return by_order.union(by_customer)


def _has_multiple_values(name: str) -> Column:
    """Return an aggregate that is true if a column has multiple distinct values, counting null as a value."""
    is_partly_null = count(name).between(1, count("*") - 1)
    return (F.min(name) != F.max(name)) | is_partly_null


def _find_unmatched_keys(key: str, **tables: DataFrame) -> DataFrame:
    """Find IDs present in only one of two tables. Each table's keyword is used as its ``problem`` label.

    A single aggregation over both tables covers both directions and avoids a potentially skewed join.
    """
    (left_label, left), (right_label, right) = tables.items()
    ids = left.selectExpr(f"{key} AS key_id", "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    counts = (
        ids.dropna()
        .groupBy("key_id")
        .agg(count("*").alias("n_rows"), count_if("is_left").alias("n_left"))
    )
    problem = when(col("n_left") > 0, left_label).otherwise(right_label)
    return counts.where("n_left IN (0, n_rows)").select(
        problem.alias("problem"), "key_id", "n_rows"
    )
