"""Buyers: people, who may have several accounts, named by ``customer_unique_id``.

Purchases are summed per buyer and day, or month, before any window, so even the guest account's window
is no longer than the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    datediff,
    expr,
    hll_sketch_agg,
    lag,
    lit,
    min_by,
    xxhash64,
)

from orderloom.functions.amounts import sum_money
from orderloom.functions.times import truncate_to_day, truncate_to_month
from orderloom.schema import PURCHASED_AT
from orderloom.sinks.scratch import materialize_with_metric

BUYER_KEY = "customer_unique_id"

# HyperLogLog sketches with 2^14 registers take at most 16 KB and have a standard error of 0.8%.
_SKETCH_LG_K = 14


def filter_attributable(df: DataFrame) -> DataFrame:
    """Keep orders or order lines with a non-null buyer and purchase timestamp."""
    return df.where(f"{BUYER_KEY} IS NOT NULL AND {PURCHASED_AT} IS NOT NULL")


def lifetime_value(orders: DataFrame) -> DataFrame:
    """Compute each buyer's order count, spend, recency and longest purchase gap from ``orders_with_totals``."""
    daily_totals = (
        filter_attributable(orders)
        .groupBy(BUYER_KEY, truncate_to_day(PURCHASED_AT).alias("day"))
        .agg(
            expr("count(*) AS orders"),
            expr("sum(total_value) AS revenue"),
            F.min(PURCHASED_AT).alias("first"),
            F.max(PURCHASED_AT).alias("last"),
        )
    )
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy(BUYER_KEY).orderBy("day"))
    )
    buyers = (
        daily_totals.withColumn("pause", gap_days)
        .groupBy(BUYER_KEY)
        .agg(
            expr("sum(orders) AS n_orders"),
            sum_money("revenue").alias("total_revenue"),
            expr("min(first) AS first_purchase"),
            expr("max(last) AS last_purchase"),
            expr(
                "IF(sum(orders) > 1, coalesce(max(pause), 0), NULL) AS longest_gap_days"
            ),
        )
    )
    # A subquery for the latest date would make Spark run the joins twice, once without skew handling.
    buyers, max_date = materialize_with_metric(
        buyers, "buyers", F.max(truncate_to_day("last_purchase")).cast("string")
    )
    recency = datediff(lit(max_date).cast("date"), "last_purchase").alias(
        "recency_days"
    )
    return buyers.select(*buyers.columns[:-1], recency, "longest_gap_days")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for each first-purchase cohort from ``orders_with_totals``."""
    monthly_totals = (
        filter_attributable(orders)
        .groupBy(BUYER_KEY, truncate_to_month(PURCHASED_AT).alias("month"))
        .agg(F.sum("total_value").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(BUYER_KEY)))
    )
    cohorts = monthly_totals.groupBy(
        "cohort_month", expr("int(months_between(month, cohort_month)) AS months_since")
    ).agg(
        count("*").alias("active_buyers"), sum_money("revenue").alias("total_revenue")
    )
    cohort_size = min_by("active_buyers", "months_since").over(
        Window.partitionBy("cohort_month")
    )
    return cohorts.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_buyers",
        "active_buyers / cohort_size AS retention",
        "total_revenue",
    )


def buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of buyers per state and month from ``orders_with_item_counts``."""
    # Hash the ID first, because the sketch would otherwise ignore empty strings.
    sketch = hll_sketch_agg(xxhash64(BUYER_KEY), _SKETCH_LG_K)
    return (
        filter_attributable(orders)
        .groupBy(
            "customer_state", truncate_to_month(PURCHASED_AT).alias("purchase_month")
        )
        .agg(F.sum("n_items").alias("n_items"), sketch.alias("buyers"))
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per state and month, per state and overall by merging ``buyer_sketches`` output."""
    rolled_up = sketches.rollup("customer_state", "purchase_month").agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'state' ELSE 'total' END AS grain"
        ),
        expr("sum(n_items) AS n_items"),
        expr("hll_sketch_estimate(hll_union_agg(buyers)) AS approx_buyers"),
    )
    return rolled_up.where("n_items > 0").select(
        "grain", "customer_state", "purchase_month", "n_items", "approx_buyers"
    )
