"""Delivery reports. Each takes ``plans.order_lines.delivered_orders`` output with all order timestamps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead

from orderloom.functions.times import (
    MICROS_PER_DAY,
    truncate_to_day,
    micros_between,
    truncate_to_month,
)
from orderloom.operators.fence import add_pushdown_barrier
from orderloom.operators.percentiles import exact_percentile, rank_distinct_values
from orderloom.schema import DELIVERED_AT, ESTIMATED_DELIVERY_AT, PURCHASED_AT


def is_late() -> Column:
    """Return whether the order arrived after its estimated delivery date, or null if either date is null."""
    return truncate_to_day(DELIVERED_AT) > truncate_to_day(ESTIMATED_DELIVERY_AT)


def delivery_times(orders: DataFrame) -> DataFrame:
    """Compute mean, median and p90 days to delivery and the late delivery rate per state and month."""
    deliveries = orders.select(
        "customer_state",
        truncate_to_month(PURCHASED_AT).alias("purchase_month"),
        (micros_between(PURCHASED_AT, DELIVERED_AT) / MICROS_PER_DAY).alias("days"),
        is_late().alias("late"),
    )
    group_cols = ["customer_state", "purchase_month"]
    partial_aggs = (expr("count_if(late) AS n_late"), expr("count(late) AS n_promised"))
    return (
        rank_distinct_values(
            add_pushdown_barrier(deliveries).where("days >= 0"),
            group_cols,
            "days",
            *partial_aggs
        )
        .groupBy(*group_cols)
        .agg(
            expr("sum(n_values) AS n_orders"),
            expr("sum(days * n_values) / sum(n_values) AS mean_days"),
            exact_percentile("days", 0.5).alias("median_days"),
            exact_percentile("days", 0.9).alias("p90_days"),
            expr("try_divide(sum(n_late), sum(n_promised)) AS late_rate"),
        )
    )


def daily_backlog(orders: DataFrame) -> DataFrame:
    """Count open (purchased but undelivered) and overdue orders per state and day.

    Each order emits deltas only for the days on which the counts change, so its cost is independent
    of how long it stays open.
    """
    intervals = orders.select(
        "customer_state",
        truncate_to_day(PURCHASED_AT).alias("opened"),
        (truncate_to_day(ESTIMATED_DELIVERY_AT) + 1).alias("overdue"),
        truncate_to_day(DELIVERED_AT).alias("closed"),
    )
    intervals = (
        add_pushdown_barrier(intervals)
        .where("opened < closed")
        .withColumn("late", expr("IF(overdue < closed, 1, 0)"))
    )
    deltas = intervals.selectExpr(
        "customer_state",
        "stack(3, opened, 1, 0, greatest(opened, overdue), 0, late, closed, -1, -late) AS (day, opens, overdues)",
    )
    state_window = Window.partitionBy("customer_state").orderBy("day")
    running_counts = deltas.groupBy("customer_state", "day").agg(
        F.sum(F.sum("opens")).over(state_window).alias("open_orders"),
        F.sum(F.sum("overdues")).over(state_window).alias("overdue_orders"),
        lead("day").over(state_window).alias("next_change"),
    )
    return running_counts.where("open_orders > 0").selectExpr(
        "customer_state",
        "explode(sequence(day, next_change - 1)) AS backlog_date",
        "open_orders",
        "overdue_orders",
    )
