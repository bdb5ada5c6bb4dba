"""Revenue reports by order, location and period. Each takes ``plans.order_lines.orders_with_totals`` output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    datediff,
    desc,
    expr,
    isnotnull,
    lead,
    least,
    lit,
    row_number,
    try_divide,
    year,
)

from orderloom.functions.amounts import sum_money, to_cents
from orderloom.functions.times import truncate_to_day, truncate_to_month
from orderloom.operators.fence import add_pushdown_barrier
from orderloom.schema import PURCHASED_AT

MOVING_AVERAGE_DAYS = 7
ACTIVE_WINDOW_DAYS = 28


def order_totals(orders: DataFrame) -> DataFrame:
    """Return each order's line count, totals rounded to cents, and freight share."""
    totals = orders.select(
        "order_id",
        "customer_id",
        "customer_state",
        PURCHASED_AT,
        "n_items",
        to_cents("price").alias("price_total"),
        to_cents("freight_value").alias("freight_total"),
        to_cents("total_value").alias("order_total"),
    )
    return totals.withColumn(
        "freight_share", try_divide("freight_total", "order_total")
    )


def rollup(orders: DataFrame) -> DataFrame:
    """Compute revenue and line, order and customer counts per city, per state and overall.

    Each customer has one address, so pre-aggregating by customer makes the distinct counts additive.
    """
    customer_totals = orders.groupBy(
        "customer_id", "customer_state", "customer_city"
    ).agg(
        expr("sum(n_items) AS n_items"),
        expr("count(*) AS n_orders"),
        expr("sum(total_value) AS revenue"),
    )
    rolled_up = customer_totals.rollup("customer_state", "customer_city").agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS grain"
        ),
        expr("sum(n_items) AS n_items"),
        expr("sum(n_orders) AS n_orders"),
        expr("count(*) AS n_customers"),
        sum_money("revenue").alias("total_revenue"),
    )
    metrics = (
        "n_items",
        "n_orders",
        "n_customers",
        "total_revenue",
        "total_revenue / n_orders AS mean_order_value",
    )
    return rolled_up.where("n_customers > 0").selectExpr(
        "grain", "customer_state", "customer_city", *metrics
    )


def top_cities_per_state(orders: DataFrame, n_cities: int = 3) -> DataFrame:
    """Return each state's top cities by revenue and their share of the state total, which includes null cities."""
    cities = add_pushdown_barrier(
        orders.groupBy("customer_state", "customer_city").agg(
            F.sum("total_value").alias("revenue")
        )
    )
    states = cities.groupBy("customer_state").agg(
        sum_money("revenue").alias("state_revenue")
    )
    # Spark applies the rank limit before the shuffle, so each state's window partition stays small.
    rank_window = Window.partitionBy("customer_state").orderBy(
        desc("total_revenue"), "customer_city"
    )
    top_cities = (
        cities.where("customer_city IS NOT NULL")
        .withColumn("total_revenue", F.round("revenue", 2))
        .withColumn("city_rank", row_number().over(rank_window))
        .where(f"city_rank <= {n_cities}")
    )
    state_share = try_divide("total_revenue", "state_revenue").alias("state_share")
    return top_cities.join(states, "customer_state").select(
        "customer_state", "city_rank", "customer_city", "total_revenue", state_share
    )


def monthly_by_state(orders: DataFrame) -> DataFrame:
    """Compute monthly revenue per state, with month-over-month and year-over-year ratios and a year-to-date total."""
    monthly_totals = (
        orders.where(isnotnull(PURCHASED_AT))
        .groupBy(
            "customer_state", truncate_to_month(PURCHASED_AT).alias("purchase_month")
        )
        .agg(
            count("*").alias("n_orders"),
            sum_money("total_value").alias("total_revenue"),
        )
    )
    state_window = Window.partitionBy("customer_state").orderBy(
        expr("year(purchase_month) * 12 + month(purchase_month)")
    )
    ytd_window = Window.partitionBy("customer_state", year("purchase_month")).orderBy(
        "purchase_month"
    )

    def compute_ratio(lag_months: int) -> Column:
        prior_revenue = F.sum("total_revenue").over(
            state_window.rangeBetween(-lag_months, -lag_months)
        )
        return try_divide("total_revenue", prior_revenue)

    with_ratios = monthly_totals.withColumns(
        {"month_ratio": compute_ratio(1), "year_ratio": compute_ratio(12)}
    )
    year_to_date = F.round(F.sum("total_revenue").over(ytd_window), 2).alias(
        "year_to_date"
    )
    return with_ratios.select(
        *monthly_totals.columns, year_to_date, "month_ratio", "year_ratio"
    )


def daily_trend(orders: DataFrame) -> DataFrame:
    """Compute daily orders and revenue, with a 7-day moving average and 28-day active customer count.

    A customer is active from a purchase until their next one or for 28 days, whichever is shorter.
    A customer's intervals never overlap, so counting intervals gives the distinct customer count.
    Intervals are aggregated by start date and length before being exploded into daily rows.
    """
    customer_days = (
        orders.where(isnotnull(PURCHASED_AT))
        .groupBy("customer_id", truncate_to_day(PURCHASED_AT).alias("day"))
        .agg(expr("count(*) AS orders"), expr("sum(total_value) AS revenue"))
    )
    days_until_next = datediff(
        lead("day").over(Window.partitionBy("customer_id").orderBy("day")), "day"
    )
    intervals = add_pushdown_barrier(
        customer_days.withColumn(
            "length", least(days_until_next, lit(ACTIVE_WINDOW_DAYS))
        )
        .groupBy("day", "length")
        .agg(
            expr("count(*) AS customers"),
            expr("sum(orders) AS orders"),
            expr("sum(revenue) AS revenue"),
        )
    )
    daily_metrics = (
        intervals.withColumn(
            "later", expr(f"explode(sequence(0, {ACTIVE_WINDOW_DAYS - 1}))")
        )
        .groupBy(date_add("day", "later").alias("purchase_date"))
        .agg(
            expr("sum(orders) FILTER (WHERE later = 0) AS n_orders"),
            expr("round(sum(revenue) FILTER (WHERE later = 0), 2) AS total_revenue"),
            expr(
                f"round(sum(revenue) FILTER (WHERE later < {MOVING_AVERAGE_DAYS}), 2) AS recent_revenue"
            ),
            expr(
                "sum(customers) FILTER (WHERE later < length) AS active_customers_28d"
            ),
        )
    )
    date_spine = intervals.selectExpr(
        "posexplode(sequence(min(day), max(day))) AS (days_before, purchase_date)"
    )
    moving_average = f"recent_revenue / least(days_before + 1, {MOVING_AVERAGE_DAYS}) AS mean_revenue_7d"
    series = date_spine.join(daily_metrics, "purchase_date", "left").fillna(0)
    return series.selectExpr(
        "purchase_date",
        "n_orders",
        "total_revenue",
        moving_average,
        "active_customers_28d",
    )
