"""Forecast daily revenue per state several weeks ahead.

Daily revenue in a small state is mostly noise, so the forecast is top-down. Level, trend and weekly
seasonality come from order counts across all states. Each state contributes only its share of orders
and its mean order value, which is shrunk toward the global mean when data is sparse.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from orderloom.functions.amounts import sum_money
from orderloom.schema import PURCHASED_AT
from orderloom.sinks.scratch import materialize

QUARTER_DAYS = 91
MAX_QUARTERLY_GROWTH = 1.25

# At PRIOR_ORDERS orders, a state's mean order value and the global mean have equal weight.
# PRIOR_WEEKDAY_ORDERS is a per-weekday pseudocount that flattens seasonality when the history is short.
PRIOR_ORDERS = 500
PRIOR_WEEKDAY_ORDERS = 10


def forecast_revenue(orders: DataFrame, start: date, n_days: int = 28) -> DataFrame:
    """Return forecast and actual revenue from ``start`` onward, fitted on earlier ``orders_with_totals`` rows."""
    daily_totals = materialize(
        orders.where(isnotnull(PURCHASED_AT))
        .groupBy("customer_state", datediff(PURCHASED_AT, lit(start)).alias("day"))
        .agg(count("*").alias("orders"), sum_money("total_value").alias("revenue")),
        "state-days",
    )
    # State shares use exponentially decayed order counts, with a half-life of one quarter.
    history = daily_totals.where("day < 0").withColumn(
        "weight", col("orders") * F.pow(2.0, col("day") / QUARTER_DAYS)
    )
    days_ahead = explode(sequence(lit(0), lit(n_days - 1)))

    state_totals = history.groupBy("customer_state").agg(
        F.sum("orders").alias("state_orders"),
        F.sum("revenue").alias("state_revenue"),
        F.sum("weight").alias("state_weight"),
    )
    expected_state_orders = col("expected_orders") * try_divide(
        "state_weight", "total_weight"
    )
    prior_revenue = PRIOR_ORDERS * col("mean_order_value")
    smoothed_order_value = (col("state_revenue") + prior_revenue) / (
        col("state_orders") + PRIOR_ORDERS
    )
    return (
        state_totals.withColumn("day", days_ahead)
        .join(_forecast_total_orders(history, days_ahead), "day")
        .join(daily_totals, ["customer_state", "day"], "left")
        .select(
            "customer_state",
            date_add(lit(start), "day").alias("forecast_date"),
            zeroifnull("revenue").alias("actual_revenue"),
            greatest(expected_state_orders * smoothed_order_value, lit(0.0)).alias(
                "forecast_revenue"
            ),
        )
    )


def _forecast_total_orders(history: DataFrame, days_ahead: Column) -> DataFrame:
    """Forecast daily ``expected_orders`` across all states, with the global aggregates needed per state."""
    day = col("day")

    def sum_orders_if(condition: Column) -> Column:
        return F.sum(when(condition, col("orders")).otherwise(0))

    global_stats = history.agg(
        (-F.min(day)).alias("known_days"),
        sum_orders_if(day >= -QUARTER_DAYS).alias("last_quarter"),
        sum_orders_if(day.between(-2 * QUARTER_DAYS, -QUARTER_DAYS - 1)).alias(
            "quarter_before"
        ),
        array(*(sum_orders_if(pmod(day, 7) == weekday) for weekday in range(7))).alias(
            "by_weekday"
        ),
        (F.sum("orders") / 7).alias("mean_weekday"),
        F.sum("weight").alias("total_weight"),
        (F.sum("revenue") / F.sum("orders")).alias("mean_order_value"),
    )
    level = col("last_quarter") / least("known_days", lit(QUARTER_DAYS))
    observed_growth = (col("last_quarter") + 1) / (col("quarter_before") + 1)
    clipped_growth = least(
        greatest(observed_growth, lit(1 / MAX_QUARTERLY_GROWTH)),
        lit(MAX_QUARTERLY_GROWTH),
    )
    growth = when(col("known_days") >= 2 * QUARTER_DAYS, clipped_growth).otherwise(1.0)
    # The level is centered on the last quarter's midpoint, half a quarter before the forecast start.
    trend = F.pow(growth, 0.5 + day / QUARTER_DAYS)
    seasonality = (col("by_weekday")[day % 7] + PRIOR_WEEKDAY_ORDERS) / (
        col("mean_weekday") + PRIOR_WEEKDAY_ORDERS
    )
    expected_orders = (level * trend * seasonality).alias("expected_orders")
    return global_stats.withColumn("day", days_ahead).select(
        "day", expected_orders, "total_weight", "mean_order_value"
    )
