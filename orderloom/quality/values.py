"""Value-level and row-level data quality checks."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    struct,
    trim,
    when,
)

from orderloom.functions.amounts import is_finite, parse_amount
from orderloom.functions.columns import quoted
from orderloom.functions.times import MICROS_PER_SECOND, micros_between, parse_time
from orderloom.operators.fence import add_pushdown_barrier
from orderloom.operators.joins import lookup_join, union_all
from orderloom.operators.percentiles import exact_percentile, rank_distinct_values
from orderloom.schema import (
    APPROVED_AT,
    DELIVERED,
    DELIVERED_AT,
    ORDER_ITEMS,
    PURCHASED_AT,
    SHIPPED_AT,
    TableRules,
)
from orderloom.sinks.scratch import materialize

# Order milestones in their expected sequence, mapped to their timestamp columns.
MILESTONES = {
    "purchased": PURCHASED_AT,
    "approved": APPROVED_AT,
    "shipped": SHIPPED_AT,
    "delivered": DELIVERED_AT,
}


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Compute each column's row, null, blank and exact distinct counts and maximum length in a single scan."""
    row_values = array(*(col(quoted(name)).cast("string") for name in df.columns))
    value_counts = (
        df.select(posexplode(row_values).alias("position", "value"))
        .groupBy("position", "value")
        .count()
    )
    # Add a zero count for every column so that an empty table still gets a profile.
    zero_counts = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id) AS position", "0L AS count"
    )
    metrics = (
        "sum(count) AS row_count",
        "sum(IF(value IS NULL, count, 0)) AS null_count",
        "sum(IF(trim(value) = '', count, 0)) AS blank_count",
        "count(value) AS distinct_count",
        "max(length(value)) AS max_length",
    )
    profile = (
        union_all([value_counts, zero_counts])
        .groupBy("position")
        .agg(*map(expr, metrics))
    )
    column_name = lit(df.columns)[col("position")]
    return profile.select(
        lit(table_name).alias("table_name"), column_name.alias("column_name"), "*"
    ).drop("position")


def find_malformed_values(raw: DataFrame, rules: TableRules) -> DataFrame:
    """Count unparseable timestamps and amounts by pattern ('12,50' becomes '99,99'), with an example of each."""
    parsers = dict.fromkeys(rules.times, parse_time) | dict.fromkeys(
        rules.amounts, parse_amount
    )
    malformed = raw.select(
        *(
            when(parse(name).isNull(), col(name)).alias(name)
            for name, parse in parsers.items()
        )
    )
    values = malformed.select(
        posexplode(array(*parsers)).alias("position", "text")
    ).where("text IS NOT NULL")
    return (
        values.groupBy("position", "text")
        .count()
        .groupBy(
            lit(rules.name).alias("table_name"),
            lit(list(parsers))[col("position")].alias("column_name"),
            regexp_replace("text", "[0-9]", "9").alias("shape"),
        )
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_distinct"),
            F.min("text").alias("example"),
        )
    )


def status_breakdown(orders: DataFrame) -> DataFrame:
    """Count cleaned orders by status, flagging those that pass the status filter or fail only on case or padding."""
    status_counts = add_pushdown_barrier(
        orders.groupBy("order_status").agg(count("*").alias("n_orders"))
    )
    is_delivered = col("order_status").eqNullSafe(DELIVERED)
    return status_counts.withColumns(
        {
            "order_share": col("n_orders")
            / status_counts.agg(F.sum("n_orders")).scalar(),
            "is_kept": is_delivered,
            "is_near_miss": ~is_delivered
            & lower(trim("order_status")).eqNullSafe(DELIVERED),
        }
    )


def find_time_violations(orders: DataFrame) -> DataFrame:
    """Return one row per cleaned order and out-of-sequence pair of milestones."""
    gaps = [
        struct(
            lit(first).alias("first_step"),
            lit(second).alias("second_step"),
            (
                micros_between(MILESTONES[second], MILESTONES[first])
                / MICROS_PER_SECOND
            ).alias("gap_seconds"),
        )
        for first, second in combinations(MILESTONES, 2)
    ]
    return orders.select("order_id", inline(array(*gaps))).where("gap_seconds > 0")


def find_price_outliers(
    items: DataFrame, factor: float = 5.0, min_lines: int = 10
) -> DataFrame:
    """Find cleaned items priced above ``median * factor`` or below ``median / factor`` for their product."""
    prices = items.where(isnotnull("product_id") & is_finite("price")).select(
        *ORDER_ITEMS.key, "product_id", "price"
    )
    prices = materialize(prices, "prices")
    medians = (
        rank_distinct_values(prices, ["product_id"], "price")
        .groupBy("product_id")
        .agg(
            exact_percentile("price", 0.5).alias("median_price"),
            F.sum("n_values").alias("n_lines"),
        )
        .where(f"n_lines >= {min_lines} AND median_price > 0")
    )
    price = col("price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        lookup_join(prices, medians, "product_id")
        .withColumn("direction", direction)
        .where("direction IS NOT NULL")
    )
