"""Seller reports from order lines. The data can be heavily skewed, so each seller's rows are spread across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, isnotnull, lit, rint

from orderloom.functions.amounts import sum_money
from orderloom.operators.ordered import OrderedRows
from orderloom.operators.percentiles import exact_percentile, rank_distinct_values
from orderloom.plans.cleaning import finite_lines
from orderloom.schema import PURCHASED_AT, SHIPPED_AT
from orderloom.sinks.scratch import materialize


def scorecard(lines: DataFrame) -> DataFrame:
    """Compute each seller's revenue, median price, share of lines shipped late and order, product and buyer counts."""
    id_cols = ("seller_id", "order_id", "product_id", "customer_unique_id")
    sales = _filter_valid_sales(lines).selectExpr(
        *id_cols,
        "price",
        "total_value",
        f"int({SHIPPED_AT} > shipping_limit_date) AS late",
    )
    sales = materialize(sales, "sales")
    distinct_counts = sales.groupBy("seller_id").agg(
        count_distinct("order_id").alias("n_orders"),
        count_distinct("product_id").alias("n_products"),
        count_distinct("customer_unique_id").alias("n_buyers"),
    )
    partial_aggs = (
        "sum(total_value) AS revenue",
        "sum(late) AS n_late",
        "count(late) AS n_timed",
    )
    metrics = (
        rank_distinct_values(sales, ["seller_id"], "price", *map(expr, partial_aggs))
        .groupBy("seller_id")
        .agg(
            F.sum("n_values").alias("n_items"),
            sum_money("revenue").alias("total_revenue"),
            exact_percentile("price", 0.5).alias("median_price"),
            expr("try_divide(sum(n_late), sum(n_timed)) AS late_handover_rate"),
        )
    )
    count_cols = ("n_items", "n_orders", "n_products", "n_buyers")
    return metrics.join(distinct_counts, "seller_id").select(
        "seller_id", *count_cols, "total_revenue", "median_price", "late_handover_rate"
    )


def running_revenue(lines: DataFrame) -> DataFrame:
    """Number each seller's orders chronologically and compute a running revenue total."""
    seller_orders = (
        _filter_valid_sales(lines)
        .where(isnotnull(PURCHASED_AT))
        .groupBy("seller_id", "order_id", PURCHASED_AT)
        .agg(rint(F.sum("total_value") * 100).alias("cents"))
    )
    # Sum whole cents so that floating-point error does not accumulate in the running total.
    running_totals = OrderedRows.of(
        seller_orders, ["seller_id"], [PURCHASED_AT, "order_id"]
    ).with_running_sums(entry_number=lit(1), cents_so_far=col("cents"))
    amount_exprs = (
        "cents / 100 AS order_revenue",
        "cents_so_far / 100 AS running_revenue",
    )
    return running_totals.rows.selectExpr(
        "seller_id", "order_id", PURCHASED_AT, "entry_number", *amount_exprs
    )


def _filter_valid_sales(lines: DataFrame) -> DataFrame:
    return finite_lines(lines).where("seller_id IS NOT NULL")
