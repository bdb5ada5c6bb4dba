"""Product reports: revenue concentration and market basket analysis."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from orderloom.functions.amounts import sum_money
from orderloom.operators.baskets import Baskets
from orderloom.operators.ordered import OrderedRows
from orderloom.plans.cleaning import finite_lines


def revenue_concentration(lines: DataFrame) -> DataFrame:
    """Rank all products with positive revenue and compute their cumulative revenue share."""
    products = (
        finite_lines(lines)
        .where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            count("*").alias("n_items"), sum_money("total_value").alias("total_revenue")
        )
        .where("total_revenue > 0")
    )
    with_sort_key = products.withColumn("best_first", -col("total_revenue"))
    ordered = OrderedRows.of(
        with_sort_key, group=[], order=["best_first", "product_id"]
    )
    ranked = ordered.with_running_sums(
        revenue_rank=lit(1), earned=col("total_revenue")
    ).rows
    return ranked.selectExpr(
        *products.columns, "revenue_rank", "earned / earned_overall AS cumulative_share"
    )


def bought_together(lines: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, with their lift (observed / expected frequency)."""
    baskets = Baskets(lines, "order_id", "product_id")
    pairs = baskets.repeated_pairs().withColumnsRenamed(
        {"item_a": "product_a", "item_b": "product_b"}
    )
    return pairs.withColumn(
        "lift", expr(f"n_together * {baskets.n_baskets}D / (double(n_a) * n_b)")
    )


def copurchase_rank(lines: DataFrame) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph."""
    baskets = Baskets(lines, "order_id", "product_id")
    return (
        baskets.neighbor_counts()
        .join(baskets.page_rank(), "item")
        .withColumnRenamed("item", "product_id")
    )


def frequent_products(items: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Find products with an estimated row share of at least ``min_share``, using one pass and a fixed-size sketch.

    A frequent-items sketch with m counters has an error below 3.5 / m of the total row count, regardless
    of input order. The sketch is sized to keep this under a tenth of ``min_share``.
    """
    n_counters = math.ceil(35 / min_share)
    n_candidates = math.ceil(2 / min_share)
    summary = items.where("product_id IS NOT NULL").selectExpr(
        f"approx_top_k(product_id, {n_candidates}, {n_counters}) AS leaders",
        "count(*) AS total_rows",
    )
    candidates = summary.selectExpr(
        "inline(leaders) AS (product_id, approx_rows)", "total_rows"
    )
    return candidates.where(col("approx_rows") >= min_share * col("total_rows"))
