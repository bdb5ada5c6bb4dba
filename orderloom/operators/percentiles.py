"""Exact percentiles that scale to groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in the memory of one task.
Here the values are counted and ranked within their group, and a regular aggregate selects the two
values on either side of the target position::

    rank_distinct_values(lines, ["seller_id"], "price").groupBy("seller_id").agg(exact_percentile("price", 0.5))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from orderloom.operators.ordered import OrderedRows


def rank_distinct_values(
    df: DataFrame, group: Sequence[str], value_col: str, *partial_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, with ``n_values`` (zero for null) and cumulative counts.

    ``partial_aggs`` are computed in the same aggregation, so other metrics do not need a second pass.
    """
    value_counts = df.groupBy(*group, value_col).agg(
        count(value_col).alias("n_values"), *partial_aggs
    )
    return (
        OrderedRows.of(value_counts, group, [value_col])
        .with_running_sums(_upto=col("n_values"))
        .rows
    )


def exact_percentile(value_col: str, fraction: float) -> Column:
    """Aggregate ``rank_distinct_values`` output to the linearly interpolated value at index ``fraction * (n - 1)``."""
    position = fraction * (col("_upto_overall") - 1)

    def value_at(index: Column) -> Column:
        contains_index = index.between(col("_upto") - col("n_values"), col("_upto") - 1)
        return F.max(when(contains_index, col(value_col)))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    weight = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)
