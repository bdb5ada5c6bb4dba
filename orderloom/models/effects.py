"""Regression on high-cardinality categorical features, fitted with grouped aggregations.

One-hot encoding millions of products would require a coefficient vector of that size on a single machine,
so the coefficients are stored in DataFrames instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    zeroifnull,
)

from orderloom.operators.joins import lookup_join
from orderloom.sinks.scratch import IterationCheckpoint, materialize


class GroupEffects:
    """Models ``target_col`` as its global mean plus one additive effect per factor.

    ``factors`` maps each column to its prior weight: the row count at which a level gets half its observed
    effect, so rare levels shrink toward zero. Each factor is fitted to the residuals of the previous ones;
    list coarse factors first. The input is scanned once and aggregated per combination of levels, after
    which each factor costs one join.
    """

    def __init__(
        self, train_df: DataFrame, target_col: str, factors: Mapping[str, float]
    ):
        agg_exprs = (
            expr(f"{agg}({target_col}) AS _{agg}")
            for agg in ("sum", "count", "min", "max")
        )
        checkpoint = IterationCheckpoint("cells")
        stats_expr = expr("struct(sum(_sum) / sum(_count), min(_min), max(_max))")
        groups, stats = checkpoint.advance(
            train_df.where(isnotnull(target_col)).groupBy(*factors).agg(*agg_exprs),
            stats_expr,
        )
        self._mean, self._least, self._greatest = (stat or 0.0 for stat in stats)
        self._effects: dict[str, DataFrame] = {}
        groups = groups.drop("_min", "_max").withColumn("_estimate", lit(self._mean))
        for factor, prior_weight in factors.items():
            residual_sum = F.sum(
                col("_sum") - col("_count") * self._bounded(col("_estimate"))
            )
            effect = (residual_sum / (F.sum("_count") + prior_weight)).alias(
                f"_{factor}_effect"
            )
            self._effects[factor] = materialize(
                groups.where(isnotnull(factor)).groupBy(factor).agg(effect), "effects"
            )
            if len(self._effects) < len(factors):
                groups = lookup_join(groups, self._effects[factor], factor, "left")
                groups = groups.withColumn(
                    "_estimate", col("_estimate") + zeroifnull(f"_{factor}_effect")
                )
                groups, _ = checkpoint.advance(
                    groups.drop(factor, f"_{factor}_effect"), count("*")
                )
        checkpoint.release()

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a non-null prediction column, clipped to the training range. Unseen levels have zero effect."""
        prediction = lit(self._mean)
        joined_df = df
        for factor, effects in self._effects.items():
            joined_df = lookup_join(joined_df, effects, factor, "left")
            prediction += zeroifnull(f"_{factor}_effect")
        return joined_df.select(
            *df.columns, self._bounded(prediction).alias(output_col)
        )

    def _bounded(self, prediction: Column) -> Column:
        return least(greatest(prediction, lit(self._least)), lit(self._greatest))
