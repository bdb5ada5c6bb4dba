"""Measure distribution drift between consecutive published runs, independent of their row counts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from orderloom.functions.amounts import is_finite
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordered import OrderedRows
from orderloom.sinks.published import RUN_COLUMN
from orderloom.sources.tables import create_small_dataframe

AMOUNT_COLUMNS = ("price", "freight_value", "total_value")
LOCATION_COLUMNS = ("customer_city", "customer_state")


def compute_value_drift(history: DataFrame, runs: Sequence[str]) -> DataFrame:
    """Return value counts and a ``distance`` from 0 to 1 for each column and each pair of consecutive ``runs``.

    Uses the Kolmogorov-Smirnov distance for finite values in ``AMOUNT_COLUMNS``, and the total variation distance
    for ``LOCATION_COLUMNS``, where null is its own category. The distance is null if either run has no values.
    Both metrics are exact and come from a single scan that counts each distinct value per run.
    """
    comparison_key = ["snapshot", "column_name"]
    run_pairs = list(pairwise(sorted(runs)))
    comparison_rows = [
        {"snapshot": new, "column_name": name, "previous_snapshot": old}
        for old, new in run_pairs
        for name in AMOUNT_COLUMNS + LOCATION_COLUMNS
    ]
    run_mapping = [
        {RUN_COLUMN: run, "snapshot": new}
        for old, new in run_pairs
        for run in (old, new)
    ]

    stack_args = [f"'{name}', {name}, string(NULL)" for name in AMOUNT_COLUMNS] + [
        f"'{name}', 0D, {name}" for name in LOCATION_COLUMNS
    ]
    unpivoted = history.selectExpr(
        RUN_COLUMN,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, amount, place)",
    )
    counts = (
        unpivoted.where(is_finite("amount"))
        .join(
            create_small_dataframe(
                history.sparkSession,
                run_mapping,
                f"{RUN_COLUMN} string, snapshot string",
            ),
            RUN_COLUMN,
        )
        .groupBy(*comparison_key, "amount", "place")
        .agg(
            expr(f"count_if({RUN_COLUMN} <> snapshot) AS n_old"),
            expr(f"count_if({RUN_COLUMN} = snapshot) AS n_new"),
        )
    )
    ordered = OrderedRows.of(counts, comparison_key, ["amount", "place"])
    cumulative_counts = ordered.with_running_sums(
        old=col("n_old"), new=col("n_new")
    ).rows

    def proportion_diff(prefix: str):
        return expr(
            f"abs(try_divide({prefix}old, old_overall) - try_divide({prefix}new, new_overall))"
        )

    distances = cumulative_counts.groupBy(*comparison_key).agg(
        F.max("old_overall").alias("old_count"),
        F.max("new_overall").alias("new_count"),
        when(col("column_name").isin(*AMOUNT_COLUMNS), F.max(proportion_diff("")))
        .otherwise(F.sum(proportion_diff("n_")) / 2)
        .alias("distance"),
    )
    comparisons = create_small_dataframe(
        history.sparkSession,
        comparison_rows,
        "snapshot string, column_name string, previous_snapshot string",
    )
    return lookup_join(comparisons, distances, comparison_key, "left").fillna(
        0, ["old_count", "new_count"]
    )
