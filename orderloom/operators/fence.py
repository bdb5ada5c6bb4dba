"""An optimizer barrier that prevents Spark from re-evaluating expensive expressions."""

from pyspark.sql import DataFrame

from orderloom.functions.columns import quoted


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns`` (all by default) without changing the data.

    Spark pushes down a filter on a derived column by inlining its expression, so strings are parsed
    again for every predicate on the result. Predicates on a generator's output are not pushed down, and a
    single-row generator stays within whole-stage codegen. When the barrier covers all columns, downstream
    branches have identical plans below this point and reuse the same shuffles.
    """
    all_cols = [quoted(name) for name in df.columns]
    barrier_cols = [quoted(name) for name in columns] or all_cols
    passthrough_cols = [name for name in all_cols if name not in barrier_cols]
    return df.selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(barrier_cols)})))"
    ).selectExpr(*all_cols)
