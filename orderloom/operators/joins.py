"""Skew-tolerant many-to-one joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key, using null-safe equality.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. A table that was just deduplicated or grouped on the join key is already partitioned by
    it, so a plain join reuses that shuffle and silently sends all rows of a hot key to one task.
    Null-safe equality is planned on derived keys, which forces a new shuffle on both sides and
    re-enables skew handling. No hint is used: Spark broadcasts a side only if it is small enough.
    """
    key_aliases = {
        name: f"_their_{name}" for name in ([key] if isinstance(key, str) else key)
    }
    condition = " AND ".join(
        f"{left_key} <=> {right_key}" for left_key, right_key in key_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(condition), how
    ).drop(*key_aliases.values())


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the auto-broadcast threshold. Reads no data."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
