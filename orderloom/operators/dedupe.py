"""Deterministic deduplication by key.

``dropDuplicates`` keeps the first row it encounters, so its result depends on partitioning and task
retries. Here the minimum row is kept: values compare by code point, nulls sort last, and null keys are equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    current_timestamp,
    expr,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from orderloom.functions.columns import quoted
from orderloom.operators.joins import lookup_join
from orderloom.sinks.scratch import materialize


def deduplicate_by_min(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the minimum row per key by ``order_by``, dropping all other columns. Supports streaming.

    Uses an aggregation, so each task reduces its duplicates to one row per key before the shuffle.
    ``extra_aggs`` are additional aggregates over all rows of a key, such as a row count.
    """
    sort_fields = []
    for position, name in enumerate(map(quoted, order_by)):
        # Structs compare field by field with nulls first, so prepend an is-null flag to sort nulls last.
        sort_fields += [expr(f"{name} IS NULL AS _is_null_{position}"), name]
    return _deduplicate_by(df, key, order_by, F.min(struct(*sort_fields)), extra_aggs)


def deduplicate_by_max(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, with all columns. Nulls rank lowest. Supports streaming."""
    value_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*key, *order_by)),
    ]
    return _deduplicate_by(
        df, key, value_cols, F.max(struct(*map(quoted, value_cols))), {}
    )


def flag_min_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Keep all rows and set ``flag_col`` on exactly one per key: a row that ``deduplicate_by_min`` would return.

    Duplicate keys are detected from the key columns alone, and only their rows are sorted. Hashing cannot
    separate identical rows, so the input partition ID is used as the salt: rows are first ranked within
    their input partition, and only the top row from each partition goes on to the global ranking.
    """
    # Materialize so Spark knows the size and can broadcast it if small, avoiding a shuffle of the input.
    duplicate_keys = materialize(
        df.groupBy(*key).agg(count("*").alias("_n")).where("_n > 1").drop("_n"),
        "repeated",
    )
    sort_cols = [asc_nulls_last(quoted(name)) for name in order_by]
    local_window = Window.partitionBy(*key, "_split").orderBy(*sort_cols)
    global_window = Window.partitionBy(
        *key, when(~col("_won_heat"), col("_split"))
    ).orderBy(*sort_cols)
    flagged_duplicates = (
        lookup_join(df, duplicate_keys, key, "left_semi")
        .withColumn("_split", spark_partition_id())
        .withColumn("_won_heat", row_number().over(local_window) == 1)
        .withColumn(
            flag_col, col("_won_heat") & (row_number().over(global_window) == 1)
        )
        .drop("_split", "_won_heat")
    )
    return flagged_duplicates.union(
        lookup_join(df, duplicate_keys, key, "left_anti").withColumn(
            flag_col, lit(True)
        )
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of an update-mode stream once, in the micro-batch where it first appears.

    Streaming ``distinct()`` shuffles all duplicates of a row to one task. An aggregation combines them before
    the shuffle but re-emits the row whenever it recurs, so the row's first and last batch are tracked too.
    ``current_timestamp()`` identifies the batch: it is the batch start time and is stable across retries.
    """
    is_new = F.min("_batch") == F.max("_batch")
    seen = (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(*stream.columns)
        .agg(is_new.alias("_new"))
    )
    return seen.where("_new").drop("_new")


def _deduplicate_by(
    df: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    row_agg: Column,
    extra_aggs: dict[str, Column],
) -> DataFrame:
    """Select one struct of ``value_cols`` per key with ``row_agg`` and unpack it in the column order of ``df``."""
    aggregated = df.groupBy(*key).agg(
        row_agg.alias("_kept"), *(agg.alias(name) for name, agg in extra_aggs.items())
    )
    select_exprs = {name: quoted(name) for name in key} | {
        name: f"_kept.{quoted(name)}" for name in value_cols
    }
    return aggregated.selectExpr(
        *(select_exprs[name] for name in df.columns if name in select_exprs),
        *extra_aggs,
    )
