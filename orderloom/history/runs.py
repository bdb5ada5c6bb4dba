"""Migrate, deduplicate and compare the output of multiple runs, where most orders repeat across runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lag, lit

from orderloom.functions.amounts import sum_finite_money
from orderloom.operators.joins import lookup_join
from orderloom.schema import PUBLISHED_COLUMNS
from orderloom.sinks.folders import FolderTable
from orderloom.sinks.published import RUN_COLUMN, OutputLayout, PublishedRuns
from orderloom.sources.location import Location, source_folder


def migrate_to_partitions(runs: PublishedRuns, target: Location) -> PublishedRuns:
    """Copy plain run folders into a table partitioned by run, in a single job. Idempotent."""
    if runs.visible_runs():
        df = runs.read().withColumn(RUN_COLUMN, source_folder(runs.root))
        FolderTable(target).replace_partitions(df, RUN_COLUMN)
    return PublishedRuns(target, OutputLayout.PARTITIONED)


def build_size_aggregates() -> list[Column]:
    """Return aggregate expressions for published lines: row count, distinct orders and total finite revenue."""
    return [
        count("*").alias("row_count"),
        count_distinct("order_id").alias("n_orders"),
        sum_finite_money("total_value").alias("total_revenue"),
    ]


def compute_run_sizes(history: DataFrame) -> DataFrame:
    """Return one row per run with its size metrics and the change in row count from the previous run."""
    sizes = history.groupBy(RUN_COLUMN).agg(*build_size_aggregates())
    return sizes.withColumn(
        "row_change",
        col("row_count") - lag("row_count").over(Window.orderBy(RUN_COLUMN)),
    )


def get_latest_lines_per_order(history: DataFrame) -> DataFrame:
    """Deduplicate orders across runs, keeping all lines from the latest run that contains each order."""
    latest_runs = history.groupBy("order_id").agg(F.max(RUN_COLUMN).alias(RUN_COLUMN))
    return lookup_join(history, latest_runs, ["order_id", RUN_COLUMN], "left_semi")


def diff_runs(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the published rows whose occurrence counts differ between two runs, with both counts."""
    combined_df = old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    counts = (
        expr("count_if(NOT is_new) AS old_count"),
        expr("count_if(is_new) AS new_count"),
    )
    return (
        combined_df.groupBy(*PUBLISHED_COLUMNS)
        .agg(*counts)
        .where("old_count <> new_count")
    )
