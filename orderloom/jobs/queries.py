"""Batch job queries: each publishes to a new scratch folder and reads back the result."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from orderloom.errors import InputRejected, RollbackRefused
from orderloom.functions.amounts import sum_money
from orderloom.history.runs import build_size_aggregates
from orderloom.jobs.drill import transforming_once
from orderloom.jobs.sandbox import create_job_with_uploads, create_scratch_job
from orderloom.jobs.tracking import METRIC_TYPES, Run
from orderloom.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PUBLISHED_TABLE, TableRules
from orderloom.sinks.landing import land_uploads
from orderloom.sinks.published import RUN_COLUMN, OutputLayout
from orderloom.sinks.scratch import scratch_folder, scratch_table_name
from orderloom.sources.snapshots import read_all_snapshots
from orderloom.sources.tables import load_shop, create_small_dataframe
from orderloom.sources.uploads import load_uploads


def orders_transformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job end to end on the shop tables and return the published nine-column order lines."""
    job = create_scratch_job(spark)
    return job.results.read_run(
        job.run_tables(load_shop(spark, data_dir)).run_timestamp
    )


def etl_latest_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job end to end on the latest upload's CSV files and return the published output."""
    job = create_scratch_job(spark)
    uploads = load_uploads(spark, data_dir)
    land_uploads(uploads.of_snapshots(uploads.snapshots()[-1:]), job.dataset)
    return job.results.read_run(job.run().run_timestamp)


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on the shop tables and return its stored metrics record, even if a quality gate fails."""
    job = create_scratch_job(spark)
    with suppress(InputRejected):
        job.run_tables(load_shop(spark, data_dir))
    return job.metrics.read().select(*METRIC_TYPES)


def backfill_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all uploads and return each run's status, failed quality gate (if any) and row counts."""
    job = create_job_with_uploads(spark, data_dir)
    job.backfill()
    count_columns = (
        "input_row_count",
        "output_row_count",
        "dropped_rows",
        "drop_percentage",
    )
    return job.metrics.read().selectExpr(
        "run_timestamp AS snapshot", "status", "error_kind", *count_columns
    )


def upload_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all uploads and return each run's status and per-rule row counts from the stored metrics.

    The counts reveal declining source data quality, and zero counts identify the rule that caused an empty
    result. A run that failed before collecting counts has a single row with a null rule.
    """
    job = create_job_with_uploads(spark, data_dir)
    job.backfill()
    outcome_columns = ("run_timestamp AS snapshot", "status", "error_kind")
    return job.metrics.read().selectExpr(*outcome_columns, "inline_outer(rule_counts)")


def read_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all uploads, rerun the latest valid one, and return the catalog table over all run folders.

    Each run appends its rows again, producing the duplicates that the other two layouts are designed to avoid.
    """
    job = create_job_with_uploads(spark, data_dir)
    if published_runs := [run.run_timestamp for run in job.backfill() if run.succeeded]:
        job.for_snapshot(published_runs[-1]).run()
    return job.results.declare(scratch_table_name(spark, PUBLISHED_TABLE))


def publish_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish uploads sequentially to a single folder and summarize the visible output after each run."""
    job = create_job_with_uploads(spark, data_dir, OutputLayout.LATEST)
    observations = []

    def record_output_stats(run: Run) -> None:
        stats = job.results.read().agg(
            *_row_count_and_revenue(), count_distinct("order_id").alias("n_orders")
        )
        visible_snapshot = max(job.results.visible_runs(), default=None)
        observations.append(
            {
                "snapshot": run.run_timestamp,
                "visible_snapshot": visible_snapshot,
                **stats.first().asDict(),
            }
        )

    job.backfill(after_each=record_output_stats)
    schema = "snapshot string, visible_snapshot string, row_count bigint, n_orders bigint, total_revenue double"
    return create_small_dataframe(spark, observations, schema)


def roll_back_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill to a single folder, try to roll back the last successful run twice, and return the visible output."""
    job = create_job_with_uploads(spark, data_dir, OutputLayout.LATEST)
    job.backfill()
    for run_timestamp in job.results.visible_runs() * 2:
        with suppress(RollbackRefused):
            job.results.roll_back(run_timestamp)
    visible_snapshot = max(job.results.visible_runs(), default=None)
    return job.results.read().withColumn(
        "visible_snapshot", lit(visible_snapshot).cast("string")
    )


def publish_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill into a catalog table and report the run sizes visible to a separate session after each run."""
    table_name = scratch_table_name(spark, PUBLISHED_TABLE)
    job = replace(
        create_job_with_uploads(spark, data_dir, OutputLayout.PARTITIONED),
        table=table_name,
    )
    observations = []

    def record_table_stats(run: Run) -> None:
        reader_session = spark.newSession()
        if reader_session.catalog.tableExists(table_name):
            sizes = (
                reader_session.table(table_name)
                .groupBy(RUN_COLUMN)
                .agg(*build_size_aggregates())
            )
            observations.extend(
                {"after_snapshot": run.run_timestamp, **row.asDict()}
                for row in sizes.collect()
            )

    job.backfill(after_each=record_table_stats)
    schema = f"after_snapshot string, {RUN_COLUMN} string, row_count bigint, n_orders bigint, total_revenue double"
    return create_small_dataframe(spark, observations, schema)


def read_one_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish and return the oldest run of a table partitioned by run. Republishing adds no duplicates."""
    job = create_job_with_uploads(spark, data_dir, OutputLayout.PARTITIONED)
    oldest_run = [run.run_timestamp for run in job.backfill() if run.succeeded][:1]
    job.backfill(oldest_run)
    return job.results.read().where(col(RUN_COLUMN).isin(oldest_run))


def restart_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the second of two runs after staging, restart it, and summarize the visible output in each phase."""
    first_run = "20250101_000000"
    second_run = "20250102_000000"
    job = create_scratch_job(spark, OutputLayout.PARTITIONED)
    shop = load_shop(spark, data_dir)

    def inject_failure(staged_df: DataFrame) -> None:
        raise InterruptedError("stopped for the recovery drill")

    def collect_run_stats(phase: str) -> list[dict]:
        stats = job.results.read().groupBy(RUN_COLUMN).agg(*_row_count_and_revenue())
        stats_by_run = {row[RUN_COLUMN]: row.asDict() for row in stats.collect()}
        defaults = {"phase": phase, "row_count": 0}
        return [
            defaults | stats_by_run.get(run, {RUN_COLUMN: run})
            for run in (first_run, second_run)
        ]

    with transforming_once(job) as caching_job:
        caching_job.run_tables(shop, first_run)
        with suppress(InterruptedError):
            replace(caching_job, audit=inject_failure).run_tables(shop, second_run)
        observations = collect_run_stats("stopped")
        caching_job.run_tables(shop, second_run)
    observations += collect_run_stats("restarted")
    return create_small_dataframe(
        spark,
        observations,
        f"phase string, {RUN_COLUMN} string, row_count bigint, total_revenue double",
    )


def scan_upload_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploaded customer files into one DataFrame of string columns, even if their headers differ."""
    return _scan_uploads(spark, data_dir, CUSTOMERS)


def scan_upload_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploaded order files into one DataFrame of string columns, even if their headers differ."""
    return _scan_uploads(spark, data_dir, ORDERS)


def scan_upload_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploaded item files into one DataFrame of string columns, even if their headers differ."""
    return _scan_uploads(spark, data_dir, ORDER_ITEMS)


def _row_count_and_revenue() -> tuple[Column, Column]:
    return count("*").alias("row_count"), sum_money("total_value").alias(
        "total_revenue"
    )


def _scan_uploads(spark: SparkSession, data_dir: str, rules: TableRules) -> DataFrame:
    dataset = scratch_folder(spark, "uploads") / "dataset"
    land_uploads(load_uploads(spark, data_dir).of_table(rules), dataset)
    return read_all_snapshots(dataset, rules)
