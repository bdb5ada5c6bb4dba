"""Run history and incremental load queries over the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.history import drift, erasure, quarantine, runs, snapshots, updates
from orderloom.jobs.sandbox import run_latest_uploads, create_job_with_uploads
from orderloom.plans.order_lines import published_lines
from orderloom.schema import ORDERS, PURCHASED_AT
from orderloom.sinks.monthly import MONTH_COLUMN, MonthlyLines
from orderloom.sinks.published import OutputLayout
from orderloom.sinks.scratch import scratch_folder, temporary_table
from orderloom.sources.deliveries import N_DELIVERIES, delivery_id_by_arrival
from orderloom.sources.tables import (
    load_corrections,
    load_shop,
    load_shop_table,
    load_updates,
)
from orderloom.sources.uploads import load_uploads


def migrate_run_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill valid uploads, migrate the run folders to a table partitioned by run, and return each run's size."""
    job = create_job_with_uploads(spark, data_dir)
    job.backfill()
    return runs.compute_run_sizes(
        runs.migrate_to_partitions(job.results, scratch_folder(spark, "runs")).read()
    )


def latest_run_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill valid uploads and return each order's lines from the latest run that contains it."""
    job = create_job_with_uploads(spark, data_dir, OutputLayout.PARTITIONED)
    job.backfill()
    return runs.get_latest_lines_per_order(job.results.read())


def run_output_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the published rows of the two latest valid uploads. Older uploads are not processed."""
    job, published_runs = run_latest_uploads(spark, data_dir, n_runs=2)
    outputs = map(job.results.read_run, published_runs)
    empty_df = job.results.read().limit(0)
    new_df = next(outputs, empty_df)
    old_df = next(outputs, empty_df)
    return runs.diff_runs(old_df, new_df)


def run_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill valid uploads and measure drift in amounts and locations between consecutive runs."""
    job = create_job_with_uploads(spark, data_dir, OutputLayout.PARTITIONED)
    job.backfill()
    return drift.compute_value_drift(job.results.read(), job.results.visible_runs())


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill valid uploads, erase accounts missing from the latest one, and return the stored history."""
    job = create_job_with_uploads(spark, data_dir, OutputLayout.PARTITIONED)
    if any(run.succeeded for run in job.backfill()):
        trash_dir = scratch_folder(spark, "unerased")
        erasure.erase_accounts(job.results, job.published_accounts(), trash_dir)
        trash_dir.remove()
    return job.results.read()


def upload_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an order change log (inserts, updates and deletes) from consecutive uploads."""
    return snapshots.detect_order_changes(load_uploads(spark, data_dir))


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads into an SCD Type 2 table of each customer's city and state, and return it."""
    history = snapshots.AddressHistory(scratch_folder(spark, "addresses"))
    history.load(load_uploads(spark, data_dir))
    return history.read()


def address_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines of the latest valid upload with the customer's address as of purchase time."""
    job, _ = run_latest_uploads(spark, data_dir, n_runs=1)
    versions = snapshots.build_address_versions(
        snapshots.extract_address_observations(load_uploads(spark, data_dir))
    )
    return snapshots.with_address_at_purchase(job.results.read(), versions)


def replay_quarantined_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the published lines and quarantined rows, replay the source's corrections, and return the lines."""
    shop = load_shop(spark, data_dir)
    table = quarantine.QuarantinedLines(scratch_folder(spark, "lines"))
    table.start_from(shop)
    table.replay(load_corrections(spark, data_dir), shop.orders, shop.customers)
    return table.read()


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned orders, upsert the update batches in arrival order, and return the stored table."""
    table = updates.StoredOrders(scratch_folder(spark, "orders"))
    table.start_from(load_shop_table(spark, data_dir, ORDERS))
    order_updates = load_updates(spark, data_dir)
    delivery_id = delivery_id_by_arrival(order_updates)
    for batch_id in range(N_DELIVERIES):
        table.merge(order_updates.where(delivery_id == batch_id))
    return table.read()


def refresh_published_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order lines, replace the lines of updated orders in place, and return the stored table."""
    shop = load_shop(spark, data_dir)
    table = MonthlyLines(scratch_folder(spark, "lines"))
    table.publish(published_lines(shop))
    updates.refresh_lines(table, shop, load_updates(spark, data_dir))
    return table.read().drop(MONTH_COLUMN)


def publish_by_purchase_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order lines partitioned by month, overwrite the latest partition, and return per-month statistics."""
    table = MonthlyLines(scratch_folder(spark, "months"))
    with temporary_table(published_lines(load_shop(spark, data_dir)), "lines") as lines:
        table.publish(lines)
        if months := table.months():
            table.rewrite_month(months[-1], lines)
    purchase_range = (
        F.min(PURCHASED_AT).alias("first_purchase"),
        F.max(PURCHASED_AT).alias("last_purchase"),
    )
    return (
        table.read()
        .groupBy(MONTH_COLUMN)
        .agg(*runs.build_size_aggregates(), *purchase_range)
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and durations for each order status transition."""
    return updates.compute_status_transitions(load_updates(spark, data_dir))
