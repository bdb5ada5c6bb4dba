"""Data quality checks, each exposed as a query over the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.joins import union_all
from orderloom.plans.accounting import AuditedOrderLines
from orderloom.plans.cleaning import clean_order_items, clean_orders
from orderloom.quality import keys, losses, uploads, values
from orderloom.schema import DELIVERED_AT, ORDER_ITEMS, ORDERS
from orderloom.sinks.scratch import save_and_reload
from orderloom.sources.tables import load_shop, load_shop_table, narrowed
from orderloom.sources.uploads import load_uploads


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows matched or removed by each validation and cleaning rule."""
    return AuditedOrderLines(load_shop(spark, data_dir)).report()


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for nulls, blanks, distinct values and the longest value."""
    return union_all(
        values.column_profile(raw_df, rules.name)
        for raw_df, rules in load_shop(spark, data_dir).with_rules()
    )


def malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the patterns of unparseable amounts and timestamps, as feedback for the upstream data producer."""
    tables = (ORDERS, ORDER_ITEMS)
    return union_all(
        values.find_malformed_values(load_shop_table(spark, data_dir, rules), rules)
        for rules in tables
    )


def order_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status, flagging statuses that fail the filter only because of case or whitespace."""
    return values.status_breakdown(
        clean_orders(narrowed(load_shop_table(spark, data_dir, ORDERS), ORDERS))
    )


def order_time_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose timestamps are out of sequence, such as a delivery before the purchase."""
    orders = narrowed(load_shop_table(spark, data_dir, ORDERS), ORDERS, DELIVERED_AT)
    return values.find_time_violations(clean_orders(orders))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid prices far from the product's typical price, e.g. due to a misplaced decimal point."""
    items = narrowed(
        load_shop_table(spark, data_dir, ORDER_ITEMS), ORDER_ITEMS, "product_id"
    )
    return values.find_price_outliers(clean_order_items(items))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting duplicates in all three tables, and list the columns that differ."""
    return union_all(
        keys.find_key_conflicts(raw_df, rules)
        for raw_df, rules in load_shop(spark, data_dir).with_rules()
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys with no match in the related table, which the inner joins would drop."""
    return keys.find_orphan_keys(load_shop(spark, data_dir))


def quarantine_order_items(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write every item row that the job drops to a quarantine table, with the reason, and return that table."""
    return save_and_reload(
        losses.find_dropped_items(load_shop(spark, data_dir)),
        destination,
        "quarantined-items",
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly item count and revenue that were published or removed by each rule."""
    return losses.reconcile_revenue(load_shop(spark, data_dir))


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each upload has all three files, and that they are non-empty and have the required columns."""
    return uploads.validate_snapshots(load_uploads(spark, data_dir))


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write uploaded CSV lines that are blank or have the wrong field count to a quarantine table, and return it."""
    return save_and_reload(
        uploads.find_ragged_lines(load_uploads(spark, data_dir)),
        destination,
        "quarantined-lines",
    )


def infer_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every uploaded file, flagging where inference would drop leading zeros."""
    return uploads.infer_schemas(load_uploads(spark, data_dir))


def upload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in each table between consecutive uploads."""
    return uploads.detect_schema_drift(
        uploads.infer_schemas(load_uploads(spark, data_dir))
    )


def approx_upload_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many orders each pair of uploads shares, to detect duplicate and incomplete uploads."""
    return uploads.estimate_order_overlap(load_uploads(spark, data_dir))
