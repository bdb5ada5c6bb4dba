"""Queries that replay the raw tables in ``data_dir`` through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.schema import ORDER_ITEMS
from orderloom.sinks.scratch import scratch_folder
from orderloom.sources.deliveries import delivery_id_by_arrival, delivery_id_by_hash
from orderloom.sources.tables import (
    load_logs,
    load_shop,
    load_shop_table,
    load_updates,
    narrowed,
)
from orderloom.sources.uploads import load_uploads
from orderloom.streaming.alerts import LogAlerts
from orderloom.streaming.items import DeliveredOrderValues, LiveOrderLines
from orderloom.streaming.replay import ReplayFeed, replay, choose_num_partitions
from orderloom.streaming.updates import (
    HourlyStatusCounts,
    LiveCityRevenue,
    OrderTracker,
)
from orderloom.streaming.uploads import UploadLoader


def stream_new_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded lines into staging and quarantine tables, and count loaded and rejected rows per file."""
    files, lines = load_uploads(spark, data_dir)
    return replay(
        UploadLoader(scratch_folder(spark, "stream"), files),
        ReplayFeed(lines, delivery_id_by_hash(lines)),
    )


def stream_orders_transformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the published order lines as items arrive, producing the same result as the batch job."""
    shop = load_shop(spark, data_dir)
    feed = _item_feed(shop.order_items)
    return replay(
        LiveOrderLines(
            scratch_folder(spark, "stream"), shop, choose_num_partitions(feed)
        ),
        feed,
    )


def stream_delivered_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine delivery events with order items to compute each delivered order's total."""
    feeds = (
        _update_feed(spark, data_dir),
        _item_feed(load_shop_table(spark, data_dir, ORDER_ITEMS)),
    )
    return replay(
        DeliveredOrderValues(
            scratch_folder(spark, "stream"), choose_num_partitions(*feeds)
        ),
        *feeds
    )


def stream_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update revenue per city as orders are delivered, canceled or reassigned."""
    shop = load_shop(spark, data_dir)
    feed = _update_feed(spark, data_dir)
    return replay(
        LiveCityRevenue(
            scratch_folder(spark, "stream"), shop, choose_num_partitions(feed)
        ),
        feed,
    )


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's current status and flag stalled orders."""
    return replay(
        OrderTracker(scratch_folder(spark, "stream")), _update_feed(spark, data_dir)
    )


def stream_hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-arriving status changes per event-time hour."""
    return replay(
        HourlyStatusCounts(scratch_folder(spark, "stream")),
        _update_feed(spark, data_dir),
    )


def stream_log_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-hour sliding windows with logged errors and count the affected runs."""
    logs = load_logs(spark, data_dir)
    return replay(
        LogAlerts(scratch_folder(spark, "stream")),
        ReplayFeed(logs, delivery_id_by_arrival(logs)),
    )


def _update_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    updates = load_updates(spark, data_dir)
    return ReplayFeed(updates, delivery_id_by_arrival(updates))


def _item_feed(raw_items: DataFrame) -> ReplayFeed:
    items = narrowed(raw_items, ORDER_ITEMS)
    return ReplayFeed(items, delivery_id_by_hash(items))
