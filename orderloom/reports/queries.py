"""Report queries over the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs.sandbox import publish_and_read_table
from orderloom.plans.order_lines import (
    orders_with_item_counts,
    delivered_orders,
    order_lines,
    published_lines,
    orders_with_totals,
)
from orderloom.reports import buyers, delivery, products, published, revenue, sellers
from orderloom.reports.buyers import BUYER_KEY
from orderloom.schema import ORDER_ITEMS, ESTIMATED_DELIVERY_AT, SHIPPED_AT
from orderloom.sinks.scratch import save_and_reload
from orderloom.sources.tables import load_shop, load_shop_table


def preview_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten rows of the published table."""
    return published.preview(publish_and_read_table(spark, data_dir))


def published_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct statuses in the published table; anything but 'delivered' means the filter failed."""
    return published.statuses(publish_and_read_table(spark, data_dir))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order line count and revenue for each city in the published table."""
    return published.revenue_by_city(publish_and_read_table(spark, data_dir))


def top_cities_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by revenue in the published table."""
    return published.top_cities(publish_and_read_table(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of price, freight and line total for each state."""
    return published.value_quantiles(published_lines(load_shop(spark, data_dir)))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the published lines by order, with basket size and freight share."""
    return revenue.order_totals(
        orders_with_totals(load_shop(spark, data_dir).narrowed())
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by city, with state subtotals and a grand total."""
    return revenue.rollup(orders_with_totals(load_shop(spark, data_dir).narrowed()))


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top three cities by revenue, with their share of the state total."""
    return revenue.top_cities_per_state(
        orders_with_totals(load_shop(spark, data_dir).narrowed())
    )


def monthly_state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per state, with month-over-month and year-over-year ratios and a year-to-date total."""
    return revenue.monthly_by_state(
        orders_with_totals(load_shop(spark, data_dir).narrowed())
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily revenue series with a 7-day moving average and 28-day active customer count."""
    return revenue.daily_trend(
        orders_with_totals(load_shop(spark, data_dir).narrowed())
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and spend for each buyer across all their accounts."""
    return buyers.lifetime_value(
        orders_with_totals(load_shop(spark, data_dir).narrowed(BUYER_KEY))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each first-purchase cohort."""
    return buyers.cohort_retention(
        orders_with_totals(load_shop(spark, data_dir).narrowed(BUYER_KEY))
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Save buyer sketches per state and month, then use them to estimate distinct buyers at three grains."""
    sketches = buyers.buyer_sketches(
        orders_with_item_counts(load_shop(spark, data_dir).narrowed(BUYER_KEY))
    )
    return buyers.estimate_distinct_buyers(
        save_and_reload(sketches, destination, "buyer-sketches")
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's revenue, median price, late shipment rate and order, product and buyer counts."""
    return sellers.scorecard(
        order_lines(
            load_shop(spark, data_dir).narrowed(
                BUYER_KEY, SHIPPED_AT, *ORDER_ITEMS.columns
            ),
            wide_items=True,
        )
    )


def seller_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each seller's orders chronologically, with a running revenue total."""
    return sellers.running_revenue(
        order_lines(load_shop(spark, data_dir).narrowed("seller_id"))
    )


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and compute their cumulative share."""
    return products.revenue_concentration(
        order_lines(load_shop(spark, data_dir).narrowed("product_id"))
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in delivered orders, with their lift."""
    return products.bought_together(
        order_lines(load_shop(spark, data_dir).narrowed("product_id"))
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return products.copurchase_rank(
        order_lines(load_shop(spark, data_dir).narrowed("product_id"))
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products in the raw order items, with estimated row counts."""
    return products.frequent_products(load_shop_table(spark, data_dir, ORDER_ITEMS))


def delivery_times_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days to delivery and the late delivery rate per state and month."""
    return delivery.delivery_times(
        delivered_orders(load_shop(spark, data_dir).narrowed(ESTIMATED_DELIVERY_AT))
    )


def open_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily delivery backlog for each state."""
    return delivery.daily_backlog(
        delivered_orders(load_shop(spark, data_dir).narrowed(ESTIMATED_DELIVERY_AT))
    )
