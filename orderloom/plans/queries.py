"""Transformation stages, each exposed as a query over the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.plans import cleaning
from orderloom.plans.order_lines import order_lines
from orderloom.schema import CUSTOMERS, DELIVERED, ORDER_ITEMS, ORDERS
from orderloom.sources.tables import load_shop, load_shop_table


def cast_item_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw item with numeric price and freight, and a total that treats missing amounts as zero."""
    items = load_shop_table(spark, data_dir, ORDER_ITEMS).select(
        *ORDER_ITEMS.key, *ORDER_ITEMS.amounts
    )
    return cleaning.with_total_value(cleaning.cast_amounts(items))


def cast_order_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw order with its five time columns cast to timestamps. Unparseable values become null."""
    return cleaning.cast_timestamps(
        load_shop_table(spark, data_dir, ORDERS).select("order_id", *ORDERS.times),
        ORDERS,
    )


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer account, with the state in uppercase."""
    return cleaning.clean_customers(load_shop_table(spark, data_dir, CUSTOMERS))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per order, with ``is_delivered`` flagging those that pass the status filter."""
    orders = cleaning.clean_orders(load_shop_table(spark, data_dir, ORDERS))
    return orders.withColumn("is_delivered", col("order_status").eqNullSafe(DELIVERED))


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per order line with valid amounts, before any join."""
    return cleaning.clean_order_items(load_shop_table(spark, data_dir, ORDER_ITEMS))


def order_lines_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered order lines with all item, order and customer columns. Writes no output."""
    return order_lines(load_shop(spark, data_dir))
