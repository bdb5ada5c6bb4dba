"""Customer and city matching queries over the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.customers.cities import (
    resolve_cities,
    revenue_by_resolved_city,
    find_spelling_variants,
)
from orderloom.customers.identity import build_identity_groups
from orderloom.plans.cleaning import clean_customers
from orderloom.plans.order_lines import orders_with_totals
from orderloom.schema import CUSTOMERS
from orderloom.sources.tables import load_shop, load_shop_table, narrowed


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by shared person ids."""
    return build_identity_groups(load_shop_table(spark, data_dir, CUSTOMERS))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the spelling variants that split a city in the revenue report to the preferred spelling."""
    return find_spelling_variants(
        clean_customers(
            narrowed(load_shop_table(spark, data_dir, CUSTOMERS), CUSTOMERS)
        )
    )


def city_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's city to its canonical name, handling typos, suffixes and annotations."""
    return resolve_cities(clean_customers(load_shop_table(spark, data_dir, CUSTOMERS)))


def resolved_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue per resolved city, along with the portion reported under other spellings."""
    shop = load_shop(spark, data_dir)
    return revenue_by_resolved_city(
        orders_with_totals(shop.narrowed()),
        resolve_cities(clean_customers(shop.customers)),
    )
