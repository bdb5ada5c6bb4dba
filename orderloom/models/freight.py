"""Impute freight so that order lines with a missing or malformed value do not have to be dropped."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, log1p, when

from orderloom.functions.amounts import is_finite
from orderloom.functions.places import state_code, zip_region
from orderloom.models.effects import GroupEffects
from orderloom.operators.joins import lookup_join
from orderloom.plans.cleaning import (
    validate_and_deduplicate,
    clean_customers,
    clean_orders,
    cast_amounts,
)
from orderloom.schema import ORDER_ITEMS, PURCHASED_AT
from orderloom.sinks.scratch import materialize
from orderloom.sources.tables import Shop

# Freight is roughly distance times size, so these effects are additive on a log scale. Price is a proxy
# for the size of an unseen product; zip region is a proxy for distance when the state is invalid.
_FACTORS = {
    "state": 3,
    "price_band": 10,
    "region": 30,
    "seller_id": 30,
    "product_id": 1,
}


def estimate_freight(shop: Shop, cutoff: date) -> DataFrame:
    """Train on order lines with valid freight purchased before ``cutoff``, and predict freight for the rest.

    ``freight_value`` is the line's actual freight if it is finite and non-negative, otherwise null.
    """
    shop = shop.narrowed("seller_id", "customer_zip_code_prefix")
    orders = lookup_join(
        clean_orders(shop.orders), clean_customers(shop.customers), "customer_id"
    ).select(
        "order_id",
        (col(PURCHASED_AT) < cutoff).alias("is_early"),
        state_code("customer_state").alias("state"),
        zip_region("customer_zip_code_prefix").alias("region"),
    )
    items = cast_amounts(validate_and_deduplicate(shop.order_items, ORDER_ITEMS)).where(
        is_finite("price")
    )
    valid_freight = when(
        is_finite("freight_value") & (col("freight_value") >= 0), col("freight_value")
    )
    lines = lookup_join(
        items.withColumn("freight_value", valid_freight), orders, "order_id"
    ).withColumns(
        {
            "price_band": expr("floor(2 * log1p(abs(price)))"),
            "is_training": expr("is_early <=> true AND freight_value IS NOT NULL"),
        }
    )
    lines = materialize(lines.drop("price", "is_early"), "freight-lines")

    model = GroupEffects(
        lines.where("is_training").withColumn("target", log1p("freight_value")),
        "target",
        _FACTORS,
    )
    predictions = model.predict(lines.where("NOT is_training"), "estimate")
    return predictions.selectExpr(
        *ORDER_ITEMS.key, "freight_value", "expm1(estimate) AS predicted_freight"
    )
