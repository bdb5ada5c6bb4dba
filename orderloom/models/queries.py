"""Query entry points that run each model on the raw tables in ``data_dir``.

The cutoff dates hold out part of the 2024 data so that predictions can be compared with actuals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.models.forecast import forecast_revenue
from orderloom.models.freight import estimate_freight
from orderloom.models.lateness import predict_late_risk
from orderloom.models.recommendations import recommend
from orderloom.models.segments import segment_buyers
from orderloom.plans.order_lines import order_lines, orders_with_totals
from orderloom.reports.buyers import BUYER_KEY, lifetime_value
from orderloom.sources.tables import load_shop

TRAINING_CUTOFF = date(2024, 7, 1)
FORECAST_START = date(2024, 9, 30)


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, at purchase time, the probability that an order arrives after its estimated delivery date."""
    return predict_late_risk(load_shop(spark, data_dir), TRAINING_CUTOFF)


def freight_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate freight for order lines where it is missing or malformed, and for lines after the cutoff."""
    return estimate_freight(load_shop(spark, data_dir), TRAINING_CUTOFF)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_buyers(
        lifetime_value(
            orders_with_totals(load_shop(spark, data_dir).narrowed(BUYER_KEY))
        )
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products that each buyer has not purchased, based on all buyers' purchase history."""
    return recommend(
        order_lines(load_shop(spark, data_dir).narrowed(BUYER_KEY, "product_id")),
        TRAINING_CUTOFF,
    )


def state_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of daily revenue per state, alongside actual revenue."""
    return forecast_revenue(
        orders_with_totals(load_shop(spark, data_dir).narrowed()), FORECAST_START
    )
