"""Predict, at purchase time, the probability that an order arrives after its estimated delivery date."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    expr,
    greatest,
    lit,
    log1p,
    month,
    when,
)

from orderloom.functions.places import state_code, zip_region
from orderloom.functions.times import MICROS_PER_DAY, truncate_to_day, micros_between
from orderloom.models.effects import GroupEffects
from orderloom.operators.joins import lookup_join
from orderloom.plans.order_lines import delivered_orders
from orderloom.reports.delivery import is_late
from orderloom.schema import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED_AT,
)
from orderloom.session import run_concurrently
from orderloom.sinks.scratch import materialize, materialize_with_metric
from orderloom.sources.tables import Shop

# ``GroupEffects`` factors and prior weights for the two delivery stages.
_HANDOVER_FACTORS = {"seller_id": 5}
_TRANSIT_FACTORS = {"state": 3, "month": 10, "region": 30}

# The last feature is the time left for the carrier after the seller's handover.
_FEATURES = (
    "transit",
    "handover",
    "log1p(n_sellers)",
    "log1p(days_promised)",
    "log1p(greatest(days_promised - expm1(handover), 0))",
)


def predict_late_risk(shop: Shop, cutoff: date) -> DataFrame:
    """Train on delivered orders purchased before ``cutoff``; return predicted risk and actual outcome for the rest.

    Durations carry much more signal about a seller or region than the binary late label. Handover time
    is therefore modeled per seller, and transit time per location and month. A logistic regression then
    combines both predictions with the promised lead time.
    """
    orders, (n_training, n_late) = materialize_with_metric(
        _orders(shop, cutoff),
        "orders",
        expr("struct(count_if(is_training), count_if(is_training AND is_late))"),
    )
    if n_late in (0, n_training):
        base_rate = lit((n_late + 1) / (n_training + 2))
        return orders.where("NOT is_training").select(
            "order_id", "is_late", base_rate.alias("late_probability")
        )

    features_df = _with_expected_days(orders, shop.order_items)
    features = [expr(feature) for feature in _FEATURES]
    train_df = features_df.where("is_training").select(
        array_to_vector(array(*features)).alias("features"),
        expr("double(is_late) AS label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(train_df)
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        feature * weight for feature, weight in zip(features, weights, strict=True)
    )
    late_probability = (1 / (1 + exp(-log_odds))).alias("late_probability")
    return features_df.where("NOT is_training").select(
        "order_id", "is_late", late_probability
    )


def _orders(shop: Shop, cutoff: date) -> DataFrame:
    """Return each order's purchase-time features and label. Stage durations are set for training orders only."""
    is_training = col(PURCHASED_AT) < cutoff

    def log1p_days_between(start_col: str, end_col: str) -> Column:
        days = micros_between(start_col, end_col) / MICROS_PER_DAY
        return when(is_training & (days >= 0), log1p(days))

    deadline = (truncate_to_day(ESTIMATED_DELIVERY_AT) + 1).cast("timestamp")
    orders = delivered_orders(
        shop.narrowed(ESTIMATED_DELIVERY_AT, "customer_zip_code_prefix")
    ).select(
        "order_id",
        is_training.alias("is_training"),
        is_late().alias("is_late"),
        state_code("customer_state").alias("state"),
        zip_region("customer_zip_code_prefix").alias("region"),
        month(PURCHASED_AT).alias("month"),
        greatest(
            micros_between(PURCHASED_AT, deadline) / MICROS_PER_DAY, lit(0.0)
        ).alias("days_promised"),
        log1p_days_between(PURCHASED_AT, SHIPPED_AT).alias("actual_handover"),
        log1p_days_between(SHIPPED_AT, DELIVERED_AT).alias("actual_transit"),
    )
    return orders.where("is_training IS NOT NULL AND is_late IS NOT NULL")


def _with_expected_days(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add log-scale ``transit`` and ``handover`` predictions. Handover is the maximum across an order's sellers."""

    def predict_transit() -> DataFrame:
        return GroupEffects(orders, "actual_transit", _TRANSIT_FACTORS).predict(
            orders, "transit"
        )

    def predict_handover() -> DataFrame:
        sellers = (
            items.select("order_id", "seller_id")
            .union(orders.selectExpr("order_id", "NULL"))
            .distinct()
        )
        sellers = materialize(
            lookup_join(
                sellers, orders.select("order_id", "actual_handover"), "order_id"
            ),
            "sellers",
        )
        predictions = GroupEffects(
            sellers, "actual_handover", _HANDOVER_FACTORS
        ).predict(sellers, "handover")
        max_handover = "coalesce(max(handover) FILTER (WHERE seller_id IS NOT NULL), max(handover)) AS handover"
        return predictions.groupBy("order_id").agg(
            expr(max_handover), count("seller_id").alias("n_sellers")
        )

    transit, handover = run_concurrently(
        orders.sparkSession, lambda task: task(), (predict_transit, predict_handover)
    )
    return materialize(transit.join(handover, "order_id"), "examples")
