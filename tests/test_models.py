"""Test that the models beat naive baselines on held-out data and handle dirty input."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from orderloom.functions.times import parse_time
from orderloom.errors import NotConverged
from orderloom.models.forecast import forecast_revenue
from orderloom.models.freight import estimate_freight
from orderloom.models.lateness import predict_late_risk
from orderloom.models.queries import FORECAST_START, TRAINING_CUTOFF
from orderloom.models.recommendations import recommend
from orderloom.models.segments import segment_buyers
from orderloom.plans.cleaning import validate_and_deduplicate
from orderloom.plans.order_lines import order_lines, orders_with_totals
from orderloom.schema import APPROVED_AT, DELIVERED_AT, PURCHASED_AT, SHIPPED_AT
from orderloom.sinks.scratch import materialize
from orderloom.sources.tables import Shop, load_shop
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    collect_sorted_rows,
    table,
)

# The "awkward" dataset is random, so it only tests the structure of a result, not its accuracy.
parametrize_datasets = pytest.mark.parametrize(
    "dataset", ["sample", "large", "awkward"]
)
parametrize_awkward_dataset = pytest.mark.parametrize("dataset", ["awkward"])


@pytest.fixture(scope="module")
def shop(spark, data_dirs) -> Shop:
    """Return the "awkward" dataset deduplicated, so modifying a value cannot change which duplicate is kept."""
    raw_shop = load_shop(spark, data_dirs["awkward"])
    return Shop(
        *(
            materialize(validate_and_deduplicate(df, rules), rules.name)
            for df, rules in raw_shop.with_rules()
        )
    )


@parametrize_datasets
@pytest.mark.parametrize("name", ["late_delivery_risk"])
def test_late_orders_have_higher_predicted_risk(result, data_dir, dataset):
    labels_sql = f"""SELECT order_id, order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
                   FROM result SEMI JOIN shop_customers USING (customer_id)
                   WHERE is_delivered AND is_late IS NOT NULL AND order_purchase_timestamp >= '{TRAINING_CUTOFF}'"""
    assert_tables_equal(
        result.drop_columns("late_probability"),
        run_reference_sql(data_dir, "clean_orders", labels_sql),
    )
    orders = result.to_pandas()
    assert orders.late_probability.between(0, 1).all()
    if dataset != "awkward":
        n_late = orders.is_late.sum()
        n_on_time = (~orders.is_late).sum()
        roc_auc = (
            orders.late_probability.rank()[orders.is_late].mean() - (n_late + 1) / 2
        ) / n_on_time
        print(f"area under ROC {roc_auc:.3f}")
        assert roc_auc >= 0.62


@parametrize_datasets
@pytest.mark.parametrize("name", ["freight_imputation"])
def test_freight_estimates_beat_constant_baseline(result, data_dir, dataset):
    assert_tables_equal(
        result.drop_columns("predicted_freight"),
        run_reference_sql(data_dir, "lines_needing_freight"),
    )
    lines = result.to_pandas()
    assert not lines.duplicated(["order_id", "order_item_id"]).any()
    assert lines.freight_value.isna().any()
    assert (np.isfinite(lines.predicted_freight) & (lines.predicted_freight >= 0)).all()
    if dataset != "awkward":
        labeled = lines.dropna(subset="freight_value")
        mae = (labeled.predicted_freight - labeled.freight_value).abs().mean()
        baseline_mae = (
            (labeled.freight_value.median() - labeled.freight_value).abs().mean()
        )
        print(f"error relative to a constant {mae / baseline_mae:.3f}")
        assert mae <= 0.75 * baseline_mae


@parametrize_datasets
@pytest.mark.parametrize("name", ["customer_segments"])
def test_segments_are_compact_and_ordered_by_spend(result, data_dir, dataset):
    features_sql = (
        "SELECT customer_unique_id, recency_days, n_orders, total_revenue FROM result"
    )
    assert_tables_equal(
        result.drop_columns("segment"),
        run_reference_sql(data_dir, "customer_lifetime_value", features_sql),
    )
    buyers = result.to_pandas()
    mean_spend = buyers.groupby("segment").total_revenue.mean()
    assert (
        list(mean_spend.index) == [1, 2, 3, 4, 5] and mean_spend.is_monotonic_increasing
    )
    if dataset != "awkward":
        points = np.column_stack(
            [
                buyers.recency_days,
                np.log(buyers.n_orders),
                np.log1p(buyers.total_revenue.clip(0)),
            ]
        )
        points, labels = (points - points.mean(axis=0)) / points.std(
            axis=0
        ), buyers.segment.to_numpy() - 1
        distances = np.column_stack(
            [
                ((points - points[labels == k].mean(axis=0)) ** 2).sum(axis=1)
                for k in range(5)
            ]
        )
        unexplained_variance_ratio = (
            distances[np.arange(len(labels)), labels].sum() / (points**2).sum()
        )
        print(f"variance left within segments {unexplained_variance_ratio:.3f}")
        assert unexplained_variance_ratio <= 0.4
        assert np.mean(distances.argmin(axis=1) == labels) >= 0.95


@parametrize_datasets
@pytest.mark.parametrize("name", ["product_recommendations"])
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    result, data_dir, dataset
):
    purchases_sql = f"""SELECT DISTINCT customer_unique_id, product_id, order_purchase_timestamp < '{TRAINING_CUTOFF}' early
                    FROM result WHERE customer_unique_id IS NOT NULL AND product_id IS NOT NULL AND early IS NOT NULL"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(dict)
    for buyer, product, is_train in collect_sorted_rows(
        run_reference_sql(data_dir, "order_lines_wide", purchases_sql)
    ):
        (train if is_train else holdout)[buyer].add(product)
    for buyer, rank, product in collect_sorted_rows(result):
        recommendations[buyer][product] = rank
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )

    assert recommendations.keys() == {
        buyer for buyer, products in train.items() if len(products) < len(buyer_counts)
    }
    for buyer, ranks in recommendations.items():
        assert list(ranks.values()) == list(
            range(1, 1 + min(10, len(buyer_counts) - len(train[buyer])))
        )
        assert all(
            product in buyer_counts and product not in train[buyer] for product in ranks
        )
    if dataset != "awkward":
        bestsellers = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        baseline = {
            buyer: set(islice((p for p in bestsellers if p not in train[buyer]), 10))
            for buyer in recommendations
        }
        hits, baseline_hits = (
            sum(bool(holdout[b].intersection(top_k[b])) for b in top_k)
            for top_k in (recommendations, baseline)
        )
        print(f"hits {hits} against {baseline_hits}")
        assert hits > baseline_hits


@parametrize_datasets
@pytest.mark.parametrize("name", ["state_revenue_forecast"])
def test_forecast_beats_seasonal_naive_baseline(result, data_dir, dataset):
    daily_sql = """SELECT customer_state, bought_at::DATE, round(sum(total_value), 2)
               FROM result WHERE bought_at IS NOT NULL GROUP BY ALL"""
    revenue = {
        (state, day): amount
        for state, day, amount in collect_sorted_rows(
            run_reference_sql(data_dir, "finite_lines", daily_sql)
        )
    }
    states = sorted({state for state, day in revenue if day < FORECAST_START})
    days = [FORECAST_START + timedelta(days=offset) for offset in range(28)]
    assert [row[:2] for row in collect_sorted_rows(result)] == [
        (state, day) for state in states for day in days
    ]

    squared_error = baseline_squared_error = 0
    for state, day, actual, forecast in collect_sorted_rows(result):
        assert actual == pytest.approx(revenue.get((state, day), 0))
        assert 0 <= forecast < np.inf
        same_weekday = FORECAST_START + timedelta(
            days=(day - FORECAST_START).days % 7 - 7
        )
        squared_error += (forecast - actual) ** 2
        baseline_squared_error += (revenue.get((state, same_weekday), 0) - actual) ** 2
    if dataset != "awkward":
        print(
            f"squared error relative to the last week {squared_error / baseline_squared_error:.3f}"
        )
        assert squared_error <= baseline_squared_error


@pytest.mark.parametrize(
    ("spends", "segments"),
    [([5.0] * 3, [1, 1, 1]), ([90.0, 5.0, 5.0, -1.0], [3, 2, 2, 1])],
)
def test_segment_count_does_not_exceed_distinct_feature_vectors(
    spark, spends, segments
):
    schema = "customer_unique_id string, recency_days int, n_orders bigint, total_revenue double"
    buyers = table(
        spark, schema, [(str(n), 7, 3, spend) for n, spend in enumerate(spends)]
    )
    assert [row[-1] for row in collect_sorted_rows(segment_buyers(buyers))] == segments


@parametrize_awkward_dataset
@pytest.mark.parametrize("name", ["late_delivery_risk"])
def test_late_risk_has_no_leakage_from_post_purchase_events(
    spark, result, data_dir, shop
):
    is_holdout = (parse_time(PURCHASED_AT) >= TRAINING_CUTOFF) & parse_time(
        DELIVERED_AT
    ).isNotNull()
    milestone_columns = (APPROVED_AT, SHIPPED_AT, DELIVERED_AT)
    delayed = {
        name: when(is_holdout, "2030-01-01").otherwise(col(name))
        for name in milestone_columns
    }
    predictions = predict_late_risk(
        load_shop(spark, data_dir)._replace(orders=shop.orders.withColumns(delayed)),
        TRAINING_CUTOFF,
    )
    assert dict(collect_sorted_rows(predictions.drop("is_late"))) == pytest.approx(
        dict(collect_sorted_rows(result.drop_columns("is_late")))
    )


@parametrize_awkward_dataset
@pytest.mark.parametrize("name", ["freight_imputation"])
def test_freight_estimates_have_no_target_leakage(result, shop):
    holdout_ids = [
        order_id
        for order_id, *_ in collect_sorted_rows(
            shop.orders.where(parse_time(PURCHASED_AT) >= TRAINING_CUTOFF)
        )
    ]
    freight = when(col("order_id").isin(holdout_ids), "999").otherwise(
        col("freight_value")
    )
    modified_shop = shop._replace(
        order_items=shop.order_items.withColumn("freight_value", freight)
    )
    assert_tables_equal(
        estimate_freight(modified_shop, TRAINING_CUTOFF).drop("freight_value"),
        result.drop_columns("freight_value"),
    )


@parametrize_awkward_dataset
@pytest.mark.parametrize("name", ["product_recommendations"])
def test_recommendations_have_no_leakage_from_holdout_purchases(result, shop):
    assert_tables_equal(
        recommend(
            order_lines(shop).where(col(PURCHASED_AT) < TRAINING_CUTOFF),
            TRAINING_CUTOFF,
        ),
        result,
    )


@parametrize_awkward_dataset
@pytest.mark.parametrize("name", ["state_revenue_forecast"])
def test_forecast_has_no_leakage_from_forecast_period(result, shop):
    forecast = forecast_revenue(
        orders_with_totals(shop).where(col(PURCHASED_AT) < FORECAST_START),
        FORECAST_START,
    )
    assert_tables_equal(
        forecast.drop("actual_revenue"), result.drop_columns("actual_revenue")
    )


def test_recommendations_stay_personalized_despite_buyer_with_100_000_products(spark):
    guest_df = spark.range(100_000).selectExpr(
        "'guest' AS customer_unique_id", "string(id) AS product_id"
    )
    baskets = [
        *(["tea", "cup", "pot"] for _ in range(3)),
        ["tea", "cup"],
        *(["saw", "axe"] for _ in range(9)),
    ]
    others_df = table(
        spark,
        guest_df.schema.toDDL(),
        [(str(n), item) for n, items in enumerate(baskets) for item in items],
    )
    recommendations = recommend(
        guest_df.union(others_df).withColumn(PURCHASED_AT, timestamp_seconds(lit(0))),
        TRAINING_CUTOFF,
        3,
    )
    assert collect_sorted_rows(
        recommendations.where("customer_unique_id IN ('3', 'guest')")
    ) == [
        *(
            ("3", rank, product)
            for rank, product in enumerate(["pot", "axe", "saw"], 1)
        ),
        *(
            ("guest", rank, product)
            for rank, product in enumerate(["axe", "saw", "cup"], 1)
        ),
    ]


def test_segmentation_raises_when_not_converged(spark):
    columns = (
        "string(id) AS customer_unique_id",
        "int(id) AS recency_days",
        "1 + id % 7 AS n_orders",
    )
    with pytest.raises(NotConverged):
        segment_buyers(
            spark.range(500).selectExpr(*columns, "double(id % 31) AS total_revenue"),
            max_passes=1,
        )
