"""Check approximate and nondeterministic queries against exact results, within each query's error bounds."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from orderloom.quality.uploads import estimate_order_overlap
from orderloom.reports import buyers, products
from orderloom.reports.published import MEASURES, PERCENTILES
from orderloom.sources.uploads import Uploads
from tests import brute_force
from tests.support import run_reference_sql, collect_sorted_rows, table

parametrize_datasets = pytest.mark.parametrize("dataset", ["sample", "awkward"])


@parametrize_datasets
@pytest.mark.parametrize("name", ["preview_published"])
def test_preview_returns_ten_published_rows(result, data_dir):
    assert result.num_rows == 10
    assert Counter(collect_sorted_rows(result)) <= Counter(
        collect_sorted_rows(run_reference_sql(data_dir, "orders_transformed"))
    )


@parametrize_datasets
@pytest.mark.parametrize("name", ["approx_distinct_buyers"])
def test_buyer_estimates_are_within_five_percent(result, data_dir):
    exact_sql = """SELECT ['month', 'state', '', 'total'][grouping(customer_state, month) + 1] AS grain,
                      customer_state, month, count(*) AS n_items, count(DISTINCT customer_unique_id) AS n_buyers
               FROM (SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month FROM result)
               WHERE month IS NOT NULL AND customer_unique_id IS NOT NULL
               GROUP BY ROLLUP (customer_state, month)"""
    for actual, expected in zip(
        collect_sorted_rows(result),
        collect_sorted_rows(run_reference_sql(data_dir, "order_lines_wide", exact_sql)),
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert actual[4] == pytest.approx(expected[4], rel=0.05)


@parametrize_datasets
@pytest.mark.parametrize("name", ["approx_value_quantiles"])
def test_quantiles_are_observed_values_within_one_percent_rank_error(result, data_dir):
    lines_pdf = run_reference_sql(data_dir, "finite_lines").to_pandas()
    lines_by_state = dict(iter(lines_pdf.groupby("customer_state")))
    assert result.num_rows == len(lines_by_state) * len(MEASURES) * len(PERCENTILES)
    for state, measure, percentile, n_items, estimate in collect_sorted_rows(result):
        values = lines_by_state[state][measure].to_numpy()
        assert n_items == len(values) and estimate in values
        assert np.mean(values <= estimate) >= (percentile - 1) / 100
        assert np.mean(values < estimate) <= (percentile + 1) / 100


@parametrize_datasets
@pytest.mark.parametrize("name", ["approx_frequent_products"])
def test_frequent_products_have_no_false_negatives(result, data_dir):
    counts_sql = "SELECT product_id, count(*) FROM shop_order_items WHERE product_id IS NOT NULL GROUP BY ALL"
    exact_counts = Counter(
        dict(
            collect_sorted_rows(run_reference_sql(data_dir, "chosen_items", counts_sql))
        )
    )
    estimates = {
        product: estimate for product, estimate, _ in collect_sorted_rows(result)
    }
    assert set(result["total_rows"].to_pylist()) == {exact_counts.total()}
    assert {
        product
        for product, n in exact_counts.items()
        if n >= 0.003 * exact_counts.total()
    } <= set(estimates)
    for product, estimate in estimates.items():
        assert exact_counts[product] >= 0.002 * exact_counts.total()
        assert abs(estimate - exact_counts[product]) <= 0.001 * exact_counts.total()


@parametrize_datasets
@pytest.mark.parametrize("name", ["approx_upload_overlap"])
def test_overlap_of_small_uploads_is_exact(result, data_dir):
    order_ids = defaultdict(set)
    for snapshot, order_id, *_ in collect_sorted_rows(
        run_reference_sql(data_dir, "scan_upload_orders")
    ):
        if order_id is not None:
            order_ids[snapshot].add(order_id)
    expected = [
        (a, b, len(order_ids[a]), len(order_ids[b]), len(order_ids[a] & order_ids[b]))
        for a, b in combinations(sorted(order_ids), 2)
    ]
    assert collect_sorted_rows(result) == expected


@parametrize_datasets
@pytest.mark.parametrize("name", ["product_copurchase_rank"])
def test_page_rank_matches_reference_within_tolerance(result, data_dir):
    baskets = run_reference_sql(
        data_dir, "order_lines_wide", "SELECT order_id, product_id FROM result"
    )
    weights = brute_force.edge_weights(collect_sorted_rows(baskets))
    assert {
        product: degree for product, degree, _ in collect_sorted_rows(result)
    } == Counter(product for product, _ in weights)
    scores = {product: score for product, _, score in collect_sorted_rows(result)}
    assert scores == pytest.approx(brute_force.page_rank(weights), rel=1e-3)


def test_error_bounds_hold_when_input_far_exceeds_sketch_capacity(spark):
    large_df = spark.range(0, 400_000, 1, 8)

    items_df = large_df.selectExpr(
        "IF(id < 1200, 'often', IF(id < 1990, 'rare', string(id))) AS product_id"
    )
    ((product, estimate, _),) = collect_sorted_rows(
        products.frequent_products(items_df)
    )
    assert product == "often" and abs(estimate - 1200) <= 400

    orders_df = large_df.selectExpr(
        "1 AS n_items",
        "string(id % 7) AS customer_state",
        "string(id % 150000) AS customer_unique_id",
        "timestamp_seconds(id * 20) AS order_purchase_timestamp",
    )
    total_row = (
        buyers.estimate_distinct_buyers(buyers.buyer_sketches(orders_df))
        .where("grain = 'total'")
        .first()
    )
    assert total_row.approx_buyers == pytest.approx(150_000, rel=0.05)

    files = [(0, "a", "orders", "order_id"), (1, "b", "orders", "order_id")]
    uploads = Uploads(
        table(
            spark,
            "file_id bigint, snapshot string, table_name string, header string",
            files,
        ),
        large_df.select(
            col("id").alias("line_id"),
            expr("id DIV 200000 file_id"),
            expr("string(id % 320000) line"),
        ),
    )
    ((_, _, *estimates),) = collect_sorted_rows(estimate_order_overlap(uploads))
    assert estimates == pytest.approx([200_000, 200_000, 80_000], rel=0.05)
