"""Tests for the cleaning transformation's output on synthetic data and for its physical plan."""

import math
from collections import Counter
from datetime import datetime

import pytest

from orderloom.errors import MissingColumns
from orderloom.operators.dedupe import flag_min_per_key
from orderloom.plans import cleaning
from orderloom.plans.accounting import AuditedOrderLines
from orderloom.plans.order_lines import order_lines, published_lines, orders_with_totals
from orderloom.schema import PUBLISHED_SCHEMA
from orderloom.session import temporary_settings
from orderloom.sources.tables import Shop, load_shop
from tests.support import (
    SMALL_DATA_SKEW_SETTINGS,
    assert_tables_equal,
    get_final_plan,
    collect_sorted_rows,
    make_shop,
    table,
    work_done,
)

CUSTOMERS = [
    ("c1", "porto alto", "qo"),
    ("c1", "vila nova", "JO"),
    ("c2", None, None),
    (None, "nowhere", "XX"),
]
ORDERS = [
    ("o1", "c1", "delivered", "2024-01-05 10:00:00"),
    ("o2", "c2", "delivered", "last week"),
    ("o3", "c1", "delivered", "2024-01-06"),
    ("o3", "c1", "approved", "2024-01-06"),
    ("o4", "c1", "Delivered", "2024-01-07"),
    ("o5", "stranger", "delivered", "2024-01-08"),
    ("o6", None, "delivered", "2024-01-09"),
    (None, None, "delivered", "2024-01-09"),
]
ITEMS = [
    *(
        ("o1", 1, "10.00", "2.50"),
        ("o1", 2, "10.00", "2.50"),
        ("o1", 2, "10.00", "2.50"),
    ),
    *(
        ("o1", 3, "$ 5", "1"),
        ("o1", 3, "5", "1"),
        ("o1", 4, "NaN", "1"),
        ("o1", 5, "5", None),
        ("o1", 6, None, "1"),
    ),
    *(
        ("o2", None, "Infinity", "-1"),
        ("o3", 1, "1", "1"),
        ("o4", 1, "1", "1"),
        ("o5", 1, "1", "1"),
    ),
    ("o6", 1, "1", "1"),
]


@pytest.fixture(scope="module")
def shop(spark):
    return make_shop(spark, CUSTOMERS, ORDERS, ITEMS)


def test_deduplicates_before_filtering_on_status_and_amounts(shop):
    o1_line = (
        "o1",
        "c1",
        "porto alto",
        "QO",
        "delivered",
        datetime(2024, 1, 5, 10),
        10.0,
        2.5,
        12.5,
    )
    lines_df = published_lines(shop)
    assert lines_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in PUBLISHED_SCHEMA
    ]
    assert collect_sorted_rows(lines_df) == [
        o1_line,
        o1_line,
        ("o2", "c2", None, "", "delivered", None, math.inf, -1.0, math.inf),
    ]


def test_status_filter_is_configurable(shop):
    assert collect_sorted_rows(
        order_lines(shop, ["approved", "Delivered"]).select("order_id")
    ) == [("o3",), ("o4",)]
    assert order_lines(shop, ["canceled"]).isEmpty()


def test_audit_reports_row_counts_per_rule(shop):
    counts = {
        f"{name} {rule} {column}".strip(): n
        for name, rule, column, n in collect_sorted_rows(
            AuditedOrderLines(shop).report()
        )
    }
    assert counts == {
        "customers input": 4,
        "customers validated": 4,
        "customers duplicate": 1,
        "orders input": 8,
        "orders null order_id": 1,
        "orders null customer_id": 2,
        "orders validated": 6,
        "orders duplicate": 1,
        "orders delivered": 3,
        "order_items input": 13,
        "order_items null order_id": 0,
        "order_items null price": 1,
        "order_items validated": 12,
        "order_items duplicate": 2,
        "order_items malformed price": 1,
        "order_items malformed freight_value": 1,
        "orders_transformed joined": 3,
    }


@pytest.mark.parametrize("transform", [order_lines, published_lines, AuditedOrderLines])
def test_missing_column_is_reported_before_reading_data(shop, transform):
    with pytest.raises(MissingColumns, match=r"\[orders\].*order_status"):
        transform(shop._replace(orders=shop.orders.drop("order_status")))


def test_cleans_already_typed_input(spark):
    rows = [(1, 1, 10.5, 2), (1, 2, math.nan, 2), (1, 3, 1e-7, 0)]
    typed_df = table(
        spark, "order_id int, order_item_id int, price double, freight_value int", rows
    )
    assert collect_sorted_rows(cleaning.clean_order_items(typed_df)) == [
        (1, 1, 10.5, 2.0, 12.5),
        (1, 3, 1e-7, 0.0, 0.0),
    ]


def test_lines_and_audit_counts_share_one_column_pruned_scan_per_table(
    spark, data_dirs
):
    plan = get_final_plan(
        AuditedOrderLines(load_shop(spark, data_dirs["sample"])).report()
    )
    assert plan.count("FileScan") == 3
    assert not any(
        name in plan
        for name in ("seller_id", "order_approved_at", "customer_unique_id", "Python")
    )


def test_null_filters_are_pushed_down_to_scan(spark, data_dirs):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(published_lines(load_shop(spark, data_dirs["sample"])))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(price)]" in plan


def test_order_totals_use_six_shuffles_and_skew_join_for_hot_customer(
    spark, as_on_a_cluster
):
    ids_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "md5(string(id)) AS order_id"
    )
    shop = Shop(
        ids_df.selectExpr(
            "string(id) AS customer_id",
            "'lima' AS customer_city",
            "'QO' AS customer_state",
        ),
        ids_df.selectExpr(
            "order_id",
            "string(IF(id % 3 = 0, 0, id)) AS customer_id",
            "'delivered' AS order_status",
            "string(NULL) AS order_purchase_timestamp",
        ),
        ids_df.selectExpr(
            "order_id", "1L AS order_item_id", "'1' AS price", "'1' AS freight_value"
        ),
    )
    with temporary_settings(spark, SMALL_DATA_SKEW_SETTINGS):
        plan = get_final_plan(orders_with_totals(shop))
    assert plan.count("Exchange hashpartitioning") == 6
    assert "skew=true" in plan


def test_deduplication_does_not_shuffle_rows_with_unique_keys(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("least(id, 998) AS key", "id AS value")
    flagged_df = flag_min_per_key(df, ["key"], ["value"], "chosen")
    assert collect_sorted_rows(flagged_df.where("NOT chosen").select("value")) == [
        (999,)
    ]
    _, unique_rows_plan = get_final_plan(flagged_df).split("LeftAnti")
    assert "Exchange hashpartitioning" not in unique_rows_plan


def make_large_shop(spark, order_id_expr: str, item_id_expr: str) -> Shop:
    """Build a ``Shop`` with 3,000 delivered orders and 30,000 order items.

    ``order_id_expr`` and ``item_id_expr`` are SQL expressions that derive each item's key from its ``id``.
    """
    orders = [(str(n), "c", "delivered", None) for n in range(3000)]
    items_df = spark.range(0, 30_000, 1, 8).selectExpr(
        f"string({order_id_expr}) AS order_id",
        f"{item_id_expr} AS order_item_id",
        "md5(string(id)) AS product_id",
        "'1' AS price",
        "'1' AS freight_value",
    )
    return make_shop(spark, [("c", "lima", "QO")], orders, [])._replace(
        order_items=items_df
    )


def test_wide_items_are_shuffled_once(spark, as_on_a_cluster):
    shop = make_large_shop(spark, "id % 3000", "id")
    with work_done(spark) as metrics:
        assert order_lines(shop, wide_items=True).toArrow().num_rows == 30_000
    assert metrics["rows_shuffled"] < 45_000


def test_wide_items_of_hot_order_are_spread_across_partitions(spark, as_on_a_cluster):
    shop = make_large_shop(spark, "IF(id % 3 = 0, 0, id % 3000)", "id")
    with temporary_settings(spark, SMALL_DATA_SKEW_SETTINGS):
        lines_df = order_lines(shop, wide_items=True).selectExpr(
            "spark_partition_id()", "product_id"
        )
        rows_per_partition = Counter(
            partition_id for partition_id, _ in collect_sorted_rows(lines_df)
        )
    assert rows_per_partition.total() == 30_000
    assert max(rows_per_partition.values()) < 5_000


def test_heavily_duplicated_wide_item_is_deduplicated_before_shuffle(
    spark, as_on_a_cluster
):
    shop = make_large_shop(spark, "IF(id < 3000, id, 0)", "1L")
    with work_done(spark) as metrics:
        assert order_lines(shop, wide_items=True).toArrow().num_rows == 3000
    assert metrics["rows_shuffled"] < 15_000


def test_wide_items_match_default_output_for_nulls_duplicates_and_empty_tables(
    spark, as_on_a_cluster
):
    # Reuse the same synthetic dirty lines for hundreds of regular orders, and repeat them many times for one hot order.
    dirty_lines = [*(item[1:] for item in ITEMS), (None, "7", None)]
    orders = [
        *ORDERS,
        *((str(n), *ORDERS[n % len(ORDERS)][1:]) for n in range(400)),
        ("", "c2", "delivered", None),
    ]
    items = [
        (order_id, *line)
        for order_id in [*map(str, range(410)), "", None, *["o1"] * 100]
        for line in dirty_lines
    ]
    for tables in [
        (CUSTOMERS, orders, items),
        (CUSTOMERS, orders, []),
        ([], [], items),
    ]:
        shop = make_shop(spark, *tables)
        assert_tables_equal(order_lines(shop, wide_items=True), order_lines(shop))
