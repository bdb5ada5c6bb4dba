"""End-to-end query tests on small synthetic datasets, with expected results computed by hand rather than by SQL."""

import json
from datetime import date, datetime
from itertools import count

import pytest

from orderloom.registry import all_queries
from tests import awkward
from tests.support import collect_sorted_rows

HEADERS = {
    "customers": "customer_id,customer_city,customer_state",
    "orders": "order_id,customer_id,order_status,order_purchase_timestamp",
    "order_items": "order_id,order_item_id,price,freight_value",
}


@pytest.fixture
def answer(spark, tmp_path):
    return lambda name, tables: collect_sorted_rows(
        all_queries()[name](spark, awkward.write_tables(tmp_path, tables))
    )


def sales(*purchases: tuple) -> dict:
    """Build shop tables with one delivered, single-item order per (customer, city, state, timestamp, price)."""
    return {
        "shop_customers": [
            (customer, customer, None, city, state)
            for customer, city, state, _, _ in purchases
        ],
        "shop_orders": [
            (str(n), sale[0], "delivered", sale[3], *[None] * 4)
            for n, sale in enumerate(purchases)
        ],
        "shop_order_items": [
            (str(n), 1, "x", "s", None, sale[4], "0")
            for n, sale in enumerate(purchases)
        ],
    }


def reports(*metrics: dict) -> dict:
    """Build a job_logs table where run r<n> logs metrics[n] at n minutes past midnight."""
    records = [
        {
            "timestamp": f"{timestamp_at_minute(n)},000",
            "level": "INFO",
            "correlation_id": f"r{n}",
            "message": "JOB_METRICS "
            + json.dumps({"job_name": "nightly", "status": "success"} | run_metrics),
        }
        for n, run_metrics in enumerate(metrics)
    ]
    return {
        "job_logs": [
            (n, timestamp_at_minute(n), json.dumps(record))
            for n, record in enumerate(records)
        ]
    }


def timestamp_at_minute(minute: int) -> datetime:
    return datetime(2024, 11, 1, 0, minute)


def uploads(snapshots: dict[str, dict[str, list[str]]]) -> dict:
    """Build the upload_files and upload_lines tables from {snapshot: {table name: CSV data lines}}."""
    files = [
        (snapshot, name, lines)
        for snapshot, tables in snapshots.items()
        for name, lines in tables.items()
    ]
    line_ids = count()
    return {
        "upload_files": [
            (n, snapshot, name, HEADERS[name])
            for n, (snapshot, name, _) in enumerate(files)
        ],
        "upload_lines": [
            (next(line_ids), n, line)
            for n, (_, _, lines) in enumerate(files)
            for line in lines
        ],
    }


def test_monthly_revenue_does_not_fall_back_when_comparison_month_is_missing(answer):
    prices = {
        "2023-01-31 23:59:59": "10",
        "2023-02-01": "25",
        "2023-04-10": "5",
        "2024-02-29": "50",
        "never": "7",
    }
    assert answer(
        "monthly_state_revenue",
        sales(*(("ann", "lima", "qo", *sale) for sale in prices.items())),
    ) == [
        ("QO", date(2023, 1, 1), 1, 10.0, 10.0, None, None),
        ("QO", date(2023, 2, 1), 1, 25.0, 35.0, 2.5, None),
        ("QO", date(2023, 4, 1), 1, 5.0, 40.0, None, None),
        ("QO", date(2024, 2, 1), 1, 50.0, 50.0, None, 2.0),
    ]


def test_daily_trend_fills_date_gaps_and_counts_customers_over_28_day_window(answer):
    purchases = [
        ("ann", "2024-01-01", "14"),
        ("bob", "2024-01-03", "7"),
        ("bob", "2024-01-29", "21"),
    ]
    rows = answer(
        "daily_revenue_trend",
        sales(*((customer, "lima", "QO", *sale) for customer, *sale in purchases)),
    )
    assert [day for day, *_ in rows] == [date(2024, 1, day) for day in range(1, 30)]
    assert [rows[day - 1][1:] for day in (1, 2, 3, 7, 8, 28, 29)] == [
        (1, 14.0, 14.0, 1),
        (0, 0.0, 7.0, 1),
        (1, 7.0, 7.0, 2),
        (0, 0.0, 3.0, 2),
        (0, 0.0, 1.0, 2),
        (0, 0.0, 0.0, 2),
        (1, 21.0, 3.0, 1),
    ]


def test_retention_counts_calendar_months_from_first_purchase(answer):
    purchases = [
        ("ann", "2023-12-31"),
        ("bob", "2023-12-01"),
        ("ann", "2024-01-01"),
        ("ann", "2024-01-02"),
    ]
    assert answer(
        "cohort_retention",
        sales(*((customer, "lima", "QO", day, "1") for customer, day in purchases)),
    ) == [
        (date(2023, 12, 1), 0, 2, 2, 1.0, 2.0),
        (date(2023, 12, 1), 1, 2, 1, 0.5, 2.0),
    ]


def test_null_city_counts_toward_state_total_but_is_not_ranked(answer):
    revenues = {None: "50", "d": "20", "c": "10", "b": "10", "a": "10"}
    tables = sales(
        *(
            (str(city), city, "QO", "2024-01-01", revenue)
            for city, revenue in revenues.items()
        )
    )
    expected = [
        ("QO", 1, "d", 20.0, 0.2),
        ("QO", 2, "a", 10.0, 0.1),
        ("QO", 3, "b", 10.0, 0.1),
    ]
    assert answer("top_cities_per_state", tables) == expected


def test_outage_ends_only_on_successful_run_of_same_job(answer):
    failed = {"status": "failed", "error": "disk"}
    tables = reports(
        {},
        failed,
        {"status": "running"},
        {"job_name": "other"},
        failed | {"error": "net"},
        {},
        failed,
    )
    assert answer("job_outages", tables) == [
        (
            "r1",
            "nightly",
            timestamp_at_minute(1),
            "disk",
            2,
            timestamp_at_minute(5),
            240_000,
        ),
        ("r6", "nightly", timestamp_at_minute(6), "disk", 1, None, None),
    ]


def test_drop_rate_alerts_when_more_than_three_points_above_rolling_median(answer):
    tables = reports(
        *({"drop_percentage": rate} for rate in (10, 50, 12, 15, 16.6)),
        {"status": "failed"},
    )
    actual = [row[3:] for row in answer("drop_rate_alerts", tables)]
    assert actual == [
        (10, None, False),
        (50, None, False),
        (12, None, False),
        (15, 12, False),
        (16.6, 13.5, True),
    ]


def test_job_health_aggregates_row_counts_and_durations_from_successful_runs_only(
    answer,
):
    runs = [
        {"input_row_count": 100, "output_row_count": out, "duration_seconds": out / 10}
        for out in (80, 70, 990)
    ]
    tables = reports(*runs[:2], runs[2] | {"status": "failed"})
    assert answer("daily_job_health", tables) == [
        ("nightly", date(2024, 11, 1), 3, 1, 200, 150, 25.0, 7.5, 8.0)
    ]


def test_order_changes_skip_upload_without_valid_orders(answer):
    orders = {
        "1": ["a,c,created,", "b,c,created,", "d,c,shipped,"],
        "2": [",c,created,"],
        "3": ["a,c,shipped,", "a,c,unavailable,", "d,c,shipped,", "e,c,,"],
        "4": ["a,c,shipped,2024-01-01", "b,c,created,", "d,c,shipped,", "e,c,,"],
    }
    assert answer(
        "upload_order_changes",
        uploads({name: {"orders": lines} for name, lines in orders.items()}),
    ) == [
        ("3", "a", "1", "update", "created", "shipped"),
        ("3", "b", "1", "delete", "created", None),
        ("3", "e", "1", "insert", None, None),
        ("4", "a", "3", "update", "shipped", "shipped"),
        ("4", "b", "3", "insert", None, "created"),
    ]


def test_rule_counts_report_failure_reason_for_each_run(answer):
    uppercase = {
        "customers": ["c,lima,QO"],
        "orders": ["o,c,DELIVERED,"],
        "order_items": ["o,1,5,1"],
    }
    rows = answer(
        "upload_rule_counts",
        uploads({"1": uppercase, "2": {"orders": []}, "3": dict.fromkeys(HEADERS, [])}),
    )
    assert {row[:3] for row in rows} == {
        ("1", "failed", "empty_result"),
        ("2", "failed", "missing_file"),
        ("3", "failed", "empty_input"),
    }
    counts = {(row[0], *row[3:5]): row[6] for row in rows}
    assert (counts["1", "orders", "validated"], counts["1", "orders", "delivered"]) == (
        1,
        0,
    )
    assert (
        counts["1", "orders_transformed", "joined"]
        == counts["3", "orders", "input"]
        == 0
    )
    assert counts["2", None, None] is None


def test_purchase_joins_address_version_valid_at_purchase_time(answer):
    timestamps = [
        "2023-01-01",
        "2024-01-31 23:59:59.999",
        "2024-02-01 00:00:00",
        "soon",
    ]
    latest_upload = {
        "customers": ["c,,jo"],
        "orders": [
            f"{n},c,delivered,{timestamp}" for n, timestamp in enumerate(timestamps)
        ],
        "order_items": [f"{n},1,5,1" for n in range(4)],
    }
    tables = uploads(
        {
            "20240101_000000": {"customers": ["c,lima,QO"]},
            "20240201_000000": latest_upload,
        }
    )
    actual = [row[-3:] for row in answer("address_at_purchase", tables)]
    assert actual == [
        (1, "lima", "QO"),
        (1, "lima", "QO"),
        (2, None, "JO"),
        (None, None, None),
    ]


def test_drift_compares_distributions_not_row_counts(answer):
    def make_files(cities: list[str], prices: list[int], freight: str) -> dict:
        return {
            "customers": [f"{n},{city},QO" for n, city in enumerate(cities)],
            "orders": [f"{n},{n},delivered," for n in range(len(cities))],
            "order_items": [
                f"{n},1,{price},{freight}" for n, price in enumerate(prices)
            ],
        }

    data = uploads(
        {
            "1": make_files(["a", "b"], [1, 3], "0"),
            "2": make_files(["a", "a", "a", ""], [2, 3, 4, 5], "inf"),
        }
    )
    assert answer("run_value_drift", data) == [
        ("2", "customer_city", "1", 2, 4, 0.5),
        ("2", "customer_state", "1", 2, 4, 0.0),
        ("2", "freight_value", "1", 2, 0, None),
        ("2", "price", "1", 2, 4, 0.5),
        ("2", "total_value", "1", 2, 0, None),
    ]
