"""Tests for fuzzy matching of city names and error messages. All names, typos and stack traces are synthetic."""

import json
from difflib import SequenceMatcher, get_close_matches

import pytest

from orderloom.customers.cities import resolve_cities, revenue_by_resolved_city
from orderloom.monitoring.causes import summarize_error_causes
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    collect_sorted_rows,
    table,
)

parametrize_datasets = pytest.mark.parametrize("dataset", ["sample", "awkward"])


def test_cities_merge_only_when_name_state_and_zip_region_match(spark):
    expected = {
        ("01010", "são bento", "QO"): ("são bento", "QO", "unchanged"),
        ("1010", "SAO  BENTO ", "QO"): ("são bento", "QO", "spelling"),
        ("01011", "são bento - qo", "QO"): ("são bento", "QO", "suffix"),
        ("01011", "são bento, " + "tocar a campainha " * 300, "QO"): (
            "são bento",
            "QO",
            "suffix",
        ),
        ("01012", "são bneto", "QO"): ("são bento", "QO", "typo"),
        (None, "são beento", "QO"): ("são bento", "QO", "typo"),
        ("01012", "são bento", "NÃO INFORMADO"): ("são bento", "QO", "unchanged"),
        ("01013", "são vento", "QO"): ("são vento", "QO", "unchanged"),
        ("09000", "são beto", "QO"): ("são beto", "QO", "unchanged"),
        ("55000", "São Bento", "JO"): ("São Bento", "JO", "unchanged"),
        ("01010", "recado" * 50_000, "QO"): ("recado" * 50_000, "QO", "unchanged"),
        ("01010", "???", "QO"): (None, "QO", "unresolved"),
        ("01010", None, "QO"): (None, "QO", "unresolved"),
    }
    addresses = [*expected, *[("01010", "são bento", "QO")] * 8]
    schema = "customer_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
    resolved_df = resolve_cities(
        table(
            spark, schema, [(f"c{i}", *address) for i, address in enumerate(addresses)]
        )
    )
    assert {row[1:4]: row[4:] for row in collect_sorted_rows(resolved_df)} == expected

    orders_df = table(
        spark,
        "customer_id string, total_value double",
        [("c0", 1.0), ("c0", 2.0), ("c4", 4.0)],
    )
    assert collect_sorted_rows(revenue_by_resolved_city(orders_df, resolved_df)) == [
        ("QO", "são bento", 2, 3, 7.0, 4.0)
    ]


def test_matches_known_cities_regardless_of_name_length_or_segment(spark):
    long_name = "ab" * 100 + "c"
    huge_name = "recado" * 50_000
    known_addresses = [
        ("01010", name, "QO")
        for name in ("lima", "itu", long_name, huge_name)
        for _ in range(5)
    ]
    expected = {
        **{
            ("01010", name, "QO"): "lima"
            for name in ("lma", "liima", "centro, lima", "rua 2 / centro (Lima)")
        },
        **{
            ("01010", name, "QO"): "itu"
            for name in ("ittu", "iut", "itu, centro", "centro, ittu")
        },
        ("01010", "lima qo", ""): "lima",
        (None, "LIMA-QO", ""): "lima",
        ("01010", "ba" + long_name[2:], "QO"): long_name,
        ("01010", huge_name[:-1], "QO"): huge_name,
        ("01010", "ita", "QO"): "ita",
        ("01010", "vila nova, centro", "QO"): "vila nova",
        ("01010", "santa fe", ""): "santa fe",
        # One account per spelling. A match in another state breaks the tie for the first pair, but not the second.
        **{("02000", name, "QO"): "sulunduva" for name in ("slunduva", "sulunduva")},
        ("70000", "sulunduva", "JO"): "sulunduva",
        **{("03000", name, "QO"): name for name in ("pedra", "pdra")},
    }
    schema = "customer_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
    resolved_df = resolve_cities(
        table(
            spark,
            schema,
            [(str(i), *row) for i, row in enumerate([*expected, *known_addresses])],
        )
    )
    actual = {
        row[1:4]: row[4:6]
        for row in collect_sorted_rows(resolved_df)
        if row[1:4] not in known_addresses
    }
    assert actual == {
        address: (city, address[2] or "QO") for address, city in expected.items()
    }


@parametrize_datasets
@pytest.mark.parametrize("name", ["city_name_resolution"])
def test_resolves_each_account_once_and_reduces_distinct_city_names(
    result, data_dir, dataset
):
    input_columns = [
        "customer_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ]
    accounts = (
        f"SELECT {', '.join(input_columns)} FROM result WHERE customer_id IS NOT NULL"
    )
    assert_tables_equal(
        result.select(input_columns),
        run_reference_sql(data_dir, "clean_customers", accounts),
    )
    assert len(result["resolved_city"].unique()) < len(result["customer_city"].unique())
    if dataset == "sample":
        city_names = result["resolved_city"].drop_null().unique().to_pylist()
        assert not any(separator in name for name in city_names for separator in ",/(")
        accounts = result.to_pandas()
        account_counts = accounts.groupby(["resolved_state", "resolved_city"]).size()
        typos_pdf = accounts[accounts.resolution == "typo"]
        assert all(
            account_counts[row.resolved_state, row.resolved_city] > 1
            for row in typos_pdf.itertuples()
        )
        # Typos are detected, each is similar to its correction, and no large city has a near-duplicate in its state.
        similarities = [
            SequenceMatcher(a=row.customer_city, b=row.resolved_city).ratio()
            for row in typos_pdf.itertuples()
        ]
        assert min(similarities) > 0.8
        for state, city in account_counts.nlargest(10).index:
            assert get_close_matches(
                city, account_counts[state].index, cutoff=0.95
            ) == [city]


@parametrize_datasets
@pytest.mark.parametrize("name", ["resolved_city_revenue"])
def test_city_resolution_preserves_total_revenue(result, data_dir):
    totals_sql = "SELECT count(DISTINCT order_id), sum(total_value) FROM result"
    (expected,) = collect_sorted_rows(
        run_reference_sql(data_dir, "finite_lines", totals_sql)
    )
    assert [
        sum(result[column].to_pylist()) for column in ("n_orders", "total_revenue")
    ] == pytest.approx(list(expected))


def test_groups_errors_by_message_template(spark):
    def make_log_line(correlation_id: str, message: str, **extra_fields: str) -> str:
        record = {
            "timestamp": "2024-11-01 10:00:00,000",
            "level": "ERROR",
            "correlation_id": correlation_id,
            "message": message,
        }
        return json.dumps(record | extra_fields)

    def make_metrics_line(correlation_id: str, status: str, error: str | None) -> str:
        return make_log_line(
            correlation_id,
            "JOB_METRICS " + json.dumps({"status": status, "error": error}),
        )

    errors = [
        'no such file: "a/orders.csv"',
        'no such file: "b/items.csv"',
        "worker w7 silent for 30 s",
    ]
    errors += ["worker w12 silent for 4.5 s", "timeout", "killed", "denied", "aborted"]
    for host in ("ash", "elm", "oak", "fir"):
        errors += [
            f"cannot reach host {host} today",
            f"unknown host {host}",
            f"lost {host}",
            "again " * 20_000 + host,
        ]
    errors += [
        f"write to store {outcome}" for outcome in ("denied", "throttled", "corrupted")
    ]
    errors += [f"disk {state}" for state in ("full", "gone", "locked", "slow")] * 5
    stack_trace = 'Traceback (most recent call last):\n  File "job.py", line 3, in step\n    write()\nOSError: disk 3 is full'
    log_lines = [
        make_metrics_line(f"failed-{i}", "failed", error)
        for i, error in enumerate(errors)
    ]
    log_lines += [
        make_log_line("killed", "run stopped", exception=stack_trace),
        make_log_line("fine", "retrying"),
        make_metrics_line("fine", "success", None),
    ]
    logs_df = table(
        spark,
        "event_id bigint, line string",
        [*enumerate(log_lines), *enumerate(log_lines), (99, "plain text")],
    )
    assert collect_sorted_rows(
        summarize_error_causes(logs_df).select("template", "n_runs")
    ) == [
        ("OSError: disk <*> is full", 1),
        ("aborted", 1),
        ("again " * 20_000 + "<*>", 4),
        ("cannot reach host <*> today", 4),
        ("denied", 1),
        *((f"disk {state}", 5) for state in ("full", "gone", "locked", "slow")),
        ("killed", 1),
        ("lost <*>", 4),
        ("no such file: <*>", 2),
        ("timeout", 1),
        ("unknown host <*>", 4),
        ("worker <*> silent for <*> s", 2),
        *(
            (f"write to store {outcome}", 1)
            for outcome in ("corrupted", "denied", "throttled")
        ),
    ]


@parametrize_datasets
@pytest.mark.parametrize("name", ["error_cause_groups"])
def test_every_failed_run_has_exactly_one_cause(result, data_dir):
    failed_runs_sql = "SELECT count(*) FROM result WHERE outcome = 'failed' OR (outcome = 'unfinished' AND n_errors > 0)"
    assert [(sum(result["n_runs"].to_pylist()),)] == collect_sorted_rows(
        run_reference_sql(data_dir, "run_traces", failed_runs_sql)
    )
    assert len(result["cause_id"].unique()) == result.num_rows
