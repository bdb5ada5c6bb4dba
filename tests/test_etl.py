"""End-to-end tests for the batch job, from CSV files to published runs. All uploads are synthetic."""

import json
import logging
import re
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from orderloom import errors
from orderloom.history.runs import migrate_to_partitions
from orderloom.jobs.etl import EtlJob
from orderloom.jobs.tracking import Run
from orderloom.monitoring.logs import get_final_metrics
from orderloom.monitoring.runs import count_dropped_rows
from orderloom.plans.accounting import RuleCount
from orderloom.sinks.published import OutputLayout
from orderloom.sources.snapshots import read_snapshot
from tests.support import (
    run_reference_sql,
    read_files_recursively,
    collect_sorted_rows,
    table,
    write_snapshot,
)

EXPECTED_LINE = (
    "01",
    "007",
    "porto alto",
    "QO",
    "delivered",
    datetime(2024, 1, 5, 10),
    10.0,
    2.5,
    12.5,
)
ITEM_HEADER = "order_id,order_item_id,price,freight_value\n"


@pytest.fixture
def job(spark, tmp_path) -> EtlJob:
    return EtlJob(spark, str(tmp_path), job_name="nightly")


@pytest.mark.parametrize(
    "setting", ["root", "job_name", "source_prefix", "output_prefix"]
)
@pytest.mark.parametrize("value", ["", "  ", "/", " results", "results\t"])
def test_rejects_blank_and_padded_settings(job, setting, value):
    with pytest.raises(ValueError, match=setting):
        replace(job, **{setting: value})


def test_dropped_rows_are_reported_for_successful_runs_only():
    successful_run = Run.new("nightly", "1")
    failed_run = Run.new("nightly", "1")
    for run, error in ((successful_run, None), (failed_run, OSError("commit refused"))):
        run.account(
            [
                RuleCount("orders", "input", "", 300),
                RuleCount("lines", "joined", "", 200),
            ]
        )
        run.end(error)
    assert (
        successful_run.status,
        successful_run.output_row_count,
        successful_run.dropped_rows,
        successful_run.drop_percentage,
    ) == ("success", 200, 100, 33.33)
    assert (
        failed_run.status,
        failed_run.error,
        failed_run.output_row_count,
        failed_run.dropped_rows,
    ) == ("failed", "commit refused", 0, 0)
    assert successful_run.correlation_id != failed_run.correlation_id


def test_publishes_latest_upload_and_emits_parseable_logs(spark, job, caplog):
    write_snapshot(
        job.root, "20240101_000000", order_items=ITEM_HEADER + "01,1,99,99\n"
    )
    items_csv = (
        "price,extra,freight_value,order_item_id,order_id\n"
        + "10.00,x,2.50,1,01\n" * 2
        + "N/A,x,1,2,01\n5,x,1,3\n"
    )
    write_snapshot(job.root, "20240201_000000", order_items=items_csv)
    with caplog.at_level(logging.INFO, "orderloom"):
        run = job.run()

    assert re.fullmatch(r"\d{8}_\d{6}", run.run_timestamp)
    assert [folder.name for folder in job.results.root.folders()] == [run.run_timestamp]
    assert collect_sorted_rows(job.results.read()) == [EXPECTED_LINE]

    log_lines = [
        record.message
        for record in caplog.records
        if record.name.startswith("orderloom")
    ]
    assert {json.loads(line)["correlation_id"] for line in log_lines} == {
        run.correlation_id
    }
    logs_df = table(spark, "event_id bigint, line string", enumerate(log_lines))
    drop_counts_df = count_dropped_rows(logs_df).select(
        "reason", "column_name", "rows_dropped"
    )
    assert collect_sorted_rows(drop_counts_df) == [
        ("duplicate", "", 1),
        ("malformed", "price", 1),
        ("null", "order_id", 1),
    ]
    for metrics_df in (get_final_metrics(logs_df), job.metrics.read()):
        summary_df = metrics_df.select(
            "job_name",
            "status",
            "input_row_count",
            "output_row_count",
            "drop_percentage",
        )
        assert collect_sorted_rows(summary_df) == [("nightly", "success", 6, 1, 83.33)]


@pytest.mark.parametrize(
    ("changed", "error", "n_input_rows"),
    [
        ({"customers": None}, errors.MissingFile, 0),
        (
            {"customers": "", "orders": "order_id\n", "order_items": ITEM_HEADER},
            errors.EmptyInput,
            0,
        ),
        (
            {"order_items": "order_id,order_item_id,Price,freight_value\n01,1,1,1\n"},
            errors.MissingColumns,
            3,
        ),
        ({"order_items": ITEM_HEADER}, errors.EmptyResult, 2),
        ({"order_items": ITEM_HEADER + "02,1,1,1\n"}, errors.EmptyResult, 3),
    ],
)
def test_invalid_latest_upload_writes_only_a_metrics_record(
    job, changed, error, n_input_rows
):
    write_snapshot(job.root, "20240101_000000")
    write_snapshot(job.root, "20240201_000000", **changed)
    with pytest.raises(error):
        job.run()
    assert read_files_recursively(job.results.root) == {}
    metrics_df = job.metrics.read().select(
        "status", "error_kind", "input_row_count", "output_row_count"
    )
    assert collect_sorted_rows(metrics_df) == [("failed", error.kind, n_input_rows, 0)]


def test_rejects_upload_below_min_input_rows(job):
    write_snapshot(job.root, "1")
    with pytest.raises(errors.EmptyInput, match="has 4 rows and needs at least 5"):
        replace(job, source_prefix="dataset/1", min_input_rows=5).run()


def test_interrupted_run_is_not_visible_until_retry_succeeds(job):
    def interrupt(staged_df):
        raise KeyboardInterrupt

    write_snapshot(job.root, "1")
    job.run("first")
    first_run_files = read_files_recursively(job.results.folder_of("first"))
    shop = read_snapshot(job.dataset / "1")
    failing_price_expr = expr(
        "IF(order_item_id = 2, raise_error('executor lost'), price)"
    )
    failing_items_df = shop.order_items.withColumn("price", failing_price_expr)
    with pytest.raises(Exception, match="executor lost"):
        job.run_tables(shop._replace(order_items=failing_items_df), "second")
    with pytest.raises(KeyboardInterrupt):
        replace(job, audit=interrupt).run("second")
    assert job.results.visible_runs() == ["first"]
    assert collect_sorted_rows(job.results.read()) == [EXPECTED_LINE] * 2

    job.run("second")
    assert collect_sorted_rows(job.results.read()) == [EXPECTED_LINE] * 4
    assert read_files_recursively(job.results.folder_of("first")) == first_run_files
    assert read_files_recursively(job.results.root / "_staging") == {}
    assert collect_sorted_rows(job.metrics.read().groupBy("error_kind").count()) == [
        ("unexpected", 2),
        (None, 2),
    ]


def test_backfill_with_latest_layout_publishes_successful_runs_in_order(job):
    write_snapshot(job.root, "1", order_items=ITEM_HEADER + "01,1,99,99\n")
    write_snapshot(job.root, "2")
    write_snapshot(job.root, "3", orders=None)
    job, visible_run_history = replace(job, layout=OutputLayout.LATEST), []
    runs = job.backfill(
        after_each=lambda run: visible_run_history.append(job.results.visible_runs())
    )
    assert [run.error_kind for run in runs] == [None, None, "missing_file"]
    assert visible_run_history == [["1"], ["2"], ["2"]]
    assert collect_sorted_rows(job.results.read()) == [EXPECTED_LINE] * 2


def test_backfill_raises_unexpected_error_after_publishing_remaining_runs(job):
    def audit(staged_df):
        if staged_df.count() == 1:
            raise OSError("audit service is down")

    write_snapshot(job.root, "1", order_items=ITEM_HEADER + "01,1,99,99\n")
    write_snapshot(job.root, "2")
    with pytest.raises(OSError, match="audit service"):
        replace(job, audit=audit).backfill()
    assert job.results.visible_runs() == ["2"]


def test_migration_to_partitioned_catalog_table_is_idempotent(spark, job, folder):
    for snapshot in ("007", "20240108"):
        write_snapshot(job.root, snapshot)
    job.backfill()
    files_before = read_files_recursively(job.results.root)
    for _ in range(2):
        table_df = migrate_to_partitions(job.results, folder / "by_run").declare(
            "lines_by_run"
        )
        assert (
            collect_sorted_rows(table_df)
            == [(*EXPECTED_LINE, "007")] * 2 + [(*EXPECTED_LINE, "20240108")] * 2
        )
    assert read_files_recursively(job.results.root) == files_before
    with pytest.raises(ValueError, match="already has a table"):
        job.results.declare("lines_by_run")


@pytest.mark.parametrize("name", ["run_metrics"])
@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_run_metrics_report_input_and_output_row_counts(result, data_dir):
    rule_counts_sql = "SELECT rule, sum(n_rows)::BIGINT FROM result GROUP BY rule"
    counts = dict(
        collect_sorted_rows(
            run_reference_sql(data_dir, "quality_report", rule_counts_sql)
        )
    )
    (record,) = result.to_pylist()
    assert re.fullmatch(r"orders_etl-[0-9a-f-]{36}", record.pop("correlation_id"))
    assert record.pop("duration_seconds") > 0
    assert record == {
        "job_name": "orders_etl",
        "input_row_count": counts["input"],
        "output_row_count": counts["joined"],
        "dropped_rows": counts["input"] - counts["joined"],
        "drop_percentage": round(100 - 100 * counts["joined"] / counts["input"], 2),
        "status": "success",
        "error": None,
    }
