"""Tests for reusing one transformation across runs on the same tables. All data is synthetic."""

from dataclasses import replace

import pytest

from orderloom.errors import EmptyInput, EmptyResult
from orderloom.jobs.drill import transforming_once
from orderloom.jobs.etl import EtlJob
from orderloom.jobs.queries import orders_transformed, restart_stopped_run
from tests.support import (
    read_files_recursively,
    collect_sorted_rows,
    make_shop,
    work_done,
)

CUSTOMERS = [("c", "lima", None), ("c", None, "qo"), (None, "itu", "QO")]
ORDERS = [
    *[("o1", "c", "delivered", "soon")] * 2,
    ("o2", "c", "shipped", None),
    (None, None, "delivered", None),
]
ITEMS = [
    *(
        ("o1", None, "2", "1"),
        ("o1", None, "2", "1"),
        ("o1", 1, "2", "1"),
        ("o1", 2, "", "1"),
    ),
    *(("o2", 1, "5", "1"), (None, 1, "1", "1")),
]


def test_recovery_drill_shuffle_volume_is_close_to_single_run(spark, data_dirs):
    with work_done(spark) as single_run_metrics:
        orders_transformed(spark, data_dirs["sample"])
    with work_done(spark) as drill_metrics:
        restart_stopped_run(spark, data_dirs["sample"])
    assert drill_metrics["rows_shuffled"] < 1.1 * single_run_metrics["rows_shuffled"]


def test_reused_output_and_rule_counts_match_regular_run(spark, tmp_path):
    job = EtlJob(spark, str(tmp_path / "job"))
    shop = make_shop(spark, CUSTOMERS, ORDERS, ITEMS)
    baseline_run = job.run_tables(shop, "ordinary")
    with transforming_once(job) as drill_job:
        runs = [drill_job.run_tables(shop, name) for name in ("first", "second")]
        replace(drill_job, statuses=["shipped"]).run_tables(shop, "shipped")
    for run in runs:
        assert run.rule_counts == baseline_run.rule_counts
        assert collect_sorted_rows(
            job.results.read_run(run.run_timestamp)
        ) == collect_sorted_rows(job.results.read_run("ordinary"))
    assert baseline_run.output_row_count == 2
    assert collect_sorted_rows(job.results.read_run("shipped").select("order_id")) == [
        ("o2",)
    ]


def test_quality_checks_apply_to_every_drill_run(spark, tmp_path):
    shops_by_error = {
        EmptyInput: make_shop(spark, [], [], []),
        EmptyResult: make_shop(spark, CUSTOMERS, ORDERS, []),
    }
    with transforming_once(EtlJob(spark, str(tmp_path))) as drill_job:
        for error in [*shops_by_error] * 2:
            with pytest.raises(error):
                drill_job.run_tables(shops_by_error[error])
    assert read_files_recursively(drill_job.results.root) == {}
