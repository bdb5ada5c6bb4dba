"""Test read consistency of stored tables after failures, retries and overwrites."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from orderloom.plans.order_lines import published_lines
from orderloom.quality.queries import quarantine_order_items
from orderloom.reports.queries import revenue_by_city
from orderloom.session import run_concurrently
from orderloom.sinks.buckets import BucketSpec
from orderloom.sinks.folders import FolderTable
from orderloom.sinks.monthly import MonthlyLines
from orderloom.sinks.scratch import (
    IterationCheckpoint,
    materialize,
    scratch_folder,
    scratch_scope,
)
from orderloom.sinks.versioned import INITIAL_VERSION, AggregateTable, UpsertTable
from tests.support import (
    read_files_recursively,
    get_final_plan,
    collect_sorted_rows,
    make_shop,
    table,
)


def read_ids(folder) -> list[int]:
    return [
        row_id
        for (row_id,) in collect_sorted_rows(
            folder.spark.read.parquet(str(folder), recursiveFileLookup=True)
        )
    ]


def test_replace_preserves_old_data_on_failure_and_archives_it_on_success(
    spark, folder
):
    sink = FolderTable(folder)
    sink.replace("latest", spark.range(2))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "IF(id = 7, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(PySparkException, match="disk full"):
        sink.replace("latest", failing_df)
    assert read_ids(folder) == [0, 1]

    sink.replace("latest", spark.range(5, 6))
    assert read_ids(folder) == [5]
    assert read_ids(folder / "_replaced/*") == [0, 1]


def test_recover_rolls_back_replace_interrupted_between_renames(spark, folder):
    sink = FolderTable(folder)
    sink.replace("latest", spark.range(2)).move_to(folder / "_parked/latest")
    sink.recover()
    assert read_ids(folder) == [0, 1]


def test_add_once_is_idempotent(spark, folder):
    sink = FolderTable(folder)
    sink.add_once("batch=0", spark.range(2))
    assert collect_sorted_rows(sink.add_once("batch=0", spark.range(9))) == [(0,), (1,)]


@pytest.mark.parametrize("buckets", [None, BucketSpec("key", 3)])
def test_upsert_table_matches_reference_dict_across_compactions(spark, folder, buckets):
    def make_df(entries: dict):
        return table(spark, "key string, value int", entries.items())

    sink = UpsertTable(folder, ["key"], compact_after=3, buckets=buckets)
    states = [{"a": 1, "b": 2, None: 3}]
    sink.start_from(make_df(states[0]))
    for version, changes in enumerate(
        [{"a": 4, "c": 5}, {"a": None, None: 6}, {}, {"a": 7, "b": None}], start=1
    ):
        sink.upsert(version, make_df(changes), remove_if=isnull("value"))
        states.append(
            {
                key: value
                for key, value in (states[-1] | changes).items()
                if value is not None
            }
        )

    reopened = UpsertTable(folder, ["key"], buckets=buckets)
    assert [version_dir.name for version_dir in (folder / "base").folders()] == [
        f"version={INITIAL_VERSION}",
        "version=3",
    ]
    assert reopened.last_version() == 4
    for version, state in enumerate(states):
        assert collect_sorted_rows(reopened.read(version)) == collect_sorted_rows(
            make_df(state)
        )
    assert collect_sorted_rows(
        reopened.read(keys=make_df({"b": 0, "c": 0, None: 0}).select("key"))
    ) == [("c", 5), (None, 6)]


def test_expired_versions_are_removed_from_listing(spark, folder, monkeypatch):
    monkeypatch.setattr("orderloom.sinks.versioned.READABLE_VERSIONS", 2)
    sink = UpsertTable(folder, ["id"], compact_after=2)
    for version in range(6):
        sink.upsert(version, spark.range(version, version + 1, numPartitions=1))
    assert [version_dir.name for version_dir in (folder / "base").folders()] == [
        "version=3",
        "version=5",
    ]
    assert len((folder / "changes").folders()) == 3
    assert [sink.read(version).count() for version in (3, 4, 5)] == [4, 5, 6]


@pytest.mark.parametrize("compact_after", [1, 2, 32])
def test_aggregate_table_counts_replayed_batch_once(spark, folder, compact_after):
    def open_table() -> AggregateTable:
        return AggregateTable(
            folder,
            lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
            compact_after,
        )

    with pytest.raises(FileNotFoundError):
        open_table().read()
    batches = [[("a", 1), ("a", 2), (None, 4)], [("a", -1), ("b", 8)], [(None, 16)]]
    for version in (0, 1, 1, 2):
        open_table().add(
            version, table(spark, "key string, n bigint", batches[version])
        )
    assert collect_sorted_rows(open_table().read()) == [("a", 2), ("b", 8), (None, 20)]
    assert collect_sorted_rows(
        open_table().read(keys=table(spark, "key string", [("a",), ("c",)]))
    ) == [("a", 2)]


def test_month_partition_is_overwritten_and_read_independently(spark, folder):
    orders = [
        ("o1", "c", "delivered", "2024-01-31"),
        ("o2", "c", "delivered", "2024-01-31 23:00:00-03:00"),
    ]
    orders += [("o3", "c", "delivered", None)]
    items = [(order_id, 1, "1", "1") for order_id, *_ in orders]
    lines = materialize(
        published_lines(make_shop(spark, [("c", "x", "QO")], orders, items)), "lines"
    )
    sink = MonthlyLines(folder)
    sink.publish(lines)
    january_files = read_files_recursively(folder / "purchase_month=2024-01")

    sink.rewrite_month("2024-02", lines.withColumn("price", lit(9.0)))
    assert read_files_recursively(folder / "purchase_month=2024-01") == january_files
    prices = sink.read().select("purchase_month", "price")
    assert collect_sorted_rows(prices) == [
        ("2024-01", 1.0),
        ("2024-02", 9.0),
        ("unknown", 1.0),
    ]
    assert "PartitionFilters: [isnotnull(purchase_month" in get_final_plan(
        prices.where("purchase_month = '2024-02'")
    )

    sink.rewrite_month("2024-02", lines.limit(0))
    assert sink.months() == ["2024-01"]


def test_iteration_checkpoint_uses_shared_dir_and_keeps_only_latest_state(spark):
    checkpoint = IterationCheckpoint("counter")
    first_df, first_total = checkpoint.advance(spark.range(3), F.sum("id"))
    first_file = Path(first_df.inputFiles()[0].removeprefix("file:"))
    second_df, second_total = checkpoint.advance(
        first_df.selectExpr("id * 2 AS id"), F.sum("id")
    )

    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_file.is_relative_to(shared_dir.removeprefix("file:"))
    assert not first_file.exists()
    assert (first_total, second_total, collect_sorted_rows(second_df)) == (
        3,
        6,
        [(0,), (2,), (4,)],
    )


def test_scratch_scope_removes_its_temporary_data_and_keeps_explicit_outputs(
    spark, data_dirs, tmp_path, monkeypatch
):
    # Use an isolated directory because other applications may be writing to the session's shared one.
    monkeypatch.setattr(
        "orderloom.sinks.scratch._shared_folder", lambda _: str(tmp_path / "shared")
    )
    shared_dir = Path(str(scratch_folder(spark, "unused").parent).removeprefix("file:"))
    existing_df = materialize(spark.range(3), "older")
    dirs_before = set(shared_dir.iterdir())
    tables_before = spark.sql("SHOW TABLES").collect()

    with scratch_scope(spark):
        run_concurrently(
            spark, lambda label: materialize(existing_df, label), ["in", "threads"]
        )
        assert not revenue_by_city(spark, data_dirs["awkward"]).isEmpty()
        n_quarantined = quarantine_order_items(
            spark, data_dirs["awkward"], str(tmp_path / "quarantine")
        ).count()

    assert (set(shared_dir.iterdir()), spark.sql("SHOW TABLES").collect()) == (
        dirs_before,
        tables_before,
    )
    assert (
        existing_df.count(),
        spark.read.parquet(str(tmp_path / "quarantine")).count(),
    ) == (3, n_quarantined)
