"""Tests for the command-line interface, using synthetic uploads."""

import pytest

from orderloom.cli import EXIT_REJECTED, main
from orderloom.registry import all_queries
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    collect_sorted_rows,
    write_snapshot,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_sql_command_queries_run_output(tmp_path, capsys):
    write_snapshot(tmp_path, "20240101_000000")
    for file in list(tmp_path.glob("dataset/*/*.csv")):
        file.rename(file.with_name(f"shop_{file.stem}_export.csv"))
    job_args = [str(tmp_path), "--layout", "partitioned"]

    assert main(["run", *job_args]) == EXIT_REJECTED
    assert (
        main(
            [
                "run",
                *job_args,
                "--file-pattern",
                "shop_{table}_export.csv",
                "--run-timestamp",
                "monday",
            ]
        )
        == 0
    )
    query = """SELECT concat_ws(' ', run_timestamp, sum(total_value), (SELECT count(*) FROM run_metrics))
                  FROM orders_transformed GROUP BY run_timestamp"""
    assert main(["sql", *job_args, query]) == 0
    captured = capsys.readouterr()
    assert "no such file" in captured.err
    assert "2 lines published" in captured.out
    assert "monday 25.0 2" in captured.out


def test_catalog_table_includes_every_run(spark, tmp_path):
    for snapshot in ("1", "2"):
        write_snapshot(tmp_path, snapshot)
    job_args = [str(tmp_path), "--layout", "partitioned", "--table", "named_lines"]
    assert main(["backfill", *job_args, "--snapshots", "1"]) == 0
    assert spark.newSession().table("named_lines").count() == 2
    assert main(["run", *job_args, "--run-timestamp", "2"]) == 0
    assert collect_sorted_rows(
        spark.newSession().table("named_lines").groupBy("run_timestamp").count()
    ) == [("1", 2), ("2", 2)]

    with pytest.raises(SystemExit, match="2"):
        main(["run", *job_args, "--output-prefix", "elsewhere"])
    assert not (tmp_path / "elsewhere").exists()


def test_whitespace_padded_prefix_is_a_usage_error(tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["run", str(tmp_path), "--output-prefix", " results"])
    assert "output_prefix must not be blank or padded" in capsys.readouterr().err


def test_landed_uploads_can_be_backfilled(tmp_path, data_dirs, capsys):
    assert main(["land", data_dirs["awkward"], str(tmp_path)]) == 0
    assert (
        main(["backfill", str(tmp_path), "--snapshots", "0 first", "007"])
        == EXIT_REJECTED
    )
    assert "1 of 2 uploads were not published" in capsys.readouterr().err
    assert [folder.name for folder in tmp_path.glob("results/[!_]*")] == ["007"]


def test_query_command_saves_result_as_parquet(spark, tmp_path, data_dirs):
    output_path = str(tmp_path / "customers")
    assert (
        main(
            ["query", "clean_customers", data_dirs["awkward"], "--save-to", output_path]
        )
        == 0
    )
    assert_tables_equal(
        spark.read.parquet(output_path),
        run_reference_sql(data_dirs["awkward"], "clean_customers"),
    )


def test_list_command_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())
