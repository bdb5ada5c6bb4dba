"""Command-line interface: run the batch job, query its output with SQL, or run a built-in query."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import InputRejected, InvalidSetting, RollbackRefused
from orderloom.history.erasure import erase_accounts
from orderloom.jobs.etl import EtlJob
from orderloom.registry import all_queries
from orderloom.schema import PUBLISHED_TABLE
from orderloom.session import start_session
from orderloom.sinks.landing import land_uploads
from orderloom.sinks.published import OutputLayout
from orderloom.sinks.scratch import scratch_scope
from orderloom.sources.location import Location
from orderloom.sources.snapshots import read_csv
from orderloom.sources.uploads import load_uploads

METRICS_VIEW = "run_metrics"

# Exit code for rejected data, which tells a scheduler not to retry.
EXIT_REJECTED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. The job's JSON logs go to stderr."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        args.command(args)
    except InvalidSetting as error:
        parser.error(str(error))
    except (InputRejected, RollbackRefused) as error:
        print(f"rejected: {error}", file=sys.stderr)
        return EXIT_REJECTED
    return 0


def _run(args: argparse.Namespace) -> None:
    """Publish one export, by default the latest upload."""
    run = _build_job(args).run(args.run_timestamp)
    print(f"{run.run_timestamp}  {run.output_row_count} lines published")


def _run_backfill(args: argparse.Namespace) -> None:
    """Publish multiple uploads as separate runs; one failure does not stop the others."""
    runs = _build_job(args).backfill(args.snapshots, args.at_once)
    for run in runs:
        print(
            f"{run.run_timestamp}  {run.error or f'{run.output_row_count} lines published'}"
        )
    if n_failed := sum(not run.succeeded for run in runs):
        raise InputRejected(f"{n_failed} of {len(runs)} uploads were not published")


def _run_rollback(args: argparse.Namespace) -> None:
    """Roll back a bad run in the 'latest' layout and restore the previous good run."""
    print(f"{_build_job(args).results.roll_back(args.bad_run)} is visible")


def _run_erase(args: argparse.Namespace) -> None:
    """Erase from all stored runs the accounts that a current customers file no longer lists."""
    job = _build_job(args)
    remaining_accounts = read_csv(Location(job.spark, args.customers))
    rewritten_dirs = erase_accounts(
        job.results, remaining_accounts, Location(job.spark, args.disposal)
    )
    print(
        f'{len(rewritten_dirs)} runs rewritten; delete "{args.disposal}" to complete the erasure'
    )


def _run_land(args: argparse.Namespace) -> None:
    """Export the upload_files and upload_lines tables as CSV snapshots for the job to read."""
    job = _build_job(args)
    land_uploads(load_uploads(job.spark, args.data_dir), job.dataset)


def _run_sql(args: argparse.Namespace) -> None:
    """Run a SQL query against the orders_transformed and run_metrics tables."""
    job = _build_job(args)
    job.results.read().createOrReplaceTempView(PUBLISHED_TABLE)
    job.metrics.read().createOrReplaceTempView(METRICS_VIEW)
    _save_or_show(job.spark.sql(args.statement), args)


def _run_query(args: argparse.Namespace) -> None:
    """Run a built-in query on a directory of Parquet tables."""
    with scratch_scope(_get_or_create_session()):
        _save_or_show(
            all_queries()[args.name](_get_or_create_session(), args.data_dir), args
        )


def _list_queries(args: argparse.Namespace) -> None:
    """List the built-in queries with their descriptions."""
    for name, query in all_queries().items():
        print(f"{name:31} {inspect.getdoc(query).splitlines()[0]}")


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or start_session("orderloom")


def _build_job(args: argparse.Namespace) -> EtlJob:
    job_params = inspect.signature(EtlJob).parameters
    job = EtlJob(
        _get_or_create_session(),
        **{name: value for name, value in vars(args).items() if name in job_params},
    )
    if (
        job.table
        and job.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        print(
            f"note: Spark has no metastore here, so the name {job.table} ends with this process",
            file=sys.stderr,
        )
    return job


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        formatter = argparse.ArgumentDefaultsHelpFormatter
        command = subparsers.add_parser(
            name, help=handler.__doc__, formatter_class=formatter
        )
        command.set_defaults(command=handler)
        for add_options in option_groups:
            add_options(command)
        return command

    run = add_command("run", _run, _add_output_options, _add_job_options)
    run.add_argument(
        "--source-prefix",
        default=EtlJob.source_prefix,
        help="'dataset' means its newest snapshot",
    )
    run.add_argument("--run-timestamp", help="restart or replace the run of this name")

    backfill = add_command(
        "backfill", _run_backfill, _add_output_options, _add_job_options
    )
    backfill.add_argument("--snapshots", nargs="+", help="only these, instead of all")
    backfill.add_argument(
        "--at-once", type=int, default=8, help="how many uploads share the cluster"
    )

    rollback = add_command("roll-back", _run_rollback, _add_output_options)
    rollback.add_argument("bad_run", help="the timestamp of the visible run")
    rollback.set_defaults(layout=OutputLayout.LATEST.value)

    erase = add_command("erase", _run_erase, _add_output_options)
    erase.add_argument(
        "customers",
        help="a CSV file with the customer_id of every account that still exists",
    )
    erase.add_argument(
        "disposal",
        help="a folder outside the results, to which the unerased files are moved",
    )

    land = add_command("land", _run_land)
    land.add_argument(
        "data_dir", help="the folder that holds the two tables as <name>.parquet"
    )
    land.add_argument(
        "root", help="the snapshots are written below dataset/ in this folder"
    )

    sql = add_command("sql", _run_sql, _add_output_options, _add_result_options)
    sql.add_argument("statement", help="a Spark SQL query")

    query = add_command("query", _run_query, _add_result_options)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see 'orderloom list'"
    )
    query.add_argument(
        "data_dir", help="the folder that holds each table as <name>.parquet"
    )

    add_command("list", _list_queries)
    return parser


def _add_output_options(command: argparse.ArgumentParser) -> None:
    layouts = [layout.value for layout in OutputLayout]
    command.add_argument(
        "root", help="the folder or bucket that holds uploads, results and metrics"
    )
    command.add_argument(
        "--output-prefix",
        default=EtlJob.output_prefix,
        help="the folder of the published runs",
    )
    command.add_argument(
        "--layout",
        choices=layouts,
        default=EtlJob.layout.value,
        help="how runs are arranged there",
    )


def _add_job_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--job-name", default=EtlJob.job_name, help="names the job in logs and metrics"
    )
    command.add_argument(
        "--file-pattern",
        default=EtlJob.file_pattern,
        help="the name of a table's CSV file",
    )
    command.add_argument(
        "--statuses",
        nargs="+",
        default=EtlJob.statuses,
        help="the order statuses to publish",
    )
    command.add_argument(
        "--min-input-rows",
        type=int,
        default=EtlJob.min_input_rows,
        help="reject a smaller export",
    )
    command.add_argument(
        "--table",
        help="keep a catalog table of this name current over the published runs",
    )


def _add_result_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--save-to", help="write the whole result as Parquet to this new folder"
    )
    command.add_argument(
        "--show", type=int, default=20, help="otherwise, print this many rows"
    )
