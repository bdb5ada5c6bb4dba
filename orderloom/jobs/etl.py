"""Write-audit-publish batch job: read an export, transform it, and validate the output before publishing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import (
    EmptyInput,
    EmptyResult,
    InputRejected,
    InvalidSetting,
    MissingColumns,
    NoSnapshot,
)
from orderloom.jobs.tracking import MetricsTable, Run
from orderloom.operators.joins import union_all
from orderloom.plans.accounting import AuditedOrderLines
from orderloom.schema import PUBLISHED_STATUSES
from orderloom.session import started_together
from orderloom.sinks.published import OutputLayout, PublishedRuns
from orderloom.sources.location import Location, encode_folder_name
from orderloom.sources.snapshots import (
    DATASET_PREFIX,
    FILE_PATTERN,
    list_snapshots,
    get_latest_snapshot,
    read_snapshot,
)
from orderloom.sources.tables import Shop

METRICS_FOLDER = "metrics"


@dataclass(frozen=True)
class EtlJob:
    """The batch ETL job, with its configuration and storage locations.

    Attributes:
        root: the folder or bucket that holds uploads, results and metrics.
        job_name: the name used in logs and metrics.
        source_prefix: the input folder under ``root``; 'dataset' selects its latest snapshot.
        output_prefix: the output folder under ``root``.
        layout: the directory layout of published runs.
        file_pattern: the filename pattern for a table's CSV file within a snapshot.
        statuses: the order statuses to publish.
        min_input_rows: the minimum total row count of the three input tables, below which the run fails.
        audit: a callback that validates the staged rows before publishing and raises to abort the run.
        table: the name of a catalog table over the output, registered or refreshed by every successful run.
    """

    spark: SparkSession
    root: str
    job_name: str = "orders_etl"
    source_prefix: str = DATASET_PREFIX
    output_prefix: str = "results"
    layout: OutputLayout = OutputLayout.RUNS
    file_pattern: str = FILE_PATTERN
    statuses: Sequence[str] = PUBLISHED_STATUSES
    min_input_rows: int = 1
    audit: Callable[[DataFrame], None] | None = None
    table: str | None = None

    def __post_init__(self) -> None:
        for setting in ("root", "job_name", "source_prefix", "output_prefix"):
            value = getattr(self, setting)
            if not value.strip("/") or value != value.strip():
                raise InvalidSetting(
                    f"{setting} must not be blank or padded with spaces, but is {value!r}"
                )

    @cached_property
    def dataset(self) -> Location:
        """The folder containing the uploaded snapshots."""
        return self._root / DATASET_PREFIX

    @cached_property
    def results(self) -> PublishedRuns:
        """The job's published output."""
        return PublishedRuns(self._root / self.output_prefix, self.layout)

    @cached_property
    def metrics(self) -> MetricsTable:
        """The metrics table, with one record per run."""
        return MetricsTable(self._root / METRICS_FOLDER)

    @cached_property
    def _root(self) -> Location:
        return Location(self.spark, self.root)

    def for_snapshot(self, snapshot: str) -> EtlJob:
        """Return a copy of this job that reads the given snapshot instead of the latest."""
        return replace(
            self, source_prefix=f"{DATASET_PREFIX}/{encode_folder_name(snapshot)}"
        )

    def run(self, run_timestamp: str | None = None) -> Run:
        """Run the job on the CSV files under the source prefix. Pass an interrupted run's timestamp to restart it."""
        return self._run(self._read_source, run_timestamp)

    def run_tables(self, shop: Shop, run_timestamp: str | None = None) -> Run:
        """Like ``run``, but use the given tables instead of reading the source files."""
        return self._run(lambda _: shop, run_timestamp)

    def backfill(
        self,
        snapshots: Iterable[str] | None = None,
        max_workers: int = 8,
        after_each: Callable[[Run], None] | None = None,
    ) -> list[Run]:
        """Publish the given snapshots (all by default), using each snapshot name as the run timestamp.

        Up to ``max_workers`` snapshots are transformed concurrently, but they are committed oldest first,
        and ``after_each`` is called after each run. A failed run does not block the others: quality gate
        failures are returned as failed runs, and any other error is raised once all runs have finished.
        """
        self._get_ready()
        snapshot_names = (
            list_snapshots(self.dataset) if snapshots is None else snapshots
        )
        runs = [self._new_run(name) for name in sorted(set(snapshot_names))]

        def stage_run(run: Run) -> Location:
            return self._stage(run, self.for_snapshot(run.run_timestamp)._read_source)

        with started_together(self.spark, stage_run, runs, max_workers) as futures:
            for run, future in zip(runs, futures, strict=True):
                if future.exception() is None:
                    self._publish(run, future.result())
                if after_each:
                    after_each(run)
        for future in futures:
            with suppress(InputRejected):
                future.result()
        return runs

    def published_accounts(self) -> DataFrame:
        """Return the current accounts: the raw customers from the latest upload published by a backfill."""
        snapshots = list_snapshots(self.dataset)
        if not (published_snapshots := snapshots.keys() & self.results.visible_runs()):
            raise NoSnapshot(
                f'no upload in "{self.dataset}" is published under its own name'
            )
        return read_snapshot(
            snapshots[max(published_snapshots)], self.file_pattern
        ).customers

    def _run(self, read_input: Callable[[Run], Shop], run_timestamp: str | None) -> Run:
        self._get_ready()
        run = self._new_run(run_timestamp)
        self._publish(run, self._stage(run, read_input))
        return run

    def _get_ready(self) -> None:
        self.results.recover()
        if self.table:
            self.results.require_name(self.table)

    def _new_run(self, run_timestamp: str | None) -> Run:
        return Run.new(
            self.job_name,
            (
                self.results.new_run_timestamp()
                if run_timestamp is None
                else run_timestamp
            ),
        )

    def _read_source(self, run: Run) -> Shop:
        use_latest = self.source_prefix == DATASET_PREFIX
        folder = (
            get_latest_snapshot(self.dataset)
            if use_latest
            else self._root / self.source_prefix
        )
        run.log(f'reading "{folder}"')
        return read_snapshot(folder, self.file_pattern)

    def _stage(self, run: Run, read_input: Callable[[Run], Shop]) -> Location:
        """Stage and validate the output. One Spark action both writes it and collects the quality gate counts."""
        run.begin()
        with self.metrics.recording_failure(run):
            lines, get_counts = self._plan(run, read_input(run)).observed()
            staging_dir = self.results.stage(run.run_timestamp, lines)
            run.account(get_counts())
            try:
                self._pass_gates(run, staging_dir)
            except InputRejected:
                staging_dir.remove()
                raise
            return staging_dir

    def _pass_gates(self, run: Run, staging_dir: Location) -> None:
        self._require_input(run)
        if not run.counted("joined"):
            raise EmptyResult(
                "nothing left after the join: no item has a wanted order with a known customer"
            )
        if self.audit:
            self.audit(self.results.read_folder(staging_dir))

    def _publish(self, run: Run, staging_dir: Location) -> None:
        with self.metrics.recording_failure(run):
            run.log(
                f'published "{self.results.commit(run.run_timestamp, staging_dir)}"'
            )
            if self.table:
                self.results.declare(self.table)
        self.metrics.record(run)

    def _plan(self, run: Run, shop: Shop) -> AuditedOrderLines:
        """Build the transformation plan. An export with no rows is reported as empty even if it lacks columns."""
        try:
            return AuditedOrderLines(shop, self.statuses)
        except MissingColumns:
            run.input_row_count = union_all(table.select() for table in shop).count()
            self._require_input(run)
            raise

    def _require_input(self, run: Run) -> None:
        if run.input_row_count < self.min_input_rows:
            raise EmptyInput(
                f"the input has {run.input_row_count} rows and needs at least {self.min_input_rows}"
            )
