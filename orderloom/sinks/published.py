"""Published order lines and the three supported layouts for runs in the output folder."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from orderloom.errors import InvalidSetting, RollbackRefused
from orderloom.schema import PUBLISHED_SCHEMA
from orderloom.session import configure_session
from orderloom.sinks.folders import FolderTable
from orderloom.sources.location import (
    Location,
    ManagedFolder,
    encode_folder_name,
    decode_folder_name,
    partition_name,
)
from orderloom.sources.tables import create_small_dataframe

RUN_COLUMN = "run_timestamp"
RUN_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"
_RUN_MARKER = "_RUN"
# Marker file in a rolled-back run; contains the timestamp of the run restored in its place.
_WITHDRAWN_MARKER = "_WITHDRAWN"


class OutputLayout(str, Enum):
    """The folder layout for published runs."""

    RUNS = "runs"
    """``<run timestamp>/``: reading the output folder returns the rows of every run."""
    LATEST = "latest"
    """``latest/``: each successful run replaces the previous one."""
    PARTITIONED = "partitioned"
    """``run_timestamp=<run timestamp>/``: all runs are retained, and filtering on that column prunes partitions."""


def partitioned_schema(partition_column: str) -> StructType:
    """Return the published schema plus a string partition column, so '20240108' is not inferred as a number."""
    return StructType(
        [*PUBLISHED_SCHEMA.fields, StructField(partition_column, StringType())]
    )


class PublishedRuns:
    """The job's output folder. Each run is written to a hidden staging folder and then committed."""

    def __init__(self, root: Location, layout: OutputLayout = OutputLayout.RUNS):
        self.root = root
        self.layout = OutputLayout(layout)
        self._folders = FolderTable(root)
        self._spark = configure_session(root.spark)

    def folder_of(self, run_timestamp: str) -> Location:
        """Return a run's output path, whether or not it has been published yet."""
        if self.layout is OutputLayout.LATEST:
            return self.root / "latest"
        if self.layout is OutputLayout.PARTITIONED:
            return self.root / partition_name(RUN_COLUMN, run_timestamp)
        return self.root / encode_folder_name(run_timestamp)

    def new_run_timestamp(self) -> str:
        """Return the current UTC timestamp, advancing by seconds if a run folder already uses it."""
        candidate = datetime.now(timezone.utc)
        while (
            self.layout is not OutputLayout.LATEST
            and self.folder_of(candidate.strftime(RUN_TIMESTAMP_FORMAT)).exists()
        ):
            candidate += timedelta(seconds=1)
        return candidate.strftime(RUN_TIMESTAMP_FORMAT)

    def stage(self, run_timestamp: str, order_lines: DataFrame) -> ManagedFolder:
        """Cast a run to the published schema and write it to staging, hidden from readers."""
        return _stage_run(
            self._folders, encode_folder_name(run_timestamp), run_timestamp, order_lines
        )

    def commit(self, run_timestamp: str, staged: Location) -> Location:
        """Publish all files of a staged run at once."""
        return self._folders.commit(staged, self.folder_of(run_timestamp).name)

    def recover(self) -> None:
        """Restore output that an interrupted run had backed up but not yet replaced."""
        self._folders.recover()

    def roll_back(self, bad_run: str) -> str:
        """Restore the last valid run before ``bad_run`` to ``latest/`` and return the visible run's timestamp.

        The bad run's output is archived and marked so that it is never restored. This is idempotent: a retry,
        even after an interruption, completes the same rollback and goes no further back.
        """
        if self.layout is not OutputLayout.LATEST:
            raise InvalidSetting(
                "only the layout 'latest' has one visible run to roll back"
            )
        self.recover()
        visible_runs = self.visible_runs()
        latest_dir = self.folder_of(bad_run)
        if visible_runs != [bad_run]:
            if visible_runs and bad_run in self.withdrawals():
                return visible_runs[0]
            raise RollbackRefused(f"run {bad_run} is not the visible one")
        archived_dirs = self._folders.former(latest_dir.name)
        valid_runs = {
            _read_run_timestamp(folder): folder
            for folder in archived_dirs
            if not (folder / _WITHDRAWN_MARKER).exists()
        }
        previous_run = max((run for run in valid_runs if run < bad_run), default=None)
        if previous_run is None:
            raise RollbackRefused(f"no good run before {bad_run} is stored")
        if not (latest_dir / _WITHDRAWN_MARKER).exists():
            (latest_dir / _WITHDRAWN_MARKER).write_line(previous_run)
        self._folders.commit(valid_runs[previous_run], latest_dir.name)
        return previous_run

    def withdrawals(self) -> dict[str, str]:
        """Map each rolled-back run to the run restored in its place."""
        markers = (
            folder / _WITHDRAWN_MARKER for folder in self._folders.replaced.folders()
        )
        return {
            _read_run_timestamp(marker.parent): marker.first_line() or ""
            for marker in markers
            if marker.exists()
        }

    def stored_folders(self) -> list[Location]:
        """List the folders of all runs, both visible and archived."""
        return [*self.root.folders(), *self._folders.replaced.folders()]

    def rewrite(
        self, folder: Location, order_lines: DataFrame, trash_dir: Location
    ) -> None:
        """Overwrite one of the ``stored_folders`` in a single commit, moving the old data to ``trash_dir``."""
        table = FolderTable(folder.parent, trash_dir)
        staged = _stage_run(
            table, folder.name, _read_run_timestamp(folder), order_lines
        )
        if (folder / _WITHDRAWN_MARKER).exists():
            (staged / _WITHDRAWN_MARKER).write_line(
                (folder / _WITHDRAWN_MARKER).first_line() or ""
            )
        table.commit(staged, folder.name)

    def move_leftovers(self, trash_dir: Location) -> None:
        """Recover interrupted commits and move all data that is not part of a complete run to ``trash_dir``."""
        visible_table = FolderTable(self.root, trash_dir)
        archive_table = FolderTable(self._folders.replaced, trash_dir)
        for table in (visible_table, archive_table):
            table.recover()
            table.abandon_staged()
        for folder in archive_table.root.folders():
            if not (folder / _RUN_MARKER).exists():
                archive_table.retire(folder)

    def read(self) -> DataFrame:
        """Read all visible runs in the output folder."""
        if not self.root.exists():
            return create_small_dataframe(self._spark, [], self._schema.toDDL())
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(
            str(self.root),
            recursiveFileLookup=self.layout is not OutputLayout.PARTITIONED,
        )

    def read_run(self, run_timestamp: str) -> DataFrame:
        """Read the published columns of one run, without listing or opening the files of other runs."""
        return self.read_folder(self.folder_of(run_timestamp))

    def read_folder(self, folder: Location) -> DataFrame:
        """Read the published columns from a committed or staged run folder."""
        return self._spark.read.schema(PUBLISHED_SCHEMA).parquet(str(folder))

    def visible_runs(self) -> list[str]:
        """List the timestamps of the runs visible to readers, oldest first."""
        return sorted(map(_read_run_timestamp, self.root.folders()))

    def declare(self, table_name: str) -> DataFrame:
        """Register the output folder as an external table in the catalog, or refresh the existing table."""
        catalog = self._spark.catalog
        is_partitioned = self.layout is OutputLayout.PARTITIONED
        self.require_name(table_name)
        if not catalog.tableExists(table_name):
            self.root.create_folder()
            layout_clause = (
                f"PARTITIONED BY ({RUN_COLUMN})"
                if is_partitioned
                else "OPTIONS (recursiveFileLookup true)"
            )
            self._spark.sql(
                f"CREATE TABLE IDENTIFIER(:name) ({self._schema.toDDL()}) USING parquet {layout_clause} LOCATION :path",
                args={"name": table_name, "path": self.root.qualified()},
            )
        if is_partitioned:
            catalog.recoverPartitions(table_name)
        catalog.refreshTable(table_name)
        return self._spark.table(table_name)

    def require_name(self, table_name: str) -> None:
        """Raise unless ``table_name`` is unused or already points to this output folder."""
        if not self._spark.catalog.tableExists(table_name):
            return
        metadata_df = self._spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", args={"name": table_name}
        )
        location_row = metadata_df.where("col_name = 'Location'").first()
        if (
            location_row is None
            or Location(self._spark, location_row.data_type).qualified()
            != self.root.qualified()
        ):
            raise InvalidSetting(
                f'the catalog already has a table {table_name} that does not lie in "{self.root}"'
            )

    @property
    def _schema(self) -> StructType:
        return (
            partitioned_schema(RUN_COLUMN)
            if self.layout is OutputLayout.PARTITIONED
            else PUBLISHED_SCHEMA
        )


def _stage_run(
    table: FolderTable, label: str, run_timestamp: str, order_lines: DataFrame
) -> ManagedFolder:
    cast_exprs = [
        f"CAST({field.name} AS {field.dataType.simpleString()})"
        for field in PUBLISHED_SCHEMA
    ]
    staged = table.stage(label, order_lines.selectExpr(*cast_exprs))
    (staged / _RUN_MARKER).write_line(run_timestamp)
    return staged


def _read_run_timestamp(folder: Location) -> str:
    """Read the run timestamp from its marker file, or from the folder name for migrated or externally written runs."""
    marker = folder / _RUN_MARKER
    if marker.exists():
        return marker.first_line() or ""
    return decode_folder_name(folder.name.removeprefix(f"{RUN_COLUMN}="))
