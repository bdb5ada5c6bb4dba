"""A Parquet table with all-or-nothing replacement of each subfolder.

Spark's overwrite mode deletes the old files before writing the new ones, so a failed job loses the
data. Instead, new data is written under ``_staging/``, which readers ignore, and renamed into place once
it is complete. Replaced data is archived under ``_replaced/`` for rollback rather than deleted.
Different folders can be written concurrently, but each folder supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from orderloom.sources.location import Location, ManagedFolder


class FolderTable:
    """A table whose subfolders are each committed by a single rename. Old versions are archived in ``archive_dir``."""

    def __init__(self, root: Location, archive_dir: Location | None = None):
        self.root = root
        self.replaced = archive_dir or root / "_replaced"

    def stage(
        self, label: str, rows: DataFrame, partition_by: str | None = None
    ) -> ManagedFolder:
        """Write ``rows`` to a hidden staging folder, archiving any interrupted attempts with the same ``label``."""
        staging_dir = self.root / "_staging"
        for folder in staging_dir.folders():
            if folder.name.rpartition(".")[0] == label:
                self.retire(folder)
        staged = ManagedFolder(staging_dir, label)
        rows.write.parquet(str(staged), partitionBy=partition_by)
        return staged

    def commit(self, staged: Location, name: str) -> Location:
        """Publish a staged folder as ``name``, replacing any previous version."""
        target = self.root / name
        backup = self.root / f"_parked/{name}"
        self._settle(backup)
        if not target.exists():
            staged.move_to(target)
            return target
        target.move_to(backup)
        try:
            staged.move_to(target)
        finally:
            self._settle(backup)
        return target

    def replace(self, name: str, rows: DataFrame) -> Location:
        """Overwrite the folder ``name`` with ``rows``."""
        return self.commit(self.stage(name, rows), name)

    def add_once(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the folder if it does not exist, then read it back. Replaying a batch is idempotent."""
        if not (self.root / name).exists():
            self.replace(name, rows)
        return self.root.spark.read.schema(rows.schema).parquet(str(self.root / name))

    def replace_partitions(
        self, rows: DataFrame, partition_column: str, emptied: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows`` and leave the others untouched.

        Partitions whose value is in ``emptied`` are archived if they received no rows.
        """
        staged = self.stage(
            f"by_{partition_column}", rows, partition_by=partition_column
        )
        partitions = staged.folders()
        for partition in partitions:
            self.commit(partition, partition.name)
        staged.remove()
        written_names = {partition.name for partition in partitions}
        for value in emptied:
            old_partition = self.root / f"{partition_column}={value}"
            if old_partition.name not in written_names and old_partition.exists():
                self.retire(old_partition)

    def recover(self) -> None:
        """Restore folders whose commit was interrupted between its two renames."""
        for backup in (self.root / "_parked").folders():
            self._settle(backup)

    def abandon_staged(self) -> None:
        """Archive all uncommitted staged data. Must not be called while a writer is active."""
        if (self.root / "_staging").exists():
            self.retire(self.root / "_staging")

    def retire(self, folder: Location) -> None:
        """Archive a folder under a unique, timestamped name."""
        archived_at = f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}"
        folder.move_to(
            self.replaced / f"{folder.name}.{archived_at}.{uuid.uuid4().hex}"
        )

    def former(self, name: str) -> list[Location]:
        """List the archived versions of the folder ``name``, oldest first."""
        return [
            folder
            for folder in self.replaced.folders()
            if folder.name.rsplit(".", 2)[0] == name
        ]

    def _settle(self, backup: Location) -> None:
        if not backup.exists():
            return
        target = self.root / backup.name
        if target.exists():
            self.retire(backup)
        else:
            backup.move_to(target)
