"""Merge-on-read Parquet tables that apply batches of changes without a full rewrite.

Each batch is written to ``changes/version=N``, so write cost scales with the batch rather than the
table. ``base/version=N`` is a full snapshot as of a version, compacted every ``compact_after`` batches
to keep reads fast. Readers merge the latest base with subsequent changes. A batch replayed after a
restart overwrites its own version, so writes are idempotent. With ``buckets``, every version is
hash-bucketed on one key column, and key lookups open only the matching buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from orderloom.operators.dedupe import deduplicate_by_max
from orderloom.operators.joins import lookup_join, union_all
from orderloom.sinks.buckets import BucketSpec, filter_by_keys
from orderloom.sinks.folders import FolderTable
from orderloom.sources.location import Location

MergeFunction = Callable[[DataFrame], DataFrame]

_BASE, _CHANGES = "base", "changes"

# The version of a table's initial load; it precedes a stream's first batch, which has ID 0.
INITIAL_VERSION = -1

# Time travel retention, in versions. Data needed only by older versions is archived in ``_replaced/``.
READABLE_VERSIONS = 32


class VersionedTable:
    """Manages a table's base and change folders. Subclasses define how changes are merged."""

    def __init__(self, root: Location, compact_after: int, buckets: BucketSpec | None):
        self.root = root
        self.buckets = buckets
        self.compact_after = compact_after
        self._schemas: dict[str, StructType] = {}

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows``, unless it has already been written to."""
        if self.last_version() is None:
            self._write(_BASE, INITIAL_VERSION, rows)

    def last_version(self) -> int | None:
        """Return the latest version, or None if nothing has been written."""
        return max([*self._versions(_BASE), *self._versions(_CHANGES)], default=None)

    def _write(self, subdir: str, version: int, rows: DataFrame) -> None:
        # Rewrite existing versions rather than skipping them: a stream commits its state only if its batch is consumed.
        if self.buckets:
            self.buckets.write(self.root / subdir, f"version={version}", rows)
        else:
            FolderTable(self.root / subdir).replace(f"version={version}", rows)
        self._schemas[subdir] = rows.schema
        if subdir == _BASE and version >= READABLE_VERSIONS:
            self._retire_before(
                min(
                    self._parts(version - READABLE_VERSIONS).get(
                        _BASE, [INITIAL_VERSION]
                    )
                )
            )

    def _retire_before(self, min_version: int) -> None:
        """Archive versions before ``min_version`` to bound the version listing that every read performs."""
        for subdir in (_BASE, _CHANGES):
            for version in self._versions(subdir):
                if version < min_version:
                    FolderTable(self.root / subdir).retire(
                        self.root / f"{subdir}/version={version}"
                    )

    def _parts(self, as_of: float) -> dict[str, list[int]]:
        """Return the latest base version and subsequent change versions up to ``as_of``, omitting empty entries."""
        base = [version for version in self._versions(_BASE) if version <= as_of][-1:]
        changes = [
            version
            for version in self._versions(_CHANGES)
            if max(base, default=INITIAL_VERSION) < version <= as_of
        ]
        return {
            subdir: versions
            for subdir, versions in ((_BASE, base), (_CHANGES, changes))
            if versions
        }

    def _scans(
        self, as_of: float, keys: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        """Read the versions selected by ``_parts``, optionally filtered by the single-column DataFrame ``keys``."""
        if not (versions_by_subdir := self._parts(as_of)):
            raise FileNotFoundError(f'nothing has been written to "{self.root}"')
        if keys is None:
            return {
                subdir: self._scan(subdir, versions)
                for subdir, versions in versions_by_subdir.items()
            }
        pattern = self.buckets.pattern(keys) if self.buckets else ""
        (key,) = keys.columns
        return {
            subdir: filter_by_keys(self._scan(subdir, versions, pattern), keys, key)
            for subdir, versions in versions_by_subdir.items()
        }

    def _is_compaction_due(self, version: int) -> bool:
        return len(self._parts(version - 1).get(_CHANGES, [])) + 1 >= self.compact_after

    def _versions(self, subdir: str) -> list[int]:
        return sorted(
            int(folder.name.removeprefix("version="))
            for folder in (self.root / subdir).folders()
        )

    def _scan(
        self, subdir: str, versions: Sequence[int], pattern: str = ""
    ) -> DataFrame:
        spark = self.root.spark
        folders = [self.root / f"{subdir}/version={version}" for version in versions]
        if subdir not in self._schemas:
            first = folders[0]
            self._schemas[subdir] = (
                BucketSpec.schema_of(first)
                if self.buckets
                else spark.read.parquet(str(first)).schema
            )
        schema = StructType(
            [*self._schemas[subdir], StructField("version", LongType())]
        )
        reader = spark.read.schema(schema).option("basePath", str(self.root / subdir))
        return reader.parquet(*(str(folder / pattern) for folder in folders)).select(
            *schema.names
        )


class UpsertTable(VersionedTable):
    """A versioned table with one row per ``key``, where each change is an upsert or a delete."""

    def __init__(
        self,
        root: Location,
        key: Sequence[str],
        compact_after: int = 32,
        buckets: BucketSpec | None = None,
    ):
        super().__init__(root, compact_after, buckets)
        self.key = key

    def upsert(
        self, version: int, rows: DataFrame, remove_if: Column | None = None
    ) -> DataFrame:
        """Upsert ``rows``, which must be unique by key. Rows matching ``remove_if`` delete their key instead.

        Returns ``rows`` read back from storage.
        """
        is_deleted = lit(False) if remove_if is None else remove_if.eqNullSafe(True)
        self._write(_CHANGES, version, rows.withColumn("_removed", is_deleted))
        if self._is_compaction_due(version):
            self._write(_BASE, version, self.read(version))
        return self._scan(_CHANGES, [version]).drop("_removed", "version")

    def read(self, as_of: float = math.inf, keys: DataFrame | None = None) -> DataFrame:
        """Read the table at version ``as_of`` (latest by default). Pass ``keys`` to filter on one key column."""
        scans = self._scans(as_of, keys)
        if _CHANGES in scans:
            changes_df = scans[_CHANGES]
            scans[_CHANGES] = deduplicate_by_max(
                changes_df, self.key, ["version"]
            ).where("NOT _removed")
            if _BASE in scans:
                scans[_BASE] = lookup_join(
                    scans[_BASE], changes_df.select(*self.key), self.key, "left_anti"
                )
        return union_all(scans.values()).drop("_removed", "version")


class AggregateTable(VersionedTable):
    """A versioned table of running aggregates, such as sums or maxima.

    ``merge_fn`` merges changes into the aggregates. Its output columns must match its input columns.
    """

    def __init__(
        self,
        root: Location,
        merge_fn: MergeFunction,
        compact_after: int = 32,
        buckets: BucketSpec | None = None,
    ):
        super().__init__(root, compact_after, buckets)
        self._fold = merge_fn

    def add(self, version: int, rows: DataFrame) -> None:
        """Merge ``rows`` into the aggregates."""
        if not self._is_compaction_due(version):
            self._write(_CHANGES, version, self._fold(rows))
            return
        previous_dfs = (
            self._scans(version - 1).values() if self._parts(version - 1) else []
        )
        self._write(
            _BASE, version, self._fold(union_all([*previous_dfs, rows]).drop("version"))
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current aggregates. Pass ``keys`` to filter on one key column."""
        scans = self._scans(math.inf, keys)
        df = union_all(scans.values()).drop("version")
        return self._fold(df) if _CHANGES in scans else df
