"""Parquet folders bucketed by key hash, so that looking up a few keys reads only a few small buckets."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import collect_set, pmod, xxhash64
from pyspark.sql.types import StructType

from orderloom.operators.joins import can_broadcast, lookup_join
from orderloom.sinks.folders import FolderTable
from orderloom.sources.location import Location

_BUCKET_COLUMN = "bucket"
_SCHEMA_FILE = "_SCHEMA"
# An empty bucket included in every glob pattern, because Spark fails on a glob that matches nothing.
_PLACEHOLDER_BUCKET = -1


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on column ``key`` into ``count`` subfolders. A table's bucket count must never change."""

    key: str
    count: int

    def write(self, parent: Location, name: str, rows: DataFrame) -> None:
        """Overwrite the folder ``name`` with ``rows``, writing about one file per non-empty bucket."""
        table = FolderTable(parent)
        staged = table.stage(
            name,
            rows.withColumn(_BUCKET_COLUMN, self._number).hint(
                "rebalance", _BUCKET_COLUMN
            ),
            _BUCKET_COLUMN,
        )
        (staged / f"{_BUCKET_COLUMN}={_PLACEHOLDER_BUCKET}").create_folder()
        (staged / _SCHEMA_FILE).write_line(rows.schema.json())
        table.commit(staged, name)

    def observed(self, keys: DataFrame) -> tuple[DataFrame, Callable[[], list[int]]]:
        """Return ``keys`` with an observation attached, and a callable that returns their bucket IDs once written."""
        observation = Observation()
        observed_keys = keys.observe(
            observation, collect_set(self._number).alias("touched")
        )
        return observed_keys, lambda: observation.get["touched"]

    def pattern(
        self, keys: DataFrame | None, bucket_ids: Sequence[int] | None = None
    ) -> str:
        """Build a glob pattern for the buckets that may contain ``keys``, or for all buckets if ``keys`` is None.

        Collects at most ``count`` rows. Pass the ``bucket_ids`` from ``observed`` to avoid scanning the keys.
        """
        if keys is None:
            return f"{_BUCKET_COLUMN}=*"
        if bucket_ids is None:
            bucket_ids = [
                bucket_id
                for (bucket_id,) in keys.select(self._number).distinct().collect()
            ]
        return f"{_BUCKET_COLUMN}={{{','.join(map(str, [_PLACEHOLDER_BUCKET, *sorted(bucket_ids)]))}}}"

    @staticmethod
    def schema_of(folder: Location) -> StructType:
        return StructType.fromJson(json.loads((folder / _SCHEMA_FILE).first_line()))

    @property
    def _number(self) -> Column:
        return pmod(xxhash64(self.key), self.count)


class LookupTable:
    """A write-once bucketed table for key lookups. Reuses the folder if a previous run already wrote it."""

    def __init__(
        self, parent: Location, name: str, rows: DataFrame, buckets: BucketSpec
    ):
        self._folder = parent / name
        self._schema = rows.schema
        self._buckets = buckets
        if not self._folder.exists():
            buckets.write(parent, name, rows)

    def read(
        self,
        keys: DataFrame | None = None,
        bucket_ids: Sequence[int] | None = None,
        exact: bool = True,
    ) -> DataFrame:
        """Read all rows, or only those matching ``keys``, which should be materialized.

        See ``BucketSpec.pattern`` for ``bucket_ids`` and ``filter_by_keys`` for ``exact``.
        """
        glob_path = self._folder / self._buckets.pattern(keys, bucket_ids)
        df = self._folder.spark.read.schema(self._schema).parquet(str(glob_path))
        return (
            df if keys is None else filter_by_keys(df, keys, self._buckets.key, exact)
        )


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, join_key: str, exact: bool = True
) -> DataFrame:
    """Semi-join ``rows`` with ``keys``. Small key sets can be broadcast, filtering ``rows`` before any shuffle.

    With keys too large to broadcast, all ``rows`` are shuffled anyway. Callers that join with the batch afterwards
    can pass ``exact=False`` to get ``rows`` unfiltered in that case, which avoids reading and shuffling the keys.
    """
    distinct_keys = keys.select(join_key).distinct()
    return (
        lookup_join(rows, distinct_keys, join_key, "left_semi")
        if exact or can_broadcast(distinct_keys)
        else rows
    )
