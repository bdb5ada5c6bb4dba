"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from orderloom.sources.location import Location, ManagedFolder

# A Spark local property, so that threads and streams started inside a scope inherit it.
_SCOPE_PROPERTY = "orderloom.scratch.scope"
_catalog_names: dict[str, list[str]] = {}


def persistent_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A path nobody has used yet, in the shared folder named by ``spark.checkpoint.dir``. No scope removes it."""
    return ManagedFolder(Location(spark, _shared_folder(spark)) / "orderloom", label)


def scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a unique scratch path that is deleted when the enclosing ``scratch_scope``, if any, exits."""
    scope_path = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    return (
        ManagedFolder(Location(spark, scope_path), label)
        if scope_path
        else persistent_folder(spark, label)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch data and scratch tables created in the block. Save results before exiting."""
    sc = spark.sparkContext
    folder = scratch_folder(spark, "scope")
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, str(folder))
    _catalog_names[str(folder)] = []
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        for name in _catalog_names.pop(str(folder)):
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        folder.remove()


def scratch_table_name(spark: SparkSession, label: str) -> str:
    """Return a unique catalog table name. The table is dropped when the enclosing ``scratch_scope`` exits."""
    name = f"{label}_{uuid.uuid4().hex}"
    _catalog_names.get(spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY), []).append(
        name
    )
    return name


def save_and_reload(rows: DataFrame, destination: str | None, label: str) -> DataFrame:
    """Write ``rows`` to the new folder ``destination``, or to scratch storage if none is given, and read them back."""
    return (
        _write_and_reload(rows, Location(rows.sparkSession, destination))
        if destination
        else materialize(rows, label)
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates the lineage, so downstream steps do not recompute the data, even after executor loss.
    Unlike ``checkpoint()``, Parquet also gives the planner accurate size statistics.
    """
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, label))


def materialize_with_metric(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return them with the aggregate ``metric`` observed during the write."""
    return IterationCheckpoint(label).advance(rows, metric)


@contextmanager
def temporary_table(
    rows: DataFrame, label: str, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the block. Pass ``reader`` to read them back in another session."""
    folder = scratch_folder(rows.sparkSession, label)
    try:
        yield _write_and_reload(rows, folder, reader)
    finally:
        folder.remove()


class IterationCheckpoint:
    """Checkpoints a DataFrame between loop iterations, retaining only the latest checkpoint."""

    def __init__(self, label: str):
        self._label = label
        self._folder: ManagedFolder | None = None

    def advance(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Replace the previous checkpoint with ``rows``; return the reloaded rows and the aggregate ``metric``."""
        folder = scratch_folder(rows.sparkSession, self._label)
        observation = Observation()
        checkpoint_df = _write_and_reload(
            rows.observe(observation, metric.alias("figure")), folder
        )
        self.release()
        self._folder = folder
        return checkpoint_df, observation.get["figure"]

    def release(self) -> None:
        """Delete the latest checkpoint. Call this only once nothing depends on it."""
        if self._folder:
            self._folder.remove()


def _write_and_reload(
    rows: DataFrame, folder: Location, reader: SparkSession | None = None
) -> DataFrame:
    rows.write.parquet(str(folder))
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(str(folder))


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()
