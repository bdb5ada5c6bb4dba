"""Commit protocol for binary files written directly by tasks, for formats that Spark has no writer for.

Tasks access the output folder through ``pyarrow.fs``, so it can be on a shared mount, HDFS, S3 or GCS. Each
task attempt writes its own hidden temp files, and only those of the attempt that Spark commits are renamed
to their final names. A speculative attempt, or a zombie attempt on a lost executor, can therefore never
overwrite a file. The ``manifest`` table is published last, and readers open only the files it lists.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from orderloom.llm.workers import Batches, map_partitions
from orderloom.sinks.scratch import temporary_table
from orderloom.sources.location import Location

_MANIFEST = "manifest"


def prepare_output_folder(folder: Location) -> str:
    """Create ``folder`` and return its URI for the tasks. Raise ``FileExistsError`` if it is already committed."""
    if (folder / _MANIFEST).exists():
        raise FileExistsError(f"{folder} has been written before")
    folder.create_folder()
    return folder.qualified()


def commit_output_folder(folder: Location, files_df: DataFrame) -> None:
    """Run the write tasks of ``files_df``, rename each ``draft`` to its ``file``, then publish the manifest."""
    folder_uri = folder.qualified()
    pending_manifest = folder / f"_pending.{uuid.uuid4().hex}"

    def commit_files(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                commit_temp_file(folder_uri, entry["draft"], entry["file"])
            yield batch

    with temporary_table(files_df, "drafts") as committed_df:
        map_partitions(committed_df, commit_files, committed_df.schema.toDDL()).drop(
            "draft"
        ).write.parquet(str(pending_manifest))
    pending_manifest.move_to(folder / _MANIFEST)


def manifest(folder: Location) -> DataFrame:
    """Read the manifest of a committed folder, with one row per file."""
    return folder.spark.read.parquet(str(folder / _MANIFEST))


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition rows across the cluster regardless of their size, since each represents a whole file."""
    return files_df.repartition(
        int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def create_temp_file(folder_uri: str) -> tuple[str, pa.NativeFile]:
    """Create a hidden temp file unique to this attempt, and return its name and output stream."""
    filesystem, path = _resolve_filesystem(folder_uri)
    temp_name = f".draft-{uuid.uuid4().hex}"
    return temp_name, filesystem.open_output_stream(
        f"{path}/{temp_name}", compression=None, buffer_size=1 << 20
    )


def commit_temp_file(folder_uri: str, temp_name: str, final_name: str) -> None:
    """Rename a temp file to its final name, unless an earlier attempt already did."""
    filesystem, path = _resolve_filesystem(folder_uri)
    source, target = filesystem.get_file_info(
        [f"{path}/{temp_name}", f"{path}/{final_name}"]
    )
    if source.is_file or not target.is_file:
        filesystem.move(source.path, target.path)


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(folder_uri)
    return filesystem.open_input_file(f"{path}/{name}")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
