"""Writes uploads as CSV files with headers, in the folder layout that the batch job reads."""

from __future__ import annotations

import math

from pyspark.sql.functions import asc_nulls_first, count

from orderloom.sources.location import Location, ManagedFolder, encode_folder_name
from orderloom.sources.snapshots import FILE_PATTERN
from orderloom.sources.tables import create_small_dataframe
from orderloom.sources.uploads import Uploads

LINES_PER_PART = 500_000

# Spark's CSV reader treats a line of tabs or control characters as blank; quote it so it is parsed as a field.
_LINE_TO_WRITE = r"""IF(line < '!' AND trim(line) <> '' AND line RLIKE '^[\\x00- ]+$', '"' || line || '"', line)"""


def land_uploads(
    uploads: Uploads, dataset: Location, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write every uploaded file to ``<dataset>/<snapshot>/<table>.csv`` in a single Spark job.

    Each file is split into part files of about ``lines_per_part`` lines, each with a header and written by its
    own task. Each snapshot is published atomically, and existing snapshots are never modified.
    """
    files = _plan_parts(uploads, lines_per_part)
    snapshots = sorted({file["snapshot"] for file in files})
    if existing_snapshots := [name for name in snapshots if (dataset / name).exists()]:
        raise FileExistsError(
            f'"{dataset}" already has the snapshots {existing_snapshots}'
        )
    if not files:
        return

    plan_df = create_small_dataframe(
        dataset.spark,
        files,
        "file_id bigint, header string, first_part int, n_parts int",
    )
    headers_df = plan_df.selectExpr(
        "file_id",
        "explode(sequence(first_part, first_part + n_parts - 1)) AS part",
        "header AS line",
    )
    lines_df = uploads.lines.join(plan_df, "file_id").selectExpr(
        "file_id",
        "first_part + pmod(hash(line_id), n_parts) AS part",
        "line_id",
        f"{_LINE_TO_WRITE} AS line",
    )
    staging_dir = ManagedFolder(dataset / "_staging", "uploads")
    (
        lines_df.unionByName(headers_df, allowMissingColumns=True)
        .repartitionById(sum(file["n_parts"] for file in files), "part")
        .sortWithinPartitions("file_id", asc_nulls_first("line_id"))
        .select("file_id", "line")
        .write.partitionBy("file_id")
        .option("maxRecordsPerFile", 0)
        .text(str(staging_dir / "files"))
    )

    for file in files:
        (staging_dir / f"files/file_id={file['file_id']}").move_to(
            staging_dir / f"snapshots/{file['snapshot']}/{file['name']}"
        )
    for name in snapshots:
        (staging_dir / f"snapshots/{name}").move_to(dataset / name)
    staging_dir.remove()


def _plan_parts(uploads: Uploads, lines_per_part: int) -> list[dict]:
    """Return one entry per file, with its destination and its assigned range of Spark partitions."""
    line_counts = uploads.lines.groupBy("file_id").agg(count("*").alias("n_lines"))
    files, next_part = [], 0
    for file in uploads.files.join(line_counts, "file_id", "left").collect():
        n_parts = math.ceil((file.n_lines or 1) / lines_per_part)
        files.append(
            {
                "file_id": file.file_id,
                "snapshot": encode_folder_name(file.snapshot),
                "name": FILE_PATTERN.format(table=encode_folder_name(file.table_name)),
                "header": file.header,
                "first_part": next_part,
                "n_parts": n_parts,
            }
        )
        next_part += n_parts
    return files
