"""Run this package's Python code on executors in size-bounded Arrow batches."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.session import get_unset_settings, configure_session
from orderloom.sinks.scratch import persistent_folder

Batches = Iterator[pa.RecordBatch]

# The operators need tens of bytes of working memory per byte of text in a batch.
BATCH_BYTES = 4 << 20

_prepared_applications = weakref.WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> SparkSession:
    """Ship the library to the executors, once per application, and limit the byte size of Arrow batches."""
    for key, value in get_unset_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    ).items():
        spark.conf.set(key, value)
    with _prepare_lock:
        if spark.sparkContext not in _prepared_applications:
            archive = persistent_folder(spark, "code") / "orderloom-workers.zip"
            archive.write_bytes(_zip_library())
            spark.sparkContext.addPyFile(archive.qualified())
            _prepared_applications.add(spark.sparkContext)
    return configure_session(spark)


def map_batches(df: DataFrame, func: Callable[..., Iterable], schema: str) -> DataFrame:
    """Apply ``func`` to the Arrow columns of each batch. It must return columns that match ``schema``."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(list(func(*batch.columns)), schema=arrow_schema)

    return map_partitions(df, process_partition, schema)


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, which must yield tuples in ``schema`` column order."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        buffer, buffer_bytes = [], 0
        for record in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(record)
            buffer_bytes += sum(
                len(value) if isinstance(value, str | bytes) else 8 for value in record
            )
            if buffer_bytes >= BATCH_BYTES:
                yield pa.record_batch(
                    list(zip(*buffer, strict=True)), schema=arrow_schema
                )
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=arrow_schema)

    return map_partitions(df, process_partition, schema)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call ``mapInArrow`` after making the library available on the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    group_keys: list[str],
    func: Callable[[pa.Table], Iterable],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must ensure that groups are small."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(list(func(group)), schema=arrow_schema)

    prepare_workers(df.sparkSession)
    return df.groupBy(*group_keys).applyInArrow(process_group, schema)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for file in package_dir.rglob("*.py"):
            archive.write(file, file.relative_to(package_dir.parent))
    return buffer.getvalue()
