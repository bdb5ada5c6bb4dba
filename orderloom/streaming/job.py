"""Base class for streaming jobs, providing a job folder, checkpointing and exactly-once writes."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.session import get_unset_settings, configure_session, temporary_settings
from orderloom.sinks.scratch import temporary_table
from orderloom.sources.location import Location

# State is never evicted, so keep it off-heap and avoid uploading a full snapshot after every micro-batch.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config on startup, so jobs must not override it concurrently.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in ``folder`` and resumes from there on restart.

    On restart, Spark replays the uncommitted micro-batch with the same ID and rows. Every table
    write is keyed by that ID, so no data is lost or duplicated.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self.spark = configure_session(folder.spark)

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan. Each micro-batch contains only the changes since the previous one."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch from ``changes`` to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def start(
        self, *streams: DataFrame, every: str | None = None, width: int | None = None
    ) -> StreamingQuery:
        """Process available data and stop, or keep running if ``every`` sets a trigger interval such as '1 minute'.

        ``width`` is the number of state partitions and defaults to ``spark.sql.shuffle.partitions``. It cannot
        be changed after the first start.
        """
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        shuffle_settings = {"spark.sql.shuffle.partitions": str(width)} if width else {}
        with _START_LOCK, temporary_settings(
            self.spark,
            get_unset_settings(self.spark, _STATE_STORE_SETTINGS) | shuffle_settings,
        ):
            return writer.start(checkpointLocation=str(self.folder / "checkpoint"))

    def catch_up(self, *streams: DataFrame, width: int | None = None) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(*streams, width=width).awaitTermination()

    def bucket_count(self, requested_buckets: int | None) -> int:
        """Return the bucket count, fixed on the first run to ``requested_buckets`` or the shuffle partition count.

        A micro-batch reads every bucket containing one of its keys, so buckets should far outnumber keys per batch.
        """
        file = self.folder / "_BUCKETS"
        if not file.exists():
            file.write_line(
                str(
                    requested_buckets
                    or self.spark.conf.get("spark.sql.shuffle.partitions")
                )
            )
        return int(file.first_line())

    def joinable(self, batch: DataFrame) -> AbstractContextManager[DataFrame]:
        """Materialize the micro-batch as a temporary table in the job's session, scoped to a ``with`` block.

        Spark disables adaptive query execution in stateful streams, so joins there would not split skewed partitions.
        """
        return temporary_table(batch, "batch", reader=self.spark)
