"""Replay stored tables through a streaming job for backfills or testing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from orderloom.sinks.scratch import scratch_folder
from orderloom.sources.inbox import read_inbox
from orderloom.streaming.job import StreamJob

# Each micro-batch opens and commits one state store per partition, so partitions need enough rows to justify the cost.
MIN_ROWS_PER_PARTITION = 25_000


class ReplayFeed:
    """Stage a table's rows unchanged, partitioned by delivery ID, and stream them one partition at a time."""

    def __init__(self, rows: DataFrame, delivery_id: Column):
        self._folder = scratch_folder(rows.sparkSession, "feed")
        observation = Observation()
        staging_folder = self._folder / "held"
        self._inbox = self._folder / "inbox"
        staged_df = rows.withColumn("delivery", delivery_id).observe(
            observation, count("*").alias("n_rows")
        )
        staged_df.write.parquet(str(staging_folder), partitionBy="delivery")
        self.n_rows = observation.get["n_rows"]
        self._held = {
            int(partition.name.removeprefix("delivery=")): partition
            for partition in staging_folder.folders()
        }
        self._inbox.create_folder()
        self.stream = read_inbox(self._inbox, rows.schema)
        if not self._held:
            # Without an input file, no micro-batch would run and the job would not create its tables.
            rows.write.parquet(str(self._inbox / "empty"))

    @property
    def is_exhausted(self) -> bool:
        """Whether all rows have been delivered."""
        return not self._held

    def deliver_next(self) -> None:
        """Move the pending partition with the lowest delivery ID, if any, into the stream's input folder."""
        if self._held:
            delivery_id = min(self._held)
            self._held.pop(delivery_id).move_to(self._inbox / str(delivery_id))

    def discard(self) -> None:
        """Delete the feed's temporary copy of the data."""
        self._folder.remove()


def choose_num_partitions(*feeds: ReplayFeed) -> int:
    """Choose a partition or bucket count from the feeds' total row count, capped at the shuffle partition count."""
    max_partitions = int(
        feeds[0].stream.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return min(
        max_partitions,
        1 + math.ceil(sum(feed.n_rows for feed in feeds) / MIN_ROWS_PER_PARTITION),
    )


def replay(job: StreamJob, *feeds: ReplayFeed) -> DataFrame:
    """Run ``job`` after each delivery, resuming from its checkpoint each time, and return the final result."""
    n_partitions = choose_num_partitions(*feeds)
    while True:
        for feed in feeds:
            feed.deliver_next()
        job.catch_up(*(feed.stream for feed in feeds), width=n_partitions)
        if all(feed.is_exhausted for feed in feeds):
            break
    for feed in feeds:
        feed.discard()
    return job.read()
