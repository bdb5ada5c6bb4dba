"""Monitor the log stream for errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    floor,
    inline,
    lit,
    sequence,
    struct,
    transform,
    unix_seconds,
    when,
)

from orderloom.monitoring.logs import parse_structured_lines
from orderloom.operators.dedupe import deduplicate_stream
from orderloom.sinks.versioned import AggregateTable
from orderloom.sources.location import Location
from orderloom.streaming.job import StreamJob

WINDOW_SECONDS = 3600
SLIDE_SECONDS = 900


class LogAlerts(StreamJob):
    """Count log lines, errors and distinct runs in each one-hour sliding window that contains an error.

    Structured Streaming has no exact ``count_distinct``. Instead, each line is exploded into facts (one for
    the event, plus per-window facts for its run), which are deduplicated and then counted.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._windows = AggregateTable(
            folder / "windows", self._per_window, compact_after=1
        )

    def changes(self, logs: DataFrame) -> DataFrame:
        return deduplicate_stream(
            parse_structured_lines(logs).select(inline(_extract_facts()))
        ).selectExpr(
            "explode(transform(starts, start -> timestamp_seconds(start))) AS window_start",
            "int(fact IN ('line', 'error')) AS n_lines",
            "int(fact = 'error') AS n_errors",
            "int(fact = 'run') AS n_runs",
            "int(fact = 'failing_run') AS n_failing_runs",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._windows.add(batch_id, batch)

    def read(self) -> DataFrame:
        """Return the windows with errors. Error-free windows are also stored, as a late error can trigger an alert."""
        return self._windows.read().where("n_errors > 0")

    @staticmethod
    def _per_window(counts: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in counts.columns if name != "window_start"
        )
        return counts.groupBy("window_start").agg(*sums)


def _extract_facts() -> Column:
    """Build an array of structs per log line, each with a ``fact`` type, event or run ``id`` and window ``starts``."""
    last_start = floor(unix_seconds("logged_at") / SLIDE_SECONDS) * SLIDE_SECONDS
    window_starts = sequence(
        last_start - WINDOW_SECONDS + SLIDE_SECONDS, last_start, lit(SLIDE_SECONDS)
    )
    is_error = col("log_level") == "ERROR"

    def build_fact(name: Column, entity_id: Column, starts: Column) -> Column:
        return struct(name.alias("fact"), entity_id.alias("id"), starts.alias("starts"))

    def build_run_facts(name: str) -> Column:
        return transform(
            window_starts,
            lambda start: build_fact(lit(name), col("correlation_id"), array(start)),
        )

    event_fact = build_fact(
        when(is_error, "error").otherwise("line"),
        col("event_id").cast("string"),
        window_starts,
    )
    failure_facts = when(is_error, build_run_facts("failing_run")).otherwise(array())
    return concat(array(event_fact), build_run_facts("run"), failure_facts)
