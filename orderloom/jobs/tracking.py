"""Run tracking: structured JSON logs with a per-run correlation ID, and a persisted metrics record.

Logs are written to the ``orderloom.jobs.tracking`` logger in the format that ``orderloom.monitoring`` parses.
"""

from __future__ import annotations

import json
import logging
import time
import traceback
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from orderloom.errors import InputRejected
from orderloom.plans.accounting import RuleCount
from orderloom.sources.location import Location, encode_folder_name
from orderloom.sources.tables import create_small_dataframe

logger = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"

# Error kind for failures not caused by the input data.
UNEXPECTED = "unexpected"

# A run's final log message is this prefix followed by a JSON object with these fields.
METRICS_PREFIX = "JOB_METRICS "
METRIC_TYPES = {
    "job_name": "string",
    "correlation_id": "string",
    "input_row_count": "bigint",
    "output_row_count": "bigint",
    "dropped_rows": "bigint",
    "drop_percentage": "double",
    "duration_seconds": "double",
    "status": "string",
    "error": "string",
}

_RECORD_TYPES = {
    **METRIC_TYPES,
    "error_kind": "string",
    "run_timestamp": "string",
    "rule_counts": "array<struct<table_name: string, rule: string, column_name: string, n_rows: bigint>>",
}
_RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _RECORD_TYPES.items()
)

# Log level for each rule that drops rows.
_DROP_LOG_LEVELS = {
    "null": logging.WARNING,
    "malformed": logging.WARNING,
    "duplicate": logging.INFO,
}


@dataclass
class Run:
    """A single job attempt. A restart reuses the ``run_timestamp`` with a new ``correlation_id``."""

    job_name: str
    run_timestamp: str
    correlation_id: str
    status: str = "running"
    error: str | None = None
    error_kind: str | None = None
    input_row_count: int = 0
    output_row_count: int = 0
    duration_seconds: float = 0.0
    rule_counts: list[RuleCount] = field(default_factory=list)
    _started: float = field(default_factory=time.monotonic, repr=False)

    @classmethod
    def new(cls, job_name: str, run_timestamp: str) -> Run:
        return cls(job_name, run_timestamp, f"{job_name}-{uuid.uuid4()}")

    @property
    def succeeded(self) -> bool:
        """Whether the run published its output successfully."""
        return self.status == SUCCESS

    @property
    def dropped_rows(self) -> int:
        """Total rows in the three input tables minus published rows; zero unless the run succeeded."""
        return self.input_row_count - self.output_row_count if self.succeeded else 0

    @property
    def drop_percentage(self) -> float:
        """Dropped rows as a percentage of input rows."""
        return round(100 * self.dropped_rows / max(self.input_row_count, 1), 2)

    def log(self, message: str, level: int = logging.INFO, **extra: str) -> None:
        """Emit a JSON log line tagged with this run's correlation ID."""
        now = datetime.now(timezone.utc)
        log_entry = {
            "timestamp": f"{now:%Y-%m-%d %H:%M:%S},{now.microsecond // 1000:03d}",
            "level": logging.getLevelName(level),
            "correlation_id": self.correlation_id,
            "message": message,
            "logger": logger.name,
        }
        logger.log(level, json.dumps(log_entry | extra))

    def begin(self) -> None:
        """Reset the timer and log the start, so the duration excludes time queued during a backfill."""
        self._started = time.monotonic()
        self.log(f"run {self.run_timestamp} started")

    def account(self, counts: list[RuleCount]) -> None:
        """Record the transformation's row counts and log the number of rows dropped by each rule."""
        self.rule_counts = counts
        self.input_row_count = self.counted("input")
        for table, rule, column, n_rows in counts:
            if n_rows and rule in _DROP_LOG_LEVELS:
                reason = f"{rule} in '{column}'" if column else rule
                self.log(
                    f"[{table}] {n_rows} rows dropped: {reason}", _DROP_LOG_LEVELS[rule]
                )
        self.log(f"{self.counted('delivered')} orders passed the status filter")
        self.log(f"join gave {self.counted('joined')} rows")

    def counted(self, rule: str) -> int:
        """Return the total row count for ``rule`` across all tables and columns."""
        return sum(count.n_rows for count in self.rule_counts if count.rule == rule)

    def end(self, error: BaseException | None = None) -> None:
        """Mark the run as successful, or as failed if ``error`` is given, and log the final metrics."""
        if error is None:
            self.status, self.output_row_count = SUCCESS, self.counted("joined")
        else:
            self.status, self.error = FAILED, str(error) or type(error).__name__
            self.error_kind = (
                error.kind if isinstance(error, InputRejected) else UNEXPECTED
            )
            self.log(
                "run stopped",
                logging.ERROR,
                exception="".join(traceback.format_exception(error)),
            )
        self.duration_seconds = round(time.monotonic() - self._started, 2)
        metrics = json.dumps({name: getattr(self, name) for name in METRIC_TYPES})
        self.log(
            METRICS_PREFIX + metrics, logging.INFO if self.succeeded else logging.ERROR
        )


class MetricsTable:
    """A JSON metrics table with one file per run, so runs can write concurrently.

    Records are written from the driver without executors, so a run is recorded even if the cluster fails.
    """

    def __init__(self, root: Location):
        self.root = root

    def record(self, run: Run, error: BaseException | None = None) -> None:
        """Finalize ``run`` and append its metrics record."""
        run.end(error)
        record = {name: getattr(run, name) for name in _RECORD_TYPES}
        record["rule_counts"] = [count._asdict() for count in run.rule_counts]
        file_name = f"{encode_folder_name(run.correlation_id)}.json"
        temp_file = self.root / f"_{file_name}"
        temp_file.write_line(json.dumps(record))
        temp_file.move_to(self.root / file_name)

    @contextmanager
    def recording_failure(self, run: Run) -> Iterator[None]:
        """Record ``run`` as failed if the block raises, then re-raise the exception."""
        try:
            yield
        except BaseException as error:
            self.record(run, error)
            raise

    def read(self) -> DataFrame:
        """Return one row per run, including failed runs."""
        if not self.root.exists():
            return create_small_dataframe(self.root.spark, [], _RECORD_SCHEMA)
        return self.root.spark.read.schema(_RECORD_SCHEMA).json(str(self.root))
