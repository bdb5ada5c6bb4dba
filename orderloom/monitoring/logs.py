"""Parses raw log lines into typed events and metrics records."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, lit, substr, when

from orderloom.jobs.tracking import METRIC_TYPES, METRICS_PREFIX
from orderloom.operators.dedupe import deduplicate_by_max
from orderloom.operators.fence import add_pushdown_barrier

_LINE_FIELDS = (
    "timestamp",
    "level",
    "correlation_id",
    "logger",
    "message",
    "exception",
)
_LOG_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}\z"


def parse_lines(logs: DataFrame) -> DataFrame:
    """Parse each line of ``logs`` into a typed row. Unstructured lines keep their full text as ``message``."""
    record = _parse_json_object(col("line"), dict.fromkeys(_LINE_FIELDS, "string"))
    is_record = expr("record._broken IS NULL AND record.correlation_id IS NOT NULL")
    logged_at = when(
        is_record & col("record.timestamp").rlike(_LOG_TIME_PATTERN),
        expr("try_cast(replace(record.timestamp, ',', '.') AS timestamp)"),
    )
    records = add_pushdown_barrier(
        logs.withColumn("record", record).withColumn("logged_at", logged_at),
        "record",
        "logged_at",
    )
    return records.selectExpr(
        "event_id",
        "logged_at IS NOT NULL AS is_structured",
        "logged_at",
        "nvl2(logged_at, record.level, NULL) AS log_level",
        "nvl2(logged_at, record.correlation_id, NULL) AS correlation_id",
        "nvl2(logged_at, record.logger, NULL) AS logger",
        "nvl2(logged_at, record.message, line) AS message",
        "nvl2(logged_at, record.exception, NULL) AS exception",
    )


def parse_structured_lines(logs: DataFrame, *keywords: str) -> DataFrame:
    """Return the structured records from ``parse_lines``, without deduplicating redelivered events.

    If ASCII ``keywords`` are given, lines that cannot contain any of them, even JSON-escaped, are skipped before parsing.
    """
    if keywords:
        logs = logs.where(
            reduce(
                operator.or_,
                (col("line").contains(keyword) for keyword in (*keywords, "\\u00")),
            )
        )
    return parse_lines(logs).where("is_structured").drop("is_structured")


def with_metrics(lines: DataFrame) -> DataFrame:
    """Add a ``metrics`` struct parsed from the message, or null if it is not a complete metrics message."""
    message = col("message")
    metrics = _parse_json_object(
        substr(message, lit(len(METRICS_PREFIX) + 1)), METRIC_TYPES
    )
    is_metrics_message = message.startswith(METRICS_PREFIX) & message.rlike(
        rf"(?s)\A{METRICS_PREFIX}\s*\{{.*\}}\s*\z"
    )
    parsed = add_pushdown_barrier(
        lines.withColumn("metrics", when(is_metrics_message, metrics)), "metrics"
    )
    return parsed.withColumn(
        "metrics", expr("IF(metrics._broken IS NULL, metrics, NULL)")
    )


def get_final_metrics(logs: DataFrame) -> DataFrame:
    """Return the latest metrics record of each run, as reported. A run may report success and fail afterwards."""
    metrics_lines = with_metrics(parse_structured_lines(logs, METRICS_PREFIX)).where(
        "metrics IS NOT NULL"
    )
    metric_cols = (
        "input_row_count",
        "output_row_count",
        "dropped_rows",
        "drop_percentage",
        "duration_seconds",
    )
    records = metrics_lines.selectExpr(
        "correlation_id",
        "metrics.job_name",
        "logged_at AS finished_at",
        *(f"metrics.{name}" for name in ("status", "error", *metric_cols)),
        "event_id",
    )
    return deduplicate_by_max(
        records, ["correlation_id"], ["finished_at", "event_id"]
    ).drop("event_id")


def _parse_json_object(text: Column, field_types: dict[str, str]) -> Column:
    """Parse the given fields of a JSON object. Malformed input sets the corrupt record field ``_broken``."""
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in field_types.items()
    )
    return from_json(
        text, f"{schema}, _broken string", {"columnNameOfCorruptRecord": "_broken"}
    )
