"""Run summaries and dropped row counts, aggregated from log lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    element_at,
    expr,
    lag,
    lit,
    nullif,
    regexp_extract,
    to_date,
)

from orderloom.monitoring.logs import parse_structured_lines, with_metrics

_DROPPED_ROWS_PATTERN = r"\A\[([a-z_]+)\] ([0-9]{1,12}) rows dropped: (?:duplicate|(null|malformed) in '([a-z_]+)')\z"


def summarize_runs(logs: DataFrame) -> DataFrame:
    """Summarize each run from its first log line to its last. A run without a metrics record is 'unfinished'.

    Lines are pre-aggregated per run and minute. A minute has at most 60,000 distinct timestamps, so groups
    stay small even when a run floods the log.
    """
    lines = (
        parse_structured_lines(logs)
        .select("event_id", "correlation_id", "logged_at", "log_level", "message")
        .distinct()
    )
    minute = expr("floor(unix_millis(logged_at) / 60000) AS minute")
    minute_stats = (
        with_metrics(lines)
        .groupBy("correlation_id", minute)
        .agg(
            expr("count(*) AS n_lines"),
            expr("count_if(log_level = 'WARNING') AS n_warnings"),
            expr("count_if(log_level = 'ERROR') AS n_errors"),
            expr("sort_array(collect_set(unix_millis(logged_at))) AS times"),
            expr("max(struct(logged_at, event_id, message)) AS last_line"),
            expr(
                "max(struct(logged_at, event_id, metrics.status)) FILTER (WHERE metrics IS NOT NULL) AS last_report"
            ),
        )
    )
    previous_time = lag(element_at("times", -1)).over(
        Window.partitionBy("correlation_id").orderBy("minute")
    )
    max_gap_expr = "array_max(transform(times, (time, i) -> time - coalesce(get(times, i - 1), time_before)))"
    return (
        minute_stats.withColumn("time_before", previous_time)
        .groupBy("correlation_id")
        .agg(
            expr("timestamp_millis(min(times[0])) AS started_at"),
            expr("max(last_line).logged_at AS ended_at"),
            *(
                F.sum(name).alias(name)
                for name in ("n_lines", "n_warnings", "n_errors")
            ),
            expr(
                f"IF(sum(n_lines) > 1, coalesce(max({max_gap_expr}), 0), NULL) AS longest_silence_ms"
            ),
            expr("max(last_line).message AS last_message"),
            expr(
                "nvl2(max(last_report), max(last_report).status, 'unfinished') AS outcome"
            ),
        )
    )


def count_dropped_rows(logs: DataFrame) -> DataFrame:
    """Aggregate the logged counts of dropped rows per day, table, reason and column."""
    table, n_rows, reason, column = (
        regexp_extract("message", _DROPPED_ROWS_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    drop_events = (
        parse_structured_lines(logs, " rows dropped: ")
        .where(col("message").rlike(_DROPPED_ROWS_PATTERN))
        .select(
            "event_id",
            "correlation_id",
            to_date("logged_at").alias("log_date"),
            table.alias("table_name"),
            coalesce(nullif(reason, lit("")), lit("duplicate")).alias("reason"),
            column.alias("column_name"),
            n_rows.cast("bigint").alias("n_rows"),
        )
    )
    return (
        drop_events.distinct()
        .groupBy("log_date", "table_name", "reason", "column_name")
        .agg(
            F.sum("n_rows").alias("rows_dropped"),
            F.max("n_rows").alias("largest_drop"),
            count_distinct("correlation_id").alias("n_runs"),
        )
    )
