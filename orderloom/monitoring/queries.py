"""Log analysis queries over the ``job_logs`` table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.monitoring import causes, health, runs
from orderloom.monitoring.logs import get_final_metrics, parse_lines
from orderloom.sinks.scratch import save_and_reload
from orderloom.sources.tables import load_logs


def parse_job_logs(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the log as a typed table with one row per event, unparsable lines included, and return it."""
    events = parse_lines(
        load_logs(spark, data_dir).select("event_id", "line").distinct()
    )
    return save_and_reload(events, destination, "log-events")


def logged_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final metrics record of every logged run."""
    return get_final_metrics(load_logs(spark, data_dir))


def run_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every run, including those that terminated without reporting metrics."""
    return runs.summarize_runs(load_logs(spark, data_dir))


def logged_row_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged counts of dropped rows per day, table, reason and column."""
    return runs.count_dropped_rows(load_logs(spark, data_dir))


def daily_job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts, failure counts, row counts and durations per job and day."""
    return health.compute_daily_health(get_final_metrics(load_logs(spark, data_dir)))


def drop_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful runs, flagging those whose drop rate is well above the job's recent baseline."""
    return health.drop_rate_alerts(get_final_metrics(load_logs(spark, data_dir)))


def job_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's streaks of consecutive failures and their time to recovery."""
    return health.find_outages(get_final_metrics(load_logs(spark, data_dir)))


def error_cause_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the errors of failed runs into recurring causes, each with a template and a run count."""
    return causes.summarize_error_causes(load_logs(spark, data_dir))
