"""Job health over time. Every function takes the output of ``monitoring.logs.get_final_metrics``."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnotnull,
    size,
    sort_array,
    to_date,
    when,
)

from orderloom.functions.amounts import is_finite
from orderloom.jobs.tracking import FAILED, SUCCESS
from orderloom.operators.ordered import OrderedRows
from orderloom.operators.percentiles import exact_percentile, rank_distinct_values

_RUN_ORDER = ("finished_at", "correlation_id")


def compute_daily_health(runs: DataFrame) -> DataFrame:
    """Return run and failure counts per job and day, with the row counts and durations of successful runs."""
    metric_cols = ("input_row_count", "output_row_count", "duration_seconds")
    runs = runs.withColumns(
        {name: expr(f"IF(status = '{SUCCESS}', {name}, NULL)") for name in metric_cols}
    )
    partial_aggs = (
        expr("count(*) AS runs"),
        expr(f"count_if(status = '{FAILED}') AS failures"),
        expr("sum(input_row_count) AS rows_in"),
        expr("sum(output_row_count) AS rows_out"),
    )
    group_cols = ["job_name", "run_date"]
    dated_runs = runs.withColumn("run_date", to_date("finished_at"))
    durations = rank_distinct_values(
        dated_runs, group_cols, "duration_seconds", *partial_aggs
    )
    return durations.groupBy(*group_cols).agg(
        expr("sum(runs) AS n_runs"),
        expr("sum(failures) AS n_failed"),
        expr("sum(rows_in) AS input_rows"),
        expr("sum(rows_out) AS output_rows"),
        expr(
            "try_divide(100D * (sum(rows_in) - sum(rows_out)), sum(rows_in)) AS drop_percentage"
        ),
        exact_percentile("duration_seconds", 0.5).alias("median_seconds"),
        expr("max(duration_seconds) AS max_seconds"),
    )


def drop_rate_alerts(
    runs: DataFrame, look_back: int = 10, min_runs: int = 3, margin: float = 3.0
) -> DataFrame:
    """Return successful runs, flagging drop rates more than ``margin`` percentage points above the baseline.

    The baseline is the median of the job's previous ``look_back`` runs, and requires at least ``min_runs`` of them.
    """
    valid_runs = runs.where(
        (col("status") == SUCCESS)
        & isnotnull("job_name")
        & is_finite("drop_percentage")
    )
    valid_runs = valid_runs.select(
        "correlation_id", "job_name", "finished_at", "drop_percentage"
    )

    def collect_recent_rates(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(-look_back, -1)
        return {
            "recent": sort_array(collect_list("drop_percentage").over(trailing_window))
        }

    with_recent = (
        OrderedRows.of(valid_runs, ["job_name"], _RUN_ORDER)
        .with_look_back(look_back, collect_recent_rates)
        .rows
    )
    median = expr(
        "(recent[int((size(recent) - 1) / 2)] + recent[int(size(recent) / 2)]) / 2"
    )
    with_baseline = with_recent.select(
        *valid_runs.columns, when(size("recent") >= min_runs, median).alias("baseline")
    )
    excess = F.round(col("drop_percentage") - col("baseline"), 3)
    return with_baseline.withColumn("is_alert", (excess > margin).eqNullSafe(True))


def find_outages(runs: DataFrame) -> DataFrame:
    """Return each job's streaks of consecutive failures, with the time of the next successful run.

    Runs are grouped by their count of prior successes, which a streak shares with the success that ends it.
    """
    finished = runs.where(isnotnull("job_name") & col("status").isin(SUCCESS, FAILED))
    finished = finished.selectExpr(
        "job_name", *_RUN_ORDER, "error", f"int(status = '{SUCCESS}') AS success"
    )
    with_successes = (
        OrderedRows.of(finished, ["job_name"], _RUN_ORDER)
        .with_running_sums(successes=col("success"))
        .rows
    )
    streaks = with_successes.groupBy("job_name", expr("successes - success")).agg(
        expr("min(struct(finished_at, correlation_id, error)) AS first"),
        expr("count_if(success = 0) AS n_failures"),
        expr("max(finished_at) FILTER (WHERE success = 1) AS recovered_at"),
    )
    return streaks.where("n_failures > 0").selectExpr(
        "first.correlation_id AS first_run_id",
        "job_name",
        "first.finished_at AS started_at",
        "first.error AS first_error",
        "n_failures",
        "recovered_at",
        "unix_millis(recovered_at) - unix_millis(first.finished_at) AS outage_ms",
    )
