"""Groups the free-text errors of failed runs into recurring causes.

Obvious variable values are masked first to produce message templates. Templates that differ in only one
token are then merged if they have many variants relative to their run count: that token is treated as a
variable too, such as a host or table name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    log2,
    md5,
    nullif,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from orderloom.jobs.tracking import FAILED, METRICS_PREFIX
from orderloom.monitoring.logs import parse_structured_lines, with_metrics
from orderloom.operators.fence import add_pushdown_barrier
from orderloom.operators.joins import lookup_join
from orderloom.sinks.scratch import materialize

WILDCARD = "<*>"

# Indented traceback lines are stack frames: they show where a run failed, not why.
_STACK_FRAMES_PATTERN = r"(?m)\n[ \t].*|^Traceback \(most recent call last\):$"

# Variable values in a message: quoted text, paths, and tokens that contain a digit.
_VALUE_PATTERNS = (
    r"\"[^\"]*+\"|(?<!\w)'[^']*+'(?!\w)",
    r"(?<!\S)[^\s/]*+/\S++",
    r"(?<![\w.-])(?=[\w.-]*\d)[\w.-]*\w",
    r"<\*>(?:, <\*>)++",
)


def summarize_error_causes(logs: DataFrame, variant_margin: float = 2) -> DataFrame:
    """Return one row per cause, with its template, failed run count, first and last occurrence, and an example error.

    Variables keep taking new values as runs accumulate, whereas a few recurring tokens indicate distinct causes.
    A token is therefore treated as a variable if it has at least ``log2(runs) + variant_margin`` variants: by
    default, 4 for 4 runs and 12 for 1,000.
    """
    templates = materialize(
        find_failed_runs(logs)
        .groupBy(mask_values(col("error")).alias("template"))
        .agg(
            expr("count(*) AS n_runs"),
            expr("count_if(has_trace) AS n_with_trace"),
            expr("min(failed_at) AS first_seen"),
            expr("max(struct(failed_at, correlation_id, error)) AS last"),
        ),
        "templates",
    )
    generalized = templates.join(
        _generalize_templates(templates, variant_margin), "template", "left"
    )
    causes = generalized.groupBy(coalesce("wider", "template").alias("template")).agg(
        expr("sum(n_runs) AS n_runs"),
        expr("sum(n_with_trace) AS n_with_trace"),
        expr("min(first_seen) AS first_seen"),
        expr("max(last).failed_at AS last_seen"),
        expr("max(last).correlation_id AS example_run_id"),
        expr("max(last).error AS example_error"),
    )
    return causes.select(md5("template").alias("cause_id"), "*")


def find_failed_runs(logs: DataFrame) -> DataFrame:
    """Return runs that reported failure, or logged an error but no metrics, with their most informative error text."""
    lines = parse_structured_lines(logs, "ERROR", "exception", METRICS_PREFIX).where(
        expr("log_level = 'ERROR' OR exception IS NOT NULL")
        | col("message").startswith(METRICS_PREFIX)
    )
    lines = with_metrics(lines).withColumn(
        "exception", _strip_stack_frames(col("exception"))
    )

    def get_latest(value_expr: str, condition: str) -> Column:
        return expr(
            f"(max(struct(logged_at, event_id, {value_expr} AS value)) FILTER (WHERE {condition})).value"
        )

    runs = lines.groupBy("correlation_id").agg(
        F.max("logged_at").alias("failed_at"),
        get_latest("metrics", "metrics IS NOT NULL").alias("report"),
        get_latest("exception", "exception IS NOT NULL").alias("trace"),
        get_latest(
            f"IF(startswith(message, '{METRICS_PREFIX}'), '', message)",
            "log_level = 'ERROR'",
        ).alias("message"),
    )
    failed_runs = add_pushdown_barrier(runs).where(
        f"nvl2(report, report.status = '{FAILED}', message IS NOT NULL)"
    )
    error_texts = (
        _strip_stack_frames(col("report.error")),
        col("trace"),
        col("message"),
    )
    error = coalesce(
        *(nullif(text, lit("")) for text in error_texts), lit("no reason logged")
    ).alias("error")
    return failed_runs.select(
        "correlation_id", "failed_at", error, isnotnull("trace").alias("has_trace")
    )


def mask_values(text: Column) -> Column:
    """Replace each variable value with a wildcard, collapsing a list of values into a single wildcard."""
    return reduce(
        lambda acc, pattern: regexp_replace(acc, pattern, WILDCARD),
        _VALUE_PATTERNS,
        text,
    )


def _strip_stack_frames(text: Column) -> Column:
    return trim(
        regexp_replace(regexp_replace(text, _STACK_FRAMES_PATTERN, ""), r"\s+", " ")
    )


def _generalize_templates(templates: DataFrame, variant_margin: float) -> DataFrame:
    """Map each mergeable ``template`` to ``wider``, masking the one token that matches the most other templates.

    Templates are grouped by a hash of their remaining tokens, which avoids pairwise comparison. That hash is
    the XOR of all token hashes but one, which keeps the work linear in the message length. Merged templates
    must share a literal token, since wildcards alone do not identify a cause.
    """
    tokenized = templates.selectExpr(
        "template", "n_runs", "md5(template) AS id", "split(template, ' ') AS words"
    )
    token_hashes = transform("words", lambda token, pos: xxhash64(token, pos))
    template_hash = aggregate(
        token_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    n_fixed = size(array_remove("words", WILDCARD)).alias("n_fixed")
    variants = (
        tokenized.select("id", "n_runs", "words", template_hash.alias("whole"), n_fixed)
        .select(
            "id",
            "n_runs",
            "whole",
            "n_fixed",
            posexplode("words").alias("position", "word"),
        )
        .where(col("n_fixed") > (col("word") != WILDCARD).cast("int"))
        .selectExpr(
            "id", "n_runs", "position", "whole ^ xxhash64(word, position) AS rest"
        )
    )
    variant_counts = variants.groupBy("position", "rest").agg(
        count("*").alias("count"), F.sum("n_runs").alias("all_runs")
    )
    mergeable_groups = variant_counts.where(
        col("count") >= log2("all_runs") + variant_margin
    )
    best_position = F.max(struct("count", "position"))["position"].alias("position")
    mask_positions = (
        lookup_join(variants, mergeable_groups, ["position", "rest"])
        .groupBy("id")
        .agg(best_position)
    )
    masked_tokens = transform(
        "words",
        lambda token, pos: when(pos == col("position"), WILDCARD).otherwise(token),
    )
    return tokenized.join(mask_positions, "id").select(
        "template", array_join(masked_tokens, " ").alias("wider")
    )
