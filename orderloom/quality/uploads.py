"""Validation checks for uploaded CSV files, run before ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    theta_sketch_agg,
    when,
    zeroifnull,
)

from orderloom.functions.amounts import NUMBER_PATTERN
from orderloom.functions.csv_fields import (
    field_value,
    parse_header,
    is_blank,
    split_fields,
)
from orderloom.functions.times import parse_time
from orderloom.operators.fence import add_pushdown_barrier
from orderloom.schema import INPUT_TABLES, ORDERS
from orderloom.sources.uploads import Uploads

# Candidate column types, narrowest first. Each bit flags a value as compatible with that type.
_INT, _BIGINT, _DOUBLE, _TIMESTAMP = 1, 2, 4, 8
_TYPE_BITS = {
    "int": _INT,
    "bigint": _BIGINT,
    "double": _DOUBLE,
    "timestamp": _TIMESTAMP,
}

# Theta sketches with 2^14 nominal entries are exact up to that size; beyond it the standard error is 0.8%.
_SKETCH_LG_NOM_ENTRIES = 14


def validate_snapshots(uploads: Uploads) -> DataFrame:
    """Check that each snapshot has a non-empty file with all required columns for every input table."""
    tables = (
        struct(lit(t.name).alias("table_name"), lit([*t.required]).alias("required"))
        for t in INPUT_TABLES
    )
    expected = (
        uploads.files.select("snapshot")
        .distinct()
        .select("snapshot", inline(array(*tables)))
    )
    actual = uploads.files.join(
        uploads.data_lines().groupBy("file_id").count(), "file_id", "left"
    )
    missing_columns = coalesce(
        array_except("required", parse_header("header")), "required"
    )
    return (
        expected.join(actual, ["snapshot", "table_name"], "left")
        .select(
            "snapshot",
            "table_name",
            isnotnull("file_id").alias("file_present"),
            zeroifnull("count").alias("row_count"),
            array_join(missing_columns, ",").alias("missing_columns"),
        )
        .withColumn("is_valid", expr("missing_columns = '' AND row_count > 0"))
    )


def find_ragged_lines(uploads: Uploads) -> DataFrame:
    """Find lines that a permissive CSV reader would silently skip ('blank'), pad ('short') or truncate ('long')."""
    files = uploads.files.withColumn("expected_fields", size(split_fields("header")))
    field_count = when(is_blank("line"), 0).otherwise(size(split_fields("line")))
    lines = add_pushdown_barrier(
        uploads.lines.withColumn("found_fields", field_count), "found_fields"
    )
    return (
        lines.join(files, "file_id")
        .where("found_fields <> expected_fields")
        .selectExpr(
            "line_id",
            "snapshot",
            "table_name",
            "IF(found_fields = 0, 'blank', IF(found_fields < expected_fields, 'short', 'long')) AS problem",
            "expected_fields",
            "found_fields",
            "line",
        )
    )


def infer_schemas(uploads: Uploads) -> DataFrame:
    """Infer the narrowest type for each column and flag casts that would drop leading zeros.

    All files are processed in a single scan, whereas ``inferSchema`` would run one job per file.
    """
    fields = uploads.data_lines().select(
        "file_id", posexplode(split_fields("line")).alias("position", "field")
    )
    values = fields.where(~col("field").isin("", '""')).withColumn(
        "value", field_value("field")
    )
    flagged = values.withColumns(
        {
            "fits": _compatible_type_mask(col("value")),
            "padded": expr("value LIKE '0_%'"),
        }
    )
    column_stats = (
        add_pushdown_barrier(flagged.drop("field", "value"))
        .groupBy("file_id", "position")
        .agg(
            expr("count(*) AS n_values"),
            expr("bit_and(fits) AS fits"),
            expr("bool_or(padded) AS padded"),
        )
    )
    columns = uploads.files.select(
        "*", posexplode(parse_header("header")).alias("position", "column_name")
    )
    type_cases = " ".join(
        f"WHEN (fits & {bit}) > 0 THEN '{name}'" for name, bit in _TYPE_BITS.items()
    )
    return columns.join(column_stats, ["file_id", "position"], "left").selectExpr(
        "snapshot",
        "table_name",
        "position + 1 AS column_position",
        "column_name",
        f"CASE {type_cases} ELSE 'string' END AS inferred_type",
        "coalesce(n_values, 0) AS n_values",
        f"coalesce(padded AND (fits & {_BIGINT}) > 0, false) AS loses_zeros",
    )


def detect_schema_drift(schemas: DataFrame) -> DataFrame:
    """Find columns added, removed, moved or retyped since the previous snapshot, given ``infer_schemas`` output."""
    schemas = add_pushdown_barrier(schemas)
    previous = lag("snapshot").over(
        Window.partitionBy("table_name").orderBy("snapshot")
    )
    snapshot_pairs = (
        schemas.select("table_name", "snapshot")
        .distinct()
        .withColumn("previous_snapshot", previous)
        .dropna()
    )

    def select_schema_version(prefix: str, snapshot_col: str) -> DataFrame:
        aliases = (
            f"column_position AS {prefix}_position",
            f"inferred_type AS {prefix}_type",
            f"n_values AS {prefix}_values",
        )
        columns = schemas.selectExpr(
            "table_name", f"snapshot AS {snapshot_col}", "column_name", *aliases
        )
        return columns.join(snapshot_pairs, ["table_name", snapshot_col])

    join_keys = ["table_name", "snapshot", "previous_snapshot", "column_name"]
    changes = """array_compact(array(
        IF(old_position IS NULL, 'added', NULL),
        IF(new_position IS NULL, 'removed', NULL),
        IF(old_position <> new_position, 'moved', NULL),
        IF(old_type <> new_type AND old_values > 0 AND new_values > 0, 'retyped', NULL)))"""
    joined = select_schema_version("old", "previous_snapshot").join(
        select_schema_version("new", "snapshot"), join_keys, "full"
    )
    detail_cols = (
        "previous_snapshot",
        "old_position",
        "new_position",
        "old_type",
        "new_type",
    )
    return joined.selectExpr(
        "snapshot",
        "table_name",
        "column_name",
        f"explode({changes}) AS change_kind",
        *detail_cols,
    )


def estimate_order_overlap(uploads: Uploads) -> DataFrame:
    """Estimate the distinct order counts and their overlap for every pair of snapshots.

    Orders are scanned once to build a fixed-size theta sketch per snapshot; only the sketches are joined.
    """
    order_ids = (
        uploads.of_table(ORDERS).records("order_id").where("order_id IS NOT NULL")
    )
    sketches = add_pushdown_barrier(
        order_ids.groupBy("snapshot")
        .agg(theta_sketch_agg("order_id", _SKETCH_LG_NOM_ENTRIES).alias("sketch"))
        .withColumn("number", row_number().over(Window.orderBy("snapshot")))
        .selectExpr(
            "number",
            "struct(snapshot, sketch, theta_sketch_estimate(sketch) AS size) AS upload",
        )
    )
    later_sketches = sketches.where("number > 1").selectExpr(
        "explode(sequence(1, number - 1)) AS number", "upload AS b"
    )
    return later_sketches.join(sketches.toDF("number", "a"), "number").selectExpr(
        "a.snapshot AS snapshot_a",
        "b.snapshot AS snapshot_b",
        "a.size AS approx_orders_a",
        "b.size AS approx_orders_b",
        "least(theta_sketch_estimate(theta_intersection(a.sketch, b.sketch)), a.size, b.size) AS approx_shared",
    )


def _compatible_type_mask(value: Column) -> Column:
    bigint_value = value.try_cast("bigint")
    integer_mask = (
        when(bigint_value.between(-(2**31), 2**31 - 1), _INT | _BIGINT | _DOUBLE)
        .when(bigint_value.isNotNull(), _BIGINT | _DOUBLE)
        .otherwise(_DOUBLE)
    )
    return (
        when(
            value.rlike(NUMBER_PATTERN),
            when(value.rlike(r"\A[+-]?\d++\z"), integer_mask).otherwise(_DOUBLE),
        )
        .when(parse_time(value).isNotNull(), _TIMESTAMP)
        .otherwise(0)
    )
