"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import contextlib
import io
import math
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.definitions import load_definition
from orderloom.session import start_session
from orderloom.sources.tables import Shop, create_small_dataframe

# Tests plan many queries over few rows, so the JVM's optimizing JIT compiler is not worth its overhead.
_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -XX:+UseParallelGC -Xms3g"

# Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Lower the AQE thresholds so a few thousand rows count as a skewed partition.
SMALL_DATA_SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}


def start_test_session(
    warehouse_dir: str, extra_settings: dict[str, str] | None = None
) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": warehouse_dir,
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
    }
    session = start_session("orderloom-tests", settings | (extra_settings or {}))
    session.sparkContext.setLogLevel("FATAL")
    return session


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def make_shop(spark: SparkSession, customers, orders, items) -> Shop:
    """Build a ``Shop`` whose tables have only the required columns."""
    return Shop(
        table(
            spark,
            "customer_id string, customer_city string, customer_state string",
            customers,
        ),
        table(
            spark,
            "order_id string, customer_id string, order_status string, order_purchase_timestamp string",
            orders,
        ),
        table(
            spark,
            "order_id string, order_item_id bigint, price string, freight_value string",
            items,
        ),
    )


def write_snapshot(root, name: str, **overrides: str | None) -> None:
    """Write a synthetic CSV snapshot of one order with two identically priced lines.

    ``overrides`` maps a table name to replacement file contents, or to ``None`` to omit the file.
    """
    csv_by_table = {
        "customers": "customer_id,customer_city,customer_state\n007,porto alto,qo\n",
        "orders": "order_id,customer_id,order_status,order_purchase_timestamp\n01,007,delivered,2024-01-05 10:00:00\n",
        "order_items": "order_id,order_item_id,price,freight_value\n01,1,10.00,2.50\n01,2,10.00,2.50\n",
    }
    snapshot_dir = Path(str(root), "dataset", name)
    snapshot_dir.mkdir(parents=True)
    for table_name, text in (csv_by_table | overrides).items():
        if text is not None:
            (snapshot_dir / f"{table_name}.csv").write_text(text, encoding="utf-8")


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as a sorted list of tuples, with timestamps as timezone-naive UTC."""
    columns = [column.to_pylist() for column in _to_normalized_arrow(result).columns]
    return sorted(
        zip(*columns, strict=True), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, including duplicates.

    Row order is ignored and floats are compared with a small tolerance.
    """
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert actual.schema == expected.schema, f"{actual.schema} != {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_reference_sql(
    data_dir: str, name: str, select_sql: str = "SELECT * FROM result"
) -> pa.Table:
    """Run the reference SQL query ``name`` in DuckDB over the tables in ``data_dir``.

    ``select_sql`` can refine the output, which is available as the CTE ``result``.
    """
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(
            f"WITH result AS ({load_definition(name)}) {select_sql}"
        ).to_arrow_table()


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("\n+- == Initial Plan ==")[0]


@contextlib.contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Collect ``rows_read`` and ``rows_shuffled`` metrics for the stages run inside the ``with`` block.

    The yielded counter is only populated once the block exits.
    """
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )


def read_files_recursively(directory) -> dict[str, bytes]:
    root = Path(str(directory))
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in arrow_table.schema.types
    ]
    return arrow_table.cast(
        pa.schema(zip(arrow_table.schema.names, types, strict=True))
    )


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return (1, 0.0) if math.isnan(value) else (0, round(value, 6))
    return (2, 0) if value is None else (0, value)


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
