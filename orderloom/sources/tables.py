"""Load raw tables stored as ``<data_dir>/<name>.parquet`` (a single file or a folder of part files)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.operators.validation import require_columns
from orderloom.schema import INPUT_TABLES, TableRules
from orderloom.session import configure_session, run_concurrently


class Shop(NamedTuple):
    """The three tables of a shop export, regardless of source."""

    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def with_rules(self) -> Iterator[tuple[DataFrame, TableRules]]:
        """Pair each table with its rules."""
        return zip(self, INPUT_TABLES, strict=True)

    def narrowed(self, *extra_columns: str) -> Shop:
        """Prune each table to the raw columns needed to compute the published columns and ``extra_columns``."""
        return Shop(
            *(narrowed(df, rules, *extra_columns) for df, rules in self.with_rules())
        )


def narrowed(raw_df: DataFrame, rules: TableRules, *extra_columns: str) -> DataFrame:
    """Check a single table's required columns and prune it as described in ``Shop.narrowed``."""
    require_columns(raw_df, rules.required, rules.name)
    return raw_df.selectExpr(*rules.needed_for(extra_columns))


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a Parquet table, interpreting timestamps without a time zone as UTC."""
    return cast_ntz_to_utc(
        configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")
    )


def cast_ntz_to_utc(df: DataFrame) -> DataFrame:
    """Cast ``timestamp_ntz`` columns to ``timestamp``, the type all downstream steps expect."""
    ntz_casts = {
        column: col(column).cast("timestamp")
        for column, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    return df.withColumns(ntz_casts) if ntz_casts else df


def load_shop_table(spark: SparkSession, data_dir: str, rules: TableRules) -> DataFrame:
    """Load ``shop_customers``, ``shop_orders`` or ``shop_order_items``, as specified by ``rules``."""
    return load_table(spark, data_dir, f"shop_{rules.name}")


def load_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Load all three tables of the shop export."""
    return Shop(
        *run_concurrently(
            spark, lambda rules: load_shop_table(spark, data_dir, rules), INPUT_TABLES
        )
    )


def load_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order change events: full order rows with ``update_id``, ``changed_at`` and ``received_at``."""
    return load_table(spark, data_dir, "order_updates")


def load_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load item corrections: exported rows with a ``correction_id`` and the corrected order ID, price and freight."""
    return load_table(spark, data_dir, "item_corrections")


def load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log lines from past runs: ``event_id``, ``received_at`` and ``line``."""
    return load_table(spark, data_dir, "job_logs")


def create_small_dataframe(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. one row per run) via Arrow, so reading it does not start Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )
