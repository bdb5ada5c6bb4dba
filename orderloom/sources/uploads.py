"""Read uploaded CSV files from the upload service's two tables: file metadata and raw lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr

from orderloom.functions.csv_fields import (
    field_value,
    parse_header,
    is_blank,
    split_fields,
)
from orderloom.operators.fence import add_pushdown_barrier
from orderloom.schema import TableRules
from orderloom.session import run_concurrently
from orderloom.sources.tables import load_table


class Uploads(NamedTuple):
    """The upload tables: ``files`` (file_id, snapshot, table_name, header) and ``lines`` (line_id, file_id, line)."""

    files: DataFrame
    lines: DataFrame

    def only(self, condition: Column) -> Uploads:
        """Filter to the files that match ``condition``."""
        return Uploads(self.files.where(condition), self.lines)

    def of_table(self, rules: TableRules) -> Uploads:
        """Filter to the files for the given table."""
        return self.only(col("table_name") == rules.name)

    def of_snapshots(self, names: list[str]) -> Uploads:
        """Filter to the files in the given snapshots."""
        return self.only(col("snapshot").isin(names))

    def snapshots(self) -> list[str]:
        """Return all snapshot names, oldest first."""
        return sorted({name for (name,) in self.files.select("snapshot").collect()})

    def data_lines(self) -> DataFrame:
        """Return the non-blank lines."""
        return self.lines.where(~is_blank("line"))

    def records(self, *columns: str) -> DataFrame:
        """Parse each data line into a row with snapshot, table_name, line_id, line, and ``columns`` as strings.

        Each line is parsed using its own file's header. Columns missing from the header or from a short
        line are null.
        """
        header_names = parse_header("header")
        positions = [
            (array_position(header_names, name) - 1).cast("int").alias(f"_at_{name}")
            for name in columns
        ]
        file_layouts = self.files.select(
            "file_id", "snapshot", "table_name", *positions
        )
        lines = (
            self.data_lines()
            .join(file_layouts, "file_id")
            .withColumn("_fields", split_fields("line"))
        )
        field_exprs = [
            field_value(expr(f"get(_fields, _at_{name})")).alias(name)
            for name in columns
        ]
        return add_pushdown_barrier(lines, "_fields").select(
            "snapshot", "table_name", "line_id", "line", *field_exprs
        )


def load_uploads(spark: SparkSession, data_dir: str) -> Uploads:
    """Load the ``upload_files`` and ``upload_lines`` tables."""
    table_names = ("upload_files", "upload_lines")
    return Uploads(
        *run_concurrently(
            spark, lambda name: load_table(spark, data_dir, name), table_names
        )
    )
