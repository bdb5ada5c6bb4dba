"""Incrementally load uploaded CSV lines into staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from orderloom.operators.joins import union_all
from orderloom.operators.validation import is_complete
from orderloom.schema import INPUT_TABLES
from orderloom.session import run_concurrently
from orderloom.sinks.folders import FolderTable
from orderloom.sources.location import Location
from orderloom.sources.uploads import Uploads
from orderloom.streaming.job import StreamJob

QUARANTINE_TABLE = "quarantine"
FALLBACK_STAGING_TABLE = "staging/other"

# String columns of each output table. Every table also includes the lineage columns.
_TABLE_COLUMNS = {f"staging/{rules.name}": rules.columns for rules in INPUT_TABLES} | {
    FALLBACK_STAGING_TABLE: ("line",),
    QUARANTINE_TABLE: ("line",),
}
_LINEAGE_COLUMN_TYPES = {
    "snapshot": "string",
    "table_name": "string",
    "line_id": "bigint",
}


class UploadLoader(StreamJob):
    """Append each line exactly once, to ``staging/<table>`` as string columns or to ``quarantine`` if incomplete.

    Lines from tables without rules are written unparsed to ``staging/other``. ``files`` must list a file before
    its lines arrive.
    """

    def __init__(self, folder: Location, files: DataFrame):
        super().__init__(folder)
        self.files = files

    def changes(self, lines: DataFrame) -> DataFrame:
        return lines

    def store(self, batch: DataFrame, batch_id: int) -> None:
        rows_by_table = _route_lines(Uploads(self.files, batch))

        def append_to_table(name: str) -> None:
            df = rows_by_table[name].select(
                *_LINEAGE_COLUMN_TYPES, *_TABLE_COLUMNS[name]
            )
            FolderTable(self.folder / name).add_once(f"batch={batch_id}", df)

        run_concurrently(batch.sparkSession, append_to_table, rows_by_table)

    def table(self, name: str) -> DataFrame:
        """Read an output table, such as 'staging/orders' or 'quarantine'."""
        column_types = _LINEAGE_COLUMN_TYPES | dict.fromkeys(
            _TABLE_COLUMNS[name], "string"
        )
        schema = ", ".join(
            f"{column} {dtype}" for column, dtype in column_types.items()
        )
        return self.spark.read.schema(schema).parquet(str(self.folder / name))

    def read(self) -> DataFrame:
        """Return loaded and rejected row counts for each file."""
        file_key = ["snapshot", "table_name"]
        all_rows = union_all(
            self.table(name).select(
                *file_key, lit(name == QUARANTINE_TABLE).alias("bad")
            )
            for name in _TABLE_COLUMNS
        )
        counts = all_rows.groupBy(*file_key).agg(
            expr("count_if(NOT bad) AS loaded_rows"),
            expr("count_if(bad) AS rejected_rows"),
        )
        return self.files.select(*file_key).join(counts, file_key, "left").fillna(0)


def _route_lines(uploads: Uploads) -> dict[str, DataFrame]:
    """Route each data line to exactly one output table."""
    fallback_uploads = uploads.only(
        ~col("table_name").isin([rules.name for rules in INPUT_TABLES])
    )
    rows_by_table = {
        FALLBACK_STAGING_TABLE: fallback_uploads.data_lines().join(
            fallback_uploads.files, "file_id"
        )
    }
    rejected = []
    for rules in INPUT_TABLES:
        records = uploads.of_table(rules).records(*rules.columns)
        has_required_values = is_complete(records, rules.not_null)
        rows_by_table[f"staging/{rules.name}"] = records.where(has_required_values)
        rejected.append(
            records.where(~has_required_values).select(*_LINEAGE_COLUMN_TYPES, "line")
        )
    return rows_by_table | {QUARANTINE_TABLE: union_all(rejected)}
