"""Published order lines, partitioned by purchase month.

Date range queries read only the matching partitions, and corrections rewrite only the affected ones.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.operators.joins import lookup_join
from orderloom.schema import PUBLISHED_COLUMNS, PURCHASED_AT
from orderloom.session import configure_session
from orderloom.sinks.folders import FolderTable
from orderloom.sinks.published import partitioned_schema
from orderloom.sources.location import Location

MONTH_COLUMN = "purchase_month"
UNKNOWN_MONTH = "unknown"
_MONTH_EXPR = f"coalesce(date_format({PURCHASED_AT}, 'yyyy-MM'), '{UNKNOWN_MONTH}') AS {MONTH_COLUMN}"


class MonthlyLines:
    """A Parquet table partitioned as ``purchase_month=YYYY-MM``, plus a partition for unknown purchase times."""

    def __init__(self, root: Location):
        self.root = root
        self._folders = FolderTable(root)

    def months(self) -> list[str]:
        """List the stored months as 'YYYY-MM', oldest first, excluding the unknown-month partition."""
        stored_months = [
            folder.name.removeprefix(f"{MONTH_COLUMN}=")
            for folder in self.root.folders()
        ]
        return [month for month in stored_months if month != UNKNOWN_MONTH]

    def read(self) -> DataFrame:
        """Read the published columns and the month. Filtering on the month prunes partitions."""
        return (
            configure_session(self.root.spark)
            .read.schema(partitioned_schema(MONTH_COLUMN))
            .parquet(str(self.root))
        )

    def publish(self, order_lines: DataFrame) -> None:
        """Overwrite every month partition present in ``order_lines``."""
        self._write(_with_purchase_month(order_lines))

    def rewrite_month(self, month: str, order_lines: DataFrame) -> None:
        """Overwrite a single month partition with the matching rows of ``order_lines``."""
        self._write(
            _with_purchase_month(order_lines).where(col(MONTH_COLUMN) == month),
            emptied=[month],
        )

    def replace_orders(self, orders: DataFrame, order_lines: DataFrame) -> None:
        """Replace all stored rows for ``orders`` (order_id and purchase time) with ``order_lines``.

        Any of those orders missing from ``order_lines`` are deleted. Finding the affected partitions scans
        one column of the table. Rerun this if it is interrupted.
        """
        self._folders.recover()
        existing_df = self.read()
        order_ids = orders.select("order_id")
        old_months = (
            existing_df.select("order_id", MONTH_COLUMN)
            .distinct()
            .join(order_ids, "order_id")
            .select(MONTH_COLUMN)
        )
        affected_months = old_months.union(orders.selectExpr(_MONTH_EXPR))
        months = [month for (month,) in affected_months.distinct().collect()]
        unchanged_df = lookup_join(
            existing_df.where(col(MONTH_COLUMN).isin(months)),
            order_ids,
            "order_id",
            "left_anti",
        )
        self._write(
            unchanged_df.unionByName(_with_purchase_month(order_lines)), emptied=months
        )

    def _write(self, rows: DataFrame, emptied: Iterable[str] = ()) -> None:
        """Overwrite month partitions, rebalancing so a large month spans many tasks and a small one gets one file."""
        self._folders.replace_partitions(
            rows.hint("rebalance", MONTH_COLUMN), MONTH_COLUMN, emptied
        )


def _with_purchase_month(order_lines: DataFrame) -> DataFrame:
    return order_lines.selectExpr(*PUBLISHED_COLUMNS, _MONTH_EXPR)
