"""Quarantine item rows dropped by the job and replay them once they are corrected upstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from orderloom.operators.dedupe import deduplicate_by_max
from orderloom.operators.joins import lookup_join
from orderloom.plans.order_lines import order_lines
from orderloom.quality.losses import find_dropped_items
from orderloom.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PUBLISHED_COLUMNS
from orderloom.sinks.buckets import filter_by_keys
from orderloom.sinks.scratch import temporary_table
from orderloom.sinks.versioned import UpsertTable
from orderloom.sources.location import Location
from orderloom.sources.tables import Shop, narrowed

_CORRECTABLE_COLUMNS = ("order_id", "price", "freight_value")
_LINE_COLUMNS = tuple(dict.fromkeys((*ORDER_ITEMS.key, *PUBLISHED_COLUMNS)))


class QuarantinedLines:
    """A table of published order lines with their line numbers, plus a quarantine table of all other item rows.

    Each quarantined row has an ``entry_id``, which its recovered line retains. A replay upserts the lines first
    and then deletes the entries they reference, so an interrupted replay is completed by the next one.
    """

    def __init__(self, root: Location):
        self._lines = UpsertTable(root / "lines", ORDER_ITEMS.key)
        self._quarantine = UpsertTable(root / "quarantine", ["entry_id"])

    def start_from(self, shop: Shop) -> None:
        """Initialize the published and quarantine tables from an export, unless already initialized."""
        self._lines.start_from(
            order_lines(shop.narrowed()).selectExpr(
                *_LINE_COLUMNS, "bigint(NULL) AS entry_id"
            )
        )
        self._quarantine.start_from(
            find_dropped_items(shop).withColumn(
                "entry_id", monotonically_increasing_id()
            )
        )

    def replay(
        self, corrections: DataFrame, raw_orders: DataFrame, raw_customers: DataFrame
    ) -> None:
        """Apply the latest correction to each quarantined row and publish the rows that now pass validation.

        Corrections are joined to rows on all item columns. Published lines are never overwritten.
        """
        new_value_cols = [f"new_{name}" for name in _CORRECTABLE_COLUMNS]
        projected = corrections.select(
            *ORDER_ITEMS.columns, "correction_id", *new_value_cols
        )
        latest_corrections = deduplicate_by_max(
            projected, ORDER_ITEMS.columns, ["correction_id"]
        )
        matched = lookup_join(
            self._quarantine.read(), latest_corrections, ORDER_ITEMS.columns
        )
        corrected = matched.select("entry_id", "order_item_id", *new_value_cols)

        with temporary_table(
            corrected.toDF("entry_id", "order_item_id", *_CORRECTABLE_COLUMNS),
            "corrected",
        ) as items:
            orders = filter_by_keys(narrowed(raw_orders, ORDERS), items, "order_id")
            lines = order_lines(Shop(narrowed(raw_customers, CUSTOMERS), orders, items))
            existing_keys = filter_by_keys(
                self._lines.read(), items, "order_id"
            ).select(*ORDER_ITEMS.key)
            recovered = lookup_join(
                lines, existing_keys, ORDER_ITEMS.key, "left_anti"
            ).select(*_LINE_COLUMNS, "entry_id")
            self._lines.upsert(self._lines.last_version() + 1, recovered)

        replayed_entries = self._quarantine.read().join(
            self._lines.read(), "entry_id", "left_semi"
        )
        self._quarantine.upsert(
            self._quarantine.last_version() + 1, replayed_entries, remove_if=lit(True)
        )

    def read(self) -> DataFrame:
        """Return one row per published order line, with an ``is_replayed`` flag."""
        return self._lines.read().selectExpr(
            *_LINE_COLUMNS, "entry_id IS NOT NULL AS is_replayed"
        )

    def read_quarantine(self) -> DataFrame:
        """Return the raw item rows still in quarantine, each with the ``reason`` it was dropped."""
        return self._quarantine.read().select(*ORDER_ITEMS.columns, "reason")
