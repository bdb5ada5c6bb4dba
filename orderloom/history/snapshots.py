"""Snapshot-based change data capture across uploads.

Rows are first deduplicated to one per key and snapshot, so the size of a per-key window partition is
bounded by the number of snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    col,
    date_format,
    expr,
    lag,
    lead,
    lit,
    row_number,
    size,
    struct,
    when,
)

from orderloom.functions.csv_fields import parse_header
from orderloom.plans.cleaning import deduplicate, validate, normalize_state
from orderloom.schema import CUSTOMERS, ORDERS, PURCHASED_AT, TableRules
from orderloom.sinks.folders import FolderTable
from orderloom.sinks.scratch import materialize
from orderloom.sources.location import Location
from orderloom.sources.uploads import Uploads


def detect_order_changes(uploads: Uploads) -> DataFrame:
    """Return each upload's order inserts, updates and deletes relative to the previous upload that had orders."""
    state = struct("customer_id", "order_status", PURCHASED_AT).alias("state")
    states = materialize(
        _clean_per_snapshot(uploads, ORDERS).select("snapshot", "order_id", state),
        "order-states",
    )
    snapshot_window = Window.orderBy("snapshot")
    adjacent_snapshots = {
        "previous": lag("snapshot").over(snapshot_window),
        "next": lead("snapshot").over(snapshot_window),
    }
    # Materialize so Spark knows this table is small and avoids shuffling orders on the low-cardinality snapshot key.
    snapshots = materialize(
        states.select("snapshot").distinct().withColumns(adjacent_snapshots),
        "snapshots",
    )

    order_window = Window.partitionBy("order_id").orderBy("snapshot")
    compared = states.join(snapshots, "snapshot").withColumns(
        {
            "old": when(
                lag("snapshot").over(order_window) == col("previous"),
                lag("state").over(order_window),
            ),
            "stays": lead("snapshot").over(order_window).eqNullSafe(col("next")),
        }
    )
    # Each row can emit two changes: an insert or update relative to the previous upload, and a delete in the next.
    changes_expr = """stack(2,
        previous IS NOT NULL AND NOT old <=> state,
            snapshot, order_id, previous, IF(old IS NULL, 'insert', 'update'), old.order_status, state.order_status,
        NOT stays,
            next, order_id, snapshot, 'delete', state.order_status, NULL
    ) AS (happened, snapshot, order_id, previous_snapshot, change_kind, old_status, new_status)"""
    return compared.selectExpr(changes_expr).where("happened").drop("happened")


def extract_address_observations(uploads: Uploads) -> DataFrame:
    """Return each customer's city and state per snapshot, skipping files that lack the required columns."""
    has_address = (
        size(array_except(lit(list(CUSTOMERS.required)), parse_header("header"))) == 0
    )
    return normalize_state(
        _clean_per_snapshot(uploads.only(has_address), CUSTOMERS).where(
            "customer_id IS NOT NULL"
        )
    )


def build_address_versions(observations: DataFrame) -> DataFrame:
    """Build a numbered SCD Type 2 version per address change, valid from its snapshot until the next change."""
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot")
    address = struct("customer_city", "customer_state")
    changes = observations.withColumn(
        "moved", ~address.eqNullSafe(lag(address).over(customer_window))
    ).where("moved")
    return changes.select(
        "customer_id",
        row_number().over(customer_window).alias("version_number"),
        "customer_city",
        "customer_state",
        col("snapshot").alias("valid_from"),
        lead("snapshot").over(customer_window).alias("valid_to"),
    )


def with_address_at_purchase(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the address version number, city and state as of each line's purchase, using a point-in-time join.

    ``versions`` is the output of ``build_address_versions``. Purchases that predate all versions match the
    first, and purchases with a null timestamp match none. Both validity bounds are checked within an
    equi-join on the customer, so each line is compared only with that customer's few versions.
    """
    validity_periods = versions.selectExpr(
        "customer_id AS _customer",
        "IF(version_number = 1, '', valid_from) AS _from",
        "valid_to AS _to",
        "version_number",
        "customer_city AS city_at_purchase",
        "customer_state AS state_at_purchase",
    )
    timestamped_lines = lines.withColumn(
        "_bought", date_format(PURCHASED_AT, "yyyyMMdd_HHmmss")
    )
    # Null-safe equality lets Spark split the partition of a skewed customer key, as in ``operators.joins.lookup_join``.
    join_condition = expr(
        "customer_id <=> _customer AND _from <= _bought AND (_to IS NULL OR _bought < _to)"
    )
    return timestamped_lines.join(validity_periods, join_condition, "left").drop(
        "_bought", "_customer", "_from", "_to"
    )


class AddressHistory:
    """SCD Type 2 table that persists the output of ``build_address_versions``.

    Address observations are stored alongside the versions, partitioned by snapshot, so loads are
    idempotent and snapshots can be loaded in any order.
    """

    def __init__(self, root: Location):
        self.root = root

    def load(self, uploads: Uploads) -> None:
        """Load the snapshots in ``uploads``, overwriting any that were already loaded, and rebuild the versions."""
        observations = extract_address_observations(uploads)
        observations_table = FolderTable(self.root / "sightings")
        observations_table.recover()
        observations_table.replace_partitions(observations, "snapshot")
        all_observations = self.root.spark.read.schema(observations.schema).parquet(
            str(observations_table.root)
        )
        FolderTable(self.root).replace(
            "versions", build_address_versions(all_observations)
        )

    def read(self) -> DataFrame:
        """Return all address versions for all customers."""
        return self.root.spark.read.parquet(str(self.root / "versions"))


def _clean_per_snapshot(uploads: Uploads, rules: TableRules) -> DataFrame:
    df = (
        uploads.of_table(rules)
        .records(*rules.required)
        .select("snapshot", *rules.required)
    )
    return deduplicate(validate(df, rules), rules, within=["snapshot"])
