"""Running sums and lookback windows that scale to groups of any size.

A window partitioned by seller sorts all rows of the largest seller in one task, and an unpartitioned
window does the same for the whole table. Here the rows are first range-partitioned into evenly sized
slices. Windows then run per slice, with only the required boundary state carried between slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from orderloom.operators.joins import lookup_join, union_all
from orderloom.sinks.scratch import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedRows:
    """Rows sorted ascending by ``order`` within each ``group``. ``order`` must be unique within a group."""

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> OrderedRows:
        """Range-partition ``df`` into at most one slice per shuffle partition.

        Range boundaries are sampled, so the result is materialized to give all later steps the same slices.
        """
        sliced = df.repartitionByRange(*group, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
        return cls(materialize(sliced, "slices"), group, order)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame without the slice column."""
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column | str) -> OrderedRows:
        """Filter the rows without repartitioning."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_running_sums(self, **amounts: Column) -> OrderedRows:
        """For each ``name=amount``, add ``name`` (inclusive running sum) and ``name_overall`` (group total)."""
        subtotals = self.sliced.groupBy(_SLICE_COLUMN, *self.group).agg(
            *(F.sum(a).alias(name) for name, a in amounts.items())
        )
        all_slices = Window.partitionBy(*self.group)
        preceding_slices = all_slices.orderBy(_SLICE_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = subtotals.select(
            _SLICE_COLUMN,
            *self.group,
            count("*").over(all_slices).alias("_n_slices"),
            struct(
                *(F.sum(name).over(preceding_slices).alias(name) for name in amounts)
            ).alias("_before"),
            struct(
                *(F.sum(name).over(all_slices).alias(name) for name in amounts)
            ).alias("_overall"),
        )
        # Only groups that span slices need offsets: at most two rows per slice, regardless of data size.
        offsets = broadcast(offsets.where("_n_slices > 1").drop("_n_slices"))

        slice_window = Window.partitionBy(_SLICE_COLUMN, *self.group)
        running_window = slice_window.orderBy(*self.order).rowsBetween(
            Window.unboundedPreceding, 0
        )
        sums = {}
        for name, amount in amounts.items():
            sums[name] = zeroifnull(f"_before.{name}") + zeroifnull(
                F.sum(amount).over(running_window)
            )
            sums[f"{name}_overall"] = coalesce(
                f"_overall.{name}", F.sum(amount).over(slice_window)
            )
        summed = lookup_join(
            self.sliced, offsets, [_SLICE_COLUMN, *self.group], "left"
        ).withColumns(sums)
        return replace(self, sliced=summed.drop("_before", "_overall"))

    def with_look_back(
        self, n_rows: int, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> OrderedRows:
        """Add the window expressions from ``build_columns(window)``, which may look back up to ``n_rows`` rows.

        Each slice is temporarily extended with the ``n_rows`` rows that precede it. This overlap is
        computed in a single task, over ``n_rows`` rows per slice.
        """
        reverse_window = Window.partitionBy(_SLICE_COLUMN).orderBy(
            *map(desc, (*self.group, *self.order))
        )
        tails = self.sliced.withColumn(
            "_from_end", row_number().over(reverse_window)
        ).where(f"_from_end <= {n_rows}")
        lookahead_window = Window.orderBy(_SLICE_COLUMN, desc("_from_end")).rowsBetween(
            1, n_rows
        )
        overlap = (
            tails.withColumn(
                "_borrowers",
                array_remove(
                    collect_set(_SLICE_COLUMN).over(lookahead_window),
                    col(_SLICE_COLUMN),
                ),
            )
            .withColumns({_SLICE_COLUMN: explode("_borrowers"), "_borrowed": lit(True)})
            .drop("_from_end", "_borrowers")
        )
        window = Window.partitionBy(_SLICE_COLUMN, *self.group).orderBy(*self.order)
        extended = union_all([self.sliced, overlap]).withColumns(build_columns(window))
        return replace(
            self, sliced=extended.where("_borrowed IS NULL").drop("_borrowed")
        )
