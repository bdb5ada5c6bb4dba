"""Aggregates amounts from items to baskets and back, for iterative algorithms.

Joining the postings (item-basket memberships) to the amounts would shuffle them several times per iteration.
Instead, items and baskets are hash-partitioned into blocks, and the postings for each pair of blocks are packed
into a tile. Each block caches its half of the tile, so an iteration shuffles only one array per tile each way.

The array has one slot per item, regardless of its basket count in the tile, and one slot per large basket,
regardless of its item count. As a result, neither a frequent item nor a huge basket skews any block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from orderloom.operators.joins import union_all
from orderloom.sinks.scratch import temporary_table

_FEWEST_PER_BLOCK = 50_000
_MOST_PER_BLOCK = 1_000_000

_BLOCK_KEY_SCHEMA = "item_block int, basket_block int"
_TILE_SCHEMA = f"{_BLOCK_KEY_SCHEMA}, items array<bigint>, item_slots array<int>, baskets array<bigint>, basket_slots array<int>"
_AMOUNTS_SCHEMA = f"{_BLOCK_KEY_SCHEMA}, amounts array<double>"


def choose_num_blocks(spark: SparkSession, n_postings: int) -> int:
    """Choose a block count that uses the available cores, increasing it if blocks would be too large for a task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_postings / _FEWEST_PER_BLOCK)
    )
    return max(parallelism, math.ceil(n_postings / _MOST_PER_BLOCK))


@contextmanager
def basket_sums(postings: DataFrame, n_blocks: int) -> Iterator[BasketSums]:
    """Cache ``postings`` as tiles. Expects distinct numeric ``basket`` and ``item`` pairs, with the basket's ``size``."""
    # Use at least two partitions: Spark would reshuffle a single partition rather than co-partition with it.
    n_partitions = max(n_blocks, 2)
    with temporary_table(_build_tiles(postings, n_blocks), "tiles") as tiles:
        # Cache, because a table read back from files loses its partitioning. Lost partitions are rebuilt from the files.
        halves = [
            tiles.drop("baskets", "basket_slots")
            .repartition(n_partitions, "item_block")
            .persist(),
            tiles.drop("items", "item_slots")
            .repartition(n_partitions, "basket_block")
            .persist(),
        ]
        try:
            for half in halves:
                half.count()
            yield BasketSums(*halves, n_blocks)
        finally:
            for half in halves:
                half.unpersist()


@dataclass(frozen=True)
class BasketSums:
    """The item and basket halves of every tile, partitioned by item block and basket block respectively."""

    item_halves: DataFrame
    basket_halves: DataFrame
    n_blocks: int

    def added_to(self, items: DataFrame, amount: Column, output_col: str) -> DataFrame:
        """Add ``output_col``: the total ``amount`` of each basket, summed over the baskets containing the row's ``item``.

        ``items`` must have exactly one row per item in the postings, and no other rows.
        """
        columns = items.columns
        item_block = _block("item", self.n_blocks)

        def sum_by_item(rows: pa.Table, tiles: pa.Table) -> pa.Table:
            is_item, tiles = rows["amounts"].is_null(), tiles.sort_by("basket_block")
            item_rows = rows.filter(is_item).select(columns).sort_by("item")
            amounts = (
                rows.filter(rows["amounts"].is_valid())
                .sort_by("basket_block")["amounts"]
                .to_numpy()
            )
            partial_sums = [
                sums[slots]
                for sums, slots in zip(
                    amounts, tiles["item_slots"].to_numpy(), strict=True
                )
            ]
            item_indices = np.searchsorted(
                item_rows["item"].to_numpy(), np.concatenate(tiles["items"].to_numpy())
            )
            return item_rows.append_column(
                output_col,
                pa.array(np.bincount(item_indices, np.concatenate(partial_sums))),
            )

        slot_totals = self._pooled(
            self._sent(items.select(item_block, "item", amount.alias("amount")))
        )
        grouped = union_all([items.select(item_block, "*"), slot_totals]).groupBy(
            "item_block"
        )
        schema = f"{items.schema.toDDL()}, {output_col} double"
        return grouped.cogroup(self.item_halves.groupBy("item_block")).applyInArrow(
            sum_by_item, schema
        )

    def _sent(self, amounts: DataFrame) -> DataFrame:
        """Sum the item amounts for each slot of each tile."""

        def sum_by_slot(rows: pa.Table, tiles: pa.Table) -> pa.Table:
            rows = rows.sort_by("item")
            item_ids = rows["item"].to_numpy()
            item_amounts = rows["amount"].to_numpy()
            halves = zip(
                tiles["items"].to_numpy(), tiles["item_slots"].to_numpy(), strict=True
            )
            slot_sums = [
                np.bincount(slots, item_amounts[np.searchsorted(item_ids, items)])
                for items, slots in halves
            ]
            return tiles.select(["item_block", "basket_block"]).append_column(
                "amounts", pa.array(slot_sums)
            )

        cogrouped = amounts.groupBy("item_block").cogroup(
            self.item_halves.groupBy("item_block")
        )
        return cogrouped.applyInArrow(sum_by_slot, _AMOUNTS_SCHEMA)

    def _pooled(self, slot_sums: DataFrame) -> DataFrame:
        """Compute basket totals across tiles, then sum them back into each tile's slots."""

        def sum_basket_totals(rows: pa.Table, tiles: pa.Table) -> pa.Table:
            amounts = rows.sort_by("item_block")["amounts"].to_numpy()
            tiles = tiles.sort_by("item_block")
            slots = tiles["basket_slots"].to_numpy()
            _, basket_indices = np.unique(
                np.concatenate(tiles["baskets"].to_numpy()), return_inverse=True
            )
            basket_totals = np.bincount(
                basket_indices, np.concatenate(list(map(np.take, amounts, slots)))
            )
            totals_per_tile = np.split(
                basket_totals[basket_indices], np.cumsum(list(map(len, slots)))[:-1]
            )
            slot_totals = list(map(np.bincount, slots, totals_per_tile))
            return tiles.select(["item_block", "basket_block"]).append_column(
                "amounts", pa.array(slot_totals)
            )

        cogrouped = slot_sums.groupBy("basket_block").cogroup(
            self.basket_halves.groupBy("basket_block")
        )
        return cogrouped.applyInArrow(sum_basket_totals, _AMOUNTS_SCHEMA)


def _build_tiles(postings: DataFrame, n_blocks: int) -> DataFrame:
    """Build one tile per pair of blocks, mapping its items and baskets to slots."""

    def pack_tile(block_key: tuple, rows: pa.Table) -> pa.Table:
        items, baskets, is_large = (
            rows[name].to_numpy() for name in ("item", "basket", "is_large")
        )
        _, slot_keys = np.unique(
            np.where(is_large, baskets, items), return_inverse=True
        )
        _, first_indices, slots = np.unique(
            2 * slot_keys + is_large, return_index=True, return_inverse=True
        )
        is_first = first_indices[slots] == np.arange(len(slots))
        slots = slots.astype(np.int32)
        item_mask = is_first | is_large
        basket_mask = is_first | ~is_large
        tile = {
            "item_block": block_key[0],
            "basket_block": block_key[1],
            "items": items[item_mask],
            "item_slots": slots[item_mask],
            "baskets": baskets[basket_mask],
            "basket_slots": slots[basket_mask],
        }
        return pa.table({name: [value] for name, value in tile.items()})

    is_large = (col("size") > n_blocks).alias("is_large")
    with_blocks = postings.select(
        _block("item", n_blocks), _block("basket", n_blocks), "item", "basket", is_large
    )
    return with_blocks.groupBy("item_block", "basket_block").applyInArrow(
        pack_tile, _TILE_SCHEMA
    )


def _block(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks)).cast("int").alias(f"{key}_block")
