"""Exact item co-occurrence analysis, without enumerating every pair in a basket.

A basket of n items has n * (n - 1) / 2 pairs, so a single huge basket would dominate the cost. Three
properties avoid this. Sums over an item's neighbors can be derived from per-basket sums. Items in exactly
the same baskets have the same neighbors, so one can represent the whole equivalence class. Finally, an item's
largest basket never needs to be expanded: its contribution follows from its size and from membership lookups.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from orderloom.errors import NotConverged
from orderloom.operators.basket_sums import basket_sums, choose_num_blocks
from orderloom.operators.joins import lookup_join, union_all
from orderloom.sinks.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metric,
    temporary_table,
)

PARTNERS_PER_BLOCK = 256

# A basket with more rows than this is never collected into a single array.
MAX_COLLECTED_ROWS = 10_000


class Baskets:
    """The distinct non-null items of each basket, encoded as numeric IDs to reduce shuffle size.

    Two tables are materialized. ``_items`` has a row per item that shares a basket: its ``name``, basket count
    (``n_baskets``), shared basket count (``n_shared``), total edge ``weight``, ``largest`` basket, and a
    128-bit hash of its shared baskets (``company``). ``_postings`` has a row per item and shared basket,
    with the basket's ``size`` and the ID of the item's largest basket (``home``).
    """

    def __init__(self, rows: DataFrame, basket_col: str, item_col: str):
        basket_items = rows.select(
            col(basket_col).alias("basket_name"), col(item_col).alias("name")
        ).dropna()
        with temporary_table(basket_items, "named") as stored, temporary_table(
            self._numbered(stored), "members"
        ) as members:
            self._index(members)

    def _numbered(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``name`` within each basket, and add a numeric ``basket`` ID and the basket's ``size``."""
        counts = rows.groupBy("basket_name").agg(count("*").alias("n_rows"))
        # Regular-sized baskets only need counting, so they collapse into one row with a null name.
        basket_groups = counts.groupBy(
            expr(f"IF(n_rows > {MAX_COLLECTED_ROWS}, basket_name, NULL) AS basket_name")
        ).count()
        basket_groups, (self.n_baskets, n_skewed) = materialize_with_metric(
            basket_groups.withColumn("basket", -1 - monotonically_increasing_id()),
            "baskets",
            struct(zeroifnull(F.sum("count")), count("basket_name")),
        )
        skewed_keys = basket_groups.select("basket_name", "basket")
        regular = (
            (
                lookup_join(rows, skewed_keys, "basket_name", "left_anti")
                if n_skewed
                else rows
            )
            .repartition("basket_name")
            .groupBy("basket_name")
            .agg(array_distinct(collect_list("name")).alias("names"))
            .withColumn("basket", monotonically_increasing_id())
            .selectExpr(
                "basket", "bigint(size(names)) AS size", "explode(names) AS name"
            )
        )
        if not n_skewed:
            return regular
        skewed = (
            lookup_join(rows, skewed_keys, "basket_name")
            .select("basket", "name")
            .distinct()
        )
        return union_all(
            [
                regular,
                lookup_join(
                    skewed,
                    skewed.groupBy("basket").agg(count("*").alias("size")),
                    "basket",
                ),
            ]
        )

    def _index(self, members: DataFrame) -> None:
        items = members.groupBy("name").agg(
            expr("count(*) AS n_baskets"),
            expr("count_if(size > 1) AS n_shared"),
            expr("sum(size - 1) AS weight"),
            expr("max(struct(size, basket)) AS largest"),
            array(
                *(
                    expr(f"bit_xor(IF(size > 1, xxhash64({seed}, basket), 0))")
                    for seed in (1, 2)
                )
            ).alias("company"),
        )
        self._items, (self._n_items, self._weight, self._n_postings) = (
            materialize_with_metric(
                items.where("weight > 0").withColumn(
                    "item", monotonically_increasing_id()
                ),
                "items",
                struct(count("*"), F.sum("weight"), F.sum("n_shared")),
            )
        )
        postings = lookup_join(members.where("size > 1"), self._items, "name")
        self._postings = materialize(
            postings.selectExpr("basket", "size", "item", "largest.basket AS home"),
            "postings",
        )

    def repeated_pairs(self) -> DataFrame:
        """Return pairs item_a < item_b that share n_together >= 2 baskets, with their basket counts n_a and n_b.

        The smaller of two shared baskets cannot be either item's largest, so every such pair is still found
        after excluding each item's largest basket. This misses at most one shared basket, the smaller of
        the two items' largest baskets, which is then checked with a lookup join.
        """
        non_largest = self._postings.where("basket <> home")
        pairs = (
            self._partners(non_largest, non_largest)
            .where("item < partner")
            .groupBy("item", "partner")
            .count()
        )
        stats = self._items.selectExpr(
            "item", "struct(name, n_baskets, largest) AS facts"
        )
        pairs = lookup_join(
            lookup_join(pairs, stats.toDF("item", "one"), "item"),
            stats.toDF("partner", "other"),
            "partner",
        )
        pairs = pairs.selectExpr(
            "least(one, other) AS a",
            "greatest(one, other) AS b",
            "count",
            "least(one.largest, other.largest).basket AS basket",
            "IF(one.largest < other.largest, partner, item) AS item",
        )
        checked = lookup_join(
            pairs,
            self._postings.selectExpr("basket", "item", "1 AS missed"),
            ["basket", "item"],
            "left",
        )
        return checked.selectExpr(
            "a.name AS item_a",
            "b.name AS item_b",
            "count + coalesce(missed, 0) AS n_together",
            "a.n_baskets AS n_a",
            "b.n_baskets AS n_b",
        ).where("n_together >= 2")

    def neighbor_counts(self) -> DataFrame:
        """Return ``n_neighbors`` per ``item``: the other items in its largest basket, plus those only in its other baskets."""
        classes = self._items.groupBy("company").agg(
            F.min("item").alias("item"), count("*").alias("n_items")
        )
        classes = materialize(classes, "classes")
        postings = materialize(
            lookup_join(self._postings, classes.drop("company"), "item"),
            "class_postings",
        )
        pairs = self._partners(postings.where("basket <> home"), postings, "n_items")
        members = postings.selectExpr("basket AS home", "item AS partner")
        extra_neighbors = lookup_join(
            pairs.drop("basket", "block").distinct(),
            members,
            ["home", "partner"],
            "left_anti",
        )
        counts = (
            extra_neighbors.groupBy("item")
            .agg(F.sum("n_items").alias("n_strangers"))
            .join(classes, "item")
        )
        return lookup_join(
            self._items, counts.select("company", "n_strangers"), "company", "left"
        ).selectExpr(
            "name AS item", "largest.size - 1 + coalesce(n_strangers, 0) AS n_neighbors"
        )

    def page_rank(self, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
        """Return the PageRank ``score`` of each ``item``, with edges weighted by the number of shared baskets.

        Iteration stops when no score changes by more than ``tolerance`` times the teleport term, which
        bounds the relative error of each score by ``tolerance``. The graph is undirected, so
        Chebyshev acceleration applies and needs about a third of the steps of plain power iteration.
        """
        if not self._n_items:
            return self._items.selectExpr("name AS item", "0D AS score")
        teleport = (1 - damping) / self._n_items
        initial_score = teleport + damping * col("weight") / self._weight
        scores = self._items.select(
            "item",
            "n_shared",
            "weight",
            initial_score.alias("score"),
            initial_score.alias("previous"),
        )
        checkpoint = IterationCheckpoint("scores")
        momentum = 1.0
        # The contribution from an item's neighbors is the sum of its basket totals minus its own contribution.
        next_score = teleport + damping * expr("pooled - n_shared * score / weight")
        with basket_sums(
            self._postings, choose_num_blocks(scores.sparkSession, self._n_postings)
        ) as sums:
            for _ in range(_max_iterations(damping)):
                updated_scores = sums.added_to(
                    scores, expr("score / weight"), "pooled"
                ).withColumn("stepped", next_score)
                accelerated_score = col("previous") + momentum * expr(
                    "stepped - previous"
                )
                scores, residual = checkpoint.advance(
                    updated_scores.withColumns(
                        {"score": accelerated_score, "previous": col("score")}
                    ).drop("pooled"),
                    expr("max(abs(stepped - previous))"),
                )
                if residual <= tolerance * teleport:
                    return scores.join(self._items, "item").selectExpr(
                        "name AS item", "stepped AS score"
                    )
                scores = scores.drop("stepped")
                momentum = 1 / (1 - damping**2 * (2 if momentum == 1 else momentum) / 4)
        raise NotConverged(
            f"rounding keeps PageRank at a relative error of {residual / teleport:.3g}, not {tolerance}"
        )

    @staticmethod
    def _partners(
        members: DataFrame, candidates: DataFrame, *partner_cols: str
    ) -> DataFrame:
        """Join ``members`` to all ``candidates`` in the same basket, adding ``partner`` and its ``partner_cols``.

        Candidates are salted into blocks to spread the work for a large basket across many tasks.
        The partition count is fixed because Spark would size the tasks by their input, not by their output.
        """
        n_blocks = f"ceil(size / {PARTNERS_PER_BLOCK})"
        members = members.selectExpr(
            "basket", "item", "home", f"explode(sequence(0, {n_blocks} - 1)) AS block"
        )
        salt_expr = f"pmod(xxhash64(item), {n_blocks}) AS block"
        candidates = candidates.selectExpr(
            "basket", salt_expr, "item AS partner", *partner_cols
        )
        n_partitions = int(
            members.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return members.repartition(n_partitions, "basket", "block").join(
            candidates, ["basket", "block"]
        )


def _max_iterations(damping: float) -> int:
    """Return the iteration count that leaves only rounding error, which can exceed the tolerance with billions of items."""
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    return math.ceil(math.log(1e-18, convergence_rate))
