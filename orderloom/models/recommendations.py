"""Product recommendations from communities of buyers with similar purchases.

Communities are detected by label propagation (Raghavan, Albert and Kumara, 2007) on the bipartite buyer-product
graph: buyers take the weighted majority label of their products, and products that of their buyers. Every
purchase votes in every round and purchases are never self-joined, so the cost is linear in the purchase history,
even for a guest account that has bought everything.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    posexplode,
)

from orderloom.operators.joins import lookup_join, union_all
from orderloom.operators.ordered import OrderedRows
from orderloom.reports.buyers import BUYER_KEY, filter_attributable
from orderloom.schema import PURCHASED_AT
from orderloom.sinks.scratch import IterationCheckpoint, materialize, temporary_table

# Total vote weight per buyer, split across their products. Integer weights make sums independent of row order.
_VOTE_SCALE = 10**9

# Long rank sequences are generated in chunks, so that no single row or task holds an entire sequence.
_RANKS_PER_ROW = 1024


def recommend(
    lines: DataFrame, cutoff: date, n_products: int = 10, n_rounds: int = 4
) -> DataFrame:
    """Return each buyer's top unpurchased products by ``product_rank``, using purchases before ``cutoff``.

    Products are ranked by buyer count within the buyer's community. Overall popularity breaks ties and fills
    the list when the community has too few products. Increasing ``n_rounds`` gives fewer, larger communities.
    """
    is_eligible = isnotnull("product_id") & (col(PURCHASED_AT) < cutoff)
    purchases = (
        filter_attributable(lines)
        .where(is_eligible)
        .select(BUYER_KEY, "product_id")
        .distinct()
    )
    with temporary_table(purchases, "bought") as stored_purchases:
        # From here on, products are keyed by popularity rank (``place``), which is much smaller than the product ID.
        popularity = _rank_products(stored_purchases, [], "product_id", "place")
        owned_counts = stored_purchases.groupBy(BUYER_KEY).agg(
            count("*").alias("n_owned")
        )
        ranked_purchases = _left_lookup(
            stored_purchases, popularity, "product_id"
        ).drop("product_id")
        history = materialize(
            _left_lookup(ranked_purchases, owned_counts, BUYER_KEY), "history"
        )
    buyers = _detect_communities(history, n_rounds)
    history = materialize(_left_lookup(history, buyers, BUYER_KEY), "members")
    # Generated ranks beyond the last product sort last and are dropped by this inner join.
    rankings = materialize(
        lookup_join(
            _build_community_rankings(history, n_products), popularity, "place"
        ),
        "rankings",
    )

    # The r-th unpurchased product is at position r plus the number of owned products ranked ahead of it.
    skip_counts = coalesce("skipped", array_repeat(lit(0), n_products))
    positions = (
        _left_lookup(
            buyers, _count_skipped_products(history, rankings, n_products), BUYER_KEY
        )
        .select(
            BUYER_KEY,
            "community",
            posexplode(skip_counts).alias("n_better", "n_skipped"),
        )
        .selectExpr(
            BUYER_KEY,
            "community",
            "n_better + 1 AS product_rank",
            "n_better + 1 + n_skipped AS position",
        )
    )
    return lookup_join(positions, rankings, ["community", "position"]).select(
        BUYER_KEY, "product_rank", "product_id"
    )


def _build_community_rankings(history: DataFrame, n_products: int) -> DataFrame:
    """Assign a ``position`` to each community's products, followed by the bestsellers it has not purchased."""
    # For a buyer who owns h products, the top h + n_products always include their best unpurchased products.
    bestsellers = (
        history.groupBy("community")
        .agg((F.max("n_owned") + n_products).alias("depth"))
        .selectExpr(
            "community",
            "depth",
            f"explode(sequence(1L, depth, {_RANKS_PER_ROW}L)) AS start",
        )
        .repartition("community", "start")
        .selectExpr(
            "community",
            f"explode(sequence(start, least(start + {_RANKS_PER_ROW - 1}, depth))) AS place",
        )
    )
    return _rank_products(
        union_all([history, bestsellers]), ["community"], "place", "position"
    )


def _count_skipped_products(
    history: DataFrame, rankings: DataFrame, n_products: int
) -> DataFrame:
    """Count the owned products ranked ahead of each recommendation, per buyer. A missing row means all zeros."""
    owned = _left_lookup(history, rankings, ["community", "place"]).where(
        f"position < n_owned + {n_products}"
    )
    numbered = OrderedRows.of(
        owned.select(BUYER_KEY, "position"), [BUYER_KEY], ["position"]
    ).with_running_sums(number=lit(1))
    skip_counts = [
        count_if(expr("position - number") <= rank_index)
        for rank_index in range(n_products)
    ]
    return numbered.rows.groupBy(BUYER_KEY).agg(array(*skip_counts).alias("skipped"))


def _detect_communities(history: DataFrame, n_rounds: int) -> DataFrame:
    """Assign each buyer a ``community`` by label propagation. A product's initial label is its popularity rank."""
    # Single-product buyers get minimal weight, since they say almost nothing about which products are related.
    votes_expr = f"1 + IF(n_owned > 1, {_VOTE_SCALE} div n_owned, 0) AS votes"
    purchases = history.selectExpr(BUYER_KEY, "place", votes_expr)
    checkpoint = IterationCheckpoint("communities")
    buyers, _ = checkpoint.advance(
        purchases.groupBy(BUYER_KEY).agg(F.min("place").alias("community")), count("*")
    )
    for _ in range(n_rounds):
        products = _select_top_community(
            _left_lookup(purchases, buyers, BUYER_KEY), "place"
        )
        buyers, _ = checkpoint.advance(
            _select_top_community(
                _left_lookup(purchases, products, "place"), BUYER_KEY
            ),
            count("*"),
        )
    return buyers


def _select_top_community(votes: DataFrame, key: str) -> DataFrame:
    """Return the ``community`` with the most votes per ``key``. Ties go to the lowest label (most popular product)."""
    vote_totals = votes.groupBy(key, "community").agg(F.sum("votes").alias("votes"))
    return vote_totals.groupBy(key).agg(
        expr("min(struct(-votes, community)).community AS community")
    )


def _rank_products(
    purchases: DataFrame, partition_cols: list[str], product_col: str, rank_col: str
) -> DataFrame:
    """Rank products from 1 by descending buyer count, as ``rank_col``. Rows with a null buyer count as zero."""
    counts = purchases.groupBy(*partition_cols, product_col).agg(
        expr(f"-count({BUYER_KEY}) AS most_first")
    )
    ranking = OrderedRows.of(
        counts, partition_cols, ["most_first", product_col]
    ).with_running_sums(**{rank_col: lit(1)})
    return ranking.rows.select(*partition_cols, product_col, rank_col)


def _left_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str | list[str]
) -> DataFrame:
    """Run a left ``lookup_join``. An inner join may broadcast ``df`` to the few tasks that hold a small ``lookup_df``."""
    return lookup_join(df, lookup_df, join_key, "left")
