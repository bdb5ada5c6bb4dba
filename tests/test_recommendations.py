"""Test selecting each buyer's recommendations from their community's product ranking."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, timestamp_seconds

from orderloom.models.queries import TRAINING_CUTOFF
from orderloom.models.recommendations import recommend
from orderloom.schema import PURCHASED_AT
from tests.support import get_final_plan, collect_sorted_rows, table

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def make_order_lines(spark, purchases: dict[str, set[str]]) -> DataFrame:
    rows = [
        (buyer, product)
        for buyer, products in purchases.items()
        for product in products
    ]
    lines = table(spark, "customer_unique_id string, product_id string", rows)
    return lines.withColumn(PURCHASED_AT, timestamp_seconds(lit(0)))


def test_selects_top_unpurchased_products_without_buffering_candidates_per_buyer(spark):
    rng = Random(1)
    purchases = {
        str(n): {f"p{rng.randrange(30)}" for _ in range(rng.randint(1, 6))}
        for n in range(60)
    }
    purchases["guest"] = {f"p{n}" for n in range(27)}
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    # Before the first iteration, buyers are grouped into communities by the most popular product they purchased.
    community = {
        buyer: min(products, key=bestsellers.index)
        for buyer, products in purchases.items()
    }
    expected = []
    for buyer, products in purchases.items():
        community_counts = Counter(
            product
            for other in purchases
            if community[other] == community[buyer]
            for product in purchases[other]
        )
        candidates = sorted(
            (product for product in bestsellers if product not in products),
            key=lambda p: -community_counts[p],
        )
        expected += [
            (buyer, rank, product) for rank, product in enumerate(candidates[:10], 1)
        ]

    recommendations = recommend(
        make_order_lines(spark, purchases), TRAINING_CUTOFF, n_rounds=0
    )
    assert collect_sorted_rows(recommendations) == sorted(expected)
    plan_after_explode = get_final_plan(recommendations).split("Generate")[0]
    assert "Aggregate" not in plan_after_explode and "Window" not in plan_after_explode
