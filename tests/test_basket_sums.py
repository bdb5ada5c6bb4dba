"""Tests for basket sums: results against a plain Python reference, shuffles per iteration and skew handling."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.operators.basket_sums import basket_sums
from tests.support import get_final_plan, collect_sorted_rows, table

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize("n_blocks", [1, 5])
def test_sums_match_reference_without_reshuffling_cached_blocks(spark, n_blocks):
    rng = Random(1)
    pairs = {(rng.randrange(60), int(rng.paretovariate(0.5))) for _ in range(200)}
    pairs |= {(-1, item) for item in range(100)}
    basket_sizes = Counter(basket for basket, _ in pairs)
    amounts = {item: float(item % 17) for _, item in pairs}
    basket_totals, expected = Counter(), Counter()
    for basket, item in pairs:
        basket_totals[basket] += amounts[item]
    for basket, item in pairs:
        expected[item] += basket_totals[basket]

    postings = table(
        spark,
        "basket bigint, item bigint, size bigint",
        [(b, i, basket_sizes[b]) for b, i in pairs],
    )
    with basket_sums(postings, n_blocks) as sums:
        result_df = sums.added_to(
            table(spark, "item bigint, own double", amounts.items()),
            col("own"),
            "total",
        )
        assert collect_sorted_rows(result_df) == sorted(
            (item, amounts[item], total) for item, total in expected.items()
        )
        assert get_final_plan(result_df).count("ENSURE_REQUIREMENTS") == 3
    assert not sums.item_halves.is_cached and not sums.basket_halves.is_cached


def test_skewed_items_and_baskets_are_split_across_blocks(spark):
    large_basket_df = spark.range(8000).selectExpr(
        "-1L AS basket", "id AS item", "8000 AS size"
    )
    hot_item_df = spark.range(1, 8000).selectExpr("id", "explode(array(0L, id))", "2")
    with basket_sums(large_basket_df.union(hot_item_df), 8) as sums:
        for side_df, side in (
            (sums.item_halves, "item"),
            (sums.basket_halves, "basket"),
        ):
            block_sizes_df = side_df.groupBy(f"{side}_block").agg(
                F.sum(F.size(f"{side}s"))
            )
            assert max(size for _, size in collect_sorted_rows(block_sizes_df)) < 2500
