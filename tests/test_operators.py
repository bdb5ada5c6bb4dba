"""Test operators against plain Python references, using cluster-style plans so that groups span partitions."""

import math
from collections import Counter
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, expr, spark_partition_id

from orderloom.errors import EmptyInput, MissingColumns, NotConverged
from orderloom.operators.baskets import PARTNERS_PER_BLOCK, Baskets
from orderloom.operators.components import connected_components
from orderloom.operators.dedupe import (
    deduplicate_by_max,
    deduplicate_by_min,
    flag_min_per_key,
)
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordered import OrderedRows
from orderloom.operators.percentiles import exact_percentile, rank_distinct_values
from orderloom.operators.validation import (
    drop_incomplete,
    require_columns,
    require_rows,
)
from orderloom.session import temporary_settings
from orderloom.sinks.scratch import IterationCheckpoint
from tests import brute_force
from tests.support import SMALL_DATA_SKEW_SETTINGS, collect_sorted_rows, table

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

DUPLICATE_ROWS = [
    *(
        ("a", "90.00", "x"),
        ("a", "100.00", None),
        ("a", "100.00", "z"),
        ("a", "100.00", "z"),
        ("a", None, "a"),
    ),
    *(("b", "😀", "x"), ("b", "￠", "y"), (None, None, "2"), (None, None, "1")),
]
DEDUPLICATED_ROWS = [("a", "100.00", "z"), ("b", "￠", "y"), (None, None, "1")]


def generate_skewed_rows(n_rows: int) -> list[tuple]:
    """Generate (group, position, amount) rows sorted by group and position, with about half in one group."""
    rng = Random(n_rows)
    groups = rng.choices(["hot", "a", "b", "z", None], [5, 1, 1, 1, 2], k=n_rows)
    rows = [
        (group, position, rng.randint(-5, 20)) for position, group in enumerate(groups)
    ]
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or "", row[1]))


def split_by_group(rows: list[tuple]) -> list[list[tuple]]:
    return [list(group_rows) for _, group_rows in groupby(rows, key=lambda row: row[0])]


def test_require_columns_is_case_sensitive(spark):
    df = table(spark, "order_id string, Price string", [])
    require_columns(df, ["order_id"], "order_items")
    with pytest.raises(
        MissingColumns,
        match=r"\[order_items\] lacks columns \['price', 'freight_value'\]",
    ):
        require_columns(df, ["order_id", "price", "freight_value"], "order_items")


def test_require_rows_raises_on_empty_input(spark):
    require_rows(spark.range(1), "orders")
    with pytest.raises(EmptyInput, match="orders"):
        require_rows(spark.range(0), "orders")


def test_drop_incomplete_treats_nan_as_missing_only_in_numeric_columns(spark):
    df = table(
        spark,
        "id string, price double",
        [("NaN", 1.0), ("", 2.0), (None, 3.0), ("a", math.nan), ("b", None)],
    )
    assert collect_sorted_rows(drop_incomplete(df, ["id", "price"])) == [
        ("", 2.0),
        ("NaN", 1.0),
    ]
    assert drop_incomplete(df, []).count() == 5


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_deduplication_is_independent_of_partitioning(spark, n_partitions):
    shuffled_rows = Random(n_partitions).sample(DUPLICATE_ROWS, len(DUPLICATE_ROWS))
    df = table(
        spark, "id string, price string, `a.note` string", shuffled_rows
    ).repartition(n_partitions)
    assert (
        collect_sorted_rows(deduplicate_by_min(df, ["id"], ["price", "a.note"]))
        == DEDUPLICATED_ROWS
    )
    flagged_rows = collect_sorted_rows(
        flag_min_per_key(df, ["id"], ["price", "a.note"], "chosen")
    )
    assert len(flagged_rows) == len(DUPLICATE_ROWS)
    assert [row[:3] for row in flagged_rows if row[3]] == DEDUPLICATED_ROWS


def test_deduplicate_by_max_keeps_entire_latest_row(spark):
    df = table(
        spark,
        "id string, note string, time int",
        [("a", "old", 1), ("a", None, 2), ("a", "undated", None)],
    )
    assert collect_sorted_rows(deduplicate_by_max(df, ["id"], ["time"])) == [
        ("a", None, 2)
    ]


def test_lookup_join_splits_skewed_key_against_aggregated_table(spark):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = spark.range(0, 60_000, 1, 8).groupBy(expr("id % 30000 AS key")).count()
    with temporary_settings(spark, SMALL_DATA_SKEW_SETTINGS):
        joined_df = lookup_join(skewed_df, lookup_df, "key").select(
            spark_partition_id(), "payload"
        )
        rows_per_partition = Counter(
            partition_id for partition_id, _ in collect_sorted_rows(joined_df)
        )
    assert rows_per_partition.total() == 30_000
    assert max(rows_per_partition.values()) < 5_000


def test_running_sums_continue_across_slices(spark):
    rows = generate_skewed_rows(400)
    ordered = OrderedRows.of(
        table(spark, "g string, n int, x int", rows).repartition(3), ["g"], ["n"]
    )
    expected = [
        (*row, running_sum, sum(x for *_, x in group))
        for group in split_by_group(rows)
        for row, running_sum in zip(
            group, accumulate(x for *_, x in group), strict=True
        )
    ]
    assert (
        collect_sorted_rows(ordered.with_running_sums(total=col("x")).rows) == expected
    )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(ordered.sliced.groupBy("_slice").count())
        )
        < 100
    )


@pytest.mark.parametrize("n_rows", [20, 300])
def test_look_back_window_spans_one_or_more_slices(spark, n_rows):
    rows = generate_skewed_rows(n_rows)
    ordered = OrderedRows.of(table(spark, "g string, n int, x int", rows), ["g"], ["n"])
    actual = ordered.with_look_back(
        6, lambda window: {"before": collect_list("x").over(window.rowsBetween(-6, -1))}
    )
    expected = [
        (*row, [x for *_, x in group[max(i - 6, 0) : i]])
        for group in split_by_group(rows)
        for i, row in enumerate(group)
    ]
    assert collect_sorted_rows(actual.rows) == expected


def test_exact_percentiles_match_numpy(spark):
    rows = [*generate_skewed_rows(300), ("single", 0, 7)]
    fractions = (0.0, 0.5, 0.9, 1.0)
    df = table(
        spark, "g string, n int, x int", [*rows, ("hot", 0, None), ("void", 0, None)]
    )
    actual = (
        rank_distinct_values(df, ["g"], "x")
        .groupBy("g")
        .agg(*(exact_percentile("x", f) for f in fractions))
    )
    actual = {group: percentiles for group, *percentiles in collect_sorted_rows(actual)}
    assert actual.pop("void") == [None] * 4
    for group in split_by_group(rows):
        assert actual[group[0][0]] == pytest.approx(
            np.quantile([x for *_, x in group], fractions)
        )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = Random(1)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((400, leaf) for leaf in range(200, 400)),
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    edges += [(rng.randrange(700, 800), rng.randrange(700, 800)) for _ in range(60)]
    actual = connected_components(
        table(spark, "a int, b int", [*edges, (5, None)]), "a", "b"
    )
    assert collect_sorted_rows(actual) == sorted(
        pair
        for pair in brute_force.component_roots(edges).items()
        if pair[0] != pair[1]
    )


def test_basket_pairs_and_neighbor_counts_match_brute_force(spark):
    rng = Random(1)
    rows = [(rng.randrange(80), int(rng.paretovariate(0.5))) for _ in range(300)]
    # Edge cases: two large overlapping baskets, identical baskets, a single-item basket, and null baskets or items.
    rows += [(100, item) for item in range(PARTNERS_PER_BLOCK + 40)]
    rows += [
        (101, item) for item in range(PARTNERS_PER_BLOCK, 2 * PARTNERS_PER_BLOCK + 10)
    ]
    rows += [
        (102, -1),
        (102, -2),
        (103, -1),
        (103, -2),
        (104, -3),
        (None, 1),
        (1, None),
    ]
    baskets = Baskets(table(spark, "b int, i bigint", rows), "b", "i")
    weights = brute_force.edge_weights(rows)
    basket_counts = Counter(item for basket, item in set(rows) if basket is not None)

    expected_pairs = [
        (a, b, n, basket_counts[a], basket_counts[b])
        for (a, b), n in weights.items()
        if a < b and n > 1
    ]
    assert collect_sorted_rows(baskets.repeated_pairs()) == sorted(expected_pairs)
    assert dict(collect_sorted_rows(baskets.neighbor_counts())) == Counter(
        item for item, _ in weights
    )


def test_large_basket_avoids_pair_explosion(spark):
    large_basket_df = spark.range(100_000).selectExpr("0 AS b", "id AS i")
    baskets = Baskets(
        large_basket_df.union(
            table(spark, "b int, i bigint", [(1, 1), (1, 2), (1, -1)])
        ),
        "b",
        "i",
    )
    assert collect_sorted_rows(baskets.repeated_pairs()) == [(1, 2, 2, 2, 2)]
    assert collect_sorted_rows(baskets.neighbor_counts().where("item < 2")) == [
        (-1, 2),
        (0, 99_999),
        (1, 100_000),
    ]


def test_neighbor_counts_avoid_pair_explosion_for_large_overlapping_baskets(spark):
    first_df = spark.range(110_000)
    second_df = spark.range(10_000, 130_000)
    df = first_df.selectExpr("0 AS b", "id AS i").union(second_df.selectExpr("1", "id"))
    counts = Baskets(df, "b", "i").neighbor_counts().groupBy("n_neighbors").count()
    assert collect_sorted_rows(counts) == [
        (109_999, 10_000),
        (119_999, 20_000),
        (129_999, 100_000),
    ]


def test_duplicate_items_count_once_regardless_of_basket_size(spark):
    duplicates_df = spark.range(60_000).selectExpr(
        "int(id % 2) AS b", "IF(id % 2 = 0, id % 3, 9) AS i"
    )
    baskets = Baskets(
        duplicates_df.union(
            table(spark, "b int, i bigint", [(2, 1), (2, 1), (2, 2), (2, 3), (3, 1)])
        ),
        "b",
        "i",
    )
    assert baskets.n_baskets == 4
    assert collect_sorted_rows(baskets.repeated_pairs()) == [(1, 2, 2, 3, 2)]
    assert collect_sorted_rows(baskets.neighbor_counts()) == [
        (0, 2),
        (1, 3),
        (2, 3),
        (3, 2),
    ]


def test_page_rank_iteration_reads_only_scores_table(spark, monkeypatch):
    rows = [(1, 1), (1, 2), (2, 2), (2, 3), (2, 4)]
    baskets = Baskets(table(spark, "b int, i int", rows), "b", "i")
    original_advance = IterationCheckpoint.advance
    n_tables_read = []

    def spy_advance(self, state, metric):
        n_tables_read.append(
            len({file.rpartition("/")[0] for file in state.inputFiles()})
        )
        return original_advance(self, state, metric)

    monkeypatch.setattr(IterationCheckpoint, "advance", spy_advance)
    scores = dict(collect_sorted_rows(baskets.page_rank(damping=0.3)))
    assert scores == pytest.approx(
        brute_force.page_rank(brute_force.edge_weights(rows), 0.3), rel=1e-3
    )
    assert len(n_tables_read) > 1 and set(n_tables_read) == {1}


def test_page_rank_raises_when_not_converged(spark):
    baskets = Baskets(
        table(spark, "b int, i int", [(1, 1), (1, 2), (2, 2), (2, 3)]), "b", "i"
    )
    with pytest.raises(NotConverged):
        baskets.page_rank(damping=1e-12, tolerance=-1)
