"""Tests for collision-counting nearest neighbor search, checked against brute-force search."""

import math

import numpy as np
import pytest

from orderloom.llm import queries
from orderloom.llm.neighbors import CollisionIndex, find_nearest_neighbors
from tests.llm.support import records, read_sorted_rows, with_conflicting_columns
from tests.support import collect_sorted_rows, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall_at_k(
    retrieved_pairs, vectors: np.ndarray, query_ids: np.ndarray, k: int
) -> float:
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    top_k = {
        (query_id, vec_id)
        for query_id, row in zip(query_ids, scores, strict=True)
        for vec_id in np.argsort(-row)[:k]
    }
    return len(top_k & set(retrieved_pairs)) / len(top_k)


def generate_vectors(kind: str, n_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(n_vectors, {"flat": 2, "wide": 400}.get(kind, 64)))
    if kind == "clustered":
        vectors += 3 * rng.normal(size=(40, 64))[rng.integers(40, size=n_vectors)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        vectors * rng.lognormal(0, 0.7, (n_vectors, 1)) if kind == "uneven" else vectors
    )


@pytest.mark.parametrize(
    "kind, most_verified",
    [
        ("uniform", 0.06),
        ("clustered", 0.04),
        ("flat", 0.02),
        ("wide", 1),
        ("uneven", 1),
    ],
)
def test_index_meets_recall_target_within_candidate_budget(kind, most_verified):
    vectors = generate_vectors(kind, 8000)
    ids = np.arange(8000)
    index = CollisionIndex(ids, vectors, recall=0.95, seed=0)
    results = index.search(ids[::80], vectors[::80], 20)
    pairs = [
        pair
        for query_ids, neighbor_ids, _ in results
        for pair in zip(query_ids, neighbor_ids, strict=True)
    ]
    assert recall_at_k(pairs, vectors, ids[::80], 20) >= 0.94
    assert index.n_verified <= most_verified * 100 * 8000


def test_recall_holds_across_shards_and_blocks(spark, as_on_a_cluster):
    vectors = generate_vectors("uneven", 900)
    df = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    result_df = find_nearest_neighbors(
        df.where("vec_id % 9 = 0"), df, k=5, shard_size=200, block_size=40
    )
    assert (
        recall_at_k(
            collect_sorted_rows(result_df.select("query_id", "vec_id")),
            vectors,
            np.arange(0, 900, 9),
            5,
        )
        >= 0.94
    )


def test_breaks_ties_by_id_with_many_duplicate_vectors(spark):
    vectors = generate_vectors("uniform", 900)
    vectors[::3] = vectors[0]
    df = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    result_df = find_nearest_neighbors(df.where("vec_id = 6"), df, k=4, shard_size=300)
    assert collect_sorted_rows(result_df.select("rank", "vec_id")) == [
        (1, 0),
        (2, 3),
        (3, 9),
        (4, 12),
    ]


def test_handles_invalid_duplicate_and_fewer_than_k_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [-2.0, 1.0]),
        (11, [-2.0, 1.0]),
        (12, [0.5, 9.0]),
        (12, [0.25, 0.0]),
    ]
    df = table(
        spark,
        VECTORS_SCHEMA,
        [
            *enumerate(invalid_vectors),
            *valid_rows,
            (None, [1.0, 1.0]),
            (13, [1.0, 1.0, 1.0]),
        ],
    )
    df = with_conflicting_columns(df, "score", "rank", "shard", "block")
    result_df = find_nearest_neighbors(df.where("vec_id <> 12"), df, k=20)
    assert collect_sorted_rows(result_df) == [
        (10, 1, 12, 0.5),
        (10, 2, 11, -2.0),
        (11, 1, 12, 8.0),
        (11, 2, 10, -2.0),
    ]
    assert find_nearest_neighbors(df, df.limit(0), k=1).count() == 0
    assert find_nearest_neighbors(df.limit(0), df, k=1).count() == 0


def test_query_returns_ranked_neighbors_with_exact_scores(spark, data_dirs):
    vectors = np.array(
        [row["embedding"] for row in read_sorted_rows(data_dirs["large"], "embeddings")]
    )
    result_df = queries.nearest_embeddings(spark, data_dirs["large"])
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    rows = records(result_df, "query_id", "rank")
    query_ids = np.arange(0, len(vectors), 20)
    assert [(row["query_id"], row["rank"]) for row in rows] == [
        (n, rank) for n in query_ids for rank in range(1, 21)
    ]
    assert all(
        row["score"] == np.cumsum(vectors[row["query_id"]] * vectors[row["vec_id"]])[-1]
        for row in rows
    )
    assert (
        recall_at_k(
            [(row["query_id"], row["vec_id"]) for row in rows], vectors, query_ids, 20
        )
        >= 0.94
    )
