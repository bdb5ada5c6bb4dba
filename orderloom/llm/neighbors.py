"""Maximum inner product search by collision counting, based on Huang et al., "Query-Aware Locality-Sensitive
Hashing for Approximate Nearest Neighbor Search" (2015).

Each hash function is one random projection, along which the vectors are sorted. A vector *collides* with
a query if it lies in a window centered on the query's projection. Nearby vectors collide in more projections
than distant ones, so only those reaching a threshold are scored. If too few fall within the search radius,
all windows are widened (virtual rehashing), which requires no reindexing.

All vectors are indexed in shards of bounded size, and each block of queries searches every shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from orderloom.llm.arrays import flat_lists
from orderloom.llm.workers import map_groups
from orderloom.operators.joins import union_all

# Chosen so that collision counts and page numbers each fit in one byte.
_N_PROJECTIONS = 255
_N_PAGES = 256
# Window half-width per unit of radius. Collision counts discriminate distances best near this value.
_WINDOW = 1.15
_GROWTH = 1.25
_SMALLEST_RADIUS, _DIAMETER = 0.05, 2.0
_QUERY_BATCH_SIZE = 16

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbors(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    recall: float = 0.95,
    shard_size: int = 16_384,
    block_size: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's approximate top ``k``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. ``score`` is the exact inner
    product in double precision, and ties go to the smaller id. ``recall`` is the probability of finding a vector
    at the top-k boundary; higher-scoring vectors are more likely to be found.

    A query is compared with vectors of the same dimension, excluding its own id, and returns them all if there are at
    most ``k``. Rows with a null id, and vectors that are null, zero or have a null or non-finite component,
    are dropped. Duplicate rows count once. If several vectors share an id, the highest score is used.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    n_blocks = math.ceil(queries.count() / block_size) or 1
    n_shards = math.ceil(vectors.count() / shard_size) or 1

    def assign_cells(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        cell_exprs = (
            f"pmod(xxhash64(vec_id), {n_buckets}) AS {bucket_col}",
            f"explode(sequence(0L, {n_replicas - 1})) AS {replica_col}",
        )
        return df.selectExpr("*", f"{bucket_col == 'block'} AS is_query", *cell_exprs)

    def search(cell: pa.Table) -> list:
        candidates = pa.Table.from_batches(
            _search_cell(cell, k, recall, seed), _RESULT_ARROW_SCHEMA
        )
        return (
            candidates.group_by(["query_id", "vec_id"], use_threads=False)
            .aggregate([("score", "max")])
            .columns
        )

    cells = [
        assign_cells(queries, "block", n_blocks, "shard", n_shards),
        assign_cells(vectors, "shard", n_shards, "block", n_blocks),
    ]
    candidates = map_groups(
        union_all(cells), ["block", "shard"], search, _RESULT_SCHEMA
    )
    # Spark also applies the rank limit within each task, so at most k rows per task and query are shuffled.
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _search_cell(
    cell: pa.Table, k: int, recall: float, seed: int
) -> Iterator[pa.RecordBatch]:
    """Search one shard with one block of queries, building a separate index for each vector length."""
    cell = cell.sort_by("vec_id")
    dimensions = np.diff(flat_lists(cell["embedding"])[1])
    query_mask = cell["is_query"].to_numpy()
    for dimension in np.intersect1d(dimensions[query_mask], dimensions[~query_mask]):
        group = cell.filter(dimensions == dimension)
        ids = group["vec_id"].to_numpy()
        is_query = group["is_query"].to_numpy()
        embeddings = (
            flat_lists(group["embedding"])[0].astype(np.float64).reshape(-1, dimension)
        )
        index = CollisionIndex(ids[~is_query], embeddings[~is_query], recall, seed)
        columns = zip(
            *index.search(ids[is_query], embeddings[is_query], k), strict=True
        )
        yield pa.record_batch(
            list(map(np.concatenate, columns)), schema=_RESULT_ARROW_SCHEMA
        )


class CollisionIndex:
    """An LSH index over one shard of vectors, which must be sorted by id.

    Vectors are scaled into the unit ball and lifted onto the unit sphere with one extra coordinate. The
    nearest neighbor of a normalized query is then the vector with the largest inner product.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, recall: float, seed: int):
        rng = np.random.default_rng(seed)
        dimension = vectors.shape[1] + 1
        self._ids = ids
        self._components = np.ascontiguousarray(vectors.T)
        norms = _norms(vectors)
        self._scale = norms.max()
        self._lifted = np.hstack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        self._examples = _project_to_sphere(rng.choice(vectors, 2 * _QUERY_BATCH_SIZE))
        self.n_verified = 0

        # Orthogonal directions give lower-variance collision counts than independent ones.
        bases = rng.normal(
            size=(
                -(-_N_PROJECTIONS // dimension),
                dimension,
                min(dimension, _N_PROJECTIONS),
            )
        )
        self._directions = np.hstack(np.linalg.qr(bases).Q)[
            :, :_N_PROJECTIONS
        ] * math.sqrt(dimension)
        # Calibrate the collision threshold so that a fraction ``recall`` of vectors exactly one radius away reach it.
        offsets = rng.normal(size=(2000, dimension))
        counts = (np.abs(offsets / _norms(offsets) @ self._directions) <= _WINDOW).sum(
            axis=1
        )
        self._threshold = int(np.quantile(counts, 1 - recall))

        # Split each sorted projection into pages. A window is a range of pages, found by binary search.
        projections = self._directions.T @ self._lifted.T
        self._fences = np.sort(projections)[
            :, np.arange(1, _N_PAGES) * len(ids) // _N_PAGES
        ]
        self._pages = self._pages_of(projections)

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield three arrays per query: its repeated id, and the ids and scores of its top ``k`` neighbors."""
        sample_cosines = np.sort(self._examples @ self._lifted.T)[
            :, -min(k + 1, len(self._ids))
        ]
        initial_radius = max(
            _SMALLEST_RADIUS, np.median(_cosine_to_distance(sample_cosines))
        )
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            score_rows = self._scores(ids[batch], queries[batch], k, initial_radius)
            for query_id, scores in zip(ids[batch], score_rows, strict=True):
                verified = np.flatnonzero(scores > -np.inf)
                top_k = verified[np.argsort(-scores[verified], kind="stable")[:k]]
                yield np.full(len(top_k), query_id), self._ids[top_k], scores[top_k]

    def _scores(
        self, ids: np.ndarray, queries: np.ndarray, k: int, initial_radius: float
    ) -> np.ndarray:
        """Return one row per query, with each verified id's score at its first index and -inf elsewhere."""
        centers = self._directions.T @ _project_to_sphere(queries).T
        scores = np.full((len(ids), max(k, len(self._ids))), -np.inf)
        unverified = ids[:, None] != self._ids
        active = np.arange(len(ids))
        radii = np.full(len(ids), initial_radius)
        while len(active):
            is_candidate = (
                self._collisions(centers[:, active], _WINDOW * radii) >= self._threshold
            )
            is_candidate[radii >= _DIAMETER] = True
            rows, columns = np.nonzero(is_candidate & unverified[active])
            rows = active[rows]
            unverified[rows, columns] = False
            self.n_verified += len(rows)
            # Sum in component order so that identical vectors get exactly the same score.
            components = zip(queries.T, self._components, strict=True)
            products = sum(
                query_values[rows] * vector_values[columns]
                for query_values, vector_values in components
            )
            np.maximum.at(
                scores, (rows, np.searchsorted(self._ids, self._ids[columns])), products
            )

            kth_best = np.partition(scores[active], -k)[:, -k]
            required_radii = _cosine_to_distance(
                kth_best / self._scale / _norms(queries[active])[:, 0]
            )
            unfinished = (required_radii > radii) & (radii < _DIAMETER)
            active = active[unfinished]
            radii = np.minimum(required_radii, _GROWTH * radii)[unfinished]
        return scores

    def _collisions(self, centers: np.ndarray, half_widths: np.ndarray) -> np.ndarray:
        first, last = np.split(
            self._pages_of(np.hstack([centers - half_widths, centers + half_widths])),
            2,
            axis=1,
        )
        counts = np.zeros((len(half_widths), len(self._ids)), np.uint8)
        page_offsets = np.empty_like(counts)
        in_window = np.empty_like(counts)
        for pages, start, width in zip(
            self._pages, first[..., None], (last - first)[..., None], strict=True
        ):
            # uint8 subtraction wraps around, so pages before the window also fail the upper-bound check.
            np.less_equal(
                np.subtract(pages, start, out=page_offsets),
                width,
                out=in_window.view(bool),
            )
            counts += in_window
        return counts

    def _pages_of(self, projections: np.ndarray) -> np.ndarray:
        pairs = zip(self._fences, projections, strict=True)
        return np.array(
            [
                boundaries.searchsorted(values, "right").astype(np.uint8)
                for boundaries, values in pairs
            ]
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.select(col("vec_id").cast("long"), "embedding").where(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    )


def _norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    return max_abs * np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)


def _project_to_sphere(queries: np.ndarray) -> np.ndarray:
    return np.pad(queries / _norms(queries), ((0, 0), (0, 1)))


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
