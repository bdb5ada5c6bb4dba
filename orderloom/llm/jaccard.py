"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

The distinct sets from ``shingle_sets`` are partitioned into *blocks* of bounded size, each of which a task indexes
in a ``SetTrie``. Two similar sets must share one of their rarest tokens (prefix filtering), so a set probes
only the blocks that pass the prefix and size filters. Candidate pairs are never materialized.
Shingles are compared by 64-bit hashes; barring collisions, there are no false negatives or false positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    struct,
)

from orderloom.functions.columns import quoted
from orderloom.llm.arrays import flat_lists
from orderloom.llm.columns import sanitize_text
from orderloom.llm.set_trie import SetTrie, TokenSet
from orderloom.llm.shingle_sets import shingle_sets
from orderloom.llm.workers import map_groups
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join, union_all
from orderloom.operators.ordered import OrderedRows
from orderloom.sinks.scratch import materialize, materialize_with_metric

Matches = Iterator[tuple[int, np.ndarray]]

_SET_COLUMNS = ("doc_id", "n_shingles", "tokens", "weights")
# Estimated memory cost of a set within a task, in tokens.
_SET_COST_EXPR = "size(tokens) + 200"
_PROBES_PER_INDEXED_SET = 4
_N_UNSHARED_EXPR = (
    "(n_shingles - aggregate(weights, 0L, (total, weight) -> total + weight))"
)
_SIZE_FILTER = "smallest <= largest_partner AND n_shingles <= widest"


def find_similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_tokens: int = 200_000,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    Words are split on ASCII whitespace, with A-Z lowercased. Two documents share an edge if their shingle sets
    are at least ``percent`` similar. A text shorter than ``shingle_words`` is one shingle; a null or blank text has
    none and matches nothing. Rows with the same id are all kept, in one group. Rows with a null id are dropped,
    and other columns are ignored. ``block_tokens`` controls task size and does not affect the result.

    Edges within a group are redundant. The first pass therefore probes up to two likely blocks per set,
    which merges even a very large cluster of near-duplicates in linear time. The second pass runs every probe that
    could still merge two groups, always from the smaller group to the larger.
    """
    join = _SimilarityJoin(docs, shingle_words, percent, block_tokens)
    edges = join.visit(join.likeliest_visits(), _build_spanning_edges).union(
        join.copies
    )
    first_pass = connected_components(edges, "one", "other").toDF("doc_id", "root")
    grouped = lookup_join(join.homes.select("doc_id"), first_pass, "doc_id", "left")
    grouped = grouped.selectExpr("doc_id", "coalesce(root, doc_id) AS root")
    grouped = materialize(
        lookup_join(grouped, grouped.groupBy("root").count(), "root"), "groups"
    )

    ranked = join.homes.join(grouped, "doc_id").withColumn(
        "rank", struct("count", "root")
    )
    edges = join.visit(join.needed_visits(ranked), _build_spanning_edges, at_home=False)
    for endpoint in ("one", "other"):
        edges = lookup_join(
            edges,
            grouped.selectExpr(f"doc_id AS {endpoint}", f"root AS {endpoint}_root"),
            endpoint,
        )
    second_pass = connected_components(edges, "one_root", "other_root").toDF(
        "root", "final_root"
    )

    with_roots = lookup_join(join.sets, first_pass, "doc_id", "left").withColumn(
        "root", coalesce("root", "doc_id")
    )
    return lookup_join(with_roots, second_pass, "root", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(final_root, root) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_tokens: int = 200_000,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs, as defined in ``find_similarity_groups``, with identical sets collapsed.

    The first DataFrame maps each ``doc_id`` to its ``representative``, the smallest id with the same set. The second
    has a row (``one`` < ``other``) per pair of similar representatives, so it grows quadratically with near-duplicates.
    """
    join = _SimilarityJoin(docs, shingle_words, percent, block_tokens)
    members = join.sets.join(join.copies, "doc_id", "left")
    pairs = join.visit(
        join.needed_visits(join.homes.withColumn("rank", col("block"))),
        _build_all_edges,
    )
    return (
        members.selectExpr(
            "doc_id", "coalesce(representative, doc_id) AS representative"
        ),
        pairs.distinct(),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_similarity_groups``, breaking ties by smallest text.

    Rows with a null id belong to no group and are kept.
    """
    id_counts = (
        find_similarity_groups(docs, **options)
        .groupBy("doc_id", expr("doc_id = component_id AS is_first"))
        .count()
    )
    duplicate_ids, n_repeated = materialize_with_metric(
        id_counts.where("NOT is_first OR count > 1"), "surplus", count_if("is_first")
    )
    deduplicated = docs.join(duplicate_ids, "doc_id", "anti")
    if n_repeated:
        repeated = docs.join(duplicate_ids.where("is_first"), "doc_id", "semi")
        first_rows = repeated.groupBy("doc_id").agg(
            min_by(struct("*"), sanitize_text()).alias("row")
        )
        deduplicated = deduplicated.unionByName(first_rows.select("row.*"))
    return deduplicated.select(*map(quoted, docs.columns))


class _SimilarityJoin:
    """Intermediate join tables: all ``sets``, their representatives (``copies``) and block assignments (``homes``)."""

    def __init__(
        self, docs: DataFrame, shingle_words: int, percent: int, block_tokens: int
    ):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and percent must be from 1 to 100"
            )
        self._percent = percent
        self._block_tokens = block_tokens
        self.sets = materialize(shingle_sets(docs, shingle_words, percent), "sets")

        # A set with unshared shingles cannot equal any other, so salt its hash with the document id.
        salt = f"IF({_N_UNSHARED_EXPR} > 0, string(doc_id), '')"
        content_hash = expr(
            f"unhex(sha2(concat_ws(',', {salt}, cast(tokens AS array<string>)), 256))"
        )
        matchable = self.sets.where("size(tokens) > 0").withColumn(
            "content", content_hash
        )
        first_row = F.min(struct(*_SET_COLUMNS, "largest_partners")).alias("kept")
        # Similar sets usually share their highest-weight token, so sorting by it tends to co-locate them in a block.
        anchor = "kept.tokens[array_position(kept.weights, array_max(kept.weights)) - 1] AS anchor"
        distinct_sets = (
            matchable.groupBy("content")
            .agg(first_row)
            .selectExpr("content", "kept.*", anchor, "0 AS corpus")
        )
        with_running_cost = OrderedRows.of(
            distinct_sets, ["corpus"], ["anchor", "content"]
        ).with_running_sums(filled=expr(_SET_COST_EXPR))
        assignments = with_running_cost.rows.selectExpr(
            "content",
            *_SET_COLUMNS,
            "largest_partners",
            f"filled div {block_tokens} AS block",
        )
        self.homes = materialize(assignments, "homes")
        representatives = self.homes.selectExpr("content", "doc_id AS representative")
        self.copies = (
            lookup_join(matchable, representatives, "content")
            .select("doc_id", "representative")
            .distinct()
        )

    def likeliest_visits(self) -> DataFrame:
        """Return up to two other blocks for each set to probe, chosen from those that share its prefix tokens.

        One has the most sets with such a token. The other has the most ``typical`` set, whose rarest shingles are the
        most frequent: often a cluster's original document, which matches variants too different to match each other.
        """
        prefixes = _explode_prefix_tokens(self.homes.withColumn("rank", lit(0)))
        candidates = lookup_join(
            prefixes,
            _aggregate_token_bounds(_aggregate_block_bounds(prefixes)),
            "token",
        ).where(_SIZE_FILTER)
        choices = expr(
            "array_distinct(array(max(fullest).block, max(central).block)) AS choices"
        )
        best_blocks = (
            candidates.groupBy("doc_id", "home")
            .agg(choices)
            .withColumn("block", explode("choices"))
        )
        return best_blocks.where("block <> home").select("doc_id", "block")

    @staticmethod
    def needed_visits(ranked: DataFrame) -> DataFrame:
        """Return, for each set, every other ``block`` that could contain a match with a higher ``rank``."""
        prefixes = _explode_prefix_tokens(ranked)
        candidate_filter = f"{_SIZE_FILTER} AND rank < top_rank"
        block_bounds = _aggregate_block_bounds(prefixes)
        # Filter on token-level bounds first, so members of the top-ranked group are not joined to each of its blocks.
        prefiltered = (
            lookup_join(prefixes, _aggregate_token_bounds(block_bounds), "token")
            .where(candidate_filter)
            .select(*prefixes.columns)
        )
        candidates = lookup_join(prefiltered, block_bounds, "token").where(
            f"{candidate_filter} AND block <> home"
        )
        return candidates.select("doc_id", "block").distinct()

    def visit(
        self,
        probes: DataFrame,
        build_edges: Callable[[np.ndarray, Matches], list],
        at_home: bool = True,
    ) -> DataFrame:
        """Search each block's trie for its probe sets and, if ``at_home``, its own; return (``one``, ``other``) edges.

        A block with many probes is replicated across salted buckets (``lane``) to bound the work per task.
        """
        indexed_sets = self.homes.select("block", *_SET_COLUMNS)
        percent = self._percent
        probe_sets = lookup_join(probes, indexed_sets.drop("block"), "doc_id")
        probe_sets = materialize(
            union_all([probe_sets, indexed_sets]) if at_home else probe_sets, "visitors"
        )
        n_buckets = ceil(
            F.sum(expr(_SET_COST_EXPR)) / (_PROBES_PER_INDEXED_SET * self._block_tokens)
        )
        bucket_counts = probe_sets.groupBy("block").agg(n_buckets.alias("n_lanes"))
        hash_bucket = "pmod(xxhash64(doc_id), n_lanes)"
        all_buckets = "explode(sequence(0, n_lanes - 1))"
        probe_side = lookup_join(probe_sets, bucket_counts, "block").selectExpr(
            "*", f"{hash_bucket} AS lane", "false AS hosts"
        )
        build_side = lookup_join(indexed_sets, bucket_counts, "block").selectExpr(
            "*", f"{all_buckets} AS lane", "true AS hosts"
        )

        def search_bucket(bucket: pa.Table) -> list:
            bucket = bucket.sort_by([("hosts", "descending")])
            (tokens, offsets), (weights, _) = flat_lists(bucket["tokens"]), flat_lists(
                bucket["weights"]
            )
            sizes = bucket["n_shingles"].to_pylist()
            n_indexed = bucket["hosts"].to_numpy().sum()
            sets = [
                TokenSet(n, tokens[a:b], weights[a:b])
                for n, (a, b) in zip(sizes, pairwise(offsets), strict=True)
            ]
            matches = SetTrie(sets[:n_indexed]).matches(sets[n_indexed:], percent)
            return build_edges(
                bucket["doc_id"].to_numpy(),
                (
                    (build_row, n_indexed + probe_rows)
                    for build_row, probe_rows in matches
                ),
            )

        return map_groups(
            union_all([build_side, probe_side]),
            ["block", "lane"],
            search_bucket,
            "one long, other long",
        )


def _explode_prefix_tokens(ranked: DataFrame) -> DataFrame:
    """Return one row per prefix token: any token that could be the rarest one a set shares with a similar set."""
    prefix = "transform(reverse(largest_partners), (n, place) -> struct(element_at(tokens, -1 - place), n))"
    typicality = expr(
        f"coalesce(nullif(-{_N_UNSHARED_EXPR}, 0), element_at(tokens, -1))"
    )
    return ranked.withColumn("typical", typicality).selectExpr(
        "doc_id",
        "block AS home",
        "rank",
        "n_shingles",
        "typical",
        f"inline({prefix}) AS (token, largest_partner)",
    )


def _aggregate_block_bounds(prefixes: DataFrame) -> DataFrame:
    """Compute size and rank bounds per token and block, over the sets with that token in their prefix."""
    return prefixes.groupBy("token", col("home").alias("block")).agg(
        F.min("n_shingles").alias("smallest"),
        F.max("largest_partner").alias("widest"),
        F.max("rank").alias("top_rank"),
        count("*").alias("n_sets"),
        F.max("typical").alias("typical"),
    )


def _aggregate_token_bounds(block_bounds: DataFrame) -> DataFrame:
    """Roll up the block bounds per token and select the two best candidate blocks."""
    return block_bounds.groupBy("token").agg(
        F.min("smallest").alias("smallest"),
        F.max("widest").alias("widest"),
        F.max("top_rank").alias("top_rank"),
        F.max(struct("n_sets", "block")).alias("fullest"),
        F.max(struct("typical", "block")).alias("central"),
    )


def _build_spanning_edges(doc_ids: np.ndarray, matches: Matches) -> list:
    """Return a spanning forest with at most one edge per document and the same components as ``matches``."""
    ids, row_to_node = np.unique(doc_ids, return_inverse=True)
    labels = np.arange(len(ids))
    for build_row, probe_rows in matches:
        matched_labels = labels[row_to_node[np.append(probe_rows, build_row)]]
        if matched_labels.min() < matched_labels.max():
            labels[np.isin(labels, matched_labels, kind="table")] = matched_labels.min()
    is_relabeled = labels < np.arange(len(ids))
    return [ids[labels[is_relabeled]], ids[is_relabeled]]


def _build_all_edges(doc_ids: np.ndarray, matches: Matches) -> list:
    pairs = [
        np.broadcast_arrays(doc_ids[build_row], doc_ids[probe_rows])
        for build_row, probe_rows in matches
    ]
    src, dst = np.sort(
        np.concatenate([np.empty((2, 0), np.int64), *pairs], axis=1), axis=0
    )
    return [src[src < dst], dst[src < dst]]
