"""Compact per-document shingle sets that preserve exact intersection sizes.

Shingles that occur in exactly the same documents always appear together in an intersection, so they are
merged into one *token* weighted by their count. A passage shared by two documents becomes a single token,
and shingles unique to one document are only counted. Token ids increase with document frequency, which
provides the global ordering required for prefix filtering.

Hashes are shuffled once and text is never shuffled. Each batch of documents emits one posting per distinct
shingle, tagged with its *holder*: the group of documents in the batch that contain it. A bucket therefore
receives at most one posting per batch for a shingle, however frequent it is. The buckets reply with the
tokens of each holder, and the batch's document index maps holders back to documents.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from orderloom.llm.arrays import (
    unflatten_lists,
    distinct,
    lengths_to_offsets,
    flat_lists,
    hash_strings,
    offsets_to_parent_indices,
    find_run_offsets,
    splitmix64,
    concat_ranges,
    sum_by_keys,
)
from orderloom.llm.columns import sanitize_text
from orderloom.llm.words import hash_shingles, split_words
from orderloom.llm.workers import (
    Batches,
    ddl_to_arrow_schema,
    map_groups,
    map_partitions,
)

_TEXT_BYTES_PER_BUCKET = 8 << 20

# Postings, replies and document indexes go through the same shuffles, so they share a schema. Unused columns are null.
_MESSAGE_SCHEMA = """bucket int, batch long, holders array<int>,
    hashes array<long>, holder_sizes array<int>,
    tokens array<long>, weights array<long>,
    doc_ids array<long>, n_shingles array<long>, members array<array<int>>"""


def shingle_sets(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``tokens`` (in descending order) and their ``weights`` for each document.

    A document with too few shared shingles to reach ``percent`` similarity with any other gets no tokens.
    ``largest_partners`` has one entry per trailing token that could be the rarest token shared with a
    similar set. Each entry is the maximum number of shingles that such a set can have.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text()).where(
        "doc_id IS NOT NULL"
    )
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * math.ceil(
        n_bytes / n_partitions / _TEXT_BYTES_PER_BUCKET
    )
    arrow_schema = ddl_to_arrow_schema(_MESSAGE_SCHEMA)

    def emit_postings(batches: Batches) -> Batches:
        for batch_id, batch in enumerate(
            batches, TaskContext.get().partitionId() << 32
        ):
            for columns in _build_postings_and_doc_index(
                batch, batch_id, shingle_words, n_buckets
            ):
                yield pa.record_batch(
                    _fill_missing_columns(columns, arrow_schema), schema=arrow_schema
                )

    # Sort so that a retried task produces the same batches regardless of input row order.
    postings = map_partitions(
        texts.sortWithinPartitions("doc_id", "text"), emit_postings, _MESSAGE_SCHEMA
    )
    # Buckets are few and equally sized, so assign them round-robin; hash partitioning would cause skew.
    replies = map_groups(
        postings.repartitionById(n_partitions, "bucket"),
        ["bucket"],
        partial(_build_bucket_replies, arrow_schema),
        _MESSAGE_SCHEMA,
    )
    output_schema = "doc_id long, n_shingles long, tokens array<long>, weights array<long>, largest_partners array<long>"
    return map_groups(
        replies, ["batch"], partial(_assemble_sets, percent=percent), output_schema
    )


def _build_postings_and_doc_index(
    batch: pa.RecordBatch, batch_id: int, shingle_words: int, n_buckets: int
) -> tuple[dict, dict]:
    words = split_words(pc.ascii_lower(batch["text"]))
    hashes, doc_offsets = hash_shingles(
        hash_strings(words.vocabulary)[words.codes], words.edges, shingle_words
    )
    order = np.argsort(hashes)
    run_offsets = find_run_offsets(hashes[order])
    hashes = hashes[order[run_offsets[:-1]]]
    occurrences = distinct(
        offsets_to_parent_indices(run_offsets) << 32
        | offsets_to_parent_indices(doc_offsets)[order]
    )
    docs, run_offsets = occurrences & 0xFFFFFFFF, find_run_offsets(occurrences >> 32)

    # Holder ids cover single documents first, followed by the distinct multi-document groups.
    sizes = np.diff(run_offsets)
    holders = docs[run_offsets[:-1]]
    shared = np.flatnonzero(sizes > 1)
    group_docs = docs[concat_ranges(run_offsets[shared], sizes[shared])]
    group_hashes = np.add.reduceat(
        splitmix64(group_docs), lengths_to_offsets(sizes[shared])[:-1]
    )
    _, first_indices, group_ids = np.unique(
        group_hashes, return_index=True, return_inverse=True
    )
    holders[shared], representatives = len(batch) + group_ids, shared[first_indices]
    members = unflatten_lists(
        np.concatenate(
            [
                np.arange(len(batch)),
                docs[
                    concat_ranges(run_offsets[representatives], sizes[representatives])
                ],
            ]
        ),
        lengths_to_offsets(
            np.concatenate([np.ones(len(batch), int), sizes[representatives]])
        ),
    )
    array_cols = {
        "doc_ids": batch["doc_id"],
        "n_shingles": np.bincount(docs, minlength=len(batch)),
        "members": members,
    }
    doc_index = {
        "bucket": [-1 - int(splitmix64(np.array([batch_id]))[0] >> 33)],
        "batch": [batch_id],
    }
    doc_index |= {
        name: unflatten_lists(values, [0, len(values)])
        for name, values in array_cols.items()
    }

    buckets = (hashes % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(buckets << 32 | holders)
    run_offsets = find_run_offsets(buckets[order])
    array_cols = {
        "holders": holders,
        "hashes": hashes.view(np.int64),
        "holder_sizes": sizes,
    }
    postings = {
        "bucket": buckets[order[run_offsets[:-1]]],
        "batch": np.full(len(run_offsets) - 1, batch_id),
    }
    return (
        postings
        | {
            name: unflatten_lists(values[order], run_offsets)
            for name, values in array_cols.items()
        },
        doc_index,
    )


def _build_bucket_replies(layout: pa.Schema, postings: pa.Table) -> list:
    """Merge a bucket's shared shingles into weighted tokens and return one reply row per batch.

    Document indexes use separate, negative bucket ids and pass through unchanged.
    """
    if postings["bucket"][0].as_py() < 0:
        return postings.columns
    (hashes, offsets), (holders, _), (sizes, _) = map(
        flat_lists, postings.select(["hashes", "holders", "holder_sizes"])
    )
    order = np.argsort(hashes)
    run_offsets = find_run_offsets(hashes[order])
    doc_freqs = np.add.reduceat(sizes[order], run_offsets[:-1], dtype=np.int64)
    shared = np.flatnonzero(doc_freqs > 1)
    lengths = np.diff(run_offsets)[shared]
    posting_indices = order[concat_ranges(run_offsets[shared], lengths)]
    batch_ids = postings["batch"].to_numpy()[
        np.searchsorted(offsets, posting_indices, "right") - 1
    ]
    holders = holders[posting_indices]

    # A token's high byte increases with its document frequency; the remaining bytes are a hash of its document set.
    signatures = np.add.reduceat(
        splitmix64(splitmix64(batch_ids) + holders.astype(np.uint64)),
        lengths_to_offsets(lengths)[:-1],
    )
    tokens = (3 * np.log2(doc_freqs[shared])).astype(np.int64) << 56 | (
        signatures >> 8
    ).astype(np.int64)
    weights, batch_ids, holders, tokens = sum_by_keys(
        np.ones(len(posting_indices), int), batch_ids, holders, tokens.repeat(lengths)
    )
    run_offsets = find_run_offsets(batch_ids)
    array_cols = {"holders": holders, "tokens": tokens, "weights": weights}
    return _fill_missing_columns(
        {"batch": batch_ids[run_offsets[:-1]]}
        | {name: unflatten_lists(v, run_offsets) for name, v in array_cols.items()},
        layout,
    )


def _assemble_sets(messages: pa.Table, percent: int) -> list:
    """Assemble the token sets for one batch from its document index and the replies from all buckets."""
    column_names = ("doc_ids", "n_shingles", "weights", "holders", "tokens")
    doc_ids, n_shingles, weights, holders, tokens = (
        flat_lists(messages[name])[0] for name in column_names
    )
    members, offsets = flat_lists(messages["members"].combine_chunks().flatten())
    weights, holders, tokens = sum_by_keys(weights, holders, tokens)
    sizes = np.diff(offsets)[holders]
    docs = members[concat_ranges(offsets[holders], sizes)]
    tokens = tokens.repeat(sizes)
    weights = weights.repeat(sizes)

    is_candidate = (
        100 * np.bincount(docs, weights, len(doc_ids)) >= percent * n_shingles
    )
    candidate_indices = np.flatnonzero(is_candidate[docs])
    candidate_indices = candidate_indices[
        np.lexsort((-tokens[candidate_indices], docs[candidate_indices]))
    ]
    docs = docs[candidate_indices]
    tokens = tokens[candidate_indices]
    weights = weights[candidate_indices]
    offsets = lengths_to_offsets(np.bincount(docs, minlength=len(doc_ids)))

    # If a token is the rarest one two sets share, their overlap is at most the cumulative weight through that token.
    cumulative_weights = lengths_to_offsets(weights)
    max_overlap = cumulative_weights[1:] - cumulative_weights[offsets[docs]]
    in_tail = 100 * max_overlap >= percent * n_shingles[docs]
    max_match_sizes = ((100 + percent) * max_overlap // percent - n_shingles[docs])[
        in_tail
    ]
    array_cols = (
        unflatten_lists(tokens, offsets),
        unflatten_lists(weights, offsets),
        unflatten_lists(max_match_sizes, lengths_to_offsets(in_tail)[offsets]),
    )
    return [doc_ids, n_shingles, *array_cols]


def _fill_missing_columns(columns: dict, layout: pa.Schema) -> list:
    return [
        columns.get(field.name, pa.nulls(len(columns["batch"]), field.type))
        for field in layout
    ]
