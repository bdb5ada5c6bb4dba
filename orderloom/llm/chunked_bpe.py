"""Byte-level BPE encoding and decoding, with content-defined chunking to reuse encoded text.

A rolling hash picks chunk boundaries from only the few preceding bytes, so a passage produces the same
chunks wherever it appears. The most frequent chunks in the corpus are encoded once and broadcast to all
executors; any other chunk is encoded once per batch. Boundaries can fall inside words, so the concatenated
token ids are then repaired around every boundary. Texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from orderloom.llm.arrays import (
    unflatten_bytes,
    distinct,
    lengths_to_offsets,
    flatten_bytes,
    hash_strings,
    joined,
    splitmix64,
)
from orderloom.llm.columns import sanitize_text
from orderloom.llm.tokenizer import ID_DTYPE, SharedTokenizer, WordEncoder
from orderloom.llm.workers import map_batches, prepare_workers

AVERAGE_CHUNK_BYTES = 128
LONGEST_SHARED_CHUNK_BYTES = 512

_HASH_WINDOW = 16
_GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint16)


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    max_shared_chunks: int = 50_000,
    with_decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and packed ``ids`` for every row of ``docs_df`` (``doc_id``, ``text``).

    The token ids exactly match those of the ``tokenizers`` library with ``add_special_tokens=False``.
    ``max_shared_chunks`` bounds the broadcast table and has no effect on the result. ``with_decoded`` adds the
    round-tripped text as ``decoded``, without a second Python worker per task. A null or empty text has no
    tokens. Duplicate rows and null document ids are preserved, and other columns are ignored.
    """
    tokenizer = _load_byte_level_tokenizer(docs_df.sparkSession, tokenizer_path)
    texts_df = docs_df.select(col("doc_id").cast("long"), sanitize_text())
    shared_chunks = docs_df.sparkSession.sparkContext.broadcast(
        build_shared_chunks(texts_df, tokenizer, max_shared_chunks).toArrow()
    )

    def encode_batch(doc_ids: pa.Array, batch: pa.Array) -> Iterator:
        ids = encode_by_chunks(batch, tokenizer.encoder(), shared_chunks.value)
        yield from (doc_ids, np.diff(flatten_bytes(ids)[1]) // ID_DTYPE.itemsize, ids)
        if with_decoded:
            yield decode(ids, tokenizer.encoder())

    return map_batches(
        texts_df,
        encode_batch,
        "doc_id long, n_tokens long, ids binary" + ", decoded string" * with_decoded,
    )


def decode_ids(spark: SparkSession, ids: Column | str, tokenizer_path: str) -> Column:
    """Apply ``decode`` to a column of stored or generated token ids."""
    tokenizer = _load_byte_level_tokenizer(prepare_workers(spark), tokenizer_path)

    @arrow_udf("string")
    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        return decode(packed_ids, tokenizer.encoder())

    return decode_batch(ids)


def decode(ids: pa.Array, encoder: WordEncoder) -> pa.Array:
    """Decode packed ``ids``, keeping special tokens. Invalid UTF-8 becomes U+FFFD; nulls become empty strings."""
    data, offsets = flatten_bytes(ids.fill_null(b""))
    text_bytes = joined(
        encoder.spellings.take(data.view(ID_DTYPE)), offsets // ID_DTYPE.itemsize
    )
    return pa.array(
        [text.decode(errors="replace") for text in text_bytes.to_pylist()], pa.string()
    )


def build_shared_chunks(
    texts_df: DataFrame, tokenizer: SharedTokenizer, max_chunks: int
) -> DataFrame:
    """Return ``chunk`` and ``ids`` for the most frequent chunks that occur at least twice in ``texts_df``.

    The first scan counts only hashes. A second scan fetches the bytes of the top ``max_chunks`` chunks.
    """

    def count_chunk_hashes(batch: pa.Array):
        chunks, counts = _count_shareable_chunks(batch)
        return hash_strings(chunks).view(np.int64), counts

    counts_df = (
        map_batches(texts_df.select("text"), count_chunk_hashes, "hash long, n long")
        .groupBy("hash")
        .agg(F.sum("n").alias("n"))
    )
    top_hashes = (
        counts_df.where("n > 1")
        .orderBy(desc("n"), "hash")
        .limit(max_chunks)
        .toArrow()["hash"]
        .to_numpy()
    )

    def select_top_chunks(batch: pa.Array):
        chunks, _ = _count_shareable_chunks(batch)
        return [chunks.filter(np.isin(hash_strings(chunks).view(np.int64), top_hashes))]

    unique_chunks_df = map_batches(
        texts_df.select("text"), select_top_chunks, "chunk binary"
    ).distinct()
    schema = "chunk binary, ids binary"
    return map_batches(
        unique_chunks_df,
        lambda chunks: (chunks, tokenizer.encoder().encode(chunks)),
        schema,
    )


def find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of content-defined chunks.

    Splits between texts, and between characters where the Gear hash of the previous 16 bytes is below a threshold.
    """
    # The Gear recurrence is hash = 2 * hash + value(byte). Doubling the window four times vectorizes it.
    rolling_hash = _GEAR_TABLE[data]
    for width in (1, 2, 4, 8):
        rolling_hash[width:] += rolling_hash[:-width] << width
    cut_points = np.flatnonzero(rolling_hash[:-1] < 2**16 // AVERAGE_CHUNK_BYTES) + 1
    cut_points = cut_points[data[cut_points] & 0xC0 != 0x80]
    return distinct(
        np.append(
            cut_points[np.diff(cut_points, prepend=0) >= _HASH_WINDOW], text_offsets
        )
    )


def encode_by_chunks(
    texts: pa.Array, encoder: WordEncoder, shared_chunks: pa.Table
) -> pa.Array:
    """Encode each text to packed ids by concatenating the ids of its chunks and repairing the boundaries."""
    data, text_offsets = flatten_bytes(texts)
    chunk_offsets = find_chunk_offsets(data, text_offsets)
    chunks = unflatten_bytes(data, chunk_offsets).dictionary_encode()

    shared_indices = pc.index_in(
        chunks.dictionary, shared_chunks["chunk"].cast(pa.large_binary())
    )
    cached_ids = (
        shared_chunks["ids"]
        .take(shared_indices)
        .combine_chunks()
        .cast(pa.large_binary())
    )
    ids = pc.replace_with_mask(
        cached_ids,
        shared_indices.is_null(),
        encoder.encode(chunks.dictionary.filter(shared_indices.is_null())),
    )
    concatenated_ids, _ = flatten_bytes(ids.take(chunks.indices))

    word_offsets = encoder.word_edges(data, text_offsets)
    token_offsets = lengths_to_offsets(
        np.diff(flatten_bytes(encoder.spellings)[1])[concatenated_ids.view(ID_DTYPE)]
    )
    ids_by_word = unflatten_bytes(
        concatenated_ids,
        ID_DTYPE.itemsize * np.searchsorted(token_offsets, word_offsets),
    )
    boundary_word_indices = distinct(
        np.searchsorted(word_offsets, chunk_offsets[:-1], "right") - 1
    )
    repaired_ids = _repair_chunk_boundaries(
        unflatten_bytes(data, word_offsets), ids_by_word, boundary_word_indices, encoder
    )
    return joined(repaired_ids, np.searchsorted(word_offsets, text_offsets))


def _count_shareable_chunks(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    data, text_offsets = flatten_bytes(texts)
    offsets = find_chunk_offsets(data, text_offsets)
    return (
        unflatten_bytes(data, offsets)
        .filter(np.diff(offsets) <= LONGEST_SHARED_CHUNK_BYTES)
        .value_counts()
        .flatten()
    )


def _repair_chunk_boundaries(
    words: pa.Array, ids: pa.Array, pending_indices: np.ndarray, encoder: WordEncoder
) -> pa.Array:
    """Re-encode the words at ``pending_indices``, expanding to neighbors until the new ids match the existing ones.

    No token spans two words, so a matching word entirely inside a chunk confirms that the rest of it is correct.
    """
    checked = np.zeros(len(words), bool)
    id_arrays = [ids]
    take_indices = np.arange(len(words))
    while len(pending_indices):
        checked[pending_indices] = True
        new_ids = encoder.encode(words.take(pending_indices))
        take_indices[pending_indices] = sum(map(len, id_arrays)) + np.arange(
            len(pending_indices)
        )
        id_arrays.append(new_ids)
        mismatched = pending_indices[
            pc.not_equal(new_ids, ids.take(pending_indices)).to_numpy(
                zero_copy_only=False
            )
        ]
        neighbors = distinct(
            np.clip(np.append(mismatched - 1, mismatched + 1), 0, len(words) - 1)
        )
        pending_indices = neighbors[~checked[neighbors]]
    return pa.concat_arrays(id_arrays).take(take_indices)


def _load_byte_level_tokenizer(spark: SparkSession, path: str) -> SharedTokenizer:
    tokenizer = SharedTokenizer(spark, path)
    if not tokenizer.encoder().is_byte_level:
        raise ValueError(
            f"{path} is not a byte-level tokenizer that splits words and leaves the text unchanged"
        )
    return tokenizer
