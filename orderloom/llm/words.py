"""Split batches of text into words and word shingles. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import lengths_to_offsets, splitmix64, concat_ranges


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the distinct words, each word's vocabulary index, and the per-text offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    edges: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    tokens = pc.ascii_split_whitespace(texts)
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(tokens.value_lengths().to_numpy())
    ]
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), offsets)


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ``size``-word shingle, and the per-text offsets. A shorter text is one shingle."""
    lengths = np.diff(offsets)
    shingle_counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    padded_offsets = lengths_to_offsets(lengths + size)
    padded = np.zeros(padded_offsets[-1] + size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = word_hashes
    hashes = padded[:-size]
    for shift in range(1, size):
        hashes = splitmix64(hashes) + padded[shift : shift - size]
    return hashes[
        concat_ranges(padded_offsets[:-1], shingle_counts)
    ], lengths_to_offsets(shingle_counts)
