"""Tokenize text with a ``tokenizers`` file, caching results so that each distinct word is encoded only once.

Token IDs are *packed* into one binary value of little-endian unsigned 32-bit integers per text, which
``numpy.frombuffer(ids, "<u4")`` reads without a copy.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderloom.llm.arrays import unflatten_bytes, flatten_bytes, joined
from orderloom.llm.word_cache import WordCache

ID_DTYPE = np.dtype("<u4")

# Tokenizer pipeline steps that never operate across a word boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
_WORD_SPLITTERS = (
    _BYTE_LEVEL | {"use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
)

# Latin letters with an optional leading space, which none of the pre-tokenizers above split further.
# İ is excluded because its lowercase form contains a combining dot, which is not a letter.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-įı-ž]+$"
_WORDS_PER_TEXT = 500

# Byte-level tokenizers map printable bytes to the same code point, and all other bytes to U+0100 and up.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_CODEPOINT_TO_BYTE = dict(enumerate(_UNPRINTABLE_BYTES, 0x100))
_BYTE_TO_CODEPOINT = {byte: byte for byte in range(0x100)} | {
    byte: codepoint for codepoint, byte in _CODEPOINT_TO_BYTE.items()
}


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


class SharedTokenizer:
    """A tokenizer definition that is read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._definition = spark.sparkContext.broadcast(Path(path).read_bytes())

    def encoder(self) -> WordEncoder:
        return _get_encoder(self._definition.value)


class WordEncoder:
    """Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    If the tokenizer is not known to encode words independently, each text is treated as a single word.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = WordCache()

        config = json.loads(definition)
        normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
        pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
        self._splits_words = (
            all(_matches_any(step, _LOCAL_NORMALIZERS) for step in normalizers)
            and any(_matches_any(step, _WORD_SPLITTERS) for step in pre_tokenizers[:1])
            and all(
                _matches_any(step, [_BYTE_LEVEL | {"use_regex": False}])
                for step in pre_tokenizers[1:]
            )
            and all(map(_is_word_local_token, config["added_tokens"]))
        )
        self._keeps_spaces, self._maps_bytes = (
            any(_matches_any(step, [_BYTE_LEVEL]) for step in steps)
            for steps in (pre_tokenizers[:1], pre_tokenizers)
        )
        self.is_byte_level = (
            self._splits_words and self._keeps_spaces and not normalizers
        )

    def word_edges(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets that no token can span: text boundaries, a space or newline after a visible
        character, and a period or comma after an ASCII letter.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_words:
            is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
                data[:-1] > ord(" ")
            )
            # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
            is_boundary[2:-1] &= data[:-2] != 0xC2
            is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
            is_boundary[1:-1] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
                (data[:-1] | 0x20) - ord("a") < 26
            )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs of each text."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = self.word_edges(data, text_offsets)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids = self._known.get(words.dictionary, self._ask_library)
        return joined(
            ids.take(words.indices), np.searchsorted(word_offsets, text_offsets)
        )

    @cached_property
    def spellings(self) -> pa.Array:
        """The raw bytes of each token in a byte-level vocabulary, indexed by token ID."""
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = (
                token.encode()
                if token_id in added_tokens
                else token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            )
        return pa.array(token_bytes, pa.large_binary())

    def _ask_library(self, words: pa.Array) -> pa.Array:
        """Encode cache misses. Plain words use the model directly, at a third of the cost of the full pipeline."""
        words = words.cast(pa.large_string())
        is_plain = (
            pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(zero_copy_only=False)
            & self._splits_words
        )
        texts = words.to_numpy(zero_copy_only=False)
        model = self._tokenizer.model
        plain_ids = _pack_ids(
            [token.id for token in model.tokenize(pre_token)]
            for pre_token in self._pieces(texts[is_plain])
        )
        other_ids = _pack_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts[~is_plain]
        )
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def _pieces(self, plain_words: np.ndarray) -> Iterator[str]:
        """Normalize and pre-tokenize the words, processing each batch as a single concatenated string."""
        for start in range(0, len(plain_words), _WORDS_PER_TEXT):
            text = "|".join(plain_words[start : start + _WORDS_PER_TEXT])
            if self._tokenizer.normalizer is not None:
                text = self._tokenizer.normalizer.normalize_str(text)
            if not self._keeps_spaces:
                text = text.replace(" ", "")
            if self._maps_bytes:
                text = text.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            yield from text.split("|")


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> WordEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition)


def _get_pipeline_steps(config: dict | None, sequence_key: str) -> list[dict]:
    return config.get(sequence_key, [config]) if config else []


def _matches_any(step: dict, specs) -> bool:
    return any(
        all(step.get(key) == value for key, value in spec.items()) for spec in specs
    )


def _is_word_local_token(added_token: dict) -> bool:
    """Return whether the token can neither cross a word boundary nor occur inside a plain word."""
    is_context_sensitive = any(
        map(added_token.get, ("lstrip", "rstrip", "single_word"))
    )
    return not (
        is_context_sensitive
        or added_token["content"].isalpha()
        or re.search(r"[\s.,]", added_token["content"])
    )


def _pack_ids(sequences: Iterable[list[int]]) -> pa.Array:
    ids, offsets = [], [0]
    for sequence in sequences:
        ids += sequence
        offsets.append(len(ids))
    return unflatten_bytes(
        np.array(ids, ID_DTYPE), ID_DTYPE.itemsize * np.array(offsets)
    )
