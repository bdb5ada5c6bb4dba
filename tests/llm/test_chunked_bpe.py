"""Test chunked BPE encoding against full-text encoding with the ``tokenizers`` library."""

import hashlib
import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import chunked_bpe, queries
from orderloom.llm.arrays import unflatten_bytes, flatten_bytes
from orderloom.llm.settings import BYTE_TOKENIZER, WORD_TOKENIZER
from orderloom.llm.tokenizer import SharedTokenizer, WordEncoder, get_tokenizer_path
from orderloom.llm.word_cache import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    read_sorted_rows,
    with_conflicting_columns,
)
from tests.support import get_final_plan, table

FRAGMENTS = [
    *" \n\t\r\x0b\x1c \u0085 　'sStd.,!×İß1é́Σ語😀",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
    "ing",
]
tricky_text = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), min_size=40
).map("".join)
tricky_texts = st.lists(tricky_text, min_size=1)
EMPTY_CHUNK_TABLE = pa.table(
    {"chunk": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
)


@cache
def library(name: str = BYTE_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name: str = BYTE_TOKENIZER) -> WordEncoder:
    return WordEncoder(Path(get_tokenizer_path(name)).read_bytes())


def packed(text: str | None, tokenizer: Tokenizer | None = None) -> bytes:
    return np.array(
        (tokenizer or library()).encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def split_into_chunks(text: str) -> pa.Array:
    data, offsets = flatten_bytes(pa.array([text]))
    return unflatten_bytes(data, chunked_bpe.find_chunk_offsets(data, offsets))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, derandomize=True, database=None)
@given(texts=tricky_texts)
def test_per_word_encoding_matches_reference(name, texts):
    assert encoder(name).encode(pa.array(texts)).to_pylist() == [
        packed(text, library(name)) for text in texts
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(texts=tricky_texts)
def test_chunked_encoding_matches_reference(texts):
    assert chunked_bpe.encode_by_chunks(
        pa.array(texts), encoder(), EMPTY_CHUNK_TABLE
    ).to_pylist() == list(map(packed, texts))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_latin_character_encoding_matches_reference(name):
    texts = [
        f"{char} a{char}b. {char}, A{char}.'s {char}{char}"
        for char in map(chr, range(0x370))
    ]
    assert encoder(name).encode(pa.array(texts)).to_pylist() == [
        packed(text, library(name)) for text in texts
    ]


def test_word_cache_handles_collisions_and_capacity_overflow():
    rng = np.random.default_rng(1)
    word_cache = WordCache(capacity=40)
    cache_misses = []

    def fake_encode(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array([word * 2 for word in words.to_pylist()], pa.large_binary())

    for _ in range(200):
        words = [
            b"%d" % number * (1 + number % 9)
            for number in rng.choice(50, 10, replace=False).tolist()
        ]
        assert word_cache.get(
            pa.array(words, pa.large_binary()), fake_encode
        ).to_pylist() == [word * 2 for word in words]
    assert 50 < len(cache_misses) < 1500


def test_cross_word_normalizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    tokenizer_config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    expected = packed("a b a b", Tokenizer.from_str(json.dumps(tokenizer_config)))
    assert WordEncoder(json.dumps(tokenizer_config).encode()).encode(
        pa.array(["a b a b"])
    ).to_pylist() == [expected]


def test_chunks_are_content_defined_and_require_boundary_repair():
    passage = generate_text(1, 1000)
    chunks = split_into_chunks(passage)
    shifted_chunks = split_into_chunks("Something else. " + passage)
    assert len(chunks) > 20
    assert chunks.to_pylist()[2:] == shifted_chunks.to_pylist()[2 - len(chunks) :]
    assert b"".join(encoder().encode(chunks).to_pylist()) != packed(passage)


def test_only_repeated_chunks_are_shared(spark):
    passage = generate_text(1, 300)
    docs_df = documents(
        spark, [f"{generate_text(seed, 100)} {passage}" for seed in range(2, 6)]
    ).repartition(4)
    tokenizer = SharedTokenizer(spark, get_tokenizer_path(BYTE_TOKENIZER))
    shared_chunks = (
        chunked_bpe.build_shared_chunks(docs_df, tokenizer, 1000)
        .toArrow()["chunk"]
        .to_pylist()
    )
    assert len(shared_chunks) == len(set(shared_chunks))
    assert set(split_into_chunks(passage).to_pylist()[2:]) <= set(shared_chunks)
    assert all(chunk.strip() in passage.encode() for chunk in shared_chunks)


@pytest.mark.parametrize("max_shared_chunks", [0, 1000])
def test_edge_case_long_and_duplicate_texts_round_trip(spark, max_shared_chunks):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    docs_df = with_conflicting_columns(
        documents(spark, texts), "ids", "n_tokens", "chunk"
    )
    encoded_df = chunked_bpe.encode_documents(
        docs_df.union(docs_df), tokenizer_path, max_shared_chunks
    )
    actual = records(
        encoded_df.withColumn(
            "text", chunked_bpe.decode_ids(spark, "ids", tokenizer_path)
        )
    )
    expected = [(packed(text), text or "") for text in texts]
    assert [(row["ids"], row["text"]) for row in actual[::2]] == expected
    assert actual[::2] == actual[1::2]
    assert all(row["n_tokens"] * 4 == len(row["ids"]) for row in actual)


def test_decoding_arbitrary_token_ids_matches_reference(spark):
    rng = np.random.default_rng(1)
    sequences = [
        rng.integers(0, rng.choice([256, 50257]), 30).astype("<u4") for _ in range(300)
    ]
    ids_df = table(
        spark,
        "doc_id long, ids binary",
        [(-1, None), *enumerate(ids.tobytes() for ids in sequences)],
    )
    actual = records(
        ids_df.withColumn(
            "text",
            chunked_bpe.decode_ids(spark, "ids", get_tokenizer_path(BYTE_TOKENIZER)),
        )
    )
    expected = [
        library().decode(ids.tolist(), skip_special_tokens=False) for ids in sequences
    ]
    assert [row["text"] for row in actual] == ["", *expected]


def test_handles_empty_input_and_null_id_without_shuffle(spark):
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    assert (
        chunked_bpe.encode_documents(documents(spark, []), tokenizer_path).count() == 0
    )
    encoded_df = chunked_bpe.encode_documents(
        table(spark, "doc_id int, text string", [(None, "hello")]), tokenizer_path
    )
    assert records(encoded_df) == [
        {"doc_id": None, "n_tokens": 1, "ids": packed("hello")}
    ]
    assert "Exchange" not in get_final_plan(encoded_df)


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        chunked_bpe.encode_documents(
            documents(spark, ["a"]), get_tokenizer_path(WORD_TOKENIZER)
        )


def test_round_trip_query_matches_reference_on_sample_data(spark, data_dirs):
    actual = records(queries.bpe_round_trip(spark, data_dirs["sample"]))
    for row, doc in zip(
        actual, read_sorted_rows(data_dirs["sample"], "documents"), strict=True
    ):
        assert row["ids_sha256"] == hashlib.sha256(packed(doc["text"])).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(doc["text"].encode()).hexdigest()
