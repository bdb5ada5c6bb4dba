"""Lossless round-trip tests for token ID files, covering the file format and whole corpora."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from orderloom.llm import queries
from orderloom.llm.planes import PlaneReader, PlaneWriter
from orderloom.llm.settings import WORD_TOKENIZER
from orderloom.llm.token_files import read_token_files, write_token_files
from orderloom.llm.tokenizer import get_tokenizer_path
from orderloom.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    read_sorted_rows,
    with_conflicting_columns,
)
from tests.support import table


def encode_with_eos(texts) -> list[bytes]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4").tobytes() for encoding in encodings]


def build_token_file(ids: np.ndarray, planes: str, block_ids: int) -> bytes:
    stream = io.BytesIO()
    writer = PlaneWriter(stream, block_ids, planes)
    for doc_id, chunk in enumerate(np.array_split(ids, 3)):
        writer.append(np.array([doc_id]), np.array([len(chunk)]), chunk)
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("planes", ["byte", "bit"])
@pytest.mark.parametrize("n_ids", [0, 1, 99, 100, 1003])
def test_range_reads_return_written_ids(planes, n_ids):
    rng = np.random.default_rng(n_ids)
    ids = rng.integers(0, 2**32, n_ids).astype("<u4")
    reader = PlaneReader(pa.BufferReader(build_token_file(ids, planes, block_ids=50)))
    assert b"".join(chunk for _, _, chunk in reader.documents()) == ids.tobytes()
    for start, end in np.sort(rng.integers(0, n_ids + 1, (20, 2))).tolist():
        assert reader.read(start, end) == ids[start:end].tobytes()
    with pytest.raises(IndexError):
        reader.read(0, n_ids + 1)


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_plane_encoding_compresses_better_than_plain_zstd(planes):
    ids = np.random.default_rng(1).integers(0, 5000, 100_000).astype("<u4")
    assert len(build_token_file(ids, planes, 1 << 16)) < 0.9 * len(
        zstandard.compress(ids.tobytes(), 1)
    )


def test_corruption_is_detected_and_other_blocks_stay_readable():
    ids = np.random.default_rng(1).integers(0, 50_000, 1000).astype("<u4")
    content = bytearray(build_token_file(ids, "byte", 100))
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(content[:-5]))
    content[30] ^= 1  # Flip a bit to simulate corruption in the first plane.
    reader = PlaneReader(pa.BufferReader(content))
    assert reader.read(100, 1000) == ids[100:].tobytes()
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_edge_case_and_long_texts_round_trip_across_multiple_files(
    spark, folder, tmp_path, as_on_a_cluster, planes
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        *(generate_text(seed, 80) for seed in range(60)),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "start", "file", "ids"
    ).repartition(5)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        write_token_files(
            docs,
            folder,
            get_tokenizer_path(WORD_TOKENIZER),
            1,
            planes,
            block_ids=300,
            file_ids=500,
        )
    rows = records(read_token_files(folder))
    expected = encode_with_eos(texts)
    assert [row["ids"] for row in rows] == expected
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(len(ids) // 4 for ids in expected[:-1]),
    ]
    assert len(list(tmp_path.glob("*.planes"))) > 8


def test_keeps_duplicate_doc_ids_and_drops_null_doc_ids(spark, folder):
    docs = table(
        spark, "doc_id int, text string", [(5, "a"), (None, "b"), (-3, None), (5, "a")]
    )
    write_token_files(docs, folder, get_tokenizer_path(WORD_TOKENIZER), 1)
    rows = records(read_token_files(folder), "start")
    assert [(row["doc_id"], row["start"], row["n_tokens"]) for row in rows] == [
        (-3, 0, 1),
        (5, 1, 2),
        (5, 3, 2),
    ]


def test_handles_empty_input_stale_files_and_completed_output(spark, folder, tmp_path):
    (tmp_path / "ids-0000003-00000.planes").write_bytes(
        b"made-up leftover of a stopped run"
    )
    write_token_files(
        documents(spark, []), folder, get_tokenizer_path(WORD_TOKENIZER), 1
    )
    assert read_token_files(folder).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, ["a"]), folder, get_tokenizer_path(WORD_TOKENIZER), 1
        )


def test_query_matches_reference_tokenizer(spark, data_dirs):
    rows = records(queries.stored_token_ids(spark, data_dirs["sample"]))
    expected = encode_with_eos(
        doc["text"] for doc in read_sorted_rows(data_dirs["sample"], "documents")
    )
    assert [row["ids_crc32"] for row in rows] == list(map(zlib.crc32, expected))
    assert [row["start"] + row["n_tokens"] for row in rows] == list(
        accumulate(len(ids) // 4 for ids in expected)
    )
