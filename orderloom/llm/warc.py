"""Read and write web pages as dictionary-compressed WARC archives with payload deduplication.

Each record is a separate Zstandard frame to allow random access. Separate frames cannot exploit redundancy
across records, so a dictionary is trained on the records and embedded in each file to compensate.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    sequence,
    sha1,
    struct,
    substring,
    xxhash64,
)

from orderloom.llm import files
from orderloom.llm.columns import sanitize_text
from orderloom.llm.warc_format import (
    Capture,
    build_dictionary,
    build_dictionary_frame,
    format_record,
    parse_record,
    read_frames,
)
from orderloom.llm.workers import map_records
from orderloom.operators.joins import lookup_join
from orderloom.sinks.scratch import materialize, temporary_table
from orderloom.sources.location import Location

# Payloads are split into chunks of at most this size to bound the dictionary's training data.
_TRAINING_SAMPLE_BYTES = 32 << 10


def write_archives(
    pages: DataFrame,
    folder: Location,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    dictionary_bytes: int = 110 << 10,
    training_records: int = 2000,
    file_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``), timestamped now by default.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID gets a response
    record and the rest get revisit records. A null ``html`` becomes an empty payload, and a missing ``url``
    becomes ``urn:page:<id>``. Duplicate rows produce duplicate records; rows with a null ID are dropped.
    Empty input produces no archives. Files roll over once they reach ``file_bytes``. The dictionary is
    trained on a hash-based sample of ``training_records`` records and only affects file size.
    """
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    folder_uri = files.prepare_output_folder(folder)
    payload = sanitize_text("html").cast("binary")
    captures = pages.where("page_id IS NOT NULL").select(
        col("page_id").cast("long"),
        sanitize_text("url"),
        payload.alias("payload"),
        length(payload).alias("payload_bytes"),
        sha1(payload).alias("payload_digest"),
        # SHA-1 collisions can be crafted, so deduplication also compares a second hash.
        xxhash64(payload).alias("payload_hash"),
    )
    dictionary = _train_dictionary(
        captures, warc_date, training_records, dictionary_bytes
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        for file_index, first_row in enumerate(rows):
            file_name = (
                f"pages-{TaskContext.get().partitionId():07d}-{file_index:05d}.warc.zst"
            )
            n_records = 0
            temp_file, stream = files.create_temp_file(folder_uri)
            with stream:
                bytes_written = stream.write(build_dictionary_frame(dictionary))
                for row in chain([first_row], rows):
                    bytes_written += stream.write(
                        compressor.compress(format_record(Capture(**row), warc_date))
                    )
                    n_records += 1
                    if bytes_written >= file_bytes:
                        break
            yield file_name, temp_file, n_records, bytes_written

    # Materialize the revisits so Spark knows their size and, if small, broadcasts them instead of shuffling payloads.
    with temporary_table(
        _find_revisits(captures, min_revisit_bytes), "revisits"
    ) as revisits:
        records = lookup_join(
            captures, revisits, ["page_id", "payload_hash"], "left"
        ).select(*Capture._fields)
        written_files = map_records(
            records,
            write_partition,
            "file string, draft string, n_records long, n_bytes long",
        )
        files.commit_output_folder(folder, written_files)


def read_archives(folder: Location) -> DataFrame:
    """Return one row per record with its ``file``, ``offset``, ``record_type`` and ``Capture`` fields."""
    folder_uri = folder.qualified()

    def read_partition(entries: Iterator[dict]) -> Iterator[tuple]:
        for entry in entries:
            with io.BufferedReader(
                files.open_file(folder_uri, entry["file"]), 1 << 20
            ) as file:
                for offset, record in read_frames(file):
                    record_type, capture = parse_record(record)
                    yield entry["file"], offset, record_type, *capture

    schema = """file string, offset long, record_type string, page_id long, url string, payload binary,
        payload_bytes long, payload_digest string, refers_to long, refers_to_url string"""
    return map_records(
        files.repartition_files(files.manifest(folder)), read_partition, schema
    )


def audit_payloads(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for each record.

    Size and digest are recomputed from the stored payload, or from the referenced response for a revisit.
    Both are null if the payload declared in the record's header is not in the archives.
    """
    recomputed = records.selectExpr(
        "page_id",
        "record_type",
        "refers_to",
        "coalesce(refers_to, page_id) AS holder",
        "payload_digest AS stated_digest",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    recomputed = materialize(recomputed, "records")
    join_keys = ["holder", "stated_digest"]
    audit_cols = ["payload_bytes", "payload_digest"]
    verified = recomputed.where(
        "record_type = 'response' AND payload_digest = stated_digest"
    ).select(*join_keys, *audit_cols)
    audited = lookup_join(
        recomputed.drop(*audit_cols), verified.distinct(), join_keys, "left"
    )
    return audited.select("page_id", *audit_cols, "record_type", "refers_to")


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    dedup_keys = ["payload_digest", "payload_hash"]
    candidates = captures.where(col("payload_bytes") >= min_bytes).select(
        "page_id", "url", *dedup_keys
    )
    responses = candidates.groupBy(*dedup_keys).agg(
        F.max(struct("page_id", "url")).alias("kept"), count("*").alias("n")
    )
    return (
        lookup_join(candidates, responses.where("n > 1"), dedup_keys)
        .where("page_id < kept.page_id")
        .selectExpr(
            "page_id",
            "payload_hash",
            "kept.page_id AS refers_to",
            "kept.url AS refers_to_url",
        )
        .distinct()
    )


def _train_dictionary(
    captures: DataFrame, warc_date: str, n_records: int, dictionary_bytes: int
) -> bytes:
    sampled_ids = (
        captures.select("page_id").orderBy(xxhash64("page_id")).limit(n_records)
    )
    chunk_starts = sequence(
        lit(1), greatest("payload_bytes", lit(1)), lit(_TRAINING_SAMPLE_BYTES)
    )
    sample = (
        captures.join(broadcast(sampled_ids), "page_id", "semi")
        .withColumn("start", explode(chunk_starts))
        .withColumn("payload", substring("payload", "start", _TRAINING_SAMPLE_BYTES))
        .orderBy(xxhash64("page_id", "start", "payload_digest"))
        .limit(n_records)
        .drop("start", "payload_hash")
    )
    records = [
        format_record(Capture(**row), warc_date) for row in sample.toArrow().to_pylist()
    ]
    return build_dictionary(records, dictionary_bytes) if records else b""
