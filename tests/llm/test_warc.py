"""Tests for lossless WARC round trips and compatibility with an independent reader. All pages are synthetic."""

import hashlib
import io
import re
from datetime import datetime, timezone

import pytest
import zstandard

from orderloom.llm import queries, warc
from orderloom.llm.warc_format import read_frames
from tests.llm.support import generate_text, records, with_conflicting_columns
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    collect_sorted_rows,
    table,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def page(seed: int) -> str:
    return f"<html><head><title>{generate_text(0, 60)}</title></head><body><p>{generate_text(seed, 150)}</p></body></html>"


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    spark, folder, as_on_a_cluster
):
    nested_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    htmls = [
        None,
        "",
        "é" * 500,
        "é" * 500,
        "a" * 999,
        "a" * 999,
        nested_record,
        generate_text(1, 300_000),
        "é" * 500,
    ]
    urls = [
        None,
        "",
        "http://example.com/a b\r\nWARC-Type: revisit",
        *["http://example.com/é"] * 6,
    ]
    rows = [
        (page_id, url, html)
        for page_id, (url, html) in enumerate(zip(urls, htmls, strict=True))
    ]
    pages = table(spark, PAGES_SCHEMA, [*rows, rows[2], rows[8], (None, None, "no id")])
    warc.write_archives(with_conflicting_columns(pages, "payload", "refers_to"), folder)

    records_by_id = {
        row["page_id"]: row for row in records(warc.read_archives(folder), "page_id")
    }
    assert records_by_id[0]["url"] == "urn:page:0"
    assert (
        records_by_id[2]["url"] == "http://example.com/a%20b%0D%0AWARC-Type:%20revisit"
    )
    assert (records_by_id[2]["payload"], records_by_id[2]["refers_to_url"]) == (
        b"",
        "http://example.com/é",
    )
    assert records_by_id[6]["payload"] == nested_record.encode()

    def build_expected_row(page_id: int) -> tuple:
        payload = (htmls[page_id] or "").encode()
        type_and_reference = ("revisit", 8) if page_id in (2, 3) else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    assert collect_sorted_rows(warc.audit_payloads(warc.read_archives(folder))) == list(
        map(build_expected_row, sorted([*range(9), 2, 8]))
    )


def test_each_file_starts_with_zstd_dictionary_used_by_its_records(
    spark, folder, tmp_path
):
    pages = table(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://example.com/{n}", page(n)) for n in range(1, 301)],
    ).coalesce(1)
    warc_date = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    warc.write_archives(
        pages,
        folder,
        warc_date,
        dictionary_bytes=4096,
        training_records=50,
        file_bytes=50_000,
    )
    assert len(list(tmp_path.glob("*.warc.zst"))) > 1

    size_with_dict = size_without_dict = 0
    for row in records(warc.read_archives(folder), "page_id"):
        content = (tmp_path / row["file"]).read_bytes()
        assert content[:4] == bytes.fromhex("5d2a4d18")
        dictionary = zstandard.ZstdCompressionDict(
            content[8 : 8 + int.from_bytes(content[4:8], "little")]
        )
        assert (
            zstandard.get_frame_parameters(content[row["offset"] :]).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        record = decompressor.decompress(content[row["offset"] :])
        header, block = record.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert b"WARC-Date: 2024-05-06T07:08:09Z" in header
        assert len(block) == int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4
        assert block.endswith(page(row["page_id"]).encode() + b"\r\n\r\n")
        size_with_dict += len(content) - row["offset"] - len(decompressor.unused_data)
        size_without_dict += len(zstandard.compress(record))
    assert size_with_dict < 0.75 * size_without_dict

    with pytest.raises(ValueError, match="ends inside"):
        list(read_frames(io.BytesIO(content[:-3])))


def test_orphaned_revisit_has_null_length_and_digest(spark, folder):
    warc.write_archives(
        table(spark, PAGES_SCHEMA, [(1, None, page(1)), (2, None, page(1))]), folder
    )
    revisit_df = warc.read_archives(folder).where("page_id = 1")
    assert collect_sorted_rows(warc.audit_payloads(revisit_df)) == [
        (1, None, None, "revisit", 2)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_too_few_pages_to_train_dictionary(spark, folder, rows):
    warc.write_archives(table(spark, PAGES_SCHEMA, rows), folder)
    assert warc.audit_payloads(warc.read_archives(folder)).count() == len(rows)


def test_query_matches_reference_sql(spark, data_dirs):
    assert_tables_equal(
        queries.archived_pages(spark, data_dirs["sample"]),
        run_reference_sql(data_dirs["sample"], "archived_pages"),
    )
