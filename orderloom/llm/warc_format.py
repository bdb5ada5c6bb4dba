"""The WARC 1.1 record format and ``.warc.zst`` layout: a dictionary in a skippable frame, then one frame per record."""

from __future__ import annotations

import base64
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

# Defined by the WARC standard and its Zstandard compression convention.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_READ_BYTES = 1 << 14


class Capture(NamedTuple):
    """The page data in a WARC record. ``payload_digest`` is the hex SHA-1 of the full payload."""

    page_id: int
    url: str | None
    payload: bytes
    payload_bytes: int
    payload_digest: str
    refers_to: int | None = None
    refers_to_url: str | None = None


def format_record(page: Capture, warc_date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record with no payload if ``refers_to`` is set."""
    is_revisit = page.refers_to is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.payload_bytes}"
    block = http_header.encode() + _BLANK_LINE + (b"" if is_revisit else page.payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page.page_id, page.payload_digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _format_target_uri(page.page_id, page.url),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page.payload_digest)).decode(),
        "Page-ID": page.page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                page.refers_to, page.payload_digest, warc_date
            ),
            "WARC-Refers-To-Target-URI": _format_target_uri(
                page.refers_to, page.refers_to_url
            ),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": page.refers_to,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> tuple[str, Capture]:
    """Parse a record produced by ``format_record`` into its record type and ``Capture``."""
    warc_header, _, body = record.partition(_BLANK_LINE)
    fields = _fields(warc_header)
    if body[int(fields["Content-Length"]) :] != _BLANK_LINE:
        raise ValueError(
            f"record {fields['WARC-Record-ID']} does not have the length that it states"
        )
    http_header, _, payload = body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)
    return fields["WARC-Type"], Capture(
        int(fields["Page-ID"]),
        fields["WARC-Target-URI"],
        payload,
        int(_fields(http_header)["Content-Length"]),
        base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        int(fields["Refers-To-Page-ID"]) if "Refers-To-Page-ID" in fields else None,
        fields.get("WARC-Refers-To-Target-URI"),
    )


def build_dictionary(records: list[bytes], max_bytes: int) -> bytes:
    """Train a Zstandard dictionary of at most ``max_bytes`` on a non-empty list of records."""
    # Repeat the records if needed, because training fails with too few samples.
    samples = records * -(-16 // len(records))
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=8, split_point=1.0, steps=1
    ).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    return _FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(dictionary)) + dictionary


def read_frames(file: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and content of each record frame, decompressed with the file's embedded dictionary."""
    magic, dictionary_size = _FRAME_HEADER.unpack(file.read(_FRAME_HEADER.size))
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(file.read(dictionary_size))
    )
    buffer = b""
    while buffer := buffer or file.read(_READ_BYTES):
        offset = file.tell() - len(buffer)
        frame_decoder = decompressor.decompressobj()
        chunks = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (buffer := file.read(_READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            chunks.append(frame_decoder.decompress(buffer))
        buffer = frame_decoder.unused_data
        yield offset, b"".join(chunks)


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _make_record_id(page_id: int, digest: str, warc_date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{digest}:{warc_date}').urn}>"


def _format_target_uri(page_id: int, url: str | None) -> str:
    """Percent-encode spaces and control characters for use in a header, or return a URN if the URL is missing."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else f"urn:page:{page_id}"
    )
