"""File format for token ids: fixed-size blocks transposed into separately compressed byte or bit planes.

The high bytes of ids have much lower entropy than the low ones, and the highest are all zero. Storing each
byte (or bit) position of a block in its own plane lets Zstandard compress each according to its entropy.

    planes       one Zstandard frame per plane for each block, least significant byte or bit first
    chunk index  the start offset of each frame, then the end offset of the last frame
    documents    the doc_id of each document, then each document's start position, then the total id count
    footer       ids per block, planes per block, number of blocks, number of documents, "IDPLANE1"

All numbers after the planes are little-endian 64-bit integers. Only the last block can be partial.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from orderloom.llm.arrays import lengths_to_offsets
from orderloom.llm.tokenizer import ID_DTYPE

PLANES_PER_BLOCK = {"byte": 4, "bit": 32}

_MAGIC = b"IDPLANE1"
_FOOTER = struct.Struct("<4q8s")
_NUMBER = np.dtype("<i8")


class PlaneWriter:
    """Appends documents to a single file, buffering less than one block of ids between calls."""

    def __init__(self, stream: BinaryIO, block_ids: int, plane_type: str):
        self._stream = stream
        self._block_ids = block_ids
        self._n_planes = PLANES_PER_BLOCK[plane_type]
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._waiting = np.empty(0, ID_DTYPE)
        self._frame_sizes = []
        self._doc_ids = []
        self._lengths = []
        self.n_ids = 0

    def append(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        self._doc_ids.extend(doc_ids.tolist())
        self._lengths.extend(lengths.tolist())
        self.n_ids += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        for section in (
            lengths_to_offsets(self._frame_sizes),
            self._doc_ids,
            lengths_to_offsets(self._lengths),
        ):
            self._stream.write(np.asarray(section, _NUMBER).tobytes())
        n_blocks = len(self._frame_sizes) // self._n_planes
        self._stream.write(
            _FOOTER.pack(
                self._block_ids, self._n_planes, n_blocks, len(self._doc_ids), _MAGIC
            )
        )

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        planes = np.ascontiguousarray(
            block.view(np.uint8).reshape(-1, ID_DTYPE.itemsize).T
        )
        if self._n_planes > ID_DTYPE.itemsize:
            planes = [
                np.packbits(plane & (1 << bit), bitorder="little")
                for plane in planes
                for bit in range(8)
            ]
        for plane in planes:
            self._frame_sizes.append(
                self._stream.write(self._compressor.compress(plane))
            )


class PlaneReader:
    """Provides random access to the ids in a file, reading only the blocks that overlap the requested range."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER.size
        self._block_ids, self._n_planes, n_blocks, n_docs, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset)
        )
        if magic != _MAGIC:
            raise ValueError("not a complete file of token ids")
        section_offsets = lengths_to_offsets(
            [n_blocks * self._n_planes + 1, n_docs, n_docs + 1]
        )
        index_size = int(section_offsets[-1]) * _NUMBER.itemsize
        index = np.frombuffer(
            file.read_at(index_size, footer_offset - index_size), _NUMBER
        )
        self._frame_edges, self._doc_ids, self._doc_edges = (
            section.tolist() for section in np.split(index, section_offsets[1:-1])
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._open_number, self._open_block = None, None

    def documents(self) -> Iterator[tuple[int, int, bytes]]:
        """Yield the doc_id, start position and packed ids of each document."""
        for doc_id, (start, end) in zip(
            self._doc_ids, pairwise(self._doc_edges), strict=True
        ):
            yield doc_id, start, self.read(start, end)

    def read(self, start: int, end: int) -> bytes:
        """Return the packed ids from position ``start`` (inclusive) to ``end`` (exclusive)."""
        if not 0 <= start <= end <= self._doc_edges[-1]:
            raise IndexError(f"the file has no ids {start} to {end}")
        parts = []
        while start < end:
            block_index, offset = divmod(start, self._block_ids)
            if block_index != self._open_number:
                self._open_number, self._open_block = block_index, self._read_block(
                    block_index
                )
            parts.append(self._open_block[offset : offset + end - start])
            start += len(parts[-1])
        return b"".join(parts)

    def _read_block(self, block_index: int) -> np.ndarray:
        offsets = self._frame_edges[
            block_index * self._n_planes : (block_index + 1) * self._n_planes + 1
        ]
        frames = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        block = np.zeros(
            min(self._block_ids, self._doc_edges[-1] - block_index * self._block_ids),
            ID_DTYPE,
        )
        bits_per_plane = 8 * ID_DTYPE.itemsize // self._n_planes
        for plane_index, (start, end) in enumerate(pairwise(offsets)):
            plane = np.frombuffer(
                self._decompressor.decompress(
                    frames[start - offsets[0] : end - offsets[0]]
                ),
                np.uint8,
            )
            values = (
                np.unpackbits(plane, count=len(block), bitorder="little")
                if bits_per_plane == 1
                else plane
            )
            block |= values.astype(ID_DTYPE) << (plane_index * bits_per_plane)
        return block
