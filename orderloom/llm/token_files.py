"""Read and write a corpus as a single token ID stream, using the compressed format defined in ``planes``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from orderloom.llm import files
from orderloom.llm.arrays import flatten_bytes
from orderloom.llm.columns import sanitize_text
from orderloom.llm.planes import PLANES_PER_BLOCK, PlaneReader, PlaneWriter
from orderloom.llm.tokenizer import ID_DTYPE, SharedTokenizer
from orderloom.llm.workers import Batches, map_partitions, map_records
from orderloom.sources.location import Location


def write_token_files(
    docs: DataFrame,
    folder: Location,
    tokenizer_path: str,
    eos_id: int,
    planes: str = "byte",
    block_ids: int = 1 << 16,
    file_ids: int = 1 << 28,
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``), append ``eos_id`` to each, and write them in ``doc_id`` order.

    ``planes`` is "byte" or "bit". Files roll over once they reach ``file_ids`` tokens, and documents never
    span files. A null or empty text produces only ``eos_id``. Rows with a duplicate ``doc_id`` are all
    written, ordered by text hash. Rows with a null ``doc_id`` cannot be ordered and are dropped.
    """
    if planes not in PLANES_PER_BLOCK or block_ids < 1:
        raise ValueError(
            "planes must be 'byte' or 'bit', and a block must hold at least one id"
        )
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    folder_uri = files.prepare_output_folder(folder)

    def write_partition(batches: Batches) -> Batches:
        for file_index, first_batch in enumerate(batches):
            file_name = (
                f"ids-{TaskContext.get().partitionId():07d}-{file_index:05d}.planes"
            )
            temp_file, stream = files.create_temp_file(folder_uri)
            with stream:
                writer = PlaneWriter(stream, block_ids, planes)
                for batch in chain([first_batch], batches):
                    data, offsets = flatten_bytes(
                        tokenizer.encoder().encode(batch["text"])
                    )
                    offsets //= ID_DTYPE.itemsize
                    ids_with_eos = np.insert(data.view(ID_DTYPE), offsets[1:], eos_id)
                    writer.append(
                        batch["doc_id"].to_numpy(), np.diff(offsets) + 1, ids_with_eos
                    )
                    if writer.n_ids >= file_ids:
                        break
                writer.finish()
            yield pa.record_batch(
                {"file": [file_name], "draft": [temp_file], "n_ids": [writer.n_ids]}
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text()).where(
        "doc_id IS NOT NULL"
    )
    sorted_df = texts.orderBy("doc_id", xxhash64("text"))
    files.commit_output_folder(
        folder,
        map_partitions(
            sorted_df, write_partition, "file string, draft string, n_ids long"
        ),
    )


def read_token_files(folder: Location) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and packed ``ids``."""
    folder_uri = folder.qualified()

    def read_partition(entries: Iterator[dict]) -> Iterator[tuple]:
        for entry in entries:
            with files.open_file(folder_uri, entry["file"]) as file:
                for doc_id, start, ids in PlaneReader(file).documents():
                    yield doc_id, entry["start"] + start, len(
                        ids
                    ) // ID_DTYPE.itemsize, ids

    # File names sort in stream order. The unpartitioned window only holds one row per file.
    running_total = F.sum("n_ids").over(Window.orderBy("file"))
    file_offsets = files.manifest(folder).select(
        "file", (running_total - col("n_ids")).alias("start")
    )
    return map_records(
        files.repartition_files(file_offsets),
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )
