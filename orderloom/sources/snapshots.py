"""Read uploaded snapshots stored as ``<dataset>/<snapshot>/<table>.csv``.

Each ``<table>.csv`` is a CSV file with a header, or a folder of part files that share the same header.
Columns are resolved by name and read as strings, so column order does not matter, IDs keep
their leading zeros, and no extra pass is needed for schema inference.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructType

from orderloom.errors import MissingFile, NoSnapshot
from orderloom.functions.columns import quoted
from orderloom.functions.csv_fields import parse_leading_fields
from orderloom.operators.fence import add_pushdown_barrier
from orderloom.operators.joins import union_all
from orderloom.schema import INPUT_TABLES, TableRules
from orderloom.session import configure_session, run_concurrently
from orderloom.sources.location import Location, decode_folder_name, source_folder
from orderloom.sources.tables import Shop, create_small_dataframe

DATASET_PREFIX = "dataset"
FILE_PATTERN = "{table}.csv"

# A delimiter made of Unicode noncharacters, and a column name that cannot collide with any CSV header.
_NO_SEPARATOR = "\uffff\ufdd0\ufffe"
_SOURCE_COLUMN = "source\nfolder"


def list_snapshots(dataset: Location) -> dict[str, Location]:
    """Return snapshot folders keyed by name, oldest first. Names are timestamps that sort lexicographically."""
    folders = {decode_folder_name(folder.name): folder for folder in dataset.folders()}
    return dict(sorted(folders.items()))


def get_latest_snapshot(dataset: Location) -> Location:
    """Return the latest snapshot folder, even if its upload is incomplete."""
    snapshots = list_snapshots(dataset)
    if not snapshots:
        raise NoSnapshot(f'no snapshot folder in "{dataset}"')
    return snapshots[max(snapshots)]


def read_csv(file: Location, infer_types: bool = False) -> DataFrame:
    """Read a CSV file with a header, skipping blank lines, padding short rows with nulls and truncating long ones.

    With ``infer_types``, Spark's built-in parser reads the file twice to infer the schema.
    This is for exploration only: the job never uses it, and it supports at most 20,480 fields per line.
    """
    if infer_types:
        return configure_session(file.spark).read.csv(
            str(file), header=True, escape='"', inferSchema=True
        )
    return _read_with_header([file], _read_header(file))


def read_snapshot(folder: Location, file_pattern: str = FILE_PATTERN) -> Shop:
    """Read a snapshot's three tables, casting ``order_item_id`` to bigint (null if invalid)."""
    files = [folder / file_pattern.format(table=rules.name) for rules in INPUT_TABLES]
    for file in files:
        if not file.exists():
            raise MissingFile(f'no such file: "{file}"')
    customers, orders, items = map(read_csv, files)
    if "order_item_id" in items.columns:
        items = items.withColumn(
            "order_item_id", expr("try_cast(order_item_id AS bigint)")
        )
    return Shop(customers, orders, items)


def read_all_snapshots(
    dataset: Location, rules: TableRules, file_pattern: str = FILE_PATTERN
) -> DataFrame:
    """Read a table from every snapshot that contains it, returning ``snapshot`` and ``rules.columns`` as strings.

    Files with the same header share one scan, so the query plan grows with the number of distinct headers
    rather than the number of snapshots.
    """
    file_name = file_pattern.format(table=rules.name)
    files = [
        file for folder in dataset.folders() if (file := folder / file_name).exists()
    ]
    files_by_header = defaultdict(list)
    for file, header in zip(
        files, run_concurrently(dataset.spark, _read_header, files), strict=True
    ):
        files_by_header[header].append(file)

    def read_file_group(header: str) -> DataFrame:
        df = _read_with_header(
            files_by_header[header],
            header,
            source_folder(dataset).alias(_SOURCE_COLUMN),
        )
        columns = [
            name if name in df.columns else f"CAST(NULL AS string) AS {name}"
            for name in rules.columns
        ]
        return df.selectExpr(f"{quoted(_SOURCE_COLUMN)} AS snapshot", *columns)

    if not files_by_header:
        return create_small_dataframe(
            dataset.spark,
            [],
            ", ".join(f"{name} string" for name in ("snapshot", *rules.columns)),
        )
    return union_all(map(read_file_group, files_by_header))


def _read_header(file: Location) -> str:
    return file.first_line() or ""


def _read_with_header(
    files: Sequence[Location], header: str, *extra_columns: Column
) -> DataFrame:
    """Read whole lines and then split them, because Spark's CSV parser fails on lines with too many fields.

    The CSV reader still skips blank lines, and validates and drops each part file's header.
    """
    reader = configure_session(files[0].spark).read.options(
        header=True, enforceSchema=False, sep=_NO_SEPARATOR, quote=""
    )
    lines = reader.schema(StructType().add(header, StringType())).csv(
        [str(file) for file in files]
    )
    names = _disambiguate_column_names(next(csv.reader([header])) or [""])
    parsed = lines.select(
        parse_leading_fields(lines[0], len(names)).alias("fields"), *extra_columns
    )
    field_exprs = [
        f"nullif(get(fields, {position}), '') AS {quoted(name)}"
        for position, name in enumerate(names)
    ]
    return add_pushdown_barrier(parsed, "fields").selectExpr(
        *field_exprs, *map(quoted, parsed.columns[1:])
    )


def _disambiguate_column_names(header: Sequence[str]) -> list[str]:
    """Make column names unique, ignoring case. Given 'Price' and 'price', the lowercase name is preserved."""
    names = [f"_c{position}" for position in range(len(header))]
    seen = {""}
    for position, name in sorted(
        enumerate(header), key=lambda entry: entry[1] != entry[1].lower()
    ):
        if name.lower() not in seen:
            seen.add(name.lower())
            names[position] = name
    return names
