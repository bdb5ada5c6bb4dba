"""Test CSV snapshot reading and directory layout. All file contents are synthetic."""

import gzip

import pytest

from orderloom.errors import MissingFile, NoSnapshot
from orderloom.jobs.etl import EtlJob
from orderloom.schema import CUSTOMERS, ORDER_ITEMS
from orderloom.sinks.landing import land_uploads
from orderloom.sources.location import encode_folder_name, decode_folder_name
from orderloom.sources.snapshots import (
    get_latest_snapshot,
    read_all_snapshots,
    read_csv,
    read_snapshot,
)
from orderloom.sources.uploads import Uploads
from tests.support import collect_sorted_rows, table, write_snapshot


@pytest.mark.parametrize(
    "value", ["20240108_061240", "", "_hidden", "..", "a/b=é+%41*"]
)
def test_encoded_folder_name_round_trips_and_is_not_hidden(value):
    name = encode_folder_name(value)
    assert decode_folder_name(name) == value
    assert name[0] not in "_." and "/" not in name


def test_latest_snapshot_is_last_non_hidden_folder_by_name(folder, tmp_path):
    with pytest.raises(NoSnapshot):
        get_latest_snapshot(folder / "dataset")
    for name in ("20240301_000000", "20231231_235959", "_staging"):
        write_snapshot(folder, name)
    (tmp_path / "dataset/notes.txt").touch()
    assert get_latest_snapshot(folder / "dataset").name == "20240301_000000"


def test_missing_file_error_includes_file_name(folder):
    write_snapshot(folder, "1", orders=None)
    with pytest.raises(MissingFile, match="orders.csv"):
        read_snapshot(folder / "dataset/1")


@pytest.mark.parametrize(
    ("name", "encode"), [("a.csv", bytes), ("a.csv.gz", gzip.compress)]
)
def test_read_csv_pads_or_truncates_ragged_rows_and_preserves_strings(
    folder, tmp_path, name, encode
):
    text = '\ufeff"zip",City,city\r\n01409,x,"a, b"\r\n\r\n  \r\n02000\r\n03000,x,"",surplus\r\n'
    (tmp_path / name).write_bytes(encode(text.encode()))
    df = read_csv(folder / name).select("zip", "city")
    assert collect_sorted_rows(df) == [
        ("01409", "a, b"),
        ("02000", None),
        ("03000", None),
    ]


def test_extra_fields_are_dropped_regardless_of_count(spark, folder):
    csv_template = "order_id,order_item_id,price,freight_value\n01,1,10.00,2.50{}\n01,2,10.00,2.50{}\n"
    write_snapshot(folder, "1")
    write_snapshot(
        folder, "2", order_items=csv_template.format(",x" * 50_000, ',"y,z"' * 50_000)
    )
    df = read_all_snapshots(folder / "dataset", ORDER_ITEMS).where("snapshot = '2'")
    assert collect_sorted_rows(df.select("order_item_id", "freight_value")) == [
        ("1", "2.50"),
        ("2", "2.50"),
    ]
    job = EtlJob(spark, str(folder))
    assert [run.output_row_count for run in (job.run(), *job.backfill())] == [2, 2, 2]


def test_read_csv_rejects_part_file_with_mismatched_header(folder, tmp_path):
    (tmp_path / "part-0").write_text("a,b\n1,2\n")
    (tmp_path / "part-1").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(folder).collect()


def test_read_csv_infers_schema_when_requested(folder):
    write_snapshot(folder, "1")
    items = read_csv(folder / "dataset/1/order_items.csv", infer_types=True)
    assert collect_sorted_rows(items) == [(1, 1, 10.0, 2.5), (1, 2, 10.0, 2.5)]


def test_large_upload_is_split_into_part_files_and_round_trips(spark, folder, tmp_path):
    files = [
        (1, "007", "customers", "customer_id,customer_city"),
        (2, "008", "customers", "customer_city,customer_id"),
    ]
    uploads = Uploads(
        table(
            spark,
            "file_id bigint, snapshot string, table_name string, header string",
            files,
        ),
        table(
            spark,
            "line_id bigint, file_id bigint, line string",
            [(n, 1 + n // 90, f"{n},x") for n in range(91)],
        ),
    )
    land_uploads(uploads, folder, lines_per_part=30)

    assert len(list(tmp_path.glob("007/customers.csv/part-*"))) == 3
    df = read_all_snapshots(folder, CUSTOMERS).select(
        "snapshot", "customer_id", "customer_city"
    )
    assert collect_sorted_rows(df) == [
        *sorted(("007", str(n), "x") for n in range(90)),
        ("008", "x", "90"),
    ]
    with pytest.raises(FileExistsError):
        land_uploads(uploads, folder)
