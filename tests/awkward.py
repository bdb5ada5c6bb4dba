"""Small test tables with a high density of edge cases.

All values are synthetic, and many are deliberately malformed. IDs have low cardinality, so
nulls, conflicting duplicates, ties and skewed keys are common.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, TableRules

CITIES = [
    *(
        "são bento",
        "são bento",
        "São Bento",
        "sa\u0303o bento",
        " sao  bento ",
        "são bento, centro",
    ),
    *("vila 😀", "vila ￠", "ÁGUA\tFRIA", "agua fria", "#1", "", " ", None),
]
STATES = ["QO", "QO", "qo", "QO ", "JO", "jo", "não informado", "", None]
STATUSES = ["delivered"] * 9 + [
    "shipped",
    "shipped",
    "created",
    "canceled",
    "Delivered",
    " delivered ",
    "",
    None,
]
EDGE_CASE_AMOUNTS = [
    *(
        "N/A",
        "",
        "12,90",
        "$ 12.90",
        " 7.50 ",
        "-20.00",
        "0",
        "1e2",
        ".5",
        "5.",
        "100.00",
        "90.00",
        "9999.99",
    ),
    *("NaN", "nan", "-NaN", "Infinity", "-inf", "1_0", None, None),
]
EDGE_CASE_TIMESTAMPS = [
    "",
    "N/A",
    "31/12/2023 10:00",
    "2024-02-30 00:00:00",
    "0000-00-00 00:00:00",
    "20240105",
    None,
    None,
]
TIMESTAMP_FORMATS = [
    *["%Y-%m-%d %H:%M:%S"] * 6,
    *("%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%dT%H:%M:%S-03:00", "%Y-%m-%d %H:%M:%S+05:30"),
    *("%Y-%m-%d", " %Y-%m-%d %H:%M:%S.250 "),
]

COLUMN_TYPES = {
    **dict.fromkeys(
        (
            "order_item_id",
            "update_id",
            "file_id",
            "line_id",
            "event_id",
            "correction_id",
        ),
        pa.int64(),
    ),
    **dict.fromkeys(("received_at", "changed_at"), pa.timestamp("us")),
}
TABLE_COLUMNS = {
    "shop_customers": CUSTOMERS.columns,
    "shop_orders": ORDERS.columns,
    "shop_order_items": ORDER_ITEMS.columns,
    "order_updates": ("update_id", "received_at", "changed_at", *ORDERS.columns),
    "upload_files": ("file_id", "snapshot", "table_name", "header"),
    "upload_lines": ("line_id", "file_id", "line"),
    "job_logs": ("event_id", "received_at", "line"),
    "item_corrections": (
        *("correction_id", "received_at", *ORDER_ITEMS.columns),
        *("new_order_id", "new_price", "new_freight_value"),
    ),
}


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, columns in TABLE_COLUMNS.items():
        schema = pa.schema(
            [(column, COLUMN_TYPES.get(column, pa.string())) for column in columns]
        )
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    files, lines = _random_uploads(rng)
    tables = {
        "shop_customers": _add_duplicates(rng, [_customer(rng) for _ in range(70)]),
        "shop_orders": _add_duplicates(rng, [_random_order(rng) for _ in range(220)]),
        "shop_order_items": _add_duplicates(
            rng, [_random_item(rng) for _ in range(700)]
        ),
        "order_updates": _add_duplicates(
            rng, [_random_update(rng, update_id) for update_id in range(300)]
        ),
        "upload_files": files,
        "upload_lines": lines,
        "job_logs": _add_duplicates(rng, _random_logs(rng)),
    }
    corrections = [
        _random_correction(rng, correction_id, rng.choice(tables["shop_order_items"]))
        for correction_id in range(600)
    ]
    return tables | {"item_corrections": _add_duplicates(rng, corrections)}


def _random_correction(rng: Random, correction_id: int, item: tuple) -> tuple:
    order_id = rng.choice([item[0], _random_id(rng, "o", 150)])
    return (
        correction_id,
        _random_datetime(rng),
        *item,
        order_id,
        _random_amount(rng),
        _random_amount(rng),
    )


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_id(rng: Random, prefix: str, cardinality: int) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, None, "", f" {prefix}1", f"{prefix.upper()}1"])
    return f"{prefix}{0 if rng.random() < 0.12 else rng.randrange(cardinality)}"


def _random_timestamp_string(rng: Random, timestamp: datetime) -> str | None:
    return (
        rng.choice(EDGE_CASE_TIMESTAMPS)
        if rng.random() < 0.1
        else timestamp.strftime(rng.choice(TIMESTAMP_FORMATS))
    )


def _random_datetime(rng: Random) -> datetime:
    return datetime(2023, 6, 1) + timedelta(
        days=rng.randrange(0, 520, 4), hours=rng.choice([0, 1, 12, 23])
    )


def _random_amount(rng: Random) -> str | None:
    return (
        rng.choice(EDGE_CASE_AMOUNTS)
        if rng.random() < 0.2
        else f"{rng.randrange(100, 4000) / 100:.2f}"
    )


def _customer(rng: Random, n_customers: int = 40) -> tuple:
    person_id = _random_id(rng, rng.choice("pppc"), 30)
    zip_prefix = rng.choice(["01006", "1006", "25230", "x", None])
    return (
        _random_id(rng, "c", n_customers),
        person_id,
        zip_prefix,
        rng.choice(CITIES),
        rng.choice(STATES),
    )


def _random_order(rng: Random, n_orders: int = 140, n_customers: int = 42) -> tuple:
    purchased_at = _random_datetime(rng)
    fulfillment_times = [
        purchased_at + timedelta(hours=rng.randint(-24, max_hours))
        for max_hours in (24, 100, 400, 400)
    ]
    timestamps = [
        _random_timestamp_string(rng, timestamp)
        for timestamp in (purchased_at, *fulfillment_times)
    ]
    return (
        _random_id(rng, "o", n_orders),
        _random_id(rng, "c", n_customers),
        rng.choice(STATUSES),
        *timestamps,
    )


def _random_item(rng: Random, n_orders: int = 150) -> tuple:
    key = (_random_id(rng, "o", n_orders), rng.choice([1, 2, 3, 4, 5, 6, 10**12, None]))
    product_id = _random_id(rng, "x", 25)
    seller_id = _random_id(rng, "s", 5)
    deadline = _random_timestamp_string(rng, _random_datetime(rng))
    return (
        *key,
        product_id,
        seller_id,
        deadline,
        _random_amount(rng),
        _random_amount(rng),
    )


def _random_update(rng: Random, update_id: int) -> tuple:
    days = rng.choice([0, 1, 15, 30, 60])
    minutes = rng.choice([0, 59, 60])
    changed_at = datetime(2024, 12, 1) + timedelta(days=days, minutes=minutes)
    received_at = changed_at + timedelta(minutes=rng.choice([0, 60, 61, 50_000]))
    return (
        update_id,
        received_at,
        None if rng.random() < 0.05 else changed_at,
        *_random_order(rng, 160),
    )


def _random_uploads(rng: Random) -> tuple[list[tuple], list[tuple]]:
    row_factories = {
        CUSTOMERS: (16, lambda: _customer(rng, 8)),
        ORDERS: (30, lambda: _random_order(rng, 20, 8)),
        ORDER_ITEMS: (60, lambda: _random_item(rng, 20)),
    }
    faults_by_snapshot = {
        "0 first": "no file",
        "007": None,
        "20240201_000000": "no rows",
        "20240301_000000": "renamed",
        "20240401_000000": None,
        "_a/b=é+%41*": None,
        "yesterday": "not delivered",
        "zuletzt": None,
    }
    files, lines = [(999, "007", "payments", "order_id,amount")], [
        (999, "o1,007"),
        (404, "of,no,file"),
    ]
    for snapshot, fault in faults_by_snapshot.items():
        for rules, (n_rows, make_row) in row_factories.items():
            if fault != "no file" or rules is not ORDERS:
                header, csv_lines = _file(
                    rng,
                    rules,
                    fault,
                    [make_row() for _ in range(n_rows) if fault != "no rows"],
                )
                lines += [(len(files), csv_line) for csv_line in csv_lines]
                files.append((len(files), snapshot, rules.name, header))
    rng.shuffle(lines)
    return files, [(line_id, *line) for line_id, line in enumerate(lines)]


def _file(
    rng: Random, rules: TableRules, fault: str | None, rows: list[tuple]
) -> tuple[str, list[str]]:
    columns = [
        name
        for name in (*rules.columns, "extra", "Price")
        if name in rules.required or rng.random() < 0.7
    ]
    rng.shuffle(columns)
    extra_values = rng.choice(
        [
            ["01", "-7"],
            ["1", "3000000000"],
            ["1", "1.5"],
            ["2024-01-01"],
            ["1", " 2"],
            [None],
        ]
    )
    quote_all, csv_lines = rng.random() < 0.4, []
    for row in rows:
        record = dict(
            zip(rules.columns, row, strict=True), extra=rng.choice(extra_values)
        )
        if fault == "not delivered":
            record["order_status"] = "DELIVERED"
        csv_lines.append(
            _format_csv_line(
                _vary_field_count(rng, [record.get(name) for name in columns]),
                quote_all,
            )
        )
    header = [
        name.upper() if fault == "renamed" and name == rules.required[-1] else name
        for name in columns
    ]
    return _format_csv_line(header, quote_all), csv_lines + ["", "  "] + (
        ["\t", ",,", csv_lines[0]] if csv_lines else []
    )


def _vary_field_count(rng: Random, values: list) -> list:
    return rng.choices([values, values[:-2], [*values, "surplus", None]], [18, 1, 1])[0]


def _format_csv_line(values: list, quote_all: bool) -> str:
    fields = ["" if value is None else str(value) for value in values]
    return ",".join(
        f'"{field}"' if quote_all or "," in field else field for field in fields
    )


def _random_logs(rng: Random) -> list[tuple]:
    messages = [
        *(
            "[orders] 12 rows dropped: duplicate",
            "[orders] 3 rows dropped: null in 'order_id'",
        ),
        *(
            "[order_items] 007 rows dropped: malformed in 'price'",
            "[Orders] 1 rows dropped: duplicate",
        ),
        *(
            "[orders] 1 rows dropped: duplicate\n",
            "[orders] 1234567890123 rows dropped: duplicate",
        ),
        *(
            'said "é"\nand more',
            'JOB_METRICS {"status": "succ',
            "JOB_METRICS [1]",
            "JOB_METRICS ",
            None,
        ),
    ]
    lines = []
    for run_id in range(120):
        start_time = datetime(2024, 11, 1, 22) + timedelta(
            minutes=rng.randrange(0, 300, 15)
        )
        metrics_messages = [
            _random_metrics_message(rng) for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
        ]
        for message in rng.choices(messages, k=rng.randrange(4)) + metrics_messages:
            event_time = start_time + timedelta(
                milliseconds=rng.choice([0, 0, 1, 59_999, 60_000, 900_000])
            )
            lines.append(
                (
                    event_time + timedelta(hours=rng.randrange(9)),
                    _random_log_line(rng, run_id, event_time, message),
                )
            )
    rng.shuffle(lines)
    return [(event_id, *line) for event_id, line in enumerate(lines)]


def _random_log_line(
    rng: Random, run_id: int, event_time: datetime, message: str | None
) -> str:
    record = {
        "timestamp": rng.choices(
            [f"{event_time:%Y-%m-%d %H:%M:%S,%f}"[:-3], "2024-13-01 00:00:00,000"],
            [30, 1],
        )[0],
        "level": rng.choice(
            ["INFO", "INFO", "INFO", "WARNING", "ERROR", "error", None]
        ),
        "correlation_id": rng.choices([f"run-{run_id}", "", None], [30, 1, 1])[0],
        "message": message,
        rng.choice(["logger", "Logger", "exception"]): "trace\n  at step_1",
    }
    line = json.dumps(record)
    escaped = line.replace("JOB_", "\\u004aOB_").replace("dropped", "dr\\u006fpped")
    return rng.choices(
        [line, escaped, line[:-1], "", "plain text", "[]"], [40, 4, 1, 1, 1, 1]
    )[0]


def _random_metrics_message(rng: Random) -> str:
    metrics = {
        "job_name": rng.choice(["nightly"] * 6 + ["Nightly", "hourly", None]),
        "status": rng.choice(["success"] * 6 + ["failed"] * 4 + ["running", None]),
        "error": rng.choice([None, "no such file", "commit refused, ticket 7"]),
        "input_row_count": rng.choice([0, 100, 2500, None]),
        "output_row_count": rng.choice([0, 80, None]),
        "drop_percentage": rng.choice([0, 20.0, 20.1, 23.1, 23.11, 47.5, None]),
        "duration_seconds": rng.choice([1.5, 1.5, 2.25, 60.0, None]),
    }
    return "JOB_METRICS " + json.dumps(metrics)
