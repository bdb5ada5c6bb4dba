"""Test that every streaming job recovers from a crash between writing a batch and committing it to the checkpoint."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from orderloom.session import started_together, temporary_settings
from orderloom.sinks.folders import FolderTable
from orderloom.sinks.scratch import scratch_folder
from orderloom.sources.inbox import read_inbox
from orderloom.sources.tables import Shop, load_logs, load_shop, load_updates
from orderloom.sources.uploads import load_uploads
from orderloom.streaming.alerts import LogAlerts
from orderloom.streaming.items import DeliveredOrderValues, LiveOrderLines
from orderloom.streaming.replay import ReplayFeed, replay
from orderloom.streaming.updates import (
    HourlyStatusCounts,
    LiveCityRevenue,
    OrderTracker,
)
from orderloom.streaming.uploads import UploadLoader
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    collect_sorted_rows,
    make_shop,
    table,
    work_done,
)

# Reference query name -> (job class, static inputs, streaming inputs).
JOBS = {
    "stream_city_revenue": (LiveCityRevenue, ["shop"], ["updates"]),
    "stream_new_uploads": (UploadLoader, ["files"], ["lines"]),
    "stream_orders_transformed": (LiveOrderLines, ["shop"], ["items"]),
    "stream_delivered_items": (DeliveredOrderValues, [], ["updates", "items"]),
    "stream_order_state": (OrderTracker, [], ["updates"]),
    "stream_hourly_status_counts": (HourlyStatusCounts, [], ["updates"]),
    "stream_log_alerts": (LogAlerts, [], ["logs"]),
}

UPDATES_SCHEMA = "update_id bigint, changed_at timestamp, order_id string, customer_id string, order_status string"


def make_shuffled_feed(df) -> ReplayFeed:
    """Build a two-batch feed that ignores event time and spreads duplicate rows across batches."""
    return ReplayFeed(df, monotonically_increasing_id() % 2)


def run_with_restart(spark, job_class, static_inputs, feeds):
    class CrashingJob(job_class):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            raise RuntimeError("power cut")

    folder = scratch_folder(spark, "drill")
    streams = [feed.stream for feed in feeds]
    for feed in feeds:
        feed.deliver_next()
    with pytest.raises(StreamingQueryException, match="power cut"):
        CrashingJob(folder, *static_inputs).catch_up(*streams, width=2)
    for feed in feeds:
        feed.deliver_next()
    job_class(folder, *static_inputs).catch_up(*streams)
    return job_class(folder, *static_inputs).read().toArrow()


@pytest.fixture(scope="module")
def drills(spark, data_dirs):
    data_dir = data_dirs["awkward"]
    shop = load_shop(spark, data_dir)
    tables = {
        "shop": shop,
        "items": shop.order_items,
        **load_uploads(spark, data_dir)._asdict(),
    }
    tables |= {
        "updates": load_updates(spark, data_dir),
        "logs": load_logs(spark, data_dir),
    }

    def run_recovery_scenario(name):
        job_class, static_names, stream_names = JOBS[name]
        feeds = [
            make_shuffled_feed(tables[stream_name]) for stream_name in stream_names
        ]
        return run_with_restart(
            spark,
            job_class,
            [tables[static_name] for static_name in static_names],
            feeds,
        )

    with started_together(spark, run_recovery_scenario, JOBS) as futures:
        return dict(zip(JOBS, futures, strict=True))


@pytest.mark.parametrize("name", JOBS)
def test_replayed_batch_causes_no_data_loss_or_duplicates(drills, data_dirs, name):
    assert_tables_equal(
        drills[name].result(), run_reference_sql(data_dirs["awkward"], name)
    )


def test_backlog_can_be_processed_in_small_batches(spark, folder, data_dirs):
    updates = load_updates(spark, data_dirs["awkward"])
    updates.repartition(3).write.parquet(str(folder / "inbox"))
    job = HourlyStatusCounts(folder / "job")
    job.catch_up(
        read_inbox(folder / "inbox", updates.schema, max_bytes_per_batch=1), width=2
    )
    assert len((folder / "job/hours/base").folders()) == 3
    assert_tables_equal(
        job.read(),
        run_reference_sql(data_dirs["awkward"], "stream_hourly_status_counts"),
    )


def test_running_job_updates_output_after_each_file(spark, folder):
    def process_update(
        update_id: int, changed_at: datetime, order_id: str, status: str
    ) -> list[tuple]:
        update_df = table(
            spark, schema, [(update_id, changed_at, order_id, "c", status)]
        )
        FolderTable(inbox).replace(str(update_id), update_df)
        # Call twice: the first call may return based on an inbox listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return collect_sorted_rows(
            job.read().select("order_id", "order_status", "n_updates", "is_stalled")
        )

    schema = "update_id bigint, changed_at timestamp_ntz, order_id string, customer_id string, order_status string"
    inbox = folder / "inbox"
    job = OrderTracker(folder / "job")
    inbox.create_folder()
    query = job.start(
        read_inbox(inbox, StructType.fromDDL(schema)), every="1 second", width=2
    )
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert process_update(2, datetime(2024, 12, 2), "o1", "shipped") == [
            ("o1", "shipped", 1, False)
        ]
        assert process_update(1, datetime(2024, 12, 1), "o1", "created") == [
            ("o1", "shipped", 2, False)
        ]
        assert process_update(3, datetime(2025, 2, 1), "o2", "created")[0] == (
            "o1",
            "shipped",
            2,
            True,
        )
    finally:
        query.stop()


@pytest.mark.parametrize("n_batches", [1, 3])
def test_retracting_extreme_order_values_preserves_revenue_precision(
    spark, folder, n_batches
):
    prices = {
        "small": ["12.51"],
        "canceled": ["1e18"],
        "moved": ["1e15"],
        "overflowing": ["1e308", "1e308"],
    }
    shop = make_shop(
        spark,
        [("c", "lima", "QO"), ("d", "itu", "QO")],
        [(order_id, "c", "delivered", None) for order_id in prices],
        [
            (order_id, item_id, price, "0")
            for order_id in prices
            for item_id, price in enumerate(prices[order_id])
        ],
    )
    changes = [
        ("canceled", "c", "canceled"),
        ("moved", "d", "delivered"),
        ("overflowing", "c", "canceled"),
    ]
    updates = table(
        spark,
        UPDATES_SCHEMA,
        [(n, datetime(2025, 1, 1), *change) for n, change in enumerate(changes)],
    )
    replay(
        LiveCityRevenue(folder, shop, n_buckets=2),
        ReplayFeed(updates, col("update_id") % n_batches),
    )
    assert collect_sorted_rows(LiveCityRevenue(folder, shop).read()) == [
        ("itu", 1, 1e15),
        ("lima", 1, 12.51),
    ]


@pytest.mark.parametrize(
    "name",
    ["stream_city_revenue", "stream_orders_transformed", "stream_delivered_items"],
)
def test_small_batch_prunes_buckets_by_key(spark, folder, name):
    ids = spark.range(400).selectExpr(
        "id", "string(id) AS order_id", "string(id) AS customer_id"
    )
    orders = ids.selectExpr(
        "*", "'delivered' AS order_status", "string(NULL) AS order_purchase_timestamp"
    )
    # The first batch has every order; the second has a lower-priced duplicate item and another update for ten of them.
    batched_orders = orders.selectExpr(
        "*", "explode(IF(id < 10, array(0, 1), array(0))) AS round"
    )
    items = batched_orders.selectExpr(
        "order_id",
        "1L AS order_item_id",
        "string(2 - round) AS price",
        "'0' AS freight_value",
    )
    updates = batched_orders.selectExpr(
        "*", "2 * id + round AS update_id", "timestamp_seconds(round) AS changed_at"
    )
    shop = Shop(
        ids.selectExpr(
            "customer_id", "'lima' AS customer_city", "'QO' AS customer_state"
        ),
        orders,
        items,
    )

    job_class, static_names, stream_names = JOBS[name]
    job = job_class(folder, *(shop for _ in static_names), n_buckets=40)
    feed_args = {
        "items": (items, 2 - col("price").cast("int")),
        "updates": (updates, col("round")),
    }
    feeds = [ReplayFeed(*feed_args[stream_name]) for stream_name in stream_names]

    def process_next_batch() -> None:
        for feed in feeds:
            feed.deliver_next()
        job.catch_up(*(feed.stream for feed in feeds), width=2)

    process_next_batch()
    required_buckets = {
        f"bucket={n}"
        for (n,) in ids.where("id < 10")
        .selectExpr("pmod(xxhash64(order_id), 40)")
        .collect()
    }
    files = [
        file
        for file in Path(str(folder)).rglob("bucket=*/*.parquet")
        if file.parent.name not in required_buckets
    ]
    original_contents = [file.read_bytes() for file in files]
    assert len(files) >= 30
    # Corrupt the other buckets so that the batch fails if it reads any of them.
    for file in files:
        file.write_bytes(b"damaged")
    process_next_batch()
    for file, content in zip(files, original_contents, strict=True):
        file.write_bytes(content)
    assert sum(row[-1] for row in collect_sorted_rows(job.read())) == 790


def make_single_item_orders_shop(spark, n_orders: int) -> Shop:
    orders = [(str(n), "c", "delivered", None) for n in range(n_orders)]
    return make_shop(
        spark,
        [("c", "lima", "QO")],
        orders,
        [(str(n), 1, "2", "1") for n in range(n_orders)],
    )


def test_batch_too_large_to_broadcast_is_read_once(spark, folder, as_on_a_cluster):
    shop = make_single_item_orders_shop(spark, 500)
    job = LiveOrderLines(folder, shop, n_buckets=2)
    with work_done(spark) as metrics:
        job.store(shop.order_items, 0)
    assert metrics["rows_read"] == shop.order_items.count() + shop.orders.count()
    assert job.read().count() == 500


def test_small_batch_does_not_shuffle_unrelated_orders(spark, folder):
    shop = make_single_item_orders_shop(spark, 500)
    job = LiveOrderLines(folder, shop, n_buckets=2)
    with work_done(spark) as metrics:
        job.store(shop.order_items.where("order_id = '7'"), 0)
    assert metrics["rows_shuffled"] < 10
    assert collect_sorted_rows(job.read().select("order_id")) == [("7",)]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_live_order_lines_handle_empty_batches_null_keys_and_late_duplicates(
    spark, folder, broadcast_limit
):
    # Synthetic dirty data. The first batch has no valid rows, so it is empty after validation.
    batches = [
        [(None, 1, "1", "1"), ("0", 1, None, "1")],
        [
            ("0", None, "5", "1"),
            ("0", None, "5", "1"),
            ("0", 1, "5", "1"),
            ("1", 1, "N/A", "1"),
            ("", 1, "5", "1"),
        ],
        [
            ("0", None, "4", "1"),
            ("0", 1, "$ 5", "1"),
            ("1", 1, "7", "1"),
            ("unknown", 1, "5", "1"),
        ],
    ]
    expected = [
        [],
        [("0", 1, 6.0), ("0", None, 6.0)],
        [("0", None, 5.0), ("1", 1, 8.0)],
    ]
    shop = make_single_item_orders_shop(spark, 20)
    inbox = folder / "inbox"
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        job = LiveOrderLines(folder / "job", shop, n_buckets=4)
        for batch_id, (items, expected_lines) in enumerate(
            zip(batches, expected, strict=True)
        ):
            FolderTable(inbox).replace(
                str(batch_id), make_shop(spark, [], [], items).order_items
            )
            job.catch_up(read_inbox(inbox, shop.order_items.schema), width=2)
            assert (
                collect_sorted_rows(
                    job.read().select("order_id", "order_item_id", "total_value")
                )
                == expected_lines
            )
