"""Check that incremental loads match a full rebuild, even with out-of-order or duplicate batches."""

from pyspark.sql.functions import col

from orderloom.history.snapshots import AddressHistory
from orderloom.history.updates import StoredOrders, refresh_lines
from orderloom.plans.order_lines import published_lines
from orderloom.sinks.monthly import MONTH_COLUMN, MonthlyLines
from orderloom.sources.tables import load_shop, load_updates
from orderloom.sources.uploads import load_uploads
from tests.support import assert_tables_equal, run_reference_sql


def test_late_and_duplicate_updates_never_overwrite_newer_records(
    spark, folder, data_dirs
):
    data_dir = data_dirs["awkward"]
    updates_df = load_updates(spark, data_dir)
    is_recent = col("changed_at") >= "2024-12-20"
    StoredOrders(folder).start_from(load_shop(spark, data_dir).orders)
    for batch_filter in (is_recent, ~is_recent, ~is_recent):
        StoredOrders(folder).merge(updates_df.where(batch_filter))
    assert_tables_equal(
        StoredOrders(folder).read(), run_reference_sql(data_dir, "upsert_orders")
    )
    change_dfs = [
        spark.read.parquet(str(batch_dir))
        for batch_dir in (folder / "changes").folders()
    ]
    assert [df.isEmpty() for df in change_dfs] == [False, False, True]


def test_repeated_refresh_matches_full_rebuild(spark, folder, data_dirs):
    data_dir = data_dirs["awkward"]
    shop = load_shop(spark, data_dir)
    store = MonthlyLines(folder)
    store.publish(published_lines(shop))
    for _ in range(2):
        refresh_lines(store, shop, load_updates(spark, data_dir))
    assert_tables_equal(
        store.read().drop(MONTH_COLUMN),
        run_reference_sql(data_dir, "refresh_published_orders"),
    )


def test_snapshot_loads_are_order_independent_and_idempotent(spark, folder, data_dirs):
    data_dir = data_dirs["awkward"]
    uploads = load_uploads(spark, data_dir)
    is_recent = col("snapshot") > "20240301_000000"
    for batch_filter in (is_recent, ~is_recent, is_recent):
        AddressHistory(folder).load(uploads.only(batch_filter))
    assert_tables_equal(
        AddressHistory(folder).read(),
        run_reference_sql(data_dir, "customer_address_history"),
    )
