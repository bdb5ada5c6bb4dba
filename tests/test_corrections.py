"""Tests for rollback, erasure and quarantine replay, including crash recovery. All data is synthetic."""

from contextlib import contextmanager
from itertools import count

import pytest

from orderloom.cli import EXIT_REJECTED, main
from orderloom.errors import EmptyInput, InvalidSetting, RollbackRefused
from orderloom.history.erasure import erase_accounts
from orderloom.history.quarantine import QuarantinedLines
from orderloom.schema import PUBLISHED_SCHEMA
from orderloom.sinks.published import OutputLayout, PublishedRuns
from orderloom.sources.location import Location
from tests.support import read_files_recursively, collect_sorted_rows, make_shop, table

ITEMS_SCHEMA = """order_id string, order_item_id bigint, product_id string, seller_id string, shipping_limit_date string,
    price string, freight_value string"""


def make_order_lines(spark, customer_ids: str):
    rows = [
        ("o", customer, f"city of {customer}", "QO", "delivered", None, 1.0, 0.5, 1.5)
        for customer in customer_ids
    ]
    return table(spark, PUBLISHED_SCHEMA.toDDL(), rows).coalesce(1)


def published(
    folder: Location, layout: OutputLayout, **customers_by_run: str
) -> PublishedRuns:
    results = PublishedRuns(folder / "results", layout)
    for run, customer_ids in customers_by_run.items():
        results.commit(
            run, results.stage(run, make_order_lines(folder.spark, customer_ids))
        )
    return results


def collect_customer_ids(df) -> list:
    return [
        customer_id for (customer_id,) in collect_sorted_rows(df.select("customer_id"))
    ]


@contextmanager
def stopped_after(n_renames: int):
    """Simulate a crash after `n_renames` renames and assert that the block is interrupted."""
    rename_counter = count()
    original_move_to = Location.move_to

    def move_or_raise(source: Location, target: Location) -> None:
        if next(rename_counter) >= n_renames:
            raise InterruptedError
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_or_raise)
        yield


@pytest.mark.parametrize("n_renames", range(3))
def test_interrupted_rollback_completes_on_retry(folder, n_renames):
    results = published(folder, OutputLayout.LATEST, r1="a", r2="b", r3="c")
    with stopped_after(n_renames):
        results.roll_back("r3")
    assert [results.roll_back("r3"), results.roll_back("r3")] == ["r2", "r2"]
    assert (collect_customer_ids(results.read()), results.withdrawals()) == (
        ["b"],
        {"r3": "r2"},
    )
    assert collect_customer_ids(
        results.read_folder(folder / "results/_replaced/*")
    ) == ["a", "c"]


def test_rollback_never_restores_withdrawn_or_unpublished_runs(
    spark, folder, tmp_path, capsys
):
    results = published(folder, OutputLayout.LATEST, r1="a", r2="b")
    results.roll_back("r2")
    for _ in range(2):
        results.stage("r3", make_order_lines(spark, "c"))
    published(folder, OutputLayout.LATEST, r4="d")
    with pytest.raises(RollbackRefused, match="not the visible"):
        results.roll_back("r1")
    assert main(["roll-back", str(tmp_path), "r4"]) == 0
    assert "r1 is visible" in capsys.readouterr().out
    assert main(["roll-back", str(tmp_path), "r1"]) == EXIT_REJECTED
    assert collect_customer_ids(results.read()) == ["a"]


@pytest.mark.parametrize("n_renames", range(1, 4))
def test_interrupted_erasure_completes_on_retry(spark, folder, n_renames):
    results = published(folder, OutputLayout.PARTITIONED, r1="aab", r2="b")
    r2_files_before = read_files_recursively(results.folder_of("r2"))
    remaining_accounts_df = make_order_lines(spark, "bA")
    with stopped_after(n_renames):
        erase_accounts(results, remaining_accounts_df, folder / "disposal")
    erase_accounts(results, remaining_accounts_df, folder / "disposal")
    assert erase_accounts(results, remaining_accounts_df, folder / "disposal") == []

    actual = collect_sorted_rows(
        results.read_run("r1").select(
            "customer_id", "customer_city", "customer_state", "total_value"
        )
    )
    assert actual == [("b", "city of b", "QO", 1.5), *[(None, None, "QO", 1.5)] * 2]
    assert read_files_recursively(results.folder_of("r2")) == r2_files_before
    assert not any(
        b"city of a" in content
        for content in read_files_recursively(results.root).values()
    )
    assert any(
        b"city of a" in content
        for content in read_files_recursively(folder / "disposal").values()
    )


def test_rollback_does_not_restore_erased_account(spark, folder, tmp_path):
    results = published(folder, OutputLayout.LATEST, r1="ab", r2="a")
    results.roll_back("r2")
    published(folder, OutputLayout.LATEST, r3="b").stage(
        "r4", make_order_lines(spark, "a")
    )
    (tmp_path / "now.csv").write_text("customer_id\nb\n")
    assert (
        main(
            [
                "erase",
                str(folder),
                str(folder / "now.csv"),
                str(folder / "disposal"),
                "--layout",
                "latest",
            ]
        )
        == 0
    )
    assert not any(
        b"city of a" in content
        for content in read_files_recursively(results.root).values()
    )
    assert results.roll_back("r3") == "r1"
    assert collect_customer_ids(results.read()) == ["b", None]

    with pytest.raises(EmptyInput):
        erase_accounts(results, make_order_lines(spark, ""), folder / "disposal")
    with pytest.raises(InvalidSetting, match="outside"):
        erase_accounts(
            results, make_order_lines(spark, "b"), results.root / "_disposal"
        )


def test_retried_replay_releases_one_quarantined_row_per_order_line(spark, folder):
    prices = {1: "5", None: "?", 3: "?"}
    valid_item, fixable_item, unfixable_item = (
        ("o", item_id, None, None, None, price, "1")
        for item_id, price in prices.items()
    )
    shop = make_shop(spark, [("c", "lima", "QO")], [("o", "c", "delivered", None)], [])
    store = QuarantinedLines(folder)
    store.start_from(
        shop._replace(
            order_items=table(
                spark,
                ITEMS_SCHEMA,
                [valid_item, valid_item, fixable_item, fixable_item, unfixable_item],
            )
        )
    )

    price_fixes = [
        (valid_item, "4"),
        (fixable_item, "8"),
        (fixable_item, "7"),
        (unfixable_item, "9"),
        (unfixable_item, None),
    ]
    schema = f"correction_id bigint, {ITEMS_SCHEMA}, new_order_id string, new_price string, new_freight_value string"
    corrections_df = table(
        spark,
        schema,
        [(i, *item, "o", price, "1") for i, (item, price) in enumerate(price_fixes)]
        * 2,
    )
    with stopped_after(1):
        store.replay(corrections_df, shop.orders, shop.customers)
    QuarantinedLines(folder).replay(corrections_df, shop.orders, shop.customers)

    lines_df = store.read().select("order_item_id", "price", "is_replayed")
    assert collect_sorted_rows(lines_df) == [(1, 5.0, False), (None, 7.0, True)]
    assert collect_sorted_rows(store.read_quarantine().drop("reason")) == [
        valid_item,
        unfixable_item,
        fixable_item,
    ]
