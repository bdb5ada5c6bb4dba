"""Erase the PII of accounts deleted upstream from all stored output, leaving revenue unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from orderloom.errors import InvalidSetting
from orderloom.operators.joins import lookup_join
from orderloom.operators.validation import require_rows
from orderloom.session import run_concurrently
from orderloom.sinks.published import PublishedRuns
from orderloom.sinks.scratch import temporary_table
from orderloom.sources.location import Location

PII_COLUMNS = ("customer_id", "customer_city")


def erase_accounts(
    results: PublishedRuns, remaining_accounts: DataFrame, disposal_dir: Location
) -> list[Location]:
    """Null out ``PII_COLUMNS`` for accounts not in ``remaining_accounts`` and return the rewritten directories.

    Superseded runs are included, since a rollback can restore them. Runs without deleted accounts are left
    untouched. Each directory is swapped independently, so an interrupted erasure is safe to rerun. No job may
    publish to ``results`` concurrently.

    The library never deletes the output of an earlier run. The original directories, and any files left by
    interrupted writers, are moved from the results to ``disposal_dir``; delete it to complete the erasure.
    """
    if f"{disposal_dir.qualified()}/".startswith(f"{results.root.qualified()}/"):
        raise InvalidSetting(
            f'the folder for disposal must lie outside "{results.root}"'
        )
    accounts = (
        remaining_accounts.selectExpr("customer_id", "true AS _remains")
        .dropna()
        .distinct()
    )
    with temporary_table(accounts, "accounts") as staged_accounts:
        require_rows(staged_accounts, "remaining accounts")

        def erase_pii(run_dir: Location) -> bool:
            lines = lookup_join(
                results.read_folder(run_dir), staged_accounts, "customer_id", "left"
            )
            if lines.where("customer_id IS NOT NULL AND _remains IS NULL").isEmpty():
                return False
            redacted_cols = {
                name: when(col("_remains"), col(name)) for name in PII_COLUMNS
            }
            results.rewrite(run_dir, lines.withColumns(redacted_cols), disposal_dir)
            return True

        results.move_leftovers(disposal_dir)
        run_dirs = results.stored_folders()
        outcomes = run_concurrently(disposal_dir.spark, erase_pii, run_dirs)
        return [
            run_dir
            for run_dir, was_rewritten in zip(run_dirs, outcomes, strict=True)
            if was_rewritten
        ]
