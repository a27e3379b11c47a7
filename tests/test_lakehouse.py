"""Test the persisted Silver and Gold tables and the end-to-end Bronze-to-Gold batch pipeline."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from tallyhouse.lakehouse import gold
from tallyhouse.lakehouse.validation import filter_accepted, validate
from tallyhouse.plans.lakehouse import Lakehouse
from tests.rows import (
    MONDAY,
    TUESDAY,
    create_bronze_df,
    write_transactions_csv,
    record,
    collect_sorted_rows,
)


def test_average_daily_balance_is_weighted_by_days_held(spark):
    bronze_df = create_bronze_df(
        spark,
        record("T1", created="2026-04-11", amount="30"),
        record("T2", created="2026-04-21", amount="90", kind="Withdrawal"),
    )
    monthly_df = gold.build_average_daily_balances(
        filter_accepted(bronze_df), date(2026, 3, 1), date(2026, 5, 1)
    )
    assert collect_sorted_rows(
        monthly_df, "month_start", "average_balance", "lowest_balance", "overdrawn_days"
    ) == [
        (date(2026, 4, 1), (10 * 30 - 10 * 60) / Decimal(30), -60, 10),
        (date(2026, 5, 1), -60, -60, 31),
    ]


def test_average_daily_balances_cover_every_month_in_data_range(spark):
    bronze_df = create_bronze_df(
        spark,
        record("T1", created="2019-12-31", amount="31"),
        record("T2", "AC2", "2026-06-01"),
    )
    monthly_rows = collect_sorted_rows(
        gold.build_average_daily_balances(filter_accepted(bronze_df)),
        "account_id",
        "month_start",
        "average_balance",
    )
    assert len(monthly_rows) == 79 + 1
    assert [monthly_rows[0], *monthly_rows[-2:]] == [
        ("AC1", date(2019, 12, 1), 1),
        ("AC1", MONDAY, 31),
        ("AC2", MONDAY, 10),
    ]


def test_restart_reprocesses_only_unfinished_batches(spark, tmp_path, root):
    paths_by_batch_date = {
        MONDAY: write_transactions_csv(tmp_path / "monday.csv", "T1", "T2", "T2"),
        TUESDAY: write_transactions_csv(
            tmp_path / "tuesday.csv", "T3", header="Id,Amount"
        ),
    }
    assert list(Lakehouse(spark, root).run_unfinished(paths_by_batch_date)) == [TUESDAY]

    write_transactions_csv(tmp_path / "tuesday.csv", "T3")
    restarted_lakehouse = Lakehouse(spark, root)
    assert restarted_lakehouse.run_unfinished(paths_by_batch_date) == {}

    assert collect_sorted_rows(
        restarted_lakehouse.log.read(), "subject", "run_status", "error_code"
    ) == [
        ("2026-06-01", "Success", None),
        ("2026-06-02", "Failed", "BAD_HEADER"),
        ("2026-06-02", "Success", None),
    ]
    assert collect_sorted_rows(
        restarted_lakehouse.status(),
        "batch_date",
        "failure",
        "bronze_rows",
        "accepted_rows",
        "deposit_amount",
    ) == [
        (MONDAY, None, 3, 1, 10),
        (TUESDAY, None, 1, 1, 10),
    ]
