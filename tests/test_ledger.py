"""Test the ledger queries on a few synthetic postings against hand-calculated results."""

from decimal import Decimal

import pytest

from tallyhouse.ledger import queries
from tests.rows import collect_sorted_rows, collect_sorted_values, write_table

POSTINGS = [
    ("L1", "EXACT", Decimal("350.00")),
    ("L2", "EXACT", Decimal("-50.00")),
    ("L3", "ABOVE", Decimal("300.01")),
    ("L4", "ABOVE", None),
    ("L5", "NULLS", None),
    ("L6", "ZERO", Decimal("0.00")),
    ("L7", "zero", Decimal("-0.01")),
    ("L7", "zero", Decimal("-0.01")),
]
ACCOUNTS = [
    ("EXACT", 1, "Checking"),
    ("EXACT", 2, "Checking"),
    ("ABOVE", 1, "Savings"),
    ("ZERO", 3, "Savings"),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("ledger")
    write_table(data_dir, "ledger_transactions", POSTINGS)
    write_table(data_dir, "accounts", ACCOUNTS)
    return lambda query: query(spark, str(data_dir))


def test_totals_count_all_postings_and_sum_non_null_amounts(run):
    assert collect_sorted_rows(run(queries.account_totals)) == [
        ("ABOVE", Decimal("300.01"), 2),
        ("EXACT", 300, 2),
        ("NULLS", None, 1),
        ("ZERO", 0, 1),
        ("zero", Decimal("-0.02"), 2),
    ]


def test_high_value_threshold_is_exclusive(run):
    assert collect_sorted_values(run(queries.account_high_value), "account_id") == [
        "ABOVE"
    ]


def test_positive_totals_exclude_zero_and_null_amounts(run):
    assert [
        row[:2] for row in collect_sorted_rows(run(queries.account_positive_totals))
    ] == [
        ("ABOVE", Decimal("300.01")),
        ("EXACT", 350),
    ]


def test_sign_split_groups_zero_with_positive_amounts_and_drops_nulls(run):
    split_df = run(queries.ledger_sign_split)
    (sign_column,) = set(split_df.columns) - {"transaction_id", "account_id", "amount"}
    signs = dict(collect_sorted_rows(split_df, "transaction_id", sign_column))
    assert (
        signs["L1"] == signs["L3"] == signs["L6"] != signs["L2"] == signs["L7"]
        and len(signs) == 5
    )


def test_fee_is_one_percent_without_rounding(run):
    fees = dict(collect_sorted_rows(run(queries.ledger_fees), "transaction_id", "fee"))
    assert [fees[transaction_id] for transaction_id in ("L3", "L4", "L6", "L7")] == [
        Decimal("3.0001"),
        None,
        0,
        Decimal("-0.0001"),
    ]


def test_account_join_is_case_sensitive_and_does_not_duplicate_joint_account_rows(run):
    assert collect_sorted_values(
        run(queries.known_account_transactions), "transaction_id"
    ) == ["L1", "L2", "L3", "L4", "L6"]
    assert collect_sorted_values(
        run(queries.orphan_transactions), "transaction_id"
    ) == ["L5", "L7", "L7"]
