from collections import defaultdict
from decimal import Decimal
from random import Random
from unittest.mock import Mock

import pytest

from tallyhouse.lakehouse.inputs import read_accepted_transactions
from tallyhouse.lakehouse.validation import filter_accepted
from tallyhouse.ledger import overdraft
from tallyhouse.ledger.overdraft import replay_without_overdraft
from tallyhouse.ledger.queries import overdraft_replay
from tests.rows import create_bronze_df, sort_rows, record, collect_sorted_rows


def replay_sequentially(accepted_df) -> list[tuple]:
    transactions_by_account = defaultdict(list)
    for row in accepted_df.collect():
        if account := (row.account_id or "").strip(" "):
            transaction = (
                row.created_date,
                row.transaction_type,
                row.transaction_id,
                row.batch_date,
                row.amount,
            )
            transactions_by_account[
                account, (row.currency or "").strip(" ").upper()
            ].append(transaction)
    results = []
    for account, transactions in transactions_by_account.items():
        balance, declined = Decimal(0), []
        for created_date, transaction_type, _, _, amount in sorted(transactions):
            if transaction_type == "Withdrawal" and amount > balance:
                declined.append((created_date, amount))
            else:
                balance += amount if transaction_type == "Deposit" else -amount
        first_declined_date = declined[0][0] if declined else None
        declined_amount = sum(amount for _, amount in declined)
        results.append(
            (
                *account,
                len(transactions) - len(declined),
                len(declined),
                declined_amount,
                first_declined_date,
                balance,
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_replay_matches_sequential_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert collect_sorted_rows(
        overdraft_replay(spark, data_dir)
    ) == replay_sequentially(read_accepted_transactions(spark, data_dir))


def test_declined_withdrawal_does_not_reduce_available_balance(spark):
    bronze_df = create_bronze_df(
        spark,
        record("A", amount="10.01", kind="Withdrawal"),
        record("B", amount="10.00", kind="Withdrawal"),
        record("C", amount="10.00", kind="Deposit"),
    )
    replayed_df = replay_without_overdraft(filter_accepted(bronze_df))
    assert collect_sorted_rows(
        replayed_df, "posted_count", "declined_amount", "closing_balance"
    ) == [(2, Decimal("10.01"), 0)]


def test_chunked_replay_of_large_accounts_matches_sequential_reference(spark):
    random = Random(3)
    deposit_ratios = {"RICH": 0.8, "TIGHT": 0.4, "BROKE": 0.0}
    records = [
        record(
            f"{account}{number}",
            account,
            created=f"2026-05-{random.randint(1, 4)}",
            amount=random.choice(["0.50", "3", "8", "40"]),
            kind="Deposit" if random.random() < deposit_ratio else "Withdrawal",
        )
        for account, deposit_ratio in deposit_ratios.items()
        for number in range(90)
    ]
    accepted_df = filter_accepted(
        create_bronze_df(spark, *records, record("alone", "SMALL"))
    )
    assert collect_sorted_rows(
        replay_without_overdraft(accepted_df, max_rows=8)
    ) == replay_sequentially(accepted_df)


@pytest.mark.parametrize("chunks", [5, 60])
def test_replay_passes_are_bounded_with_large_withdrawal_in_every_chunk(
    spark, monkeypatch, chunks
):
    resume_spy = Mock(wraps=overdraft._resume)
    monkeypatch.setattr(overdraft, "_resume", resume_spy)
    amounts = ["9000000000", "1", "2", "1", "5", "1", "0.10", "1", "3", "1"] * chunks
    withdrawals = (
        record(f"W{number:04}", amount=amount, kind="Withdrawal")
        for number, amount in enumerate(amounts)
    )
    accepted_df = filter_accepted(
        create_bronze_df(spark, record("D", amount=str(10 * chunks)), *withdrawals)
    )

    assert collect_sorted_rows(
        replay_without_overdraft(accepted_df, max_rows=10)
    ) == replay_sequentially(accepted_df)
    assert resume_spy.call_count <= 3


def test_replay_passes_are_bounded_when_withdrawals_just_exceed_running_balance(
    spark, monkeypatch
):
    resume_spy = Mock(wraps=overdraft._resume)
    monkeypatch.setattr(overdraft, "_resume", resume_spy)
    amounts = [
        amount for balance in range(999, 799, -1) for amount in ("1", f"{balance}.01")
    ] + ["1", "799", "0.01"]
    withdrawals = (
        record(f"W{number:04}", amount=amount, kind="Withdrawal")
        for number, amount in enumerate(amounts)
    )
    accepted_df = filter_accepted(
        create_bronze_df(spark, record("D", amount="1000"), *withdrawals)
    )

    assert collect_sorted_rows(
        replay_without_overdraft(accepted_df, max_rows=10)
    ) == replay_sequentially(accepted_df)
    assert resume_spy.call_count == 2
