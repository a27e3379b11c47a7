"""Ledger jobs that read their input tables from a data directory."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.lakehouse.inputs import read_accepted_transactions
from tallyhouse.ledger import entries
from tallyhouse.ledger.overdraft import replay_without_overdraft
from tallyhouse.operators.joins import semi_join, anti_join
from tallyhouse.sources.tables import read_table


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_transactions")


def ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with newly accepted transactions appended."""
    return entries.append_accepted(
        _read_ledger(spark, data_dir), read_accepted_transactions(spark, data_dir)
    )


def ledger_fees(
    spark: SparkSession,
    data_dir: str,
    transaction_id: str = "LG000000000001",
    corrected_amount: Decimal = Decimal("300.00"),
) -> DataFrame:
    """Correct the amount of one transaction, then compute the fee for every row."""
    corrected_df = entries.correct_amount(
        _read_ledger(spark, data_dir), transaction_id, corrected_amount
    )
    return entries.with_fee(corrected_df).select("transaction_id", "amount", "fee")


def ledger_sign_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate negative postings from all other postings."""
    return entries.split_by_sign(_read_ledger(spark, data_dir))


def account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net amount and posting count per account."""
    return entries.compute_account_totals(_read_ledger(spark, data_dir))


def account_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose net total exceeds the high-value threshold."""
    return entries.compute_totals_above(_read_ledger(spark, data_dir))


def account_positive_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total incoming amount per account."""
    return entries.compute_incoming_totals(_read_ledger(spark, data_dir))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings with no matching account."""
    return anti_join(
        _read_ledger(spark, data_dir),
        read_table(spark, data_dir, "accounts"),
        ["account_id"],
    )


def known_account_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings with a matching account. Spark broadcasts the accounts table only if it is small."""
    return semi_join(
        _read_ledger(spark, data_dir),
        read_table(spark, data_dir, "accounts"),
        ["account_id"],
    )


def overdraft_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay accepted transactions to report what a no-overdraft rule would have declined per account."""
    return replay_without_overdraft(read_accepted_transactions(spark, data_dir))
