"""Operations on ledger rows (``transaction_id``, ``account_id``, signed ``amount``). IDs are matched exactly."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.lakehouse.postings import signed_amount, filter_with_account_id

FEE_RATE = Decimal("0.01")
HIGH_VALUE_THRESHOLD = Decimal("300.00")


def append_accepted(ledger: DataFrame, accepted: DataFrame) -> DataFrame:
    """Append accepted transactions that have an account ID to the ledger, with signed amounts. Duplicates are kept."""
    new_entries = filter_with_account_id(accepted).select(
        "transaction_id", "account_id", signed_amount().alias("amount")
    )
    return ledger.withColumn("origin", lit("ledger")).unionByName(
        new_entries.withColumn("origin", lit("silver"))
    )


def correct_amount(
    ledger: DataFrame, transaction_id: str, amount: Decimal
) -> DataFrame:
    """Update the amount of every row with the given transaction ID."""
    is_target = col("transaction_id") == transaction_id
    return ledger.withColumn(
        "amount",
        when(is_target, lit(amount).cast(AMOUNT_TYPE)).otherwise(col("amount")),
    )


def with_fee(ledger: DataFrame, rate: Decimal = FEE_RATE) -> DataFrame:
    """Add the exact, unrounded fee, with the same sign as the amount."""
    return ledger.withColumn("fee", col("amount") * lit(rate))


def split_by_sign(ledger: DataFrame) -> DataFrame:
    """Label each row's ``side`` as 'negative' or 'nonnegative', dropping rows with a null amount."""
    side = when(col("amount") < 0, "negative").otherwise("nonnegative")
    return ledger.where(col("amount").isNotNull()).select(
        side.alias("side"), *ledger.columns
    )


def compute_account_totals(ledger: DataFrame) -> DataFrame:
    """Return the net amount and row count per account. The total is null if all of its amounts are null."""
    return ledger.groupBy("account_id").agg(
        F.sum("amount").alias("total_amount"), count("*").alias("num_transactions")
    )


def compute_totals_above(
    ledger: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    return compute_account_totals(ledger).where(col("total_amount") > threshold)


def compute_incoming_totals(ledger: DataFrame) -> DataFrame:
    """Sum positive amounts per account, omitting accounts that have none."""
    return compute_account_totals(ledger.where(col("amount") > 0)).drop(
        "num_transactions"
    )
