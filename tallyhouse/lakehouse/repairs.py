"""Repair rejected transactions that are unambiguous and need no confirmation from the sender."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    btrim,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from tallyhouse.functions.parsing import PLAIN_AMOUNT_PATTERN, is_full_match
from tallyhouse.functions.text import concat_matching_labels, standardize_code
from tallyhouse.lakehouse.postings import is_deposit
from tallyhouse.lakehouse.validation import BATCH_TRANSACTION_KEY, TRANSACTION_TYPES

_PADDING_CHARS = " \t\N{NO-BREAK SPACE}"


def repair_rejected(rejected: DataFrame) -> DataFrame:
    """Return one repaired transaction per ID and batch, listing the applied ``repairs``. Silver is not modified.

    Handles padded or plus-signed amounts, negative withdrawals, and transaction types with any casing or padding.
    Rows sharing an ID are deduplicated if they are identical after normalization. Values are never rounded or
    inferred: '1.000' could mean one or one thousand, so it stays rejected.
    """
    type_mapping = {name.lower(): name for name in TRANSACTION_TYPES}
    normalized_type = standardize_code(
        btrim("transaction_type", lit(_PADDING_CHARS)), type_mapping
    )
    candidates = rejected.where("is_valid_transaction_id").withColumn(
        "transaction_type", normalized_type
    )

    amount = col("amount")
    is_repairable = (
        col("is_valid_date")
        & col("transaction_type").isNotNull()
        & is_full_match(col("raw_amount"), f" *[+-]?{PLAIN_AMOUNT_PATTERN} *")
        & when(is_deposit(), amount > 0).otherwise(amount != 0)
    )
    payload = struct(
        "account_id",
        "created_date",
        F.abs(amount).alias("amount"),
        "currency",
        "transaction_type",
    )
    repair_conditions = {
        "AMOUNT_FORMAT": bool_or(col("raw_amount").rlike("[ +]")),
        "WITHDRAWAL_SIGN": bool_or(amount < 0),
        "TYPE_SPELLING": ~bool_and("is_valid_transaction_type"),
        "COPIES_DROPPED": count("*") > 1,
    }
    transactions = candidates.groupBy(*BATCH_TRANSACTION_KEY).agg(
        (
            (count_if(is_repairable) == count("*")) & (F.min(payload) == F.max(payload))
        ).alias("is_recoverable"),
        F.min(payload).alias("meaning"),
        count("*").alias("rejected_rows"),
        concat_matching_labels("|", repair_conditions).alias("repairs"),
    )
    return transactions.where("is_recoverable").select(
        *BATCH_TRANSACTION_KEY, "meaning.*", "rejected_rows", "repairs"
    )
