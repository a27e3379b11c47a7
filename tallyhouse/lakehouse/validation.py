"""Validation rules for Bronze transactions. Each batch is validated independently."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    lit,
    trim,
    when,
)

from tallyhouse.functions.parsing import (
    PLAIN_AMOUNT_PATTERN,
    is_full_match,
    parse_amount,
    parse_date,
)
from tallyhouse.functions.text import get_matching_labels
from tallyhouse.operators.groups import filter_unique_keys, with_group_size

DEPOSIT, WITHDRAWAL = "Deposit", "Withdrawal"
TRANSACTION_TYPES = (DEPOSIT, WITHDRAWAL)

ACCEPTED, REJECTED = "accepted", "rejected"

# Maps each rejection reason code to its rule's flag column, in reporting order.
RULES = {
    "INVALID_DATE": "is_valid_date",
    "INVALID_AMOUNT": "is_valid_amount",
    "INVALID_TRANSACTION_TYPE": "is_valid_transaction_type",
    "DUPLICATE_TRANSACTION_ID": "is_unique_transaction_id",
    "INVALID_TRANSACTION_ID": "is_valid_transaction_id",
}
FIELD_FLAGS = ("is_valid_date", "is_valid_amount", "is_valid_transaction_type")
VALID_FIELDS_CONDITION = " AND ".join(FIELD_FLAGS)

# A transaction ID must be unique within its batch.
BATCH_TRANSACTION_KEY = ("transaction_id", "batch_date")

# The last field of a source line may include a trailing line terminator.
_VALID_AMOUNT_PATTERN = rf"{PLAIN_AMOUNT_PATTERN}\r?\n?"


def trim_ids(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("transaction_id", trim("transaction_id"))


def drop_missing_ids(bronze: DataFrame) -> DataFrame:
    """Trim transaction IDs and drop rows whose ID is null or empty."""
    return trim_ids(bronze).where(col("transaction_id") != "")


def parse_values(bronze: DataFrame) -> DataFrame:
    """Parse the amount and date and trim the transaction type. ``raw_amount`` preserves the original amount."""
    return bronze.withColumns(
        {
            "created_date": parse_date(col("created_date")),
            "amount": parse_amount(col("amount")),
            "raw_amount": col("amount"),
            "transaction_type": trim("transaction_type"),
        }
    )


def parse_fields(bronze: DataFrame) -> DataFrame:
    return parse_values(trim_ids(bronze))


def validate_fields(parsed: DataFrame) -> DataFrame:
    """Add a flag column for each row-level rule. A null field fails its rule."""
    rules = {
        "is_valid_date": col("created_date") <= col("batch_date"),
        "is_valid_amount": (col("amount") > 0)
        & is_full_match(col("raw_amount"), _VALID_AMOUNT_PATTERN),
        "is_valid_transaction_type": col("transaction_type").isin(*TRANSACTION_TYPES),
        "is_valid_transaction_id": col("transaction_id") != "",
    }
    return parsed.withColumns(
        {flag: coalesce(condition, lit(False)) for flag, condition in rules.items()}
    )


def add_validation_result(flagged: DataFrame) -> DataFrame:
    """Derive the validation result and rejection reasons from the field flags and ``transaction_id_count``.

    All rows with a duplicate ID are rejected because there is no way to tell which one is correct.
    """
    return flagged.withColumn(
        "is_unique_transaction_id", col("transaction_id_count") == 1
    ).withColumns(
        {
            "is_valid_record": expr(" AND ".join(RULES.values())),
            "rejection_reasons": get_matching_labels(
                {code: ~col(flag) for code, flag in RULES.items()}
            ),
        }
    )


def validate(bronze: DataFrame) -> DataFrame:
    """Return all Bronze rows with parsed fields, per-rule flags, the validation result and rejection reasons."""
    with_id_counts = with_group_size(
        trim_ids(bronze), BATCH_TRANSACTION_KEY, "transaction_id_count"
    )
    return add_validation_result(validate_fields(parse_values(with_id_counts)))


def with_dataset(validated: DataFrame) -> DataFrame:
    """Add each row's target ``dataset``. Rows where ``is_valid_record`` is false or null are rejected."""
    return validated.withColumn(
        "dataset", when(col("is_valid_record"), ACCEPTED).otherwise(REJECTED)
    )


def split_datasets(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted and rejected DataFrames. Every row appears in exactly one."""
    labeled = with_dataset(validated)
    return labeled.where(col("dataset") == ACCEPTED), labeled.where(
        col("dataset") == REJECTED
    )


def with_joined_reasons(validated: DataFrame) -> DataFrame:
    """Join the rejection reasons into a pipe-delimited string for reports, empty for accepted rows."""
    return validated.withColumn(
        "rejection_reasons", array_join("rejection_reasons", "|")
    )


def filter_accepted(bronze: DataFrame) -> DataFrame:
    """Return only the parsed rows that ``validate`` accepts. Skipping rejection reasons saves a scan and a join.

    Rows are parsed and the transaction type is integer-encoded first to reduce shuffle size. Invalid rows are still
    shuffled, with only their key populated, because a valid row with the same ID must be rejected as a duplicate.
    """
    types = lit(list(TRANSACTION_TYPES))
    flagged = validate_fields(parse_values(drop_missing_ids(bronze))).withColumns(
        {
            "is_sound": expr(VALID_FIELDS_CONDITION),
            "type_no": array_position(types, col("transaction_type")),
        }
    )
    value_columns = [
        name
        for name in (*bronze.columns, "type_no")
        if name not in (*BATCH_TRANSACTION_KEY, "transaction_type")
    ]
    projected = flagged.selectExpr(
        *BATCH_TRANSACTION_KEY,
        *(f"if(is_sound, {name}, NULL) AS {name}" for name in value_columns),
    )
    accepted = filter_unique_keys(projected, BATCH_TRANSACTION_KEY).where(
        "type_no IS NOT NULL"
    )
    decoded = accepted.withColumn(
        "transaction_type", element_at(types, col("type_no").cast("int"))
    )
    return decoded.select(*bronze.columns)
