"""Lakehouse jobs, each fully recomputed from the input tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.lakehouse import (
    current,
    gold,
    postings,
    release,
    repairs,
    silver,
    validation,
)
from tallyhouse.lakehouse.inputs import (
    read_accepted_batches,
    read_accepted_transactions,
    raw_transactions,
    create_bronze_store,
)
from tallyhouse.sources.archive import restore_deliveries
from tallyhouse.sources.landing import RECORD_COLUMNS, Landing
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import SCHEMAS, read_table
from tallyhouse.warehouse.model import read_latest_extract

_TYPED_FIELDS = ["transaction_id", "account_id", "created_date", "amount", "raw_amount"]


def silver_parse_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Bronze rows with the amount and date parsed and the transaction ID and type trimmed."""
    parsed = validation.parse_fields(raw_transactions(spark, data_dir))
    return parsed.select(
        *_TYPED_FIELDS, "currency", "transaction_type", "source_file", "batch_date"
    )


def silver_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Bronze rows with per-rule flags, the validation result and rejection reasons."""
    return validation.with_joined_reasons(
        validation.validate(raw_transactions(spark, data_dir))
    ).select(
        *_TYPED_FIELDS,
        "transaction_type",
        "batch_date",
        *validation.FIELD_FLAGS,
        "transaction_id_count",
        "is_unique_transaction_id",
        "is_valid_transaction_id",
        "is_valid_record",
        "rejection_reasons",
    )


def silver_recoverable_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected transactions that can be repaired automatically, with the repairs applied to each."""
    _, rejected = validation.split_datasets(
        validation.validate(raw_transactions(spark, data_dir))
    )
    return repairs.repair_rejected(rejected)


def currency_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted transactions with a normalized currency code, currency status and USD amount."""
    return postings.convert_to_usd(
        read_accepted_transactions(spark, data_dir),
        read_table(spark, data_dir, "currencies"),
    )


def gold_monthly_statements(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2026, 3, 1),
    last_month: date = date(2026, 8, 1),
) -> DataFrame:
    """Build monthly statements with opening and closing balances for every account."""
    return gold.build_monthly_statements(
        read_accepted_transactions(spark, data_dir), first_month, last_month
    )


def gold_average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average and minimum end-of-day balance and days overdrawn per account and month."""
    return gold.build_average_daily_balances(
        read_accepted_transactions(spark, data_dir)
    )


def gold_customer_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate account balances by customer."""
    return gold.build_customer_positions(
        read_accepted_transactions(spark, data_dir),
        read_table(spark, data_dir, "accounts"),
    )
