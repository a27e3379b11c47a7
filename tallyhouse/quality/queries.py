"""Entry points that run the data quality reports on the input tables in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.lakehouse.inputs import read_accepted_transactions, raw_transactions
from tallyhouse.quality import (
    completeness,
    deliveries,
    exceptions,
    expectations,
    integrity,
    monitoring,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.warehouse.dimensions import DIM_CUSTOMER
from tallyhouse.warehouse.model import read_latest_extract


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique key violations in each table."""
    return expectations.audit_keys(partial(read_table, spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count child rows that reference a missing parent."""
    return expectations.audit_foreign_keys(partial(read_table, spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in every source column."""
    return expectations.audit_nulls(partial(read_table, spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values of categorical columns that are outside their allowed domain."""
    return expectations.audit_domains(partial(read_table, spark, data_dir))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check string columns against their declared maximum lengths."""
    return expectations.audit_lengths(partial(read_table, spark, data_dir))


def check_one_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers in the legacy dimension that do not have exactly one current version."""
    return integrity.current_version_report(
        read_table(spark, data_dir, "legacy_dim_customer"), DIM_CUSTOMER
    )


def check_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps and invalid intervals in the legacy customer dimension."""
    return integrity.interval_report(
        read_table(spark, data_dir, "legacy_dim_customer"), DIM_CUSTOMER
    )


def batch_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Bronze batches and flag those loaded out of order."""
    return deliveries.batch_inventory(raw_transactions(spark, data_dir))


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction ids duplicated within a batch."""
    return deliveries.duplicates_within_batches(raw_transactions(spark, data_dir))


def cross_batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction ids already delivered in an earlier batch."""
    return deliveries.duplicates_across_batches(raw_transactions(spark, data_dir))


def transaction_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted transactions that supersede an earlier version, with the amounts double-counted in Gold."""
    return deliveries.find_amendments(read_accepted_transactions(spark, data_dir))


def rejected_then_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how soon rejected transactions were corrected."""
    return deliveries.find_corrections(raw_transactions(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving data per batch to show how far back reports must be restated."""
    return deliveries.profile_late_arrivals(raw_transactions(spark, data_dir))


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of serial transaction numbers that were never delivered."""
    return completeness.find_id_gaps(raw_transactions(spark, data_dir))


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the currency, type, amount and age distributions between consecutive batches."""
    return completeness.measure_drift(raw_transactions(spark, data_dir))


def account_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose account is missing, unknown or without a current customer."""
    accounts_df = read_table(spark, data_dir, "accounts")
    customers_df = read_latest_extract(spark, data_dir, "src_customers")
    return exceptions.find_unknown_accounts(
        raw_transactions(spark, data_dir), accounts_df, customers_df
    )


def sign_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check zero and negative amounts against their transaction type."""
    return exceptions.find_non_positive_amounts(raw_transactions(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted transactions that are unusually large for their account."""
    return exceptions.find_amount_outliers(read_accepted_transactions(spark, data_dir))


def suspected_double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted transactions with identical content but different ids."""
    return exceptions.find_double_postings(read_accepted_transactions(spark, data_dir))


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known accounts that have been inactive for more than 90 days as of the latest batch."""
    latest_batch_date = (
        raw_transactions(spark, data_dir).select(F.max("batch_date")).scalar()
    )
    accounts_df = read_table(spark, data_dir, "accounts")
    return exceptions.find_dormant_accounts(
        read_accepted_transactions(spark, data_dir), accounts_df, latest_batch_date
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts and transaction ids."""
    return monitoring.estimate_distinct_counts(raw_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of accepted amounts."""
    return monitoring.estimate_amount_quantiles(
        read_accepted_transactions(spark, data_dir)
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which accounts have at least 0.5% of the rows with an account id."""
    return monitoring.find_heavy_hitter_accounts(raw_transactions(spark, data_dir))


def approx_seen_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ids in the latest batch that may have been delivered before."""
    return monitoring.bloom_check_latest_batch(raw_transactions(spark, data_dir))
