"""Prepare accepted transactions for aggregation, with normalized account IDs and currencies and signed amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, trim, upper, when

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.functions.text import get_first_matching_label
from tallyhouse.lakehouse.validation import DEPOSIT
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.screening import bloom_filter_join
from tallyhouse.sources.scratch import materialize


def is_deposit() -> Column:
    return col("transaction_type") == DEPOSIT


def signed_amount() -> Column:
    """Return the amount for deposits and the negated amount for withdrawals."""
    return when(is_deposit(), col("amount")).otherwise(-col("amount"))


def normalize_currency(df: DataFrame) -> DataFrame:
    """Trim and uppercase the currency code. A null code becomes '', so its rows are still counted."""
    return df.withColumn("currency", coalesce(upper(trim("currency")), lit("")))


def filter_with_account_id(df: DataFrame) -> DataFrame:
    """Trim the account ID and drop rows where it is null or empty. Does not check that the account exists."""
    return df.withColumn("account_id", trim("account_id")).where(
        col("account_id") != ""
    )


def get_account_postings(accepted_df: DataFrame) -> DataFrame:
    return normalize_currency(filter_with_account_id(accepted_df))


def with_account_problem(
    df: DataFrame,
    accounts_df: DataFrame,
    customers_df: DataFrame,
    source: DataFrame | None = None,
) -> DataFrame:
    """Trim the account ID and set ``account_problem`` if it is missing, unknown or has no known holder.

    Each distinct ID is validated once and only invalid IDs are joined back, avoiding skew on high-volume accounts.
    If ``df`` is derived from a ``source`` that is cheaper to scan, the IDs are read from ``source`` instead.
    """
    account_id = trim("account_id").alias("account_id")
    account_ids_df = (df if source is None else source).select(account_id).distinct()
    invalid_df = materialize(
        _find_invalid_accounts(account_ids_df, accounts_df, customers_df),
        "faulty-accounts",
    )
    return bloom_filter_join(
        df.withColumn("account_id", account_id), invalid_df, ["account_id"]
    )


def _find_invalid_accounts(
    account_ids_df: DataFrame, accounts_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    known_customers_df = (
        customers_df.select("customer_id").distinct().withColumn("is_known", lit(True))
    )
    known_accounts_df = (
        lookup_join(accounts_df, known_customers_df, ["customer_id"], "left")
        .groupBy("account_id")
        .agg((count("is_known") > 0).alias("has_known_holder"))
    )
    problem_code = get_first_matching_label(
        {
            "MISSING_ACCOUNT_ID": expr("coalesce(account_id, '') = ''"),
            "UNKNOWN_ACCOUNT": col("has_known_holder").isNull(),
            "UNKNOWN_CUSTOMER": ~col("has_known_holder"),
        }
    )
    joined_df = lookup_join(account_ids_df, known_accounts_df, ["account_id"], "left")
    return joined_df.select("account_id", problem_code.alias("account_problem")).where(
        "account_problem IS NOT NULL"
    )


def with_currency_status(df: DataFrame, currencies_df: DataFrame) -> DataFrame:
    """Normalize the currency, and add its ``currency_status`` and ``usd_rate``."""
    joined_df = normalize_currency(df).join(
        currencies_df, col("currency") == col("currency_code"), "left"
    )
    status = get_first_matching_label(
        {
            "MISSING": col("currency") == "",
            "UNKNOWN": col("currency_code").isNull(),
            "SUPPORTED": col("is_supported"),
            "UNSUPPORTED": ~col("is_supported"),
        }
    )
    return joined_df.withColumn("currency_status", status).drop(
        "currency_code", "is_supported"
    )


def convert_to_usd(accepted_df: DataFrame, currencies_df: DataFrame) -> DataFrame:
    """Return each transaction with its ``currency_status`` and, for supported currencies, its ``usd_amount``."""
    usd_amount = F.round(col("amount") * col("usd_rate"), 2).cast(TOTAL_TYPE)
    return with_currency_status(accepted_df, currencies_df).select(
        "batch_date",
        "transaction_id",
        "amount",
        "currency",
        "currency_status",
        when(col("currency_status") == "SUPPORTED", usd_amount).alias("usd_amount"),
    )
