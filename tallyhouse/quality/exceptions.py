"""Exception reports on transactions and accounts that need manual review, beyond those Silver validation rejects."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lit,
    try_multiply,
)

from tallyhouse.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from tallyhouse.functions.text import get_first_matching_label
from tallyhouse.lakehouse.postings import (
    get_account_postings,
    is_deposit,
    filter_with_account_id,
    with_account_problem,
)
from tallyhouse.lakehouse.validation import TRANSACTION_TYPES, parse_fields, trim_ids
from tallyhouse.operators.medians import with_median_and_deviation
from tallyhouse.sources.scratch import materialize


def find_unknown_accounts(
    bronze_df: DataFrame, accounts_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Find rows whose account is missing, unknown or not held by any known customer."""
    unmatched_df = with_account_problem(
        trim_ids(bronze_df), accounts_df, customers_df
    ).where("account_problem IS NOT NULL")
    return unmatched_df.selectExpr(
        "batch_date",
        "source_file",
        "transaction_id",
        "account_id",
        "account_problem AS reason",
    )


def find_non_positive_amounts(bronze_df: DataFrame) -> DataFrame:
    """Find zero and negative amounts. A negative withdrawal is just a signed amount; the rest are inconsistent."""
    non_positive_df = parse_fields(bronze_df).where(
        col("transaction_type").isin(*TRANSACTION_TYPES) & (col("amount") <= 0)
    )
    is_zero = col("amount") == 0
    finding = get_first_matching_label(
        {
            "ZERO_AMOUNT": is_zero,
            "NEGATIVE_DEPOSIT": is_deposit(),
            "SIGNED_WITHDRAWAL": lit(True),
        }
    )
    return non_positive_df.select(
        "batch_date", "transaction_id", "transaction_type", "amount"
    ).withColumns({"finding": finding, "is_consistent": ~is_zero & ~is_deposit()})


def find_amount_outliers(
    accepted_df: DataFrame, min_rows: int = 20, mad_threshold: int = 10
) -> DataFrame:
    """Find amounts over ``mad_threshold`` median absolute deviations (MAD) above their account and currency's median.

    Unlike the mean and standard deviation, the median and MAD are robust to outliers. Groups with fewer than
    ``min_rows`` transactions are skipped because they have no reliable baseline.
    """
    group_columns = ["account_id", "currency"]
    output_columns = ["batch_date", "transaction_id", *group_columns]
    postings_df = get_account_postings(accepted_df).selectExpr(
        *output_columns, "bigint(amount * 100) AS cents"
    )
    with_stats_df = with_median_and_deviation(
        materialize(postings_df, "postings"), group_columns, "cents"
    )

    def cents_to_amount(cents_column: str) -> Column:
        return (col(cents_column) * lit(Decimal("0.01"))).cast(AMOUNT_TYPE)

    is_outlier = col("cents") - col("median") > try_multiply(
        "deviation", lit(mad_threshold)
    )
    return with_stats_df.where((col("row_count") >= min_rows) & is_outlier).select(
        *output_columns,
        cents_to_amount("cents").alias("amount"),
        cents_to_amount("median").alias("median_amount"),
        cents_to_amount("deviation").alias("median_deviation"),
    )


def find_double_postings(accepted_df: DataFrame) -> DataFrame:
    """Find postings with identical content but different ids, which id-based deduplication cannot catch.

    ``excess_amount`` is the amount over-posted if they are really a single transaction.
    """
    match_columns = [
        "account_id",
        "currency",
        "created_date",
        "transaction_type",
        "amount",
    ]
    deduplicated_df = (
        get_account_postings(accepted_df)
        .select(*match_columns, "transaction_id")
        .distinct()
    )
    id_counts_df = deduplicated_df.groupBy(*match_columns).agg(
        count("*").alias("transaction_ids"),
        F.min("transaction_id").alias("first_transaction_id"),
        F.max("transaction_id").alias("last_transaction_id"),
    )
    excess_amount = col("amount") * (col("transaction_ids") - 1)
    return id_counts_df.where("transaction_ids > 1").withColumn(
        "excess_amount", excess_amount.cast(TOTAL_TYPE)
    )


def find_dormant_accounts(
    accepted_df: DataFrame,
    accounts_df: DataFrame,
    as_of: Column,
    max_inactive_days: int = 90,
) -> DataFrame:
    """Find known accounts with no accepted transaction for more than ``max_inactive_days``, or none at all."""
    last_activity_df = (
        filter_with_account_id(accepted_df)
        .groupBy("account_id")
        .agg(F.max("created_date").alias("last_activity_date"))
    )
    return (
        accounts_df.groupBy("account_id")
        .agg(count_distinct("customer_id").alias("holders"))
        .join(last_activity_df, "account_id", "left")
        .withColumn("quiet_days", datediff(as_of, "last_activity_date"))
        .where(col("quiet_days").isNull() | (col("quiet_days") > max_inactive_days))
    )
