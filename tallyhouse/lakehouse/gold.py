"""Gold layer: aggregates of accepted transactions and an exception report for rejected ones.

Transactions are aggregated before any window function runs, so window partitions hold one row per day or
month, even for heavily skewed accounts or currencies.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    explode,
    expr,
    greatest,
    inline,
    lag,
    last_day,
    lead,
    least,
    lit,
    map_from_entries,
    nullif,
    sequence,
    struct,
    trim,
    when,
    zeroifnull,
)

from tallyhouse.errors import ParameterError
from tallyhouse.functions.moments import day_literal, month_start
from tallyhouse.functions.money import TOTAL_TYPE, cast_to_total, total, sum_if
from tallyhouse.lakehouse.postings import (
    get_account_postings,
    is_deposit,
    normalize_currency,
    signed_amount,
)
from tallyhouse.lakehouse.silver import SILVER, read_accepted
from tallyhouse.lakehouse.validation import RULES
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Snapshot, Transaction

BATCH_SUMMARY = "gold_batch_summary"
RUNNING_TOTALS = "gold_running_totals"
DAILY_SUMMARY = "gold_daily_summary"
ACCOUNT_BALANCES = "gold_account_balances"
MONTH_OVER_MONTH = "gold_month_over_month"
EXCEPTION_REPORT = "gold_exception_report"


def build_batch_summary(accepted_df: DataFrame) -> DataFrame:
    """Aggregate transaction counts and amounts by batch, business date, type and currency."""
    return (
        normalize_currency(accepted_df)
        .groupBy("batch_date", "created_date", "transaction_type", "currency")
        .agg(
            count("*").alias("transaction_count"), total("amount").alias("total_amount")
        )
    )


def build_daily_summary(accepted_df: DataFrame) -> DataFrame:
    """Aggregate deposits, withdrawals and active accounts by business date and currency."""
    return (
        normalize_currency(accepted_df)
        .groupBy("created_date", "currency")
        .agg(
            count_if(is_deposit()).alias("deposit_count"),
            count_if(~is_deposit()).alias("withdrawal_count"),
            sum_if(is_deposit(), "amount").alias("deposit_amount"),
            sum_if(~is_deposit(), "amount").alias("withdrawal_amount"),
            total(signed_amount()).alias("net_amount"),
            F.max("amount").alias("largest_amount"),
            count_distinct(nullif(trim("account_id"), lit(""))).alias(
                "active_accounts"
            ),
        )
    )


def build_account_balances(accepted_df: DataFrame) -> DataFrame:
    """Compute end-of-day balances per account and currency. Late-arriving rows count on their own business date."""
    daily_df = (
        get_account_postings(accepted_df)
        .groupBy("account_id", "currency", "created_date")
        .agg(
            count("*").alias("transaction_count"),
            total(signed_amount()).alias("net_amount"),
        )
    )
    cumulative_window = Window.partitionBy("account_id", "currency").orderBy(
        "created_date"
    )
    return daily_df.withColumn(
        "closing_balance", F.sum("net_amount").over(cumulative_window).cast(TOTAL_TYPE)
    )


def build_exception_report(validated_df: DataFrame) -> DataFrame:
    """Count rejected rows by batch, source file and reason, to show senders what to fix."""
    is_sole_reason = (
        expr(" + ".join(f"int(NOT {flag})" for flag in RULES.values())) == 1
    )
    reason_counts = [
        struct(
            lit(code).alias("reason"),
            count_if(~col(flag)).alias("rejected_rows"),
            count_if(~col(flag) & is_sole_reason).alias("sole_reason_rows"),
        )
        for code, flag in RULES.items()
    ]
    file_stats_df = validated_df.groupBy("batch_date", "source_file").agg(
        array(*reason_counts).alias("reasons"), count("*").alias("file_rows")
    )
    return (
        file_stats_df.select(
            "batch_date", "source_file", inline("reasons"), "file_rows"
        )
        .where("rejected_rows > 0")
        .withColumn("rejected_share", col("rejected_rows") / col("file_rows"))
    )


def build_month_over_month(accepted_df: DataFrame) -> DataFrame:
    """Compare monthly totals per currency and type with the previous calendar month, if it has data."""
    monthly_df = (
        normalize_currency(accepted_df)
        .groupBy(
            month_start("created_date").alias("month_start"),
            "currency",
            "transaction_type",
        )
        .agg(
            count("*").alias("transaction_count"), total("amount").alias("total_amount")
        )
    )
    month_window = Window.partitionBy("currency", "transaction_type").orderBy(
        "month_start"
    )
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    return (
        monthly_df.withColumn(
            "previous_amount",
            when(is_consecutive, lag("total_amount").over(month_window)),
        )
        .withColumn(
            "change_amount",
            (col("total_amount") - col("previous_amount")).cast(TOTAL_TYPE),
        )
        .withColumn(
            "change_ratio", expr("double(change_amount) / double(previous_amount)")
        )
    )


def _parse_month_range(first_month: date, last_month: date) -> tuple[date, date]:
    start_month = first_month.replace(day=1)
    end_month = last_month.replace(day=1)
    if start_month > end_month:
        raise ParameterError("The first month of the period is after its last.")
    return start_month, end_month


def build_monthly_statements(
    accepted_df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Build a statement per account, currency and month in the period, including months with no activity."""
    start_month, end_month = _parse_month_range(first_month, last_month)

    # Roll all earlier activity into the month before the period to get the opening balance.
    carry_forward_month = add_months(lit(start_month), -1)
    activity = struct(
        count("*").alias("transaction_count"),
        sum_if(is_deposit(), "amount").alias("deposits"),
        sum_if(~is_deposit(), "amount").alias("withdrawals"),
    )
    active_months_df = (
        get_account_postings(accepted_df)
        .withColumn(
            "month_start", greatest(month_start("created_date"), carry_forward_month)
        )
        .where(col("month_start") <= end_month)
        .groupBy("account_id", "currency", "month_start")
        .agg(activity.alias("activity"))
    )
    all_months_df = (
        active_months_df.groupBy("account_id", "currency")
        .agg(
            map_from_entries(collect_list(struct("month_start", "activity"))).alias(
                "by_month"
            )
        )
        .withColumn(
            "month_start",
            explode(
                sequence(carry_forward_month, lit(end_month), expr("INTERVAL 1 MONTH"))
            ),
        )
        .selectExpr(
            "account_id", "currency", "month_start", "by_month[month_start] AS activity"
        )
    )
    net_amount = cast_to_total(col("activity.deposits") - col("activity.withdrawals"))
    closing_balance = (
        F.sum(net_amount)
        .over(Window.partitionBy("account_id", "currency").orderBy("month_start"))
        .cast(TOTAL_TYPE)
    )
    return all_months_df.select(
        "account_id",
        "currency",
        "month_start",
        cast_to_total(closing_balance - net_amount).alias("opening_balance"),
        zeroifnull("activity.transaction_count").alias("transaction_count"),
        cast_to_total("activity.deposits").alias("deposit_amount"),
        cast_to_total("activity.withdrawals").alias("withdrawal_amount"),
        closing_balance.alias("closing_balance"),
    ).where(col("month_start") >= start_month)


def build_average_daily_balances(
    accepted_df: DataFrame, first_month: date = date.min, last_month: date | None = None
) -> DataFrame:
    """Compute each month's average and minimum end-of-day balance, used for interest and overdraft fees.

    Each balance is weighted by the days until the next one, which avoids generating rows for inactive days. An
    account starts in the month of its first transaction, with a balance of 0 on the preceding days. By default,
    all accounts are reported through the month of the latest transaction.
    """
    balances_df = build_account_balances(accepted_df)
    if last_month is None:
        balances_df = materialize(balances_df, "balances")
        last_month = max(
            balances_df.agg(F.max("created_date")).first()[0] or first_month,
            first_month,
        )
    start_month, end_month = map(
        day_literal, _parse_month_range(first_month, last_month)
    )
    account_window = Window.partitionBy("account_id", "currency").orderBy(
        "created_date"
    )
    intervals_df = balances_df.select(
        "account_id",
        "currency",
        col("closing_balance").alias("balance"),
        greatest("created_date", start_month).alias("since"),
        least(lead("created_date").over(account_window) - 1, last_day(end_month)).alias(
            "through"
        ),
    )
    max_month_offset = expr(
        "12 * (year(through) - year(since)) + month(through) - month(since)"
    )
    days_at_balance = expr(
        "datediff(least(through, last_day(month_start)), greatest(since, month_start)) + 1"
    )
    days_in_month = dayofmonth(last_day("month_start"))
    return (
        intervals_df.where("since <= through")
        .withColumn("months_on", explode(sequence(lit(0), max_month_offset)))
        .withColumn("month_start", add_months(month_start("since"), "months_on"))
        .withColumn("days", days_at_balance)
        .groupBy("account_id", "currency", "month_start")
        .agg(
            F.round(F.sum(col("balance") * col("days")) / days_in_month, 2)
            .cast(TOTAL_TYPE)
            .alias("average_balance"),
            least(F.min("balance"), when(F.sum("days") < days_in_month, 0)).alias(
                "lowest_balance"
            ),
            F.sum(expr("if(balance < 0, days, 0)")).alias("overdrawn_days"),
        )
    )


def build_customer_positions(
    accepted_df: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    """Aggregate balances by customer and currency. A joint account counts in full for each of its holders."""
    balances_df = (
        get_account_postings(accepted_df)
        .groupBy("account_id", "currency")
        .agg(total(signed_amount()).alias("net"))
    )
    holders_df = accounts_df.select("account_id", "customer_id").distinct()
    joint_flags_df = holders_df.groupBy("account_id").agg(
        (count("*") > 1).alias("is_joint")
    )
    return (
        lookup_join(
            holders_df,
            lookup_join(balances_df, joint_flags_df, ["account_id"]),
            ["account_id"],
        )
        .groupBy("customer_id", "currency")
        .agg(
            count("*").alias("account_count"),
            total("net").alias("balance"),
            sum_if(col("is_joint"), "net").alias("joint_balance"),
        )
    )


def write_reports(transaction: Transaction) -> None:
    """Rebuild the four Gold report tables from the published Silver batches."""
    accepted_df = read_accepted(transaction)
    reports = {
        DAILY_SUMMARY: build_daily_summary(accepted_df),
        ACCOUNT_BALANCES: build_account_balances(accepted_df),
        MONTH_OVER_MONTH: build_month_over_month(accepted_df),
        EXCEPTION_REPORT: build_exception_report(transaction.read(SILVER)),
    }
    run_concurrently(
        transaction.spark,
        [partial(transaction.replace, name, df) for name, df in reports.items()],
    )


def refresh_running_totals(
    transaction: Transaction,
    accepted_batch: DataFrame,
    batch_date: date,
    summary: DataFrame | None = None,
) -> None:
    """Incrementally apply one batch to the stored daily totals, without reading earlier transactions.

    Each daily total stores its per-batch subtotals. The batch's previous subtotals are replaced by its new ones,
    so the refresh is idempotent and independent of batch order. If ``summary`` (the batch's stored
    ``build_batch_summary`` output) is given, subtotals are computed from it instead of rescanning the batch.
    """
    if summary is None:
        source_df = normalize_currency(accepted_batch).withColumn(
            "transaction_count", lit(1)
        )
    else:
        source_df = summary.withColumnRenamed("total_amount", "amount")
    subtotals_df = source_df.groupBy(
        "created_date", "currency", day_literal(batch_date).alias("batch_date")
    ).agg(
        F.sum("transaction_count").alias("transaction_count"),
        total(signed_amount()).alias("net_amount"),
    )
    if transaction.has(RUNNING_TOTALS):
        existing_df = transaction.read(RUNNING_TOTALS).select(
            "created_date", "currency", inline("shares")
        )
        subtotals_df = subtotals_df.unionByName(
            existing_df.where(col("batch_date") != day_literal(batch_date))
        )
    totals_df = subtotals_df.groupBy("created_date", "currency").agg(
        F.sum("transaction_count").alias("transaction_count"),
        total("net_amount").alias("net_amount"),
        count("*").alias("contributing_batches"),
        F.max("batch_date").alias("last_batch_date"),
        collect_list(struct("batch_date", "transaction_count", "net_amount")).alias(
            "shares"
        ),
    )
    transaction.replace(RUNNING_TOTALS, totals_df)


def read_running_totals(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(RUNNING_TOTALS).drop("shares")
