"""Delivery reports: batch inventory, duplicates, amendments, corrections and late arrivals.

Window functions here run over one row per transaction id and batch, or one row per day of lag, never over the
raw transactions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    lag,
    struct,
    when,
)

from tallyhouse.functions.text import concat_matching_labels
from tallyhouse.lakehouse.postings import signed_amount
from tallyhouse.lakehouse.validation import (
    VALID_FIELDS_CONDITION,
    BATCH_TRANSACTION_KEY,
    filter_accepted,
    validate_fields,
    drop_missing_ids,
    parse_values,
    trim_ids,
)
from tallyhouse.operators.groups import find_duplicate_keys
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.medians import percentile_of_ranked, with_ranks
from tallyhouse.operators.snapshots import get_load_times
from tallyhouse.sources.tables import local_table

# Non-key columns compared to tell whether two records have the same content.
CONTENT_COLUMNS = [
    "account_id",
    "created_date",
    "amount",
    "currency",
    "transaction_type",
]


def batch_inventory(bronze_df: DataFrame) -> DataFrame:
    """Summarize row counts, file counts and ingestion times per batch, flagging batches loaded after a later one."""
    file_stats_df = bronze_df.groupBy("batch_date", "source_file").agg(
        count("*").alias("size"),
        F.min("ingested_at_utc").alias("first"),
        F.max("ingested_at_utc").alias("last"),
    )
    batch_stats_df = file_stats_df.groupBy("batch_date").agg(
        F.sum("size").alias("row_count"),
        count("*").alias("source_files"),
        F.max("size").alias("largest_file_rows"),
        F.min("first").alias("first_ingested_at"),
        F.max("last").alias("last_ingested_at"),
    )
    # An unpartitioned window is safe here because there is only one row per batch date.
    running_min_ingested_at = F.min("first_ingested_at").over(
        Window.orderBy(desc("batch_date"))
    )
    return batch_stats_df.withColumn(
        "is_out_of_order", running_min_ingested_at < col("first_ingested_at")
    )


def duplicates_within_batches(bronze_df: DataFrame) -> DataFrame:
    """Find duplicate ids within each batch. One variant means exact duplicates; more mean conflicting records."""
    trimmed_df = trim_ids(bronze_df)
    duplicates_df = lookup_join(
        trimmed_df,
        find_duplicate_keys(trimmed_df, BATCH_TRANSACTION_KEY),
        BATCH_TRANSACTION_KEY,
    )
    counts_df = duplicates_df.groupBy(*BATCH_TRANSACTION_KEY, "row_count").agg(
        count_distinct(struct(*CONTENT_COLUMNS)).alias("variants"),
        count_distinct("source_file").alias("source_files"),
    )
    return counts_df.selectExpr(
        "batch_date",
        "coalesce(transaction_id, '') AS transaction_id",
        "transaction_id IS NULL AS is_null_id",
        "row_count",
        "variants",
        "source_files",
    )


def duplicates_across_batches(bronze_df: DataFrame) -> DataFrame:
    """Find the ids in each batch that appeared in an earlier batch, and flag exact resends."""
    transactions_df = drop_missing_ids(bronze_df)
    batch_ranges_df = transactions_df.groupBy("transaction_id").agg(
        F.min("batch_date").alias("first_batch_date"),
        F.max("batch_date").alias("last_batch_date"),
    )
    resent_df = lookup_join(
        transactions_df,
        batch_ranges_df.where("first_batch_date < last_batch_date"),
        ["transaction_id"],
    )
    variants_df = resent_df.groupBy(
        *BATCH_TRANSACTION_KEY, "first_batch_date", *CONTENT_COLUMNS
    ).agg(count("*").alias("size"))
    first_seen_date = F.min("batch_date").over(
        Window.partitionBy("transaction_id", *CONTENT_COLUMNS)
    )
    per_batch_df = (
        variants_df.withColumn("is_known", first_seen_date < col("batch_date"))
        .groupBy(*BATCH_TRANSACTION_KEY, "first_batch_date")
        .agg(
            F.sum("size").alias("row_count"),
            bool_and("is_known").alias("is_exact_resend"),
        )
    )
    previous_date = lag("batch_date").over(
        Window.partitionBy("transaction_id").orderBy("batch_date")
    )
    return per_batch_df.select(
        *BATCH_TRANSACTION_KEY,
        "first_batch_date",
        previous_date.alias("previous_batch_date"),
        "row_count",
        "is_exact_resend",
    ).where(col("previous_batch_date").isNotNull())


def find_amendments(accepted_df: DataFrame) -> DataFrame:
    """Find accepted rows that supersede an earlier version, with the changed columns and double-counted amount.

    Gold sums every accepted row, so the signed ``superseded_amount`` must be subtracted to correct its totals.
    """
    version_struct = struct(
        "batch_date", *CONTENT_COLUMNS, signed_amount().alias("signed_amount")
    )
    version_window = Window.partitionBy("transaction_id").orderBy("batch_date")
    changed_columns = concat_matching_labels(
        "|", {name: expr(f"NOT before.{name} <=> {name}") for name in CONTENT_COLUMNS}
    )
    return (
        accepted_df.withColumn("before", lag(version_struct).over(version_window))
        .where(col("before").isNotNull())
        .select(
            *BATCH_TRANSACTION_KEY,
            col("before.batch_date").alias("superseded_batch_date"),
            changed_columns.alias("changed_columns"),
            col("before.currency").alias("superseded_currency"),
            col("before.signed_amount").alias("superseded_amount"),
        )
    )


def find_corrections(bronze_df: DataFrame) -> DataFrame:
    """Return each id that was ever rejected, with the first later batch that accepted it, if any."""
    is_accepted = (count("*") == 1) & bool_and(expr(VALID_FIELDS_CONDITION))
    rejection_counts_df = (
        validate_fields(parse_values(drop_missing_ids(bronze_df)))
        .groupBy(*BATCH_TRANSACTION_KEY)
        .agg(when(is_accepted, 0).otherwise(count("*")).alias("rejected"))
    )
    rejected_date = when(col("rejected") > 0, col("batch_date"))
    first_rejected_date = F.min(rejected_date).over(
        Window.partitionBy("transaction_id")
    )
    corrected_date = expr(
        "if(rejected = 0 AND batch_date > first_rejected_batch, batch_date, NULL)"
    )
    return (
        rejection_counts_df.withColumn("first_rejected_batch", first_rejected_date)
        .where(col("first_rejected_batch").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.sum("rejected").alias("rejected_rows"),
            F.min("first_rejected_batch").alias("first_rejected_batch"),
            F.min(corrected_date).alias("corrected_batch"),
        )
        .withColumn(
            "days_to_correct", datediff("corrected_batch", "first_rejected_batch")
        )
    )


def profile_late_arrivals(bronze_df: DataFrame) -> DataFrame:
    """Profile the arrival lag of accepted rows per batch. Rows created on or before the previous batch date are late."""
    batch_dates = get_load_times(bronze_df, "batch_date")
    previous_batches_df = local_table(
        bronze_df.sparkSession,
        zip(batch_dates, [None, *batch_dates]),
        "batch_date date, previous_batch date",
    )
    daily_counts_df = (
        filter_accepted(bronze_df)
        .groupBy("batch_date", "created_date")
        .agg(count("*").alias("size"))
    )
    ranked_df = with_ranks(
        daily_counts_df.withColumn("lag", datediff("batch_date", "created_date")),
        ["batch_date"],
        "lag",
        "size",
    )
    is_late = col("created_date") <= col("previous_batch")
    return (
        ranked_df.join(previous_batches_df, "batch_date")
        .groupBy("batch_date")
        .agg(
            F.sum("size").alias("accepted_rows"),
            F.sum(when(is_late, col("size")).otherwise(0)).alias("late_rows"),
            count_if(is_late).alias("restated_days"),
            percentile_of_ranked("lag", 50).alias("median_lag_days"),
            percentile_of_ranked("lag", 99).alias("p99_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )
