"""Streaming jobs for Bronze transactions and ledger postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    datediff,
    expr,
    lit,
    min_by,
    trim,
)

from tallyhouse.functions.moments import week_start
from tallyhouse.functions.money import total, sum_if
from tallyhouse.lakehouse.postings import is_deposit, normalize_currency
from tallyhouse.lakehouse.validation import (
    FIELD_FLAGS,
    VALID_FIELDS_CONDITION,
    BATCH_TRANSACTION_KEY,
    add_validation_result,
    validate_fields,
    drop_missing_ids,
    parse_fields,
    with_joined_reasons,
)
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.snapshots import get_load_times
from tallyhouse.operators.upsert import add_up
from tallyhouse.sources.landing import RECORD_COLUMNS
from tallyhouse.sources.merged import MergeOnReadTable
from tallyhouse.sources.store import TableStore, Transaction
from tallyhouse.streaming.sinks import LiveTable, StreamJob

SEEN_IDS = "seen_ids"
VALIDATION_COUNTS = "verdict_counts"
FIRST_DELIVERIES = "first_sends"
BALANCES = MergeOnReadTable("live_balances", ["account_id"], add_up)
WEEKLY_TOTALS = LiveTable("weekly_totals", ["week_start", "currency"])

ALLOWED_LATENESS_DAYS = 30

# Validation flags that depend only on the row itself.
_ROW_LEVEL_FLAGS = (*FIELD_FLAGS, "is_valid_transaction_id")


def count_verdicts(bronze: DataFrame, store: TableStore) -> StreamJob:
    """Build a job that maintains row counts per batch and list of rejection reasons.

    A duplicate ID also retracts the validation result of its first occurrence. Each row's ID and flags are
    therefore stored by batch, and each micro-batch looks up its IDs in the affected batches.
    """

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        prior_snapshot = store.snapshot(transaction.version)
        new_df = transaction.append(SEEN_IDS, batch_df, by_batch=True)
        seen_df = new_df.limit(0)
        if prior_snapshot.has(SEEN_IDS):
            seen_df = semi_join(
                prior_snapshot.read(SEEN_IDS, get_load_times(new_df, "batch_date")),
                new_df,
                BATCH_TRANSACTION_KEY,
            )
        deltas_df = _validation_count_deltas(new_df, seen_df)
        counts_df = deltas_df.unionByName(
            transaction.read_or_empty(VALIDATION_COUNTS, deltas_df.schema)
        )
        transaction.replace(
            VALIDATION_COUNTS,
            add_up(counts_df, ["batch_date", "rejection_reasons"]).where(
                "row_count > 0"
            ),
        )

    return StreamJob(
        validate_fields(parse_fields(bronze)).select(
            *BATCH_TRANSACTION_KEY, *_ROW_LEVEL_FLAGS
        ),
        store,
        VALIDATION_COUNTS,
        write_batch,
    )


def _validation_count_deltas(new_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Compute the change in each validation count. ``seen_df`` holds earlier occurrences of the IDs in ``new_df``.

    Every new row is first counted as a duplicate. Rows with a unique ID are then reclassified as unique,
    and earlier rows whose ID is no longer unique are reclassified as duplicates.
    """
    combined_df = new_df.withColumn("is_new", lit(True)).unionByName(
        seen_df.withColumn("is_new", lit(False))
    )
    ids_df = combined_df.groupBy(*BATCH_TRANSACTION_KEY).agg(
        expr("int(count(*) = 1) - int(count_if(NOT is_new) = 1) AS moved"),
        *(min_by(flag, "is_new").alias(flag) for flag in _ROW_LEVEL_FLAGS),
    )
    group_cols = ["batch_date", *_ROW_LEVEL_FLAGS]
    provisional_df = new_df.selectExpr(
        *group_cols, "2 AS transaction_id_count", "1 AS row_count"
    )
    adjustments_df = ids_df.where("moved <> 0").selectExpr(
        *group_cols,
        "stack(2, 1, moved, 2, -moved) AS (transaction_id_count, row_count)",
    )
    grouped = provisional_df.unionByName(adjustments_df).groupBy(
        *group_cols, "transaction_id_count"
    )
    deltas_df = with_joined_reasons(
        add_validation_result(grouped.agg(F.sum("row_count").alias("row_count")))
    )
    return deltas_df.select("batch_date", "rejection_reasons", "row_count")


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires 'update' output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation reduces them before
    the shuffle. ``current_timestamp`` is constant within a micro-batch and returns the same value on replay.
    """
    grouped = df.withColumn("_arrival", current_timestamp()).groupBy(*df.columns)
    return (
        grouped.agg(expr("min(_arrival) = max(_arrival) AS _is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def drop_resends(bronze: DataFrame, store: TableStore) -> StreamJob:
    """Build a job that appends each record once, dropping duplicates however late they arrive. Amendments are kept."""
    df = (
        drop_missing_ids(bronze)
        .withColumn("transaction_type", trim("transaction_type"))
        .select(*RECORD_COLUMNS)
    )

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.append_merging(FIRST_DELIVERIES, batch_df)

    return StreamJob(
        _deduplicate_stream(df), store, FIRST_DELIVERIES, write_batch, "update"
    )


def keep_balances(ledger: DataFrame, store: TableStore) -> StreamJob:
    """Build a job that maintains each account's balance. Duplicate postings are counted once."""
    amount = col("amount")

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        deltas_df = batch_df.groupBy("account_id").agg(
            count("*").alias("posting_count"),
            sum_if(amount > 0, amount).alias("inflow"),
            sum_if(amount < 0, -amount).alias("outflow"),
            total(amount).alias("balance"),
        )
        BALANCES.upsert(transaction, deltas_df)

    postings_df = _deduplicate_stream(
        ledger.select("transaction_id", "account_id", "amount")
    )
    return StreamJob(postings_df, store, BALANCES.name, write_batch, "update")


def keep_weekly_totals(
    bronze: DataFrame,
    store: TableStore,
    allowed_lateness_days: int = ALLOWED_LATENESS_DAYS,
) -> StreamJob:
    """Build a job that maintains totals per business-date week and currency for rows that pass field validation.

    Lateness is measured against each row's batch date. Rows over the limit are counted but excluded from totals.
    """
    valid_df = normalize_currency(
        validate_fields(parse_fields(bronze)).where(VALID_FIELDS_CONDITION)
    )
    is_on_time = datediff("batch_date", "created_date") <= allowed_lateness_days
    weekly_df = valid_df.groupBy(
        week_start("created_date").alias("week_start"), "currency"
    ).agg(
        count_if(is_on_time).alias("transaction_count"),
        sum_if(is_on_time & is_deposit(), "amount").alias("deposit_amount"),
        sum_if(is_on_time & ~is_deposit(), "amount").alias("withdrawal_amount"),
        count_if(~is_on_time).alias("too_late_rows"),
    )
    return WEEKLY_TOTALS.kept_by(weekly_df, store)
