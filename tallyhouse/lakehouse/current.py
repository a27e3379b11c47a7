"""Maintain the latest row per transaction across all batches, deduplicating resent and amended transactions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.functions.moments import day_literal
from tallyhouse.functions.text import TextComparison
from tallyhouse.lakehouse.silver import SILVER, read_accepted
from tallyhouse.operators.joins import union_all, semi_join
from tallyhouse.operators.screening import screen
from tallyhouse.operators.upsert import columns_differ_sql, keep_latest
from tallyhouse.sources.landing import RECORD_COLUMNS
from tallyhouse.sources.merged import MergeOnReadTable
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore, Transaction


def _get_latest_accepted(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the latest batch date for each key, breaking ties by the most recent merge.

    A row with a null batch date is a tombstone that deletes all previously merged rows for its key.
    """
    last_tombstone_merge_no = F.max(expr("if(batch_date IS NULL, merge_no, 0)")).over(
        Window.partitionBy(*keys)
    )
    active_df = rows.withColumn("_since", last_tombstone_merge_no).where(
        "batch_date IS NOT NULL AND merge_no >= _since"
    )
    return keep_latest(
        active_df.drop("_since"),
        keys,
        "struct(batch_date, merge_no)",
        earliest=["first_batch_date"],
    )


CURRENT = MergeOnReadTable(
    "silver_current", ["transaction_id"], _get_latest_accepted, internal=["merge_no"]
)
_VALUE_COLUMNS = [column for column in RECORD_COLUMNS if column not in CURRENT.keys]


def merge_batch(store: TableStore, accepted_df: DataFrame) -> None:
    """Upsert one batch's accepted rows. A late-arriving or replayed batch never overwrites a newer row."""
    with store.transaction() as transaction:
        CURRENT.upsert(transaction, _to_current_schema(accepted_df, transaction))


def refresh_current(transaction: Transaction, batch_date: date) -> None:
    """Sync ``CURRENT`` with a Silver batch, even if an earlier version of that batch was already merged.

    An ID no longer accepted in the batch reverts to its latest accepted row in another batch, or is deleted.
    Only batches that may contain such IDs are scanned, and only changed IDs are written.
    """
    changes_df = read_accepted(transaction, [batch_date])
    # Parquet predicate pushdown skips other batches only if each column is compared with the date separately.
    batch_date_lit = day_literal(batch_date)
    references_batch = (col("batch_date") == batch_date_lit) | (
        col("first_batch_date") == batch_date_lit
    )
    if CURRENT.may_have(transaction, references_batch):
        current_df = CURRENT.read_where(
            transaction, references_batch, unread=_VALUE_COLUMNS
        )
        changes_df = materialize(_detect_changes(current_df, changes_df), "differences")
        tombstones_df = changes_df.where("batch_date IS NULL")
        min_date, max_date = tombstones_df.agg(
            F.min("first_accepted"), F.max("last_accepted")
        ).first()
        if min_date:
            fallback_dates = [
                d
                for d in transaction.batch_dates(SILVER)
                if min_date <= d <= max_date and d != batch_date
            ]
            candidates_df, _ = screen(
                read_accepted(transaction, fallback_dates), tombstones_df, CURRENT.keys
            )
            changes_df = union_all(
                [changes_df, semi_join(candidates_df, tombstones_df, CURRENT.keys)]
            )
    CURRENT.upsert(transaction, _to_current_schema(changes_df, transaction))


def _detect_changes(current_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return new and updated accepted rows, plus a tombstone (null batch date) for each removed ID.

    Values are compared only between rows of the same batch.
    """
    is_changed = columns_differ_sql(
        accepted_df.schema, _VALUE_COLUMNS, "stored.", "incoming.", TextComparison.EXACT
    )
    joined_df = current_df.alias("stored").join(
        accepted_df.alias("incoming"), list(CURRENT.keys), "full"
    )
    is_unmatched = "stored.batch_date IS NULL OR incoming.batch_date IS NULL"
    return joined_df.where(
        f"{is_unmatched} OR (stored.batch_date = incoming.batch_date AND {is_changed})"
    ).selectExpr(
        *CURRENT.keys,
        *(f"incoming.{column}" for column in (*_VALUE_COLUMNS, "batch_date")),
        "stored.first_batch_date AS first_accepted",
        "stored.batch_date AS last_accepted",
    )


def _to_current_schema(accepted_df: DataFrame, transaction: Transaction) -> DataFrame:
    merge_no_sql = f"{transaction.version}L AS merge_no"
    return accepted_df.selectExpr(
        *RECORD_COLUMNS, "batch_date", "batch_date AS first_batch_date", merge_no_sql
    )
