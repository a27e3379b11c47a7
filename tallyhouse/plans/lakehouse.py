"""Daily pipeline that loads a transaction batch from CSV files through Bronze, Silver and Gold."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyhouse.errors import DeliveryError
from tallyhouse.functions.moments import strict_date
from tallyhouse.functions.money import total, sum_if
from tallyhouse.lakehouse.bronze import BRONZE, attempt_each, write_bronze, write_rows
from tallyhouse.lakehouse.current import CURRENT, refresh_current
from tallyhouse.lakehouse.gold import (
    BATCH_SUMMARY,
    build_batch_summary,
    read_running_totals,
    refresh_running_totals,
)
from tallyhouse.lakehouse.postings import is_deposit, normalize_currency, signed_amount
from tallyhouse.lakehouse.reconciliation import require_summary_covers, row_counts
from tallyhouse.lakehouse.silver import SILVER, read_accepted, write_from_stored_bronze
from tallyhouse.operators.upsert import keep_latest
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landing import Delivery
from tallyhouse.sources.run_log import Run, RunLog
from tallyhouse.sources.store import Snapshot, TableStore, Transaction


def refresh_incremental_tables(
    transaction: Transaction, batch_date: date, summary: DataFrame | None = None
) -> None:
    """Apply a Silver batch to the daily totals and current transactions, replacing any earlier delivery of it.

    Pass a freshly computed batch ``summary`` to avoid rescanning the batch for the totals.
    """
    task = partial(
        refresh_running_totals,
        transaction,
        read_accepted(transaction, [batch_date]),
        batch_date,
        summary,
    )
    run_concurrently(
        transaction.spark, [task, partial(refresh_current, transaction, batch_date)]
    )


def _write_summary(transaction: Transaction, batch_date: date) -> DataFrame:
    accepted_df = read_accepted(transaction, [batch_date])
    summary_df = transaction.replace_batches(
        BATCH_SUMMARY, build_batch_summary(accepted_df), [batch_date]
    )
    require_summary_covers(accepted_df, summary_df)
    return summary_df


def compare_gold_to_current(snapshot: Snapshot) -> DataFrame:
    """Compare totals of all accepted rows with those of the latest transaction versions, by business day and currency."""
    keys = ["created_date", "currency"]
    gold_df = read_running_totals(snapshot).selectExpr(
        *keys, "transaction_count AS gold_count", "net_amount AS gold_net"
    )
    current_totals = normalize_currency(CURRENT.read(snapshot)).groupBy(*keys)
    current_totals = current_totals.agg(
        count("*").alias("current_count"), total(signed_amount()).alias("current_net")
    )
    return gold_df.join(current_totals, keys, "full").fillna(0)


class Lakehouse:
    """Manages the Bronze, Silver and Gold layers and their run log under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.log = RunLog(self.store.root)

    def run_batch(
        self, source: str | DataFrame, batch_date: date | str, refresh: bool = False
    ) -> Run:
        """Build each layer from the previous layer's stored output, reconcile them, and publish them atomically.

        ``source`` is a path to a CSV file or folder, or a DataFrame of Bronze rows. A redelivery overwrites its own
        batch. A failed run persists only its log entry. With ``refresh``, the run also updates the tables that span
        all batches, so such runs must be sequential.
        """
        batch_date = strict_date(str(batch_date))
        with self.log.run(
            batch_date.isoformat()
        ) as run, self.store.transaction() as transaction:
            if isinstance(source, DataFrame):
                ingest_result = write_rows(transaction, source, batch_date)
            else:
                delivery = Delivery(self.spark, source)
                run.counts["delivery"] = {"csv_files": delivery.file_count}
                ingest_result = write_bronze(transaction, delivery, batch_date)
            run.counts[BRONZE] = {"rows": ingest_result.written_rows}
            write_from_stored_bronze(
                transaction, [batch_date], {batch_date: ingest_result.written_rows}
            )
            summary_df = _write_summary(transaction, batch_date)
            if refresh:
                refresh_incremental_tables(transaction, batch_date, summary_df)
        return run

    def run_unfinished(
        self, deliveries: Mapping[date, str]
    ) -> dict[date, DeliveryError]:
        """Run all unpublished deliveries, including interrupted ones, and return the errors for those rejected."""
        pending_dates = set(deliveries) - set(
            self.store.settle().batch_dates(BATCH_SUMMARY)
        )
        return attempt_each(
            self.spark, pending_dates, lambda day: self.run_batch(deliveries[day], day)
        )

    def status(self) -> DataFrame:
        """Return each batch's latest run status, row counts per layer, and deposit and withdrawal totals."""
        latest_runs_df = keep_latest(self.log.read(), ["subject"], "run_id").selectExpr(
            "date(subject) AS batch_date",
            "run_status",
            "error_code AS failure",
            "counts['delivery']['csv_files'] AS csv_files",
        )
        snapshot = self.store.snapshot()
        counts_df = row_counts(
            snapshot.read_or_empty(BRONZE, "batch_date date"),
            snapshot.read_or_empty(SILVER, "batch_date date, dataset string"),
        ).selectExpr(
            "batch_date", "input_rows AS bronze_rows", "accepted_rows", "rejected_rows"
        )
        summary_df = snapshot.read_or_empty(
            BATCH_SUMMARY,
            "batch_date date, transaction_type string, total_amount decimal(28,2)",
        )
        amounts_df = summary_df.groupBy("batch_date").agg(
            count("*").alias("gold_rows"),
            sum_if(is_deposit(), "total_amount").alias("deposit_amount"),
            sum_if(~is_deposit(), "total_amount").alias("withdrawal_amount"),
        )
        return (
            latest_runs_df.join(counts_df, "batch_date", "left")
            .join(amounts_df, "batch_date", "left")
            .fillna(0)
        )
