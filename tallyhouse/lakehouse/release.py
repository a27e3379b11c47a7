"""Release valid Silver rows to reporting after referential integrity and cross-batch duplicate checks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, expr, when

from tallyhouse.errors import ReconciliationError
from tallyhouse.functions.money import total
from tallyhouse.lakehouse.postings import with_account_problem, with_currency_status
from tallyhouse.lakehouse.silver import materialize_by_batch
from tallyhouse.lakehouse.validation import (
    REJECTED,
    parse_values,
    validate,
    with_joined_reasons,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.screening import screen
from tallyhouse.sources.landing import RECORD_COLUMNS
from tallyhouse.sources.store import Snapshot, TableStore, Transaction
from tallyhouse.sources.tables import local_table

RELEASES = "releases"
RELEASED, HELD = "released", "held"
DATASETS = (RELEASED, HELD, REJECTED)


def release_batches(
    store: TableStore,
    bronze: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    currencies: DataFrame,
) -> None:
    """Publish the released, held and rejected rows of every batch, oldest batch first.

    Checks that do not depend on earlier releases run up front for all batches. Rerunning a batch overwrites it.
    """
    totals = parse_values(bronze).groupBy("batch_date").agg(count("*"), total("amount"))
    control_totals = {
        batch_date: tuple(metrics) for batch_date, *metrics in totals.collect()
    }
    batch_dates = sorted(control_totals) or [date.min]
    validated = materialize_by_batch(
        bronze,
        batch_dates,
        lambda df: _validate_for_release(df, accounts, customers, currencies),
    )
    for batch_date in batch_dates:
        with store.transaction() as transaction:
            _release_batch(
                transaction,
                validated[batch_date],
                batch_date,
                control_totals.get(batch_date, (0, 0)),
            )


def read_released(
    snapshot: Snapshot, batch_dates: list[date] | None = None
) -> DataFrame:
    return snapshot.read(RELEASES, batch_dates, RELEASED)


def _validate_for_release(
    bronze: DataFrame, accounts: DataFrame, customers: DataFrame, currencies: DataFrame
) -> DataFrame:
    df = with_account_problem(
        with_joined_reasons(validate(bronze)), accounts, customers, source=bronze
    )
    currency_problem = expr("nullif(currency_status, 'SUPPORTED') || '_CURRENCY'")
    hold_reasons = concat_ws("|", "account_problem", currency_problem)
    reasons = (
        when(col("is_valid_record"), hold_reasons)
        .otherwise(col("rejection_reasons"))
        .alias("reasons")
    )
    return with_currency_status(df, currencies).select(
        "batch_date", *RECORD_COLUMNS, "is_valid_record", reasons
    )


def _release_batch(
    transaction: Transaction,
    validated: DataFrame,
    batch_date: date,
    control_totals: tuple,
) -> None:
    published_dates = transaction.batch_dates(RELEASES)
    df = validated.withColumn(
        "valid_id", expr("if(is_valid_record, transaction_id, NULL)")
    )
    released_ids = local_table(
        transaction.spark, [], "valid_id string, released_in date"
    )
    if earlier_dates := [day for day in published_dates if day < batch_date]:
        released_ids = (
            read_released(transaction, earlier_dates)
            .select("transaction_id", "batch_date")
            .toDF(*released_ids.columns)
        )
        # Prefilter to avoid shuffling all previously released IDs for every batch.
        released_ids, _ = screen(released_ids, df, ["valid_id"])
    updated_reasons = expr(
        "concat_ws('|', nullif(reasons, ''), nvl2(released_in, 'ALREADY_RELEASED', NULL))"
    )
    df = lookup_join(df, released_ids, ["valid_id"], "left").withColumn(
        "reasons", updated_reasons
    )
    dataset_expr = f"CASE WHEN NOT is_valid_record THEN '{REJECTED}' WHEN reasons = '' THEN '{RELEASED}' ELSE '{HELD}' END"
    df = df.selectExpr(
        f"{dataset_expr} AS dataset",
        "batch_date",
        *RECORD_COLUMNS,
        "reasons",
        "released_in",
    )

    written = transaction.replace_batches(RELEASES, df, [batch_date], DATASETS)
    if (
        written_totals := tuple(written.agg(count("*"), total("amount")).first())
    ) != control_totals:
        message = "Batch {}: {} rows worth {} came in, but {} worth {} were stored"
        raise ReconciliationError(
            message.format(batch_date, *control_totals, *written_totals)
        )
    if later_dates := [day for day in published_dates if day > batch_date]:
        duplicates = read_released(transaction, [batch_date]).join(
            read_released(transaction, later_dates), "transaction_id"
        )
        for row in duplicates.select("transaction_id").take(1):
            raise ReconciliationError(
                f"Batch {batch_date}: a later batch has released {row.transaction_id} already"
            )
