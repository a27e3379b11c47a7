"""Silver layer: write and read the accepted and rejected rows of each batch."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.errors import ReconciliationError
from tallyhouse.functions.moments import day_literal
from tallyhouse.lakehouse.bronze import BRONZE, read_batches
from tallyhouse.lakehouse.reconciliation import (
    batch_sizes,
    require_rows_add_up,
    row_counts,
    unreconciled_batches,
)
from tallyhouse.lakehouse.validation import (
    ACCEPTED,
    REJECTED,
    validate,
    with_dataset,
    with_joined_reasons,
)
from tallyhouse.operators.groups import number_duplicates
from tallyhouse.operators.numbering import number_rows
from tallyhouse.sources.store import Snapshot, TableStore, Transaction

SILVER = "silver"
DATASETS = (ACCEPTED, REJECTED)

# Each task writes two files per batch it processes, so a large backlog is split across several jobs. Batches in
# the same job still succeed or fail independently.
BATCHES_PER_JOB = 16


def select_batches(df: DataFrame, batch_dates: Sequence[date]) -> DataFrame:
    return df.where(col("batch_date").isin([day_literal(day) for day in batch_dates]))


def group_batches_into_jobs(batch_dates: Sequence[date]) -> list[Sequence[date]]:
    """Split batch dates into per-job groups. Empty input yields one empty group so the schema is still published."""
    return [
        batch_dates[start : start + BATCHES_PER_JOB]
        for start in range(0, len(batch_dates) or 1, BATCHES_PER_JOB)
    ]


def materialize_by_batch(
    df: DataFrame,
    batch_dates: Sequence[date],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> dict[date, DataFrame]:
    """Materialize the output of ``transform`` in scratch storage, partitioned so each read scans only its batch."""
    with TableStore.temporary(df.sparkSession, "batches").transaction() as transaction:
        for job_dates in group_batches_into_jobs(batch_dates):
            transaction.replace_batches(
                "batches", transform(select_batches(df, job_dates)), job_dates
            )
    return {
        batch_date: transaction.read("batches", [batch_date])
        for batch_date in batch_dates
    }


def write_datasets(
    transaction: Transaction, validated: DataFrame, batch_dates: Sequence[date]
) -> DataFrame:
    """Write ``BatchDate=<date>/accepted`` and ``/rejected`` in one pass over the rows."""
    return transaction.replace_batches(
        SILVER, with_dataset(validated), batch_dates, DATASETS
    )


def write_from_stored_bronze(
    transaction: Transaction,
    batch_dates: Sequence[date],
    sizes: Mapping[date, int] | None = None,
) -> None:
    """Overwrite batches from the same store's Bronze table, raising if the written row counts do not reconcile."""
    _raise_reconciliation_errors(
        _write_from_stored_bronze(transaction, batch_dates, sizes)
    )


def rebuild(store: TableStore, batch_dates: Sequence[date]) -> None:
    """Validate and publish the given batches from the store's Bronze table. Each succeeds or fails independently."""
    if batch_dates:
        _publish_batches(store, batch_dates, _write_from_stored_bronze)


def catch_up(store: TableStore) -> list[date]:
    """Process the store's Bronze batches that are new, redelivered or appended to, and return their dates."""
    snapshot = store.settle()
    ingested_dates = snapshot.batch_dates(BRONZE)
    pending = [
        day
        for day in ingested_dates
        if snapshot.mark(_validated_batch_key(day)) != snapshot.last_write(BRONZE, day)
    ]
    rebuild(store, pending)
    return pending


def load_batches(
    store: TableStore,
    bronze: DataFrame,
    batch_dates: Sequence[date],
    sizes: Mapping[date, int] | None = None,
) -> None:
    """Validate and publish batches from any Bronze table. Both datasets of a batch are committed atomically.

    A failed batch is left unchanged, and its error is raised after all other batches are published.
    """
    sizes = batch_sizes(select_batches(bronze, batch_dates)) if sizes is None else sizes
    _publish_batches(
        store,
        batch_dates,
        lambda transaction, job_dates: _write_batches(
            transaction, bronze, job_dates, sizes
        ),
    )


def load_unpublished(store: TableStore, bronze: DataFrame) -> list[date]:
    """Load the Bronze batches missing from Silver and return their dates. Also resumes an interrupted load."""
    snapshot = store.settle()
    sizes = batch_sizes(bronze)
    pending = sorted(set(sizes) - set(snapshot.batch_dates(SILVER)))
    if pending or not snapshot.has(SILVER):
        load_batches(store, bronze, pending, sizes)
    return pending


def read_accepted(
    snapshot: Snapshot, batch_dates: Sequence[date] | None = None
) -> DataFrame:
    return snapshot.read(SILVER, batch_dates, ACCEPTED)


def read_rejected(
    snapshot: Snapshot, batch_dates: Sequence[date] | None = None
) -> DataFrame:
    """Read the quarantined rows with their rule flags and rejection reasons."""
    return snapshot.read(SILVER, batch_dates, REJECTED)


def inspect_batch(batch: DataFrame) -> DataFrame:
    """Return validation results for one Bronze batch, numbered in ID order, after reconciling row counts."""
    output_columns = [
        "transaction_id",
        "is_valid_transaction_id",
        "is_unique_transaction_id",
        "is_valid_record",
        "rejection_reasons",
    ]
    # Missing or placeholder IDs can skew a batch; numbering duplicates lets the sort split them across range partitions.
    results = number_duplicates(
        with_joined_reasons(validate(batch)).select(*output_columns, "batch_date"),
        "copy_no",
    )
    numbered = number_rows(
        results, ["transaction_id", "rejection_reasons", "copy_no"], "row_no"
    )
    require_rows_add_up(row_counts(batch, with_dataset(numbered)))
    return numbered.select("row_no", *output_columns)


def _write_batches(
    transaction: Transaction,
    bronze: DataFrame,
    batch_dates: Sequence[date],
    sizes: Mapping[date, int],
) -> dict[date, str]:
    """Overwrite the batches whose written row counts reconcile, and return error messages for the rest by date."""
    written = write_datasets(
        transaction, validate(select_batches(bronze, batch_dates)), batch_dates
    )
    mismatches = unreconciled_batches(
        {day: sizes.get(day, 0) for day in batch_dates}, written
    )
    transaction.withdraw(SILVER, mismatches)
    return mismatches


def _write_from_stored_bronze(
    transaction: Transaction,
    batch_dates: Sequence[date],
    sizes: Mapping[date, int] | None = None,
) -> dict[date, str]:
    """Run ``_write_batches`` and record each batch's validated Bronze version. Count rows unless ``sizes`` is given."""
    bronze = read_batches(transaction, batch_dates)
    mismatches = _write_batches(
        transaction, bronze, batch_dates, sizes or batch_sizes(bronze)
    )
    for batch_date in set(batch_dates) - set(mismatches):
        transaction.set_mark(
            _validated_batch_key(batch_date), transaction.last_write(BRONZE, batch_date)
        )
    return mismatches


def _publish_batches(
    store: TableStore,
    batch_dates: Sequence[date],
    write_fn: Callable[[Transaction, Sequence[date]], dict[date, str]],
) -> None:
    """Publish batches in groups. If a job fails, e.g. on an unreadable file, retry its batches individually."""
    jobs = group_batches_into_jobs(batch_dates)
    mismatches = {}
    errors = []
    while jobs:
        job_dates = jobs.pop(0)
        try:
            with store.transaction() as transaction:
                mismatches |= (job_mismatches := write_fn(transaction, job_dates))
                if len(job_mismatches) == len(job_dates):
                    _raise_reconciliation_errors(job_mismatches)
        except ReconciliationError:
            continue
        except (PySparkException, Py4JJavaError) as error:
            if len(job_dates) > 1:
                jobs += [[batch_date] for batch_date in job_dates]
            else:
                errors.append(error)
    if errors:
        raise errors[0]
    _raise_reconciliation_errors(mismatches)


def _raise_reconciliation_errors(mismatches: Mapping[date, str]) -> None:
    if mismatches:
        raise ReconciliationError(
            "; ".join(mismatches[day] for day in sorted(mismatches))
        )


def _validated_batch_key(batch_date: date) -> str:
    return f"validated {batch_date}"
