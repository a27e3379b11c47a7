"""Transaction readers for jobs that run directly on the input tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.lakehouse.bronze import BRONZE
from tallyhouse.lakehouse.silver import (
    group_batches_into_jobs,
    select_batches,
    materialize_by_batch,
)
from tallyhouse.lakehouse.validation import filter_accepted
from tallyhouse.operators.snapshots import get_load_times
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Bronze rows of all batches."""
    return read_table(spark, data_dir, "raw_transactions")


def read_accepted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions that pass Silver validation. Equivalent to ``silver.read_accepted`` on a live lakehouse."""
    return filter_accepted(raw_transactions(spark, data_dir))


def read_accepted_batches(
    spark: SparkSession, data_dir: str, *columns: str
) -> list[tuple[date, DataFrame]]:
    """Return (batch date, accepted rows) pairs in arrival order, selecting the given columns.

    Rows are validated once and materialized by batch, so reading one batch does not scan the others. Empty input
    yields a single empty batch, so downstream tables still get a schema.
    """
    raw_df = raw_transactions(spark, data_dir)
    arrivals_df = (
        raw_df.groupBy("batch_date")
        .agg(F.min("ingested_at_utc").alias("arrived"))
        .select("arrived", "batch_date")
    )
    batch_dates = [batch_date for _, batch_date in sorted(arrivals_df.collect())] or [
        date.min
    ]
    return list(
        materialize_by_batch(
            raw_df,
            batch_dates,
            lambda df: filter_accepted(df).select(*columns, "batch_date"),
        ).items()
    )


def create_bronze_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a temporary table store with all batches loaded into Bronze."""
    raw_df = raw_transactions(spark, data_dir)
    store = TableStore.temporary(spark, "bronze")
    with store.transaction() as transaction:
        for batch_dates in group_batches_into_jobs(
            get_load_times(raw_df, "batch_date")
        ):
            transaction.replace_batches(
                BRONZE, select_batches(raw_df, batch_dates), batch_dates
            )
    return store
