"""Streaming CSV ingestion into Bronze. A stream cannot wait for a full batch, so files are validated individually."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from tallyhouse.errors import HeaderError, HiddenFileError
from tallyhouse.functions.text import get_first_matching_label
from tallyhouse.lakehouse.bronze import BRONZE, batch_date_from_folder, with_lineage
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.landing import RECORD_COLUMNS, Landing
from tallyhouse.sources.store import Snapshot, TableStore, Transaction
from tallyhouse.sources.tables import MICRO_BATCH_BYTES
from tallyhouse.streaming.sinks import StreamJob

FILE_REGISTRY = "landed_files"


def ingest_continuously(
    landing: Landing, store: TableStore, max_bytes: int = MICRO_BATCH_BYTES
) -> StreamJob:
    """Build a job that appends each file under ``<landing>/<batch date>/`` to Bronze once, unless it is quarantined.

    Every file is recorded in a registry with its received header. The registry is populated from the directory
    listing because empty and header-only files produce no stream rows. Files must be fully written when they land.
    """

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        registered_df = transaction.read_or_empty(FILE_REGISTRY, "source_file string")
        new_files_df = landing.files().join(registered_df, "source_file", "left_anti")
        transaction.append_merging(
            FILE_REGISTRY, _build_registry_entries(landing, new_files_df)
        )

        quarantined_df = transaction.read(FILE_REGISTRY).where(
            "quarantine_reason IS NOT NULL"
        )
        valid_df = lookup_join(
            batch_df, quarantined_df.select("source_file"), ["source_file"], "left_anti"
        )
        transaction.append(
            BRONZE,
            with_lineage(valid_df, batch_date_from_folder(landing)),
            by_batch=True,
        )

    return StreamJob(landing.stream_records(max_bytes), store, BRONZE, write_batch)


def _build_registry_entries(landing: Landing, files_df: DataFrame) -> DataFrame:
    reason = get_first_matching_label(
        {
            HeaderError.code: ~col("is_valid"),
            HiddenFileError.code: col("is_hidden"),
            "NO_BATCH_DATE": col("batch_date").isNull(),
        }
    )
    headers_df = landing.with_headers(files_df).withColumn(
        "batch_date", batch_date_from_folder(landing)
    )
    return headers_df.select(
        "source_file",
        "batch_date",
        "received_header",
        reason.alias("quarantine_reason"),
    )


def file_report(snapshot: Snapshot) -> DataFrame:
    """Return each landed file with its quarantine status, Bronze row count and count of rows with a null field."""
    is_incomplete = expr(" OR ".join(f"{column} IS NULL" for column in RECORD_COLUMNS))
    row_counts_df = (
        snapshot.read(BRONZE)
        .groupBy("source_file")
        .agg(
            count("*").alias("bronze_rows"),
            count_if(is_incomplete).alias("incomplete_rows"),
        )
    )
    files_df = snapshot.read(FILE_REGISTRY).selectExpr(
        "source_file", "batch_date", "quarantine_reason IS NOT NULL AS is_quarantined"
    )
    return files_df.join(row_counts_df, "source_file", "left").fillna(0)
