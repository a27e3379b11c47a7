"""Recovery drills: inject a load failure, restart the load, and report what readers see at each phase.

Run these against an empty root whenever the tables move to a different storage backend.
"""

from collections.abc import Mapping
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, regexp_extract

from tallyhouse.errors import ParameterError
from tallyhouse.functions.money import total
from tallyhouse.lakehouse import silver
from tallyhouse.lakehouse.bronze import BRONZE, ingest_batches
from tallyhouse.lakehouse.validation import ACCEPTED, REJECTED, validate
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.snapshots import get_load_times
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.filesystem import escape_glob
from tallyhouse.sources.store import Snapshot, TableStore
from tallyhouse.sources.tables import local_table
from tallyhouse.warehouse.calendar import DEFAULT_END, DEFAULT_START
from tallyhouse.warehouse.model import Extracts, read_warehouse_table

# Maps each published table counted by the warehouse drill to its output column name.
_COUNTED_TABLES = {
    "stg_orders": "staged_orders",
    "stg_order_items": "staged_items",
    "dim_customer": "customer_versions",
    "dim_product": "product_versions",
    "fact_sales": "fact_rows",
}


def simulate_silver_interruption(store: TableStore, bronze_df: DataFrame) -> DataFrame:
    """Interrupt the latest batch between its accepted and rejected writes, then restart and rerun it.

    Returns the published row counts of every batch in the phases 'stopped', 'restarted' and 'rerun'.
    """
    batch_dates = get_load_times(bronze_df, "batch_date")
    latest_batch = batch_dates[-1:]
    silver.load_batches(store, bronze_df, batch_dates[:-1])

    # Simulate a killed job: accepted rows are on disk, but the transaction is neither committed nor rolled back.
    accepted_df = validate(silver.select_batches(bronze_df, latest_batch)).where(
        "is_valid_record"
    )
    silver.write_datasets(store.begin(), accepted_df, latest_batch)
    snapshots = {"stopped": store.snapshot()}

    reopened_store = TableStore(store.spark, store.root.path)
    silver.load_unpublished(reopened_store, bronze_df)
    snapshots["restarted"] = reopened_store.snapshot()

    silver.load_batches(reopened_store, bronze_df, latest_batch)
    snapshots["rerun"] = reopened_store.snapshot()

    batch_dates_df = local_table(
        store.spark, ([day] for day in batch_dates), "batch_date date"
    )
    phases_df = union_all(
        union_all(
            [
                batch_dates_df,
                snapshot.read(silver.SILVER).select("batch_date", "dataset"),
            ]
        ).withColumn("phase", lit(phase))
        for phase, snapshot in snapshots.items()
    )
    counts = [
        count_if(col("dataset") == name).alias(f"{name}_rows")
        for name in (ACCEPTED, REJECTED)
    ]
    return phases_df.groupBy("phase", "batch_date").agg(*counts)


def rerun_batches(store: TableStore, deliveries: Mapping[date, str]) -> DataFrame:
    """Load the deliveries into Bronze and Silver twice, then count the rows on disk, bypassing the manifest.

    Returns ``layer``, ``folder``, ``batch_date``, ``source_file`` and ``row_count``.
    """
    for _ in ("run", "rerun"):
        ingest_batches(store.spark, deliveries, store.root.path)
        silver.catch_up(store)

    def read_layer_directly(layer: str) -> DataFrame:
        (store.root / layer).create_folder()
        reader = store.spark.read.schema("batch_date date, source_file string")
        df = reader.parquet(
            escape_glob((store.root / layer).path), recursiveFileLookup=True
        )
        folder = regexp_extract(
            "_metadata.file_path", f".*/{layer}/(.*)/[^/]*$", 1
        ).alias("folder")
        return df.select(lit(layer).alias("layer"), folder, "*")

    layers_df = union_all(map(read_layer_directly, (BRONZE, silver.SILVER)))
    return layers_df.groupBy(*layers_df.columns).agg(count("*").alias("row_count"))


def simulate_warehouse_failure(warehouse: Warehouse, extracts: Extracts) -> DataFrame:
    """Load all extracts, forcing the last run to fail in the calendar load, then restart and rerun it.

    Returns the run log with the published row counts and sales total after each attempt.
    """
    extracts = extracts.split()
    extract_times = extracts.times()
    snapshots = []
    for extract_ts in extract_times[:-1]:
        warehouse.run(extracts, extract_ts)
        snapshots.append(warehouse.store.snapshot())
    for extract_ts in extract_times[-1:]:
        with suppress(ParameterError):
            warehouse.run(
                extracts, extract_ts, start_date=DEFAULT_END, end_date=DEFAULT_START
            )
        snapshots.append(warehouse.store.snapshot())
        for _ in ("restart", "repeat"):
            warehouse.run(extracts, extract_ts)
            snapshots.append(warehouse.store.snapshot())

    empty_df = local_table(
        warehouse.spark, [], "run_id bigint, measure string, sales_amount decimal(12,2)"
    )
    tagged_df = union_all(
        [
            empty_df,
            *(
                df
                for attempt in enumerate(snapshots, 1)
                for df in _rows_by_measure(*attempt)
            ),
        ]
    )
    metrics_df = tagged_df.groupBy("run_id").agg(
        *(
            count_if(col("measure") == name).alias(name)
            for name in _COUNTED_TABLES.values()
        ),
        total("sales_amount").alias("sales_amount"),
    )
    attempts_df = warehouse.log.read().selectExpr(
        "run_id",
        "CAST(subject AS timestamp_ntz) AS extract_ts",
        "run_status",
        "error_message",
    )
    return attempts_df.join(metrics_df, "run_id", "left").fillna(0)


def _rows_by_measure(run_id: int, snapshot: Snapshot) -> list[DataFrame]:
    tables = {
        measure: read_warehouse_table(snapshot, table)
        for table, measure in _COUNTED_TABLES.items()
    }
    return [
        df.selectExpr(
            f"{run_id}L AS run_id",
            f"'{measure}' AS measure",
            *{"sales_amount"} & {*df.columns},
        )
        for measure, df in tables.items()
    ]
