"""Schemas and readers for the input tables, stored as ``<name>.parquet`` files or directories in a data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.filesystem import Location, escape_glob

SCHEMAS = {
    "transaction_files": "file_path string, batch_date date, file_text string",
    "raw_transactions": """
        transaction_id string, account_id string, created_date string, amount string, currency string,
        transaction_type string, source_file string, ingested_at_utc timestamp_ntz, batch_date date""",
    "ledger_transactions": "transaction_id string, account_id string, amount decimal(18,2)",
    "accounts": "account_id string, customer_id bigint, account_type string",
    "currencies": "currency_code string, is_supported boolean, usd_rate decimal(12,6)",
    "src_customers": """
        customer_id bigint, first_name string, last_name string, email string, created_date timestamp_ntz,
        extract_ts timestamp_ntz""",
    "src_products": """
        product_id bigint, product_name string, category string, price decimal(10,2),
        creation_date timestamp_ntz, extract_ts timestamp_ntz""",
    "src_orders": """
        order_id bigint, customer_id bigint, order_date timestamp_ntz, order_status string,
        extract_ts timestamp_ntz""",
    "src_order_items": """
        order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2),
        extract_ts timestamp_ntz""",
    "legacy_dim_customer": """
        customer_key bigint, customer_id bigint, first_name string, last_name string, email string,
        created_date timestamp_ntz, effective_from timestamp_ntz, effective_to timestamp_ntz,
        is_current boolean""",
    "legacy_dim_product": """
        product_key bigint, product_id bigint, product_name string, category string, price decimal(10,2),
        creation_date timestamp_ntz""",
}

# Approximate micro-batch size when processing a backlog. This limits how much is reprocessed after a failure.
MICRO_BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Stream the table's existing files, followed by any files added to its directory."""
    location = Location(spark, f"{data_dir}/{name}.parquet")
    # A streaming file source requires a directory or a glob, so use a glob for single-file tables.
    path = escape_glob(
        location.path if location.is_folder() else location.path.removesuffix("parquet")
    )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes
    )
    return reader.parquet(path if location.is_folder() else path + "{parquet}")


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local metadata rows (e.g. file names or offsets) with a size known to the optimizer."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
