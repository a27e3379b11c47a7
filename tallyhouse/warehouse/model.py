"""Warehouse data model: source extracts, table schemas and readers."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.moments import timestamp_ntz_literal
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.snapshots import latest_snapshot, get_load_times
from tallyhouse.operators.upsert import CHANGE, UPDATED, keep_latest
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Snapshot
from tallyhouse.sources.tables import SCHEMAS as INPUT_SCHEMAS
from tallyhouse.sources.tables import read_table

_STAGING_METADATA_DDL = (
    "staged_date timestamp_ntz, is_valid boolean, validation_message string"
)
_HISTORY_DDL = (
    "effective_from timestamp_ntz, effective_to timestamp_ntz, is_current boolean"
)
_CUSTOMER_DDL = "customer_id bigint, first_name string, last_name string, email string, created_date timestamp_ntz"
_PRODUCT_DDL = "product_id bigint, product_name string, category string, price decimal(10,2), creation_date timestamp_ntz"
_FACT_DDL = """order_item_id bigint, order_id bigint, customer_key bigint, product_key bigint, date_key int, quantity int,
    unit_price decimal(10,2), sales_amount decimal(12,2)"""

SCHEMAS = {
    "stg_customers": f"{_CUSTOMER_DDL}, {_STAGING_METADATA_DDL}",
    "stg_products": f"{_PRODUCT_DDL}, std_category string, {_STAGING_METADATA_DDL}",
    "stg_orders": f"""
        order_id bigint, customer_id bigint, order_date timestamp_ntz, order_status string,
        std_order_status string, {_STAGING_METADATA_DDL}""",
    "stg_order_items": f"""
        order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2),
        {_STAGING_METADATA_DDL}""",
    "dim_customer": f"customer_key bigint, {_CUSTOMER_DDL}, {_HISTORY_DDL}",
    "dim_product": f"product_key bigint, {_PRODUCT_DDL}, {_HISTORY_DDL}",
    "dim_date": """
        date_key int, full_date date, calendar_year int, calendar_month int, month_name string,
        calendar_quarter int, load_no int""",
    "fact_sales": f"sales_key bigint, {_FACT_DDL}",
    "fact_sales_complete": f"""
        sales_key bigint, {_FACT_DDL}, customer_id bigint, product_id bigint, first_extract_ts timestamp_ntz,
        rekeyed_extract_ts timestamp_ntz""",
    "sales_journal": f"{_FACT_DDL}, entry_no int, extract_ts timestamp_ntz, entry_type string, reason string",
}

# Stable row identifiers: the business key, plus the surrogate key if the table has one.
ROW_KEYS = {
    "stg_customers": ["customer_id"],
    "stg_products": ["product_id"],
    "stg_orders": ["order_id"],
    "stg_order_items": ["order_item_id"],
    "dim_customer": ["customer_id", "customer_key"],
    "dim_product": ["product_id", "product_key"],
    "dim_date": ["date_key"],
    "fact_sales": ["order_item_id", "sales_key"],
    "fact_sales_complete": ["order_item_id", "sales_key"],
}
# Sequence number that orders a row's updates. Higher values are more recent.
UPDATE_NO = "update_no"

# Declared maximum lengths of the string columns, in code points.
MAX_LENGTHS = {
    "customers": {"first_name": 100, "last_name": 100, "email": 255},
    "products": {"product_name": 255, "category": 100},
    "orders": {"order_status": 100},
}

# Nullable columns. All other columns are required in every table.
OPTIONAL_COLUMNS = {
    "first_name",
    "email",
    "std_category",
    "std_order_status",
    "validation_message",
    "effective_to",
    "rekeyed_extract_ts",
}


def read_latest_extract(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read the latest extract of a source table."""
    return latest_snapshot(read_table(spark, data_dir, table_name), "extract_ts")


def updates_table_name(table_name: str) -> str:
    """Return the name of the companion table for updated rows. New rows are appended to the base table."""
    return f"{table_name}_updates"


def read_warehouse_table(snapshot: Snapshot, name: str) -> DataFrame:
    """Read a warehouse table and apply its updates (merge-on-read). The result is empty before the first load.

    The base table is not shuffled as long as the updates are small enough to broadcast.
    """
    base_df = snapshot.read_or_empty(name, SCHEMAS[name])
    if not (update_dirs := snapshot.folders(updates_table_name(name))):
        return base_df
    updates = snapshot.read(updates_table_name(name)).select(
        *base_df.columns, UPDATE_NO
    )
    is_single_run = len(update_dirs) == 1 and update_dirs[0].endswith(
        f"{CHANGE}={UPDATED}"
    )
    latest_updates = (
        updates if is_single_run else keep_latest(updates, ROW_KEYS[name], UPDATE_NO)
    )
    return latest_updates.drop(UPDATE_NO).unionByName(
        base_df.join(updates, ROW_KEYS[name], "left_anti")
    )


class Extracts(NamedTuple):
    """Full extracts of the order system, unioned per table. ``extract_ts`` identifies each row's extract."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Extracts":
        return cls(
            *(read_table(spark, data_dir, f"src_{name}") for name in cls._fields)
        )

    @classmethod
    def take(
        cls,
        spark: SparkSession,
        namespace: str,
        extract_ts: datetime,
        num_connections: int = 16,
    ) -> "Extracts":
        """Extract the order system's tables from a Spark catalog namespace, which may be backed by JDBC.

        Source names have no underscores, e.g. ``OrderItems.UnitPrice``. The rows are materialized first so that every
        step of a run sees the same data while the source keeps accepting orders. JDBC reads are partitioned by ID
        range across ``num_connections`` connections.
        """

        def extract_table(name: str) -> DataFrame:
            fields = [
                field
                for field in StructType.fromDDL(INPUT_SCHEMAS[f"src_{name}"])
                if field.name != "extract_ts"
            ]
            columns = [
                col(field.name.replace("_", "")).cast(field.dataType).alias(field.name)
                for field in fields
            ]
            source = f"{namespace}.{name.title().replace('_', '')}"
            key = fields[0].name.title().replace("_", "")
            min_id, max_id = (
                int(bound or 0)
                for bound in spark.table(source).agg(F.min(key), F.max(key)).first()
            )
            reader = spark.read.options(
                partitionColumn=key,
                lowerBound=min_id,
                upperBound=max_id,
                numPartitions=num_connections,
            )
            df = reader.table(source)
            return materialize(
                df.select(
                    *columns, timestamp_ntz_literal(extract_ts).alias("extract_ts")
                ),
                "extract",
            )

        return cls(
            *run_concurrently(
                spark, [partial(extract_table, name) for name in cls._fields]
            )
        )

    def split(self, *sources: str, after: datetime | None = None) -> "Extracts":
        """Return extracts later than ``after``, materializing ``sources`` (default: all) partitioned by extract.

        Spark cannot push ``timestamp_ntz`` filters down to Parquet, so the full history is scanned once here
        instead of once per run.
        """

        def filter_and_partition(name: str) -> DataFrame:
            df = getattr(self, name).where(
                col("extract_ts") > timestamp_ntz_literal(after) if after else lit(True)
            )
            return (
                materialize(df, name, "extract_ts")
                if not sources or name in sources
                else df
            )

        return Extracts(
            *run_concurrently(
                self.orders.sparkSession,
                [partial(filter_and_partition, name) for name in self._fields],
            )
        )

    def times(self, *sources: str) -> list[datetime]:
        """Return the extract timestamps found in ``sources`` (default: all tables), oldest first."""
        dfs = (getattr(self, source) for source in sources or self._fields)
        return get_load_times(
            union_all(df.select("extract_ts") for df in dfs), "extract_ts"
        )

    def at(self, extract_ts: datetime) -> "Extracts":
        matches_extract = col("extract_ts") == timestamp_ntz_literal(extract_ts)
        return Extracts(*(df.where(matches_extract) for df in self))


class WarehouseTables(NamedTuple):
    """The eight core warehouse tables. Field names match the published table names."""

    stg_customers: DataFrame
    stg_products: DataFrame
    stg_orders: DataFrame
    stg_order_items: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame

    @classmethod
    def read(cls, snapshot: Snapshot) -> "WarehouseTables":
        return cls(*(read_warehouse_table(snapshot, name) for name in cls._fields))
