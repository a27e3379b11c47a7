"""Warehouse jobs, each run from scratch against the input tables in a data directory.

Load jobs process one extract at a time through persisted tables. Reports only need the final state, which comes from
a single-pass replay; on a live warehouse, pass them ``Warehouse.tables()`` instead.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.moments import timestamp_ntz_literal
from tallyhouse.operators.history import repair_history, with_version_no
from tallyhouse.operators.intervals import match_versions
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.snapshots import get_load_times
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table
from tallyhouse.warehouse import behaviour, calendar, changes, facts, reports, staging
from tallyhouse.warehouse.backfill import replay_extracts
from tallyhouse.warehouse.dimensions import DIM_CUSTOMER, DIM_PRODUCT, DimensionTable
from tallyhouse.warehouse.journal import SALES_JOURNAL
from tallyhouse.warehouse.key_map import SurrogateKeyMap
from tallyhouse.warehouse.model import Extracts, WarehouseTables, read_latest_extract
from tallyhouse.warehouse.unknown_members import FACT_SALES_COMPLETE

_FACT_OUTPUT_COLUMNS = [
    "order_id",
    *("customer_key", "customer_id", "customer_version_no"),
    *("product_key", "product_id", "product_version_no"),
    *("date_key", "quantity", "unit_price", "sales_amount"),
]


def _with_version_numbers(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a fact table and add each dimension's business key and version number. Placeholders have no version."""
    fact_df = warehouse.read(table)
    for dimension in DIM_CUSTOMER, DIM_PRODUCT:
        surrogate_key = dimension.surrogate_key
        business_key = dimension.business_key
        versions = with_version_no(
            warehouse.read(dimension.name).where(col(business_key).isNotNull()),
            dimension,
        )
        version_no = col("version_no").alias(business_key.replace("_id", "_version_no"))
        fact_df = lookup_join(
            fact_df,
            versions.select(
                surrogate_key, version_no, *{business_key} - {*fact_df.columns}
            ),
            [surrogate_key],
            "left",
        )
    return fact_df


def _staged(
    spark: SparkSession, data_dir: str, table: staging.StagingTable
) -> DataFrame:
    return Warehouse.loaded_from(spark, data_dir, table.name).read(table.name)


def _load_dimension_versions(
    spark: SparkSession, data_dir: str, dimension: DimensionTable
) -> DataFrame:
    warehouse = Warehouse.loaded_from(
        spark, data_dir, dimension.staging.name, dimension.name
    )
    return with_version_no(warehouse.read(dimension.name), dimension)


def _build_final_state(spark: SparkSession, data_dir: str) -> WarehouseTables:
    return replay_extracts(Extracts.read(spark, data_dir))


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extracts and return the customer staging table."""
    return _staged(spark, data_dir, staging.STG_CUSTOMERS)


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extracts and return the product staging table."""
    return _staged(spark, data_dir, staging.STG_PRODUCTS)


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extracts and return the order staging table."""
    return _staged(spark, data_dir, staging.STG_ORDERS)


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extracts and return the order line staging table."""
    return _staged(spark, data_dir, staging.STG_ORDER_ITEMS)


def staging_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that fail each staging validation rule, per extract."""
    return staging.build_validation_summary(Extracts.read(spark, data_dir))


def customer_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's earliest order date per extract, flagging customers created after that date."""
    customers = read_table(spark, data_dir, "src_customers")
    orders = read_table(spark, data_dir, "src_orders")
    return staging.with_first_order(customers, orders).drop(
        "first_name", "last_name", "email"
    )


def dim_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extracts and return every version in the customer dimension."""
    return _load_dimension_versions(spark, data_dir, DIM_CUSTOMER)


def dim_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extracts and return every version in the product dimension."""
    return _load_dimension_versions(spark, data_dir, DIM_PRODUCT)


def fact_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extracts and return the sales facts with their customer and product IDs and version numbers."""
    sales = _with_version_numbers(
        Warehouse.loaded_from(spark, data_dir), facts.FACT_SALES
    )
    return sales.select("sales_key", "order_item_id", *_FACT_OUTPUT_COLUMNS)


def fact_sales_retract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extracts and return the sales journal, with reversals for sales retracted or changed in the source."""
    warehouse = Warehouse.loaded_from(
        spark, data_dir, *WarehouseTables._fields, SALES_JOURNAL
    )
    entries = _with_version_numbers(warehouse, SALES_JOURNAL)
    return entries.select(
        "order_item_id", "extract_ts", "entry_type", "reason", *_FACT_OUTPUT_COLUMNS
    )


def fact_sales_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extracts and return the sales facts, including lines with no customer or product version yet."""
    upstream_tables = [
        table for table in WarehouseTables._fields if table != facts.FACT_SALES
    ]
    warehouse = Warehouse.loaded_from(
        spark, data_dir, *upstream_tables, FACT_SALES_COMPLETE
    )
    sales = _with_version_numbers(warehouse, FACT_SALES_COMPLETE)
    return sales.select(
        "sales_key",
        "order_item_id",
        *_FACT_OUTPUT_COLUMNS,
        "first_extract_ts",
        "rekeyed_extract_ts"
    )


def dim_customer_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair overlaps, gaps and incorrect flags in the legacy customer history."""
    return repair_history(
        read_table(spark, data_dir, "legacy_dim_customer"), DIM_CUSTOMER
    )


def asof_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match current orders to legacy customer versions as of the order date, exposing gaps and overlaps."""
    orders = read_latest_extract(spark, data_dir, "src_orders").select(
        "order_id", "customer_id", "order_date"
    )
    versions = read_table(spark, data_dir, "legacy_dim_customer").select(
        "customer_id",
        "customer_key",
        "last_name",
        "email",
        "effective_from",
        "effective_to",
    )
    return match_versions(orders, versions, "order_id", "customer_id", "order_date")


def order_item_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines inserted, updated or deleted between extracts."""
    return changes.change_feed(
        read_table(spark, data_dir, "src_order_items"), "order_item_id"
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order status transitions between consecutive extracts."""
    return changes.status_transitions(read_table(spark, data_dir, "src_orders"))


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current status and when it was first seen as pending, completed and cancelled."""
    return changes.order_lifecycles(read_table(spark, data_dir, "src_orders"))


def customer_changes_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify customer changes that only affect letter case or trailing spaces."""
    return changes.cosmetic_changes(read_table(spark, data_dir, "src_customers"))


def fact_unmatched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged order lines that have no fact row, with the reason for each."""
    return facts.unmatched_items(_build_final_state(spark, data_dir))


def fact_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that are stale relative to the latest source data."""
    return facts.find_stale_facts(
        _build_final_state(spark, data_dir),
        read_latest_extract(spark, data_dir, "src_order_items"),
    )


def fact_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts between the staged order lines and the fact table."""
    return facts.control_totals(_build_final_state(spark, data_dir))


def sales_by_period_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per category by month, quarter, year and overall."""
    return reports.sales_by_period(_build_final_state(spark, data_dir))


def sales_category_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the product's category at the time of sale and its current category."""
    return reports.sales_restated(_build_final_state(spark, data_dir))


def top_products_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per category and quarter."""
    return reports.top_products(_build_final_state(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's completed sales across all of their dimension versions."""
    return reports.lifetime_value(_build_final_state(spark, data_dir))


def sales_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's actual sales with the amount at list price."""
    return reports.price_variance(_build_final_state(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers retained in each month after their first completed order."""
    return behaviour.cohort_retention(
        read_latest_extract(spark, data_dir, "src_orders")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that appear together in at least three orders."""
    return behaviour.product_pair_lift(
        read_latest_extract(spark, data_dir, "src_order_items")
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer records that likely belong to the same person."""
    return behaviour.identity_groups(read_table(spark, data_dir, "src_customers"))
