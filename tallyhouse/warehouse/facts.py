"""Sales facts: one row per valid order line, referencing the customer and product versions as of the order date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, to_date, when

from tallyhouse.functions.money import TOTAL_TYPE, cast_or_fail, total
from tallyhouse.functions.text import get_first_matching_label
from tallyhouse.operators.constraints import (
    enforce_constraints,
    foreign_key_violations,
    unique,
)
from tallyhouse.operators.intervals import join_as_of
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.upsert import upsert
from tallyhouse.sources.store import Snapshot
from tallyhouse.warehouse.calendar import DIM_DATE
from tallyhouse.warehouse.dimensions import DIM_CUSTOMER, DIM_PRODUCT
from tallyhouse.warehouse.loading import LoadContext
from tallyhouse.warehouse.model import WarehouseTables, updates_table_name
from tallyhouse.warehouse.staging import STG_ORDER_ITEMS, STG_ORDERS

FACT_SALES = "fact_sales"
FACT_COLUMNS = [
    "order_item_id",
    "order_id",
    "customer_key",
    "product_key",
    "date_key",
    "quantity",
    "unit_price",
]


def line_amount() -> Column:
    return col("quantity") * col("unit_price")


def select_fact_columns(lines: DataFrame, *extra_columns: str) -> DataFrame:
    sales_amount = cast_or_fail(line_amount(), "decimal(12,2)", "sales_amount")
    return lines.select(
        *FACT_COLUMNS, sales_amount.alias("sales_amount"), *extra_columns
    )


def with_date_key(
    orders: DataFrame, calendar: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``date_key`` with a broadcast join. Even with every possible date, the calendar is under four million rows."""
    days = broadcast(calendar.select("date_key", "full_date"))
    return orders.join(days, to_date("order_date") == col("full_date"), how).drop(
        "full_date"
    )


def _resolve_keys(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    how: str,
) -> DataFrame:
    """Look up the date, customer version and product version keys for staged lines.

    Date and customer keys are looked up once per order, before the orders fan out into lines.
    """
    interval_columns = ["effective_from", "effective_to"]
    orders = orders.selectExpr(
        "order_id", "customer_id", "order_date", "is_valid AS is_valid_order"
    )
    orders = with_date_key(orders, calendar, how)
    customers = customers.select("customer_id", "customer_key", *interval_columns)
    orders = join_as_of(orders, customers, "customer_id", "order_date", how)
    lines = lookup_join(items, orders, ["order_id"], how)
    products = products.select("product_id", "product_key", *interval_columns)
    return join_as_of(lines, products, "product_id", "order_date", how)


def valid_lines_with_keys(run: LoadContext, how: str) -> DataFrame:
    """Return the run's valid staged lines, resolving dimension keys through valid orders only."""
    items, orders = (
        run.read(table.name).where("is_valid")
        for table in (STG_ORDER_ITEMS, STG_ORDERS)
    )
    return _resolve_keys(
        items,
        orders,
        *map(run.read, (DIM_CUSTOMER.name, DIM_PRODUCT.name, DIM_DATE)),
        how=how
    )


def load_facts(run: LoadContext) -> None:
    """Upsert a fact for every qualifying line, regardless of order status.

    If a line no longer qualifies, its fact is left unchanged. A line that matches two overlapping versions is
    duplicated, which fails the run. A fact's ``sales_key`` never changes.
    """
    incoming = select_fact_columns(valid_lines_with_keys(run, "inner"))
    run.write(
        FACT_SALES,
        upsert(run.read(FACT_SALES), incoming, "order_item_id"),
        "order_item_id",
        "sales_key",
    )


def check_facts(tables: Snapshot, name: str = FACT_SALES) -> None:
    """Check foreign keys and the uniqueness of ``order_item_id`` and ``sales_key``. Updates never change those two."""
    enforce_dimension_keys(tables, name, *_duplicate_key_violations(tables.read(name)))


def check_fact_keys(tables: Snapshot, name: str = FACT_SALES) -> None:
    """Fail on a duplicate ``order_item_id`` or ``sales_key``. Only those two columns are read."""
    enforce_constraints(name, *_duplicate_key_violations(tables.read(name)))


def _duplicate_key_violations(facts: DataFrame) -> list[DataFrame]:
    return [unique(facts, "order_item_id"), unique(facts, "sales_key")]


def enforce_dimension_keys(
    tables: Snapshot, name: str, *extra_violations: DataFrame
) -> None:
    """Enforce referential integrity against the customer, product and date dimensions.

    Dimension keys are never deleted, so superseded rows must also pass and updates need not be merged first.
    """
    rows = union_all(
        tables.read(table)
        for table in (name, updates_table_name(name))
        if tables.has(table)
    )
    parents = {
        "customer_key": DIM_CUSTOMER.name,
        "product_key": DIM_PRODUCT.name,
        "date_key": DIM_DATE,
    }
    enforce_constraints(
        name,
        *(
            foreign_key_violations(rows, tables.read(parent), key)
            for key, parent in parents.items()
        ),
        *extra_violations
    )


def _with_rejection_reason(tables: WarehouseTables) -> DataFrame:
    """Return every staged line with the first rejection ``reason`` that currently applies, or null if it qualifies."""
    lines = _resolve_keys(
        tables.stg_order_items,
        tables.stg_orders,
        tables.dim_customer,
        tables.dim_product,
        tables.dim_date,
        "left",
    )
    rejection_rules = {
        "INVALID_ITEM": ~col("is_valid"),
        "NO_ORDER": col("is_valid_order").isNull(),
        "INVALID_ORDER": ~col("is_valid_order"),
        "NO_DATE": col("date_key").isNull(),
        "NO_CUSTOMER_VERSION": col("customer_key").isNull(),
        "NO_PRODUCT_VERSION": col("product_key").isNull(),
    }
    return lines.withColumn("reason", get_first_matching_label(rejection_rules))


def unmatched_items(tables: WarehouseTables) -> DataFrame:
    """Return staged lines that have no fact, with the rejection reason. The load skips these silently."""
    unmatched = tables.stg_order_items.join(
        tables.fact_sales, "order_item_id", "left_anti"
    )
    return _with_rejection_reason(tables._replace(stg_order_items=unmatched)).select(
        "order_item_id",
        "order_id",
        "product_id",
        line_amount().cast(TOTAL_TYPE).alias("line_amount"),
        "reason",
    )


def find_stale_facts(tables: WarehouseTables, source_items: DataFrame) -> DataFrame:
    """Return facts whose line is missing from the latest extract or no longer qualifies. Loads never delete facts."""
    in_source = source_items.select("order_item_id", lit(True).alias("in_source"))
    reason = when(col("in_source"), col("reason")).otherwise("GONE_FROM_SOURCE")
    return (
        tables.fact_sales.join(in_source, "order_item_id", "left")
        .join(
            _with_rejection_reason(tables).select("order_item_id", "reason").dropna(),
            "order_item_id",
            "left",
        )
        .select(
            "order_item_id",
            "order_id",
            "date_key",
            "sales_amount",
            reason.alias("reason"),
        )
        .where(col("reason").isNotNull())
    )


def control_totals(tables: WarehouseTables) -> DataFrame:
    """Reconcile staged line counts and amounts with the fact table, grouped by rejection reason.

    For qualifying lines, ``staged_amount`` equals ``fact_amount``. Facts in any other group are stale rows
    from an earlier run.
    """
    fact_amounts = tables.fact_sales.select("order_item_id", "sales_amount")
    lines = _with_rejection_reason(tables).join(fact_amounts, "order_item_id", "left")
    return lines.groupBy(coalesce("reason", lit("QUALIFIES")).alias("line_status")).agg(
        count("*").alias("staged_lines"),
        total(line_amount()).alias("staged_amount"),
        count("sales_amount").alias("fact_rows"),
        total("sales_amount").alias("fact_amount"),
    )
