"""Backfill the warehouse from multiple extracts in a single pass instead of one run per extract.

Loading n extracts incrementally merges every table n times. An initial load, or a preview of the history before
anything is published, only needs the final state. The rules and resulting tables match those of incremental runs,
except that fact surrogate keys are assigned in ``order_item_id`` order.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from tallyhouse.functions.text import TextComparison
from tallyhouse.operators.constraints import enforce_constraints, unique
from tallyhouse.operators.history import build_history
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.upsert import CHANGE, INSERTED, keep_latest, compute_revisions
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse.calendar import (
    DEFAULT_END,
    DEFAULT_START,
    calendar_days,
    load_calendar,
)
from tallyhouse.warehouse.dimensions import DIM_CUSTOMER, DIM_PRODUCT, DimensionTable
from tallyhouse.warehouse.facts import FACT_SALES, select_fact_columns, with_date_key
from tallyhouse.warehouse.loading import LoadContext
from tallyhouse.warehouse.model import Extracts, WarehouseTables
from tallyhouse.warehouse.staging import STAGING_TABLES, StagingTable


def backfill_warehouse(run: LoadContext) -> None:
    """Populate all eight tables of an empty warehouse from the run's extracts."""
    key_violations = [
        unique(getattr(run.extract, table.source), table.key, "extract_ts")
        for table in STAGING_TABLES
    ]
    enforce_constraints("extracts", *key_violations)
    tables = _replay(
        run.extract, run.start_date, run.end_date, run.text, _with_dense_keys
    )._asdict()

    def insert(name: str, key: str, surrogate_key: str | None = None) -> None:
        run.write(
            name, tables[name].withColumn(CHANGE, lit(INSERTED)), key, surrogate_key
        )

    loads = [
        *(partial(insert, table.name, table.key) for table in STAGING_TABLES),
        *(
            partial(insert, table.name, table.surrogate_key)
            for table in (DIM_CUSTOMER, DIM_PRODUCT)
        ),
        partial(load_calendar, run),
        partial(insert, FACT_SALES, "order_item_id", "sales_key"),
    ]
    run_concurrently(run.transaction.spark, loads)


def replay_extracts(
    extracts: Extracts,
    start_date: date = DEFAULT_START,
    end_date: date = DEFAULT_END,
    comparison: TextComparison = TextComparison.EXACT,
) -> WarehouseTables:
    """Return the eight tables as of the last extract, for reports that do not expose surrogate keys.

    This avoids sorting to assign keys: dimension keys are unique but not consecutive, and ``sales_key`` is null.
    """
    return _replay(extracts, start_date, end_date, comparison, _with_unique_keys)


def _replay(
    extracts: Extracts,
    start_date: date,
    end_date: date,
    comparison: TextComparison,
    assign_keys: Callable[[DataFrame, DimensionTable], DataFrame],
) -> WarehouseTables:
    def build_versions(dimension: DimensionTable, staged: DataFrame) -> DataFrame:
        versions = build_history(
            dimension.attributes_of(staged), dimension, "staged_date", comparison
        ).drop("version_no")
        return assign_keys(versions, dimension).selectExpr(
            dimension.surrogate_key, *versions.columns
        )

    spark = extracts.orders.sparkSession
    calendar = calendar_days(spark, start_date, end_date)
    customers, products, orders, items = (
        _build_staging_history(table, extracts, comparison) for table in STAGING_TABLES
    )
    # Materialize these once, since facts and reports each read them several times.
    customer_versions, product_versions, orders, items = run_concurrently(
        spark,
        [
            partial(build_versions, DIM_CUSTOMER, customers),
            partial(build_versions, DIM_PRODUCT, products),
            partial(materialize, orders, "staged-orders"),
            partial(materialize, items, "staged-items"),
        ],
    )
    facts = _build_facts(items, orders, customer_versions, product_versions, calendar)
    return WarehouseTables(
        *(
            staged.where("replaced_at IS NULL").drop("replaced_at")
            for staged in (customers, products, orders, items)
        ),
        customer_versions.drop("opened_at"),
        product_versions.drop("opened_at"),
        calendar,
        facts.selectExpr("bigint(NULL) AS sales_key", "*"),
    )


def _build_staging_history(
    table: StagingTable, extracts: Extracts, comparison: TextComparison
) -> DataFrame:
    """Return every revision of each staging row, valid from ``staged_date`` until ``replaced_at``."""
    compared_columns = [*table.columns, "validation_message"]
    return compute_revisions(
        table.validate(extracts), table.key, "staged_date", compared_columns, comparison
    )


def _with_dense_keys(versions: DataFrame, dimension: DimensionTable) -> DataFrame:
    return number_rows(
        versions, ["opened_at", dimension.business_key], dimension.surrogate_key
    )


def _with_unique_keys(versions: DataFrame, dimension: DimensionTable) -> DataFrame:
    return materialize(
        versions.withColumn(dimension.surrogate_key, monotonically_increasing_id()),
        "versions",
    )


def _build_facts(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Build each fact with the values from the last run in which its order line qualified.

    While a line and its order are unchanged, the time range covered by the dimensions can only grow. A line that
    qualifies at any point in such a period therefore qualifies in its last run, so only that run is evaluated.
    """
    orders = with_date_key(orders.where("is_valid"), calendar).selectExpr(
        "order_id",
        "customer_id",
        "order_date",
        "date_key",
        "staged_date AS order_since",
        "replaced_at AS order_until",
    )
    periods = (
        lookup_join(items.where("is_valid"), orders, ["order_id"])
        .selectExpr(
            "*",
            "greatest(staged_date, order_since) AS since",
            "least(replaced_at, order_until) AS until",
        )
        .where("until IS NULL OR since < until")
    )
    lines = _join_version_as_known(periods, customers, DIM_CUSTOMER)
    lines = _join_version_as_known(lines, products, DIM_PRODUCT)
    # Cast amounts before deduplicating, so an overflow in any period fails as it would in an incremental run.
    return keep_latest(
        select_fact_columns(lines, "since"), ["order_item_id"], "since"
    ).drop("since")


def _join_version_as_known(
    periods: DataFrame, versions: DataFrame, dimension: DimensionTable
) -> DataFrame:
    """As-of join each period to the state of the dimension just before ``until``."""
    is_effective = expr(
        """(until IS NULL OR opened_at < until) AND effective_from <= order_date
        AND (effective_to IS NULL OR effective_to >= until OR order_date < effective_to)"""
    )
    history_columns = ["opened_at", "effective_from", "effective_to"]
    versions = versions.select(
        dimension.business_key, dimension.surrogate_key, *history_columns
    )
    return lookup_join(
        periods, versions, [dimension.business_key], where=is_effective
    ).drop(*history_columns)
