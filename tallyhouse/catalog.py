"""Registry of named queries and published tables. Each query takes a SparkSession and an input data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.lakehouse import queries as lakehouse
from tallyhouse.lakehouse.current import CURRENT
from tallyhouse.learning import queries as learning
from tallyhouse.ledger import queries as ledger
from tallyhouse.plans import queries as plans
from tallyhouse.quality import queries as quality
from tallyhouse.sources.store import Snapshot
from tallyhouse.streaming import orders, transactions
from tallyhouse.streaming import queries as streaming
from tallyhouse.warehouse import queries as warehouse
from tallyhouse.warehouse.model import SCHEMAS as WAREHOUSE_SCHEMAS
from tallyhouse.warehouse.model import read_warehouse_table

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (lakehouse, warehouse, plans, ledger, quality, streaming, learning)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

# Merge-on-read tables: recent changes are stored separately and must be merged at read time.
_MERGED_TABLES = {
    table.name: table
    for table in (
        CURRENT,
        transactions.BALANCES,
        transactions.WEEKLY_TOTALS,
        orders.CURRENT_ORDERS,
        orders.PRODUCT_HISTORY,
        orders.ORDER_TOTALS,
    )
}


def read_published(snapshot: Snapshot, name: str) -> DataFrame:
    """Read a published table by name, using the appropriate reader for its table type."""
    if name in WAREHOUSE_SCHEMAS and snapshot.has(name):
        return read_warehouse_table(snapshot, name)
    return (
        _MERGED_TABLES[name].read(snapshot)
        if name in _MERGED_TABLES
        else snapshot.read(name)
    )


def create_temp_views(snapshot: Snapshot) -> None:
    """Register each table as a temp view under its own name, all at the same snapshot version."""
    for name in snapshot.tables():
        read_published(snapshot, name).createOrReplaceTempView(name)
