"""Change log of each warehouse run's inserts and updates, for downstream systems that read incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.history import with_version_no
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.upsert import CHANGED_COLUMNS
from tallyhouse.sources.store import Snapshot
from tallyhouse.sources.tables import local_table
from tallyhouse.warehouse.dimensions import DIM_CUSTOMER, DIM_PRODUCT
from tallyhouse.warehouse.model import (
    ROW_KEYS,
    SCHEMAS,
    UPDATE_NO,
    read_warehouse_table,
    updates_table_name,
)

_DIMENSIONS = {dimension.name: dimension for dimension in (DIM_CUSTOMER, DIM_PRODUCT)}


def read_changed_rows(before: Snapshot, after: Snapshot, table: str) -> DataFrame:
    """Read only the rows that one run wrote to a table, with ``change_type`` and ``changed_columns``."""
    parts = [
        local_table(
            after.spark,
            [],
            f"{SCHEMAS[table]}, change_type string, {CHANGED_COLUMNS} string",
        )
    ]
    if (inserted := after.read_appended(table, before)) is not None:
        parts.append(
            inserted.withColumns(
                {"change_type": lit("INSERT"), CHANGED_COLUMNS: lit("")}
            )
        )
    if (updated := after.read_appended(updates_table_name(table), before)) is not None:
        parts.append(updated.drop(UPDATE_NO).withColumn("change_type", lit("UPDATE")))
    return union_all(parts)


def normalize_changes(
    changes: DataFrame, table: str, latest_snapshot: Snapshot
) -> DataFrame:
    """Convert changed rows to the common change log schema, keyed by source id and, for dimensions, version number."""
    if dimension := _DIMENSIONS.get(table):
        versions = with_version_no(
            read_warehouse_table(latest_snapshot, table), dimension
        )
        changes = changes.join(
            versions.select(dimension.surrogate_key, "version_no"),
            dimension.surrogate_key,
        )
    return changes.select(
        "extract_ts",
        lit(table).alias("table_name"),
        col(ROW_KEYS[table][0]).cast("bigint").alias("row_id"),
        "version_no" if dimension else lit(0).alias("version_no"),
        "change_type",
        CHANGED_COLUMNS,
    )
