"""Shared context and write helpers for the eight table loads of a warehouse run."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, lit

from tallyhouse.errors import ConstraintError
from tallyhouse.functions.text import TextComparison
from tallyhouse.operators.numbering import number_stored_rows
from tallyhouse.operators.upsert import (
    CHANGE,
    CHANGED_COLUMNS,
    CHANGES,
    INSERTED,
    REPEATED,
    UNCHANGED,
    UPDATED,
)
from tallyhouse.sources.store import Transaction
from tallyhouse.warehouse.model import (
    OPTIONAL_COLUMNS,
    UPDATE_NO,
    Extracts,
    read_warehouse_table,
    updates_table_name,
)


@dataclass(frozen=True)
class LoadContext:
    """State of a single run: its open transaction, extract, parameters and change counts for the run log.

    The whole run uses the single timestamp ``now``, so each version ends exactly when the next one starts.
    """

    transaction: Transaction
    extract: Extracts
    now: datetime
    start_date: date
    end_date: date
    text: TextComparison
    counts: dict[str, dict[str, int]]

    def read(self, table: str) -> DataFrame:
        """Read a table, including this run's uncommitted changes."""
        return read_warehouse_table(self.transaction, table)

    def write(
        self, table: str, merged: DataFrame, key: str, surrogate_key: str | None = None
    ) -> None:
        """Call ``write_changes`` and record the counts for the run log."""
        self.counts[table] = write_changes(
            self.transaction, table, merged, key, surrogate_key
        )


def write_changes(
    transaction: Transaction,
    table: str,
    merged: DataFrame,
    key: str,
    surrogate_key: str | None = None,
) -> dict[str, int]:
    """Write the rows marked as inserted or updated in the ``change`` column, and return counts by change type.

    Unchanged rows are not rewritten. A duplicate key or a null in a required column fails the load. New rows get the
    next available ``surrogate_key``, in ``key`` order. Counts, constraint checks and the current maximum key are
    collected as observed metrics during the write, so the merge runs once and only new rows are sorted.
    """
    schema = merged.drop(CHANGE, CHANGED_COLUMNS).schema
    observation = Observation()
    rows = merged.observe(
        observation, *map(expr, _change_metric_exprs(schema.names, key, surrogate_key))
    )
    changes = rows.where(col(CHANGE) != UNCHANGED).withColumn(
        UPDATE_NO, lit(transaction.version).cast("bigint")
    )
    inserted, updated = transaction.draft(table, changes, CHANGE, [INSERTED, UPDATED])
    metrics = observation.get
    counts = _validate_change_counts(table, metrics)

    if counts[UPDATED]:
        transaction.append_draft(
            updates_table_name(table), updated, changes.drop(CHANGE).schema
        )
    if counts[INSERTED] and surrogate_key:
        new_rows = inserted.read(schema).drop(surrogate_key)
        keyed_rows = number_stored_rows(
            new_rows, key, surrogate_key, metrics["next_key"], counts[INSERTED]
        )
        transaction.append(table, keyed_rows.selectExpr(*schema.names))
        inserted.remove()
    elif counts[INSERTED] or not transaction.has(table):
        transaction.append_draft(table, inserted, schema)
    return counts


def rewrite(transaction: Transaction, table: str, df: DataFrame) -> None:
    """Overwrite the table with ``df`` and clear any pending updates."""
    transaction.replace(table, df)
    if transaction.has(updates_table_name(table)):
        transaction.clear(updates_table_name(table))


def _change_metric_exprs(
    columns: list[str], key: str, surrogate_key: str | None
) -> list[str]:
    required = [
        column for column in columns if column not in {*OPTIONAL_COLUMNS, surrogate_key}
    ]
    null_checks = " ".join(
        f"WHEN {column} IS NULL THEN 'a row lacks {column}'" for column in required
    )
    duplicate_check = f"WHEN {CHANGE} = '{REPEATED}' THEN concat('more than one row has {key} ', {key})"
    metric_exprs = [
        f"count_if({CHANGE} = '{change_type}') AS {change_type}"
        for change_type in CHANGES
    ]
    metric_exprs.append(f"min(CASE {null_checks} {duplicate_check} END) AS violation")
    if surrogate_key:
        metric_exprs.append(f"coalesce(max({surrogate_key}), 0) + 1 AS next_key")
    return metric_exprs


def _validate_change_counts(table: str, metrics: dict) -> dict[str, int]:
    if metrics["violation"]:
        raise ConstraintError(f"{table}: {metrics['violation']}")
    return {change_type: metrics[change_type] for change_type in CHANGES}
