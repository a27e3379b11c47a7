"""Upsert incoming rows into a keyed table, updating only the rows that changed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead, struct
from pyspark.sql.types import StringType, StructType

from tallyhouse.functions.text import TextComparison

CHANGE = "change"
INSERTED, UPDATED, UNCHANGED = CHANGES = ("inserted", "updated", "unchanged")
# Marks an incoming row with a duplicate key. A table containing any such rows must not be published.
REPEATED = "repeated"
# For updated rows, the pipe-delimited names of the columns whose stored value changed.
CHANGED_COLUMNS = "changed_columns"


def columns_differ_sql(
    schema: StructType,
    columns: Sequence[str],
    before: str,
    after: str,
    mode: TextComparison,
) -> str:
    """Build a SQL predicate that tests whether any of ``columns`` differs between two rows. It is never null.

    ``before`` and ``after`` are the column name prefixes for each row, such as ``"stored."`` or ``""``.
    """

    def operand_sql(prefix: str, column: str) -> str:
        is_string = isinstance(schema[column].dataType, StringType)
        return mode.value.format(prefix + column) if is_string else prefix + column

    all_equal_sql = " AND ".join(
        f"{operand_sql(before, column)} <=> {operand_sql(after, column)}"
        for column in columns
    )
    return f"(NOT ({all_equal_sql}))"


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    not_compared: Sequence[str] = (),
    mode: TextComparison = TextComparison.EXACT,
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df`` and return the result with ``change`` and ``changed_columns``.

    New keys are inserted. A target row is updated if it differs in any column outside ``not_compared``. All
    other target rows are retained, including those missing from the source. Target-only columns keep their
    values and are null for inserted rows. This takes a single join on the unique key, and the window that
    detects duplicate keys shares that join's shuffle and sort.
    """
    compare_cols = [
        column
        for column in source_df.columns
        if column != key and column not in not_compared
    ]
    is_different = columns_differ_sql(
        source_df.schema, compare_cols, "stored.", "incoming.", mode
    )
    change_type_sql = f"""CASE
        WHEN _copy > 1 THEN '{REPEATED}'
        WHEN stored.{key} IS NULL THEN '{INSERTED}'
        WHEN _copy = 1 AND {is_different} THEN '{UPDATED}'
        ELSE '{UNCHANGED}' END"""
    value_exprs = [
        (
            f"if({CHANGE} = '{UNCHANGED}', stored.{column}, incoming.{column}) AS {column}"
            if column in source_df.columns
            else f"stored.{column}"
        )
        for column in target_df.columns
    ]
    ranked_df = source_df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {key} ORDER BY {key}) AS _copy"
    )
    df = target_df.alias("stored").join(
        ranked_df.alias("incoming"), expr(f"stored.{key} = incoming.{key}"), "full"
    )
    shared_cols = [
        column for column in target_df.columns if column in source_df.columns
    ]
    names_sql = ", ".join(
        f"if(stored.{column} <=> incoming.{column}, NULL, '{column}')"
        for column in shared_cols
    )
    changed_columns_sql = f"if({CHANGE} = '{UPDATED}', concat_ws('|', {names_sql}), '') AS {CHANGED_COLUMNS}"
    return df.withColumn(CHANGE, expr(change_type_sql)).selectExpr(
        *value_exprs, CHANGE, changed_columns_sql
    )


def compute_revisions(
    history_df: DataFrame,
    key: str,
    time_col: str,
    compare_cols: Sequence[str],
    mode: TextComparison = TextComparison.EXACT,
) -> DataFrame:
    """Return the row versions that sequential upserts would store, each with its ``replaced_at`` time.

    A key occurs at most once per load time, so its window size is bounded by the number of loads.
    """
    window = Window.partitionBy(key).orderBy(time_col)
    lagged_df = history_df.withColumn(
        "_before", lag(struct(*compare_cols)).over(window)
    )
    is_revision = f"_before IS NULL OR {columns_differ_sql(history_df.schema, compare_cols, '_before.', '', mode)}"
    return (
        lagged_df.where(is_revision)
        .drop("_before")
        .withColumn("replaced_at", lead(time_col).over(window))
    )


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving their data types."""
    sums = [
        F.sum(column).cast(dtype).alias(column)
        for column, dtype in rows.dtypes
        if column not in keys
    ]
    return rows.groupBy(*keys).agg(*sums)


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order_by: str, earliest: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to the latest row per key by ``order_by``, taking the minimum of each ``earliest`` column.

    The result is unaffected by input order or duplicate rows. Map-side aggregation reduces each key to one row
    per task before the shuffle.
    """
    agg_exprs = [
        expr(
            f"min({column}) AS {column}"
            if column in earliest
            else f"max_by({column}, {order_by}) AS {column}"
        )
        for column in rows.columns
        if column not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs).selectExpr(*rows.columns)
