"""Helpers for tables that hold multiple full snapshots or batches, identified by a time column.

Each load adds one distinct time, so the list of load times stays small regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, lead, struct
from pyspark.sql.types import StructField, StructType

from tallyhouse.sources.tables import local_table


def get_load_times(df: DataFrame, time_col: str) -> list:
    """Return the distinct non-null values of ``time_col`` in ascending order."""
    return sorted(row[0] for row in df.select(time_col).dropna().distinct().collect())


def latest_snapshot(
    df: DataFrame, time_col: str, of: DataFrame | None = None
) -> DataFrame:
    """Return the rows at the latest ``time_col`` value, taken from ``of`` if given and from ``df`` otherwise."""
    latest_time = (df if of is None else of).select(F.max(time_col)).scalar()
    return df.where(col(time_col) == latest_time)


def compare_snapshots(
    df: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return ``before`` and ``after`` value structs per key and snapshot, null where the key is absent.

    A key absent on both sides produces no row. ``is_first`` flags the first snapshot, which has no predecessor.
    A key occurs at most once per snapshot, which bounds its window size. The table is shuffled once.
    """
    load_times = get_load_times(df, time_col)
    adjacent_times = zip(load_times, [None, *load_times], [*load_times[1:], None])
    schema = StructType(
        [
            StructField(name, df.schema[time_col].dataType)
            for name in (time_col, "_prior", "_next")
        ]
    )
    timeline_df = local_table(df.sparkSession, adjacent_times, schema)

    window = Window.partitionBy(key).orderBy(time_col)
    history_df = df.select(
        key, time_col, struct(*value_cols).alias("_values")
    ).withColumns(
        {
            "_last_seen": lag(time_col).over(window),
            "_last_values": lag("_values").over(window),
            "_next_seen": lead(time_col).over(window),
        }
    )
    present_sql = f"""named_struct(
        '{time_col}', {time_col}, 'is_first', _prior IS NULL,
        'before', if(_last_seen = _prior, _last_values, NULL), 'after', _values)"""
    deleted_sql = f"""named_struct(
        '{time_col}', if(_next_seen <=> _next, NULL, _next), 'is_first', false, 'before', _values, 'after', NULL)"""
    joined_df = history_df.join(broadcast(timeline_df), time_col)
    return joined_df.selectExpr(
        key, f"inline(array({present_sql}, {deleted_sql}))"
    ).dropna(subset=[time_col])
