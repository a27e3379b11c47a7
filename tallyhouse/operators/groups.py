"""Count and split groups of rows without shuffling a large group to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.screening import bloom_filter_join
from tallyhouse.sources.scratch import materialize

# Maximum rows per group that a single task should buffer or sort.
MAX_GROUP_ROWS = 100_000


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], count_col: str = "row_count"
) -> DataFrame:
    """Return the keys that occur more than once, with their row counts. Null is treated as a regular key."""
    return df.groupBy(*keys).agg(count("*").alias(count_col)).where(col(count_col) > 1)


def with_group_size(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Add the number of rows that share each row's key.

    A window would send a hot key to one task. Instead, counts are partially aggregated before the shuffle and only
    those above 1 are joined back, in a join that can be split across tasks. Rows with unique keys bypass the join.
    """
    joined = bloom_filter_join(df, find_duplicate_keys(df, keys, count_col), keys)
    return joined.withColumn(count_col, coalesce(count_col, lit(1)))


def filter_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose key occurs exactly once, using one scan and one shuffle.

    Two rows are enough to detect a duplicate key. Spark also applies the rank filter before the shuffle, so each
    task shuffles only two rows for a hot key.
    """
    key_window = Window.partitionBy(*keys)
    first_two = df.withColumn(
        "_copy", row_number().over(key_window.orderBy(*keys))
    ).where("_copy <= 2")
    counted = first_two.withColumn("_copies", count("*").over(key_window))
    return counted.where("_copies = 1").drop("_copy", "_copies")


def number_duplicates(
    df: DataFrame, name: str, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Number the duplicates of each distinct row, starting at 1.

    Duplicates are counted and then regenerated in chunks distributed across tasks, so the numbering does not
    depend on input order.
    """
    counted = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    chunks = counted.withColumn(
        "_first", explode(sequence(lit(1), "_copies", lit(max_rows)))
    )
    chunk_end = least("_copies", col("_first") + (max_rows - 1))
    repartitioned = chunks.repartition(*df.columns, "_first")
    return repartitioned.select(
        *df.columns, explode(sequence("_first", chunk_end)).alias(name)
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those in groups of at most ``max_rows`` and those in larger groups (None if there are none).

    The large groups are materialized because processing them across tasks takes several passes.
    """
    sizes = df.groupBy(*keys).agg(count("*").alias("_size"))
    hot_keys = materialize(
        sizes.where(col("_size") > max_rows).select(*keys), "large-keys"
    )
    if hot_keys.isEmpty():
        return df, None
    large_df = materialize(lookup_join(df, hot_keys, keys, "left_semi"), "large-groups")
    return lookup_join(df, hot_keys, keys, "left_anti"), large_df


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    small_fn: Callable[[DataFrame], DataFrame],
    large_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``small_fn`` to groups that fit in one task and its distributed equivalent ``large_fn`` to the rest."""
    small_df, large_df = split_by_group_size(df, keys, max_rows)
    return (
        small_fn(small_df)
        if large_df is None
        else small_fn(small_df).unionByName(large_fn(large_df))
    )
