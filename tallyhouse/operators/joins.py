"""Join helpers for large tables with skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` with few rows per key, using null-safe key equality.

    Adaptive query execution (AQE) splits a hot key across tasks only if both join inputs come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain equi-join next to an aggregation
    or another join on the same keys reuses their partitioning, which sends every row of the hot key to one
    task. Adding a hash column as an extra join key forces dedicated shuffles for this join. Spark still
    broadcasts the lookup if its measured size is small enough.
    """
    # Cast keys with mismatched types (e.g. int and bigint) to string so that equal values get the same hash.
    same_type_columns = {name for name, _ in set(rows.dtypes) & set(lookup.dtypes)}
    key_hash = f"hash({', '.join(key if key in same_type_columns else f'string({key})' for key in keys)})"
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    probe_df = rows.selectExpr("*", f"{key_hash} AS _hash")
    build_df = lookup.selectExpr("*", f"{key_hash} AS _lookup_hash").withColumnsRenamed(
        key_aliases
    )
    keys_match_sql = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    condition = expr(f"_hash = _lookup_hash AND {keys_match_sql}")
    joined_df = probe_df.join(
        build_df, condition if where is None else condition & where, how
    )
    return joined_df.drop("_hash", "_lookup_hash", *key_aliases.values())


def semi_join(rows: DataFrame, parent_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``parent_df``, which may contain duplicate keys."""
    return lookup_join(rows, parent_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, parent_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``parent_df``."""
    return lookup_join(rows, parent_df.select(*keys).distinct(), keys, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
