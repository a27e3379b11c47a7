"""Database-style constraint checks, implemented as queries over Parquet tables.

Each check returns one ``violation`` message per offending key, and ``enforce_constraints`` raises if there are any.
Keys are aggregated before they are joined or shuffled, so a hot key costs one row per task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, length, lit

from tallyhouse.errors import ConstraintError
from tallyhouse.functions.text import get_first_matching_label
from tallyhouse.operators.groups import find_duplicate_keys
from tallyhouse.operators.joins import union_all

MAX_ERROR_EXAMPLES = 5


def _format_violations(
    invalid_df: DataFrame,
    message: str,
    keys: Sequence[str],
    count_col: str = "row_count",
) -> DataFrame:
    template = f"{message} " + " and ".join(f"{key} %s" for key in keys)
    format_args = ", ".join(f"string({key})" for key in keys)
    violation = f"format_string('{template}', {format_args}) AS violation"
    return invalid_df.selectExpr(
        violation, f"'{template}' AS rule", f"{count_col} AS row_count"
    )


def unique(df: DataFrame, *keys: str) -> DataFrame:
    return _format_violations(
        find_duplicate_keys(df, keys), "more than one row has", keys
    )


def foreign_key_violations(
    df: DataFrame, parent_df: DataFrame, *keys: str
) -> DataFrame:
    """Report foreign keys with no matching parent row. As in SQL, null keys pass."""
    key_counts = (
        df.select(*keys).dropna().groupBy(*keys).agg(count("*").alias("row_count"))
    )
    return _format_violations(
        key_counts.join(parent_df, list(keys), "left_anti"), "no parent row has", keys
    )


def length_violations(
    df: DataFrame, table: str, key: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Report values longer than their column's limit in code points, with at most one violation per row."""
    exceeded = {
        f"{table}.{name} is longer than {limit}": length(name) > limit
        for name, limit in max_lengths.items()
    }
    violation = concat(
        get_first_matching_label(exceeded), lit(f" for {key} "), col(key).cast("string")
    )
    return (
        df.select(violation.alias("violation"))
        .dropna()
        .selectExpr("*", "'length' AS rule", "1L AS row_count")
    )


def count_versions(versions: DataFrame, key: str) -> DataFrame:
    """Count the ``versions`` and ``current_versions`` of each entity."""
    return versions.groupBy(key).agg(
        count("*").alias("versions"), count_if("is_current").alias("current_versions")
    )


def current_version_violations(versions: DataFrame, key: str) -> DataFrame:
    invalid_df = count_versions(versions, key).where("current_versions <> 1")
    return _format_violations(
        invalid_df, "not exactly one current version has", [key], "versions"
    )


def outside_domain(value: Column, allowed: Sequence[str]) -> Column:
    """Flag values that are not in ``allowed``. As in a SQL check constraint, nulls pass."""
    return coalesce(~value.isin(*allowed), lit(False))


def enforce_constraints(table: str, *violations: DataFrame) -> None:
    """Run a table's checks as one job. Raise with the first few violations and the first failed rule's row count."""
    all_violations = union_all(violations)
    if examples := all_violations.orderBy("violation").take(MAX_ERROR_EXAMPLES):
        (row_count,) = (
            all_violations.where(col("rule") == examples[0].rule)
            .agg(F.sum("row_count"))
            .first()
        )
        raise ConstraintError(
            f"{table}: " + "; ".join(row.violation for row in examples), row_count
        )
