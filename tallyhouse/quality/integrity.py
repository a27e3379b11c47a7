"""Integrity checks for constraints that the storage layer does not enforce.

Rows are pre-aggregated by key or value before any join or shuffle, so hot keys do not cause skew.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr, inline, lit

from tallyhouse.functions.text import get_matching_labels
from tallyhouse.operators.constraints import count_versions, outside_domain
from tallyhouse.operators.history import Dimension
from tallyhouse.operators.intervals import with_next_value


def key_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicate keys. Nulls are treated as equal."""
    key_counts_df = df.groupBy(*keys).agg(count("*").alias("size"))
    return key_counts_df.selectExpr(
        "zeroifnull(sum(size)) AS row_count",
        "count(*) AS distinct_keys",
        "count_if(size > 1) AS repeated_keys",
        "zeroifnull(sum(size) FILTER (WHERE size > 1)) AS rows_in_repeats",
        "count_if(size > 1) = 0 AS passed",
    )


def foreign_key_report(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    scope_columns: Sequence[str] = (),
) -> DataFrame:
    """Return a one-row summary of orphan rows, joining on ``key`` and ``scope_columns``. Null keys are ignored."""
    child_counts_df = (
        child_df.where(col(key).isNotNull())
        .groupBy(key, *scope_columns)
        .agg(count("*").alias("size"))
    )
    parent_keys_df = (
        parent_df.select(key, *scope_columns)
        .distinct()
        .withColumn("is_known", lit(True))
    )
    return child_counts_df.join(
        parent_keys_df, [key, *scope_columns], "left"
    ).selectExpr(
        "zeroifnull(sum(size)) AS checked_rows",
        "zeroifnull(sum(if(is_known, 0, size))) AS orphan_rows",
        f"count(DISTINCT if(is_known, NULL, {key})) AS missing_ids",
        "count_if(is_known IS NULL) = 0 AS passed",
    )


def null_report(df: DataFrame, optional_columns: Collection[str] = ()) -> DataFrame:
    """Count null and blank values per column in a single scan. Only nulls in required columns fail the check."""
    metric_exprs = [
        f"""named_struct(
            'column_name', '{column}', 'is_required', {column not in optional_columns}, 'row_count', count(*),
            'null_rows', count_if({column} IS NULL),
            'blank_rows', {f"count_if(trim({column}) = '')" if dtype == "string" else "0L"})"""
        for column, dtype in df.dtypes
    ]
    column_stats_df = df.selectExpr(
        f"array({', '.join(metric_exprs)}) AS columns"
    ).select(inline("columns"))
    return column_stats_df.withColumn(
        "passed", expr("NOT is_required OR null_rows = 0")
    )


def length_report(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Check string columns against their maximum lengths in a single scan. Lengths are in code points."""
    metric_exprs = [
        f"""named_struct(
            'column_name', '{column}', 'max_allowed', {max_length}, 'longest', max(length({column})),
            'too_long_rows', count_if(length({column}) > {max_length}))"""
        for column, max_length in max_lengths.items()
    ]
    column_stats_df = df.selectExpr(
        f"array({', '.join(metric_exprs)}) AS columns"
    ).select(inline("columns"))
    return column_stats_df.withColumn("passed", col("too_long_rows") == 0)


def domain_report(
    df: DataFrame,
    column: str,
    normalized_value: Column,
    allowed_values: Collection[str],
) -> DataFrame:
    """Count the occurrences of each raw value whose normalized form is not in ``allowed_values``."""
    invalid_df = df.where(outside_domain(normalized_value, list(allowed_values)))
    value_counts_df = invalid_df.groupBy(col(column).alias("bad_value")).agg(
        count("*").alias("row_count")
    )
    return value_counts_df.select(
        lit(column).alias("column_name"), "bad_value", "row_count"
    )


def current_version_report(versions_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Find business keys that do not have exactly one current version."""
    violations_df = count_versions(versions_df, dimension.business_key).where(
        "current_versions <> 1"
    )
    return violations_df.withColumn(
        "problem", expr("if(current_versions = 0, 'NO_CURRENT', 'MULTIPLE_CURRENT')")
    )


def interval_report(versions_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per version and validity interval violation. In joins, overlaps duplicate facts and gaps drop them."""
    surrogate_key = dimension.surrogate_key
    business_key = dimension.business_key
    intervals_df = versions_df.select(
        surrogate_key, business_key, "effective_from", "effective_to", "is_current"
    )
    with_next_df = with_next_value(
        intervals_df,
        business_key,
        ["effective_from", surrogate_key],
        "effective_from",
        "next_from",
    )
    problem_conditions = {
        "INVERTED": expr("effective_to < effective_from"),
        "FLAG": expr("is_current = (effective_to IS NOT NULL)"),
        "OVERLAP": expr(
            "next_from IS NOT NULL AND (effective_to IS NULL OR effective_to > next_from)"
        ),
        "GAP": expr("effective_to < next_from"),
    }
    problem = explode(get_matching_labels(problem_conditions)).alias("problem")
    return with_next_df.select(
        surrogate_key,
        problem,
        business_key,
        "effective_from",
        "effective_to",
        "next_from",
    )
