"""Exact medians and ranks per group. For an even row count, the median is the lower middle value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, cume_dist, shiftright, when

from tallyhouse.operators.groups import MAX_GROUP_ROWS, apply_by_group_size
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

# Bits of the median resolved by each pass over a large group, giving at most 65,536 bins per pass.
_BITS_PER_PASS = 16


def with_ranks(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add each value's cumulative count in its group (``last_rank``) and the group total (``group_rows``)."""
    window = Window.partitionBy(*keys)
    return histogram_df.withColumns(
        {
            "last_rank": F.sum(count_col).over(window.orderBy(value_col)),
            "group_rows": F.sum(count_col).over(window),
        }
    )


def percentile_of_ranked(value_col: str, percent: int) -> Column:
    """Return an aggregate over ``with_ranks`` output that selects the value at rank ceil(n * percent / 100)."""
    return F.min(
        when(col("last_rank") * 100 >= col("group_rows") * percent, col(value_col))
    )


def with_median_and_deviation(
    df: DataFrame, keys: Sequence[str], value_col: str, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Add each group's ``row_count``, ``median`` and median absolute ``deviation`` for a non-negative bigint column.

    Groups that fit in one task use window functions. Larger groups use histogram-based radix selection, so they
    are never shuffled to a single task. The input is scanned several times and should be materialized.
    """
    abs_deviation = F.abs(col(value_col) - col("median"))

    def compute_with_window(small_groups_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        result_df = small_groups_df
        for name, measure in (("median", col(value_col)), ("deviation", abs_deviation)):
            upper_half = when(cume_dist().over(window.orderBy(measure)) >= 0.5, measure)
            result_df = result_df.withColumn(name, upper_half).withColumn(
                name, F.min(name).over(window)
            )
        return result_df.withColumn("row_count", count("*").over(window))

    def compute_with_radix_select(large_groups_df: DataFrame) -> DataFrame:
        histogram_df = materialize(
            large_groups_df.groupBy(*keys, value_col).agg(count("*").alias("_size")),
            "values",
        )
        medians_df = _radix_select_median(histogram_df, keys, value_col)
        abs_dev_df = lookup_join(histogram_df, medians_df, keys).select(
            *keys, abs_deviation.alias(value_col), "_size"
        )
        mad_df = _radix_select_median(
            materialize(abs_dev_df, "values"), keys, value_col
        )
        stats_df = lookup_join(
            medians_df, mad_df.selectExpr(*keys, "median AS deviation"), keys
        )
        return lookup_join(large_groups_df, stats_df, keys)

    return apply_by_group_size(
        df, keys, max_rows, compute_with_window, compute_with_radix_select
    )


def _radix_select_median(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Find medians by radix selection: each pass bins values by their next bits and keeps the median's bin."""
    counts_df = histogram_df.groupBy(*keys).agg(F.sum("_size").alias("row_count"))
    prefix_df = counts_df.selectExpr(
        *keys, "row_count", "0L AS median", "(row_count + 1) DIV 2 AS _rank"
    )
    value_bits = histogram_df.agg(F.max(value_col)).first()[0].bit_length()
    for shift in range(value_bits, 0, -_BITS_PER_PASS):
        matched_df = lookup_join(
            histogram_df,
            prefix_df,
            keys,
            where=shiftright(value_col, shift) == col("median"),
        )
        next_prefix = shiftright(value_col, max(shift - _BITS_PER_PASS, 0)).alias(
            "median"
        )
        bins_df = matched_df.groupBy(*keys, "row_count", "_rank", next_prefix).agg(
            F.sum("_size").alias("_size")
        )
        prefix_df = (
            with_ranks(bins_df, keys, "median", "_size")
            .where("last_rank - _size < _rank AND _rank <= last_rank")
            .selectExpr(
                *keys, "row_count", "median", "_rank - (last_rank - _size) AS _rank"
            )
        )
    return materialize(prefix_df.drop("_rank"), "medians")
