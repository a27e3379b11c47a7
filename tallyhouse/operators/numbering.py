"""Gapless row numbers and surrogate keys, without moving a large table to a single partition."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyhouse.operators.groups import MAX_GROUP_ROWS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import local_table

# Ranges are hash-partitioned across tasks. Using several per task keeps the load roughly balanced.
_RANGES_PER_TASK = 4


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    start: int = 1,
    row_count: int | None = None,
) -> DataFrame:
    """Assign consecutive row numbers ordered by ``order_by``, which should uniquely identify each row.

    Rows are range-partitioned, numbered within each partition and materialized to keep the partitioning stable.
    Each partition is then offset by the number of preceding rows. Only these offsets, one per shuffle partition,
    are collected and broadcast. If a known ``row_count`` fits in one partition, materialization is skipped.
    """
    if row_count is not None and row_count <= MAX_GROUP_ROWS:
        single_partition_df = df.coalesce(1).sortWithinPartitions(*order_by)
        return single_partition_df.withColumn(
            name, monotonically_increasing_id() + start
        )

    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = sorted_df.withColumns(
        {"_range": spark_partition_id(), name: monotonically_increasing_id()}
    )
    stored_df = materialize(numbered_df, "numbering")

    partition_stats = sorted(
        stored_df.groupBy("_range").agg(F.min(name), count("*")).collect()
    )
    start_ids = accumulate((size for _, _, size in partition_stats), initial=start)
    offsets = [
        (partition, start_id - min_id)
        for (partition, min_id, _), start_id in zip(partition_stats, start_ids)
    ]
    offsets_df = local_table(df.sparkSession, offsets, "_range int, _shift bigint")
    return stored_df.join(broadcast(offsets_df), "_range").selectExpr(
        *df.columns, f"{name} + _shift AS {name}"
    )


def number_stored_rows(
    df: DataFrame, key: str, name: str, start: int, row_count: int
) -> DataFrame:
    """Number already materialized rows by a unique numeric key, without materializing them again.

    Unlike ``number_rows``, this keeps ranges stable with explicit bounds, computed by scanning only the key column.
    """
    if row_count <= MAX_GROUP_ROWS:
        return number_rows(df, [key], name, start, row_count)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(
        row_count // MAX_GROUP_ROWS + 1, _RANGES_PER_TASK * num_partitions
    )
    bounds = df.approxQuantile(
        key, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = [-math.inf, *sorted(set(bounds)), math.inf]
    bucketed_df = Bucketizer(splits=splits, inputCol=key, outputCol="_range").transform(
        df
    )

    sizes = sorted(bucketed_df.groupBy("_range").count().collect())
    offsets = zip(
        (bucket for bucket, _ in sizes),
        accumulate((size for _, size in sizes), initial=start - 1),
    )
    offsets_df = local_table(df.sparkSession, offsets, "_range double, _shift bigint")
    row_number = F.row_number().over(Window.partitionBy("_range").orderBy(key)) + col(
        "_shift"
    )
    return bucketed_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, row_number.alias(name)
    )
