"""Low-cost approximate metrics for monitoring deliveries. Tasks exchange fixed-size sketches instead of rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
)

from tallyhouse.functions.moments import day_literal
from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.functions.text import trim_to_null
from tallyhouse.lakehouse.postings import normalize_currency, filter_with_account_id
from tallyhouse.lakehouse.validation import drop_missing_ids
from tallyhouse.operators.sketches import BloomFilter, sketch_in_shards

# 2**15 HyperLogLog registers give a standard error of 0.6%.
HLL_LG_CONFIG_K = 15
# KLL quantile sketches of this size have a normalized rank error of about 0.04%.
KLL_K = 8192
# A frequent-items sketch of this size has a count error of about 0.02% of the total rows.
MAX_TRACKED_ACCOUNTS = 10_000


def estimate_distinct_counts(bronze_df: DataFrame) -> DataFrame:
    """Estimate distinct accounts and transaction ids per batch, per month and overall by merging per-batch sketches."""
    sketches_df = sketch_in_shards(
        bronze_df,
        ["batch_date"],
        {
            "size": count("*"),
            "accounts": hll_sketch_agg(trim_to_null("account_id"), HLL_LG_CONFIG_K),
            "ids": hll_sketch_agg(trim_to_null("transaction_id"), HLL_LG_CONFIG_K),
        },
    )
    period_labels = expr(
        "explode(array(string(batch_date), date_format(batch_date, 'yyyy-MM'), 'ALL'))"
    )
    return (
        sketches_df.withColumn("period_label", period_labels)
        .groupBy("period_label")
        .agg(
            F.sum("size").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("approx_accounts"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("approx_transaction_ids"),
        )
    )


def estimate_amount_quantiles(
    accepted_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount quantiles per currency and type. Sketching integer cents makes each estimate an observed amount."""
    group_columns = ["currency", "transaction_type"]
    cents = expr("bigint(amount * 100)")
    sketches_df = sketch_in_shards(
        normalize_currency(accepted_df),
        group_columns,
        {"size": count("*"), "cents": kll_sketch_agg_bigint(cents, KLL_K)},
    )
    merged_sketch = kll_merge_agg_bigint("cents", KLL_K)
    quantiles = kll_sketch_get_quantile_bigint(
        merged_sketch, lit([percentile / 100 for percentile in percentiles])
    )
    return (
        sketches_df.groupBy(*group_columns)
        .agg(
            F.sum("size").alias("row_count"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("at"),
        )
        .selectExpr(*group_columns, "explode(at) AS (percentile, cents)", "row_count")
        .selectExpr(
            *group_columns,
            "percentile",
            "row_count",
            f"CAST(cents * 0.01 AS {AMOUNT_TYPE}) AS approx_amount",
        )
    )


def find_heavy_hitter_accounts(
    bronze_df: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return all accounts with at least ``min_share`` of the rows that have an account id, and none below half that."""
    sketches_df = sketch_in_shards(
        filter_with_account_id(bronze_df),
        [],
        {
            "size": count("*"),
            "top": expr(f"approx_top_k_accumulate(account_id, {MAX_TRACKED_ACCOUNTS})"),
        },
    )
    # A threshold midway between the two bounds allows for sketch error in either direction.
    threshold = 0.75 * min_share
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(top, {MAX_TRACKED_ACCOUNTS}), {math.ceil(2 / min_share)})"
    # Group by a constant so that empty input yields no rows; a global aggregate would fail to combine zero sketches.
    return (
        sketches_df.groupBy(lit(True))
        .agg(expr(top_k_expr).alias("top"), F.sum("size").alias("total_rows"))
        .selectExpr("inline(top) AS (account_id, approx_rows)", "total_rows")
        .where(col("approx_rows") >= col("total_rows") * threshold)
    )


def bloom_check_latest_batch(bronze_df: DataFrame) -> DataFrame:
    """Check the latest batch's ids against a Bloom filter of all earlier ids. There are no false negatives."""
    batch_sizes = dict(bronze_df.groupBy("batch_date").count().collect())
    latest_batch_date = max(batch_sizes, default=None)
    earlier_row_count = sum(
        size
        for batch_date, size in batch_sizes.items()
        if batch_date != latest_batch_date
    )
    transactions_df = drop_missing_ids(bronze_df)
    is_latest = col("batch_date") == day_literal(latest_batch_date)
    bloom_filter = BloomFilter.of(
        transactions_df.where(~is_latest), "transaction_id", earlier_row_count
    )
    latest_ids_df = (
        transactions_df.where(is_latest)
        .groupBy("transaction_id")
        .agg(count("*").alias("row_count"))
    )
    return bloom_filter.screen(latest_ids_df, "transaction_id", "maybe_seen")
