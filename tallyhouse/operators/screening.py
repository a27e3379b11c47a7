"""Pre-filter join inputs with a size-bounded Bloom filter to avoid shuffling rows that cannot match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from tallyhouse.operators.joins import lookup_join

# Number of 64-bit cells in the filter; each key sets bits in one cell. The filter rejects most absent keys while
# it holds fewer than about 20 million keys. Beyond that, more false positives reach the exact join.
BLOOM_FILTER_CELLS = 2**20
BIT_INDEX_SHIFTS = (0, 6, 12)
CELL_INDEX_SHIFT = 18


def bloom_cell_index(key: str) -> Column:
    return expr(f"shiftright({key}, {CELL_INDEX_SHIFT}) & {BLOOM_FILTER_CELLS - 1}")


def bloom_bit_mask(key: str) -> Column:
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))"
            for shift in BIT_INDEX_SHIFTS
        )
    )


def build_bloom_filter(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(bloom_cell_index(key).alias("_cell")).agg(
        bit_or(bloom_bit_mask(key)).alias("_bits")
    )


def screen(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches in ``lookup_df`` and definite non-matches, without shuffling them.

    Rows with the same key go to the same output, and null is treated as a regular key. Key types must match in
    both DataFrames. If broadcast joins are disabled, all rows are returned as possible matches.
    """
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return rows, rows.limit(0)
    key_hash = f"xxhash64({', '.join(keys)})"
    bloom_df = broadcast(build_bloom_filter(lookup_df, key_hash))
    mask = bloom_bit_mask(key_hash)
    might_match = (bloom_cell_index(key_hash) == col("_cell")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(bloom_df, might_match, "left_semi"), rows.join(
        bloom_df, might_match, "left_anti"
    )


def bloom_filter_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup_join`` where few keys match. Rows rejected by the Bloom filter skip the shuffle."""
    candidates_df, unmatched_df = screen(rows, lookup_df, keys)
    return lookup_join(candidates_df, lookup_df, keys, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
