"""Joins that use bounded-size broadcasts to avoid shuffling most rows of the large side."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    monotonically_increasing_id,
    struct,
)

from tallyhouse.llm.tasks import Workspace, store
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.screening import (
    BIT_INDEX_SHIFTS,
    CELL_INDEX_SHIFT,
    BLOOM_FILTER_CELLS,
    bloom_bit_mask,
    bloom_cell_index,
    build_bloom_filter,
)


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter of 64-bit hashes, for use inside tasks."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "KeyFilter":
        nonzero_cells = build_bloom_filter(df, "key").toArrow()
        cells = np.zeros(BLOOM_FILTER_CELLS, np.int64)
        cells[nonzero_cells["_cell"].to_numpy()] = nonzero_cells["_bits"].to_numpy()
        return cls(cells)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.int64)
        cells = self.cells[(keys >> CELL_INDEX_SHIFT) & (BLOOM_FILTER_CELLS - 1)]
        return np.logical_and.reduce(
            [(cells >> ((keys >> shift) & 63)) & 1 for shift in BIT_INDEX_SHIFTS]
        )


def split_by_presence(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on an integer key, without shuffling it."""
    flagged = flag_presence(df, lookup_df, key, "_may_occur")
    return flagged.where("_may_occur").drop("_may_occur"), flagged.where(
        "NOT _may_occur"
    ).drop("_may_occur")


def flag_presence(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Flag every row whose integer key occurs in ``lookup_df``. The Bloom filter may add a few false positives."""
    hash_expr = f"xxhash64(bigint({key}))"
    joined = df.join(
        broadcast(build_bloom_filter(lookup_df, hash_expr)),
        bloom_cell_index(hash_expr) == col("_cell"),
        "left",
    )
    bit_mask = bloom_bit_mask(hash_expr)
    return joined.select(
        *df.columns,
        col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask).alias(flag_col),
    )


def sparse_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``left`` or ``left_anti`` join to a materialized table that matches only some of the rows.

    The first join key must be an integer.
    """
    candidates, unmatched = split_by_presence(df, lookup_df, join_keys[0])
    return lookup_join(candidates, lookup_df, join_keys, how).unionByName(
        unmatched, allowMissingColumns=True
    )


def nest_document_columns(documents: DataFrame, **keys: Column) -> DataFrame:
    """Nest all columns in a ``document`` struct to avoid name collisions, alongside ``doc_id`` and the given keys."""
    key_columns = (key.alias(name) for name, key in keys.items())
    return documents.select(
        struct("*").alias("document"),
        col("doc_id").cast("long").alias("doc_id"),
        *key_columns,
    )


@dataclass(frozen=True)
class HotKeys:
    """The subset of a ``key``/``weight`` table that tasks hold in memory, sorted by descending weight."""

    keys: pd.Index
    weights: np.ndarray

    @classmethod
    def split_off(
        cls, df: DataFrame, hotness: Column, max_keys: int
    ) -> tuple["HotKeys", DataFrame]:
        """Split ``df`` into at most ``max_keys`` hot keys and the remaining cold rows.

        ``hotness`` buckets the rows into a few tiers. Higher tiers are taken first, and tier 0 is always cold.
        """
        threshold, remaining_capacity = 0, max_keys
        for tier, count in sorted(df.groupBy(hotness).count().collect(), reverse=True):
            remaining_capacity -= count
            if remaining_capacity < 0:
                threshold = tier
                break
        hot_table = df.where(hotness > threshold).select("key", "weight").toArrow()
        hot_table = hot_table.sort_by([("weight", "descending"), ("key", "ascending")])
        cold_df = df.where(hotness <= threshold).select("key", "weight")
        return (
            cls(
                pd.Index(hot_table["key"].to_numpy()),
                np.append(hot_table["weight"].to_numpy(), 0),
            ),
            cold_df,
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. Missing keys get -1, which indexes a sentinel weight of 0."""
        return self.keys.get_indexer(keys.view(np.int64))


def sum_cold_weights(df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Replace ``cold_keys`` with its match count (``cold_hits``) and total weight (``cold_weight``) in ``weights_df``.

    The join partitions ``weights_df`` by ``key`` and relies on adaptive query execution to split skewed keys.
    """
    with Workspace(df.sparkSession) as workspace:
        with_row_ids = workspace.store(
            df.withColumn("row", monotonically_increasing_id())
        )
        matches = with_row_ids.select("row", explode("cold_keys").alias("key")).join(
            weights_df, "key"
        )
        totals = matches.groupBy("row").agg(
            F.count("*").alias("cold_hits"), F.sum("weight").alias("cold_weight")
        )
        with_totals = (
            with_row_ids.drop("cold_keys").join(totals, "row", "left").drop("row")
        )
        return store(with_totals.fillna(0, ["cold_hits", "cold_weight"]))
