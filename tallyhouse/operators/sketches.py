"""Mergeable sketches that avoid a full shuffle."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join

# Number of tasks used for the first-stage merge of each group's sketches.
MERGE_FAN_OUT = 256


def sketch_in_shards(
    df: DataFrame, keys: Sequence[str], sketches: Mapping[str, Column]
) -> DataFrame:
    """Compute partial sketches per group and shard for the caller to merge.

    Each input task produces its own sketch. Without this intermediate aggregation, a single task would have to
    fetch and merge hundreds of thousands of them for a large group.
    """
    sharded_df = df.withColumn("_shard", pmod(spark_partition_id(), lit(MERGE_FAN_OUT)))
    partial_df = sharded_df.groupBy(*keys, "_shard").agg(
        *(sketch.alias(name) for name, sketch in sketches.items())
    )
    return partial_df.drop("_shard")


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter (Putze et al., WEA 2007) stored as a DataFrame, so it need not fit on one machine.

    Each value sets two bits in each of the four words of one block. At 16 values per block, the filter uses two
    bytes per value and has a false positive rate of about 0.2%. There are no false negatives.
    """

    blocks: DataFrame
    block_count: int

    WORDS = 4
    VALUES_PER_BLOCK = 16

    @classmethod
    def of(cls, df: DataFrame, column: str, expected_count: int) -> "BloomFilter":
        block_count = expected_count // cls.VALUES_PER_BLOCK + 1
        word_aggs = [
            bit_or(mask).alias(word) for word, mask in cls._bits(column).items()
        ]
        return cls(
            df.groupBy(cls._block(column, block_count).alias("_block")).agg(*word_aggs),
            block_count,
        )

    def screen(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether the filter might contain each row's value."""
        probe_df = df.withColumn("_block", self._block(column, self.block_count))
        all_bits_set = lit(True)
        for word, mask in self._bits(column).items():
            all_bits_set &= col(word).bitwiseAND(mask).eqNullSafe(mask)
        return lookup_join(probe_df, self.blocks, ["_block"], "left").select(
            *df.columns, all_bits_set.alias(name)
        )

    @staticmethod
    def _block(column: str, block_count: int) -> Column:
        return pmod(xxhash64(column), lit(block_count))

    @classmethod
    def _bits(cls, column: str) -> dict[str, Column]:
        """Return a bit mask per word, using successive six-bit slices of a hash independent of the block hash."""

        def mask_sql(index: int) -> str:
            return f"shiftleft(1L, int(shiftright(xxhash64('bits', {column}), {6 * index}) & 63))"

        return {
            f"_word{n}": expr(f"{mask_sql(2 * n)} | {mask_sql(2 * n + 1)}")
            for n in range(cls.WORDS)
        }
