"""Parquet writer configuration that keeps memory bounded regardless of the number of rows per task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from tallyhouse.session import MAX_OPEN_WRITERS, OPEN_WRITERS_SETTING

# Each open file buffers one row group. Small row groups also let multiple tasks read one file in parallel.
ROW_GROUP_BYTES = 4 * 2**20


def parquet_writer(
    df: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that writes each row directly to its partition directory if ``partition_cols`` are given.

    Spark reads the concurrent writer limit from the session. It is left set because other threads may be writing.
    An existing session value is not overridden.
    """
    conf, writer = df.sparkSession.conf, df.write
    if conf.get("spark.sql.parquet.compression.codec", None) is None:
        writer = writer.option("compression", "zstd")
    if not partition_cols:
        return writer
    if conf.get(OPEN_WRITERS_SETTING, None) is None:
        conf.set(OPEN_WRITERS_SETTING, str(MAX_OPEN_WRITERS))
    return writer.partitionBy(*partition_cols).option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
