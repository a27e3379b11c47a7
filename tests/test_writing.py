"""Tests that partitioned writes stream rows to their output files without buffering a task's entire output."""

import time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.session import OPEN_WRITERS_SETTING
from tallyhouse.sources.scratch import materialize
from tests.rows import MONDAY, collect_sorted_values

NUM_ROWS = 200_000


def create_df_waiting_for_open_files(
    spark: SparkSession, output_dir: Path, min_open_files: int
) -> DataFrame:
    """Return a single-partition DataFrame of interleaved batch dates and datasets, in a session with Spark's default
    writer setting. Its task finishes only once at least `min_open_files` part files are open under `output_dir`.
    """

    def wait_for_open_files(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while len(list(output_dir.rglob("part-*.parquet"))) < min_open_files:
            if time.monotonic() > deadline:
                raise TimeoutError("the task holds its rows back")
            time.sleep(0.1)

    session = spark.newSession()
    session.conf.unset(OPEN_WRITERS_SETTING)
    df = session.range(NUM_ROWS, numPartitions=1).selectExpr(
        "id",
        f"DATE '{MONDAY}' + int(id % 2) AS batch_date",
        "if(id % 4 < 2, 'accepted', 'rejected') AS dataset",
    )
    return df.mapInArrow(wait_for_open_files, df.schema)


def test_materialize_partitions_by_batch_date_without_sorting_task_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tallyhouse.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    materialized_df = materialize(
        create_df_waiting_for_open_files(spark, tmp_path, 2), "batches", "batch_date"
    )
    assert (
        collect_sorted_values(materialized_df.groupBy("batch_date").count(), "count")
        == [NUM_ROWS // 2] * 2
    )
