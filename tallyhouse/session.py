"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# With Spark's default open cost of 4 MB, every 32 small input files would produce a task and therefore a Parquet
# file. A lower cost packs more files into each partition.
OPEN_COST_BYTES = 128 * 2**10

# Maximum concurrent output writers per task. Without this setting, a task first sorts its rows by partition column.
OPEN_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_WRITERS = 40

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.openCostInBytes": str(OPEN_COST_BYTES),
    OPEN_WRITERS_SETTING: str(MAX_OPEN_WRITERS),
    # Joins rely on AQE to split skewed partitions, and to skip the sort when one side's partitions are small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2,000 shuffle partitions Spark reports only average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Loads reuse the same plans for every batch, and they overflow the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "tallyhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Resources and the master are left to ``spark-submit``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently so that one job's straggler tasks do not leave the cluster idle.

    All jobs finish before the first error is raised, so no write is still in progress when the caller
    starts to clean up. Jobs inherit the caller's job group, tags and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
